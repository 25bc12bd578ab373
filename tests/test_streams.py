"""Structured Streaming jobs on a file source: equality with batch, limits, restarts."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from pricecast.plans import jobs
from pricecast.streaming import forecasts as streams
from tests.frames import assert_same_rows, spark_rows


def _message_files(data_dir: str, folder: str, sizes: list[int], start: int = 0) -> list[int]:
    """Write consecutive slices of the topic table as separate files; returns their offsets.

    The file source takes files in modification-time order, so each file gets a
    strictly later time than the one before it: files written within the same
    clock tick would otherwise arrive in no defined order.
    """
    table = pq.read_table(f"{data_dir}/forecast_messages.parquet").sort_by("msg_offset")
    offsets = []
    pos = start
    base = int(time.time())
    for i, n in enumerate(sizes):
        part = table.slice(pos, n)
        path = os.path.join(folder, f"part-{start + i:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (base + start + i, base + start + i))
        offsets += part.column("msg_offset").to_pylist()
        pos += n
    return offsets


def test_series_stream_equals_batch_decoding(spark, sf001):
    stream_rows = spark_rows(jobs.stream_forecast_series(spark, sf001))
    batch_rows = spark_rows(jobs.parse_forecast_messages(spark, sf001))
    assert_same_rows(stream_rows, batch_rows)


def test_series_restart_adds_no_row_twice(spark, sf001):
    src = tempfile.mkdtemp(prefix="msgs-")
    out = tempfile.mkdtemp(prefix="series-")
    first = _message_files(sf001, src, [40, 25])
    decoded = streams.decoded(streams.message_stream(spark, src))
    streams.run_append(decoded, f"{out}/sink", f"{out}/checkpoint")
    streams.run_append(streams.decoded(streams.message_stream(spark, src)), f"{out}/sink", f"{out}/checkpoint")
    second = _message_files(sf001, src, [30], start=65)
    streams.run_append(streams.decoded(streams.message_stream(spark, src)), f"{out}/sink", f"{out}/checkpoint")
    got = [r["msg_offset"] for r in spark.read.parquet(f"{out}/sink").collect()]
    assert sorted(got) == sorted(first + second)


def test_first_n_holds_across_micro_batches(spark, sf001):
    src = tempfile.mkdtemp(prefix="msgs-")
    out = tempfile.mkdtemp(prefix="first-")
    offsets = _message_files(sf001, src, [10, 10, 10])
    stream = streams.message_stream(spark, src, max_files_per_trigger=1)
    stream = stream.select("msg_offset", "value")
    streams.run_first_n(stream, 16, f"{out}/sink", f"{out}/checkpoint")
    got = sorted(r["msg_offset"] for r in spark.read.parquet(f"{out}/sink").collect())
    assert got == sorted(offsets)[:16]
    # A restart with more messages keeps the limit.
    _message_files(sf001, src, [10], start=30)
    streams.run_first_n(streams.message_stream(spark, src).select("msg_offset", "value"), 16, f"{out}/sink", f"{out}/checkpoint")
    assert spark.read.parquet(f"{out}/sink").count() == 16


def test_first_messages_job(spark, sf001):
    rows = jobs.stream_first_messages(spark, sf001).collect()
    table = pq.read_table(f"{sf001}/forecast_messages.parquet").sort_by("msg_offset").slice(0, 16).to_pylist()
    assert sorted((r["msg_offset"], r["text"]) for r in rows) == [
        (t["msg_offset"], None if t["value"] is None else t["value"].decode("utf-8")) for t in table
    ]


def test_consumer_keeps_first_sixteen_decoded(spark, sf001):
    rows = spark_rows(jobs.forecast_consumer(spark, sf001))
    batch = jobs.parse_forecast_messages(spark, sf001).orderBy("msg_offset").limit(16)
    assert_same_rows(rows, spark_rows(batch))


def test_subscribe_latest_skips_only_what_was_there_at_first(spark, sf001):
    src = tempfile.mkdtemp(prefix="msgs-")
    out = tempfile.mkdtemp(prefix="sub-")
    _message_files(sf001, src, [20])

    def run():
        stream = streams.message_stream(spark, src, starting="latest", start_at=f"{out}/start")
        streams.run_append(streams.with_text(stream), f"{out}/sink", f"{out}/checkpoint")

    run()
    new = _message_files(sf001, src, [5], start=20)  # arrives while no query runs
    run()
    new += _message_files(sf001, src, [7], start=25)
    run()
    got = sorted(r["msg_offset"] for r in spark.read.parquet(f"{out}/sink").collect())
    assert got == sorted(new)


def test_streams_read_folder_tables_by_uri(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tables-")
    os.mkdir(f"{folder}/forecast_messages.parquet")
    total = pq.read_metadata(f"{sf0001}/forecast_messages.parquet").num_rows
    _message_files(sf0001, f"{folder}/forecast_messages.parquet", [total // 2, total - total // 2])
    uri = f"file://{folder}"
    whole = spark_rows(jobs.parse_forecast_messages(spark, sf0001))
    assert_same_rows(spark_rows(jobs.stream_forecast_series(spark, uri)), whole)
    assert jobs.subscribe_forecast_stream(spark, uri).count() == total
    assert jobs.forecast_series_by_date(spark, uri).count() == jobs.forecast_series_by_date(spark, sf0001).count() > 0
    assert jobs.stream_first_messages(spark, uri).count() == jobs.forecast_consumer(spark, uri).count() == 16


def test_subscribe_earliest_delivers_every_text(spark, sf001):
    rows = jobs.subscribe_forecast_stream(spark, sf001).collect()
    table = pq.read_table(f"{sf001}/forecast_messages.parquet").to_pylist()
    assert len(rows) == len(table)
    want = {t["msg_offset"]: (None if t["value"] is None else t["value"].decode("utf-8")) for t in table}
    assert all(want[r["msg_offset"]] == r["text"] for r in rows)


def test_empty_topic_gives_empty_sink(spark):
    src = tempfile.mkdtemp(prefix="msgs-")
    out = tempfile.mkdtemp(prefix="empty-")
    empty = pa.table({"msg_offset": pa.array([], pa.int64()), "published_at": pa.array([], pa.timestamp("us")), "value": pa.array([], pa.binary())})
    pq.write_table(empty, os.path.join(src, "part-0.parquet"))
    streams.run_first_n(streams.message_stream(spark, src).select("msg_offset", "value"), 16, f"{out}/sink", f"{out}/checkpoint")
    assert streams.read_sink(spark, f"{out}/sink", "msg_offset bigint, value binary").count() == 0


def _latest_brute(rows: list[tuple]) -> list[tuple]:
    """Plain-Python latest-delivery reduction of series rows."""
    best: dict = {}
    count: dict = {}
    for off, d, actual, pred, corrupt in rows:
        if corrupt is not None or d is None:
            continue
        count[d] = count.get(d, 0) + 1
        # A null field orders below every value, as in Spark's struct ordering.
        key = tuple((v is not None, v if v is not None else 0) for v in (off, actual, pred))
        if d not in best or key > best[d][0]:
            best[d] = (key, (off, actual, pred))
    return [(d, *best[d][1], count[d]) for d in best]


def test_latest_per_date_on_hand_built_rows(spark):
    import datetime as dt

    d1, d2, d3 = dt.date(2016, 1, 3), dt.date(2016, 1, 10), dt.date(2016, 1, 17)
    # Series rows made up for the test: a redelivered date, the same offset
    # stored twice with different values, a corrupt latest record, a null date.
    rows = [
        (1, d1, 1.10, 1.20, None),
        (4, d1, 1.15, 1.25, None),
        (2, d2, 1.30, 1.40, None),
        (2, d2, 1.30, 1.45, None),
        (3, d3, 1.50, 1.60, None),
        (7, d3, None, None, "bad json"),
        (5, None, 1.0, 1.0, None),
        (6, d2, 1.31, None, None),
    ]
    df = spark.createDataFrame(rows, "msg_offset bigint, obs_date date, avg_actual double, avg_prediction double, corrupt string")
    assert_same_rows(spark_rows(streams.latest_per_date(df)), (["obs_date", "msg_offset", "avg_actual", "avg_prediction", "deliveries"], _latest_brute(rows)))


def test_series_by_date_matches_brute_force(spark, sf001):
    series = jobs.stream_forecast_series(spark, sf001)
    _, rows = spark_rows(series.select("msg_offset", "obs_date", "avg_actual", "avg_prediction", "corrupt"))
    got = spark_rows(jobs.forecast_series_by_date(spark, sf001))
    assert got[0] == ["obs_date", "msg_offset", "avg_actual", "avg_prediction", "deliveries"]
    assert_same_rows(got, (got[0], _latest_brute(rows)))
