"""Forecast topic as a stream: subscribe, decode, limit, append to a series table.

The source is Kafka on a cluster (``fmt="kafka"``) or, offline, a folder of
Parquet files with the topic's columns (``msg_offset``, ``published_at``,
``value``).  Every sink is checkpointed, so a restarted query resumes at the
last committed offset: nothing is written twice and nothing is skipped.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.messages import decode_forecasts, message_text
from pricecast.schema import MESSAGE_SCHEMA
from pricecast.sources.tables import is_folder, split_file_path


def message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    starting: str = "earliest",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    start_at: str | None = None,
) -> DataFrame:
    """Unbounded stream of ``msg_offset, published_at, value``.

    ``starting`` is ``earliest`` or ``latest``.  For Kafka, ``source`` is the
    topic and ``options`` carries at least ``kafka.bootstrap.servers``.  For
    files, ``latest`` skips messages already present when the stream first
    starts; the folder ``start_at`` keeps that position, so that a restart from
    a checkpoint does not skip what arrived in between.  It belongs beside the
    checkpoint.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    opts = dict(options or {})
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", source)
            .option("startingOffsets", starting)
            .options(**opts)
            .load()
        )
        return raw.select(
            F.col("offset").alias("msg_offset"), F.col("timestamp").alias("published_at"), F.col("value")
        )
    folder, name = split_file_path(spark, source)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**opts)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.format(fmt).load(folder)
    if starting == "latest":
        batch = spark.read.schema(MESSAGE_SCHEMA)
        if name:
            batch = batch.option("pathGlobFilter", name)
        if start_at is None:
            raise ValueError("starting='latest' needs start_at, a folder that keeps the first position")
        if not is_folder(spark, start_at):
            batch.format(fmt).load(folder).agg(F.max("msg_offset").alias("last")).write.parquet(start_at)
        last = spark.read.schema("last bigint").parquet(start_at).first()["last"]
        if last is not None:
            stream = stream.where(F.col("msg_offset") > F.lit(last))
    return stream


def with_text(stream: DataFrame) -> DataFrame:
    """``msg_offset, published_at, text``: the value as UTF-8 text, nothing trimmed."""
    return stream.select("msg_offset", "published_at", message_text("value").alias("text"))


def decoded(stream: DataFrame) -> DataFrame:
    """``msg_offset, obs_date, avg_actual, avg_prediction, corrupt`` for each message."""
    texts = stream.select("msg_offset", message_text("value").alias("text"))
    return decode_forecasts(texts, "text").select(
        "msg_offset", "obs_date", "avg_actual", "avg_prediction", "corrupt"
    )


def run_append(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, fmt: str = "parquet"):
    """Append the stream to a file sink with a checkpoint; block until drained when ``available_now``."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    query = writer.start(sink)
    if available_now:
        query.awaitTermination()
    return query


def _kept_before(spark: SparkSession, sink: str, batch_id: int) -> int:
    if not is_folder(spark, sink):
        return 0
    return spark.read.parquet(sink).where(F.col("batch") < F.lit(batch_id)).count()


def run_first_n(
    stream: DataFrame,
    n: int,
    sink: str,
    checkpoint: str,
    order_col: str = "msg_offset",
    available_now: bool = True,
    poll_seconds: float = 1.0,
    decode: Callable[[DataFrame], DataFrame] | None = None,
):
    """Keep the first ``n`` messages of the stream, in ``order_col`` order.

    A stateful limit that holds across micro-batches: each batch writes the
    lowest ``order_col`` values it still has room for into its own folder
    ``batch=<id>`` (overwritten if the batch is replayed after a failure),
    and the room left is what earlier batches have not used.  The top-k per
    batch is a distributed sort-limit; no batch is pulled to the driver.
    ``decode`` turns the kept messages into the rows to write, one for each.
    The query stops once ``n`` messages are kept.
    """
    spark = stream.sparkSession
    full = threading.Event()

    def keep(batch: DataFrame, batch_id: int) -> None:
        room = n - _kept_before(spark, sink, batch_id)
        if room <= 0:
            full.set()
            return
        top = batch.orderBy(order_col).limit(room)
        rows = decode(top) if decode else top
        rows.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        if _kept_before(spark, sink, batch_id + 1) >= n:
            full.set()

    writer = stream.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    query = writer.start()
    while query.isActive:
        if full.is_set():
            query.stop()
            break
        query.awaitTermination(poll_seconds)
    query.awaitTermination()
    return query


def read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """Rows appended so far to a sink folder (empty with ``schema`` when nothing was written)."""
    if not is_folder(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


def latest_per_date(series: DataFrame) -> DataFrame:
    """One row per forecast date of a series table: the latest delivery wins.

    A forecast date can be published more than once (a rerun backtest, a
    redelivered message).  Of the well-formed records of a date, the one with
    the highest topic offset is kept; equal offsets (the same message stored
    twice) fall back to the larger values, so the pick does not depend on the
    row order.  ``deliveries`` counts the well-formed records of the date.
    The max of a struct aggregates partially before the shuffle, so a date
    holding a large share of the messages is combined map-side, not in one task.
    """
    good = series.where(F.col("corrupt").isNull() & F.col("obs_date").isNotNull())
    latest = F.max(F.struct("msg_offset", "avg_actual", "avg_prediction")).alias("__latest")
    per_date = good.groupBy("obs_date").agg(latest, F.count(F.lit(1)).alias("deliveries"))
    return per_date.select(
        "obs_date",
        F.col("__latest.msg_offset").alias("msg_offset"),
        F.col("__latest.avg_actual").alias("avg_actual"),
        F.col("__latest.avg_prediction").alias("avg_prediction"),
        "deliveries",
    )
