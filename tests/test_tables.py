"""Staged tables leave no shuffle files behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from pricecast.sources import tables


def test_shuffle_files_of_a_staged_table_go_with_the_write(spark, monkeypatch):
    # Garbage collection would hide files that the write leaves.
    monkeypatch.setattr(tables, "release_shuffles", lambda spark: None)
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    rows = spark.range(10_000).groupBy((F.col("id") % 1_000).alias("k")).agg(F.sum("id").alias("total"))
    staged = tables.stage(rows, f"{tables.new_run_dir(spark, 'tables')}/sums")
    until = time.monotonic() + 10
    while disk.getAllFiles().size() > before and time.monotonic() < until:
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= before
    assert staged.agg(F.sum("total")).first()[0] == sum(range(10_000))
