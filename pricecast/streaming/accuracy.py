"""Accuracy of published forecasts, kept up to date while messages arrive.

Two states follow the stream: the forecasts seen, so that one delivered again in either encoding counts
once, and a few sums per forecast month.  Neither expires, because a late message counts in the month of its
date however late it is.  Each micro-batch writes the months it changed into a folder of its own, which a
repeated batch overwrites; a month's latest entry is its accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricecast.sources.tables import is_folder
from pricecast.streaming.forecasts import decoded

ACCURACY_SCHEMA = "year int, month int, n bigint, rmse double, bias double"


def _finite(name: str):
    return F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) != float("inf"))


def forecast_accuracy(messages: DataFrame) -> DataFrame:
    """Per month of the forecast date: forecasts, root mean squared error and mean error (prediction less actual).

    ``messages`` is a stream or table with ``msg_offset`` and ``value``.  Messages without a date or with a
    price that is no finite number are left out.  Equal dates and prices are one forecast.
    """
    # A generator keeps the filter from decoding each message again for every condition.
    records = decoded(messages).select(F.inline(F.array(F.struct("obs_date", "avg_actual", "avg_prediction"))))
    once = records.where(F.col("obs_date").isNotNull() & _finite("avg_actual") & _finite("avg_prediction")).dropDuplicates()
    error = F.col("avg_prediction") - F.col("avg_actual")
    return once.groupBy(F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias")
    )


def run_accuracy(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the accuracy table in the folder ``table`` up to date; block until drained when ``available_now``."""

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.coalesce(1).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = forecast_accuracy(messages).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_accuracy(spark: SparkSession, table: str) -> DataFrame:
    """The latest accuracy of every month: ``year, month, n, rmse, bias``."""
    if not is_folder(spark, table):
        return spark.createDataFrame([], ACCURACY_SCHEMA)
    changes = spark.read.schema(f"{ACCURACY_SCHEMA}, batch bigint").parquet(table)
    latest = changes.groupBy("year", "month").agg(F.max_by(F.struct("n", "rmse", "bias"), "batch").alias("latest"))
    return latest.select("year", "month", "latest.*")
