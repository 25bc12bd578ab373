"""Published forecasts checked against the prices that deliveries report later.

Forecasts and deliveries are two streams that may run at any pace.  Every micro-batch writes what it adds into a
folder of its own, which a repeated batch overwrites: forecasts with their lowest offset, and sums of prices
per date.  What is settled follows from these at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricecast.operators.outliers import Fences, inside_fences
from pricecast.sources.csv_lines import parse_lines, valid_rows
from pricecast.sources.tables import is_folder
from pricecast.streaming.forecasts import decoded

FORECAST_SCHEMA = "obs_date date, forecast double, placed bigint"
PRICE_SCHEMA = "obs_date date, n bigint, total double"


def _run(stream: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()
    if available_now:
        query.awaitTermination()
    return query


def _forecasts(rows: DataFrame) -> DataFrame:
    """Equal forecasts of a date as one, placed where it came first."""
    return rows.groupBy("obs_date", "forecast").agg(F.min("placed").alias("placed"))


def follow_forecasts(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Note the forecasts of a message stream under ``table``; those without a date or a finite prediction are left out."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = decoded(batch).select(F.inline(F.array(F.struct("obs_date", F.col("avg_prediction").alias("forecast"), F.col("msg_offset").alias("placed")))))
        good = rows.where("obs_date is not null and forecast is not null and not isnan(forecast)").where(F.abs("forecast") != float("inf"))
        _forecasts(good).write.mode("overwrite").parquet(f"{table}/forecasts/batch={batch_id}")

    return _run(messages, write, checkpoint, available_now)


def follow_prices(lines: DataFrame, fences: Fences, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Note the prices of a delivery stream under ``table``: those of valid lines, within the fences."""

    def write(batch: DataFrame, batch_id: int) -> None:
        prices = valid_rows(parse_lines(batch)).where(inside_fences("average_price", fences))
        sums = prices.groupBy("obs_date").agg(F.count(F.lit(1)).alias("n"), F.sum("average_price").alias("total"))
        sums.write.mode("overwrite").parquet(f"{table}/prices/batch={batch_id}")

    return _run(lines, write, checkpoint, available_now)


def settled_forecasts(spark: SparkSession, table: str) -> DataFrame:
    """Every date with a forecast, as of now: ``obs_date, forecast, n, avg_actual, error``.

    The forecast placed last stands; delivering an old one again does not bring it back.  ``n`` prices of the date have been
    delivered; without any, the date is open and ``avg_actual`` and ``error`` are NULL.
    """

    def read(name: str, schema: str) -> DataFrame:
        path = f"{table}/{name}"
        return spark.read.schema(schema).parquet(path).drop("batch") if is_folder(spark, path) else spark.createDataFrame([], schema)

    standing = _forecasts(read("forecasts", FORECAST_SCHEMA)).groupBy("obs_date").agg(F.max_by("forecast", "placed").alias("forecast"))
    prices = read("prices", PRICE_SCHEMA).groupBy("obs_date").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    both = standing.join(prices, "obs_date", "left").withColumn("avg_actual", F.col("total") / F.col("n"))
    return both.select("obs_date", "forecast", F.coalesce("n", F.lit(0)).alias("n"), "avg_actual", (F.col("forecast") - F.col("avg_actual")).alias("error"))
