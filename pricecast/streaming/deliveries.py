"""Score delivered CSV files as they arrive, and publish the forecasts.

Every micro-batch writes its lines, sums and messages into folders of its own, which a repeated batch
overwrites.  With the checkpoint, every line is scored once however often the stream is restarted.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricecast.functions.columns import is_number
from pricecast.operators.price_model import predict_prices
from pricecast.plans.publish import forecast_messages, publish
from pricecast.schema import CSV_LINE_SCHEMA
from pricecast.sources.csv_lines import parse_lines
from pricecast.sources.tables import is_folder, split_file_path

SCORED_SCHEMA = "line_id bigint, obs_date date, price double, prediction double"
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string, reason string"


def delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of delivered text lines from a folder of Parquet files, or from one file."""
    folder, name = split_file_path(spark, source)
    reader = spark.readStream.schema(CSV_LINE_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _date_sums(scored: DataFrame) -> DataFrame:
    """Per date: how many prices and predictions are numbers, and their sums."""
    parts = []
    for name in ("price", "prediction"):
        value = F.when(is_number(name), F.col(name))
        parts += [F.count(value).alias(f"{name}_n"), F.sum(value).alias(f"{name}_sum")]
    return scored.groupBy("obs_date").agg(*parts)


def run_scoring(
    lines: DataFrame,
    model: PipelineModel,
    out: str,
    checkpoint: str,
    topic: str | None = None,
    servers: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Score the valid lines of a delivery stream with ``model`` and quarantine the others, under the folder ``out``.

    After each batch, the mean price and mean prediction of every date it touched, over all lines so far, are
    published as forecast messages: to ``topic`` at the Kafka ``servers``, or else to the folder ``out``/messages.
    A repeated batch may send messages to a topic again; readers tell redelivered forecasts by their content.
    """

    def score(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_lines(batch).withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
        scored = predict_prices(parsed, model).withColumnRenamed("average_price", "price")
        names = ["line_id", "file_name", "line_no", "line", "reason", "obs_date", "price", "prediction"]
        scored.select(*names, "status").write.mode("overwrite").partitionBy("status").parquet(f"{out}/lines/batch={batch_id}")
        written = spark.read.schema(f"{SCORED_SCHEMA}, status string").parquet(f"{out}/lines/batch={batch_id}")
        _date_sums(written.where("status = 'valid'")).coalesce(1).write.mode("overwrite").parquet(f"{out}/sums/batch={batch_id}")
        sums = spark.read.parquet(f"{out}/sums").where(F.col("batch") <= batch_id)
        touched = sums.where(F.col("batch") == batch_id).select("obs_date")
        means = sums.join(touched, "obs_date", "left_semi").groupBy("obs_date").agg(
            (F.sum("price_sum") / F.nullif(F.sum("price_n"), F.lit(0))).alias("avg_actual"),
            (F.sum("prediction_sum") / F.nullif(F.sum("prediction_n"), F.lit(0))).alias("avg_prediction"),
        )
        if topic:
            publish(forecast_messages(means), servers or "", fmt="kafka", topic=topic)
        else:
            publish(forecast_messages(means), f"{out}/messages/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _read_lines(spark: SparkSession, out: str, schema: str, status: str) -> DataFrame:
    if not is_folder(spark, f"{out}/lines"):
        return spark.createDataFrame([], schema)
    lines = spark.read.schema(f"{schema}, status string, batch bigint").parquet(f"{out}/lines")
    return lines.where(F.col("status") == status).drop("status", "batch")


def read_scored(spark: SparkSession, out: str) -> DataFrame:
    """Scored lines so far: ``line_id, obs_date, price, prediction``."""
    return _read_lines(spark, out, SCORED_SCHEMA, "valid")


def read_quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Invalid lines so far, with their file, line number and reason."""
    return _read_lines(spark, out, QUARANTINE_SCHEMA, "quarantined")
