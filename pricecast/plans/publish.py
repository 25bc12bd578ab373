"""Publishing per-date forecasts as an ordered message topic or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.messages import forecast_message


def forecast_messages(forecasts: DataFrame, double: bool = True) -> DataFrame:
    """``seq, obs_date, value``: one message per forecast row, ascending by date.

    The forecast table has one row per scored date, so numbering it in one
    ordered window is bounded by the calendar, not by the observations.
    """
    order = Window.orderBy("obs_date")
    return forecasts.select(
        (F.row_number().over(order) - 1).cast("bigint").alias("seq"),
        "obs_date",
        forecast_message(double=double).alias("value"),
    )


def publish(messages: DataFrame, target: str, fmt: str = "text", topic: str | None = None, options: dict | None = None) -> None:
    """Write messages in ``seq`` order through a single ordered writer.

    ``fmt="text"`` writes one message per line to the folder ``target``;
    ``fmt="kafka"`` sends unkeyed messages to ``topic`` (``target`` is then
    the bootstrap servers).  One writer keeps the topic order, as a
    single-partition topic requires.
    """
    ordered = messages.repartition(1).sortWithinPartitions("seq")
    if fmt == "kafka":
        (
            ordered.select(F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target)
            .option("topic", topic)
            .options(**(options or {}))
            .save()
        )
    else:
        ordered.select("value").write.mode("overwrite").text(target)
