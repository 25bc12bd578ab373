"""Explicit schemas and column names shared by the whole package."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Observation export: one row per (week, region, type) measurement.
OBSERVATION_SCHEMA = StructType(
    [
        StructField("row_index", LongType()),
        StructField("obs_date", DateType()),
        StructField("average_price", DoubleType()),
        StructField("total_volume", DoubleType()),
        StructField("plu_4046", DoubleType()),
        StructField("plu_4225", DoubleType()),
        StructField("plu_4770", DoubleType()),
        StructField("total_bags", DoubleType()),
        StructField("small_bags", DoubleType()),
        StructField("large_bags", DoubleType()),
        StructField("xlarge_bags", DoubleType()),
        StructField("type", StringType()),
        StructField("year", IntegerType()),
        StructField("region", StringType()),
    ]
)

# Forecast topic as delivered by the broker: position, broker time, raw bytes.
MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("published_at", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

# Raw CSV deliveries, one row per text line.
CSV_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# The five sales columns the models and the profile use, in feature order.
SALES_COLUMNS = ["total_volume", "plu_4046", "plu_4225", "plu_4770", "total_bags"]

# Numeric model inputs: sales columns, then the calendar parts of the date.
NUMERIC_FEATURES = SALES_COLUMNS + ["year", "month"]

# Full model input: numeric inputs followed by the category indicator.
MODEL_FEATURES = NUMERIC_FEATURES + ["indicator"]

# Season flags, in the order they are appended to the features.
SEASON_COLUMNS = ["spring", "summer", "autumn"]

# Header of a delivered observation CSV file; the first field is a leftover index.
CSV_HEADER = (
    ",Date,AveragePrice,Total Volume,4046,4225,4770,Total Bags,"
    "Small Bags,Large Bags,XLarge Bags,type,year,region"
)

# Message field names written by the forecast publisher.
MESSAGE_DATE_KEY = "Date"
MESSAGE_ACTUAL_KEY = "avgAveragePrice"
MESSAGE_PREDICTION_KEY = "avg_prediction"
