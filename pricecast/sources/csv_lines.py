"""Validate delivered observation CSV files line by line.

Deliveries arrive as text lines (``file_name, line_no, line``).  Each line is
cleaned (byte-order mark and trailing carriage return removed), blank and
header lines are skipped, fields are split at commas outside double quotes,
and every field is checked against the fixed observation schema.  Valid
lines become typed rows; the others are quarantined with a reason.  All of
it is column expressions, so it runs in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.schema import CSV_HEADER

# Field order of a delivered line and the observation column each one feeds.
CSV_FIELDS = [
    "row_index",
    "obs_date",
    "average_price",
    "total_volume",
    "plu_4046",
    "plu_4225",
    "plu_4770",
    "total_bags",
    "small_bags",
    "large_bags",
    "xlarge_bags",
    "type",
    "year",
    "region",
]
DECIMAL_FIELDS = CSV_FIELDS[2:11]
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_INTEGER = r"^-?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _unquote(field: Column) -> Column:
    """Take the quotes off each quoted part of a field; a doubled quote inside becomes one."""
    return F.regexp_replace(F.regexp_replace(field, r'"((?:[^"]|"")*)"', "$1"), '""', '"')


def _decimal(field: Column) -> Column:
    return F.when(field == "NaN", F.lit(float("nan"))).when(field.rlike(_DECIMAL), field.cast("double"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split and type every data line; adds ``reason`` (NULL for valid lines).

    Output columns: line_id, file_name, line_no, line, reason and the typed
    observation columns (NULL where a line is invalid).
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r$", "")
    cleaned = lines.withColumn("__text", text).where(
        (F.btrim(F.col("__text")) != "") & (F.col("__text") != F.lit(CSV_HEADER))
    )
    parts = F.split(F.col("__text"), _SPLIT_OUTSIDE_QUOTES, -1)
    split = cleaned.withColumn("__f", F.transform(parts, _unquote))
    f = [F.get(F.col("__f"), i) for i in range(len(CSV_FIELDS))]
    checks = [
        (F.size("__f") != len(CSV_FIELDS), "field_count"),
        (~f[1].rlike(_ISO_DATE) | F.try_to_date(f[1], "yyyy-MM-dd").isNull(), "obs_date"),
        ((f[0] != "") & (~f[0].rlike(_INTEGER) | F.expr("try_cast(get(__f, 0) AS BIGINT)").isNull()), "row_index"),
        ((f[12] != "") & (~f[12].rlike(_INTEGER) | F.expr("try_cast(get(__f, 12) AS INT)").isNull()), "year"),
    ]
    for i, name in enumerate(CSV_FIELDS):
        if name in DECIMAL_FIELDS:
            bad = (f[i] != "") & (f[i] != "NaN") & ~f[i].rlike(_DECIMAL)
            checks.append((bad, name))
    reason = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    typed = {
        "row_index": F.expr("try_cast(get(__f, 0) AS BIGINT)"),
        "obs_date": F.try_to_date(f[1], "yyyy-MM-dd"),
        "type": F.nullif(f[11], F.lit("")),
        "year": F.expr("try_cast(get(__f, 12) AS INT)"),
        "region": F.nullif(f[13], F.lit("")),
    }
    for i, name in enumerate(CSV_FIELDS):
        if name in DECIMAL_FIELDS:
            typed[name] = _decimal(f[i])
    out = split.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    out = out.select(
        "line_id", "file_name", "line_no", "line", "reason",
        *[F.when(valid, expr).alias(name) for name, expr in typed.items()],
    )
    return out.select("line_id", "file_name", "line_no", "line", "reason", *CSV_FIELDS)


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed observation rows of the valid lines, keyed by ``line_id``."""
    return parsed.where(F.col("reason").isNull()).select("line_id", *CSV_FIELDS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their file, line number and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line_id", "line", "reason")


def load_deliveries(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse once and write every line under ``out_dir/status=valid|quarantined``.

    One pass writes both outcomes; returns (valid rows, quarantined lines)
    read back from the written folders.
    """
    parsed = parse_lines(lines).withColumn(
        "status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    )
    parsed.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    spark = lines.sparkSession
    written = spark.read.schema(parsed.schema).parquet(out_dir)
    return valid_rows(written.where(F.col("status") == "valid")), quarantine(
        written.where(F.col("status") == "quarantined")
    )
