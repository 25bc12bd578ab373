"""Forecast message codec: rows to JSON text and JSON text back to rows.

A forecast record is the JSON object ``{"Date", "avgAveragePrice",
"avg_prediction"}``.  Publishers may send it plain or double-encoded (a JSON
string whose content is the object); readers accept both.  Decoding runs on
Spark's variant type, so a field that is a JSON number can be told apart from
one that is a string, without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.schema import MESSAGE_ACTUAL_KEY, MESSAGE_DATE_KEY, MESSAGE_PREDICTION_KEY

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _field_type(variant: str, key: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get({variant}, '$.{key}'))")


def _field_text(variant: str, key: str) -> Column:
    return F.expr(f"variant_get({variant}, '$.{key}', 'string')")


def _number_field(variant: str, key: str) -> Column:
    """A JSON number as double; the JSON string "NaN" as NaN; else NULL."""
    kind = _field_type(variant, key)
    text = _field_text(variant, key)
    return (
        F.when(kind.rlike(_NUMERIC_VARIANT), text.cast("double"))
        .when((kind == "STRING") & (text == "NaN"), F.lit(float("nan")))
    )


def _date_field(variant: str, key: str) -> Column:
    """A JSON string in yyyy-MM-dd form as a date; else NULL."""
    text = F.when(_field_type(variant, key) == "STRING", _field_text(variant, key))
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def _whole_json(text: str) -> Column:
    """The text's JSON value as a variant; NULL unless the whole text is exactly one value.

    Spark's parser stops after the first value.  As the first of two items of an array, the text has to
    be complete, and the second item has to follow it.
    """
    pair = f"try_parse_json(concat('[', {text}, ',\"end\"]'))"
    alone = f"variant_get({pair}, '$[1]', 'string') = 'end' and variant_get({pair}, '$[2]') is null"
    return F.expr(f"case when {alone} then variant_get({pair}, '$[0]') end")


def decode_forecasts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``obs_date``, ``avg_actual``, ``avg_prediction`` and ``corrupt``.

    ``text_col`` holds the message text.  When it is a JSON string, its
    content is parsed again.  The result must be a JSON object; otherwise the
    three fields are NULL and ``corrupt`` keeps the text.  Keys match exactly;
    missing keys, JSON null and values of another type give NULL.  Of a key
    that repeats, the last value counts; Spark's setting for this holds for the
    whole session from then on.  A NULL text gives NULL fields and a NULL ``corrupt``.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    outer = "__msg_outer"
    record = "__msg_record"
    parsed = df.withColumn(outer, _whole_json(f"`{text_col}`"))
    parsed = parsed.withColumn(
        record,
        F.when(
            F.expr(f"schema_of_variant({outer})") == "STRING",
            _whole_json(f"variant_get({outer}, '$', 'string')"),
        ).otherwise(F.col(outer)),
    )
    is_object = F.coalesce(F.expr(f"schema_of_variant({record})").startswith("OBJECT"), F.lit(False))
    decoded = parsed.withColumns(
        {
            "obs_date": F.when(is_object, _date_field(record, MESSAGE_DATE_KEY)),
            "avg_actual": F.when(is_object, _number_field(record, MESSAGE_ACTUAL_KEY)),
            "avg_prediction": F.when(is_object, _number_field(record, MESSAGE_PREDICTION_KEY)),
            "corrupt": F.when(F.col(text_col).isNotNull() & ~is_object, F.col(text_col)),
        }
    )
    return decoded.drop(outer, record)


def message_text(value: str | Column = "value") -> Column:
    """Message bytes as UTF-8 text, invalid bytes as replacement characters; NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def _finite_number_literals(json_text: Column) -> Column:
    """Write infinite values as out-of-range JSON numbers.

    ``to_json`` writes NaN and infinities as strings.  NaN keeps its string
    form (readers map the string "NaN" to NaN), but an infinity is written as
    ``±1e400``, which every JSON reader parses back to an infinite double.
    """
    return F.regexp_replace(json_text, r':"(-?)Infinity"', r":${1}1e400")


def plain_forecast_json(date: str = "obs_date", actual: str = "avg_actual", prediction: str = "avg_prediction") -> Column:
    """The forecast record as a JSON object; NULL fields are left out."""
    record = F.struct(
        F.col(date).alias(MESSAGE_DATE_KEY),
        F.col(actual).alias(MESSAGE_ACTUAL_KEY),
        F.col(prediction).alias(MESSAGE_PREDICTION_KEY),
    )
    return _finite_number_literals(F.to_json(record))


def double_encoded(json_text: str | Column) -> Column:
    """A JSON string literal whose content is ``json_text``."""
    j = F.col(json_text) if isinstance(json_text, str) else json_text
    wrapped = F.to_json(F.array(j))
    return wrapped.substr(F.lit(2), F.length(wrapped) - F.lit(2))


def forecast_message(double: bool = True, **cols: str) -> Column:
    """Message text of a forecast row, double-encoded by default."""
    plain = plain_forecast_json(**cols)
    return double_encoded(plain) if double else plain
