"""Column expressions used across operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from category labels: ASCII white space and the
# no-break space that some exports carry.
CATEGORY_TRIM_CHARS = " \t\n\r\f\u000b\u00a0"


def normalized_category(col: str | Column) -> Column:
    """Category label trimmed of white space and lower-cased; '' when blank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(CATEGORY_TRIM_CHARS)))


def category_or_null(col: str | Column) -> Column:
    """Normalized category, with blank labels turned into NULL."""
    return F.nullif(normalized_category(col), F.lit(""))


def is_number(col: str | Column) -> Column:
    """True when the double value is neither NULL nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def keyed_train_flag(key: str | Column, seed: int = 42, train_pct: int = 80) -> Column:
    """Reproducible train/eval assignment from a row key.

    The md5 of ``'<seed>:<key>'`` is read as an unsigned 32-bit number from
    its first eight hex digits; a row is in train when that number mod 100 is
    below ``train_pct``.  It depends only on the key, so it repeats on any
    cluster and any partitioning, and repeated rows fall on the same side.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return bucket < F.lit(train_pct)


def pct_half_up(part: str, whole: str, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded half-up to ``digits`` decimals, exactly.

    ``part`` and ``whole`` name integer count columns.  Integer division
    avoids the double rounding of a floating-point quotient; a zero or NULL
    whole gives NULL.
    """
    scale = 10**digits
    return F.expr(
        f"CASE WHEN `{whole}` > 0 THEN "
        f"CAST((2 * {100 * scale} * `{part}` + `{whole}`) div (2 * `{whole}`) AS DOUBLE) / {float(scale)} END"
    )


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of the calendar month (year, month)."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.make_date(y, m, F.lit(1))
