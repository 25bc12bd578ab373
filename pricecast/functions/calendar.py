"""Calendar parts and season flags of a date column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Season boundaries as (first, last) month-day numbers (month * 100 + day),
# inclusive: spring 21 Mar-20 Jun, summer 21 Jun-22 Sep, autumn 23 Sep-20 Dec.
SEASON_RANGES = {
    "spring": (321, 620),
    "summer": (621, 922),
    "autumn": (923, 1220),
}
# Winter runs over the new year: 21 Dec-31 Dec and 1 Jan-19 Mar.  20 March
# belongs to no season.
WINTER_RANGES = ((1221, 1231), (101, 319))


def with_calendar_parts(df: DataFrame, date_col: str = "obs_date", day: bool = False) -> DataFrame:
    """Add (or overwrite) ``year`` and ``month`` of ``date_col``, and ``day`` on request."""
    d = F.col(date_col)
    cols = {"year": F.year(d), "month": F.month(d)}
    if day:
        cols["day"] = F.dayofmonth(d)
    return df.withColumns(cols)


def _month_day(date_col: str) -> Column:
    d = F.col(date_col)
    return F.month(d) * 100 + F.dayofmonth(d)


def season_flag_columns(date_col: str = "obs_date", winter: bool = False) -> dict[str, Column]:
    """0/1 flag columns per season; a NULL date gives zeros."""
    md = _month_day(date_col)
    flags = {
        name: F.coalesce(md.between(lo, hi).cast("int"), F.lit(0))
        for name, (lo, hi) in SEASON_RANGES.items()
    }
    if winter:
        in_winter = md.between(*WINTER_RANGES[0]) | md.between(*WINTER_RANGES[1])
        flags["winter"] = F.coalesce(in_winter.cast("int"), F.lit(0))
    return flags


def with_season_flags(df: DataFrame, date_col: str = "obs_date", winter: bool = False) -> DataFrame:
    """Add the season flags of ``date_col``."""
    return df.withColumns(season_flag_columns(date_col, winter))
