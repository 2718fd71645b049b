"""Date parsing for the two export formats and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web exports: day first, d/M/yyyy with an optional HH:mm:ss time.
_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{2}):(\d{2}):(\d{2}))?$"
# Catalog exports: month / two-digit year / day, then H:mm:ss.
_MONTH_YEAR_DAY = r"^(\d{1,2})/(\d{2})/(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$"


def _part(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i)


def _num(c: Column, pattern: str, i: int, default: int | None = None) -> Column:
    text = _part(c, pattern, i)
    value = F.when(text != "", text.cast("int"))
    return value if default is None else F.coalesce(value, F.lit(default))


def parse_day_first(c: Column) -> Column:
    """``d/M/yyyy[ HH:mm:ss]`` as timestamp_ntz; other text or impossible dates null."""
    p = _DAY_FIRST
    ts = F.try_make_timestamp_ntz(
        _num(c, p, 3), _num(c, p, 2), _num(c, p, 1),
        _num(c, p, 4, 0), _num(c, p, 5, 0), _num(c, p, 6, 0),
    )
    return F.when(c.rlike(p), ts)


def pivot_two_digit_year(yy: Column) -> Column:
    """Years 69-99 are 19xx, 00-68 are 20xx."""
    return F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)


def parse_month_year_day(c: Column) -> Column:
    """``M/yy/d H:mm:ss`` as timestamp_ntz; other text or impossible dates null."""
    p = _MONTH_YEAR_DAY
    ts = F.try_make_timestamp_ntz(
        pivot_two_digit_year(_num(c, p, 2)), _num(c, p, 1), _num(c, p, 3),
        _num(c, p, 4), _num(c, p, 5), _num(c, p, 6),
    )
    return F.when(c.rlike(p), ts)


def date_key(c: Column) -> Column:
    """Integer yyyyMMdd of a date or timestamp."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_from_key(k: Column) -> Column:
    """The calendar date of a yyyyMMdd integer, null when it names no real date."""
    day = F.try_make_timestamp_ntz(
        (k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    ).cast("date")
    return F.when(k.between(1000_01_01, 9999_12_31), day)


def iso_weekday(c: Column) -> Column:
    """Monday is 1, Sunday is 7."""
    return (F.weekday(c) + 1).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """The attributes of the date dimension for a date column."""
    dow = iso_weekday(d)
    return [
        date_key(d).alias("date_id"),
        d.cast("date").alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.dayofmonth(d).cast("int").alias("day"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.quarter(d).cast("int").alias("quarter"),
        dow.isin(6, 7).alias("is_weekend"),
    ]
