"""Lenient number parsing for exported text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with an optional all-zero fraction, as the exports write integers.
_INTEGER_TEXT = r"^[0-9]+(\.0+)?$"


def to_int(c: Column) -> Column:
    """``1.00`` becomes 1; fractions, signs, blanks and junk become null."""
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    return F.when(c.rlike(_INTEGER_TEXT), digits.try_cast("bigint"))


def is_integer_text(c: Column) -> Column:
    return c.rlike(_INTEGER_TEXT)
