"""Text expressions: case, Unicode white space, quotes and code forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space at either end of a string (tabs and no-break spaces too,
# which Spark's trim leaves in place).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ONLY_SPACE = r"(?U)^\s*$"


def strip(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    """True for null or text made only of Unicode white space."""
    return c.isNull() | c.rlike(_ONLY_SPACE)


def is_upper(c: Column) -> Column:
    """True when the text has a cased letter and equals its own upper case."""
    return (c == F.upper(c)) & (c != F.lower(c))


def normalize_code(c: Column) -> Column:
    """Product code form: upper case, letter O read as digit zero; no stripping."""
    return F.translate(F.upper(c), "O", "0")


def count_char(c: Column, ch: str) -> Column:
    """Occurrences of one character."""
    return (F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))).cast("int")


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Whole-value replacement from a literal dictionary, one pass (no chaining)."""
    if not mapping:
        return c
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    table = F.create_map(*pairs)
    return F.when(c.isin(list(mapping)), F.element_at(table, c)).otherwise(c)


def encode(c: Column, mapping: dict[str, int], default: int) -> Column:
    """Map values to integers, with a default for anything else (nulls too)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(default))
