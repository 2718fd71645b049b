"""Parsing export lines into typed order records.

A data line (not line 1 of its file, not empty) is split on the feed's
separator with double-quote quoting: ``""`` inside quotes is one quote and
separators inside quotes are text.  A line is well formed when it splits into
exactly seven fields with balanced quotes and its ID is an integer; anything
else goes to the quarantine.  Empty fields are null, text keeps its case and
white space, and numbers and dates that do not convert become null.

The splitting is one Java regular expression per line, evaluated inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwash.functions.dates import parse_day_first, parse_month_year_day
from orderwash.functions.numbers import to_int


@dataclass(frozen=True)
class Feed:
    """Layout of one channel's export: separator, field order, field types."""

    name: str
    sep: str
    fields: tuple[str, ...]
    integers: tuple[str, ...]
    date_parser: object

    def field_pattern(self) -> str:
        s = re.escape(self.sep)
        return r'("(?:[^"]|"")*+"|[^' + s + r'"]*+)'

    def line_pattern(self) -> str:
        f = self.field_pattern()
        return "^" + re.escape(self.sep).join([f] * len(self.fields)) + "$"


WEB = Feed(
    name="web",
    sep=";",
    fields=("ID", "INV", "PCODE", "DATE", "CATALOG", "QTY", "CUSTNUM"),
    integers=("ID", "INV", "QTY"),
    date_parser=parse_day_first,
)

CATALOG = Feed(
    name="catalog",
    sep=",",
    fields=("ID", "INV", "DATE", "CATALOG", "PCODE", "QTY", "CUSTNUM"),
    integers=("ID", "INV", "QTY", "CUSTNUM"),
    date_parser=parse_month_year_day,
)

RAW_PREFIX = "_text_"


def unquote(field: Column) -> Column:
    """Strip enclosing quotes, turn ``""`` into ``"``; empty text becomes null."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    text = F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.nullif(text, F.lit(""))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than the header (line 1) and empty lines."""
    return lines.filter((F.col("line_no") != 1) & (F.col("line") != ""))


def split_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Data lines with ``well_formed`` and the unquoted text of every field.

    The split runs once per line: the field array and the field texts are
    produced by generators, which the optimizer does not inline into the
    expressions that use them.
    """
    shape = F.col("line").rlike(feed.line_pattern())
    # with a separator before every field, an empty first field is found like any other
    token = re.escape(feed.sep) + feed.field_pattern()
    parts = F.when(shape, F.regexp_extract_all(F.concat(F.lit(feed.sep), F.col("line")), F.lit(token), 1))
    split = data_lines(lines).select(
        "file_name", "line_no", "line", F.explode(F.array(parts)).alias("_parts")
    )
    texts = F.struct(*[unquote(F.col("_parts")[i]).alias(RAW_PREFIX + name) for i, name in enumerate(feed.fields)])
    out = split.select(
        "file_name", "line_no", "line", F.col("_parts").isNotNull().alias("_shape"), F.inline(F.array(texts))
    )
    ok = F.col("_shape") & to_int(F.col(RAW_PREFIX + "ID")).isNotNull()
    return out.withColumn("well_formed", F.coalesce(ok, F.lit(False))).drop("_shape")


def typed_value(feed: Feed, name: str) -> Column:
    text = F.col(RAW_PREFIX + name)
    if name in feed.integers:
        return to_int(text)
    if name == "DATE":
        return feed.date_parser(text)
    return text


def parse_records(lines: DataFrame, feed: Feed, keep_text: bool = False) -> DataFrame:
    """Typed records of the well-formed lines: file_name, line_no, then the fields."""
    split = split_lines(lines, feed).filter("well_formed")
    cols = [F.col("file_name"), F.col("line_no")]
    cols += [typed_value(feed, n).alias(n) for n in feed.fields]
    if keep_text:
        cols += [F.col(RAW_PREFIX + n) for n in feed.fields]
    return split.select(*cols)


def has_every_field(feed: Feed) -> Column:
    """Whether a record parsed with ``keep_text`` has text in all its fields, valid or not."""
    return reduce(Column.__and__, [F.col(RAW_PREFIX + name).isNotNull() for name in feed.fields])


def malformed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Non-empty data lines that give no record, with the feed's name."""
    return (
        split_lines(lines, feed)
        .filter(~F.col("well_formed"))
        .select(F.lit(feed.name).alias("feed"), "file_name", "line_no", "line")
    )


def invalid_values(lines: DataFrame, feed: Feed) -> DataFrame:
    """Fields of well-formed records whose text is present but converts to null."""
    recs = parse_records(lines, feed, keep_text=True)
    checked = [n for n in feed.fields if n in feed.integers or n == "DATE"]
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(n).alias("field"), F.col(RAW_PREFIX + n).alias("value"), F.col(n).isNull().alias("bad"))
            for n in checked
        ])
    ).alias("f")
    return (
        recs.select("file_name", "line_no", stacked)
        .filter(F.col("f.bad") & F.col("f.value").isNotNull())
        .select(F.lit(feed.name).alias("feed"), "file_name", "line_no", "f.field", "f.value")
    )
