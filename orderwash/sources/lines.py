"""Export files as tables of lines ``(file_name, line_no, line)``.

Lines are numbered from 1 within each file, however many tasks read or write
it.  Staged copies go to a new folder, in line order; inputs are never
overwritten.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwash.functions.text import count_char
from orderwash.session import cut_lineage

LINE_COLUMNS = ["file_name", "line_no", "line"]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of lines with columns file_name, line_no, line."""
    return spark.read.parquet(path).select(
        F.col("file_name").cast("string"),
        F.col("line_no").cast("bigint"),
        F.col("line").cast("string"),
    )


def drop_copies(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); rows equal there are copies of one line."""
    return lines.dropDuplicates(["file_name", "line_no"])


def write_staged_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the lines of every ``file_name`` in ``line_no`` order, as text files in a folder of their own.

    Lines are dealt by position, so a file of any size is written by as many
    tasks as it needs, each streaming a range of its lines into one part; the
    numbers of the parts keep their order.
    """
    # without nulls, the writer has no reason to sort the lines of a file again
    named = lines.select(F.coalesce("file_name", F.lit("")).alias("file_name"), "line_no", "line")
    (named.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
        .select("file_name", F.col("line").alias("value"))
        .write.mode(mode).partitionBy("file_name").text(path))


def _numbered(text: DataFrame, file: Column, part: Column) -> DataFrame:
    """Text as read, with the number of each line in its ``file``, whose parts follow each other by ``part``.

    Spark cuts large files into blocks and reads a block's lines in order, so a
    line's number is its place in the block plus the lines of all blocks before
    it.  Only one count per block is gathered for that.
    """
    rows = text.select(
        "*", file.alias("_file"), part.alias("_part"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"))
    keys = ["_file", "_part", "_block"]
    blocks = rows.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("_file").orderBy("_part", "_block")) - F.col("_n")
    shifts = cut_lineage(blocks.select(*keys, (before - F.col("_first") + 1).alias("_shift")))
    return rows.join(shifts, keys).withColumn("line_no", F.col("_row") + F.col("_shift"))


def read_staged_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`write_staged_lines` back as numbered lines."""
    text = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(path)
    location = F.col("_metadata.file_path")
    part = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long")
    return _numbered(text, F.regexp_replace(location, "/[^/]*$", ""), part).select(
        "file_name", "line_no", F.col("value").alias("line"))


def read_line_files(spark: SparkSession, root: str) -> DataFrame:
    """The text files under ``root``, subfolders included, as numbered lines.

    ``file_name`` is the path below ``root``.  Lines end with a line feed, or a
    carriage return and a line feed; the last one may lack it.  Nothing else is
    changed or left out.  Files of any size are read by as many tasks as they
    have blocks.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(root)
    path = F.col("_metadata.file_path")
    numbered = _numbered(text.select("value", "_metadata"), path, F.lit(0))
    # Spark writes blanks and percent signs of a path as %20 and %25, but leaves plus signs
    below = re.sub(r"^\w[\w+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    found = F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B")))
    ended = F.col("value").endswith("\r")
    return numbered.select(
        found.substr(F.instr(found, below) + len(below), F.length(found)).alias("file_name"), "line_no",
        F.when(ended, F.col("value").substr(F.lit(1), F.length("value") - 1)).otherwise(F.col("value")).alias("line"))


def stage_header(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Give line 1 of every file the rows' separator: each ',' becomes ``sep``."""
    return lines.withColumn(
        "line",
        F.when(F.col("line_no") == 1, F.replace("line", F.lit(","), F.lit(sep))).otherwise(
            F.col("line")
        ),
    )


# The catalog exports' known broken quote: a category written `" ,`.
BROKEN_QUOTE = '," ,'
REPAIRED_QUOTE = ',"",'


def repair_quotes(lines: DataFrame, broken: str = BROKEN_QUOTE, fixed: str = REPAIRED_QUOTE) -> DataFrame:
    """Replace every occurrence of the broken pattern by an empty quoted field."""
    return lines.withColumn("line", F.replace("line", F.lit(broken), F.lit(fixed)))


def patch_lines(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Overwrite lines by (file_name, line_no) with hand-written corrections.

    Patches for positions that do not exist are ignored; at most one patch per
    position is used (the smallest text if a position carries several).
    """
    fixes = patches.groupBy("file_name", "line_no").agg(F.min("line").alias("patch"))
    return (
        lines.join(fixes, ["file_name", "line_no"], "left")
        .select("file_name", "line_no", F.coalesce("patch", "line").alias("line"))
    )


def odd_quote_lines(lines: DataFrame) -> DataFrame:
    """Lines whose count of '\"' is odd, with that count."""
    q = count_char(F.col("line"), '"')
    return (
        lines.withColumn("quotes", q)
        .filter((F.col("quotes") % 2) == 1)
        .select("file_name", "line_no", "quotes", "line")
    )
