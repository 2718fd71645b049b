"""Exact deduplication by sorting content.

Texts count as equal when they are identical after each run of white space has
become one space.  Rows are range-partitioned and sorted by the first
characters of that text, its SHA-256 and the row's id.  Spark samples the
splitters, its sort spills when it must, and as the id is part of the key, a
text with any number of copies spreads over many partitions.  Equal texts are
then neighbours: each task compares every text in full with the one before it,
and only the groups that touch a partition's edge need the other partitions.

A missing text is an empty one.  Of rows that also share the id, one stays.
Rows without an id come last in their group; a group in which no row has an id
keeps one row, with a null keep_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from orderwash.llm.frames import SPACE, partition_id, set_aside, table, text_or_empty
from orderwash.session import cut_lineage

#: White space that is not already one space.
_UNEVEN_SPACE = rf"[\x09-\x0D][{SPACE}]*|\x20[{SPACE}]+"
_LEADING_CHARS = 32
_MARKS = StructType([
    StructField("sha_", StringType()), StructField("part_", IntegerType()), StructField("starts_", BooleanType())])


def _sorted_by_content(docs: DataFrame) -> DataFrame:
    """``docs`` sorted by content, with the normalised text in content_ and its SHA-256 in sha_."""
    content = F.regexp_replace(text_or_empty(), _UNEVEN_SPACE, " ")
    return (docs
        .withColumn("lead_", F.substring(content, 1, _LEADING_CHARS))
        .withColumn("sha_", F.sha2(content, 256))
        .repartitionByRange("lead_", "sha_", F.col("doc_id").asc_nulls_last())
        .sortWithinPartitions("lead_", "sha_", F.col("doc_id").asc_nulls_last())
        .drop("lead_")
        .withColumn("content_", content))


def _opens_group(content: pa.Array, last: str | None) -> np.ndarray:
    """For each text, whether it differs from the one before it; ``last`` came before the first."""
    opens = np.ones(len(content), bool)
    opens[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
    opens[0] = last is None or content[0].as_py() != last
    return opens


def _group_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the smallest id and the size of its group, as far as this partition knows it.

    Only ids are held back until their group ends.
    """
    names = ["doc_id", "keep_id", "group_size", "first", "text_sha256", "part", "at_edge"]
    part, last, held, sha, groups = partition_id(), None, [], "", 0

    def group(at_edge: bool) -> pa.RecordBatch:
        ids = pa.concat_arrays(held)
        n = len(ids)
        return pa.RecordBatch.from_arrays([
            ids, pa.repeat(ids[0], n), pa.repeat(pa.scalar(n, pa.int64()), n), pa.array(np.arange(n) == 0),
            pa.repeat(pa.scalar(sha), n), pa.repeat(pa.scalar(part, pa.int32()), n), pa.repeat(pa.scalar(at_edge), n),
        ], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, content, shas = batch.column("doc_id"), batch.column("content_"), batch.column("sha_")
        starts = np.flatnonzero(_opens_group(content, last))
        last = content[-1].as_py()
        if held:
            held.append(ids[: starts[0] if len(starts) else len(ids)])
        if not len(starts):
            continue
        if held:
            yield group(at_edge=groups == 1)
        # groups that begin and end inside this batch
        sizes = np.diff(starts)
        if whole := int(sizes.sum()):
            a, opening = int(starts[0]), np.repeat(starts[:-1], sizes)
            edge = np.zeros(whole, bool)
            edge[: sizes[0]] = groups == 0
            yield pa.RecordBatch.from_arrays([
                ids[a : a + whole], ids.take(pa.array(opening)), pa.array(np.repeat(sizes, sizes)),
                pa.array(np.arange(a, a + whole) == opening), shas[a : a + whole],
                pa.repeat(pa.scalar(part, pa.int32()), whole), pa.array(edge),
            ], names)
        groups += len(starts)
        held, sha = [ids[int(starts[-1]) :]], shas[int(starts[-1])].as_py()
    if held:
        yield group(at_edge=True)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which of ``docs`` (integer doc_id, text) repeat an earlier text: one row per row of ``docs``.

    Columns: doc_id, keep_id (the smallest id with that text), group_size,
    kept and text_sha256 (of the normalised text).
    """
    rows = cut_lineage(_sorted_by_content(docs.select(F.col("doc_id").cast("long"), "text")).drop("text").mapInArrow(
        _group_rows, "doc_id long, keep_id long, group_size long, first boolean, text_sha256 string, part int, at_edge boolean"))
    # a partition has two groups at its edges, so this holds two rows per partition at most
    merged = (rows.where("at_edge and first").groupBy("text_sha256")
        .agg(F.min("keep_id").alias("keep_all"), F.sum("group_size").alias("size_all"), F.min("part").alias("part_first")))
    return (rows.join(F.broadcast(merged), "text_sha256", "left")
        .select(
            "doc_id",
            F.coalesce("keep_all", "keep_id").alias("keep_id"),
            F.coalesce("size_all", "group_size").alias("group_size"),
            (F.col("first") & (F.col("part") == F.coalesce("part_first", "part"))).alias("kept"),
            "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one with the smallest doc_id; all columns stay as they are."""
    docs, restored = set_aside(docs, "doc_id", "text")
    columns = docs.columns

    def openers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, at_start = partition_id(), None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            opens = _opens_group(batch.column("content_"), last)
            last = batch.column("content_")[-1].as_py()
            rows = np.flatnonzero(opens)
            starts = np.zeros(len(rows), bool)
            if len(rows):
                starts[0], at_start = at_start, False
            kept = batch.select([*columns, "sha_"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(np.full(len(rows), part, np.int32)), pa.array(starts)],
                [*columns, "sha_", "part_", "starts_"])

    ordered = _sorted_by_content(docs)
    schema = StructType([*docs.schema.fields, *_MARKS.fields])
    rows = cut_lineage(ordered.mapInArrow(openers, schema))
    # only the first group of a partition can go on from an earlier one; that is one row per partition
    starts = rows.where("starts_").select("sha_").distinct()
    earliest = rows.join(F.broadcast(starts), "sha_", "left_semi").groupBy("sha_").agg(F.min("part_").alias("earliest_"))
    return (rows.join(F.broadcast(earliest), "sha_", "left")
        .where(F.col("part_") == F.coalesce("earliest_", "part_")).select(*restored))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all ``documents``."""
    return exact_duplicates(table(spark, folder, "documents"))
