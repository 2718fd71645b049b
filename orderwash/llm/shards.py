"""Contiguous shards of equal byte size.

Documents keep the order of their ids.  Each range partition sums its sizes,
the totals of the partitions before it give every document its place in the
whole corpus, and the corpus is cut at equal byte targets.  Only one total per
partition and one row per shard go through the driver.

A document's size is the UTF-8 bytes of its text (a missing text has none)
plus one for the separator.  Repeated rows are separate documents; rows
without an id come first.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.llm.frames import partition_id, table, text_or_empty
from orderwash.session import cut_lineage

SHARDS = 16


def _running_totals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, size, rows = partition_id(), 0, 0
    for frame in frames:
        ends = size + frame["size"].cumsum()
        yield frame.assign(part=part, size_before=ends - frame["size"], rows_before=rows + np.arange(len(frame)))
        size, rows = int(ends.iloc[-1]) if len(frame) else size, rows + len(frame)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard for each row of ``docs`` (doc_id, text): doc_id, size, text_crc32, shard and slot.

    A document belongs to the shard in whose byte range its first byte lies, so
    a shard is off its target by less than one document at either end.  ``slot``
    counts the documents of a shard from 0, in id order.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"),
                        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = cut_lineage(sized.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(
        _running_totals,
        f"doc_id {id_type}, size long, text_crc32 long, part int, size_before long, rows_before long"))
    totals = rows.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("part").collect()
    size, n, before = 0, 0, []
    for total in totals:
        before.append((total.part, size, n))
        size, n = size + total["size"], n + total.n
    starts = spark.createDataFrame(before, "part int, part_size long, part_rows long")
    # exact in whole numbers: floor(place * shards / total)
    placed = rows.join(F.broadcast(starts), "part").select(
        "doc_id", "size", "text_crc32",
        F.expr(f"cast((cast(part_size + size_before as decimal(28, 0)) * {shards}) div {max(size, 1)} as int)").alias("shard"),
        (F.col("part_rows") + F.col("rows_before")).alias("place"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in 16 shards; law names what the shards hold equal, grown_shard has no meaning for it."""
    return assign_shards(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
