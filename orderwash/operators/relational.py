"""Grouping, deduplication, first/last-per-key and id assignment.

Row order is part of the meaning of many cleaning rules (keep first, tie
breaks, generated ids), so every operator that depends on it takes explicit
ordering columns instead of relying on the physical order of the data.  All of
them are partial-plus-final aggregations or joins; none gathers a group into
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwash.session import cut_lineage


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def order_struct(cols: Sequence[str | Column]) -> Column:
    return F.struct(*_cols(cols))


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequency of each non-null value."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def frequent_values(df: DataFrame, col: str, min_count: int) -> DataFrame:
    """Values held by strictly more than ``min_count`` rows."""
    return value_counts(df, col).filter(F.col("n") > min_count)


def singleton_values(df: DataFrame, col: str) -> DataFrame:
    """Values held by exactly one row."""
    return value_counts(df, col).filter(F.col("n") == 1).select(col)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                  values: Sequence[str]) -> DataFrame:
    """For each key, the ``values`` of its first row by ``order_by``."""
    ordered = F.struct(*_cols(order_by), *[F.col(v) for v in values])
    picked = F.min(ordered).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_first")[v].alias(v) for v in values])


def group_mode(df: DataFrame, key: str, col: str, out: str = "mode") -> DataFrame:
    """Most frequent non-null ``col`` per non-null ``key``; the smallest value wins ties."""
    counts = (
        df.filter(F.col(key).isNotNull() & F.col(col).isNotNull())
        .groupBy(key, col).agg(F.count(F.lit(1)).alias("_n"))
    )
    return counts.groupBy(key).agg(F.min_by(F.col(col), F.struct(-F.col("_n"), F.col(col))).alias(out))


def group_most_common(df: DataFrame, key: str, col: str, order_by: Sequence[str | Column],
                      out: str = "most_common") -> DataFrame:
    """Most frequent non-null ``col`` per non-null ``key``; the first seen wins ties."""
    counts = (
        df.filter(F.col(key).isNotNull() & F.col(col).isNotNull())
        .groupBy(key, col)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(order_struct(order_by)).alias("_first"))
    )
    return counts.groupBy(key).agg(
        F.min_by(F.col(col), F.struct(-F.col("_n"), F.col("_first"))).alias(out)
    )


def longest_per_group(df: DataFrame, key: str, col: str, order_by: Sequence[str | Column],
                      out: str = "longest") -> DataFrame:
    """Longest non-null ``col`` per ``key`` in characters; the first seen wins ties."""
    firsts = (
        df.filter(F.col(col).isNotNull())
        .groupBy(key, col).agg(F.min(order_struct(order_by)).alias("_first"))
    )
    return firsts.groupBy(key).agg(
        F.min_by(F.col(col), F.struct(-F.length(col), F.col("_first"))).alias(out)
    )


def dedupe_ignoring(df: DataFrame, id_col: str, fields: Sequence[str],
                    order_by: Sequence[str | Column], carry: Sequence[str] = ()) -> DataFrame:
    """One row per group of rows equal on ``fields`` (nulls equal), keeping the first.

    ``carry`` columns are taken from the kept row; ``copies`` counts the group.
    """
    first = F.min(F.struct(*_cols(order_by), F.col(id_col).alias("_id"),
                           *[F.col(c).alias("_c_" + c) for c in carry]))
    grouped = df.groupBy(*fields).agg(first.alias("_k"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        F.col("_k._id").alias(id_col), *fields,
        *[F.col("_k._c_" + c).alias(c) for c in carry], "copies",
    )


def conflicting_groups(df: DataFrame, key: str, col: str) -> DataFrame:
    """Keys with more than one distinct non-null value, with the sorted values."""
    distinct = df.filter(F.col(key).isNotNull() & F.col(col).isNotNull()).select(key, col).distinct()
    return (
        distinct.groupBy(key)
        .agg(F.sort_array(F.collect_list(col)).alias("values"), F.count(F.lit(1)).alias("n_values"))
        .filter(F.col("n_values") > 1)
    )


def assign_ids(df: DataFrame, order_by: Sequence[str | Column], name: str = "ID",
               start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Gapless ids ``start, start+1, ...`` in ``order_by`` order, as the first column.

    The rows are range-partitioned and sorted on the ordering columns, and each
    row records its partition and position in it before being written to the
    checkpoint folder.  The id of a row is then its partition's offset (a
    running sum over the per-partition counts, one small row per partition)
    plus its position.  No window runs over the whole table in one task.  The
    ordering must be total for the ids to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(order_by)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    tagged = cut_lineage(ranged)
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    base = start if isinstance(start, Column) else F.lit(start)
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (base + F.col("_offset") + F.col("_pos")).cast("bigint")
    )
    rest = [c for c in df.columns if c != name]
    return out.select(name, *rest)
