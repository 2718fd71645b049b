"""Column profiles of a table: structure, nulls, cardinality, numbers and text.

Columns are unpivoted into ``(dataset, column, value)`` rows once, and every
statistic is a grouped aggregation over that long table, so all columns of all
datasets are profiled in the same few passes.  Exact quartiles use global
ranks: distinct values with their counts are range-partitioned in order, and
running sums give each value its span of ranks; the quartile positions are
then looked up with a join.  No column's values are gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, ShortType, StringType, ByteType

from orderwash.session import cut_lineage

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
GROUP = ["dataset", "column"]


def is_numeric(kind) -> bool:
    return isinstance(kind, (ByteType, ShortType, IntegerType, LongType, DecimalType))


def is_text(kind) -> bool:
    return isinstance(kind, StringType)


def columns_of(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    test = {"numeric": is_numeric, "text": is_text, "all": lambda k: True}[kind]
    return [f.name for f in df.schema.fields if f.name not in exclude and test(f.dataType)]


def unpivot(df: DataFrame, dataset: str, cols: Sequence[str], as_type: str) -> DataFrame:
    """Long rows ``dataset, column, value`` (value cast to ``as_type``)."""
    if not cols:
        return None
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(as_type).alias("value")) for c in cols
    ])).alias("cell")
    return df.select(F.lit(dataset).alias("dataset"), cells).select("dataset", "cell.column", "cell.value")


def _union(parts: list[DataFrame]) -> DataFrame:
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rank_spans(counts: DataFrame, keys: Sequence[str], value: str, weight: str, partitions: int) -> DataFrame:
    """For weighted rows sorted by ``keys + value``, the 0-based rank span of each row in its key group."""
    order = [*keys, value]
    tagged = cut_lineage(
        counts.repartitionByRange(partitions, *order).withColumn("_part", F.spark_partition_id())
    )
    totals = tagged.groupBy("_part").agg(F.sum(weight).alias("_tot"))
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_tot").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_off")
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    cum = tagged.join(F.broadcast(offsets), "_part").withColumn("_end", F.col("_off") + F.sum(weight).over(local))
    starts = cum.groupBy(*keys).agg(F.min(F.col("_end") - F.col(weight)).alias("_gstart"))
    return cum.join(starts, list(keys)).select(
        *keys, value, weight,
        (F.col("_end") - F.col(weight) - F.col("_gstart")).alias("_lo"),
        (F.col("_end") - F.col("_gstart") - 1).alias("_hi"),
    )


def exact_quantiles(long: DataFrame, probs: Sequence[tuple[str, float]] = QUARTILES,
                    partitions: int | None = None) -> DataFrame:
    """Linear-interpolation quantiles at position (n-1)p of the non-null values per group."""
    spark = long.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = long.filter(F.col("value").isNotNull())
    counts = vals.groupBy(*GROUP, "value").agg(F.count(F.lit(1)).alias("_w"))
    spans = rank_spans(counts, GROUP, "value", "_w", n_parts)
    sizes = counts.groupBy(*GROUP).agg(F.sum("_w").alias("_n"))
    targets = sizes.select(
        *GROUP, F.explode(F.array(*[
            F.struct(F.lit(name).alias("_q"), ((F.col("_n") - 1) * F.lit(p)).alias("_h")) for name, p in probs
        ])).alias("t")
    ).select(*GROUP, "t._q", "t._h")
    targets = targets.withColumn("_pos", F.explode(F.array_distinct(F.array(
        F.floor("_h").cast("bigint"), F.ceil("_h").cast("bigint")))))
    hits = spans.join(targets, GROUP).filter(
        (F.col("_pos") >= F.col("_lo")) & (F.col("_pos") <= F.col("_hi"))
    )
    per_q = hits.groupBy(*GROUP, "_q", "_h").agg(
        F.min_by("value", "_pos").alias("_vlo"), F.max_by("value", "_pos").alias("_vhi")
    ).withColumn(
        "_val", F.col("_vlo") + (F.col("_h") - F.floor("_h")) * (F.col("_vhi") - F.col("_vlo"))
    )
    return per_q.groupBy(*GROUP).pivot("_q", [name for name, _ in probs]).agg(F.first("_val"))


def describe_numeric(datasets: dict[str, DataFrame], exclude: Sequence[str] = ()) -> DataFrame:
    """count, mean, std, variance, min, q1, median, q3, max per numeric column."""
    long = _union([unpivot(df, name, columns_of(df, "numeric", exclude), "double") for name, df in datasets.items()])
    long = cut_lineage(long)
    stats = long.groupBy(*GROUP).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.var_samp("value").alias("variance"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    quarts = exact_quantiles(long)
    return stats.join(quarts, GROUP, "left").select(
        *GROUP, "count", "mean", "std", "variance", "min", "q1", "median", "q3", "max"
    )


def describe_text(datasets: dict[str, DataFrame], exclude: Sequence[str] = ()) -> DataFrame:
    """count, distinct, top (smallest on ties) and freq per text column."""
    long = _union([unpivot(df, name, columns_of(df, "text", exclude), "string") for name, df in datasets.items()])
    per_value = long.filter(F.col("value").isNotNull()).groupBy(*GROUP, "value").agg(F.count(F.lit(1)).alias("_n"))
    summary = per_value.groupBy(*GROUP).agg(
        F.sum("_n").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min_by("value", F.struct(-F.col("_n"), F.col("value"))).alias("top"),
        F.max("_n").alias("freq"),
    )
    cols = [(name, c) for name, df in datasets.items() for c in columns_of(df, "text", exclude)]
    spark = next(iter(datasets.values())).sparkSession
    grid = spark.createDataFrame(cols, "dataset string, column string")
    return grid.join(summary, GROUP, "left").select(
        *GROUP, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"), "top", "freq",
    )


def completeness(datasets: dict[str, DataFrame], exclude: Sequence[str] = ()) -> DataFrame:
    """type, rows, nulls and exact distinct count per column."""
    spark = next(iter(datasets.values())).sparkSession
    types = [(name, f.name, f.dataType.simpleString()) for name, df in datasets.items()
             for f in df.schema.fields if f.name not in exclude]
    grid = spark.createDataFrame(types, "dataset string, column string, type string")
    long = _union([unpivot(df, name, columns_of(df, "all", exclude), "string") for name, df in datasets.items()])
    per_value = long.groupBy(*GROUP, "value").agg(F.count(F.lit(1)).alias("_n"))
    summary = per_value.groupBy(*GROUP).agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct"),
    )
    rows = _union([df.select(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("_rows")) for name, df in datasets.items()])
    return grid.join(rows, "dataset").join(summary, GROUP, "left").select(
        *GROUP, "type", F.col("_rows").cast("bigint").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
    )
