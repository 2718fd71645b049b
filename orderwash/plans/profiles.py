"""Profiles of the product master and both parsed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.operators import profiling as PR
from orderwash.plans import orders as O
from orderwash.session import cut_lineage
from orderwash.sources import tables as T

LINEAGE = ("file_name", "line_no")


def datasets(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "products": T.product_master(spark, folder),
        "web": cut_lineage(O.web_records(spark, folder)),
        "catalog": cut_lineage(O.catalog_records(spark, folder)),
    }


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of every numeric column."""
    return PR.describe_numeric(datasets(spark, folder), LINEAGE)


def profile_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency of every text column."""
    return PR.describe_text(datasets(spark, folder), LINEAGE)


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Type, rows, nulls and exact distinct count of every column."""
    return PR.completeness(datasets(spark, folder), LINEAGE)


def profile_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The structural, numeric and text profiles in one table, one row per column."""
    ds = datasets(spark, folder)
    base = PR.completeness(ds, LINEAGE)
    num = PR.describe_numeric(ds, LINEAGE)
    txt = PR.describe_text(ds, LINEAGE).withColumnRenamed("count", "_tcount").drop("distinct")
    out = base.join(num, PR.GROUP, "left").join(txt, PR.GROUP, "left")
    return out.select(
        *PR.GROUP, "type", "rows", "nulls", "distinct",
        F.coalesce("count", "_tcount").alias("count"),
        "mean", "std", "variance", "min", "q1", "median", "q3", "max", "top", "freq",
    )
