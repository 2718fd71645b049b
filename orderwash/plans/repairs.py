"""Review tables of the catalog repairs: imputation, customer numbers, dedupe, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.functions.text import is_blank
from orderwash.operators import cleaning as C
from orderwash.operators.relational import dedupe_ignoring, singleton_values
from orderwash.plans import orders as O
from orderwash.session import cut_lineage
from orderwash.sources import parse as P
from orderwash.sources import tables as T


def _after_code_and_category_steps(spark: SparkSession, folder: str) -> DataFrame:
    recs = O.catalog_records(spark, folder)
    return cut_lineage(O.catalog_code_and_category_steps(recs, T.product_master(spark, folder)))


def _imputed(spark: SparkSession, folder: str, strategy: str) -> DataFrame:
    steps = _after_code_and_category_steps(spark, folder)
    filled = C.impute_by_group(steps.withColumn("_was", F.col("CATALOG")), "CATALOG", "PCODE",
                               strategy, order_by=O.FIRST_SEEN)
    return filled.filter(F.col("_was").isNull()).select(
        "file_name", "line_no", "ID", "PCODE", F.col("CATALOG").alias("filled")
    )


def impute_category_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Missing catalog categories filled with their code's most common category."""
    return _imputed(spark, folder, "mode")


def impute_category_first(spark: SparkSession, folder: str) -> DataFrame:
    """Missing catalog categories filled with their code's first recorded category."""
    return _imputed(spark, folder, "first")


def singleton_customer_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog customer numbers held by exactly one record of the feed."""
    recs = cut_lineage(O.catalog_records(spark, folder))
    singles = singleton_values(recs, "CUSTNUM")
    return recs.join(singles, "CUSTNUM").select("CUSTNUM", "ID", "INV", "file_name", "line_no")


def _singleton_repairs(spark: SparkSession, folder: str, fallback: str) -> DataFrame:
    recs = cut_lineage(O.catalog_records(spark, folder))
    out = C.singleton_repairs(recs, "CUSTNUM", "INV", O.FIRST_SEEN, fallback=fallback)
    return out.filter("_singleton").select(
        "file_name", "line_no", "ID", "INV", F.col("_before").alias("before"), F.col("CUSTNUM").alias("after")
    )


def repair_singleton_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Singleton customer numbers replaced by their invoice's donor, kept without one."""
    return _singleton_repairs(spark, folder, "keep")


def repair_singleton_customers_nulling(spark: SparkSession, folder: str) -> DataFrame:
    """Singleton customer numbers replaced by their invoice's donor, null without one."""
    return _singleton_repairs(spark, folder, "null")


def customer_number_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog records whose customer number the nulling repair changed (null-safe)."""
    rows = _singleton_repairs(spark, folder, "null")
    return rows.filter(~F.col("before").eqNullSafe(F.col("after")))


def dedupe_catalog_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog records equal in every field but ID, collapsed to the lowest ID."""
    recs = O.catalog_records(spark, folder)
    fields = ["INV", "DATE", "CATALOG", "PCODE", "QTY", "CUSTNUM"]
    return dedupe_ignoring(recs, "ID", fields, O.FIRST_SEEN)


def _missing(recs: DataFrame, feed: P.Feed) -> DataFrame:
    checks = []
    for n in feed.fields:
        c = F.col(n)
        gap = c.isNull() if n in feed.integers or n == "DATE" else is_blank(c)
        checks.append(F.when(gap, F.lit(n)))
    fields = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return recs.select(F.lit(feed.name).alias("feed"), "file_name", "line_no", "ID", fields.alias("fields")).filter(
        F.size("fields") > 0
    )


def missing_value_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records of both feeds with a null or blank field, naming the fields."""
    web = _missing(O.web_records(spark, folder), P.WEB)
    cat = _missing(O.catalog_records(spark, folder), P.CATALOG)
    return web.unionByName(cat)
