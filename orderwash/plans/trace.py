"""What became of every exported line, so that no order disappears unnoticed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.plans import orders as O
from orderwash.plans.warehouse import CHANNEL_KEYS
from orderwash.session import cut_lineage
from orderwash.sources import parse as P
from orderwash.sources import tables as T

LINE = ["file_name", "line_no"]


def lines_without_record(lines: DataFrame, feed: P.Feed) -> DataFrame:
    """Headers, empty lines and quarantined lines with their fate."""
    is_header = F.col("line_no") == 1
    bare = lines.filter(is_header | (F.col("line") == "")).select(
        *LINE, F.when(is_header, "header").otherwise("empty").alias("fate"))
    return bare.unionByName(P.malformed_lines(lines, feed).select(*LINE, F.lit("quarantined").alias("fate")))


def web_fates(records: DataFrame) -> DataFrame:
    """Fate and source_id of web records parsed with their texts: incomplete ones are dropped, all others stay."""
    stays = P.has_every_field(P.WEB)
    return records.select(*LINE, F.when(stays, "integrated").otherwise("dropped").alias("fate"),
                          F.when(stays, F.col("ID")).alias("source_id"))


def catalog_fates(repaired: DataFrame) -> DataFrame:
    """Fate and source_id of repaired catalog records.

    Incomplete ones are dropped; of equal ones the lowest ID stays, and those
    with a higher ID are merged into it.
    """
    repaired = cut_lineage(repaired.select(*LINE, "ID", *O.CATALOG_FIELDS))
    complete = repaired.dropna(subset=["ID", *O.CATALOG_FIELDS])
    # written first, so that Spark can split the lines of an order that was sent very often
    kept = cut_lineage(complete.groupBy(*O.CATALOG_FIELDS).agg(F.min("ID").alias("source_id")))
    # a null field matches no kept order
    found = repaired.join(kept, O.CATALOG_FIELDS, "left")
    fate = (F.when(F.col("source_id").isNull(), "dropped").when(F.col("source_id") < F.col("ID"), "merged")
        .otherwise("integrated"))
    return found.select(*LINE, fate.alias("fate"), "source_id")


def mark_loaded(fates: DataFrame, facts: DataFrame, channel: int) -> DataFrame:
    """``fates`` with whether the fact table holds the source_id for a channel."""
    loaded = cut_lineage(facts.filter((F.col("sucursal_id") == channel) & F.col("source_id").isNotNull())
        .select("source_id", F.lit(True).alias("loaded")).distinct())
    return fates.join(loaded, "source_id", "left").select(
        *LINE, "fate", "source_id", F.coalesce("loaded", F.lit(False)).alias("loaded"))


def trace_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of both feeds: its fate, the order that holds it, and whether the warehouse has that order."""
    facts = T.warehouse_facts(spark, folder)
    feeds = {
        "web": (P.WEB, T.web_lines(spark, folder), web_fates(O.web_records(spark, folder, keep_text=True))),
        "catalog": (P.CATALOG, O.staged_catalog_lines(T.catalog_lines(spark, folder)),
                    catalog_fates(O.repaired_catalog(O.catalog_records(spark, folder), T.product_master(spark, folder)))),
    }
    web, catalog = (
        mark_loaded(lines_without_record(lines, feed).unionByName(fates, allowMissingColumns=True), facts, CHANNEL_KEYS[name.upper()])
        .select(F.lit(name).alias("feed"), "*") for name, (feed, lines, fates) in feeds.items())
    return web.unionByName(catalog)
