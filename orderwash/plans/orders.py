"""From raw export lines to integrated orders, by the scheduled job's rules.

``web_records`` / ``catalog_records`` parse the feeds; ``clean_web`` and
``clean_catalog`` repair them; ``enrich_catalog`` swaps catalog customer
numbers for web names; ``integrate`` unions and renumbers.  The building
blocks take DataFrames; the functions named after a job take
``(spark, folder)``, read the inputs from that folder and return the job's
result.  Rows keep their ``file_name`` and ``line_no`` lineage internally, as
a total order for ties; public results drop them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.functions.text import normalize_code, recode, strip
from orderwash.operators.cleaning import (
    apply_mapping,
    impute_by_group,
    repair_singletons,
    snap_codes,
    snap_labels,
    unify_names,
)
from orderwash.operators.relational import assign_ids, dedupe_ignoring, first_per_key
from orderwash.session import cut_lineage, new_work_dir, settle
from orderwash.sources import lines as L
from orderwash.sources import parse as P
from orderwash.sources import tables as T
from orderwash.sources.csvio import write_csv

log = logging.getLogger(__name__)

WEB_COLUMNS = ["ID", "INV", "PCODE", "DATE", "CATALOG", "QTY", "CUSTNUM", "ORIGEN"]
CATALOG_COLUMNS = ["ID", "INV", "DATE", "CATALOG", "PCODE", "QTY", "CUSTNUM", "ORIGEN"]
INTEGRATED_COLUMNS = ["ID", "INV", "PCODE", "DATE", "CATALOG", "QTY", "CUSTNUM", "ORIGEN", "source_id"]
# Catalog records that are equal in these are one order.
CATALOG_FIELDS = ["INV", "DATE", "CATALOG", "PCODE", "QTY", "CUSTNUM"]
FIRST_SEEN = ["ID", "file_name", "line_no"]

# Whole-value corrections of catalog categories, applied before counting.
CATEGORY_CORRECTIONS = {
    "PRTS": "PETS",
    "PATS": "PETS",
    "PEST": "PETS",
    "TOSY": "TOYS",
    "GARDNING": "GARDENING",
    "SOFTWARS": "SOFTWARE",
}
WEB_FREQUENT_ABOVE = 50
CATALOG_FREQUENT_ABOVE = 100
SNAP_CUTOFF = 60.0
NAME_CUTOFF = 85.0


# ---------------------------------------------------------------- parsing


def staged_catalog_lines(lines: DataFrame) -> DataFrame:
    """Catalog lines with the broken quote pattern repaired."""
    return L.repair_quotes(lines)


def web_records(spark: SparkSession, folder: str, keep_text: bool = False) -> DataFrame:
    return P.parse_records(T.web_lines(spark, folder), P.WEB, keep_text=keep_text)


def catalog_records(spark: SparkSession, folder: str, keep_text: bool = False) -> DataFrame:
    return P.parse_records(staged_catalog_lines(T.catalog_lines(spark, folder)), P.CATALOG, keep_text=keep_text)


def complete_web_records(spark: SparkSession, folder: str) -> DataFrame:
    """Web records with no empty field (an invalid but present date stays, as null)."""
    recs = web_records(spark, folder, keep_text=True)
    return recs.filter(P.has_every_field(P.WEB)).drop(*[P.RAW_PREFIX + n for n in P.WEB.fields])


# ---------------------------------------------------------------- cleaning


def snap_product_codes(df: DataFrame, master: DataFrame | None) -> DataFrame:
    """Normalise PCODE; with a master, replace unknown codes by their best match at 60."""
    df = df.withColumn("PCODE", normalize_code(F.col("PCODE")))
    if master is None:
        return df
    mapping = snap_codes(df.select(F.col("PCODE").alias("code")), master, SNAP_CUTOFF)
    return apply_mapping(df, "PCODE", mapping.filter(F.col("snapped") != F.col("code")), "code", "snapped")


def snap_categories(df: DataFrame, min_count: int) -> DataFrame:
    mapping = snap_labels(df.select("CATALOG"), "CATALOG", min_count, SNAP_CUTOFF, below_cutoff=False)
    changed = mapping.filter(F.col("snapped") != F.col("label"))
    return apply_mapping(df, "CATALOG", changed, "label", "snapped")


def clean_web(records: DataFrame, master: DataFrame | None) -> DataFrame:
    """Scheduled-job cleaning of complete web records (keeps file_name, line_no)."""
    records = cut_lineage(records)
    unified = unify_names(records, "CUSTNUM", "INV", FIRST_SEEN, NAME_CUTOFF).drop("_leader")
    unified = cut_lineage(unified.withColumn("CATALOG", strip(F.upper(F.col("CATALOG")))))
    snapped = snap_categories(unified, WEB_FREQUENT_ABOVE)
    coded = snap_product_codes(snapped, master)
    return coded.withColumn("ORIGEN", F.lit("WEB")).select(*WEB_COLUMNS, "file_name", "line_no")


def catalog_code_and_category_steps(records: DataFrame, master: DataFrame | None) -> DataFrame:
    """Codes normalised and snapped; categories upper-cased, stripped, corrected, snapped."""
    coded = snap_product_codes(cut_lineage(records), master)
    cat = F.col("CATALOG")
    fixed = coded.withColumn("CATALOG", F.when(cat.isNotNull(), recode(strip(F.upper(cat)), CATEGORY_CORRECTIONS)))
    fixed = cut_lineage(fixed)
    return snap_categories(fixed, CATALOG_FREQUENT_ABOVE)


def repaired_catalog(records: DataFrame, master: DataFrame | None) -> DataFrame:
    """Catalog records with all values repaired, before equal ones are collapsed and incomplete ones dropped."""
    steps = catalog_code_and_category_steps(records, master)
    filled = cut_lineage(impute_by_group(steps, "CATALOG", "PCODE", "mode"))
    return repair_singletons(filled, "CUSTNUM", "INV", FIRST_SEEN, fallback="keep")


def clean_catalog(records: DataFrame, master: DataFrame | None) -> DataFrame:
    """Scheduled-job cleaning of catalog records (keeps file_name, line_no)."""
    deduped = dedupe_ignoring(repaired_catalog(records, master), "ID", CATALOG_FIELDS, FIRST_SEEN,
                              carry=["file_name", "line_no"]).drop("copies")
    complete = deduped.dropna(subset=["ID", *CATALOG_FIELDS])
    return complete.withColumn("ORIGEN", F.lit("CATALOG")).select(*CATALOG_COLUMNS, "file_name", "line_no")


def web_name_per_account(web: DataFrame) -> DataFrame:
    """For each web INV, CUSTNUM of its lowest-ID row (null INV or CUSTNUM ignored)."""
    rows = web.filter(F.col("INV").isNotNull() & F.col("CUSTNUM").isNotNull())
    return first_per_key(rows, ["INV"], FIRST_SEEN, ["CUSTNUM"])


def enrich_catalog(catalog: DataFrame, web: DataFrame) -> DataFrame:
    """Catalog CUSTNUM matched to a web INV becomes that account's name; others become text."""
    # written first, so that Spark can split the lines of an account that many share
    names = cut_lineage(web_name_per_account(web).select(F.col("INV").alias("_acct"), F.col("CUSTNUM").alias("_name")))
    joined = catalog.join(names, catalog["CUSTNUM"] == names["_acct"], "left")
    return joined.withColumn("CUSTNUM", F.coalesce(F.col("_name"), F.col("CUSTNUM").cast("string"))).select(
        *CATALOG_COLUMNS, "file_name", "line_no"
    )


def integrate(web: DataFrame, catalog: DataFrame) -> DataFrame:
    """Union by name, web first, the feed ID moved to source_id, ID renumbered 1..N."""
    w = web.withColumn("_rank", F.lit(0))
    c = catalog.withColumn("_rank", F.lit(1))
    both = w.unionByName(c).withColumnRenamed("ID", "source_id")
    numbered = assign_ids(both, ["_rank", "source_id", "file_name", "line_no"], name="ID")
    return numbered.select(*INTEGRATED_COLUMNS, "file_name", "line_no")


# ---------------------------------------------------------------- jobs by folder


def _master(spark: SparkSession, folder: str) -> DataFrame:
    return T.product_master(spark, folder)


def cleaned_web(spark: SparkSession, folder: str) -> DataFrame:
    return clean_web(complete_web_records(spark, folder), _master(spark, folder))


def cleaned_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return clean_catalog(catalog_records(spark, folder), _master(spark, folder))


def _feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    web = settle(lambda: cleaned_web(spark, folder))
    return web, enrich_catalog(cleaned_catalog(spark, folder), web)


def integrated(spark: SparkSession, folder: str) -> DataFrame:
    return integrate(*_feeds(spark, folder))


def combined(spark: SparkSession, folder: str) -> DataFrame:
    """Both cleaned feeds without a common number, for reports that need none."""
    web, catalog = _feeds(spark, folder)
    return web.unionByName(catalog)


def parse_web_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed web records, the header's mislabelled columns put right."""
    return web_records(spark, folder)


def parse_catalog_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalog records from the repaired lines."""
    return catalog_records(spark, folder)


def staged(orders: DataFrame, name: str) -> DataFrame:
    """``orders``, also written with a header as new CSV files in the work folder."""
    orders = cut_lineage(orders)
    path = new_work_dir(orders.sparkSession, name) + "/orders"
    write_csv(orders, path)
    log.info("staged %s in %s", name, path)
    return orders


def clean_web_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Web order lines with unified names and snapped categories and codes; staged for the next steps."""
    return staged(cleaned_web(spark, folder).select(*WEB_COLUMNS), "clean_web_orders")


def clean_catalog_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog order lines: snapped, imputed, repaired, deduplicated, complete; staged for the next steps."""
    return staged(cleaned_catalog(spark, folder).select(*CATALOG_COLUMNS), "clean_catalog_orders")


def clean_without_master(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog cleaning with no product master: codes are normalised, never snapped."""
    log.warning("product master missing: product codes are normalised but not snapped")
    return clean_catalog(catalog_records(spark, folder), None).select(*CATALOG_COLUMNS)


def enrich_catalog_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog orders whose customer numbers name a web account carry that name."""
    web = cut_lineage(cleaned_web(spark, folder))
    return staged(enrich_catalog(cleaned_catalog(spark, folder), web).select(*CATALOG_COLUMNS), "enrich_catalog_customers")


def integrate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Both cleaned feeds in one table, numbered 1..N, web first; also written as CSV with a header."""
    return staged(integrated(spark, folder).select(*INTEGRATED_COLUMNS), "integrate_orders")
