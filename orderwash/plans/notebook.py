"""The exploratory cleaning rules, composed into one flow.

They differ from the scheduled job's: a broken catalog line is fixed by a
hand-written whole-line patch instead of the pattern repair; web records with
any null are dropped after the casts (so an invalid date drops the record);
customer names are left as written (only reviewed); categories keep their
case, with all-caps spellings matched to a frequent label ignoring case before
the similarity rule, and no literal corrections; missing catalog categories
take the code's first recorded category; a singleton customer number with no
donor becomes null and the record is dropped; there is no dedupe, enrichment
or warehouse load.  The integrated table keeps web names in CUSTNAME and
catalog numbers in CUSTNUM, and is exported as fully quoted CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.functions.text import normalize_code, strip
from orderwash.operators.cleaning import apply_mapping, impute_by_group, match_label_case, repair_singletons
from orderwash.operators.relational import assign_ids
from orderwash.plans.orders import CATALOG_FREQUENT_ABOVE, FIRST_SEEN, SNAP_CUTOFF, WEB_FREQUENT_ABOVE
from orderwash.session import cut_lineage, new_work_dir
from orderwash.sources import csvio
from orderwash.sources import lines as L
from orderwash.sources import parse as P
from orderwash.sources import tables as T

NOTEBOOK_COLUMNS = ["ID", "INV", "PCODE", "DATE", "CATALOG", "QTY", "CUSTNAME", "ORIGEN", "CUSTNUM"]


def keep_case_categories(df: DataFrame, min_count: int) -> DataFrame:
    """Strip categories, then repair rare ones keeping case (see match_label_case)."""
    df = df.withColumn("CATALOG", strip(F.col("CATALOG")))
    mapping = match_label_case(df.select("CATALOG").filter(F.col("CATALOG").isNotNull()), "CATALOG",
                               min_count, SNAP_CUTOFF)
    return apply_mapping(df, "CATALOG", mapping.filter(F.col("snapped") != F.col("label")), "label", "snapped")


def clean_web_notebook(records: DataFrame) -> DataFrame:
    recs = cut_lineage(records.dropna(subset=P.WEB.fields))
    recs = cut_lineage(keep_case_categories(recs, WEB_FREQUENT_ABOVE))
    return recs.withColumn("PCODE", normalize_code(F.col("PCODE"))).select(
        "ID", "INV", "PCODE", "DATE", "CATALOG", "QTY", F.col("CUSTNUM").alias("CUSTNAME"),
        F.lit("WEB").alias("ORIGEN"), "file_name", "line_no",
    )


def clean_catalog_notebook(records: DataFrame) -> DataFrame:
    recs = cut_lineage(records.withColumn("PCODE", normalize_code(F.col("PCODE"))))
    recs = cut_lineage(keep_case_categories(recs, CATALOG_FREQUENT_ABOVE))
    recs = cut_lineage(impute_by_group(recs, "CATALOG", "PCODE", "first", FIRST_SEEN))
    recs = repair_singletons(recs, "CUSTNUM", "INV", FIRST_SEEN, fallback="null")
    return recs.dropna(subset=P.CATALOG.fields).select(
        "ID", "INV", "PCODE", "DATE", "CATALOG", "QTY", F.lit("CATALOG").alias("ORIGEN"),
        F.col("CUSTNUM").cast("bigint").alias("CUSTNUM"), "file_name", "line_no",
    )


def integrate_notebook(web: DataFrame, catalog: DataFrame) -> DataFrame:
    both = web.withColumn("_rank", F.lit(0)).unionByName(catalog.withColumn("_rank", F.lit(1)),
                                                         allowMissingColumns=True)
    both = both.withColumnRenamed("ID", "_source_id")
    numbered = assign_ids(both, ["_rank", "_source_id", "file_name", "line_no"], name="ID")
    return numbered.select(*NOTEBOOK_COLUMNS)


def integrate_orders_notebook_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds cleaned by the exploratory rules, integrated, exported as quoted CSV and read back."""
    web = clean_web_notebook(P.parse_records(T.web_lines(spark, folder), P.WEB))
    patched = L.patch_lines(T.catalog_lines(spark, folder), T.line_patches(spark, folder))
    cat = clean_catalog_notebook(P.parse_records(patched, P.CATALOG))
    orders = cut_lineage(integrate_notebook(web, cat))
    path = new_work_dir(spark, "notebook_orders") + "/orders_csv"
    csvio.write_quoted_csv(orders, path)
    return csvio.read_csv(spark, path, orders.schema)
