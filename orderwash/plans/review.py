"""Review and audit tables of the code, category and customer-name repairs.

These jobs change nothing; they show what the cleaning does, so a data team
can check the repairs before and after a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.functions.text import normalize_code, recode, strip
from orderwash.operators import cleaning as C
from orderwash.operators.clustering import greedy_leaders
from orderwash.operators.fuzzy import similar_pairs
from orderwash.plans import orders as O
from orderwash.session import cut_lineage
from orderwash.sources import tables as T


def both_feeds(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    web = O.web_records(spark, folder).select(F.lit("web").alias("feed"), *cols)
    cat = O.catalog_records(spark, folder).select(F.lit("catalog").alias("feed"), *cols)
    return web.unionByName(cat)


# ---------------------------------------------------------------- product codes


def normalize_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw code of both feeds with its normalised form and record count."""
    codes = both_feeds(spark, folder, ["PCODE"]).filter(F.col("PCODE").isNotNull())
    return codes.groupBy(F.col("PCODE").alias("raw")).agg(F.count(F.lit(1)).alias("n")).select(
        "raw", normalize_code(F.col("raw")).alias("normalized"), "n"
    )


def _orphans(codes: DataFrame, master: DataFrame, code_col: str) -> DataFrame:
    known = C.master_codes(master).select("mcode")
    return codes.filter(F.col(code_col).isNotNull()).join(known, F.col(code_col) == F.col("mcode"), "left_anti")


def orphan_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised codes of each feed that the master lacks, with their record counts."""
    codes = both_feeds(spark, folder, ["PCODE"]).select("feed", normalize_code(F.col("PCODE")).alias("code"))
    orphans = _orphans(codes, T.product_master(spark, folder), "code")
    return orphans.groupBy("feed", "code").agg(F.count(F.lit(1)).alias("n"))


def code_snaps(spark: SparkSession, folder: str, below_cutoff: bool = True) -> DataFrame:
    codes = both_feeds(spark, folder, ["PCODE"]).select(normalize_code(F.col("PCODE")).alias("code"))
    return C.snap_codes(codes, T.product_master(spark, folder), O.SNAP_CUTOFF, below_cutoff=below_cutoff)


def snap_codes_to_master(spark: SparkSession, folder: str) -> DataFrame:
    """Best master code and score of every orphan code; snapped when the score reaches 60."""
    return code_snaps(spark, folder, below_cutoff=True)


def code_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan codes and records per feed before normalisation, after it, and after snapping."""
    master = T.product_master(spark, folder)
    codes = cut_lineage(both_feeds(spark, folder, ["PCODE"]).filter(F.col("PCODE").isNotNull()))
    snaps = C.snap_codes(codes.select(normalize_code(F.col("PCODE")).alias("code")), master, O.SNAP_CUTOFF)
    norm = codes.select("feed", F.col("PCODE").alias("raw"), normalize_code(F.col("PCODE")).alias("code"))
    snapped = C.apply_mapping(norm.withColumn("snapped", F.col("code")), "snapped",
                              snaps.filter(F.col("snapped") != F.col("code")), "code", "snapped")
    stages = snapped.select(
        "feed",
        F.explode(F.array(
            F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("c")),
            F.struct(F.lit("normalized").alias("stage"), F.col("code").alias("c")),
            F.struct(F.lit("snapped").alias("stage"), F.col("snapped").alias("c")),
        )).alias("s"),
    ).select("feed", "s.stage", "s.c")
    orphan = _orphans(stages, master, "c")
    counted = orphan.groupBy("feed", "stage").agg(
        F.count_distinct("c").alias("orphan_codes"), F.count(F.lit(1)).alias("orphan_records")
    )
    grid = spark.createDataFrame(
        [(f, s) for f in ("web", "catalog") for s in ("raw", "normalized", "snapped")], "feed string, stage string"
    )
    return grid.join(counted, ["feed", "stage"], "left").select(
        "feed", "stage",
        F.coalesce("orphan_codes", F.lit(0)).cast("bigint").alias("orphan_codes"),
        F.coalesce("orphan_records", F.lit(0)).cast("bigint").alias("orphan_records"),
    )


# ---------------------------------------------------------------- categories


def web_category_labels(spark: SparkSession, folder: str) -> DataFrame:
    recs = O.complete_web_records(spark, folder)
    return recs.select(strip(F.upper(F.col("CATALOG"))).alias("CATALOG"))


def catalog_category_labels(spark: SparkSession, folder: str) -> DataFrame:
    recs = O.catalog_records(spark, folder).filter(F.col("CATALOG").isNotNull())
    return recs.select(recode(strip(F.upper(F.col("CATALOG"))), O.CATEGORY_CORRECTIONS).alias("CATALOG"))


def snap_web_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Rare web categories with their most similar frequent category (above 50 records)."""
    return C.snap_labels(web_category_labels(spark, folder), "CATALOG", O.WEB_FREQUENT_ABOVE, O.SNAP_CUTOFF)


def snap_catalog_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Rare catalog categories, after the literal corrections, with their best frequent match."""
    return C.snap_labels(catalog_category_labels(spark, folder), "CATALOG", O.CATALOG_FREQUENT_ABOVE, O.SNAP_CUTOFF)


def match_category_case(spark: SparkSession, folder: str) -> DataFrame:
    """Case-keeping catalog category repair: case-insensitive match first, then similarity."""
    recs = O.catalog_records(spark, folder).filter(F.col("CATALOG").isNotNull())
    labels = recs.select(strip(F.col("CATALOG")).alias("CATALOG"))
    return C.match_label_case(labels, "CATALOG", O.CATALOG_FREQUENT_ABOVE, O.SNAP_CUTOFF)


def category_counts_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Records per category label in each feed, as read and after cleaning."""
    raw = both_feeds(spark, folder, ["CATALOG"]).withColumn("stage", F.lit("raw"))
    web = O.cleaned_web(spark, folder).select(F.lit("web").alias("feed"), "CATALOG")
    cat = O.cleaned_catalog(spark, folder).select(F.lit("catalog").alias("feed"), "CATALOG")
    clean = web.unionByName(cat).withColumn("stage", F.lit("clean"))
    both = raw.unionByName(clean).filter(F.col("CATALOG").isNotNull())
    return both.groupBy("feed", "stage", F.col("CATALOG").alias("label")).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- customer names

NAME_FREQUENT_ABOVE = 10
SUGGEST_CUTOFF = 80.0


def suggest_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Rare web names with their most similar frequent name; a suggestion at 80 or more."""
    names = O.web_records(spark, folder).select("CUSTNUM")
    snaps = C.snap_labels(names, "CUSTNUM", NAME_FREQUENT_ABOVE, SUGGEST_CUTOFF, below_cutoff=True)
    return snaps.select(
        F.col("label").alias("name"), "n", "score", "best",
        F.when(F.col("score") >= SUGGEST_CUTOFF, F.col("best")).alias("suggested"),
    )


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    return cut_lineage(O.complete_web_records(spark, folder))


def similar_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct web names with token-sort similarity of 85 or more."""
    names = C.distinct_names(_complete(spark, folder), "CUSTNUM", O.FIRST_SEEN)
    return C.name_pairs(names, O.NAME_CUTOFF)


def cluster_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Leader of every distinct web name under greedy clustering at 85."""
    return C.cluster_names(_complete(spark, folder), "CUSTNUM", O.FIRST_SEEN, O.NAME_CUTOFF)


def _with_leaders(spark: SparkSession, folder: str) -> DataFrame:
    recs = _complete(spark, folder)
    leaders = C.cluster_names(recs, "CUSTNUM", O.FIRST_SEEN, O.NAME_CUTOFF)
    return cut_lineage(C.apply_mapping(recs, "CUSTNUM", leaders, "name", "leader"))


def invoices_with_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Web invoices carrying more than one customer name after clustering."""
    return C.invoice_conflicts(_with_leaders(spark, folder), "CUSTNUM", "INV").filter(F.col("INV").isNotNull())


def longest_name_per_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Longest customer name of each web invoice after clustering."""
    return C.invoice_winners(_with_leaders(spark, folder), "CUSTNUM", "INV", O.FIRST_SEEN)


def unify_names_by_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Table-wide rename of names that lose an invoice conflict."""
    return C.invoice_renames(_with_leaders(spark, folder), "CUSTNUM", "INV", O.FIRST_SEEN).select(
        "name", "winner", "INV"
    )


def unified_names(spark: SparkSession, folder: str) -> DataFrame:
    recs = _complete(spark, folder).withColumn("before", F.col("CUSTNUM"))
    out = C.unify_names(recs, "CUSTNUM", "INV", O.FIRST_SEEN, O.NAME_CUTOFF)
    return out.select("file_name", "line_no", "INV", "before", F.col("CUSTNUM").alias("after"))


def unify_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete web record's name before and after unification."""
    return unified_names(spark, folder)


def customer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """For each unified name, the raw spellings folded into it."""
    u = unified_names(spark, folder).filter(F.col("after").isNotNull())
    variants = u.filter(F.col("before").isNotNull()).select("after", "before").distinct().groupBy("after").agg(
        F.sort_array(F.collect_list("before")).alias("variants")
    )
    counts = u.groupBy("after").agg(F.count(F.lit(1)).alias("n_records"))
    return counts.join(variants, "after", "left").select(
        F.col("after").alias("name"),
        F.coalesce("variants", F.array().cast("array<string>")).alias("variants"),
        F.coalesce(F.size("variants"), F.lit(0)).cast("bigint").alias("n_variants"),
        "n_records",
    )


def web_names_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Name the catalog enrichment uses for each web INV, with its row and name counts."""
    web = cut_lineage(O.cleaned_web(spark, folder))
    first = O.web_name_per_account(web).select("INV", F.col("CUSTNUM").alias("name"))
    stats = web.filter(F.col("INV").isNotNull()).groupBy("INV").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("CUSTNUM").alias("n_names")
    )
    return first.join(stats, "INV").select("INV", "name", "n_rows", "n_names")


def correct_codes(records: DataFrame, corrections: DataFrame, master: DataFrame) -> DataFrame:
    """``records`` with a list of code corrections applied: their PCODE ``before`` and ``after``, and whether the master knows it.

    ``corrections`` has the columns code (in normalised form) and correct.  Only
    whole codes are replaced, and each once.
    """
    fixes = cut_lineage(corrections.filter(F.col("code").isNotNull()).groupBy("code").agg(F.min("correct").alias("correct")))
    known = cut_lineage(C.master_codes(master).select(F.col("mcode").alias("after")).distinct().withColumn("known", F.lit(True)))
    read = records.withColumn("before", F.col("PCODE")).withColumn("code", normalize_code(F.col("PCODE")))
    return (read.join(fixes, "code", "left").withColumn("after", F.coalesce("correct", "code"))
        .join(known, "after", "left")
        .select(*[c for c in records.columns if c != "PCODE"], "before", "after", F.coalesce("known", F.lit(False)).alias("known")))


# ---------------------------------------------------------------- suppliers

# Words that say what kind of company it is, not which.
COMPANY_WORDS = ["inc", "incorporated", "co", "company"]
SUPPLIER_CUTOFF = 85.0


def company_form(name: Column) -> Column:
    """A company's name for comparison: lower case, sorted words without punctuation and without words like "inc"."""
    plain = F.regexp_replace(F.lower(name), r"(?U)[^\p{L}\p{Nd}\s]", "")
    words = F.filter(F.split(plain, r"(?U)\s+"), lambda w: w != "")
    telling = F.filter(words, lambda w: ~w.isin(COMPANY_WORDS))
    return F.array_join(F.array_sort(F.when(F.size(telling) > 0, telling).otherwise(words)), " ")


def supplier_companies(master: DataFrame) -> DataFrame:
    """Each supplier spelling of the master with the company it stands for and its number of products.

    Spellings are walked longest first, ties by lowest master ID; one not yet
    claimed leads and claims all unclaimed ones whose forms are similar to its own.
    """
    spellings = cut_lineage(master.filter(F.col("supplier").isNotNull()).groupBy("supplier").agg(
        F.min("ID").alias("first"), F.count(F.lit(1)).alias("products")))
    forms = spellings.select(F.col("supplier").alias("lid"), company_form(F.col("supplier")).alias("ls"))
    pairs = similar_pairs(forms, forms.select(F.col("lid").alias("rid"), F.col("ls").alias("rs")), SUPPLIER_CUTOFF,
                          ordered_self_join=True)
    order = F.struct(-F.length("supplier"), "first", "supplier").alias("order")
    leaders = greedy_leaders(spellings.select("supplier", order), pairs.select(F.col("lid").alias("a"), F.col("rid").alias("b")),
                             node="supplier")
    return spellings.join(leaders, "supplier").select("supplier", F.col("leader").alias("company"), "products")


def supplier_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The product master's supplier spellings grouped into companies."""
    return supplier_companies(T.product_master(spark, folder))
