"""What the integrated orders are mined for: late arrivals, products bought together, returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwash.functions.dates import date_from_key
from orderwash.plans import orders as O
from orderwash.plans.reports import drop_time
from orderwash.session import cut_lineage
from orderwash.sources import tables as T

# ---------------------------------------------------------------- late arrivals


def drop_calendar(files: DataFrame) -> DataFrame:
    """For each channel, folder and day from the first drop to the last: the drops ``before`` it and the ``times`` on it.

    ``files`` has ORIGEN, folder and drop_time.  With it, the drops up to any
    moment are found by joining on the day, whatever the number of orders.
    """
    days = files.filter(F.col("drop_time").isNotNull()).groupBy(
        "ORIGEN", "folder", F.to_date("drop_time").alias("day")).agg(F.array_sort(F.collect_set("drop_time")).alias("times"))
    in_order = Window.partitionBy("ORIGEN", "folder").orderBy("day")
    drops = F.size("times").cast("bigint")
    known = days.select("*", (F.sum(drops).over(in_order) - drops).alias("before"), F.lead("day").over(in_order).alias("next"))
    spans = known.select("*", F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), "day"))).alias("date"))
    first = F.col("date") == F.col("day")
    return spans.select(
        "ORIGEN", "folder", F.col("date").alias("day"),
        F.when(first, F.col("before")).otherwise(F.col("before") + drops).alias("before"),
        F.when(first, F.col("times")).otherwise(F.slice("times", 1, 0)).alias("times"))


def late_arrivals(orders: DataFrame, records: DataFrame, files: DataFrame) -> DataFrame:
    """Orders per channel and number of drops that they missed between their date and their file's drop.

    ``orders`` are integrated orders, ``records`` (ORIGEN, ID, file_name) say
    which files hold them, and ``files`` (ORIGEN, file_name) are all export files.
    An order counts once, with its earliest date and its earliest file.
    """
    dropped = files.select("ORIGEN", "file_name", F.regexp_replace("file_name", "[^/]*$", "").alias("folder"),
                           drop_time(F.col("file_name")).alias("drop_time"))
    calendar = cut_lineage(drop_calendar(dropped))
    places = calendar.select("ORIGEN", "folder", "before", F.posexplode("times").alias("place", "drop_time"))
    dropped = cut_lineage(dropped.join(places, ["ORIGEN", "folder", "drop_time"]).select(
        "ORIGEN", "file_name", "folder", "drop_time", (F.col("before") + F.col("place")).alias("earlier")))
    first_file = (records.join(dropped, ["ORIGEN", "file_name"])
        .groupBy("ORIGEN", F.col("ID").alias("source_id"))
        .agg(F.min(F.struct("drop_time", "file_name", "folder", "earlier")).alias("file")))
    dated = orders.filter(F.col("DATE").isNotNull()).groupBy("ORIGEN", "source_id").agg(F.min("DATE").alias("date"))
    found = (dated.join(first_file, ["ORIGEN", "source_id"], "left")
        .select("ORIGEN", "date", "file.*", F.to_date("date").alias("day"))
        .join(calendar, ["ORIGEN", "folder", "day"], "left"))
    up_to_order = F.coalesce(F.col("before") + F.size(F.filter("times", lambda t: t <= F.col("date"))), F.lit(0))
    missed = F.when(F.col("drop_time") > F.col("date"), F.col("earlier") - up_to_order).otherwise(0).cast("bigint")
    lag = F.floor(F.timestamp_diff("SECOND", F.col("date"), F.col("drop_time")) / 86400).cast("int")
    return found.groupBy("ORIGEN", missed.alias("missed_drops")).agg(
        F.count(F.lit(1)).alias("orders"), F.max(lag).alias("max_lag_days"))


def late_arrival_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Integrated orders by channel and by how many earlier drops they missed."""
    def both(web: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
        return web.select(F.lit("WEB").alias("ORIGEN"), *columns).unionByName(
            catalog.select(F.lit("CATALOG").alias("ORIGEN"), *columns))

    records = both(O.web_records(spark, folder), O.catalog_records(spark, folder), "ID", "file_name")
    files = both(T.web_lines(spark, folder), T.catalog_lines(spark, folder), "file_name").distinct()
    return late_arrivals(O.combined(spark, folder).withColumnRenamed("ID", "source_id"), records, files)


# ---------------------------------------------------------------- baskets

# Products of a basket that one task pairs with each other, or with as many others.
BASKET_BLOCK = 64


def shared_baskets(items: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """(product_a, product_b, baskets) for every pair of ``items`` (basket, product) found in one basket.

    ``items`` has no repeated rows.  Baskets are cut into blocks of products,
    and blocks meet in pairs, so a huge basket is spread over many tasks; what
    they find is counted before it is sent on.
    """
    blocks = items.groupBy("basket").agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("n"))
    dealt = (items.join(blocks.filter("n > 1"), "basket")
        .groupBy("basket", "blocks", F.pmod(F.xxhash64("product"), F.col("blocks")).alias("own"))
        .agg(F.collect_list("product").alias("products")))

    def pairs(df: DataFrame, left: str, right: str) -> DataFrame:
        return df.select(F.explode(left).alias("a"), right).select("a", F.explode(right).alias("b"))

    within = pairs(dealt.withColumn("others", F.col("products")), "products", "others").filter("a < b")
    split = cut_lineage(dealt.filter("blocks > 1"))
    met = split.select("basket", "own", "products", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    across = met.filter("own < other").join(
        met.filter("own > other").select("basket", F.col("own").alias("other"), F.col("other").alias("own"), F.col("products").alias("others")),
        ["basket", "own", "other"])
    return within.unionByName(pairs(across, "products", "others")).groupBy(
        F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b")).agg(F.count("*").alias("baskets"))


def product_pairs(orders: DataFrame) -> DataFrame:
    """How often and how strongly products are bought together: channel, invoice and day make a basket."""
    bought = orders.filter(F.col("INV").isNotNull() & F.col("DATE").isNotNull() & F.col("PCODE").isNotNull())
    items = cut_lineage(bought.select(
        F.struct("ORIGEN", "INV", F.to_date("DATE").alias("day")).alias("basket"), F.col("PCODE").alias("product")).distinct())
    total = items.select("basket").distinct().count()
    sold = cut_lineage(items.groupBy("product").agg(F.count("*").alias("n")))
    both = shared_baskets(items).join(
        sold.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a").join(
        sold.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b")
    lift = (F.col("baskets") * F.lit(total)).cast("double") / (F.col("n_a") * F.col("n_b"))
    return both.select("product_a", "product_b", "baskets", (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
                       (F.col("baskets") / F.col("n_b")).alias("confidence_ba"), lift.alias("lift"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share a basket of the integrated orders."""
    return product_pairs(O.combined(spark, folder))


# ---------------------------------------------------------------- retention

RETENTION_SQL = """
WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d')) AS month
    FROM warehouse_facts
    WHERE customer_id IS NOT NULL AND date_id BETWEEN 10000101 AND 99991231
      AND try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') IS NOT NULL
), firsts AS (
    SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS first FROM months
), counted AS (
    SELECT first, CAST(datediff('month', first, month) AS INTEGER) AS months_after, count(*) AS customers
    FROM firsts GROUP BY ALL
)
SELECT CAST(strftime(first, '%Y%m') AS INTEGER) AS cohort, months_after, customers,
       customers / max(customers) FILTER (WHERE months_after = 0) OVER (PARTITION BY first) AS share
FROM counted
"""


def retention(facts: DataFrame) -> DataFrame:
    """Of the customers whose first fact is in a month, how many have one in each later month."""
    day = date_from_key(F.col("date_id"))
    month = F.year("day") * 12 + F.month("day") - 1
    active = (facts.filter(F.col("customer_id").isNotNull()).select("customer_id", day.alias("day"))
        .filter(F.col("day").isNotNull()).select("customer_id", month.alias("month")).distinct())
    # a customer has a row per month at most, and a cohort one per month
    since = active.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    counted = since.groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("months_after")).agg(
        F.count("*").alias("customers"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return counted.select(
        (F.floor(F.col("first") / 12) * 100 + F.col("first") % 12 + 1).cast("int").alias("cohort"),
        "months_after", "customers", (F.col("customers") / size).alias("share"))


def customer_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of the loaded facts' customers by the month of their first order."""
    return retention(T.warehouse_facts(spark, folder))
