"""Reports over the integrated orders and the export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.plans import orders as O
from orderwash.sources import parse as P
from orderwash.sources import tables as T

# Relative accuracy of the approximate aggregates: 1 / QUANTILE_ACCURACY of the
# rank for quartiles, and the relative standard deviation of the distinct counts.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01

# Reference SQL (DuckDB) of the repeated-line report.
REPEATED_WEB_LINES_SQL = """
SELECT line, COUNT(*) AS copies, list_sort(list(DISTINCT file_name)) AS files
FROM web_order_lines
WHERE line_no <> 1 AND line <> ''
GROUP BY line
HAVING COUNT(*) > 1
"""


def units_by_category_channel_month(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and units per category, channel and calendar month."""
    orders = O.combined(spark, folder).filter(F.col("DATE").isNotNull())
    return orders.groupBy(
        "CATALOG", "ORIGEN", F.year("DATE").cast("int").alias("year"), F.month("DATE").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("QTY").cast("bigint").alias("units"))


def orders_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, units and date span per sales channel."""
    orders = O.combined(spark, folder)
    return orders.groupBy("ORIGEN").agg(
        F.count(F.lit(1)).alias("n"), F.sum("QTY").cast("bigint").alias("units"),
        F.min("DATE").alias("first_date"), F.max("DATE").alias("last_date"),
    )


def preview_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The first five integrated orders by ID."""
    return O.integrated(spark, folder).select(*O.INTEGRATED_COLUMNS).orderBy("ID").limit(5)


def approx_quantity_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of QTY per channel (rank error well under 1%)."""
    orders = O.combined(spark, folder).filter(F.col("QTY").isNotNull())
    q = F.percentile_approx(F.col("QTY").cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return orders.groupBy("ORIGEN").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "ORIGEN", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers and products per channel and year."""
    orders = O.combined(spark, folder).filter(F.col("DATE").isNotNull())
    return orders.groupBy("ORIGEN", F.year("DATE").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("CUSTNUM", DISTINCT_RSD).cast("double").alias("customers"),
        F.approx_count_distinct("PCODE", DISTINCT_RSD).cast("double").alias("products"),
    )


def drop_time(file_name) -> F.Column:
    """The yyyyMMdd_HHmm stamp in an export file name as a timestamp (no time zone)."""
    pattern = r"(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})"

    def part(i):
        text = F.regexp_extract(file_name, pattern, i)
        return F.when(text != "", text.cast("int"))

    return F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0))


def _arrivals(lines: DataFrame, records: DataFrame, feed: str) -> DataFrame:
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    recs = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.min("DATE").alias("min_date"), F.max("DATE").alias("max_date")
    )
    out = per_file.join(recs, "file_name", "left").withColumn("drop_time", drop_time(F.col("file_name")))
    seconds = F.timestamp_diff("SECOND", F.col("min_date"), F.col("drop_time"))
    lag = F.floor(seconds / 86400).cast("int")
    return out.select(
        F.lit(feed).alias("feed"), "file_name", "drop_time", "lines",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "min_date", "max_date", lag.alias("lag_days"),
    )


def file_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: drop time, lines, records, order-date span and lag."""
    web = _arrivals(T.web_lines(spark, folder), O.web_records(spark, folder), "web")
    cat = _arrivals(T.catalog_lines(spark, folder), O.catalog_records(spark, folder), "catalog")
    return web.unionByName(cat)


def repeated_web_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Web data lines exported more than once, with the files holding them."""
    lines = P.data_lines(T.web_lines(spark, folder))
    return lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("file_name")).alias("files")
    ).filter(F.col("copies") > 1)
