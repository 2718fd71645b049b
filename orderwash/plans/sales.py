"""The loaded star schema as one wide sales table, and customer segments mined from it."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.functions.dates import date_from_key
from orderwash.operators.relational import first_per_key
from orderwash.plans import orders as O
from orderwash.plans import upkeep
from orderwash.plans import warehouse as W
from orderwash.plans.review import supplier_companies
from orderwash.session import cut_lineage, new_work_dir
from orderwash.sources import tables as T
from orderwash.sources.warehouse import Warehouse

# ---------------------------------------------------------------- sales table


def sales(wh: Warehouse, companies: DataFrame) -> DataFrame:
    """Each fact once, with its dimensions' readable values and its money values; what is not found is null.

    ``companies`` says which company each supplier spelling stands for.
    """
    # written first, so that Spark can split the facts of a product or customer that many share
    products = cut_lineage(wh.read("dim_products").join(companies.select("supplier", "company"), "supplier", "left"))
    customers = cut_lineage(wh.read("dim_customers").groupBy("customer_id").agg(F.min("customer_name").alias("customer_name")))
    channels = wh.read("dim_sucursal").select("sucursal_id", F.col("sucursal_name").alias("channel"))
    sold = (wh.read("fact_orders").join(channels, "sucursal_id", "left").join(customers, "customer_id", "left")
        .join(products, F.col("product_pcode") == F.col("product_id"), "left"))
    quantity = F.col("quantity").cast("decimal(20,0)")
    return sold.select(
        "id", date_from_key(F.col("date_id")).alias("full_date"), "channel", "customer_name", "product_pcode", "category",
        "description", "company", "quantity", (quantity * F.col("price")).cast("decimal(38,2)").alias("value"),
        (quantity * (F.col("price") - F.col("cost"))).cast("decimal(38,2)").alias("margin"))


def build_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Load the integrated orders and write the warehouse's sales table."""
    wh, master = W.seeded_warehouse(spark, folder), T.product_master(spark, folder)
    W.load(O.integrated(spark, folder), master, wh)
    path = new_work_dir(spark, "sales_mart") + "/sales"
    sales(wh, supplier_companies(master)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- customer segments

SEGMENTS = 5
# The clustering starts anew this often and keeps its best result, as a single start can end in a poor one.
STARTS = 8
MEASURES = ["recency_days", "orders", "value"]


def customer_measures(facts: DataFrame, master: DataFrame) -> DataFrame:
    """Per customer: days since the last purchase, number of orders, and money spent.

    Only facts with a customer, a real date, a positive quantity and a priced
    product count.  Days are counted up to the last date of all these facts.
    """
    prices = cut_lineage(first_per_key(master.filter("PRICE > 0 and PCODE is not null"), ["PCODE"], ["ID"], ["PRICE"]))
    bought = (facts.filter("customer_id is not null and quantity > 0").withColumn("day", date_from_key(F.col("date_id")))
        .filter(F.col("day").isNotNull()).join(prices, F.col("product_pcode") == F.col("PCODE")))
    customers = cut_lineage(bought.groupBy("customer_id").agg(
        F.max("day").alias("last"), F.count_distinct(F.struct("sucursal_id", "invoice_num", "date_id")).alias("orders"),
        F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("PRICE")).cast("decimal(38,2)").alias("value")))
    today = customers.agg(F.max("last")).first()[0]
    return customers.select("customer_id", F.date_diff(F.lit(today), "last").alias("recency_days"), "orders", "value")


def segment(customers: DataFrame, segments: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """``customers`` with a ``segment`` from 1: k-means on the standardised logarithms of their measures."""
    logs = cut_lineage(customers.select("*", *(F.log1p(F.col(m).cast("double")).alias("log_" + m) for m in MEASURES)))
    spread = logs.agg(*(f("log_" + m).alias(f"{f.__name__}_{m}") for m in MEASURES for f in (F.avg, F.stddev_pop))).first()
    if spread["avg_value"] is None:  # no customers
        return customers.withColumn("segment", F.lit(1))

    def scaled(m: str) -> F.Column:
        deviation = spread["stddev_pop_" + m]
        return (F.col("log_" + m) - spread["avg_" + m]) / deviation if deviation > 1e-9 else F.lit(0.0)

    profiles = VectorAssembler(inputCols=["scaled_" + m for m in MEASURES], outputCol="profile").transform(
        logs.select(*customers.columns, *(scaled(m).alias("scaled_" + m) for m in MEASURES)))
    models = [KMeans(k=segments, featuresCol="profile", predictionCol="found", maxIter=200, tol=1e-6, seed=seed).fit(profiles)
              for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(profiles).select(*customers.columns, (F.col("found") + 1).cast("int").alias("segment"))


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse's customers in five segments by how recently, how often and for how much they bought."""
    facts = upkeep.repaired_facts(T.warehouse_facts(spark, folder),
                                  cut_lineage(upkeep.replaced_keys(T.warehouse_customers(spark, folder))))
    return segment(customer_measures(facts, T.product_master(spark, folder)))
