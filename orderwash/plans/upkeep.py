"""Keeping a loaded warehouse right: find and mend what append-only loads leave behind.

Loads only ever add rows.  A source line loaded twice stays twice, a customer's
name can stand under several keys, and a fact keeps the values its order had
when it was loaded.  The jobs here never change a table in place: they write a
new version of the warehouse into a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.functions.dates import date_key
from orderwash.functions.text import encode
from orderwash.plans import orders as O
from orderwash.plans import warehouse as W
from orderwash.session import cut_lineage, new_work_dir
from orderwash.sources import tables as T
from orderwash.sources.warehouse import Warehouse

SOURCE_LINE = ["sucursal_id", "source_id"]

# Reference SQL (DuckDB) of the repaired fact table, over the input tables.
REPAIRED_FACTS_SQL = """
WITH kept AS (
    SELECT customer_name, min(customer_id) AS kept_id FROM warehouse_customers WHERE customer_name IS NOT NULL GROUP BY 1
), keys AS (
    SELECT customer_id, kept_id FROM warehouse_customers JOIN kept USING (customer_name)
), loads AS (
    SELECT *, row_number() OVER (PARTITION BY sucursal_id, source_id ORDER BY id) AS load FROM warehouse_facts
)
SELECT id, transaction_id, source_id, coalesce(kept_id, customer_id) AS customer_id, invoice_num, date_id,
       product_pcode, sucursal_id, quantity
FROM loads LEFT JOIN keys USING (customer_id)
WHERE load = 1 OR sucursal_id IS NULL OR source_id IS NULL
"""


def _all_known(*names: str) -> Column:
    known = F.lit(True)
    for name in names:
        known = known & F.col(name).isNotNull()
    return known


def replaced_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, kept_id) of every customer whose exact name also stands under a lower key."""
    kept = customers.filter(_all_known("customer_name")).groupBy("customer_name").agg(F.min("customer_id").alias("kept_id"))
    return (customers.join(kept, "customer_name").filter(F.col("customer_id") != F.col("kept_id"))
        .groupBy("customer_id").agg(F.min("kept_id").alias("kept_id")))


def repaired_facts(facts: DataFrame, replaced: DataFrame) -> DataFrame:
    """Each source line once, under its lowest fact id, with the kept customer keys.

    Facts that name no source line all stay.
    """
    others = [c for c in W.FACT_COLUMNS if c not in ("id", *SOURCE_LINE)]
    named = _all_known(*SOURCE_LINE)
    once = (facts.filter(named).groupBy(*SOURCE_LINE).agg(F.min(F.struct("id", *others)).alias("first"))
        .select(*SOURCE_LINE, "first.*"))
    return (once.unionByName(facts.filter(~named)).join(replaced, "customer_id", "left")
        .withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*W.FACT_COLUMNS))


def repair(wh: Warehouse, folder: str) -> tuple[Warehouse, dict[str, int]]:
    """Write the repaired warehouse to a new folder; returns it and the rows removed per table."""
    customers = wh.read("dim_customers")
    replaced = cut_lineage(replaced_keys(customers))
    tables = {
        "dim_customers": customers.join(replaced, "customer_id", "left_anti"),
        "fact_orders": repaired_facts(wh.read("fact_orders"), replaced),
    }
    repaired = wh.next_version(folder, tables)
    removed = {name: wh.read(name).count() - repaired.read(name).count() for name in tables}
    repaired.record("repair", {f"removed from {name}": n for name, n in removed.items()})
    return repaired, removed


def repair_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table with each source line once and each customer's name under one key."""
    return repair(W.seeded_warehouse(spark, folder), new_work_dir(spark, "repaired_warehouse"))[0].read("fact_orders")


def current_orders(orders: DataFrame) -> DataFrame:
    """Each source line of the integrated orders once, with its lowest ID, as ``sucursal_id``, ``source_id`` and ``now``."""
    channel = encode(F.col("ORIGEN"), W.CHANNEL_KEYS, 0).cast("int").alias("sucursal_id")
    return (orders.groupBy(channel, F.col("source_id").cast("bigint").alias("source_id"))
        .agg(F.min(F.struct("ID", "INV", "DATE", "PCODE", "QTY", "CUSTNUM")).alias("now")))


def stale_facts(facts: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row (id, field, loaded, current) for each value of a fact that its order no longer has.

    A fact without an order gives one row with field ``order``.
    """
    # written first, so that Spark can split the facts of a customer that many share
    names = cut_lineage(customers.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name")))
    matched = (facts.filter(_all_known(*SOURCE_LINE)).join(names, "customer_id", "left")
        .join(current_orders(orders), SOURCE_LINE, "left"))
    now = {"invoice_num": F.col("now.INV"), "date_id": date_key(F.col("now.DATE")), "product_pcode": F.col("now.PCODE"),
           "quantity": F.col("now.QTY"), "customer_name": F.col("now.CUSTNUM")}

    def difference(field: str, loaded: Column, current: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), loaded.cast("string").alias("loaded"), current.cast("string").alias("current"))

    fields = F.filter(F.array(*(difference(name, F.col(name), value) for name, value in now.items())),
                      lambda d: ~d["loaded"].eqNullSafe(d["current"]))
    lost = F.array(difference("order", F.lit(None), F.lit(None)))
    return matched.select("id", F.inline(F.when(F.col("now").isNull(), lost).otherwise(fields)))


def stale_warehouse_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded facts that no longer agree with their cleaned source order, field by field."""
    return stale_facts(T.warehouse_facts(spark, folder), T.warehouse_customers(spark, folder), O.integrated(spark, folder))


def refresh(orders: DataFrame, master: DataFrame, wh: Warehouse, folder: str) -> tuple[Warehouse, dict[str, int]]:
    """Write a warehouse to a new folder in which every fact has the values of its current order.

    Orders not loaded yet are added as a load adds them; facts without an order
    stay as they are.  Returns the new warehouse, and how many facts were
    corrected and added.
    """
    orders = cut_lineage(orders)
    loaded = wh.next_version(new_work_dir(orders.sparkSession, "loaded_warehouse"), {})
    _, counts = W.load(orders, master, loaded)
    customers = loaded.read("dim_customers")
    keys = W.customer_keys(customers, customers.limit(0))
    values = ["customer_id", "invoice_num", "date_id", "product_pcode", "quantity"]
    now = W.facts_once(orders, keys).select(*SOURCE_LINE, F.struct(*values).alias("now"))
    facts = cut_lineage(loaded.read("fact_orders").join(now, SOURCE_LINE, "left").select(
        "id", "transaction_id", *SOURCE_LINE, F.struct(*values).alias("then"), F.coalesce("now", F.struct(*values)).alias("now")))
    corrected = facts.filter(~F.col("then").eqNullSafe(F.col("now"))).count()
    refreshed = loaded.next_version(folder, {"fact_orders": facts.select("id", "transaction_id", *SOURCE_LINE, "now.*")})
    report = {"corrected": corrected, "added": counts["fact_orders"]}
    refreshed.record("refresh", {f"facts {what}": n for what, n in report.items()})
    return refreshed, report


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fact table after it was brought up to date with the cleaned orders."""
    refreshed, _ = refresh(O.integrated(spark, folder), T.product_master(spark, folder), W.seeded_warehouse(spark, folder),
                           new_work_dir(spark, "refreshed_warehouse"))
    return refreshed.read("fact_orders")
