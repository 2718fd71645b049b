"""Loading integrated orders into the star schema, and warehouse reports.

A source order line is ``(sucursal_id, source_id)``: the channel and the
feed's own ID.  The load skips lines already in the fact table and loads a
line repeated within one run once, so a rerun adds nothing.  The positional
rule, which keys facts on the integrated row number, is kept as an option to
compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwash.functions.dates import calendar_columns, date_from_key, date_key
from orderwash.functions.text import encode
from orderwash.operators.relational import assign_ids, first_per_key
from orderwash.plans import orders as O
from orderwash.session import cut_lineage, new_work_dir, settle
from orderwash.sources import tables as T
from orderwash.sources.warehouse import Warehouse

CHANNEL_KEYS = {"WEB": 1, "CATALOG": 2}
FACT_COLUMNS = ["id", "transaction_id", "source_id", "customer_id", "invoice_num", "date_id",
                "product_pcode", "sucursal_id", "quantity"]

# Reference SQL (DuckDB) of the star-schema reports, over the input tables.
UNITS_BY_MONTH_CHANNEL_SQL = """
SELECT CAST(date_id // 100 AS INTEGER) AS month, sucursal_id, COUNT(*) AS facts,
       SUM(quantity) AS units, COUNT(DISTINCT invoice_num) AS invoices
FROM warehouse_facts
WHERE date_id IS NOT NULL AND sucursal_id IS NOT NULL
GROUP BY 1, 2
"""

DUPLICATE_FACT_LOADS_SQL = """
SELECT sucursal_id, source_id, list_sort(list(id)) AS ids, COUNT(*) AS n
FROM warehouse_facts
WHERE sucursal_id IS NOT NULL AND source_id IS NOT NULL
GROUP BY 1, 2
HAVING COUNT(*) > 1
"""

DUPLICATE_CUSTOMER_NAMES_SQL = """
SELECT customer_name, list_sort(list(customer_id)) AS ids, COUNT(*) AS n
FROM warehouse_customers
WHERE customer_name IS NOT NULL
GROUP BY 1
HAVING COUNT(*) > 1
"""

TOP_CUSTOMERS_SQL = """
WITH per AS (
    SELECT customer_id, SUM(quantity) AS units, COUNT(*) AS facts
    FROM warehouse_facts WHERE customer_id IS NOT NULL GROUP BY 1
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY units DESC NULLS LAST, customer_id) AS rank FROM per
)
SELECT CAST(rank AS INTEGER) AS rank, r.customer_id, c.customer_name, r.units, r.facts
FROM ranked r
LEFT JOIN (SELECT customer_id, MIN(customer_name) AS customer_name FROM warehouse_customers GROUP BY 1) c
  USING (customer_id)
WHERE rank <= 10
"""

SALES_BY_FAMILY_QUARTER_SQL = """
SELECT CAST(f.date_id // 10000 AS INTEGER) AS year,
       CAST(((f.date_id // 100) % 100 - 1) // 3 + 1 AS INTEGER) AS quarter,
       substr(p.PCODE, 1, 2) AS family,
       SUM(f.quantity) AS units,
       CAST(SUM(f.quantity * p.PRICE) AS DECIMAL(38, 2)) AS value,
       CAST(SUM(f.quantity * (p.PRICE - p.COST)) AS DECIMAL(38, 2)) AS margin
FROM warehouse_facts f
JOIN (SELECT PCODE, arg_min(PRICE, ID) AS PRICE, arg_min(COST, ID) AS COST
      FROM product_master WHERE PCODE IS NOT NULL GROUP BY PCODE) p
  ON f.product_pcode = p.PCODE
WHERE f.date_id IS NOT NULL AND f.quantity IS NOT NULL
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- dimensions


def dim_date_rows(orders: DataFrame) -> DataFrame:
    """One row per calendar date observed in the orders."""
    days = orders.filter(F.col("DATE").isNotNull()).select(F.to_date("DATE").alias("d")).distinct()
    return days.select(*calendar_columns(F.col("d")))


def dim_product_rows(orders: DataFrame, master: DataFrame) -> DataFrame:
    """One row per ordered code: the first order's category and the master's attributes."""
    coded = orders.filter(F.col("PCODE").isNotNull())
    cats = first_per_key(coded, ["PCODE"], ["ID", "file_name", "line_no"] if "file_name" in orders.columns else ["ID"],
                         ["CATALOG"])
    attrs = first_per_key(master.filter(F.col("PCODE").isNotNull()), ["PCODE"], ["ID"],
                          ["DESCRIP", "PRICE", "COST", "supplier"])
    return cats.join(attrs, "PCODE", "left").select(
        F.col("PCODE").alias("product_id"), F.col("CATALOG").alias("category"),
        F.col("DESCRIP").alias("description"), F.col("PRICE").cast("decimal(10,2)").alias("price"),
        F.col("COST").cast("decimal(10,2)").alias("cost"), F.col("supplier"),
    )


def new_customer_rows(orders: DataFrame, existing: DataFrame) -> DataFrame:
    """Names the warehouse lacks, keyed after the largest existing id in first-seen order."""
    names = orders.filter(F.col("CUSTNUM").isNotNull()).groupBy(F.col("CUSTNUM").alias("customer_name")).agg(
        F.min("ID").alias("_first")
    )
    fresh = names.join(existing.select("customer_name").filter(F.col("customer_name").isNotNull()).distinct(),
                       "customer_name", "left_anti")
    start = existing.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("m")).first()["m"] + 1
    keyed = assign_ids(fresh, ["_first", "customer_name"], name="customer_id", start=int(start))
    return keyed.select("customer_id", "customer_name")


def customer_keys(existing: DataFrame, new: DataFrame) -> DataFrame:
    """name -> key: the lowest existing id of the name, else its new key."""
    old = existing.filter(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        F.min("customer_id").alias("customer_id")
    )
    return old.unionByName(new.select("customer_name", "customer_id"))


# ---------------------------------------------------------------- facts


def _fact_shape(orders: DataFrame, keys: DataFrame) -> DataFrame:
    named = orders.join(keys.withColumnRenamed("customer_name", "_name"), F.col("CUSTNUM") == F.col("_name"), "left")
    return named.select(
        F.col("ID").alias("transaction_id"), F.col("source_id").cast("bigint"),
        F.col("customer_id").cast("bigint"), F.col("INV").cast("decimal(20,0)").alias("invoice_num"),
        date_key(F.col("DATE")).alias("date_id"), F.col("PCODE").alias("product_pcode"),
        encode(F.col("ORIGEN"), CHANNEL_KEYS, 0).cast("int").alias("sucursal_id"),
        F.col("QTY").try_cast("int").alias("quantity"),  # null if the column can't hold it
    )


def facts_once(orders: DataFrame, keys: DataFrame) -> DataFrame:
    """The fact of each source line of the orders, with its lowest integrated ID as transaction_id."""
    shaped = _fact_shape(orders, keys)
    cols = [c for c in shaped.columns if c not in ("sucursal_id", "source_id")]
    return shaped.groupBy("sucursal_id", "source_id").agg(F.min(F.struct(*cols)).alias("_r")).select(
        "sucursal_id", "source_id", *[F.col("_r." + c).alias(c) for c in cols]
    )


def new_fact_rows(orders: DataFrame, keys: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Facts of source lines not loaded yet, each line once with its lowest integrated ID."""
    once = facts_once(orders, keys)
    loaded = existing_facts.select("sucursal_id", "source_id").filter(
        F.col("sucursal_id").isNotNull() & F.col("source_id").isNotNull()
    ).distinct()
    fresh = once.join(loaded, ["sucursal_id", "source_id"], "left_anti")
    start = existing_facts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"] + 1
    return assign_ids(fresh, ["transaction_id"], name="id", start=int(start)).select(*FACT_COLUMNS)


def positional_fact_rows(orders: DataFrame, keys: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Facts of integrated rows whose ID is no loaded transaction_id (the position rule)."""
    shaped = _fact_shape(orders, keys)
    loaded = existing_facts.select(F.col("transaction_id")).filter(F.col("transaction_id").isNotNull()).distinct()
    fresh = shaped.join(loaded, "transaction_id", "left_anti")
    start = existing_facts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"] + 1
    return assign_ids(fresh, ["transaction_id"], name="id", start=int(start)).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- load


def insert_absent(wh: Warehouse, table: str, key: str, rows: DataFrame) -> DataFrame:
    """Append the rows whose key the dimension lacks; returns them."""
    fresh = cut_lineage(rows.join(wh.read(table).select(key), key, "left_anti").select(*rows.columns))
    wh.append(table, fresh)
    return fresh


def insert_customers(wh: Warehouse, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append new customer names; returns the customers held before and the new ones."""
    existing = cut_lineage(wh.read("dim_customers"))
    fresh = cut_lineage(new_customer_rows(orders, existing))
    wh.append("dim_customers", fresh)
    return existing, fresh


def load(orders: DataFrame, master: DataFrame, wh: Warehouse, positional: bool = False) -> tuple[DataFrame, dict]:
    """Append new dates, products, customers, then facts.  Returns the new facts and row counts."""
    orders = cut_lineage(orders)
    counts: dict[str, int] = {}

    counts["dim_date"] = insert_absent(wh, "dim_date", "date_id", dim_date_rows(orders)).count()
    counts["dim_products"] = insert_absent(wh, "dim_products", "product_id", dim_product_rows(orders, master)).count()
    existing_customers, customers = insert_customers(wh, orders)
    counts["dim_customers"] = customers.count()

    keys = customer_keys(existing_customers, customers)
    # read before the append, which it doesn't see; only the key columns are scanned
    existing_facts = wh.read("fact_orders")
    rows = positional_fact_rows if positional else new_fact_rows
    facts = settle(lambda: rows(orders, keys, existing_facts))
    wh.append("fact_orders", facts)
    counts["fact_orders"] = facts.count()
    wh.record("load", {f"inserted into {name}": n for name, n in counts.items()})
    return facts, counts


def seeded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A new warehouse folder holding the customers and facts of earlier loads."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    return wh.init(T.warehouse_customers(spark, folder), T.warehouse_facts(spark, folder))


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows one load of the integrated orders appends to the warehouse."""
    wh = seeded_warehouse(spark, folder)
    facts, _ = load(O.integrated(spark, folder), T.product_master(spark, folder), wh)
    return facts


def load_facts_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Facts appended under the position rule: integrated IDs not yet loaded as transaction_id."""
    orders = cut_lineage(O.integrated(spark, folder))
    existing = T.warehouse_customers(spark, folder)
    keys = customer_keys(existing, new_customer_rows(orders, existing))
    return positional_fact_rows(orders, keys, T.warehouse_facts(spark, folder))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of every date observed in the orders, inserted into the date dimension."""
    return insert_absent(seeded_warehouse(spark, folder), "dim_date", "date_id", dim_date_rows(O.combined(spark, folder)))


def build_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each ordered product code with its first category and the master's attributes, inserted into its dimension."""
    rows = dim_product_rows(O.integrated(spark, folder), T.product_master(spark, folder))
    return insert_absent(seeded_warehouse(spark, folder), "dim_products", "product_id", rows)


def build_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """New customer names of the integrated orders with their new keys, appended to the customer dimension."""
    return insert_customers(seeded_warehouse(spark, folder), cut_lineage(O.integrated(spark, folder)))[1]


# ---------------------------------------------------------------- checks and reports


def violations(facts: DataFrame, customers: DataFrame, master: DataFrame) -> DataFrame:
    """Rows breaking the star schema's keys, references and column limits."""
    def rows(df, tbl, rule, id_col, value):
        return df.select(F.lit(tbl).alias("tbl"), F.lit(rule).alias("rule"),
                         F.col(id_col).cast("bigint").alias("id"), value.cast("string").alias("value"))

    dup_f = facts.join(facts.groupBy("id").count().filter("count > 1").select("id"), "id")
    dup_c = customers.join(customers.groupBy("customer_id").count().filter("count > 1").select("customer_id"), "customer_id")
    known = customers.select(F.col("customer_id").alias("_cid")).distinct()
    fk_c = facts.filter(F.col("customer_id").isNotNull()).join(known, F.col("customer_id") == F.col("_cid"), "left_anti")
    fk_s = facts.filter(F.col("sucursal_id").isNotNull() & ~F.col("sucursal_id").isin(1, 2))
    fk_d = facts.filter(F.col("date_id").isNotNull() & date_from_key(F.col("date_id")).isNull())
    codes = master.select(F.col("PCODE").alias("_pc")).filter(F.col("_pc").isNotNull()).distinct()
    fk_p = facts.filter(F.col("product_pcode").isNotNull()).join(codes, F.col("product_pcode") == F.col("_pc"), "left_anti")
    long_name = customers.filter(F.length("customer_name") > 255)
    long_code = facts.filter(F.length("product_pcode") > 50)
    parts = [
        rows(dup_f, "fact_orders", "pk", "id", F.col("id")),
        rows(dup_c, "dim_customers", "pk", "customer_id", F.col("customer_id")),
        rows(fk_c, "fact_orders", "fk_customer", "id", F.col("customer_id")),
        rows(fk_s, "fact_orders", "fk_channel", "id", F.col("sucursal_id")),
        rows(fk_d, "fact_orders", "fk_date", "id", F.col("date_id")),
        rows(fk_p, "fact_orders", "fk_product", "id", F.col("product_pcode")),
        rows(long_name, "dim_customers", "length", "customer_id", F.col("customer_name")),
        rows(long_code, "fact_orders", "length", "id", F.col("product_pcode")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every warehouse row that breaks a key, reference or length rule."""
    return violations(T.warehouse_facts(spark, folder), T.warehouse_customers(spark, folder),
                      T.product_master(spark, folder))


def duplicate_fact_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Source order lines that earlier loads put into the fact table more than once."""
    facts = T.warehouse_facts(spark, folder).filter(F.col("sucursal_id").isNotNull() & F.col("source_id").isNotNull())
    return facts.groupBy("sucursal_id", "source_id").agg(
        F.sort_array(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("n")
    ).filter(F.col("n") > 1)


def duplicate_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names held under more than one key."""
    cust = T.warehouse_customers(spark, folder).filter(F.col("customer_name").isNotNull())
    return cust.groupBy("customer_name").agg(
        F.sort_array(F.collect_list("customer_id")).alias("ids"), F.count(F.lit(1)).alias("n")
    ).filter(F.col("n") > 1)


def warehouse_units_by_month_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly fact rows, units and invoices per channel as stored."""
    facts = T.warehouse_facts(spark, folder).filter(F.col("date_id").isNotNull() & F.col("sucursal_id").isNotNull())
    return facts.groupBy(F.floor(F.col("date_id") / 100).cast("int").alias("month"), "sucursal_id").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("invoice_num").alias("invoices"),
    )


def sales_value_by_family_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Units, sales value and margin per product family and quarter."""
    facts = T.warehouse_facts(spark, folder).filter(F.col("date_id").isNotNull() & F.col("quantity").isNotNull())
    master = first_per_key(T.product_master(spark, folder).filter(F.col("PCODE").isNotNull()), ["PCODE"], ["ID"],
                           ["PRICE", "COST"])
    joined = facts.join(master, F.col("product_pcode") == F.col("PCODE"))
    month = ((F.col("date_id") / 100).cast("int") % 100)
    qty = F.col("quantity").cast("decimal(20,0)")
    return joined.groupBy(
        (F.col("date_id") / 10000).cast("int").alias("year"),
        (F.floor((month - 1) / 3) + 1).cast("int").alias("quarter"),
        F.substring("PCODE", 1, 2).alias("family"),
    ).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(qty * F.col("PRICE")).cast("decimal(38,2)").alias("value"),
        F.sum(qty * (F.col("PRICE") - F.col("COST"))).cast("decimal(38,2)").alias("margin"),
    )


TOP_CUSTOMERS = 10


def top_customers_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the most units in the loaded facts."""
    facts = T.warehouse_facts(spark, folder).filter(F.col("customer_id").isNotNull())
    per = facts.groupBy("customer_id").agg(F.sum("quantity").cast("bigint").alias("units"),
                                           F.count(F.lit(1)).alias("facts"))
    top = per.orderBy(F.desc_nulls_last("units"), F.asc("customer_id")).limit(TOP_CUSTOMERS)
    names = T.warehouse_customers(spark, folder).groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("units"), F.asc("customer_id"))).cast("int")
    )
    return ranked.join(names, "customer_id", "left").select("rank", "customer_id", "customer_name", "units", "facts")


DEDUPE_CUTOFF = 85.0


def customer_dedupe_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of customer keys whose names are near-duplicates (token-sort similarity >= 85).

    Earlier loads inserted unclean spellings and some names twice; this lists
    every pair of different keys a data steward should review, exact
    duplicates included (score 100).
    """
    from orderwash.functions.similarity import token_sort
    from orderwash.operators.fuzzy import similar_pairs

    cust = cut_lineage(
        T.warehouse_customers(spark, folder).filter(F.col("customer_name").isNotNull())
        .groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))
    )
    ts = cust.select(F.col("customer_id").alias("lid"), token_sort(F.col("customer_name")).alias("ls"))
    other = ts.select(F.col("lid").alias("rid"), F.col("ls").alias("rs"))
    pairs = similar_pairs(ts, other, DEDUPE_CUTOFF, ordered_self_join=True)
    a = cust.select(F.col("customer_id").alias("lid"), F.col("customer_name").alias("name_a"))
    b = cust.select(F.col("customer_id").alias("rid"), F.col("customer_name").alias("name_b"))
    return pairs.join(a, "lid").join(b, "rid").select(
        F.col("lid").alias("customer_id_a"), "name_a", F.col("rid").alias("customer_id_b"), "name_b", "score"
    )
