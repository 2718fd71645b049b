"""Whole jobs on the smallest tables, against the plain-Python models."""

import os

import pytest
from pyspark.sql import functions as F

import models
from orderwash.plans import orders, warehouse
from orderwash.sources import parse as P
from orderwash.sources import tables as T


def line_rows(spark, folder, name):
    df = spark.read.parquet(os.path.join(folder, name + ".parquet"))
    return [(r.file_name, r.line_no, r.line) for r in df.collect()]


def master_rows(spark, folder):
    return [(r.ID, r.PCODE) for r in T.product_master(spark, folder).collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_parse_accounts_for_every_line(spark, folder):
    for feed, name in ((P.WEB, "web_order_lines"), (P.CATALOG, "catalog_order_lines")):
        raw = line_rows(spark, folder, name)
        if feed is P.CATALOG:
            raw = [(f, n, l.replace('," ,', ',"",')) for f, n, l in raw]
        want_recs, want_bad = models.parse(raw, feed.name)
        lines = spark.createDataFrame(raw, "file_name string, line_no long, line string")
        got = P.parse_records(lines, feed).collect()
        bad = P.malformed_lines(lines, feed).collect()
        assert sorted((r.file_name, r.line_no) for r in bad) == sorted((f, n) for f, n, _ in want_bad)
        want = {(r["file_name"], r["line_no"]): tuple(r[c] for c in feed.fields) for r in want_recs}
        have = {(r.file_name, r.line_no): tuple(r[c] for c in feed.fields) for r in got}
        assert have == want


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_web_matches_model(spark, folder):
    want = models.clean_web(line_rows(spark, folder, "web_order_lines"), master_rows(spark, folder))
    got = orders.clean_web_orders(spark, folder)
    cols = orders.WEB_COLUMNS
    assert rows_of(got, cols) == sorted(tuple(r[c] for c in cols) for r in want)


def test_clean_catalog_matches_model(spark, folder):
    raw = [(f, n, l.replace('," ,', ',"",')) for f, n, l in line_rows(spark, folder, "catalog_order_lines")]
    want = models.clean_catalog(raw, master_rows(spark, folder))
    got = orders.clean_catalog_orders(spark, folder)
    cols = orders.CATALOG_COLUMNS
    assert rows_of(got, cols) == sorted(tuple(r[c] for c in cols) for r in want)


def test_integrate_numbers_rows_gaplessly(spark, small):
    out = orders.integrate_orders(spark, small)
    web = orders.clean_web_orders(spark, small).count()
    rows = out.orderBy("ID").collect()
    assert [r.ID for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.ORIGEN == "WEB" for r in rows[:web]) and all(r.ORIGEN == "CATALOG" for r in rows[web:])
    assert [r.source_id for r in rows[:web]] == sorted(r.source_id for r in rows[:web])


def test_enrichment_joins_customer_number_to_web_invoice(spark):
    # Made-up orders and names for the test.
    web = spark.createDataFrame(
        [(3, 501, "Anna Marlowe", "f", 2), (2, 501, "A. Marlowe", "f", 1)],
        "ID long, INV long, CUSTNUM string, file_name string, line_no long",
    )
    cat = spark.createDataFrame(
        [(1, 9001, None, "TOYS", "TY7010", 1, 501, "CATALOG", "g", 2),
         (2, 9001, None, "TOYS", "TY7010", 2, 999, "CATALOG", "g", 3)],
        "ID long, INV long, DATE timestamp_ntz, CATALOG string, PCODE string, QTY long, CUSTNUM long, "
        "ORIGEN string, file_name string, line_no long",
    )
    got = {r.ID: r.CUSTNUM for r in orders.enrich_catalog(cat, web).collect()}
    assert got == {1: "A. Marlowe", 2: "999"}


def test_warehouse_load_is_idempotent(spark, small):
    wh = warehouse.seeded_warehouse(spark, small)
    master = T.product_master(spark, small)
    integrated = orders.integrated(spark, small)
    first, counts = warehouse.load(integrated, master, wh)
    assert counts["fact_orders"] == first.count() > 0
    _, again = warehouse.load(integrated, master, wh)
    assert again == {"dim_date": 0, "dim_products": 0, "dim_customers": 0, "fact_orders": 0}
    ids = [r.id for r in wh.read("fact_orders").collect()]
    assert len(ids) == len(set(ids))
    facts = wh.read("fact_orders").filter(F.col("sucursal_id").isNotNull())
    dup = facts.join(first.select("sucursal_id", "source_id"), ["sucursal_id", "source_id"]).groupBy(
        "sucursal_id", "source_id").count().filter("count > 1")
    assert dup.count() == 0


def test_notebook_rules_flow(spark, small):
    from orderwash.plans import notebook

    rows = notebook.integrate_orders_notebook_rules(spark, small).orderBy("ID").collect()
    assert [r.ID for r in rows] == list(range(1, len(rows) + 1))
    web = [r for r in rows if r.ORIGEN == "WEB"]
    cat = [r for r in rows if r.ORIGEN == "CATALOG"]
    assert web and cat and rows[: len(web)] == web
    assert all(r.CUSTNAME is not None and r.CUSTNUM is None for r in web)
    assert all(r.CUSTNUM is not None and r.CUSTNAME is None for r in cat)
    assert all(v is not None for r in web for v in (r.INV, r.PCODE, r.DATE, r.CATALOG, r.QTY))
    # Case is kept: some catalog categories are not upper case.
    assert any(r.CATALOG != r.CATALOG.upper() for r in cat)


def test_cleaned_orders_are_staged_with_a_header(spark, small, tmp_path):
    before = spark.conf.get("orderwash.work.dir")
    spark.conf.set("orderwash.work.dir", str(tmp_path))
    try:
        result = orders.clean_web_orders(spark, small)
    finally:
        spark.conf.set("orderwash.work.dir", before)
    (path,) = tmp_path.glob("clean_web_orders-*/orders")
    staged = spark.read.option("header", True).option("escape", '"').csv(str(path))
    assert staged.columns == result.columns and staged.count() == result.count() > 0
