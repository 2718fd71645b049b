"""Dimensions, facts and checks of the star schema on hand-built rows (all made up for the test)."""

from datetime import datetime
from decimal import Decimal

import pytest

from orderwash.plans import warehouse as W
from orderwash.sources import tables as T

ORDERS = "ID long, source_id long, INV long, PCODE string, DATE timestamp_ntz, CATALOG string, QTY long, CUSTNUM string, ORIGEN string"


@pytest.fixture(scope="module")
def orders(spark):
    day = datetime(2023, 8, 5, 9, 30)
    return spark.createDataFrame([
        (1, 10, 501, "TY1", day, "TOYS", 2, "Anna Marlowe", "WEB"),
        (2, 11, 502, "TY1", datetime(2023, 8, 5, 20, 0), "PETS", 3, "Ivo Brandt", "WEB"),
        (3, 10, 503, "XX9", datetime(2024, 2, 29), "PETS", 2**40, "77", "CATALOG"),
        (4, 10, 503, "XX9", None, "PETS", 1, None, "CATALOG"),
    ], ORDERS)


@pytest.fixture(scope="module")
def master(spark):
    return spark.createDataFrame([
        (2, "T", "late", Decimal("9.00"), Decimal("5.00"), "TY1", "B"),
        (1, "T", "top", Decimal("3.50"), Decimal("1.25"), "TY1", "A"),
    ], T.PRODUCT_MASTER_SCHEMA)


def test_products_take_first_category_and_lowest_master_row(orders, master):
    rows = {r.product_id: tuple(r)[1:] for r in W.dim_product_rows(orders, master).collect()}
    assert rows == {"TY1": ("TOYS", "top", Decimal("3.50"), Decimal("1.25"), "A"), "XX9": ("PETS", None, None, None, None)}


def test_violations_name_each_broken_rule(spark, master):
    customers = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "x" * 256)], T.CUSTOMERS_SCHEMA)
    good = (1, 1, 1, 1, Decimal(5), 20230805, "TY1", 1, 1)
    facts = spark.createDataFrame([
        good, (2, 2, 2, 8, Decimal(5), 20230805, "TY1", 1, 1), (3, 3, 3, 1, Decimal(5), 20230231, "TY1", 7, 1),
        (4, 4, 4, 1, Decimal(5), 20230805, "Z" * 51, 2, 1), (5, 5, 5, None, None, None, None, None, None),
        (5, 6, 6, None, None, None, None, None, None),
    ], T.FACTS_SCHEMA)
    got = sorted((r.tbl, r.rule, r.id) for r in W.violations(facts, customers, master).collect())
    assert got == [
        ("dim_customers", "length", 3), ("dim_customers", "pk", 2), ("dim_customers", "pk", 2),
        ("fact_orders", "fk_channel", 3), ("fact_orders", "fk_customer", 2), ("fact_orders", "fk_date", 3),
        ("fact_orders", "fk_product", 4), ("fact_orders", "length", 4), ("fact_orders", "pk", 5), ("fact_orders", "pk", 5)]
