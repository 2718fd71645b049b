"""Late arrivals, baskets and retention against brute-force versions, on rows made up for the tests."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from orderwash.plans import insights
from orderwash.sources import tables as T


def test_late_arrivals(spark):
    pick = random.Random(4)
    start = datetime(2001, 3, 1)
    drops = [(feed, f"{feed}/n{n}/f_{start + timedelta(hours=7 * pick.randrange(60)):%Y%m%d_%H%M}_{i}.txt")
             for i in range(60) for feed in ("WEB", "CATALOG") for n in (1, 2)]
    when = {file: datetime.strptime("_".join(file.rsplit("/", 1)[1].split("_")[1:3]), "%Y%m%d_%H%M") for _, file in drops}
    records = [(feed, i, pick.choice([f for o, f in drops if o == feed])) for feed in ("WEB", "CATALOG") for i in range(200) for _ in range(2)]
    orders = [(feed, i, start + timedelta(minutes=pick.randrange(-5_000, 40_000)) if pick.random() < 0.9 else None)
              for feed in ("WEB", "CATALOG") for i in range(200) for _ in range(2)]
    expected = defaultdict(list)
    for feed in ("WEB", "CATALOG"):
        for i in range(200):
            dates = [d for o, j, d in orders if (o, j) == (feed, i) and d]
            if dates:
                file = min((when[f], f) for o, j, f in records if (o, j) == (feed, i))[1]
                folder, own, date = file.rsplit("/", 1)[0], when[file], min(dates)
                between = {when[f] for _, f in drops if f.rsplit("/", 1)[0] == folder and date < when[f] < own}
                expected[feed, len(between)].append((own - date) // timedelta(days=1))
    got = insights.late_arrivals(
        spark.createDataFrame(orders, "ORIGEN string, source_id long, DATE timestamp_ntz"),
        spark.createDataFrame(records, "ORIGEN string, ID long, file_name string"),
        spark.createDataFrame(drops, "ORIGEN string, file_name string"))
    assert {(r.ORIGEN, r.missed_drops): (r.orders, r.max_lag_days) for r in got.collect()} == {
        key: (len(lags), max(lags)) for key, lags in expected.items()}


@pytest.mark.parametrize("block", [2, 7, insights.BASKET_BLOCK])
def test_shared_baskets(spark, block):
    pick = random.Random(block)
    baskets = {i: set(pick.sample("abcdefghij", pick.choice([1, 1, 2, 4]))) for i in range(80)} | {99: {f"p{i}" for i in range(40)} | {"a"}}
    expected = Counter(pair for held in baskets.values() for pair in combinations(sorted(held), 2))
    items = spark.createDataFrame([(b, p) for b, held in baskets.items() for p in held], "basket long, product string")
    got = {(r.product_a, r.product_b): r.baskets for r in insights.shared_baskets(items, block).collect()}
    assert got == expected


def test_strength_of_product_pairs(spark):
    day, next_day = datetime(2001, 3, 1, 9), datetime(2001, 3, 2)
    rows = [("WEB", 1, day, "x"), ("WEB", 1, datetime(2001, 3, 1, 20), "y"), ("WEB", 1, day, "y"), ("WEB", 1, next_day, "x"),
            ("CATALOG", 1, day, "x"), ("CATALOG", 1, day, "y"), ("CATALOG", 2, day, "y"), ("WEB", None, day, "z"), ("WEB", 3, None, "z"),
            ("WEB", 4, day, "x"), ("WEB", 4, day, None)]
    got = insights.product_pairs(spark.createDataFrame(rows, "ORIGEN string, INV long, DATE timestamp_ntz, PCODE string"))
    assert [tuple(r) for r in got.collect()] == [("x", "y", 2, 2 / 4, 2 / 3, 2 * 5 / (4 * 3))]


def test_retention(spark):
    facts = [(1, 20010305), (1, 20010305), (1, 20010401), (1, 20020101), (2, 20010331), (3, 20011231), (3, 20020228), (None, 20010101),
             (4, None), (4, 20010230)]
    table = spark.createDataFrame([(i, i, i, c, None, d, "x", 1, 1) for i, (c, d) in enumerate(facts)], T.FACTS_SCHEMA)
    assert sorted(map(tuple, insights.retention(table).collect())) == [
        (200103, 0, 2, 1.0), (200103, 1, 1, 0.5), (200103, 10, 1, 0.5), (200112, 0, 1, 1.0), (200112, 2, 1, 1.0)]
