"""The sales table and customer segments, on rows made up for the tests."""

import random
from decimal import Decimal

import numpy as np

from orderwash.plans import sales
from orderwash.sources import tables as T


def test_customer_measures(spark):
    master = spark.createDataFrame([(1, None, None, Decimal(2), None, "A", None), (2, None, None, Decimal(0), None, "B", None)], T.PRODUCT_MASTER_SCHEMA)
    facts = [(1, 20010301, "A", 3, 5), (1, 20010301, "A", 1, 5), (1, 20010301, "A", 1, None), (2, 20010311, "A", 1, 5), (2, 20010320, "B", 1, 5),
             (2, 20010320, "A", 0, 5), (3, 20010230, "A", 1, 5), (None, 20010320, "A", 1, 5)]
    table = spark.createDataFrame([(i, i, i, c, None if inv is None else Decimal(inv), d, code, 1, n) for i, (c, d, code, n, inv) in enumerate(facts)], T.FACTS_SCHEMA)
    assert sorted(map(tuple, sales.customer_measures(table, master).collect())) == [(1, 10, 2, Decimal(10)), (2, 0, 1, Decimal(2))]


def test_segments_find_separate_groups(spark):
    pick, groups = random.Random(1), [(5, 2, 50), (900, 2, 60), (10, 300, 90_000), (1_000, 400, 80_000), (100, 30, 2_000_000)]
    people = [(i, groups[i % 5][0] + pick.randrange(3), groups[i % 5][1], Decimal(groups[i % 5][2] + pick.randrange(9))) for i in range(60)]
    schema = "customer_id long, recency_days int, orders long, value decimal(38,2)"
    found = {r.customer_id: r.segment for r in sales.segment(spark.createDataFrame(people, schema), starts=4).collect()}
    assert len({(i % 5, s) for i, s in found.items()}) == 5 and set(found.values()) == {1, 2, 3, 4, 5}
    assert sales.segment(spark.createDataFrame([], schema)).collect() == []
    same = spark.createDataFrame([(i, 0, 1, Decimal(1)) for i in range(3)], schema)
    assert np.unique([r.segment for r in sales.segment(same, starts=1).collect()]).size == 1
