"""Lineage cuts and the tables they leave."""

import os

from orderwash.session import cut_lineage, settle


def files_of(df):
    return [f.removeprefix("file://") for f in df.inputFiles()]


def test_settled_result_keeps_no_tables_of_its_steps(spark):
    source = cut_lineage(spark.range(20))
    steps = []

    def step(df, rule):
        steps.append(cut_lineage(df.filter(rule)))
        return steps[-1]

    def inner():
        return step(source, "id > 3")

    def build():
        return step(settle(inner), "id < 9")

    result = settle(build)
    assert all(not os.path.exists(f) for df in steps for f in files_of(df))
    assert sorted(r.id for r in result.collect()) == [4, 5, 6, 7, 8]
    assert source.count() == 20  # written before, so it stays

    inside = [f for f in files_of(cut_lineage(result)) if os.path.exists(f)]
    assert inside  # a cut outside of any build is kept
