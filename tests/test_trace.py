"""Fates of exported lines, on lines made up for the test."""

from datetime import datetime

from orderwash.plans import trace
from orderwash.sources import parse as P
from orderwash.sources import tables as T

FILE = "web_orders/n1/b_20010302_0020.txt"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_web_lines(spark):
    whole = '7;5.00;"TY1";31/2/2001;"Toys";2.00;"Ann"'  # an impossible date is still a date
    texts = ["head", "", "junk", whole, '8;5.00;"TY1";1/3/2001;"Toys";;"Ann"', whole]
    lines = spark.createDataFrame([(FILE, i, text) for i, text in enumerate(texts, 1)], T.LINES_SCHEMA)
    fates = trace.lines_without_record(lines, P.WEB).unionByName(
        trace.web_fates(P.parse_records(lines, P.WEB, keep_text=True)), allowMissingColumns=True)
    facts = spark.createDataFrame([(1, 1, 7, None, None, None, None, 1, 1), (2, 2, 7, None, None, None, None, 1, 1)], T.FACTS_SCHEMA)
    assert rows(trace.mark_loaded(fates, facts, 1)) == [
        (FILE, 1, "header", None, False), (FILE, 2, "empty", None, False), (FILE, 3, "quarantined", None, False),
        (FILE, 4, "integrated", 7, True), (FILE, 5, "dropped", None, False), (FILE, 6, "integrated", 7, True)]
    assert {r.loaded for r in trace.mark_loaded(fates, facts, 2).collect()} == {False}


def test_catalog_records(spark):
    day = datetime(2001, 3, 1)
    values = [(5, 1, day, 9), (4, 1, day, 9), (4, 1, day, 9), (6, 1, None, 9), (3, 1, None, 9), (8, 2, day, 9)]
    records = spark.createDataFrame([("f", i, id, inv, date, "TOYS", "TY1", 1, name) for i, (id, inv, date, name) in enumerate(values)],
                                    "file_name string, line_no long, ID long, INV long, DATE timestamp_ntz, CATALOG string, PCODE string, QTY long, CUSTNUM long")
    assert rows(trace.catalog_fates(records)) == [
        ("f", 0, "merged", 4), ("f", 1, "integrated", 4), ("f", 2, "integrated", 4), ("f", 3, "dropped", None),
        ("f", 4, "dropped", None), ("f", 5, "integrated", 8)]
