"""Scalar functions: numbers, dates, text and the similarity scorer."""

import random
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderwash.functions import dates, numbers, similarity, text


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_to_int(spark):
    rows = one_col(spark, ["1.00", None, "x", "1.5", "12", "2.50", " 3", "007.000"]).select(
        numbers.to_int(F.col("v")).alias("n")
    ).collect()
    assert [r.n for r in rows] == [1, None, None, None, 12, None, None, 7]


def test_month_year_day(spark):
    values = ["8/97/29 00:00:00", "1/68/5 00:00:00", "1/69/5 00:00:00", "2/97/30 00:00:00", "junk", None]
    rows = one_col(spark, values).select(dates.parse_month_year_day(F.col("v")).alias("d")).collect()
    assert [r.d for r in rows] == [
        datetime(1997, 8, 29), datetime(2068, 1, 5), datetime(1969, 1, 5), None, None, None,
    ]


def test_day_first(spark):
    values = ["17/3/2000 00:00:00", "3/4/2000", "31/4/2001", "1/1/1998 02:08:29", "2000-01-01"]
    rows = one_col(spark, values).select(dates.parse_day_first(F.col("v")).alias("d")).collect()
    assert [r.d for r in rows] == [
        datetime(2000, 3, 17), datetime(2000, 4, 3), None, datetime(1998, 1, 1, 2, 8, 29), None,
    ]


def test_calendar_row(spark):
    df = spark.createDataFrame([(datetime(1997, 8, 29, 10),), (datetime(1997, 8, 29, 23),)], "t timestamp_ntz")
    rows = df.select(F.to_date("t").alias("d")).distinct().select(*dates.calendar_columns(F.col("d"))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.date_id, r.month_name, r.month_short, r.day_of_week, r.day_name, r.quarter, r.is_weekend) == (
        19970829, "August", "Aug", 5, "Friday", 3, False,
    )


def test_strip_and_case(spark):
    df = one_col(spark, ["\t Pets ", "TOYS", "Toys", "123", None])
    rows = df.select(text.strip(F.col("v")).alias("s"), text.is_upper(F.col("v")).alias("u")).collect()
    assert [r.s for r in rows] == ["Pets", "TOYS", "Toys", "123", None]
    assert [r.u for r in rows] == [False, True, False, False, None]


def test_normalize_code(spark):
    rows = one_col(spark, ["ty7o10", "GD1OO1 ", None]).select(text.normalize_code(F.col("v")).alias("c")).collect()
    assert [r.c for r in rows] == ["TY7010", "GD1001 ", None]


def test_ratio_hand_cases(spark):
    pairs = [("PEST", "PETS"), ("GARDNING", "GARDENING"), ("CC220", "CC2200"), ("", ""), ("A", "")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [round(r.s, 2) for r in df.select(similarity.ratio(F.col("a"), F.col("b")).alias("s")).collect()]
    assert got == [75.0, 94.12, 90.91, 100.0, 0.0]


def test_token_sort_ratio_is_case_sensitive(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Anna Marlowe", "Marlowe Anna"), ("Anna Marlowe", "ANNA MARLOWE")], "a string, b string")
    got = [round(r.s, 2) for r in df.select(similarity.token_sort_ratio(F.col("a"), F.col("b")).alias("s")).collect()]
    assert got == [100.0, 25.0]


def textbook_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcä Ñ", max_size=90), st.text(alphabet="abcä Ñ", max_size=90))
def test_lcs_matches_textbook(a, b):
    assert similarity.lcs_python(a, b) == textbook_lcs(a, b)
    assert int(similarity.lcs_lengths([a], [b])[0]) == textbook_lcs(a, b)


def test_lcs_vectorised_batch():
    rng = random.Random(3)
    a = ["".join(rng.choice("xyz") for _ in range(rng.randint(0, 70))) for _ in range(400)]
    b = ["".join(rng.choice("xyz") for _ in range(rng.randint(0, 70))) for _ in range(400)]
    got = similarity.lcs_lengths(a, b)
    assert [int(x) for x in got] == [textbook_lcs(x, y) for x, y in zip(a, b)]


def test_best_choice_scores_few_choices():
    pick = random.Random(5)
    choices = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randrange(8, 16))) for _ in range(1_000)]
    scored = []

    class Counted(similarity.ChoiceSet):
        def lcs(self, value, among=None):
            scored.append(len(self.texts) if among is None else len(among))
            return super().lcs(value, among)

    values = [c[1:] + "x" for c in choices[:20]] + ["", "a\0b", "x" * 70]
    for value, (score, place) in zip(values, Counted([*choices, "", "a\0b"]).best(values)):
        ratios = [200 * similarity.lcs_python(value, c) / max(1, len(value) + len(c)) if value or c else 100.0
                  for c in [*choices, "", "a\0b"]]
        assert (score, place) == (max(ratios), ratios.index(max(ratios)))
    assert sum(scored[:40]) < 20 * 150
