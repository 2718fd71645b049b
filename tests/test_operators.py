"""Table operators on small hand-built inputs and against brute-force models."""

import random

import numpy as np
from pyspark.sql import functions as F

from orderwash.functions.similarity import lcs_python, letter_marks, marks_apart
from orderwash.operators import cleaning as C
from orderwash.operators import relational as R
from orderwash.operators.clustering import greedy_leaders
from orderwash.operators import fuzzy
from orderwash.operators.fuzzy import similar_pairs
from orderwash.operators.profiling import exact_quantiles


def score_ok(a, b, cutoff):
    total = len(a) + len(b)
    return total == 0 or 200 * lcs_python(a, b) >= cutoff * total


def test_similar_pairs_matches_brute_force(spark):
    rng = random.Random(11)
    words = sorted({"".join(rng.choice("abcd") for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 12, 20])))
                    for _ in range(150)})
    left = spark.createDataFrame(list(enumerate(words)), "lid int, ls string")
    right = spark.createDataFrame(list(enumerate(reversed(words))), "rid int, rs string")
    rev = list(reversed(words))
    for cutoff in (85, 60, 40):
        got = {(r.lid, r.rid) for r in similar_pairs(left, right, cutoff).collect()}
        want = {(i, j) for i, a in enumerate(words) for j, b in enumerate(rev) if score_ok(a, b, cutoff)}
        assert got == want, cutoff


def test_marks_differ_by_no_more_than_the_edits(spark):
    pick = random.Random(11)
    texts = ["".join(pick.choices("aabcé Ωß漢", k=pick.randrange(9))) for _ in range(60)]
    df = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    for r in df.select("a", "b", marks_apart(letter_marks(F.col("a")), letter_marks(F.col("b"))).alias("apart")).collect():
        assert r.apart <= len(r.a) + len(r.b) - 2 * lcs_python(r.a, r.b)


def test_similar_pairs_self_join_once_per_pair(spark):
    # Made-up names for the test.
    words = ["Anna Marlowe", "Anna Marlow", "Ann Marlo", "Ivo Brandt", "Ivo Brand", "x"]
    df = spark.createDataFrame(list(enumerate(words)), "lid int, ls string")
    got = {(r.lid, r.rid) for r in similar_pairs(df, df.select(F.col("lid").alias("rid"), F.col("ls").alias("rs")),
                                                 85, ordered_self_join=True).collect()}
    want = {(i, j) for i in range(len(words)) for j in range(len(words)) if i < j and score_ok(words[i], words[j], 85)}
    assert got == want


def test_similar_pairs_of_long_and_crowded_strings(spark):
    rng = random.Random(3)
    crowd = ["Marlowe " + "".join(rng.choices("abcdefgh", k=6)) for _ in range(150)]
    words = ["".join(rng.choices("abcdefghijklmnop ", k=rng.randrange(25, 100))) for _ in range(25)]
    changed = ["".join(c for c in w if rng.random() > 0.1) for w in words for _ in range(3)]
    texts = crowd + words + changed + words[:3] + ["a\0b", "a\0bc", "", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "lid int, ls string")
    pairs = similar_pairs(df, df.select(F.col("lid").alias("rid"), F.col("ls").alias("rs")), 85, ordered_self_join=True)
    got = sorted((r.lid, r.rid) for r in pairs.collect())
    assert got == [(i, j) for i, a in enumerate(texts) for j, b in enumerate(texts) if i < j and score_ok(a, b, 85)]


def test_a_string_is_sent_to_few_keys():
    plan = fuzzy.KeyPlan(dict.fromkeys(range(1, 100), 10), 85)
    assert sum(map(len, plan.keys("Anna B. Marlowe"))) <= 50
    assert sum(map(len, plan.keys("Anna B. Marlowe " * 5))) <= 50


def sequential_leaders(order, edges):
    nbrs = {n: set() for n in order}
    for a, b in edges:
        nbrs[a].add(b)
        nbrs[b].add(a)
    leader = {}
    for n in order:
        if n in leader:
            continue
        leader[n] = n
        for m in order:
            if m in nbrs[n] and m not in leader:
                leader[m] = n
    return leader


def test_greedy_leaders_matches_sequential_walk(spark):
    rng = random.Random(5)
    for trial in range(4):
        n = 40
        order = list(range(n))
        rng.shuffle(order)
        edges = {(a, b) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.08}
        nodes = spark.createDataFrame([(x, order.index(x)) for x in range(n)], "name int, order int")
        e = spark.createDataFrame(sorted(edges) or [(0, 0)], "a int, b int")
        got = {r.name: r.leader for r in greedy_leaders(nodes, e).collect()}
        walk = sorted(range(n), key=lambda x: order.index(x))
        assert got == sequential_leaders(walk, edges), trial


def recs(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_similar_names_are_kept_as_pairs_of_places(spark):
    pick = random.Random(5)  # the names are made up for the test
    names = sorted({"".join(pick.choices("aaab", k=pick.randrange(13, 15))) for _ in range(80)}, key=lambda n: (-len(n), n))
    pairs = [(j, i) for i, a in enumerate(names) for j, b in enumerate(names[:i]) if score_ok(a, b, 85)]
    texts = spark.createDataFrame(list(enumerate(names)), "place long, text string")
    found = fuzzy.similar_texts(texts, 85, label="place")
    assert found.dtypes == [("a", "bigint"), ("b", "bigint"), ("lcs", "bigint")]
    assert sorted((r.a, r.b) for r in found.collect()) == sorted(pairs)
    df = spark.createDataFrame(list(enumerate(names)), "ID long, CUSTNUM string")
    got = {r.name: r.leader for r in C.cluster_names(df, "CUSTNUM", ["ID"]).collect()}
    assert got == sequential_leaders(names, [(names[a], names[b]) for a, b in pairs])


def test_cluster_names_is_not_transitive(spark):
    # Made-up customer names for the test.
    rows = [(1, 1, "Anna Marlowes"), (2, 1, "Anna Marlow"), (3, 1, "Ann Marlo")]
    df = recs(spark, rows, "ID long, INV long, CUSTNUM string")
    got = {r.name: r.leader for r in C.cluster_names(df, "CUSTNUM", ["ID"]).collect()}
    assert got == {"Anna Marlowes": "Anna Marlowes", "Anna Marlow": "Anna Marlowes", "Ann Marlo": "Ann Marlo"}


def test_invoice_rename_takes_highest_invoice_and_does_not_chain(spark):
    # Made-up invoices and names for the test.
    rows = [(1, 1, "Al"), (2, 1, "Alan"), (3, 2, "Al"), (4, 2, "Albert"), (5, 3, "Al")]
    df = recs(spark, rows, "ID long, INV long, CUSTNUM string")
    renames = {r.name: r.winner for r in C.invoice_renames(df, "CUSTNUM", "INV", ["ID"]).collect()}
    assert renames == {"Al": "Albert"}
    rows = [(1, 1, "Al"), (2, 1, "Alan"), (3, 2, "Alan"), (4, 2, "Alan B")]
    df = recs(spark, rows, "ID long, INV long, CUSTNUM string")
    renames = {r.name: r.winner for r in C.invoice_renames(df, "CUSTNUM", "INV", ["ID"]).collect()}
    assert renames == {"Al": "Alan", "Alan": "Alan B"}
    applied = C.apply_mapping(df, "CUSTNUM", C.invoice_renames(df, "CUSTNUM", "INV", ["ID"]), "name", "winner")
    assert [r.CUSTNUM for r in applied.orderBy("ID").collect()] == ["Alan", "Alan B", "Alan B", "Alan B"]


def test_snap_codes_ties_go_to_master_order(spark):
    master = recs(spark, [(1, "GD1001"), (2, "GD1010")], "ID long, PCODE string")
    codes = recs(spark, [("GD10!)",), ("ZZZZZZ",)], "code string")
    got = {r.code: (r.snapped, r.score) for r in C.snap_codes(codes, master, 60.0, below_cutoff=True).collect()}
    assert got["GD10!)"][0] == "GD1001" and round(got["GD10!)"][1], 2) == 66.67
    assert got["ZZZZZZ"][0] == "ZZZZZZ"
    empty = spark.createDataFrame([], "ID long, PCODE string")
    got = {r.code: (r.snapped, r.score) for r in C.snap_codes(codes, empty, 60.0, below_cutoff=True).collect()}
    assert got == {"GD10!)": ("GD10!)", None), "ZZZZZZ": ("ZZZZZZ", None)}


def test_snap_labels_prefers_higher_score_then_more_rows(spark):
    rows = [("PETS",)] * 60 + [("SPORTS",)] * 55 + [("PRTS",)]
    got = {r.label: r.snapped for r in C.snap_labels(recs(spark, rows, "CATALOG string"), "CATALOG", 50).collect()}
    assert got == {"PRTS": "SPORTS"}
    rows = [("A",)] * 50 + [("B",)] * 51
    got = {r.label for r in C.snap_labels(recs(spark, rows, "CATALOG string"), "CATALOG", 50).collect()}
    assert got == {"A"}


def test_impute_mode_and_first(spark):
    rows = [(1, "X1", "TOYS"), (2, "X1", "PETS"), (3, "X1", None), (4, None, None)]
    df = recs(spark, rows, "ID long, PCODE string, CATALOG string")
    mode = {r.ID: r.CATALOG for r in C.impute_by_group(df, "CATALOG", "PCODE", "mode").collect()}
    first = {r.ID: r.CATALOG for r in C.impute_by_group(df, "CATALOG", "PCODE", "first", ["ID"]).collect()}
    assert mode[3] == "PETS" and first[3] == "TOYS"
    assert mode[4] is None and first[4] is None


def test_singleton_repair_keep_and_null(spark):
    # Made-up invoices and customer numbers for the test.
    rows = [(1, 1, 7), (2, 1, 7), (3, 1, 901), (4, 2, 902), (5, 3, None)]
    df = recs(spark, rows, "ID long, INV long, CUSTNUM long")
    keep = {r.ID: r.CUSTNUM for r in C.repair_singletons(df, "CUSTNUM", "INV", ["ID"], "keep").collect()}
    null = {r.ID: r.CUSTNUM for r in C.repair_singletons(df, "CUSTNUM", "INV", ["ID"], "null").collect()}
    assert keep == {1: 7, 2: 7, 3: 7, 4: 902, 5: None}
    assert null == {1: 7, 2: 7, 3: 7, 4: None, 5: None}


def test_dedupe_keeps_lowest_id_with_nulls_equal(spark):
    rows = [(9, "a", None), (4, "a", None), (5, "b", 1)]
    df = recs(spark, rows, "ID long, X string, Y long")
    got = sorted((r.ID, r.copies) for r in R.dedupe_ignoring(df, "ID", ["X", "Y"], ["ID"]).collect())
    assert got == [(4, 2), (5, 1)]


def test_assign_ids_gapless_in_order(spark):
    rng = random.Random(2)
    keys = [(rng.randint(0, 3), rng.randint(0, 10**6), i) for i in range(3000)]
    df = spark.createDataFrame(keys, "a int, b long, c int").repartition(7)
    got = R.assign_ids(df, ["a", "b", "c"], name="ID", start=10).orderBy("ID").collect()
    assert [r.ID for r in got] == list(range(10, 3010))
    assert [(r.a, r.b, r.c) for r in got] == sorted(keys)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(4)
    rows = [("d", "x", float(rng.randint(0, 30))) for _ in range(501)] + [("d", "y", float(v)) for v in (5, 1)]
    long = spark.createDataFrame(rows, "dataset string, column string, value double")
    got = {r.column: (r.q1, r.median, r.q3) for r in exact_quantiles(long).collect()}
    for col in ("x", "y"):
        vals = np.array([v for _, c, v in rows if c == col])
        assert np.allclose(got[col], np.quantile(vals, [0.25, 0.5, 0.75]))


def test_best_match_over_several_blocks_is_exact(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "VALUE_BLOCK", 20)
    monkeypatch.setattr(fuzzy, "CHOICE_BLOCK", 15)
    rng = random.Random(5)

    def word():
        return "".join(rng.choice("abcd") for _ in range(rng.choice([0, 1, 4, 8, 12, 300])))

    values, choices = sorted({word() for _ in range(70)}), sorted({word() for _ in range(60)})
    left = spark.createDataFrame([(v, v) for v in values] + [("missing", None)], "v string, vt string")
    right = spark.createDataFrame([(c, i % 7, c) for i, c in enumerate(choices)], "c string, n int, ct string")

    def score(a, b):
        return 200.0 * lcs_python(a, b) / (len(a) + len(b)) if a or b else 100.0

    for cutoff, below in ((60, False), (60, True)):
        got = {r.v: (r.score, r.best) for r in
               fuzzy.best_match(left, "v", "vt", right, "c", "ct", ["n", "c"], cutoff, below_cutoff=below).collect()}
        want = {"missing": (None, None)}
        for v in values:
            s, _, best = min((-score(v, c), (i % 7, c), c) for i, c in enumerate(choices))
            want[v] = (-s, best) if below or -s >= cutoff else (None, None)
        assert got == want


def test_best_match_without_choices(spark):
    left = spark.createDataFrame([("a", "a")], "v string, vt string")
    none = spark.createDataFrame([], "c string, ct string")
    (row,) = fuzzy.best_match(left, "v", "vt", none, "c", "ct", ["c"], 60, below_cutoff=True).collect()
    assert (row.score, row.best) == (None, None)


def test_headers_match_without_regard_to_case(spark):
    from orderwash.sources import tables as T

    df = spark.createDataFrame([(7, "Nord")], "`CUSTOMER_ID ` long, Customer_Name string")
    (row,) = T.conform(df, T.CUSTOMERS_SCHEMA).collect()
    assert (row.customer_id, row.customer_name) == (7, "Nord")
