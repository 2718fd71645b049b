"""Review tables of the repairs, against the plain-Python models."""

import os

import pytest

import models
from orderwash.plans import review

from test_jobs import line_rows, master_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def test_snap_codes_to_master(spark, folder):
    web, _ = models.parse(line_rows(spark, folder, "web_order_lines"), "web")
    raw = [(f, n, l.replace('," ,', ',"",')) for f, n, l in line_rows(spark, folder, "catalog_order_lines")]
    cat, _ = models.parse(raw, "catalog")
    codes = [models.normalize(r["PCODE"]) for r in web + cat]
    want = models.snap_codes(codes, master_rows(spark, folder))
    got = {r.code: r for r in review.snap_codes_to_master(spark, folder).collect()}
    assert set(got) == set(want)
    for code, (score, best) in want.items():
        r = got[code]
        assert close(r.score, score) and r.best == best
        assert r.snapped == (best if score is not None and score >= 60 else code)


def test_snap_web_categories(spark, folder):
    recs, _ = models.parse(line_rows(spark, folder, "web_order_lines"), "web")
    recs = [r for r in recs if all(v is not None for v in r["_text"].values())]
    want = models.snap_rare_labels([models.strip(r["CATALOG"].upper()) for r in recs], 50)
    got = {r.label: r for r in review.snap_web_categories(spark, folder).collect()}
    assert set(got) == set(want)
    for label, (n, score, best) in want.items():
        r = got[label]
        assert r.n == n and close(r.score, score) and r.best == best


def test_suggest_name_matches(spark, folder):
    recs, _ = models.parse(line_rows(spark, folder, "web_order_lines"), "web")
    want = models.snap_rare_labels([r["CUSTNUM"] for r in recs], 10)
    got = {r.name: r for r in review.suggest_name_matches(spark, folder).collect()}
    assert set(got) == set(want)
    for name, (n, score, best) in want.items():
        r = got[name]
        assert r.n == n and close(r.score, score) and r.best == best
        assert r.suggested == (best if score is not None and score >= 80 else None)


def test_cluster_and_renames(spark, folder):
    recs, _ = models.parse(line_rows(spark, folder, "web_order_lines"), "web")
    recs = [r for r in recs if all(v is not None for v in r["_text"].values())]
    leaders = models.cluster(recs)
    got = {r.name: r.leader for r in review.cluster_customer_names(spark, folder).collect()}
    assert got == leaders
    for r in recs:
        r["CUSTNUM"] = leaders.get(r["CUSTNUM"], r["CUSTNUM"])
    renames = models.invoice_renames(recs)
    got = {r.name: (r.winner, r.INV) for r in review.unify_names_by_invoice(spark, folder).collect()}
    assert got == renames


def test_customer_dedupe_candidates(spark, folder):
    from orderwash.plans import warehouse
    from orderwash.sources import tables as T

    names = {}
    for r in T.warehouse_customers(spark, folder).collect():
        if r.customer_name is not None:
            names[r.customer_id] = min(names.get(r.customer_id, r.customer_name), r.customer_name)
    ids = sorted(names)
    ts = {i: models.token_sort(names[i]) for i in ids}
    want = {(a, b) for x, a in enumerate(ids) for b in ids[x + 1:] if models.passes(ts[a], ts[b], 85)}
    got = {(r.customer_id_a, r.customer_id_b) for r in warehouse.customer_dedupe_candidates(spark, folder).collect()}
    assert got == want
