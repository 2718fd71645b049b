"""Supplier spellings and code corrections, made up for the tests."""

from orderwash.plans import review
from orderwash.sources import tables as T


def test_supplier_spellings_share_a_company(spark):
    names = ["Orvan Labs", "Orvan Labs, Inc.", "ORVAN  LABS", "labs orvan", "Orvan Labz", "The Company", "Company Inc", "Inc. Company", "Tremo", None, "Tremo"]
    master = spark.createDataFrame([(i, None, None, None, None, f"P{i}", name) for i, name in enumerate(names)], T.PRODUCT_MASTER_SCHEMA)
    got = {r.supplier: (r.company, r.products) for r in review.supplier_companies(master).collect()}
    orvan = "Orvan Labs, Inc."
    assert got == {**{n: (orvan, 1) for n in names[:5]}, "The Company": ("The Company", 1), "Company Inc": ("Inc. Company", 1),
                   "Inc. Company": ("Inc. Company", 1), "Tremo": ("Tremo", 2)}


def test_corrections_apply_to_whole_codes_once(spark):
    master = spark.createDataFrame([(1, None, None, None, None, "ab10", None), (2, None, None, None, None, "CD20", None)], T.PRODUCT_MASTER_SCHEMA)
    records = spark.createDataFrame([(1, "ab!O"), (2, "ABIO"), (3, "XX"), (4, None), (5, "cd2o"), (6, "ab!0 ")], "line_no int, PCODE string")
    fixes = spark.createDataFrame([("AB!0", "AB10"), ("XX", "ABI0"), ("ABI0", "AB10")], "code string, correct string")
    got = {r.line_no: tuple(r)[1:] for r in review.correct_codes(records, fixes, master).collect()}
    assert got == {1: ("ab!O", "AB10", True), 2: ("ABIO", "AB10", True), 3: ("XX", "ABI0", False), 4: (None, None, False),
                   5: ("cd2o", "CD20", True), 6: ("ab!0 ", "AB!0 ", False)}
