import re
from collections import defaultdict

from orderwash.llm import exact_dedup


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def groups(rows):
    found = defaultdict(list)
    for doc_id, text, _ in rows:
        found[normal(text)].append(doc_id)
    return found


def test_groups_equal_brute_force(odd_docs, odd_rows):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(odd_docs).collect()}
    assert got == {i: (min(ids), len(ids), i == min(ids)) for ids in groups(odd_rows).values() for i in ids}


def test_a_group_over_many_partitions_keeps_one_row(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, concat('own ', id), 'copy') as text", "id as extra")
    assert docs.where("text = 'copy'").count() == 2000
    got = exact_dedup.exact_duplicates(docs).where("group_size > 1")
    assert [tuple(r) for r in got.groupBy("keep_id", "group_size").count().collect()] == [(1, 2000, 2000)]
    assert got.where("kept").count() == 1
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([1, *range(0, 3000, 3)])


def test_dropping_keeps_columns_and_repeated_rows_once(odd_docs, odd_rows):
    kept = exact_dedup.drop_exact_duplicates(odd_docs.union(odd_docs))
    texts = {i: (text, note) for i, text, note in odd_rows}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups(odd_rows).values())
    assert all((r.text, r.note) == texts[r.doc_id] for r in kept.collect())


def test_missing_ids_come_last(spark):
    docs = spark.createDataFrame([(None, "a"), (7, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect())
    assert got == [("7", "7", 2, True), ("None", "7", 2, False), ("None", "None", 2, False), ("None", "None", 2, True)]


def test_empty_table(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0


def test_columns_named_like_marks_of_the_operator(spark):
    rows = [(1, "a", 1, "x", None, 7), (2, "a", 2, "y", 4, 8), (3, "b", 3, None, 5, 9)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string, part_ int, sha_ string, content_ int, lead_ int")
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.schema == docs.schema and sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
