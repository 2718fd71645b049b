import zlib

from orderwash.llm import shards


def test_shards_are_contiguous_and_near_equal(odd_docs, odd_rows):
    odd_rows = [r for r in odd_rows if r[2] != "long"]
    got = {r.doc_id: r for r in shards.assign_shards(odd_docs.where("note is null or note != 'long'"), 4).collect()}
    sizes = {i: len((text or "").encode()) + 1 for i, text, _ in odd_rows}
    total, place, slots = sum(sizes.values()), 0, {}
    for doc_id, text, _ in sorted(odd_rows):
        shard = place * 4 // total
        slot = slots[shard] = slots.get(shard, -1) + 1
        assert tuple(got[doc_id]) == (doc_id, sizes[doc_id], zlib.crc32((text or "").encode()), shard, slot)
        place += sizes[doc_id]
    for k in range(4):
        held = sum(sizes[i] for i, r in got.items() if r.shard == k)
        assert abs(held - total / 4) <= max(sizes.values())


def test_repeated_rows_missing_ids_and_no_rows(spark, odd_docs, no_docs):
    twice = odd_docs.union(odd_docs).union(spark.createDataFrame([(None, None, None)], odd_docs.schema))
    got = shards.assign_shards(twice, 3)
    assert got.count() == twice.count()
    assert [r.slot for r in got.where("shard = 0").orderBy("slot").collect()] == list(range(got.where("shard = 0").count()))
    assert shards.assign_shards(no_docs).count() == 0
