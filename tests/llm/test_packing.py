import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderwash.llm import packing
from orderwash.llm.packing import CREDIT, Queues

FILE = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_NAME)


def served_in_turn(queues):
    """The source of each token when every queue is credited and served round after round."""
    left, credit, out = queues.totals.tolist(), [0] * len(queues.totals), []
    while any(left):
        for q, share in enumerate(queues.credits.tolist()):
            credit[q] += share
            n = min(left[q], credit[q] // (CREDIT * queues.grain) * queues.grain)
            out += [q] * n
            left[q] -= n
            credit[q] -= n * CREDIT
    return out


@pytest.mark.parametrize(("totals", "shares"), [
    ([700, 300, 41, 1], [700, 300, 41, 1]), ([500, 500], [9, 1]), ([0, 130], [1, 1]), ([64], [1]), ([3, 900, 7], [1, 1, 5])])
def test_places_equal_a_round_by_round_run(totals, shares):
    sequence, grain = 64, 4
    credits = np.maximum(np.rint(np.array(shares) / sum(shares) * sequence * CREDIT).astype(np.int64), 1)
    queues = Queues(np.array(totals), credits, sequence, grain)
    pick, documents = np.random.default_rng(1), []
    for q, total in enumerate(totals):
        cuts = np.unique(pick.integers(0, total, 12)) if total else np.array([], np.int64)
        bounds = np.unique([0, *cuts, total])
        documents += [(q, a, b - a) for a, b in zip(bounds[:-1], bounds[1:])]
    pieces = packing.cut_documents(queues, *(np.array(c) for c in zip(*documents)))
    out = {}
    full = sum(totals) // sequence
    edges = queues.edges()
    for row, start, length, s, offset in zip(*pieces.values()):
        first = s * sequence if s < full else edges[s - full]
        for i in range(length):
            assert first + offset + i not in out
            out[first + offset + i] = (documents[row][0], documents[row][1] + start + i)
    assert [out[i][0] for i in range(sum(totals))] == served_in_turn(queues)
    for q, total in enumerate(totals):
        assert [out[i][1] for i in range(sum(totals)) if out[i][0] == q] == list(range(total))


@pytest.fixture(scope="module")
def sourced(spark, odd_docs):
    """Documents made up for the test, a third of them of one source and some of none."""
    return odd_docs.selectExpr("*", "case when doc_id % 3 = 0 then 'hot' when doc_id % 7 > 0 then concat('s', doc_id % 7) end as source",
                               "'x' as ids", "1 as queue")


def test_every_token_is_packed_once_in_the_corpus_mix(sourced, odd_rows):
    got = packing.pack_documents(sourced, FILE, sequence=256, grain=8).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(FILE), defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == r.length > 0
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text, _ in odd_rows:
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert sum((r.ids for r in own), []) == ids
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    lengths = []
    for s in range(len(sequences)):
        own = sorted(sequences[s], key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        lengths.append(sum(r.length for r in own))
    short = [n for n in lengths if n != 256]
    assert all(n & (n - 1) == 0 for n in short) and lengths[len(lengths) - len(short):] == short
    source = {r.doc_id: r.source for r in sourced.collect()}
    tokens = Counter()
    for r in got:
        tokens[source[r.doc_id]] += r.length
    share = tokens["hot"] / sum(tokens.values())
    for s in range(len(lengths) - len(short) - 3):  # the last rounds serve what rounding left
        hot = sum(r.length for r in sequences[s] if source[r.doc_id] == "hot")
        assert abs(hot - share * 256) <= 8 * len(tokens)


def test_weights_change_the_order_but_lose_nothing(sourced):
    got = packing.pack_documents(sourced, FILE, {"hot": 1, "s1": 1}, sequence=128, grain=8)
    assert got.agg({"length": "sum"}).first() == packing.pack_documents(sourced, FILE).agg({"length": "sum"}).first()


def test_no_documents_and_checksums(spark, no_docs, sourced, tmp_path):
    assert packing.pack_documents(no_docs.selectExpr("*", "'a' as source"), FILE).count() == 0
    sourced.write.parquet(str(tmp_path / "documents.parquet"))
    sums = {(r.doc_id, r.start): r for r in packing.pack_corpus(spark, str(tmp_path), FILE).collect()}
    for r in packing.pack_documents(sourced, FILE).where("start = 0").collect():
        if sums[r.doc_id, 0].length == r.length:  # the order of rows, and so the cuts, may differ between the tables
            assert sums[r.doc_id, 0].ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
