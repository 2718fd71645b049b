import random
from collections import Counter

from orderwash.llm import repeats
from orderwash.llm.repeats import LENGTH


def kept_bytes(rows):
    """Brute force: count every string of 400 bytes."""
    texts = {i: (text or "").encode() for i, text in rows}
    seen = Counter(t[p : p + LENGTH] for t in texts.values() for p in range(len(t) - LENGTH + 1))
    out = {}
    for i, text in texts.items():
        gone = set()
        for p in range(len(text) - LENGTH + 1):
            if seen[text[p : p + LENGTH]] > 1:
                gone.update(range(p, p + LENGTH))
        out[i] = bytes(b for p, b in enumerate(text) if p not in gone)
    return out


def test_what_remains_equals_brute_force(spark, no_docs):
    pick = random.Random(1)

    def text(n):
        return "".join(pick.choices("abcdé \n", k=n))

    shared, rows = [text(450), text(399), text(900)], [(0, None), (1, ""), (2, "x" * 1500), (3, text(3000)), (4, "x" * 399)]
    rows += [(10 + i, text(pick.randrange(500)) + shared[i % 3] + text(pick.randrange(500))) for i in range(30)]
    rows += [(50, shared[0] + "-" + shared[0]), (51, rows[3][1]), (52, rows[3][1][5:] + "z")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == kept_bytes(rows)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got)
    assert repeats.remove_repeats(no_docs).count() == 0
