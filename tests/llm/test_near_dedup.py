import random
import re
from itertools import combinations

from orderwash.llm import near_dedup


def word_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def components(rows, width):
    """Brute force: compare all pairs, then follow the links."""
    sets, least = {r[0]: word_set(r[1], width) for r in rows}, {r[0]: r[0] for r in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return {i: (len(sets[i]), least[i]) for i in sets}


def test_components_equal_brute_force(spark, odd_rows):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base, rows = pick.choices(words, k=150), [r[:2] for r in odd_rows]
    for i in range(80):  # a family of near copies, a chain of them, and texts that share a passage
        rows.append((1000 + i, " ".join(pick.choice(words) if pick.random() < 0.05 else w for w in base)))
        rows.append((2000 + i, " ".join(words[i : i + 60])))
        rows.append((3000 + i, " ".join(base[:50] + pick.choices(words, k=70))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for width in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, width).collect()}
        assert got == components(rows, width)


def test_one_document_of_each_group_stays(odd_docs, odd_rows, no_docs):
    left = near_dedup.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({least for _, least in components(odd_rows, 5).values()})
    assert near_dedup.near_duplicates(no_docs).count() == 0
