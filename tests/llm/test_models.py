import itertools
import os
import random
import tracemalloc
from array import array

import numpy as np
import pytest

import corpus_pipeline
from orderwash.llm import mixing, pieces, quality_model


def test_network_learns_and_scores_whole_texts():
    pick = random.Random(2)
    texts = [" ".join(("GO!!" if bad else "go") + pick.choice("abc") for _ in range(pick.randrange(20, 300))).encode()
             for bad in (0, 1) * 150]
    labels = np.tile([1.0, 0.0], 150)
    net = quality_model.fit(texts[:200], labels[:200])
    bounds = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    scores = quality_model.score_texts(net, data, bounds)
    assert ((scores[200:] > 0.5) == labels[200:]).mean() > 0.95
    np.testing.assert_allclose(scores, quality_model.score_texts(net, data, bounds, most=1024), rtol=1e-4)
    late = b"go a " * 2000 + b"GO!!b " * 2000
    assert quality_model.score_texts(net, np.frombuffer(late, np.uint8), np.array([0, len(late)]))[0] < quality_model.score_texts(
        net, np.frombuffer(late[:10_000], np.uint8), np.array([0, 10_000]))[0]


def test_n_best_equals_all_segmentations():
    vocabulary = {p: (i, -s) for i, (p, s) in enumerate({" ": 3.0, " a": 1.5, "a": 2.0, "b": 2.5, "ab": 3.1, "ba": 2.2, "aba": 4.9, " ab": 4.0}.items())}
    lattice = pieces.PieceLattice(vocabulary, list(range(100, 356)), n=4)
    for text in ("ababa", "ab ba aba", "b a\nab", "aéb"):
        full, scores = " " + text, []
        for cuts in itertools.product((0, 1), repeat=len(full) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(full)]
            parts = [full[a:b] for a, b in itertools.pairwise(at)]
            if all(p in vocabulary or len(p) == 1 for p in parts):
                scores.append(sum(vocabulary[p][1] if p in vocabulary else lattice.unknown * len(p.encode()) for p in parts))
        got = lattice.encode(text)
        assert [s for s, _ in got] == pytest.approx(sorted(scores, reverse=True)[:4])
        assert {lattice.decode(array("i", ids)) for _, ids in got} == {text}


def test_a_long_text_without_blanks():
    """What is held grows with the text, not with its square."""
    vocabulary = {p: (i, -1.0 - i) for i, p in enumerate(["a", "b", "ab", "ba", " a"])}
    lattice = pieces.PieceLattice(vocabulary, list(range(100, 356)))
    text = "ab" * 30_000
    tracemalloc.start()
    best, second = lattice.encode(text)
    assert tracemalloc.get_traced_memory()[1] < 150e6
    tracemalloc.stop()
    assert best[0] >= second[0] and best[1] != second[1] and lattice.decode(np.frombuffer(second[1], np.int32)) == text


def test_encoding_restores_odd_texts(odd_docs, no_docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_NAME)
    got = pieces.encode_pieces(odd_docs, model)
    assert got.where("place = 0").count() == odd_docs.count()
    assert got.where("not restored").count() == 0
    assert pieces.encode_pieces(no_docs, model).count() == 0


def test_pipeline_keeps_the_second_best_segmentation(spark):
    docs = spark.createDataFrame([(1, "a made up text"), (2, None)], "doc_id long, text string")
    got = corpus_pipeline.encode(spark, docs, "").select("doc_id", "place").collect()
    assert sorted(map(tuple, got)) == [(1, 0), (1, 1), (2, 0)]


def test_rates_meet_the_targets(spark, no_docs):
    pick = random.Random(4)
    letters = {"en": "abcde", "de": "fghij"}  # made-up languages

    def text(lang, n):
        return " ".join("".join(pick.choices(letters[lang], k=4)) for _ in range(n))

    rows = [(i, text("en" if i % 4 else "de", pick.randrange(20, 200)), "en" if i % 4 else "de") for i in range(400)]
    rows += [(1000, None, None), (1001, text("en", 200) + " " + text("de", 200), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    targets = {"en": 0.5, "de": 0.5}
    got = docs.select("doc_id", mixing.rate_by_language(docs, docs, targets).alias("m")).select("doc_id", "m.*").toPandas()
    shares = np.stack(got.shares)
    np.testing.assert_allclose((got.n_tokens * got.rate) @ shares / got.n_tokens.sum(), [0.5, 0.5], atol=0.002)
    assert 0.4 < shares[got.doc_id == 1001][0][0] < 0.6
    mixed = mixing.mix_documents(docs, docs, targets)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == len(rows)
    assert mixing.mix_documents(no_docs, docs, targets).count() == 0


@pytest.mark.parametrize("least", [0.0, 1.0])
@pytest.mark.parametrize("sizes", [(970, 10, 10, 10), (5000, 300, 299, 1)])
def test_scarce_domains_meet_their_targets(spark, sizes, least, caplog):
    texts = {lang: f"{letter * 3} " * 10 for lang, letter in zip(mixing.LANGUAGE_TARGETS, "abcd", strict=True)}  # made-up languages
    labelled = spark.createDataFrame(list(texts.items()), "lang string, text string")
    rows = [(text,) for text, n in zip(texts.values(), sizes, strict=True) for _ in range(n)]
    docs = spark.createDataFrame(rows, "text string")
    got = docs.select(mixing.rate_by_language(docs, labelled, mixing.LANGUAGE_TARGETS, least).alias("m")).select("m.*").toPandas()
    mix = (got.n_tokens * got.rate) @ np.stack(got.shares)
    np.testing.assert_allclose(mix / mix.sum(), list(mixing.LANGUAGE_TARGETS.values()), rtol=0.005)
    assert got.rate.min() >= least and (least or mix.sum() == pytest.approx(got.n_tokens.sum(), rel=0.005))
    assert not caplog.records


def test_targets_that_cannot_be_met_are_logged(spark, caplog):
    labelled = spark.createDataFrame([("aaa " * 10, "en"), ("bbb " * 10, "de"), ("ccc " * 10, "fr")], "text string, lang string")  # made up
    docs = labelled.where("lang != 'fr'")
    got = docs.select(mixing.rate_by_language(docs, labelled, {"en": 0.6, "de": 0.2, "fr": 0.2}).alias("m")).select("m.rate").toPandas()
    assert sorted(got.rate) == pytest.approx([0.5, 1.5], rel=0.01)
    assert "no rates meet" in caplog.text


def test_copies_of_a_text_do_not_crowd_out_other_examples(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SAMPLE_ROWS", 40)
    # made-up languages; each text has a letter pair of its own
    rows = [(chr(200 + i) * 9, lang) for lang, ids in (("en", range(300)), ("de", range(300, 310))) for i in ids]
    once = spark.createDataFrame(rows, "text string, domain string")
    copied = once.union(once.crossJoin(spark.range(50)).select("text", "domain").where("domain = 'en'"))
    model = mixing.fit_domains(copied, ["en", "de"])
    np.testing.assert_array_equal(model, mixing.fit_domains(once, ["en", "de"]))
    for text, _ in rows[300:]:
        first, second = text[0].encode()
        assert model[first << 8 | second, 1] > model[:, 1].min()


def test_mixing_keeps_columns_named_like_its_own(spark):
    rows = [(1, "aaa " * 9, "en", 5, "x"), (2, "bbb " * 9, "de", None, "y")]  # made-up languages
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, copies_ int, copy_ string")
    mixed = mixing.mix_documents(docs, docs, {"en": 0.5, "de": 0.5})
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == set(rows)


def test_quality_of_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert quality_model.score_documents(spark, str(tmp_path)).collect() == []
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    assert quality_model.drop_poor_documents(spark, docs, str(tmp_path)).count() == 2  # nothing is known against them
