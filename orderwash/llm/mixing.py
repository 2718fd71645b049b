"""Mixing a corpus to target weights when documents belong to several domains at once.

A classifier learnt from a labelled table gives each document its share in
every domain.  Each document then gets a rate, the number of times it should
be seen, such that the expected tokens of each domain meet the target.  Of all
such rates under a lower bound, those nearest to 1 in the least-squares sense
are taken.  They follow from one number for each domain, its pull, which is
found by projected gradient steps scaled by the second derivative (Newton's
method): a scarce domain needs no more steps than others, and a step is one small
sum over all documents.  Targets that no rates can meet are logged.

The classifier compares byte pairs within segments of a text, so a text in two
languages gets a share in both.  It is fitted on at most ``SAMPLE_ROWS``
different labelled texts of at most ``SAMPLE_BYTES`` each, up to the same number
for each domain.  Tokens are words between white
space.  A missing or empty text has no tokens and equal shares.  Repeated rows
are separate documents, and equal texts always get equal rates.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.llm.frames import set_aside, table, text_or_empty, utf8
from orderwash.session import cut_lineage

log = logging.getLogger(__name__)

SAMPLE_ROWS = 2000
SAMPLE_BYTES = 16 << 10
SEGMENT = 256
#: The largest miss, as a share of a domain's target, at which the search ends.
CLOSE_ENOUGH = 1e-3
#: Weight of the pulls against the misses; keeps pulls finite if targets cannot be met.
_RIDGE = 1e-9
#: Parts of a step that are tried in one pass over the documents.
_PARTS = 0.25 ** np.arange(16)

#: Share of tokens that each language should have.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def _pairs(data: np.ndarray) -> np.ndarray:
    """Each byte with the one after it, as one number."""
    return data.astype(np.uint16) << np.uint16(8) | np.append(data[1:], np.uint8(32))


def fit_domains(labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Log probabilities of byte pairs, 65,536 x domains, from ``labelled`` (text, domain)."""
    texts = (labelled.where(F.col("domain").isin(domains)).select("domain", text_or_empty().cast("binary").alias("text"))
        .where(F.octet_length("text") <= SAMPLE_BYTES).withColumn("hash", F.xxhash64("text")))
    each = max(1, SAMPLE_ROWS // len(domains))
    # hashes are spread evenly, so those below a bound are about as many different texts as wanted, and some to spare
    found = texts.groupBy("domain").agg(F.approx_count_distinct("hash", 0.02)).collect()
    few = F.lit(False)
    for domain, n in found:
        part = 1.3 * each / max(n, 1)
        below = F.col("hash") < int((2 * part - 1) * 2**63) if part < 1 else F.lit(True)
        few |= (F.col("domain") == domain) & below
    sample = texts.where(few).groupBy("domain", "hash").agg(F.min("text").alias("text")).toArrow().sort_by("hash")
    counts, taken = np.full((1 << 16, len(domains)), 0.1), np.zeros(len(domains), int)
    for text, domain in zip(sample["text"].to_pylist(), sample["domain"].to_pylist(), strict=True):
        if taken[at := domains.index(domain)] < each:
            counts[:, at] += np.bincount(_pairs(np.frombuffer(text, np.uint8)), minlength=1 << 16)
            taken[at] += 1
    return np.log(counts / counts.sum(0)).astype(np.float32)


def memberships(model: np.ndarray, data: np.ndarray, bounds: np.ndarray, most: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each text and its shares in the domains, from all its segments."""
    n, domains = len(bounds) - 1, model.shape[1]
    shares, tokens, at = np.full((n, domains), 1 / domains), np.zeros(n, np.int64), 0
    while at < n:
        end = max(at + 1, min(n, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1))
        own, edges = data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        full = np.flatnonzero(np.diff(edges))
        if len(full):
            word = ~_WHITE[own]
            begins = word.copy()
            begins[1:] &= ~word[:-1] | np.isin(np.arange(1, len(own)), edges, assume_unique=False)
            tokens[at + full] = np.add.reduceat(begins.astype(np.int64), edges[full])
            starts = np.concatenate([np.arange(a, b, SEGMENT) for a, b in zip(edges[full], edges[full + 1], strict=True)])
            pairs = _pairs(own)
            likely = np.stack([np.add.reduceat(model[:, d][pairs], starts) for d in range(domains)], 1)
            likely = np.exp(likely - likely.max(1, keepdims=True))
            likely *= (np.diff(np.append(starts, len(own))) / likely.sum(1))[:, None]
            sums = np.add.reduceat(likely, np.searchsorted(starts, edges[full]))
            shares[at + full] = sums / sums.sum(1, keepdims=True)
        at = end
    return tokens, shares


def _rates(shares: np.ndarray, pull: np.ndarray, least: float) -> np.ndarray:
    """The rates under the pull of each domain; each follows from a document's own shares."""
    return np.maximum(least, 1 - shares @ pull)


def fit_rates(docs: DataFrame, model: np.ndarray, targets: np.ndarray, least: float = 0.0) -> np.ndarray:
    """The pull of each domain with which the expected tokens of all domains meet ``targets``.

    The total stays what it is, unless ``least`` is above 0: then it is free, as
    scarce domains can only grow.  A domain that no document holds enough of is
    left out, and the others share its target.
    """
    def weigh(texts: pa.Array) -> pa.Array:
        tokens, shares = memberships(model, *utf8(texts))
        return pa.StructArray.from_arrays([pa.array(tokens), pa.array(list(shares), pa.list_(pa.float64()))], ["tokens", "shares"])

    weights = cut_lineage(docs.select(F.arrow_udf(weigh, "tokens long, shares array<double>")(text_or_empty()).alias("w"))
        .select("w.*").where("tokens > 0"))
    domains, targets = len(targets), targets / targets.sum()
    everything, *most = weights.agg(F.sum("tokens"), *(F.max(F.col("shares")[d]) for d in range(domains))).first()
    pull = np.zeros(domains)
    if not everything:
        return pull
    present = np.array(most) >= np.minimum(targets, 0.5)
    if not (goal := targets * present).any():
        present, goal = np.ones(domains, bool), targets
    goal = goal / goal.sum()
    # tokens of a domain are compared with its part of the sum if that is free, else of the sum as it is
    free, fixed = (goal, 0 * goal) if least else (0 * goal, goal)

    def measure(pulls: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each of ``pulls``: the value to maximise, the tokens of the domains, and the second derivative."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(pulls), 1 + domains + domains**2))
            for batch in batches:
                shares = batch.column("shares").flatten().to_numpy().reshape(-1, domains)
                tokens = batch.column("tokens").to_numpy()[:, None] / everything
                off = (shares - free) * present
                pulled = off @ pulls.T
                rates = np.maximum(least, 1 - pulled)
                total[:, 0] += (tokens * ((rates - 1) ** 2 / 2 + rates * pulled)).sum(0)
                total[:, 1 : 1 + domains] += (tokens * rates).T @ shares
                total[:, 1 + domains :] += (tokens * (1 - pulled >= least)).T @ (off[:, :, None] * off[:, None]).reshape(len(off), -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

        sums = weights.mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total")).collect()
        value, mix, curve = np.split(np.array([x for _, x in sorted(map(tuple, sums))]).reshape(len(pulls), -1), [1, 1 + domains], 1)
        return value[:, 0] - pulls @ fixed - _RIDGE / 2 * (pulls**2).sum(1), mix, curve.reshape(-1, domains, domains)

    (value,), (mix,), (curve,) = measure(pull[None])
    while (np.abs(miss := (mix - free * mix.sum() - fixed) * present) > CLOSE_ENOUGH * goal.clip(CLOSE_ENOUGH)).any():
        tried = pull + _PARTS[:, None] * np.linalg.solve(curve + _RIDGE * np.eye(domains), miss - _RIDGE * pull)
        values, mixes, curves = measure(tried)
        best = values.argmax()
        if values[best] - value <= 1e-12 * abs(value):
            break
        pull, value, mix, curve = tried[best], values[best], mixes[best], curves[best]
    mix = mix / mix.sum()
    if (np.abs(mix - targets) > 0.01 * targets.clip(0.01)).any():
        log.warning("no rates meet the target shares %s; the nearest mix has %s", targets.round(4).tolist(), mix.round(4).tolist())
    # the shares of a document come to 1, so what all domains have in common can be part of each pull
    return pull - free @ pull


def mixing_rate(model: np.ndarray, pull: np.ndarray, least: float = 0.0) -> Column:
    """Tokens, domain shares and rate of a text, as a struct column."""
    def rate(texts: pa.Array) -> pa.Array:
        tokens, shares = memberships(model, *utf8(texts))
        return pa.StructArray.from_arrays([
            pa.array(tokens), pa.array(list(shares), pa.list_(pa.float64())), pa.array(_rates(shares, pull, least))],
            ["n_tokens", "shares", "rate"])

    return F.arrow_udf(rate, "n_tokens long, shares array<double>, rate double")(text_or_empty())


def rate_by_language(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0) -> Column:
    """Learn the languages from ``labelled`` (text, lang) and fit rates for ``docs`` to ``targets``."""
    model = fit_domains(labelled.select("text", F.col("lang").alias("domain")), list(targets))
    return mixing_rate(model, fit_rates(docs, model, np.array(list(targets.values())), least), least)


def copies(rate: Column, doc_id: Column) -> Column:
    """A whole number of copies that comes to the rate on average, the same for a document each time."""
    return F.floor(rate + F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) / 1_000_000).cast("int")


def weigh_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, language shares, rate and copies of all ``documents`` for the target mix."""
    docs = table(spark, folder, "documents")
    mixed = rate_by_language(docs, docs, LANGUAGE_TARGETS)
    return (docs.select("doc_id", mixed.alias("m")).select("doc_id", "m.*")
        .withColumn("copies", copies(F.col("rate"), F.col("doc_id"))))


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """``docs`` in the target mix: every document stays, those of scarce languages repeat."""
    mixed = rate_by_language(docs, labelled, targets or LANGUAGE_TARGETS, least=1.0)
    docs, restored = set_aside(docs, "doc_id", "text")
    return (docs.withColumn("copies_", copies(mixed["rate"], F.col("doc_id")))
        .withColumn("copy_", F.explode(F.sequence(F.lit(1), F.greatest("copies_", F.lit(1))))).select(*restored))
