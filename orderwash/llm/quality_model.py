"""A byte-level convolutional network that scores text quality.

Every byte gets a small learned vector.  Learned filters slide over overlapping
windows that cover the whole document; each filter's strongest response is
taken within every stretch of 32 windows, and the mean and the maximum over the
stretches are combined into one probability.  Training and scoring are numpy.

The model is fitted on at most ``SAMPLE_ROWS`` labelled texts of at most
``SAMPLE_BYTES`` each, chosen by a hash of their ids; scoring reads every byte
of every text.  A missing text scores as an empty one.  Each row is scored by
itself.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.llm.frames import table, text_or_empty, utf8

SAMPLE_ROWS = 4000
SAMPLE_BYTES = 8 << 10
KEEP_SCORE = 0.3

_STEP = 8  # bytes from one window to the next; a window is two steps wide
_STRETCH = 32  # windows in a stretch
_DEPTH, _FILTERS = 4, 16
_BLOCK = _STEP * _STRETCH


@dataclass
class Network:
    byte: np.ndarray  # 256 x depth
    filters: np.ndarray  # (2 * step * depth) x filters
    bias: np.ndarray
    out: np.ndarray  # 2 * filters, for the mean and the maximum
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, random: np.random.Generator) -> Network:
        width = 2 * _STEP * _DEPTH
        return cls(*(x.astype(np.float32) for x in (
            random.normal(0, 1, (256, _DEPTH)), random.normal(0, width**-0.5, (width, _FILTERS)),
            np.zeros(_FILTERS), random.normal(0, 0.1, 2 * _FILTERS), np.zeros(1))))

    def responses(self, data: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Filter responses, stretches x windows x filters, of whole blocks of bytes.

        ``last`` are the last windows of texts; zero bytes follow them.
        """
        steps = self.byte[data].reshape(-1, _STEP * _DEPTH)
        half = steps.shape[1]
        windows = steps @ self.filters[:half] + self.bias
        after = np.roll(steps @ self.filters[half:], -1, axis=0)
        after[last] = np.tile(self.byte[0], _STEP) @ self.filters[half:]
        return (windows + after).reshape(-1, _STRETCH, _FILTERS)

    def combine(self, peaks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features and probability of each document from the peaks of its stretches."""
        sizes = np.diff(np.append(starts, len(peaks)))[:, None]
        features = np.hstack([np.add.reduceat(peaks, starts) / sizes, np.maximum.reduceat(peaks, starts)])
        return features, 1 / (1 + np.exp(-np.clip(features @ self.out + self.out_bias, -30, 30)))


def padded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts filled up with zero bytes to whole stretches, one more step at least, and their first stretches."""
    sizes = np.diff(bounds)
    blocks = (sizes + _STEP) // _BLOCK + 1
    starts = np.cumsum(blocks) - blocks
    out = np.zeros(int(blocks.sum()) * _BLOCK, np.uint8)
    shift = np.repeat(starts * _BLOCK - bounds[:-1], sizes)
    out[np.arange(len(data)) + shift] = data
    return out, starts


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01) -> Network:
    """Train on labelled texts by Adam; the same input always gives the same network."""
    random = np.random.default_rng(0)
    net = Network.fresh(random)
    names = [f.name for f in fields(Network)]
    mean, square = ({k: np.zeros_like(getattr(net, k)) for k in names} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            bounds = np.cumsum([0, *(len(texts[i]) for i in rows)])
            data, starts = padded(np.frombuffer(b"".join(texts[i] for i in rows), np.uint8), bounds)
            last = np.append(starts[1:], len(data) // _BLOCK) * _STRETCH - 1
            responses = net.responses(data, last)
            which, raw = responses.argmax(1), responses.max(1)
            peaks = np.maximum(raw, 0)
            features, score = net.combine(peaks, starts)
            loss = ((score - labels[rows]) / len(rows)).astype(np.float32)
            owner = np.repeat(np.arange(len(rows)), np.diff(np.append(starts, len(peaks))))
            to_features = loss[:, None] * net.out
            sizes = np.bincount(owner)[:, None]
            to_peaks = (to_features[:, :_FILTERS] / sizes)[owner]
            top = peaks == features[owner, _FILTERS:]
            to_peaks += np.where(top, to_features[owner, _FILTERS:], 0)
            to_peaks *= raw > 0
            # the bytes of the window with each peak
            first = (np.arange(len(peaks))[:, None] * _STRETCH + which) * _STEP
            window = np.append(data, np.zeros(_STEP, np.uint8))[first[..., None] + np.arange(2 * _STEP)]
            window[np.isin(first // _STEP, last), _STEP:] = 0
            inputs = net.byte[window].reshape(*first.shape, -1)
            to_window = (to_peaks[..., None] * net.filters.T).reshape(-1, _DEPTH)
            to_byte = np.stack([np.bincount(window.ravel(), x, 256) for x in to_window.T], 1)
            grads = {"byte": to_byte, "filters": np.stack([inputs[:, f].T @ to_peaks[:, f] for f in range(_FILTERS)], 1), "bias": to_peaks.sum(0),
                     "out": features.T @ loss + 1e-4 * net.out, "out_bias": loss.sum(keepdims=True)}
            step += 1
            for k in names:
                mean[k] += 0.1 * (grads[k] - mean[k])
                square[k] += 0.01 * (grads[k] ** 2 - square[k])
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                getattr(net, k)[...] -= rate * (1 - epoch / epochs) * change
    return net


def score_texts(net: Network, data: np.ndarray, bounds: np.ndarray, most: int = 1 << 20) -> np.ndarray:
    """The probability of each text; work goes in pieces of about ``most`` bytes, also within a long text."""
    scores, at, n = np.zeros(len(bounds) - 1), 0, len(bounds) - 1
    while at < n:
        end = max(at + 1, min(n, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1))
        own, starts = padded(data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at])
        last = np.append(starts[1:], len(own) // _BLOCK) * _STRETCH - 1
        peaks, piece = [], most // _BLOCK * _BLOCK
        for i in range(0, len(own), piece):
            part = own[i : i + piece + _BLOCK]  # with one more block, for the last window before it
            here = last - i // _STEP
            peaks.append(net.responses(part, here[(here >= 0) & (here < len(part) // _STEP)])[: piece // _BLOCK].max(1))
        peaks = np.concatenate(peaks)
        scores[at:end] = net.combine(np.maximum(peaks, 0), starts)[1]
        at = end
    return scores


def fit_quality(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> Network:
    """Fit on ``labelled`` (doc_id, text, quality), on a sample of at most ``rows`` rows.

    Without any labelled text, all documents score 0.5.
    """
    sample = (labelled.where("quality is not null").select("doc_id", text_or_empty().cast("binary").alias("text"), "quality")
        .where(F.octet_length("text") <= SAMPLE_BYTES)
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).toArrow())
    if not sample.num_rows:
        untaught = Network.fresh(np.random.default_rng(0))
        untaught.out[:] = 0
        return untaught
    return fit(sample["text"].to_pylist(), sample["quality"].to_numpy().astype(np.float32))


def quality_score(net: Network, text: str = "text") -> Column:
    """The probability that a text is of good quality, as a column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(net, *utf8(texts)))

    return score(text_or_empty(text))


def held_out() -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def learn_quality(spark: SparkSession, folder: str) -> Network:
    """The network for the ``labels`` of a folder, learnt from rows that are not held out."""
    labels = (table(spark, folder, "labels").where("quality is not null").where(~held_out())
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).select("doc_id", "quality"))
    return fit_quality(table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all ``documents``."""
    net = learn_quality(spark, folder)
    return (table(spark, folder, "documents")
        .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), quality_score(net).alias("score"))
        .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that the network for the folder's labels rejects."""
    return docs.where(quality_score(learn_quality(spark, folder)) >= KEEP_SCORE)
