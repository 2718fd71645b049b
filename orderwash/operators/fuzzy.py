"""Similarity joins on the indel ratio.

``similar_pairs`` returns every pair of strings whose similarity is at least a
cutoff, without comparing all pairs.  A cutoff ``t`` allows at most
``d = la + lb - 2*ceil(t*(la+lb)/200)`` insertions and deletions between
strings of lengths ``la`` and ``lb``.  The longer string is cut into ``d + 1``
segments.  Some segment ``i`` is then free of edits and has exactly ``i`` of them
before it, so it occurs intact in the shorter string, at one of few places (after
the multi-match-aware window of Li et al., *Pass-Join*, PVLDB 2011).  Each
distinct string is sent to the keys of its own segments and of those places,
and strings that meet under a key are compared there: first the characters
they have once and twice, then how often they have each, then their common
subsequence.  Only similar pairs leave the task.  Long strings would need very
many keys; there are few of them, so they are dealt into blocks, and each pair of
blocks is compared as if it were a key.

``best_match`` finds, for each value, the best-scoring choice with a tie order,
also below any cutoff.  Values and choices are dealt into blocks of bounded size,
and each pair of blocks is scored with numpy in its own task; only the best
choice of each value leaves it.  The work is one plan for any number of choices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwash.functions.similarity import ChoiceSet, PairedTexts, ratio_from_lcs
from orderwash.operators.relational import assign_ids, order_struct
from orderwash.session import cut_lineage
from orderwash.sources.tables import spread

# Values and choices that one task scores against each other.
VALUE_BLOCK = 1_000
CHOICE_BLOCK = 4_000

# Longer strings are compared in blocks.
LONGEST_CUT = 40
# Rows that are compared at once, if no key has more, and pairs that are held at once.
ROWS_AT_ONCE = 50_000
PAIRS_AT_ONCE = 1 << 20


def min_lcs(cutoff: float, la: int, lb: int) -> int:
    """Smallest LCS length reaching ``cutoff`` for strings of lengths la, lb."""
    need = Fraction(str(cutoff)) * (la + lb) / 200
    k = need.numerator // need.denominator
    return k if k == need else k + 1


def _layout(length: int, d: int) -> list[tuple[int, int, int]]:
    nseg = d + 1
    base, extra = divmod(length, nseg)
    segs, p = [], 0
    for i in range(nseg):
        ln = base + (1 if i >= nseg - extra else 0)
        segs.append((i, p, ln))
        p += ln
    return segs


def _allowed(cutoff: float, la: int, lb: int) -> int:
    """Insertions and deletions that ``cutoff`` allows between strings of these lengths; -1 if their lengths differ too much."""
    k = min_lcs(cutoff, la, lb)
    return la + lb - 2 * k if k <= min(la, lb) else -1


class KeyPlan:
    """Which keys a string of a given length is sent to, as the longer and as the shorter of a pair."""

    def __init__(self, counts: dict[int, int], cutoff: float):
        """``counts`` tells how many strings there are of each length."""
        self.cutoff = cutoff
        self.segments, self.places = {}, {n: [] for n in counts}
        self.as_longer, self.as_shorter = set(), set()  # lengths compared in blocks
        for lb in counts:
            edits = {la: _allowed(cutoff, la, lb) for la in counts if la <= lb}
            edits = {la: d for la, d in edits.items() if d >= 0}
            most = max(edits.values())
            if most >= lb or lb > LONGEST_CUT:
                self.as_longer.add(lb)
                self.as_shorter |= edits.keys()
                continue
            self.segments[lb] = _layout(lb, most)
            for la, d in edits.items():
                self.places[la] += [
                    (lb, i, p + shift, ln) for i, p, ln in self.segments[lb] for shift in range(-i, i + 1, 2)
                    if abs(la - lb - shift) <= d - i and 0 <= p + shift <= la - ln
                ]
        self.blocks = 1 + sum(counts[n] for n in self.as_longer | self.as_shorter) // CHOICE_BLOCK

    def keys(self, text: str) -> tuple[set[str], set[str]]:
        """Keys of a string as the longer and as the shorter of a pair."""
        n = len(text)
        longer = {f"{n} {i} {text[p:p + ln]}" for i, p, ln in self.segments.get(n, ())}
        shorter = {f"{lb} {i} {text[q:q + ln]}" for lb, i, q, ln in self.places[n]}
        if n in self.as_longer or n in self.as_shorter:
            own = crc32(text.encode()) % self.blocks
            if n in self.as_longer:
                longer |= {f"{own}/{other}" for other in range(self.blocks)}
            if n in self.as_shorter:
                shorter |= {f"{other}/{own}" for other in range(self.blocks)}
        return longer, shorter

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each string and key: key, longer and the columns of the string's row."""
        for whole in batches:
            for start in range(0, len(whole), 2_000):
                part = whole.slice(start, 2_000)
                keys, longer, rows = [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    for role, found in zip((True, False), self.keys(text)):
                        keys += found
                        longer += [role] * len(found)
                        rows += [row] * len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.string()), pa.array(longer, pa.bool_()), *part.take(pa.array(rows, pa.int64())).columns],
                    ["key", "longer", *part.schema.names])


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that are sorted by key in tables of about ``ROWS_AT_ONCE`` that hold all rows of their keys."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= ROWS_AT_ONCE and held[0].column("key")[0] != batch.column("key")[-1]:
            rows = pa.Table.from_batches(held)
            end = int(np.searchsorted(rows.column("key").to_numpy(), batch.column("key")[-1].as_py()))
            yield rows.slice(0, end)
            held = rows.slice(end).combine_chunks().to_batches()
            n -= end
    if n:
        yield pa.Table.from_batches(held)


def _meetings(keys: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings meet: starts of the shorter ones of a key, starts of the longer ones behind them, and ends."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.r_[starts[1:], len(keys)]
    middles = ends - np.add.reduceat(longer.astype(np.int64), starts)
    both = (middles > starts) & (ends > middles)
    return starts[both], middles[both], ends[both]


def _similar_of_keys(batches: Iterator[pa.RecordBatch], cutoff: float, label: str) -> Iterator[pa.RecordBatch]:
    """Labels of different strings that meet under a key and are similar: a, b (a < b) and the length of their LCS."""
    for rows in _whole_keys(batches):
        starts, middles, ends = _meetings(rows.column("key").to_numpy(), rows.column("longer").to_numpy())
        if not len(starts):
            continue
        # only strings that meet others are prepared
        sizes = ends - starts
        first = np.cumsum(sizes) - sizes
        kept = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
        rows = rows.take(pa.array(kept))
        texts, labels = PairedTexts(rows.column("text").to_pylist(), cutoff), rows.column(label).to_numpy()
        found = set()
        for i, j in texts.meet(first, first + middles - starts, first + sizes, PAIRS_AT_ONCE):
            for x, y, lcs in texts.similar(i, j):
                a, b = labels[x], labels[y]
                found.update((a, b, n) if a < b else (b, a, n) for a, b, n in zip(a.tolist(), b.tolist(), lcs.tolist()) if a != b)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["a", "b", "lcs"])


def similar_texts(texts: DataFrame, cutoff: float, label: str = "text") -> DataFrame:
    """Pairs of different strings with similarity at least ``cutoff``: a, b (a < b) and the length of their LCS.

    ``texts`` has a ``text`` column without nulls and repeats.  a and b are the
    strings or, to move less where there are many pairs, another unique
    ``label`` of them.
    """
    texts = texts.select(*{"text": 0, label: 0})
    plan = KeyPlan(dict(texts.groupBy(F.length("text")).count().collect()), cutoff)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema)
    kind = texts.schema[label].dataType.simpleString()
    return cut_lineage(
        spread(texts).mapInArrow(plan.send, f"key string, longer boolean, {columns}")
        .withColumn("key", F.xxhash64("key"))
        .repartition("key").sortWithinPartitions("key", "longer")
        .mapInArrow(lambda batches: _similar_of_keys(batches, cutoff, label), f"a {kind}, b {kind}, lcs long")
        .distinct())


def similar_pairs(left: DataFrame, right: DataFrame, cutoff: float,
                  left_id: str = "lid", left_text: str = "ls",
                  right_id: str = "rid", right_text: str = "rs",
                  ordered_self_join: bool = False) -> DataFrame:
    """All pairs ``(left_id, right_id, score)`` with similarity at least ``cutoff``.

    Ids must be unique on each side.  The texts are compared as given (apply
    :func:`token_sort` first for token-sort similarity).  With
    ``ordered_self_join`` (left and right being the same table) only pairs
    with ``left_id < right_id`` are returned.
    """
    lefts = left.select(F.col(left_id), F.col(left_text).alias("a")).filter(F.col("a").isNotNull())
    rights = right.select(F.col(right_id), F.col(right_text).alias("b")).filter(F.col("b").isNotNull())
    held = lefts.select("a") if ordered_self_join else lefts.select("a").union(rights.select("b"))
    texts = cut_lineage(held.groupBy("a").agg(F.count(F.lit(1)).alias("n")))
    close = similar_texts(texts.select(F.col("a").alias("text")), cutoff)
    score = ratio_from_lcs(F.col("lcs"), F.length("a"), F.length("b")).alias("score")
    equal = texts.filter("n > 1").select("a", F.col("a").alias("b"), F.lit(100.0).alias("score"))
    pairs = close.select("a", "b", score).union(close.select("b", "a", score)).union(equal)
    found = pairs.join(lefts, "a").join(rights, "b")
    if ordered_self_join:
        found = found.filter(F.col(left_id) < F.col(right_id))
    return found.select(left_id, right_id, "score")


def _best_of_block(values: pd.DataFrame, choices: pd.DataFrame) -> pd.DataFrame:
    """The best choice of a block for each value; the lowest rank wins ties."""
    choices = choices.sort_values("rank")
    texts = values["text"] if len(choices) else values["text"][:0]
    found = list(ChoiceSet(choices["choice"].tolist()).best(texts.tolist())) if len(texts) else []
    ranks = choices["rank"].to_numpy()
    return pd.DataFrame({"text": texts, "score": [score for score, _ in found], "rank": [ranks[i] for _, i in found]})


def _dealt(df: DataFrame, text: str, own: str, blocks: int, other: str, copies: int) -> DataFrame:
    """Rows in ``blocks`` blocks by the hash of their text, each block once for every block of the other side."""
    return df.withColumn(own, F.pmod(F.xxhash64(text), F.lit(blocks))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))


def best_match(values: DataFrame, value_id: str, value_text: str,
               choices: DataFrame, choice_id: str, choice_text: str,
               tie: Sequence[str | Column], cutoff: float, below_cutoff: bool = False) -> DataFrame:
    """For each value: ``score`` and ``best`` choice id.

    Values with no choice at or above ``cutoff`` get null score and best,
    unless ``below_cutoff`` is set: then they get their true best below the
    cutoff (null only when there are no choices).  ``tie`` orders choices of
    equal score.
    """
    values = cut_lineage(values.select(value_id, F.col(value_text).alias("text")).distinct())
    ranked = cut_lineage(assign_ids(
        choices.filter(F.col(choice_text).isNotNull())
        .select(F.col(choice_id).alias("best"), F.col(choice_text).alias("choice"), order_struct(tie).alias("_tie")),
        ["_tie"], name="rank").drop("_tie"))
    texts = values.filter(F.col("text").isNotNull()).select("text").distinct()
    n_values, n_choices = 1 + values.count() // VALUE_BLOCK, 1 + ranked.count() // CHOICE_BLOCK
    blocks = ["value_block", "choice_block"]
    found = (
        _dealt(texts, "text", "value_block", n_values, "choice_block", n_choices).groupBy(*blocks)
        .cogroup(_dealt(ranked.select("rank", "choice"), "choice", "choice_block", n_choices, "value_block", n_values)
                 .groupBy(*blocks))
        .applyInPandas(_best_of_block, "text string, score double, rank long")
    )
    best = found.groupBy("text").agg(F.max(F.struct("score", (-F.col("rank")).alias("first"))).alias("_b")).select(
        "text", F.col("_b.score").alias("score"), (-F.col("_b.first")).alias("rank"))
    if not below_cutoff:
        best = best.filter(F.col("score") >= cutoff)
    named = best.join(ranked.select("rank", "best"), "rank").select("text", "score", "best")
    return values.join(named, "text", "left").select(value_id, "score", "best")
