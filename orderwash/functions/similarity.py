"""String similarity used by the fuzzy joins.

The similarity of two strings is ``200 * LCS(a, b) / (len(a) + len(b))``, where
LCS is the length of their longest common subsequence (the indel ratio); two
empty strings score 100.  Token-sort similarity applies it to both strings
after splitting on white space, sorting the tokens by code point and joining
them with single spaces.  Matching is case-sensitive.

The LCS is computed bit-parallel (Crochemore et al., 2001) inside an
Arrow-batched pandas UDF: the pairs of a batch are vectorised with numpy for
strings up to 63 characters, and longer strings use Python integers as
arbitrarily wide bit vectors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

_WORD = 63

# Ship this module's code with the UDF so executors need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def token_sort(c: Column) -> Column:
    """Tokens split on white space, sorted by code point, joined by one space."""
    tokens = F.filter(F.split(c, r"(?U)\s+"), lambda t: t != "")
    return F.array_join(F.array_sort(tokens), " ")


# Characters fall into this many classes by code point; those of a script's alphabet stay apart.
_CLASSES = 64


def letter_marks(c: Column) -> Column:
    """Two bit sets of a string: the classes of characters it has at all, and those it has twice or more.

    An insertion or deletion changes at most one bit of both, so the bits that
    differ between two strings (:func:`marks_apart`) never outnumber the
    insertions and deletions between them.
    """
    none = F.struct(F.lit(0).cast("long").alias("once"), F.lit(0).cast("long").alias("twice"))

    def add(seen: Column, char: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.ascii(char) % _CLASSES).cast("int"))
        return F.struct(seen["once"].bitwiseOR(bit).alias("once"),
                        seen["twice"].bitwiseOR(seen["once"].bitwiseAND(bit)).alias("twice"))

    # splitting an empty string gives one empty string
    return F.aggregate(F.filter(F.split(c, ""), lambda char: char != ""), none, add)


def marks_apart(a: Column, b: Column) -> Column:
    """The number of bits in which the marks of two strings differ."""
    return F.bit_count(a["once"].bitwiseXOR(b["once"])) + F.bit_count(a["twice"].bitwiseXOR(b["twice"]))


def lcs_python(a: str, b: str) -> int:
    """Bit-parallel LCS length with Python integers (any length)."""
    if len(a) > len(b):
        a, b = b, a
    if not a:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def _codes(strings: list[str], width: int) -> np.ndarray:
    arr = np.array(strings, dtype=f"<U{max(width, 1)}")
    return arr.view(np.uint32).reshape(len(strings), max(width, 1))


def _numbered(*codes: np.ndarray) -> tuple[int, list[np.ndarray]]:
    """Code points as small numbers, 0 for none, and how many numbers there are."""
    used = np.zeros(1 + max(int(c.max(initial=0)) for c in codes), bool)
    for c in codes:
        used[c] = True
    used[0] = True
    numbers = np.cumsum(used) - 1
    return int(numbers[-1]) + 1, [numbers[c] for c in codes]


def lcs_of_codes(short: np.ndarray, la: np.ndarray, long_: np.ndarray) -> np.ndarray:
    """LCS lengths of aligned rows of code points padded with 0; ``la`` holds the lengths, 63 at most, of the first ones."""
    n = len(short)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    kinds, (a, b) = _numbered(short, long_)
    masks = np.zeros(n * kinds, dtype=np.uint64)  # where each row of the first has each character
    rows = np.arange(n) * kinds
    for i in range(int(la.max())):
        masks[rows + a[:, i]] |= np.uint64(1 << i)
    masks[rows] = 0
    full = (np.uint64(1) << la.astype(np.uint64)) - np.uint64(1)
    v = full.copy()
    for j in range(b.shape[1]):
        u = v & masks[rows + b[:, j]]
        v = ((v + u) | (v - u)) & full
    return la - np.bitwise_count(v).astype(np.int64)


def lcs_numpy(a: list[str], b: list[str]) -> np.ndarray:
    """LCS lengths of aligned pairs whose shorter string has at most 63 characters."""
    short = [x if len(x) <= len(y) else y for x, y in zip(a, b)]
    long_ = [y if len(x) <= len(y) else x for x, y in zip(a, b)]
    la = np.fromiter((len(s) for s in short), dtype=np.int64, count=len(a))
    return lcs_of_codes(_codes(short, max(map(len, short), default=0)), la, _codes(long_, max(map(len, long_), default=0)))


def lcs_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """LCS lengths of aligned pairs, vectorised where the strings allow it."""
    n = len(a)
    out = np.zeros(n, dtype=np.int64)
    fast = [
        i for i in range(n)
        if min(len(a[i]), len(b[i])) <= _WORD and "\x00" not in a[i] and "\x00" not in b[i]
    ]
    fast_set = set(fast)
    # Bucket the vectorised pairs by the longer length to limit padding work.
    if fast:
        order = sorted(fast, key=lambda i: max(len(a[i]), len(b[i])))
        step = 4096
        for s in range(0, len(order), step):
            idx = order[s : s + step]
            out[idx] = lcs_numpy([a[i] for i in idx], [b[i] for i in idx])
    for i in range(n):
        if i not in fast_set:
            out[i] = lcs_python(a[i], b[i])
    return out


def _lcs_series(a: pd.Series, b: pd.Series) -> pd.Series:
    """Arrow-batched LCS length of two string columns (null when either is null)."""
    valid = a.notna() & b.notna()
    res = pd.Series(np.zeros(len(a), dtype=np.int64), index=a.index)
    if valid.any():
        av = a[valid].astype(str).tolist()
        bv = b[valid].astype(str).tolist()
        res[valid] = lcs_lengths(av, bv)
    return res.where(valid, None).astype("Int64")


# Marked non-deterministic so that the optimizer evaluates it once per row
# instead of copying it into both a filter and a projection.
lcs_udf = pandas_udf(_lcs_series, LongType()).asNondeterministic()


def ratio_from_lcs(lcs: Column, la: Column, lb: Column) -> Column:
    """Indel ratio as a double from an LCS length and the two lengths."""
    total = la + lb
    return F.when(total == 0, F.lit(100.0)).otherwise(F.lit(200.0) * lcs / total)


def passes(lcs: Column, la: Column, lb: Column, cutoff: float) -> Column:
    """Exact test of ``ratio >= cutoff`` in integers: 200*LCS >= cutoff*(la+lb)."""
    total = la + lb
    return (total == 0) | (F.lit(200) * lcs >= F.lit(cutoff) * total)


def ratio(a: Column, b: Column) -> Column:
    """Indel ratio of two columns (0 to 100)."""
    return ratio_from_lcs(lcs_udf(a, b), F.length(a), F.length(b))


def token_sort_ratio(a: Column, b: Column) -> Column:
    """Token-sort ratio of two columns."""
    return ratio(token_sort(a), token_sort(b))


class MarkedTexts:
    """Strings with what bounds their LCS from above: how often they have characters of each class, and their marks.

    ``codes`` holds the code points of up to ``width`` characters, padded with 0.
    """

    def __init__(self, texts: list[str], width: int):
        n = len(texts)
        self.texts = texts
        self.lens = np.fromiter(map(len, texts), dtype=np.int64, count=n)
        self.codes = _codes(texts, min(width, int(self.lens.max(initial=1))))
        classes = np.arange(n)[:, None] * _CLASSES + self.codes % _CLASSES
        counts = np.bincount(classes[self.codes > 0], minlength=n * _CLASSES).reshape(n, _CLASSES)
        self.plain = (self.codes > 0).sum(axis=1) == self.lens  # all of the string is in codes
        for i in np.flatnonzero(~self.plain):
            points = np.array([ord(char) for char in texts[i]])
            counts[i] = np.bincount(points % _CLASSES, minlength=_CLASSES)
        self.counts = np.minimum(counts, 120).astype(np.int8)
        self.once, self.twice = (np.packbits(self.counts > k, axis=1).view(np.uint64).ravel() for k in (0, 1))


class ChoiceSet(MarkedTexts):
    """Choice strings prepared for finding the one most similar to a value.

    Choices over ``LONGEST`` characters are scored one by one, so that a few of
    them don't widen the table of all.
    """

    LONGEST = 256
    FIRST = 32

    def __init__(self, texts: list[str]):
        super().__init__(texts, self.LONGEST)
        self.kinds, (numbers,) = _numbered(self.codes)
        self.columns = np.ascontiguousarray(numbers.T)
        self.numbers = dict(zip(map(chr, self.codes.ravel().tolist()), numbers.ravel().tolist()))

    def lcs(self, value: str, among: np.ndarray | None = None) -> np.ndarray:
        """LCS length of ``value`` with every choice, or with those at the places ``among``."""
        among = np.arange(len(self.texts)) if among is None else among
        la = len(value)
        if len(among) == 0 or la == 0:
            return np.zeros(len(among), dtype=np.int64)
        if la > _WORD or "\x00" in value:
            return np.fromiter((lcs_python(value, self.texts[i]) for i in among), dtype=np.int64, count=len(among))
        masks = np.zeros(self.kinds, dtype=np.uint64)  # where the value has each character
        for i, char in enumerate(value):
            masks[self.numbers.get(char, 0)] |= np.uint64(1 << i)
        masks[0] = 0
        full = np.uint64((1 << la) - 1)
        v = np.full(len(among), full, dtype=np.uint64)
        for column in self.columns[: int(self.lens[among].max())]:
            u = v & masks[column[among]]
            v = ((v + u) | (v - u)) & full
        out = la - np.bitwise_count(v).astype(np.int64)
        for k in np.flatnonzero(~self.plain[among]):
            out[k] = lcs_python(value, self.texts[among[k]])
        return out

    def best(self, values: list[str]) -> Iterator[tuple[float, int]]:
        """Score and place of the most similar choice for each value; the first one wins ties.

        Marks bound each score from above, so only choices that can still win are scored.
        """
        marked = MarkedTexts(values, _WORD)
        for value, length, once, twice in zip(values, marked.lens, marked.once, marked.twice):
            total = self.lens + length
            apart = np.bitwise_count(self.once ^ once).astype(np.int64) + np.bitwise_count(self.twice ^ twice)
            bound = np.where(total == 0, 100.0, 200.0 * np.minimum((total - apart) // 2, np.minimum(self.lens, length)) / np.maximum(total, 1))

            def ratios(among: np.ndarray) -> np.ndarray:
                return np.where(total[among] == 0, 100.0, 200.0 * self.lcs(value, among) / np.maximum(total[among], 1))

            likely = np.argpartition(-bound, self.FIRST)[: self.FIRST] if len(bound) > self.FIRST else np.arange(len(bound))
            among = np.flatnonzero(bound >= ratios(likely).max())
            scores = ratios(among)
            first = int(np.argmax(scores))
            yield float(scores[first]), int(among[first])


class PairedTexts(MarkedTexts):
    """Strings prepared for finding the similar ones among many pairs of them."""

    def __init__(self, texts: list[str], cutoff: float):
        super().__init__(texts, _WORD)
        self.cutoff = Fraction(str(cutoff))
        totals = np.arange(2 * int(self.lens.max(initial=0)) + 1)
        self.needed = -(-self.cutoff.numerator * totals // (200 * self.cutoff.denominator))  # LCS length by both lengths' sum
        self.allowed = totals - 2 * self.needed

    def _near(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether the marks of strings (see :func:`letter_marks`) differ by no more than their lengths allow."""
        apart = np.bitwise_count(self.once[i] ^ self.once[j]) + np.bitwise_count(self.twice[i] ^ self.twice[j])
        lens = self.lens[j]
        if j.ndim == 2 and (lens == lens[0, 0]).all():
            lens = lens[:, :1]
        return apart <= self.allowed[self.lens[i] + lens]

    def meet(self, starts: np.ndarray, middles: np.ndarray, ends: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a row before and a row behind the middle of each range, without most of those that can't be similar."""
        pairs = (middles - starts) * (ends - middles)
        large = pairs > 2_000
        for start, middle, end in zip(starts[large], middles[large], ends[large]):
            for right in range(middle, end, 2_000):
                behind = np.arange(right, min(end, right + 2_000))[None, :]
                step = max(1, min(most, 200_000) // behind.size)
                for left in range(start, middle, step):
                    i, j = np.nonzero(self._near(np.arange(left, min(middle, left + step))[:, None], behind))
                    yield left + i, right + j
        starts, middles, ends, pairs = starts[~large], middles[~large], ends[~large], pairs[~large]
        before = np.cumsum(pairs) - pairs
        for part in np.split(np.arange(len(pairs)), np.flatnonzero(np.diff(before // most)) + 1):
            own = np.repeat(part, pairs[part])
            at = np.arange(len(own)) - np.repeat(before[part] - before[part[:1]], pairs[part])
            i, j = starts[own] + at // (ends - middles)[own], middles[own] + at % (ends - middles)[own]
            near = self._near(i, j)
            yield i[near], j[near]

    def similar(self, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Those of the pairs of rows that are similar or equal, with the length of their LCS; ``i`` has the shorter ones."""
        for start in range(0, len(i), 20_000):
            a, b = i[start : start + 20_000], j[start : start + 20_000]
            total = self.lens[a] + self.lens[b]
            near = np.abs(self.counts[a] - self.counts[b]).sum(axis=1, dtype=np.int64) <= self.allowed[total]
            a, b, need = a[near], b[near], self.needed[total[near]]
            plain = self.plain[a] & self.plain[b]
            lcs = np.zeros(len(a), dtype=np.int64)
            lcs[plain] = lcs_of_codes(self.codes[a[plain]], self.lens[a[plain]], self.codes[b[plain]])
            for k in np.flatnonzero(~plain):
                lcs[k] = lcs_python(self.texts[a[k]], self.texts[b[k]])
            found = lcs >= need
            yield a[found], b[found], lcs[found]
