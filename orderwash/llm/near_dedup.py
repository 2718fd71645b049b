"""Near-duplicate detection with HyperMinHash sketches.

Documents are compared by their sets of word shingles.  A sketch spreads a set
over registers; each register keeps, of the smallest hash that falls to it, the
number of leading zeros and a few bits after them, 16 bits in all.  Bands of
registers name candidates, sketches estimate their similarity with a correction
for chance collisions, and full sets confirm each link.

Equal sets count as one node, so copies cost nothing.  In each band bucket the
nodes are first compared with one centre only; as soon as these links connect a
bucket, it is done.  Only nodes that remain apart from the rest of a bucket are
compared with its other members of similar size, by their sketches.  There a
second sketch, one parity bit for each of 2,048 parts of a set, rules out pairs
without error: two sets differ in at least as many shingles as in parities.

With 32 bands of 5 registers, two texts at the threshold of 0.8 miss each other
with a chance of about 3 in a million, more similar ones with less.

Texts without words have an empty set and link with nothing.  A missing text
counts as empty.  Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.llm.frames import slices, table, text_or_empty, utf8
from orderwash.llm.graphs import connected_components
from orderwash.llm.hashing import ByteSums, mix
from orderwash.session import cut_lineage

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Percent of the union that two sets must share.
SIMILAR = 80
#: Pairs whose estimate is lower aren't confirmed; it lies four standard errors below 80.
LEAST_ESTIMATE = 0.66

PARITIES = 2048

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_EMPTY = np.uint16(0xFFFF)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles of ``width`` words.

    A-Z count as lower case.  A text with fewer words has one shingle, all of them.
    """
    data = data | (((data >= 65) & (data <= 90)).view(np.uint8) << 5)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    word = ~_WHITE[data]
    before = np.concatenate([[False], word])[:-1] & ~edge[:-1]
    after = np.concatenate([word, [False]])[1:] & ~edge[1:]
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    words = ByteSums(data).of(starts, ends)
    first = np.searchsorted(starts, bounds)
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        total = mix(total + words[i : i + len(total)] + np.uint64(i + 1))
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(total[a : b - width + 1]))
        elif b > a:
            one = np.zeros(1, np.uint64)
            for i in range(a, b):
                one = mix(one + words[i : i + 1] + np.uint64(1000 + b - a))
            sets.append(one)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set: leading zeros and mantissa of the smallest hash in each."""
    register = (shingles >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)
    keys = np.sort((register << np.uint64(48)) | (mix(shingles) >> np.uint64(16)))
    register = (keys >> np.uint64(48)).astype(np.int64)
    least = np.flatnonzero(np.diff(register, prepend=-1))
    mantissa, exponent = np.frexp((keys[least] & np.uint64(2**48 - 1)).astype(np.float64))
    bits = ((mantissa * 2 - 1).clip(0) * (1 << MANTISSA_BITS)).astype(np.uint16)
    out = np.full(REGISTERS, _EMPTY)
    out[register[least]] = (48 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS) | bits
    return out


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each part of a set whether it has an odd number of shingles, 64 parts a number."""
    part = (shingles & np.uint64(PARITIES - 1)).astype(np.int64)
    return np.packbits((np.bincount(part, minlength=PARITIES) & 1).astype(np.uint8)).view(np.uint64)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash for each band that holds anything."""
    rows = registers.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64) + np.uint64(1))
    return keys[(rows != _EMPTY).any(1)]


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from pairs of sketches (rows of registers), corrected for chance collisions.

    Two different smallest hashes agree in leading zeros with a chance of about
    a third, and then in each mantissa with that of one value in all.
    """
    used = (a != _EMPTY) | (b != _EMPTY)
    equal = (used & (a == b)).sum(1) / np.maximum(used.sum(1), 1)
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return (equal - chance) / (1 - chance)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle sets of a column, made from about a megabyte of text at a time."""
    data, bounds = utf8(texts)
    for start, end in slices(bounds):
        yield from shingle_sets(data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start], width)


def _sketches(width: int):
    def sketches(texts: pa.Array) -> pa.Array:
        sizes, nodes, registers, odd = [], [], [], []
        for s in _sets(texts, width):
            sizes.append(len(s))
            nodes.append(blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            registers.append(sketch(s))
            odd.append(parities(s).tobytes())
        return pa.StructArray.from_arrays([
            pa.array(sizes, pa.int64()),
            pa.array(nodes, pa.binary()),
            pa.array([band_keys(r).view(np.int64) for r in registers], pa.list_(pa.int64())),
            pa.array([r.tobytes() for r in registers], pa.binary()),
            pa.array(odd, pa.binary()),
        ], ["n_shingles", "node", "bands", "registers", "parities"])

    return F.arrow_udf(sketches, "n_shingles long, node binary, bands array<long>, registers binary, parities binary")


def _likely_pairs(batches: Iterator[pa.RecordBatch], best_only: bool) -> Iterator[pa.RecordBatch]:
    """Pairs in the buckets, sorted by band and size, that sketches call similar and no link connects yet.

    Each node outside its bucket's main component is compared with the nodes of
    fitting size; only likely pairs leave the task, each with an upper bound
    of its similarity and whether ``b`` is in the main component.  With ``best_only`` these are a
    node's best pair with the main component and its best pair with others.
    """
    def pairs(bucket: pa.Table) -> pa.RecordBatch:
        size, label = bucket["size"].to_numpy(), np.array(bucket["label"].to_pylist(), object)
        registers = np.frombuffer(b"".join(bucket["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        odd = np.frombuffer(b"".join(bucket["parities"].to_pylist()), np.uint64).reshape(len(size), -1)
        aside = label != bucket["main"][0].as_py()
        low = np.searchsorted(size, np.ceil(size * SIMILAR / 100))
        high = np.searchsorted(size, np.floor(size * 100 / SIMILAR), side="right")
        left, right, likeness = [], [], []
        for i in np.flatnonzero(aside):
            j = np.arange(low[i], high[i])
            j = j[(label[j] != label[i]) & (~aside[j] | (j < i))]
            apart, both = np.bitwise_count(odd[j] ^ odd[i]).sum(1, dtype=np.int64), size[j] + size[i]
            most_alike = (both - apart) / (both + apart)  # the similarity if the sets differ in no more than that
            fits = 100 * (both - apart) >= SIMILAR * (both + apart)
            fits[fits] = estimate(registers[j[fits]], registers[i : i + 1]) >= LEAST_ESTIMATE
            j, most_alike = j[fits], most_alike[fits]
            if best_only:
                groups = (np.flatnonzero(aside[j]), np.flatnonzero(~aside[j]))
                best = np.array([x[most_alike[x].argmax()] for x in groups if len(x)], np.int64)
                j, most_alike = j[best], most_alike[best]
            left.append(np.full(len(j), i))
            right.append(j)
            likeness.append(most_alike)
        left, right = np.concatenate(left), np.concatenate(right)
        node = bucket["node"].combine_chunks()
        return pa.RecordBatch.from_arrays([
            node.take(pa.array(left, pa.int64())), node.take(pa.array(right, pa.int64())),
            pa.array(np.concatenate(likeness)), pa.array(~aside[right])], ["a", "b", "alike", "in_main"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        bands = batch.column("band").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(bands)) + 1), len(bands)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if start == end:
                continue
            if held and held[0].column("band")[0].as_py() != bands[start]:
                yield pairs(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pairs(pa.Table.from_batches(held))


def _similar(width: int):
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for left, right in zip(_sets(a, width), _sets(b, width), strict=True):
            shared = len(np.intersect1d(left, right, assume_unique=True))
            out.append(100 * shared >= SIMILAR * (len(left) + len(right) - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(similar, "boolean")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough."""
    return cut_lineage(pairs
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .where(_similar(width)("text_a", "text_b")).select("a", "b"))


def _unconnected(members: DataFrame, nodes: DataFrame, labels: DataFrame, best_only: bool) -> DataFrame:
    """Likely pairs (a, b) of nodes that share a band but no component; with ``best_only`` at most two for each ``a``."""
    placed = cut_lineage(members.join(labels, "node", "left")
        .select("band", "node", "size", F.coalesce("label", "node").alias("label")))
    main = cut_lineage(placed.groupBy("band", "label").agg(F.count("*").alias("n"))
        .groupBy("band").agg(F.max(F.struct("n", "label")).alias("top"), F.count("*").alias("labels"))
        .where("labels > 1").select("band", F.col("top.label").alias("main")))
    likely = (placed.join(main, "band").join(nodes.select("node", "registers", "parities"), "node")
        .repartition("band").sortWithinPartitions("band", "size")
        .mapInArrow(lambda batches: _likely_pairs(batches, best_only), "a binary, b binary, alike double, in_main boolean"))
    if best_only:
        likely = likely.groupBy("a", "in_main").agg(F.max(F.struct("alike", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    return cut_lineage(likely.select("a", "b").distinct())


def near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """Groups of linked documents: doc_id, n_shingles, component_id (the smallest doc_id in reach) and kept.

    ``docs`` has doc_id and text, ``width`` is the number of words in a shingle.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    sketches = cut_lineage(docs.select("doc_id", _sketches(width)("text").alias("s")).select("doc_id", "s.*"))
    nodes = cut_lineage(sketches.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
        F.first("registers").alias("registers"), F.first("parities").alias("parities")))

    # the centre of a bucket is the member that meets most others in all its bands: in a family
    # of near copies that is the text which the others vary, so most of them link with it directly
    members = nodes.select("node", "size", F.explode("bands").alias("band"))
    counts = cut_lineage(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    members = cut_lineage(members.join(counts, "band"))
    known = cut_lineage(members.groupBy("node").agg(F.sum("n").alias("meets")))
    buckets = cut_lineage(members.join(known, "node").groupBy("band").agg(F.max(F.struct("meets", "node")).alias("top"))
        .select("band", F.col("top.node").alias("centre")))
    members = cut_lineage(members.join(buckets, "band").select("band", "node", "size", "centre"))
    texts = cut_lineage(docs.join(members.select("node").distinct().join(nodes, "node").select("node", "least_id"),
                                  F.col("doc_id").eqNullSafe(F.col("least_id")))
        .where(_sketches(width)("text")["node"] == F.col("node")).dropDuplicates(["node"]).select("node", "text"))

    # each node with the centre that it shares most bands with
    stars = (members.where("node != centre").groupBy("node", "centre").agg(F.count("*").alias("n"))
        .groupBy("node").agg(F.max(F.struct("n", "centre")).alias("best")))
    links = _confirmed(stars.select(F.col("node").alias("a"), F.col("best.centre").alias("b")), texts, width)
    labels = connected_components(links)

    # what is left: nodes in a bucket that most of its other members don't connect with; the best
    # pair of each node connects most of them, so that few nodes need all their pairs confirmed
    for best_only in (True, False):
        more = _confirmed(_unconnected(members, nodes, labels, best_only), texts, width)
        if not more.isEmpty():
            labels = connected_components(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).union(more))

    labelled = cut_lineage(nodes.select("node", "least_id").join(labels, "node", "left")
        .select("node", "least_id", F.coalesce("label", "node").alias("label")))
    least = cut_lineage(labelled.groupBy("label").agg(F.min("least_id").alias("component_id")))
    named = cut_lineage(labelled.join(least, "label").select("node", "component_id"))
    return (sketches.select("doc_id", "n_shingles", "node").join(named, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """``docs`` with one document of each group, all columns as they are; rows that share an id go or stay together."""
    dropped = cut_lineage(near_duplicates(docs, width).where("not kept").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all ``documents`` by shingles of two words."""
    return near_duplicates(table(spark, folder, "documents"), width=2)
