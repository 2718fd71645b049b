"""Removal of long passages that occur more than once in a corpus.

Every byte inside a string of 400 bytes that also starts elsewhere is removed.
Sorting the suffixes at all bytes would move hundreds of times the corpus, so
suffixes start at anchors only: in each stretch of 400 bytes the position whose
next 64 bytes have the smallest fingerprint.  Equal strings have their anchors
at the same places, so each repeated string shows up among suffixes with equal
leading bytes, and each string belongs to exactly one anchor.

Suffixes that lead alike are range-partitioned by sampled splitters and sorted
together with the bytes before them; within a bucket all 400-byte strings are
sorted by leading bytes, place and fingerprint, and neighbours that agree are
repeats.  Copies of the same surroundings are counted and sent once.

A missing, empty or short text loses nothing.  Strings never cross documents,
and are judged on the input.  Rows that share both id and text are copies of
each other like any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.llm.frames import bounded, table, text_or_empty, utf8
from orderwash.llm.hashing import ByteSums, mix
from orderwash.session import cut_lineage

LENGTH = 400
LEAD = 64
_CHOICES = LENGTH - LEAD + 1
_PLACE = np.uint64(2**32 - 1)


def anchors(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The anchors of texts that stand end to end.

    For each anchor: row, at (its position), first and last (the starts of the
    strings that belong to it), lead and context (fingerprints of the bytes
    that follow it and of all bytes of its strings).  Positions count from the
    start of the row's text.
    """
    sizes = np.diff(bounds)
    starts = np.concatenate([np.zeros(0, np.int64), *(
        np.arange(a, a + n - LENGTH + 1) for a, n in zip(bounds[:-1], sizes, strict=True) if n >= LENGTH)])
    if not len(starts):
        return {k: np.zeros(0, t) for k, t in (("row", np.int64), ("at", np.int64), ("first", np.int64), ("last", np.int64), ("lead", np.uint64), ("context", np.uint64))}
    sums = ByteSums(data)
    lead = sums.windows(LEAD)
    keys = np.full((len(lead) // _CHOICES + 2) * _CHOICES, np.iinfo(np.uint64).max)
    keys[: len(lead)] = (lead & ~_PLACE) | np.arange(len(lead), dtype=np.uint64)
    blocks = keys.reshape(-1, _CHOICES)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    at = (np.minimum(behind[starts], ahead[starts + _CHOICES - 1]) & _PLACE).astype(np.int64)
    begins = np.flatnonzero(np.diff(at, prepend=-1))
    first, last, at = starts[begins], starts[np.append(begins[1:], len(starts)) - 1], at[begins]
    row = np.searchsorted(bounds, at, side="right") - 1
    return {"row": row, "at": at - bounds[row], "first": first - bounds[row], "last": last - bounds[row],
            "lead": lead[at], "context": sums.of(first, last + LENGTH)}


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        found = anchors(*utf8(batch.column("text")))
        rows = pa.array(found["row"])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(rows), batch.column("version").take(rows),
            *(pa.array(found[k].astype(np.int32)) for k in ("at", "first", "last")),
            *(pa.array(found[k].view(np.int64)) for k in ("lead", "context")),
        ], ["doc_id", "version", "at", "first", "last", "lead", "context"])


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the strings around each wanted anchor."""
    for batch in bounded(batches, "text", 1 << 20):
        texts, wanted = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("wanted").to_pylist()
        rows = [(w["lead"], w["context"], w["at"] - w["first"], text[w["first"] : w["last"] + LENGTH])
                for text, own in zip(texts, wanted, strict=True) for w in own]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("lead", "context", "ahead", "stretch"), r, strict=True)) for r in rows],
            pa.schema([("lead", pa.int64()), ("context", pa.int64()), ("ahead", pa.int32()), ("stretch", pa.binary())]))


def repeated_strings(lead: np.ndarray, ahead: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which stretches have a string that another with the same lead also has, and the bytes that these cover.

    Gives the rows, and the start and end of the covered bytes from the anchor.
    """
    counts = np.diff(bounds) - LENGTH + 1
    row = np.repeat(np.arange(len(lead)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    offset = place - ahead[row]
    strings = ByteSums(data).windows(LENGTH)[bounds[row] + place]
    keys = mix(strings + mix(lead.view(np.uint64)[row] + offset.astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    hits = np.zeros(len(keys), bool)
    hits[order[1:][same]] = hits[order[:-1][same]] = True
    hits = np.flatnonzero(hits)
    begins = np.flatnonzero(np.diff(row[hits], prepend=-1))
    ends = np.append(begins[1:], len(hits)) - 1
    return row[hits[begins]], offset[hits[begins]], offset[hits[ends]] + LENGTH if len(hits) else offset[:0]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare stretches, sorted by lead; those with the same lead are held until all are there."""
    def covered(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        _, once = np.unique(rows.column("context").to_numpy(), return_index=True)
        rows = rows.take(pa.array(np.sort(once)))
        found, start, end = repeated_strings(
            rows.column("lead").to_numpy(), rows.column("ahead").to_numpy(), *utf8(rows.column("stretch")))
        return pa.RecordBatch.from_arrays([
            rows.column("lead").take(pa.array(found)), rows.column("context").take(pa.array(found)),
            pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["lead", "context", "start", "end"])

    held: list[pa.RecordBatch] = []
    for batch in bounded(batches, "stretch", 1 << 20):
        lead = batch.column("lead").to_numpy()
        cut = int(np.searchsorted(lead, lead[-1]))
        if held and (cut or held[-1].column("lead")[-1].as_py() != lead[0]):
            if cut:
                held.append(batch.slice(0, cut))
            yield covered(held)
            held = []
        elif cut:
            yield covered([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield covered(held)


def _remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True):
        kept, runs, at, removed = [], 0, 0, 0
        end = -1
        for span in sorted((s["start"], s["end"]) for s in own or []):
            if span[0] > end:
                runs += 1
                kept.append(text[at : span[0]])
                removed += span[1] - span[0]
            else:
                removed += max(0, span[1] - end)
            end = at = max(end, span[1])
        kept.append(text[at:])
        rest = b"".join(kept)
        out.append({"n_bytes": len(text), "n_removed": removed, "n_spans": runs, "kept_sha256": sha256(rest).hexdigest(), "kept": rest})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                    ("kept_sha256", pa.string()), ("kept", pa.binary())]))


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["version"] == b["version"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without repeated passages.

    Columns: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256 and kept, the bytes that remain.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text")).withColumn("version", F.xxhash64("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = cut_lineage(docs.mapInArrow(
        _find_anchors, f"doc_id {id_type}, version long, at int, first int, last int, lead long, context long"))

    # one row for each lead with the same surroundings; copies of them repeat all their strings
    contexts = cut_lineage(found.groupBy("lead", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "at", "first", "last")).alias("one")))
    several = contexts.groupBy("lead").agg(F.count("*").alias("k")).where("k > 1").select("lead")
    unclear = (contexts.join(cut_lineage(several), "lead").select("lead", "context", "one.*")
        .groupBy("doc_id", "version").agg(F.collect_list(F.struct("lead", "context", "at", "first", "last")).alias("wanted")))
    unclear = cut_lineage(unclear)
    # rows that share id and text cut out the same stretches, which must not count as repeats of each other
    stretches = docs.join(unclear, _same_row(docs, unclear)).select("text", "wanted")
    covered = cut_lineage(stretches
        .mapInArrow(_cut_stretches, "lead long, context long, ahead int, stretch binary")
        .repartitionByRange("lead").sortWithinPartitions("lead")
        .mapInArrow(_compare, "lead long, context long, start int, end int"))

    repeated = cut_lineage(contexts.select("lead", "context", "n").join(covered, ["lead", "context"], "left")
        .where("n > 1 or start is not null"))
    spans = (found.join(repeated, ["lead", "context"])
        .select("doc_id", "version",
                F.when(F.col("n") > 1, F.col("first")).otherwise(F.col("at") + F.col("start")).alias("start"),
                F.when(F.col("n") > 1, F.col("last") + LENGTH).otherwise(F.col("at") + F.col("end")).alias("end"))
        .groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    spans = cut_lineage(spans)
    remove = F.arrow_udf(_remove, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return (docs.join(spans, _same_row(docs, spans), "left")
        .select(docs["doc_id"], remove("text", "spans").alias("r")).select("doc_id", "r.*"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from all ``documents``, and the text that remains.

    Where a passage ends inside a character, the bytes left of it become U+FFFD in ``text``.
    """
    return remove_repeats(table(spark, folder, "documents")).withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
