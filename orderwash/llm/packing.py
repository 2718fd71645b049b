"""Packing documents into training sequences that all hold the same mix of sources.

Each source is a queue of tokens.  Deficit round-robin serves them: a round
credits every queue with its share of one sequence, a queue sends what its
credit covers in whole grains, and what is left stays to its credit.  So every
sequence has the target mix to within a grain of each source, and over many
sequences the mix is exact.  When a queue is empty, the others go on in
proportion.

The credit of a queue after any number of rounds, and with it the place of each
of its tokens, follows from the totals of the queues alone.  So no task waits
for another: each knows the credits that the partitions before it leave behind,
and places its own documents.  Documents are cut wherever a round or a sequence
ends; every token is in exactly one piece.

All sequences are full but for the tokens left at the end, which are cut into
sequences whose lengths are powers of two, as those need no padding.

A missing text is an empty document, which holds only its end id.  Documents
without a source are a source of their own.  Repeated rows are separate
documents.  An empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwash.llm.frames import bounded, lists, partition_id, table, text_or_empty, utf8
from orderwash.llm.token_files import TOKENIZER_NAME, checksums, text_encoder
from orderwash.session import cut_lineage

END_ID = 0
SEQUENCE = 1024
#: Tokens that a source sends at once at least.
GRAIN = 32
#: Sources with a queue of their own; all smaller ones share one more.
MOST_QUEUES = 200
#: Credits are whole numbers of this part of a token.
CREDIT = 1 << 16


class Queues(NamedTuple):
    """What every task knows: tokens of each queue, its credit a round, sequence length and grain."""

    totals: np.ndarray
    credits: np.ndarray
    sequence: int
    grain: int

    def sent(self, queue: int | np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Tokens that a queue has sent after so many rounds."""
        total, credit = self.totals[queue], self.credits[queue]
        last = -(-(total + self.grain) * CREDIT // credit)  # it is empty by then; more rounds could overflow
        return np.minimum(total, np.minimum(rounds, last) * credit // (CREDIT * self.grain) * self.grain)

    def places(self, queue: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Where in the whole output each queue begins to send in a round."""
        before = np.zeros(len(queue), np.int64)
        for other in range(len(self.totals)):
            before += self.sent(other, rounds - (other >= queue))
        return before

    def edges(self) -> np.ndarray:
        """Where the last full sequence ends, and the shorter ones after it."""
        full, rest = divmod(int(self.totals.sum()), self.sequence)
        lengths = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
        return full * self.sequence + np.cumsum([0, *lengths])


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row as often as ``counts`` says: its number, and the number of the repetition."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


def cut_documents(queues: Queues, queue: np.ndarray, start: np.ndarray, length: np.ndarray) -> dict[str, np.ndarray]:
    """The pieces of documents that begin at ``start`` in their queues, in order: row, start, length, sequence, offset."""
    grain = queues.grain
    row, i = _spread((start + length - 1) // grain - start // grain + 1)
    number = start[row] // grain + i
    begin, served = np.maximum(start[row], number * grain), -(-(number + 1) * grain * CREDIT // queues.credits[queue[row]])
    # grains of a document that go out in one round stay together
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (served[1:] != served[:-1])
    row, begin, served = row[new], begin[new], served[new]
    end = np.append(begin[1:], 0)
    last = np.append(row[1:] != row[:-1], True)[: len(row)]
    end[last] = (start + length)[row[last]]
    place = queues.places(queue[row], served) + begin - queues.sent(queue[row], served - 1)

    edges = queues.edges()
    full = int(edges[0]) // queues.sequence

    def sequence_at(place: np.ndarray) -> np.ndarray:
        return np.where(place < edges[0], place // queues.sequence, full - 1 + np.searchsorted(edges, place, side="right"))

    def sequence_start(sequence: np.ndarray) -> np.ndarray:
        return np.where(sequence < full, sequence * queues.sequence, edges[np.clip(sequence - full, 0, len(edges) - 1)])

    first = sequence_at(place)
    piece, i = _spread(sequence_at(place + end - begin - 1) - first + 1)
    sequence = first[piece] + i
    left = np.maximum(place[piece], sequence_start(sequence))
    right = np.minimum((place + end - begin)[piece], sequence_start(sequence + 1))
    row = row[piece]
    return {
        "row": row, "start": begin[piece] + left - place[piece] - start[row], "length": right - left,
        "sequence": sequence, "offset": left - sequence_start(sequence),
    }


def _tokenized(docs: DataFrame, definition: str, names: list[str | None], end_id: int) -> DataFrame:
    """Documents as ids: doc_id, queue, part, before (tokens of that queue before it in its part), n_tokens, ids.

    The ids are packed into bytes, which Spark passes on whole instead of number by number.
    """
    queue_of, others, end = {name: i for i, name in enumerate(names)}, len(names), np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, totals = text_encoder(definition), partition_id(), [0] * (others + 1)
        for batch in bounded(batches, "text"):
            packed = [encoder(text) + end for text in batch.column("text").to_pylist()]
            counts = [len(x) // 4 for x in packed]
            queue, before = [queue_of.get(name, others) for name in batch.column("source").to_pylist()], []
            for q, n in zip(queue, counts, strict=True):
                before.append(totals[q])
                totals[q] += n
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(queue, pa.int32()), pa.array(np.full(len(queue), part, np.int32)),
                pa.array(before, pa.int64()), pa.array(counts, pa.int64()), pa.array(packed, pa.binary()),
            ], ["doc_id", "queue", "part", "before", "n_tokens", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return cut_lineage(docs.select("doc_id", "source", text_or_empty().alias("text")).mapInArrow(
        encode, f"doc_id {id_type}, queue int, part int, before long, n_tokens long, ids binary"))


def pack_documents(docs: DataFrame, tokenizer_file: str, weights: Mapping[str, float] | None = None,
                   end_id: int = END_ID, sequence: int = SEQUENCE, grain: int = GRAIN,
                   only_checksums: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text, source) into sequences of ``sequence`` tokens, one row per piece.

    ``weights`` are the shares that sources should have against each other;
    sources that it doesn't name keep their share of all tokens, and without
    ``weights`` all do, so that every sequence is mixed as the corpus is.
    Whatever the shares, all documents are packed.

    Columns: doc_id, start (tokens of the document before the piece), length,
    ids, doc_tokens, sequence_id, and offset in the sequence.  With
    ``only_checksums``, ids_crc32 stands in place of ids.
    """
    weights = weights or {}
    counted = docs.groupBy("source").count().orderBy(F.desc("count"), "source")
    largest = [r.source for r in counted.limit(MOST_QUEUES).collect()]
    names = [*weights, *(name for name in largest if name not in weights)]
    tokens = _tokenized(docs, Path(tokenizer_file).read_text(encoding="utf-8"), names, end_id)

    parts = tokens.groupBy("queue", "part").agg(F.sum("n_tokens").alias("n"))
    starts = cut_lineage(parts.select("queue", "part", "n", (
        F.sum("n").over(Window.partitionBy("queue").orderBy("part")) - F.col("n")).alias("queue_before")))
    totals = np.zeros(len(names) + 1, np.int64)
    for r in starts.groupBy("queue").agg(F.sum("n").alias("n")).collect():
        totals[r.queue] = r.n
    shares = totals.astype(float)
    if named := sum(weights.values()):
        shares[: len(weights)] = np.array(list(weights.values())) / named * totals[: len(weights)].sum()
    credits = np.rint(shares / max(shares[totals > 0].sum(), 1) * sequence * CREDIT).astype(np.int64)
    queues = Queues(totals, np.maximum(credits, 1), sequence, grain)

    ids_column, ids_type = ("ids_crc32", "long") if only_checksums else ("ids", "array<int>")
    names_out = ["doc_id", "start", "length", ids_column, "doc_tokens", "sequence_id", "offset"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = batch.column("n_tokens").to_numpy()
            found = cut_documents(queues, batch.column("queue").to_numpy(), batch.column("start").to_numpy(), counts)
            row, values = pa.array(found["row"]), utf8(batch.column("ids"))[0].view("<i4")
            bounds = np.cumsum([0, *found["length"]])  # the pieces of all documents follow each other as their tokens do
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(row), pa.array(found["start"]), pa.array(found["length"]),
                checksums(values, bounds) if only_checksums else lists(values, bounds),
                pa.array(counts).take(row), pa.array(found["sequence"]), pa.array(found["offset"]),
            ], names_out)

    placed = tokens.join(starts.drop("n"), ["queue", "part"]).select(
        "doc_id", "queue", (F.col("queue_before") + F.col("before")).alias("start"), "n_tokens", "ids")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, {ids_column} {ids_type}, doc_tokens long, sequence_id long, offset long")


def pack_corpus(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All ``documents`` in mixed sequences, each piece with the checksum of its ids.

    ``tokenizer_file`` defaults to the byte-level BPE in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    return pack_documents(table(spark, folder, "documents"), tokenizer_file, only_checksums=True)
