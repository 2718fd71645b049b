"""Token ids of a corpus as Parquet files that allow selective reads.

Documents are range-partitioned and sorted by id, encoded with a byte-level
BPE tokenizer and written as Parquet lists.  Ids are dictionary-encoded (a
vocabulary fits one dictionary page), counts and positions delta-encoded; row
groups and pages are kept small enough that a reader who wants some documents,
or only their lengths, skips the rest through the page indexes.

A missing text is an empty document, which holds only its end id.  Repeated
rows are separate documents; rows without an id come first.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderwash.llm.frames import bounded, lists, partition_id, table, text_or_empty
from orderwash.session import new_work_dir

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
#: Encoded words that a worker holds, and sets aside, at most.
MOST_WORDS = 450_000


class _ByteLetters(dict):
    """The characters that stand for the UTF-8 bytes of a character in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from U+0100 on, in order.
    """

    def __init__(self):
        super().__init__()
        own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = iter(range(0x100, 0x200))
        self.bytes = [chr(byte if byte in own else next(others)) for byte in range(256)]

    def __missing__(self, code: int) -> str:
        self[code] = "".join(self.bytes[byte] for byte in chr(code).encode("utf-8"))
        return self[code]


#: Latin, Greek and Cyrillic end here; on what is a letter up to here, all Unicode versions agree.
_AFTER_KNOWN_LETTERS = "\u0530"


class _UnclearWord(Exception):
    """A blank with white space or nothing beside it, where words do not stand for themselves."""


class _Words(dict):
    """Ids of words as packed 32-bit integers, encoded when first asked for.

    Words that a line break joins, and a full stop or comma after a letter, are
    always encoded apart, so they are put together from their parts.  Once full,
    it sets its words aside and starts anew; those still in use come back from
    there, the others go when it is next full.
    """

    def __init__(self, tokenizer: Tokenizer, before: str, first: _Words | None = None):
        super().__init__()
        self.tokenizer, self.before, self.aside = tokenizer, before, {}
        self.first = self if first is None else first
        self.marks = {mark: pack(tokenizer, mark) for mark in "\n.,"}
        self.letters, self.merge = _ByteLetters(), tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if "\n" in word:
            above, *below = word.split("\n")
            return self.marks["\n"].join([self[above], *map(self.first.__getitem__, below)])
        if word[-1:] in ".," and word[-2:-1].isalpha():
            return self[word[:-1]] + self.marks[word[-1]]
        if not word or word[0].isspace() or word[-1].isspace():
            raise _UnclearWord
        if len(self) >= MOST_WORDS:
            self.aside = dict(self)
            self.clear()
        packed = self.aside.get(word) or self._encode(self.before + word)
        self[word] = packed
        return packed

    def _encode(self, text: str) -> bytes:
        """A word of letters is never split before merging, so it can go to the merges directly."""
        if text[len(self.before) :].isalpha() and (text.isascii() or max(text) < _AFTER_KNOWN_LETTERS):
            return array("I", [token.id for token in self.merge(text.translate(self.letters))]).tobytes()
        return pack(self.tokenizer, text)


def pack(tokenizer: Tokenizer, text: str) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit integers."""
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class TextEncoder:
    """Encodes whole texts, remembering the ids of words.

    A byte-level BPE never merges across the blank before a word, so the ids of
    a text are those of its words end to end.  That fails only where a blank
    has white space beside it; such texts go through the tokenizer in one piece.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.first = _Words(self.tokenizer, "")
        self.later = _Words(self.tokenizer, " ", self.first)

    def __call__(self, text: str) -> bytes:
        first, *later = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.later.__getitem__, later))
        except _UnclearWord:
            return pack(self.tokenizer, text)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(definition)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    The files hold, per document: doc_id, part (the number of its file in id
    order), part_start (ids before it in that file), n_tokens and ids.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = text_encoder(definition), partition_id(), 0
        for batch in bounded(batches, "text"):
            packed = [encoder(text) + end for text in batch.column("text").to_pylist()]
            bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed])])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array(np.full(len(packed), part, np.int32)),
                pa.array(before + bounds[:-1]),
                pa.array(np.diff(bounds)),
                lists(np.frombuffer(b"".join(packed), "<i4"), bounds),
            ], ["doc_id", "part", "part_start", "n_tokens", "ids"])
            before += int(bounds[-1])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", text_or_empty().alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(encode, f"doc_id {id_type}, part int, part_start long, n_tokens long, ids array<int>")
        .write.option("parquet.writer.version", "v2")
        .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
        .parquet(path))


def read_token_index(spark: SparkSession, path: str, *more: str) -> DataFrame:
    """Per document its global position: doc_id, start, n_tokens and the columns named in ``more``.

    The ids themselves are read only if ``more`` names them.  What is joined in
    has one row per file.
    """
    files = spark.read.parquet(path)
    totals = sorted((r.part, r.n) for r in files.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before, starts = 0, []
    for part, n in totals:
        starts.append((part, before))
        before += n
    starts_df = spark.createDataFrame(starts, "part int, before long")
    return files.join(F.broadcast(starts_df), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", *more)


def checksums(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The CRC-32 of each stretch of ids as little-endian 32-bit integers."""
    data, bounds = memoryview(ids.astype("<i4", copy=False)).cast("B"), (4 * bounds).tolist()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ``ids`` column by ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in tokens.columns if c != "ids"]

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            sums = checksums(ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), sums], [*kept, "ids_crc32"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema if f.name != "ids")
    return tokens.mapInArrow(checksum, f"{schema}, ids_crc32 long")


def tokenize_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and return each document's place and checksum, read from them.

    ``tokenizer_file`` defaults to the byte-level BPE in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    path = new_work_dir(spark, "tokens") + "/ids"
    write_token_files(table(spark, folder, "documents"), tokenizer_file, path)
    return id_checksums(read_token_index(spark, path, "ids"))
