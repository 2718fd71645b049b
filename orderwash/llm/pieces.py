"""SentencePiece encoding with the n best segmentations, and decoding.

The pieces of a model and their scores span a lattice over each text.  A
forward Viterbi pass gives the best score of every prefix; a backward A* search
from the end of the text uses it as an exact heuristic, so segmentations come
out in order of their scores.  No piece reaches across the start of a blank or
a line feed, so both run on words.  The forward pass also tells what the second
best segmentation of a word would lose; a worker remembers that.  The n best of
a text differ only in the words that lose least, and only those are searched.

Characters that no piece covers become byte pieces.  Decoding restores the text
exactly.  A missing or empty text has no pieces.  Each row is encoded by itself.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.llm.frames import bounded, lists, table, text_or_empty

MODEL_NAME = "piece_bpe_32k.model"
MOST_WORDS = 200_000
_UNIT = re.compile(r"\n| *[^ \n]+| +")
_NEVER = float("-inf")
_BLANK = "▁"  # how models write a blank


class PieceLattice:
    """The pieces of a model: n-best search over words and whole texts, and decoding.

    ``pieces`` maps text to (id, score); ``byte_ids`` has the ids of the 256 byte pieces.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], n: int = 2):
        self.n = n
        # every start of a piece, so that a search can stop where no piece goes on
        self.pieces = {piece[:k]: None for piece in pieces for k in range(1, len(piece))}
        self.pieces |= {piece: (score, array("i", [i]).tobytes()) for piece, (i, score) in pieces.items()}
        self.byte_pieces = [array("i", [i]).tobytes() for i in byte_ids]
        self.unknown = min((score for _, score in pieces.values()), default=0.0) - 10
        joined = {piece[i + 1] for piece in pieces for i in range(len(piece) - 1) if piece[i].isalpha()}
        #: Marks that no piece joins to a letter before them; they are always apart from their word.
        self.marks = {mark: self.viterbi(mark) for mark in ".," if mark not in joined}
        self.known: dict[str, tuple[float, bytes, float]] = {}
        self.aside: dict[str, tuple[float, bytes, float]] = {}
        bytes_of = {i: piece.encode() for piece, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        table = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        self.piece_bytes, self.piece_lengths = np.frombuffer(b"".join(table), np.uint8), np.array([len(x) for x in table])
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths

    def search(self, text: str) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a short text: score and packed ids, best first."""
        n, pieces = len(text), self.pieces
        best, into = [0.0] * (n + 1), [[] for _ in range(n + 1)]
        for start in range(n):  # Viterbi, and for each end the edges that lead to it
            if start:
                best[start] = max(into[start])[0]
            here, single = best[start], False
            for end in range(start + 1, n + 1):
                found = pieces.get(text[start:end], False)
                if found:
                    score, ids = found
                    into[end].append((here + score, start, score, ids))
                    single = single or end == start + 1
                elif found is False:
                    break
            if not single:
                score, ids = self.raw(text[start])
                into[start + 1].append((here + score, start, score, ids))
        # of equally good ways the one closest to the start goes on, so that a long text isn't searched all over
        found, heap, step = [], [(0.0, n, 0, 0.0, None)], 0
        while heap and len(found) < self.n:  # A* from the end; what is left to do costs exactly ``best``
            _, at, _, behind, path = heappop(heap)
            if at == 0:
                ids = []
                while path:
                    own, path = path
                    ids.append(own)
                found.append((behind, b"".join(ids)))
                continue
            edges = into[at]
            if len(edges) > self.n:  # for the same rest of the text, each better edge has a better segmentation
                edges = sorted(edges, reverse=True)[: self.n]
            for total, start, score, ids in edges:
                step += 1
                heappush(heap, (-total - behind, start, step, behind + score, (ids, path)))
        return found

    def raw(self, char: str) -> tuple[float, bytes]:
        """Score and packed ids of the bytes of a character that no piece covers."""
        data = char.encode()
        return self.unknown * len(data), b"".join([self.byte_pieces[b] for b in data])

    def viterbi(self, text: str) -> tuple[float, bytes, float]:
        """Score and packed ids of the best segmentation, and what the second best loses against it.

        The second best first leaves the best one where it enters one of its
        places by another edge, so the smallest such loss is that of the whole.
        """
        n, pieces = len(text), self.pieces
        best, second, back = [_NEVER] * (n + 1), [_NEVER] * (n + 1), [None] * (n + 1)
        best[0] = 0.0
        for start in range(n):
            here = best[start]
            end = start + 1
            found = pieces.get(text[start], False)
            if not found:
                edge = self.raw(text[start])
            else:
                edge = found
            while True:
                if edge:
                    total = here + edge[0]
                    if total > best[end]:
                        second[end] = best[end]
                        best[end] = total
                        back[end] = start, edge[1]
                    elif total > second[end]:
                        second[end] = total
                end += 1
                if found is False or end > n:
                    break
                edge = found = pieces.get(text[start:end], False)
        at, ids, loss = n, [], -_NEVER
        while at:
            loss = min(loss, best[at] - second[at])
            at, own = back[at]
            ids.append(own)
        return best[n], b"".join(reversed(ids)), loss

    def word(self, text: str) -> tuple[float, bytes, float]:
        """What :meth:`viterbi` finds for a word, remembered; full, the memory sets aside what it has and starts anew."""
        found = self.known.get(text)
        if found is None:
            if text[-1] in self.marks and text[-2:-1].isalpha():
                score, ids, loss = self.word(text[:-1])
                mark_score, mark_ids, _ = self.marks[text[-1]]
                return score + mark_score, ids + mark_ids, loss
            if len(self.known) >= MOST_WORDS:
                self.aside, self.known = self.known, {}
            found = self.known[text] = self.aside.get(text) or self.viterbi(text)
        return found

    def encode(self, text: str) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a text (fewer if it has fewer): score and packed ids, best first."""
        if not text:
            return [(0.0, b"")]
        units = _UNIT.findall(" " + text)
        known = self.known
        words = [known.get(unit) or self.word(unit) for unit in units]
        # only words with the least loss from best to second best can change in the n best, so only those are searched
        searched, choices = {}, [(0.0, {})]
        for loss, i in nsmallest(self.n - 1, zip([w[2] for w in words], range(len(words)), strict=True)):
            if loss < -_NEVER:
                searched[i] = found = self.search(units[i])
                choices = nsmallest(self.n, [(lost + found[0][0] - score, chosen | {i: k})
                    for lost, chosen in choices for k, (score, _) in enumerate(found)], key=lambda x: x[0])
        total, ids = sum([w[0] for w in words]), [w[1] for w in words]
        out = []
        for lost, chosen in choices:
            for i, k in chosen.items():
                ids[i] = searched[i][k][1]
            out.append((total - lost, b"".join(ids)))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation, without the blank that encoding puts before it."""
        lengths = self.piece_lengths[ids]
        shifts = self.piece_starts[ids] - (np.cumsum(lengths) - lengths)
        return self.piece_bytes[np.arange(lengths.sum()) + np.repeat(shifts, lengths)].tobytes()[1:].decode()


@lru_cache(maxsize=1)
def piece_lattice(model: bytes, n: int) -> PieceLattice:
    """One lattice for all tasks of a Python worker."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    pieces = {sp.id_to_piece(i).replace(_BLANK, " "): (i, sp.get_score(i)) for i in plain}
    return PieceLattice(pieces, [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], n)


def encode_pieces(docs: DataFrame, model_file: str, n: int = 2) -> DataFrame:
    """The ``n`` best segmentations of each document of ``docs`` (doc_id, text), a row each.

    Columns: doc_id, place (0 for the best), score, n_tokens, ids, and restored:
    whether decoding the ids gives the text again.
    """
    model = Path(model_file).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model, n)
        for batch in bounded(batches, "text", 1 << 20):
            rows, places, scores, packed, restored = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for place, (score, ids) in enumerate(lattice.encode(text)):
                    rows.append(row)
                    places.append(place)
                    scores.append(score)
                    packed.append(ids)
                    restored.append(lattice.decode(np.frombuffer(ids, np.int32)) == text)
            bounds = np.cumsum([0, *(len(x) // 4 for x in packed)])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()),
                pa.array(scores, pa.float64()), pa.array(np.diff(bounds)),
                lists(np.frombuffer(b"".join(packed), np.int32), bounds), pa.array(restored, pa.bool_()),
            ], ["doc_id", "place", "score", "n_tokens", "ids", "restored"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        encode, f"doc_id {id_type}, place int, score double, n_tokens long, ids array<int>, restored boolean")


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def segment_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The two best segmentations of all ``documents``."""
    return encode_pieces(table(spark, folder, "documents"), default_model())
