"""The prefix tree of a corpus of conversations: which openings they share, and what that saves.

A turn becomes a fixed-width big-endian number: 12 bytes of the digest of its
role and text, then 4 bytes with the length of the text.  The numbers of a
conversation end to end are its key, so conversations share an opening where
their keys share their first bytes.

Spark range-partitions the keys by sampled splitters and sorts them; the id is
part of the order, so a conversation with any number of copies spreads over many
partitions.  Each task puts a stretch of sorted keys at a time into an adaptive
radix tree and reads off the nodes that end between two turns.

What a node reports is a sum, a count or a minimum over its conversations.  So a
node that lies in one stretch is finished there, and the few that reach over an
edge between stretches are added up afterwards.  Only what both sides of an
edge counted as new has to be taken off once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwash.llm.frames import partition_id, text_or_empty
from orderwash.llm.radix_tree import Node, add, new_tree
from orderwash.session import cut_lineage

DIGEST_BYTES, LENGTH_BYTES = 12, 4
TURN_BYTES = DIGEST_BYTES + LENGTH_BYTES
#: Bytes of keys, with some for each conversation, that a task holds as one tree.
TREE_BYTES = 8 << 20
BYTES_A_CONVERSATION = 64

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class _Part(NamedTuple):
    """What one stretch of keys knows of a node, or the first and last key of the stretch.

    ``node`` and ``parent`` name those that may go on in the next stretch;
    ``ends`` are then the ids of the conversations that end there.
    """

    conv_id: int | None = None
    depth: int | None = None
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends_sha256: str | None = None
    node: bytes | None = None
    parent: bytes | None = None
    ends: str | None = None
    stretch: int | None = None
    first_key: bytes | None = None
    last_key: bytes | None = None


_LONG, _TEXT, _BYTES = pa.int64(), pa.string(), pa.binary()
_PARTS = pa.schema(list(zip(
    _Part._fields, [_LONG] * 7 + [_TEXT, _BYTES, _BYTES, _TEXT, _LONG, _BYTES, _BYTES], strict=True)))
_PARTS_DDL = ", ".join(
    f"{f.name} { {_LONG: 'long', _TEXT: 'string', _BYTES: 'binary'}[f.type]}" for f in _PARTS)


def _batch(parts: list[_Part]) -> pa.RecordBatch:
    columns = zip(*parts, strict=True) if parts else [[]] * len(_PARTS)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, _PARTS, strict=True)], schema=_PARTS)


def _text_length(key: bytes, end: int) -> int:
    """The length of the text of the turn that ends at byte ``end`` of a key."""
    return int.from_bytes(key[end - LENGTH_BYTES : end])


def _names(key: bytes) -> list[bytes]:
    """A name for each beginning of a key that ends between two turns, the empty one first."""
    running, names = blake2b(digest_size=16), []
    for at in range(0, len(key) + 1, TURN_BYTES):
        names.append(running.digest())
        running.update(key[at : at + TURN_BYTES])
    return names


def _along(root: Node, key: bytes) -> list[int]:
    """The nodes on the way to a key, by identity."""
    node, way = root, [id(root)]
    while node.end < len(key):
        node = node.children.get(key[node.end])
        way.append(id(node))
    return way


def _joined(ids: Iterable[int]) -> str:
    return ",".join(map(str, ids))


_NO_ENDS = sha256(b"").hexdigest()


def _tree_parts(root: Node, first: bytes, last: bytes, stretch: int) -> Iterator[_Part]:
    """All nodes between two turns of a tree, parents first."""
    names = {node: found for key in (first, last) for found in [_names(key)] for node in _along(root, key)}
    nodes, parents = [root], [-1]
    for i, node in enumerate(nodes):  # grows while it is read
        for child in node.children:
            nodes.append(child)
            parents.append(i)
    n, least = [len(x.values) for x in nodes], [min(x.values, default=None) for x in nodes]
    children, leaves, saved = [0] * len(nodes), [0] * len(nodes), [0] * len(nodes)
    turn_ends = [range(-(-(x.start + 1) // TURN_BYTES) * TURN_BYTES, x.end + 1, TURN_BYTES) for x in nodes]
    turn_ends[0] = range(0, 1)
    for i in range(len(nodes) - 1, -1, -1):  # children before their parents
        node, up = nodes[i], parents[i]
        leaves[i] += leaves[i] == 0  # nothing below
        if n[i] > 1:
            saved[i] += (n[i] - 1) * sum(_text_length(node.key, end) for end in turn_ends[i] if end)
        if up >= 0:
            n[up] += n[i]
            least[up] = least[i] if least[up] is None else min(least[up], least[i])
            children[up] += 1 if turn_ends[i] else children[i]
            leaves[up] += leaves[i]
            saved[up] += saved[i]

    above: list[tuple[int | None, bytes | None]] = []  # for each node: id and name of the last one between two turns
    for i, node in enumerate(nodes):
        known = names.get(id(node))
        parent = above[parents[i]] if i else (None, None)
        left = saved[i]
        for end in turn_ends[i]:
            name = known and known[end // TURN_BYTES]
            ends = node.values if end == node.end else ()
            yield _Part(
                least[i], end // TURN_BYTES, None if parent[1] else parent[0], n[i],
                children[i] if end == turn_ends[i][-1] else 1, leaves[i], left,
                None if name else sha256(_joined(ends).encode()).hexdigest() if ends else _NO_ENDS,
                name, parent[1], _joined(ends) if name and ends else None, stretch)
            left -= (n[i] - 1) * _text_length(node.key, end) if end else 0
            parent = (least[i], name)
        above.append(parent)


def _sorted_parts(tree_bytes: int):
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, size, root, first, last = partition_id() << 32, 0, new_tree(), None, None

        def finished() -> Iterator[pa.RecordBatch]:
            held = [_Part(stretch=stretch, first_key=first, last_key=last)]
            for part in _tree_parts(root, first, last, stretch):
                held.append(part)
                if len(held) == 20_000:
                    yield _batch(held)
                    held = []
            yield _batch(held)

        for batch in batches:
            for key, conv_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size > tree_bytes:
                    yield from finished()
                    stretch, size, root, first = stretch + 1, 0, new_tree(), None
                add(root, key, conv_id)
                first, last = key if first is None else first, key
                size += len(key) + BYTES_A_CONVERSATION
        if size:
            yield from finished()

    return parts


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of a stretch's last key and the next one's first, what both counted as new."""
    for batch in batches:
        parts = []
        for before, after in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            names, shared = _names(before), 0
            while shared < min(len(before), len(after)) and before[shared : shared + TURN_BYTES] == after[shared : shared + TURN_BYTES]:
                shared += TURN_BYTES
            saved = 0
            for end in range(shared, -1, -TURN_BYTES):
                saved += _text_length(before, end) if end else 0
                parts.append(_Part(
                    n_children=-(end < shared), n_leaves=-(shared == len(before)), saved_tokens=saved,
                    node=names[end // TURN_BYTES]))
        yield _batch(parts)


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum for the ids of each node, from the pieces of its stretches in order."""
    schema = pa.schema([("node", _BYTES), ("ends_sha256", _TEXT)])
    now, running = None, None
    for batch in batches:
        done = []
        for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if node == now:
                running.update(b",")
            else:
                if now:
                    done.append({"node": now, "ends_sha256": running.hexdigest()})
                now, running = node, sha256()
            running.update(ends.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if now:
        yield pa.RecordBatch.from_pylist([{"node": now, "ends_sha256": running.hexdigest()}], schema)


def _turn_number() -> Column:
    """The fixed-width number of a turn in hexadecimal digits."""
    text, role = text_or_empty(), text_or_empty("role")
    digest = F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * DIGEST_BYTES), F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0"))


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(key, conv_id) of each conversation; the key of one without turns is empty."""
    keys = (turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long"), _turn_number().alias("number")).alias("at"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("turns"))
        .select(F.unhex(F.array_join("turns.number", "")).alias("key"), "conv_id"))
    if conversations is None:
        return keys
    return (conversations.select(F.col("conv_id").cast("long")).distinct().join(keys, "conv_id", "left")
        .select(F.coalesce("key", F.lit(b"")).alias("key"), "conv_id"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (integer conv_id, turn, role, text): one row per distinct opening.

    ``conversations`` (conv_id) names conversations that may have no turns; they
    count at the root.  Turns are ordered by number, those without one first, and
    equal numbers by content.  A missing role or text is an empty one.  Without
    any conversation there is no node.  Other columns are ignored.  A
    conversation is one key of 16 bytes a turn, which a task has to hold.

    Columns: conv_id, the smallest id of the conversations that begin so; depth,
    the number of turns; parent_conv_id, that of the opening one turn shorter;
    n_convs; n_children, the different turns that follow; n_leaves, the nodes
    below or here that nothing follows; saved_tokens, the characters that need
    not be read again when every node below and here is read once; ends_sha256,
    the checksum of the ids, ascending with commas between, that end here.
    """
    ordered = conversation_keys(turns, conversations).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    parts = cut_lineage(ordered.mapInArrow(_sorted_parts(tree_bytes), _PARTS_DDL))

    # one row per stretch, so a window over all of them is small
    edges = parts.where("first_key is not null").select(
        F.lag("last_key").over(Window.orderBy("stretch")).alias("before"), F.col("first_key").alias("after"))
    again = edges.where("before is not null").mapInArrow(_counted_twice, _PARTS_DDL)
    over_edges = parts.where("node is not null").unionByName(again)
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = (parts.where("ends is not null").select("node", "stretch", "ends")
        .repartition("node").sortWithinPartitions("node", "stretch")
        .mapInArrow(_hashed_ends, "node binary, ends_sha256 string"))
    joined = cut_lineage(over_edges.groupBy("node")
        .agg(*(F.min(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "parent")), *(F.sum(c).alias(c) for c in sums))
        .join(ends, "node", "left").fillna(_NO_ENDS, ["ends_sha256"]))

    nodes = parts.where("node is null and depth is not null").select(*NODE_COLUMNS, "parent").unionByName(
        joined.select(*NODE_COLUMNS, "parent"))
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("first_of_parent"))
    linked = nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("first_of_parent"))
    return nodes.where("parent is null").select(*NODE_COLUMNS).unionByName(linked.select(*NODE_COLUMNS))
