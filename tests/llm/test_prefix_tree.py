import random
from collections import defaultdict
from hashlib import sha256

import pytest

from orderwash.llm import prefix_tree, radix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations):
    """All nodes of {conv_id: [(role, text), ...]} from their definition."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    rows = []
    for node, held in members.items():
        below = [x for x in members if x[: len(node)] == node]
        rows.append((
            held[0], len(node), members[node[:-1]][0] if node else None, len(held),
            sum(len(x) == len(node) + 1 for x in below),
            sum(not any(len(y) == len(x) + 1 and y[:-1] == x for y in below) for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
            sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed, n=150):
    """Conversations made up for the test: few different turns, many copies of one, some empty, one long."""
    pick = random.Random(seed)
    turns = [(role, text) for role in ("user", "assistant") for text in ("", "yes", "nö", "a longer text")]
    found = {i: pick.choices(turns, k=pick.choice([1, 2, 3, 5])) for i in range(n)}
    found |= {n + i: turns[:3] for i in range(60)}
    return found | {1000: turns * 20, 1001: turns * 20 + turns[:1]}


def table(spark, conversations):
    rows = [(c, i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("tree_bytes", [1, 2_000, prefix_tree.TREE_BYTES])
def test_nodes_equal_their_definition_however_keys_are_cut(spark, tree_bytes):
    conversations = made_up(tree_bytes)
    got = prefix_tree.prefix_nodes(table(spark, conversations), tree_bytes=tree_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == expected(conversations)


def test_conversations_without_turns_count_at_the_root(spark):
    conversations = {1: [("user", "a")], 2: [], 3: []}
    ids = spark.createDataFrame([(c,) for c in [1, 1, 2, 3]], "conv_id long")
    got = prefix_tree.prefix_nodes(table(spark, conversations), ids)
    assert sorted(map(tuple, got.collect()), key=str) == expected(conversations)
    only_root = prefix_tree.prefix_nodes(table(spark, {1: [("user", "a")]}).limit(0), ids).collect()
    assert [tuple(r) for r in only_root] == expected({1: [], 2: [], 3: []})


def test_turn_order_and_empty_table(spark):
    """Turns without a number come first; equal rows are turns of their own."""
    rows = [(1, 2, "user", "b", None), (1, None, "user", "a", None), (1, 2, "user", "b", None), (2, 0, "user", "a", None)]
    got = prefix_tree.prefix_nodes(spark.createDataFrame(rows, SCHEMA))
    turn = ("user", "a")
    assert sorted(map(tuple, got.collect()), key=str) == expected({1: [turn, ("user", "b"), ("user", "b")], 2: [turn]})
    assert prefix_tree.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("different", [3, 16, 17, 48, 49, 256])
def test_radix_tree_layouts(different):
    pick = random.Random(different)
    first = pick.sample(range(256), different)
    keys = [bytes([b]) + pick.randbytes(pick.choice([0, 3, 9])) for b in first for _ in range(3)]
    root = radix_tree.new_tree()
    for i, key in enumerate(keys):
        radix_tree.add(root, key, i)

    def walk(node, above=b""):
        here = above + node.key[node.start : node.end]
        yield from ((here, i) for i in node.values)
        for child in node.children:
            yield from walk(child, here)

    assert list(walk(root)) == sorted((key, i) for i, key in enumerate(keys))
