"""Repair of damaged conversations by generalised LR parsing.

A sound conversation is nothing, or exchanges of one user and one assistant
turn each, after at most one system turn.  Every conversation is read turn by
turn by an LR parser that may keep a turn, give it another role, delete it or
insert an empty one, each at a price.  All readings go on side by side: their
stacks share what lies beneath (a graph-structured stack), and where two reach
the same top, only the one with the smaller (cost, audit) goes on.  That loses
nothing, as what may follow depends on the top alone.  So the work grows with
the number of turns, and a handful of stacks is all that is held.

The audit is a letter for each edit in reading order: K keep, R other role,
D delete, I insert.  Of equally cheap repairs, the one whose audit comes first
in ASCII order is taken.

Turns are read by number, those without one first, then by role and text.  A
missing role or text is an empty one.  Spark sorts the turns; a task holds one
conversation at a time, however many there are.  An empty table gives no rows;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.llm.frames import text_or_empty

#: White space at the end of a text, and what a finished text ends with.
BLANKS = " \t\n\v\f\r"
FULL_STOPS = ".!?"

# The grammar, by role initials:
#   Conversation -> nothing | Opening Exchanges
#   Opening      -> nothing | s
#   Exchanges    -> u a | Exchanges u a
# Its parser, by the state on top: what a role leads to, what is reduced at once
# (length and name of the rule), and where that leads from the state beneath.
SHIFT = {
    ("start", "s"): "system",
    ("opened", "u"): "asked",
    ("asked", "a"): "answered",
    ("exchanges", "u"): "asked again",
    ("asked again", "a"): "answered again",
}
REDUCE = {"system": (1, "Opening"), "answered": (2, "Exchanges"), "answered again": (3, "Exchanges")}
GOTO = {("start", "Opening"): "opened", ("opened", "Exchanges"): "exchanges"}
ACCEPTED = ("start", "exchanges")
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}


class Prices(NamedTuple):
    """What the edits cost; ``truncated`` is added for a broken-off turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class _Reading(NamedTuple):
    """One way to read the turns so far.  Readings compare by cost, then audit.

    ``order`` ranks the audits up to the last turn; none of those is the
    beginning of another, so ``letters``, the edits since, decide only between
    equal ones.
    """

    cost: int
    order: int
    letters: str
    stack: tuple  # (state, stack beneath)
    edits: tuple | None  # (letter, role, edits before)

    def then(self, price: int, letter: str, role: str, stack: tuple) -> _Reading:
        return _Reading(self.cost + price, self.order, self.letters + letter, stack, (letter, role, self.edits))


def shift(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of that role, or None where the grammar has none."""
    if stack[0] == "start" and role == "u":
        stack = ("opened", stack)  # nothing opens the conversation
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        length, name = REDUCE[state]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], name], stack)
    return stack


def _merge(tops: dict[str, _Reading], new: _Reading) -> bool:
    """Put a reading on its top unless a better one is there."""
    old = tops.get(new.stack[0])
    if old is not None and old[:3] <= new[:3]:
        return False
    tops[new.stack[0]] = new
    return True


def _insert(tops: dict[str, _Reading], price: int) -> None:
    """Add what inserted turns lead to."""
    todo = list(tops.values())
    while todo:
        reading = todo.pop()
        for role in ROLES:
            stack = shift(reading.stack, role)
            if stack and _merge(tops, new := reading.then(price, "I", role, stack)):
                todo.append(new)


def cheapest_repair(turns: Iterable[tuple[str, str]], prices: Prices = Prices()) -> tuple[int, list[tuple[str, str]]]:
    """Cost and edits (letter, role initial) of the best repair.

    A turn is its role's initial and its fault: "blank", "duplicate", "truncated" or "".
    """
    tops = {"start": _Reading(0, 0, "", ("start", None), None)}
    for role, fault in turns:
        _insert(tops, prices.insert)
        after: dict[str, _Reading] = {}
        for reading in tops.values():
            _merge(after, reading.then(prices.delete, "D", "", reading.stack))
            if fault in ("blank", "duplicate"):
                continue
            extra = prices.truncated if fault else 0
            if stack := shift(reading.stack, role):
                _merge(after, reading.then(extra, "K", role, stack))
            for other in ROLES:
                if stack := shift(reading.stack, other):
                    _merge(after, reading.then(prices.rerole + extra, "R", other, stack))
        ranks = {audit: i for i, audit in enumerate(sorted({r[1:3] for r in after.values()}))}
        tops = {state: r._replace(order=ranks[r[1:3]], letters="") for state, r in after.items()}
    _insert(tops, prices.insert)
    best = min((tops[state] for state in ACCEPTED if state in tops), key=lambda r: r[:3])
    edits, link = [], best.edits
    while link:
        letter, role, link = link
        edits.append((letter, role))
    return best.cost, edits[::-1]


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): "blank", "duplicate", "truncated" or ""."""
    seen, faults = set(), []
    for turn in turns:
        words = turn[1].rstrip(BLANKS)
        if not words:
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append("" if words[-1] in FULL_STOPS else "truncated")
        seen.add(turn)
    return faults


def repair(numbers: list[int | None], turns: list[tuple[str, str]], prices: Prices = Prices()) -> dict:
    """The report and the repaired turns of one conversation, from its turns (role, text) in order."""
    faults, initials = find_faults(turns), [role[:1] for role, _ in turns]
    cost, edits = cheapest_repair(zip(initials, faults, strict=True), prices)
    repaired, own = [], iter(turns)
    for letter, initial in edits:
        role, text = ("", "") if letter == "I" else next(own)
        if letter != "D":
            repaired.append({"role": role if letter == "K" else ROLES[initial], "text": text})
    known = {n for n in numbers if n is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in pairwise(initials)),
        "cost": cost,
        "audit": "".join(letter for letter, _ in edits),
        "turns": repaired,
    }


REPORT = pa.schema([
    *((name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    done, size = [], 0
    for conv_id, own in groupby(rows, key=itemgetter(0)):
        _, numbers, roles, texts = zip(*own, strict=True)
        done.append({"conv_id": conv_id, **repair(list(numbers), list(zip(roles, texts, strict=True)))})
        size += sum(map(len, texts))
        if size > 1 << 20 or len(done) >= 5_000:
            yield pa.RecordBatch.from_pylist(done, REPORT)
            done, size = [], 0
    if done:
        yield pa.RecordBatch.from_pylist(done, REPORT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair ``turns`` (conv_id, turn, role, text): one row per conversation.

    Columns: conv_id; gaps, the turn numbers missing between first and last;
    blank, duplicate and truncated, the turns with that as first fault; illegal,
    the neighbours whose roles may not follow each other; cost and audit of the
    repair; turns, the repaired (role, text).
    """
    return (turns
        .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                text_or_empty("role").alias("role"), text_or_empty().alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_repair_sorted,
                    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                    "audit string, turns array<struct<role: string, text: string>>"))
