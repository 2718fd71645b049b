import itertools
import random
import re

import pytest

from orderwash.llm import turn_repair
from orderwash.llm.turn_repair import Prices

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest_by_trial(turns, prices):
    """The least (cost, audit) over all edits, with up to two inserted turns in each gap."""
    edits = []
    for role, fault in turns:
        extra = prices.truncated if fault == "truncated" else 0
        kept = [] if fault in ("blank", "duplicate") else [
            (extra, "K", role), (extra + prices.rerole, "R", "u"), (extra + prices.rerole, "R", "a")]
        edits.append([(prices.delete, "D", ""), *kept])
    inserts = [(prices.insert * n, "I" * n, "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    steps = [inserts, *itertools.chain.from_iterable((e, inserts) for e in edits)]
    return min((sum(s[0] for s in way), "".join(s[1] for s in way))
               for way in itertools.product(*steps) if SOUND.fullmatch("".join(s[2] for s in way)))


@pytest.mark.parametrize("prices", [Prices(), Prices(3, 9, 2, 1), Prices(1, 1, 1, 1)])
def test_repairs_are_the_cheapest(prices):
    pick = random.Random(5)
    for length in (0, 1, 2, 3):
        for _ in range(12 if length == 3 else 40):
            turns = [(pick.choice("suax"), pick.choice(["", "", "blank", "duplicate", "truncated"])) for _ in range(length)]
            cost, edits = turn_repair.cheapest_repair(turns, prices)
            assert (cost, "".join(e[0] for e in edits)) == cheapest_by_trial(turns, prices), turns


def test_long_conversations_follow_the_same_rule():
    """One reading per top is enough: equal to trying every state with whole audits."""
    def by_audits(turns):
        following = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
        best = {"": (0, "")}

        def insert():
            for _ in range(4):
                for state, (cost, audit) in list(best.items()):
                    for role in "ua":
                        if after := following.get((state, role)):
                            best[after] = min(best.get(after, (10**9, "")), (cost + 5, audit + "I"))

        for role, fault in turns:
            insert()
            old, extra = dict(best), 5 if fault == "truncated" else 0
            best.clear()
            for state, (cost, audit) in old.items():
                ways = [(state, cost + 2, "D")]
                if fault not in ("blank", "duplicate"):
                    ways += [(following.get((state, role)), cost + extra, "K")]
                    ways += [(following.get((state, other)), cost + extra + 1, "R") for other in "ua"]
                for after, price, letter in ways:
                    if after is not None:
                        best[after] = min(best.get(after, (10**9, "")), (price, audit + letter))
        insert()
        return min(best[s] for s in ("", "a") if s in best)

    pick = random.Random(8)
    for _ in range(60):
        turns = [(pick.choice("sua"), pick.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(60)]
        cost, edits = turn_repair.cheapest_repair(turns)
        assert (cost, "".join(e[0] for e in edits)) == by_audits(turns)
    assert turn_repair.cheapest_repair([("s", "")] * 20_001)[0] == 20_000


def test_reports(spark):
    """Conversations made up for the test."""
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "assistant", "Hello.", "x"),
        (2, 5, "assistant", "Yes.", "x"), (2, 3, "user", "Well?", "x"), (2, 3, "user", "Well?", "x"), (2, 9, "user", "and th", "x"),
        (3, None, "user", "Ask?", "x"), (3, None, None, None, "x"), (3, None, "tool", "Answer. \n", "x"),
        (4, 0, "user", " \t", "x"),
    ]
    got = {r.conv_id: r for r in turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert tuple(got[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(got[2])[1:8] == (4, 0, 1, 1, 1, 4, "KDKD")
    assert tuple(got[3])[1:8] == (0, 1, 0, 0, 2, 4, "DRR")
    assert [tuple(t) for t in got[3].turns] == [("user", "Answer. \n"), ("assistant", "Ask?")]
    assert tuple(got[4])[1:8] == (0, 1, 0, 0, 0, 2, "D") and got[4].turns == []


def test_no_turns(spark):
    assert turn_repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
