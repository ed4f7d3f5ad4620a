"""Repairs against a search through all edits; the conversations are made up for the tests."""

import random
from hashlib import sha256

from fleetscope.llm import turn_repair

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """The least cost and its smallest audit, from all cheapest ways into each state.  ``rows``: role initial and fault number."""
    def note(ways, state, cost, audits):
        known, own = ways.get(state, (cost + 1, set()))
        if cost < known:
            ways[state] = cost, set(audits)
        elif cost == known:
            own.update(audits)

    def with_inserted(ways):
        for _ in range(3):
            for state, (cost, audits) in list(ways.items()):
                note(ways, FOLLOWS[state], cost + 3, [a + "I" for a in audits])
        return ways

    ways = {"": (0, {""})}
    for role, fault in rows:
        after = {}
        for state, (cost, audits) in with_inserted(ways).items():
            note(after, state, cost + 4, [a + "D" for a in audits])
            if fault in (0, 3):
                if (role == "s" and not state) or role == FOLLOWS[state]:
                    note(after, role, cost + fault, [a + "K" for a in audits])
                note(after, FOLLOWS[state], cost + fault + 3, [a + "R" for a in audits])
        ways = after
    ends = [way for state, way in with_inserted(ways).items() if state in ("", "a")]
    least = min(cost for cost, _ in ends)
    return least, min(a for cost, audits in ends if cost == least for a in audits)


def test_repairs_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(2000):
        rows = [row for _ in range(rng.randint(0, 4))
                for row in [(rng.choice("suax"), rng.choice([0, 0, 0, 1, 2, 3]))] * rng.choice([1, 1, 2, 3])]
        symbols = "".join(chr(65 + 4 * "suax".index(role) + fault) for role, fault in rows)
        cost, audit, plan = turn_repair.repair_plan(symbols)
        assert (cost, audit) == cheapest(rows), rows
        assert len(plan.split(",")) == max(1, len(rows))


def test_long_runs():
    assert turn_repair.repair_plan("E" * 100_001)[0] == 3 * 50_001  # every other turn is given to the assistant, and a last one put in


def test_conversations(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "CHUNK", 3)
    turns = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "\n "), (1, 5, "user", "And"),
             (2, None, None, None), (3, 2, "user", "Only me."), (None, 0, "system", "S."), (None, 1, "user", "U?"), (None, 2, "assistant", "A!")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS plan", "2 AS place")
    report, repaired = turn_repair.repair(rows)
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (2, 1, 1, 1, 2, 12, "KKDDD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 0, 3, "KI"), None: (0, 0, 0, 0, 0, 0, "KKK")}
    told = {1: "user:Hi.\nassistant:Yes.", 3: "user:Only me.\nassistant:", None: "system:S.\nuser:U?\nassistant:A!"}
    assert {r.conv_id: r.sha256 for r in turn_repair.conversation_digests(repaired).collect()} == {
        k: sha256(v.encode()).hexdigest() for k, v in told.items()}
    report, repaired = turn_repair.repair(rows.limit(0))
    assert report.count() == repaired.count() == 0
