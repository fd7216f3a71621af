"""Repairs of conversations against a search over all edits.  All turns are made up for the tests."""

import itertools
import random
import re

from picforge.llm import dialogue_repair as repair


def every_repair(turns):
    """The cheapest cost and edits among all sequences of edits, tried one by one."""
    best = None
    options = []
    for letter, has_to_go, truncated in turns:
        kept = [] if has_to_go else [("K", letter, truncated), ("R", "u", 2 + truncated), ("R", "a", 2 + truncated)]
        options.append([("D", "", 3)] + kept)
    inserts = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    for chosen in itertools.product(*options):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            roles = edits = ""
            cost = 0
            for i, more in enumerate(added):
                roles, edits, cost = roles + "".join(more), edits + "I" * len(more), cost + 2 * len(more)
                if i < len(chosen):
                    edits, roles, cost = edits + chosen[i][0], roles + chosen[i][1], cost + chosen[i][2]
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, edits) < best):
                best = cost, edits
    return best


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(7)
    for _ in range(80):
        turns = [(rng.choice("suuaat"), rng.random() < 0.2, rng.random() < 0.2)
                 for _ in range(rng.randint(0, 4))]
        assert repair.cheapest_edits(turns) == every_repair(turns), turns


def test_putting_the_shared_beginning_away_changes_nothing(monkeypatch):
    rng = random.Random(8)
    talks = [[(rng.choice("suuaaa"), rng.random() < 0.1, rng.random() < 0.1) for _ in range(120)]
             for _ in range(20)]
    whole = [repair.cheapest_edits(t) for t in talks]
    monkeypatch.setattr(repair, "UNDECIDED", 3)
    assert [repair.cheapest_edits(t) for t in talks] == whole


def test_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "Hello?"), (2, 0, "user", "Hello?"), (2, 3, "assistant", "Hi"),
        (3, 5, "assistant", "  \n"), (4, None, None, None), (4, 2, "tool", "x."),
        (None, 1, "user", "Anyone?"), (None, 2, "assistant", "Yes."),
    ]
    docs = spark.createDataFrame([(*r, "more") for r in rows],
                                 "conv_id long, turn long, role string, text string, audit string")
    got = {r["conv_id"]: r for r in repair.repaired_conversations(docs).collect()}
    assert [got[1][c] for c in ("gaps", "cost", "audit", "illegal")] == [0, 0, "KKK", 0]
    two = got[2]
    assert (two["gaps"], two["duplicate"], two["truncated"], two["illegal"]) == (2, 1, 1, 1)
    assert (two["cost"], two["audit"]) == (4, "KDK")
    assert [tuple(m) for m in two["messages"]] == [("user", "Hello?"), ("assistant", "Hi")]
    assert (got[3]["blank"], got[3]["audit"], got[3]["messages"]) == (1, "D", [])
    # Nothing to keep in the first turn; deleting the other costs 3, keeping it 4.
    assert (got[4]["cost"], got[4]["audit"]) == (6, "DD")
    assert got[None]["audit"] == "KK"
    assert repair.repaired_conversations(docs.where("false")).count() == 0


def test_long_conversations_and_repairs_are_sound(spark):
    rng = random.Random(9)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "User", ""]), rng.choice(["a.", "b!", "", "c"]) + str(t) * (t % 3))
            for c in range(30) for t in range(rng.randint(1, 900))]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    for r in repair.repaired_conversations(docs).collect():
        assert re.fullmatch("(s?(ua)+)?", "".join(m["role"][:1] for m in r["messages"]))
        assert len(r["audit"]) - r["audit"].count("I") == sum(1 for c, *_ in rows if c == r["conv_id"])
