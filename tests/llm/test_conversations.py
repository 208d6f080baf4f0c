"""The repair of conversations; all turns are made up for the tests."""

import hashlib
import random
import re
from functools import cache
from itertools import product

import pytest

from cardpulse.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string"


@cache
def brute_force(turns):
    """The cheapest edits of a few turns among all strings of edits."""
    best = None
    for length in range(len(turns) + 4):
        for edits in product("DIKR", repeat=length):
            if sum(e != "I" for e in edits) != len(turns):
                continue
            cost, roles, rest = 0, "", iter(turns)
            for e in edits:
                due = "a" if roles.endswith("u") else "u"
                if e == "I":
                    cost, roles = cost + 3, roles + due
                    continue
                turn = next(rest)
                if e == "D":
                    cost += 4
                    continue
                if turn == "x":
                    break
                cost += (3 if e == "R" else 0) + (3 if turn.isupper() else 0)
                roles += due if e == "R" else turn.lower()
            else:
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, "".join(edits)) < best):
                    best = cost, "".join(edits)
    return best


@pytest.mark.parametrize("section", [1, 2, 64])
def test_search_finds_the_first_of_the_cheapest_edits(section):
    draw = random.Random(5)
    for _ in range(60):
        turns = "".join(draw.choice("suaoSUAOx") for _ in range(draw.randint(0, 5)))
        repair = C.Repair(section)
        roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
        for i, t in enumerate(turns):
            text = "" if t == "x" else f"turn {i}" + ("" if t.isupper() else ".")
            repair.add(roles[t.lower()], text, False)
        repair.finish()
        assert (repair.cost, "".join(repair.edits)) == brute_force(turns), turns


def test_sections_do_not_change_long_conversations():
    draw = random.Random(6)
    for _ in range(20):
        rows = [(draw.choice(["user", "assistant", "system", "user", "assistant"]), draw.choice(["", "Yes.", "No", "So."])) for _ in range(150)]
        found = []
        for section in (7, 1000):
            repair = C.Repair(section)
            out = [x for role, text in rows for x in repair.add(role, text, False)] + repair.finish()
            found.append((repair.cost, "".join(repair.edits), out))
        assert found[0] == found[1]


def test_report_and_turns(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 0, "system", "Be kind."), (2, 2, "user", "Why"), (2, 2, "user", "Why"), (2, 5, "assistant", "So."),
        (3, None, None, None), (3, 4, "assistant", "Fine."),
        (None, 1, "tool", "42."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", position string")
    report = {r["conv_id"]: r.asDict() for r in C.repair_report(turns).collect()}
    assert [report[1][c] for c in C.COUNTS] == [0] * 6 and report[1]["audit"] == "KK"
    assert report[1]["repaired_sha256"] == hashlib.sha256(b"user:Hello.\nassistant:Hi!").hexdigest()
    # the second "Why" must go, the first one stays though it breaks off
    assert [report[2][c] for c in C.COUNTS] == [3, 0, 1, 1, 1, 7] and report[2]["audit"] == "KKDK"
    assert [report[3][c] for c in C.COUNTS] == [0, 1, 0, 0, 1, 7] and report[3]["audit"] == "DIK"
    assert report[None]["cost"] == 4 and report[None]["audit"] == "D"
    assert report[None]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    kept = C.repaired_turns(turns).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in kept if r["conv_id"] == 3] == [(3, 0, "user", "", "I"), (3, 1, "assistant", "Fine.", "K")]
    assert {r["conv_id"] for r in kept} == {1, 2, 3}
    assert C.repair_report(turns.limit(0)).count() == 0 and C.repaired_turns(turns.limit(0)).count() == 0
