"""Repairing conversations, compared with a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from sapor.llm import repair


def best_edits(turns: str) -> tuple[int, str]:
    """The cheapest edits by exhaustive best-first search over whole paths, judged by the pattern of roles."""
    n = len(turns) // 2
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, i, roles = heapq.heappop(queue)
        if i == n and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("(s?(ua)*u?)?", roles) or roles.endswith("*"):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", i, roles + role))
        if i < n:
            role, mark = turns[2 * i], turns[2 * i + 1]
            heapq.heappush(queue, (cost + 4, edits + "D", i + 1, roles))
            if mark != "x":
                extra = 3 * (mark == "t")
                if role in "sua":
                    heapq.heappush(queue, (cost + extra, edits + "K", i + 1, roles + role))
                for new in "ua":
                    heapq.heappush(queue, (cost + extra + 3, edits + "R", i + 1, roles + new))


def test_edits_equal_an_exhaustive_search(monkeypatch):
    rnd = random.Random(4)
    cases = ["".join(rnd.choice("ssuuuaaa?") + rnd.choice("...tx") for _ in range(rnd.randrange(7))) for _ in range(250)]
    wanted = [best_edits(c) for c in cases]
    assert [repair.plan_edits(c) for c in cases] == wanted
    monkeypatch.setattr(repair, "SECTION", 2)  # many sections for each conversation
    assert [repair.plan_edits(c) for c in cases] == wanted


def test_a_long_conversation_is_planned_in_sections():
    cost, edits = repair.plan_edits("u.a." * 20_000 + "u.")
    assert (cost, edits) == (3, "K" * 40_001 + "I")


def test_report_on_odd_conversations(spark):
    # Turns made up for the test, damaged in every way the report names.
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 0, "user", "Who?"), (2, 0, "user", "Who?"), (2, 4, "assistant", "no end"),
        (3, None, "assistant", None), (3, None, None, "Odd."),
        (None, 5, "system", "Be brief."), (None, 6, "user", "Why? \n"),
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    got = {r.conv_id: r for r in repair.repair_report(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    plan = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert plan(got[1]) == (0, 0, 0, 0, 0, 0, "KK")
    assert got[1].repaired_sha256 == digest("user:Hello.\nassistant:Hi!")
    assert plan(got[2]) == (3, 0, 1, 1, 1, 7, "KDK")
    assert got[2].repaired_sha256 == digest("user:Who?\nassistant:no end")
    assert plan(got[3]) == (0, 1, 0, 0, 1, 8, "DD") and got[3].repaired_sha256 == digest("")
    assert plan(got[None]) == (0, 0, 0, 0, 0, 3, "KKI")
    assert got[None].repaired_sha256 == digest("system:Be brief.\nuser:Why? \n\nassistant:")
    assert repair.repair_report(turns.limit(0)).count() == 0


def test_repaired_turns_alternate(spark):
    rnd = random.Random(6)
    rows = [(c, t, rnd.choice(["user", "assistant", "system", "tool"]), rnd.choice(["a.", "b", "", "c?"]) + "x" * 9 + "!") for c in range(30) for t in range(40)]
    repaired, _ = repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found: dict[int, list[str]] = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.number)):
        found.setdefault(r.conv_id, []).append(r.role[0])
    assert found and all(re.fullmatch("s?(ua)+", "".join(roles)) for roles in found.values())
