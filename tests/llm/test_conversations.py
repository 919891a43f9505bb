"""Conversation repair against a search of every edit script. All messages are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from kabar.llm import conversations as cv

EMPTY = hashlib.sha256(b"").hexdigest()


def every_script(codes):
    """The least (cost, letters) by plain recursion; at most two insertions in a row can help."""
    @lru_cache(None)
    def best(row, last, inserts):
        found = [(0, "")] if row == len(codes) and last in (cv.NOTHING, cv.ASSISTANT) else []
        nexts = {cv.NOTHING: "u", cv.SYSTEM: "u", cv.USER: "a", cv.ASSISTANT: "u"}[last]
        after = cv.USER if nexts == "u" else cv.ASSISTANT

        def add(letter, price, rest):
            found.extend([(price + rest[0], letter + rest[1])] if rest else [])

        if inserts < 2:
            add("I", 2, best(row, after, inserts + 1))
        if row < len(codes):
            code = codes[row]
            add("D", 3, best(row + 1, last, 0))
            if code != "x":
                add("R", 2 + code.isupper(), best(row + 1, after, 0))
                if code.lower() == nexts:
                    add("K", int(code.isupper()), best(row + 1, after, 0))
                if code.lower() == "s" and last == cv.NOTHING:
                    add("K", int(code.isupper()), best(row + 1, cv.SYSTEM, 0))
        return min(found, default=None)
    return best(0, cv.NOTHING, 0)


def test_least_audit_of_all_cheapest_scripts():
    pick = random.Random(3)
    assert cv.cheapest_audit("") == (0, "") and cv.cheapest_audit("suaua") == (0, "KKKKK") and cv.cheapest_audit("s") == (3, "D")
    for _ in range(3000):
        codes = "".join(pick.choice("suauaxoSUAO") for _ in range(pick.randint(0, 12)))
        assert cv.cheapest_audit(codes) == every_script(codes), codes


def test_a_long_conversation():
    cost, audit = cv.cheapest_audit("s" + "ua" * 20_000 + "a" + "ua" * 20_000)
    assert cost == 2 and len(audit) == 80_003 and audit.count("I") == 1


ROWS = [
    (1, 0, "user", "Hi?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "cut o"), (1, 5, "assistant", "\t"),
    (2, None, "system", "Be kind."), (2, 3, None, "Who?"), (2, 4, "tool", "Me!"), (3, 0, "user", None), (5, 0, "user", "Go on."), (None, 0, "user", "A."), (None, 1, "assistant", "B."),
]


def test_report_and_messages(spark):
    turns = spark.createDataFrame([(*r, 5, "x") for r in ROWS], "conv_id long, turn long, role string, text string, row long, audit string").repartition(3)
    known = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (5,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in cv.repair_report(turns, known).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (2, 1, 1, 1, 1, 9, "KKDDD", sha("user:Hi?", "assistant:Yes.")),
        2: (0, 0, 0, 0, 2, 4, "KRR", sha("system:Be kind.", "user:Who?", "assistant:Me!")),
        3: (0, 1, 0, 0, 0, 3, "D", EMPTY), 4: (0, 0, 0, 0, 0, 0, "", EMPTY),
        5: (0, 0, 0, 0, 0, 2, "KI", sha("user:Go on.", "assistant:")), None: (0, 0, 0, 0, 0, 0, "KK", sha("user:A.", "assistant:B."))}
    rows = cv.find_faults(turns)
    messages = cv.apply_repairs(rows, cv.plan_repairs(rows)).filter("conv_id in (1, 5)").orderBy("conv_id", "place").collect()
    assert [(m.edit, m.turn, m.role, m.text) for m in messages][2:] == [
        ("D", 1, "assistant", "Yes."), ("D", 4, "user", "cut o"), ("D", 5, "assistant", "\t"), ("K", 0, "user", "Go on."), ("I", None, "assistant", "")]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cv.repair_report(none, none).count() == 0
