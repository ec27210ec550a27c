"""Repair of conversations against a search over all edits."""

import hashlib
import heapq
import itertools
import re

import pytest

from tickwatch.llm.conversations import cheapest_edits, plan_repairs, repair_report, repair_turns

GOOD = re.compile("(s?(ua)+)?")


def searched(symbols):
    """The cheapest edits of a few turns, found by trying edits in order of cost."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(symbols) and GOOD.fullmatch(roles):
            return cost, audit
        for role in "ua" if len(roles) < 5 else "":
            heapq.heappush(queue, (cost + 5, audit + "I", at, roles + role))
        if at < len(symbols):
            symbol = symbols[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles))
            if symbol != "x":
                broken = 5 * symbol.isupper()
                heapq.heappush(queue, (cost + broken, audit + "K", at + 1, roles + symbol.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + 1 + broken, audit + "R", at + 1, roles + role))


@pytest.mark.parametrize("length", range(5))
def test_edits_match_a_search(length):
    for symbols in itertools.product("suaoxU", repeat=length):
        assert cheapest_edits("".join(symbols)) == searched(symbols), symbols


def test_long_runs_take_the_same_edits_as_their_turns():
    cost, audit = cheapest_edits("u" * 5001 + "a" * 3)
    assert cost == audit.count("D") * 2 + audit.count("R") and len(audit) == 5004
    assert cheapest_edits("ua" * 4000) == (0, "K" * 8000)


def test_report_and_repaired_turns(spark):
    # Made-up conversations for the test.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "user", "Two. \n"), (2, None, "assistant", " \t"),
        (3, 5, None, None), (4, 1, "tool", "Out."), (4, 2, "assistant", "Done."), (None, 1, "user", "Cut of"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "'own' as audit", "1 as place")
    rows = {row.conv_id: row for row in repair_report(df).collect()}
    assert {key: tuple(row)[1:-1] for key, row in rows.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 2, 5, "DKDR"), 3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 1, 1, "RK"), None: (0, 0, 0, 1, 0, 2, "D")}
    left = {}
    for row in sorted(repair_turns(df, plan_repairs(df)).collect(), key=lambda row: (row.conv_id, row.place)):
        left.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert left == {1: ["system:Be kind.", "user:Hi!", "assistant:Hello."], 2: ["user:One?", "assistant:Two. \n"],
                    4: ["user:Out.", "assistant:Done."]}
    for key, row in rows.items():
        assert row.repaired_sha256 == hashlib.sha256("\n".join(left.get(key, [])).encode()).hexdigest()
    assert repair_report(df.limit(0)).count() == 0
