"""Repairs of conversations against a search through all edits. All turns are made up for the tests."""

import heapq
import random
import re
from itertools import pairwise

import pytest

from starload.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, slice string"  # with a name that the operation uses itself


def plain_repair(rows):
    """Faults and the cheapest repair, found by extending partial repairs in order of cost and audit."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = {t for t, *_ in rows if t is not None}
    counts = [max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
              sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))]
    queue, met = [(0, "", 0, "", "")], set()
    while queue:
        cost, audit, at, initials, text = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return (*counts, cost, audit, text)
        if (at, state := initials[-1:], bool(initials)) in met:
            continue
        met.add((at, state, bool(initials)))
        options = [("I", 2, at, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            options.append(("D", 3, at + 1, None, None))
            if faults[at] in ("", "truncated"):
                extra = faults[at] == "truncated"
                options.append(("K", extra, at + 1, rows[at][1], rows[at][2]))
                options += [("R", 2 + extra, at + 1, role, rows[at][2]) for role in ("user", "assistant")]
        for edit, price, then, role, said in options:
            now = initials + (role or "")[:1]
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(queue, (cost + price, audit + edit, then, now, text if role is None else f"{text}\n{role}:{said}" if text else f"{role}:{said}"))


@pytest.mark.parametrize("length", [4096, 7])  # of the slices: most conversations run over several of the short ones
def test_repairs_equal_a_full_search(spark, monkeypatch, length):
    monkeypatch.setattr(conversation_repair, "SLICE", length)
    rnd = random.Random(length)
    words = ["Yes.", "No!", "why", "", " \n", "So it is. ", "Well?", "and", None]
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rnd.randint(1, 25)):
            row = (conv, rnd.choice([turn, turn, turn + 1, None]), rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                   rnd.choice(words + [f"{turn}."] * 12), "x")
            rows += [row] * rnd.choice([1, 1, 1, 1, 2, 9])
    found = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 61
    for row in found:
        assert tuple(row)[1:] == plain_repair([r[1:4] for r in rows if r[0] == row.conv_id]), row.conv_id


def test_no_rows_and_long_runs(spark):
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert conversation_repair.repair_conversations(table([])).count() == 0
    many = conversation_repair.repair_conversations(table([(1, 0, "user", "Hi.", None)] * 3000 + [(1, t, "assistant", f"{t}.", None) for t in range(1, 6000)])).first()
    # The copies go; of the other assistants every second one becomes a user.
    assert (many.duplicate, many.illegal, many.cost, len(many.audit)) == (2999, 2999 + 5998, 5 * 2999, 3000 + 5999)
