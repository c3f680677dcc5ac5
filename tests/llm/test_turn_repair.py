"""Conversation repair against a search over all edit scripts. All turns are made up for the tests."""

import heapq
import random
import re

from pyspark.sql import functions as F

from tickflow.llm.turn_repair import apply_edits, cheapest_edits, repair_conversations


def search(initials, faults):
    """The least (cost, audit) over all edits that lead to the target order."""
    heap, best = [(0, "", 0, "")], None
    while heap and (best is None or heap[0][0] <= best[0]):
        cost, audit, i, out = heapq.heappop(heap)
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", out):
            best = min(best or (cost, audit), (cost, audit))
        steps = [(3, "I", i, out + "u"), (3, "I", i, out + "a")]
        if i < len(initials):
            steps.append((4, "D", i + 1, out))
            if faults[i] in ("", "truncated"):
                more = 3 * (faults[i] == "truncated")
                steps += [(more, "K", i + 1, out + initials[i])] + [(3 + more, "R", i + 1, out + c) for c in "ua"]
        for price, letter, at, written in steps:
            if re.fullmatch("s?(ua)*u?", written) and len(written) <= len(initials) + 3:
                heapq.heappush(heap, (cost + price, audit + letter, at, written))
    return best


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(5)
    for _ in range(600):
        initials = "".join(rng.choice("uuaasx") for _ in range(rng.randint(0, 5)))
        faults = [rng.choice(["", "", "", "truncated", "blank", "duplicate"]) for _ in initials]
        assert cheapest_edits(initials, faults) == search(initials, faults), (initials, faults)


def test_long_conversations_reach_the_target():
    rng = random.Random(6)
    initials = "".join(rng.choice("uuuaaas") for _ in range(700))
    faults = [rng.choice(["", "", "truncated", "blank"]) for _ in initials]
    cost, audit = cheapest_edits(initials, faults)
    names = {"u": "user", "a": "assistant", "s": "system"}
    repaired = apply_edits([names[c] for c in initials], ["x"] * len(initials), audit)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
    reroled = [3 * (e == "R") + 4 * (e == "D") + 3 * (e == "I") for e in audit]
    kept = [e for e in audit if e != "I"]
    assert cost == sum(reroled) + 3 * sum(e != "D" and f == "truncated" for e, f in zip(kept, faults))


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 2, "assistant", "Yes."), (2, 3, "user", "So"), (2, 3, "user", "So"),
        (3, 0, "assistant", " \n"), (3, None, None, None),
        (None, 5, "user", "A?"), (None, 9, "assistant", "B.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("x"))
    out = {r.conv_id: r for r in repair_conversations(turns).collect()}

    def faults(r):
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit

    assert faults(out[1]) == (0, 0, 0, 0, 0, 0, "KK")
    assert faults(out[2]) == (1, 0, 1, 1, 2, 11, "KIKDD")
    assert [tuple(t) for t in out[2].repaired] == [("system", "Be kind."), ("user", ""), ("assistant", "Yes.")]
    assert faults(out[3]) == (0, 2, 0, 0, 1, 8, "DD") and out[3].repaired == []
    assert faults(out[None]) == (3, 0, 0, 0, 0, 0, "KK")
    assert repair_conversations(turns.limit(0)).count() == 0
