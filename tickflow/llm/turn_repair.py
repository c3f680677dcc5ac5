"""Cheapest repair of conversations whose turns are missing, empty, repeated, cut off or out of order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
IN_ORDER = {"su", "ua", "au"}
NEVER = 1 << 40
ROLES = {"u": "user", "a": "assistant"}
COUNTED = ("blank", "duplicate", "truncated")
TURN = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
REPAIR = T.StructType([
    *(T.StructField(n, T.LongType()) for n in (*COUNTED, "illegal", "cost")),
    T.StructField("audit", T.StringType()), T.StructField("repaired", T.ArrayType(TURN))])


def faults_of(roles: list[str], texts: list[str]) -> list[str]:
    """The first fault of each turn: ``blank``, ``duplicate``, ``truncated`` or none ("")."""
    seen, faults = set(), []
    for turn in zip(roles, texts):
        words = turn[1].rstrip(SPACE)
        faults.append("blank" if not words else "duplicate" if turn in seen
                      else "truncated" if words[-1] not in SENTENCE_ENDS else "")
        seen.add(turn)
    return faults


def _incumbent(initials: str, deletes: list[int]) -> int:
    """Cost of a quick repair: delete every turn, or keep them and fill the places between them."""
    cost, last = 0, ""
    for initial in initials:
        wanted = "a" if last == "u" else "u"
        if initial not in ROLES and (initial != "s" or last):
            cost, last = cost + REROLE, wanted
        else:
            cost += INSERT * (initial in ROLES and initial != wanted)
            last = initial
    cost += INSERT * {"u": 1, "s": 2}.get(last, 0)
    return min(cost, sum(deletes))


class _Alignment:
    """Least costs of aligning the last turns with the last letters of the target ``(ua)*``.

    Targets of all lengths end alike, so one Wagner-Fischer table holds the
    alignment with each of them. Row i is for the turns from i on. A column
    stands for letters left minus turns left, and only a band of columns is
    kept: a path outside it needs more deletes or inserts than the incumbent
    repair costs.
    """

    def __init__(self, initials: str, deletes: list[int | None]):
        """``deletes`` has the price of deleting each turn, or None where the turn must go (and costs nothing here)."""
        self.initials, self.deletes = initials, deletes
        free = [i for i, d in enumerate(deletes) if d is not None]
        most = _incumbent("".join(initials[i] for i in free), [deletes[i] for i in free])
        spent = np.cumsum(sorted(deletes[i] for i in free))
        self.low = int(np.searchsorted(spent, most, side="right"))       # so many turns can be deleted for that cost
        self.most = most
        offsets = np.arange(-self.low, most // INSERT + 2)
        self.left = np.append(np.cumsum([d is not None for d in deletes[::-1]])[::-1], 0).astype(int)
        row = np.where(offsets >= 0, offsets * INSERT, NEVER)
        self.rows = [row]
        for i in reversed(range(len(initials))):
            if deletes[i] is not None:
                letters = offsets + self.left[i]
                fits = (letters % 2 == 1) if initials[i] == "a" else (letters % 2 == 0) if initials[i] == "u" else False
                row = np.minimum(row + np.where(fits, 0, REROLE), np.append(row[1:], NEVER) + deletes[i])
                row = np.minimum.accumulate(row - offsets * INSERT) + offsets * INSERT
            self.rows.append(row)
        self.rows.reverse()

    def cost(self, i: int, letters: int) -> int:
        column = letters - self.left[i] + self.low
        return int(self.rows[i][column]) if letters >= 0 and 0 <= column < len(self.rows[i]) else NEVER

    def audit(self, i: int, letters: int) -> str:
        """The ASCII-least of the cheapest edits of the turns from ``i`` on into the last ``letters`` letters."""
        out = []
        while i < len(self.initials) or letters:
            here = self.cost(i, letters)
            price = self.deletes[i] or 0 if i < len(self.initials) else NEVER
            if i < len(self.initials) and self.cost(i + 1, letters) + price == here:
                out.append("D")
                i += 1
            elif letters and self.cost(i, letters - 1) + INSERT == here:
                out.append("I")
                letters -= 1
            else:
                out.append("K" if self.initials[i] == "ua"[letters % 2] else "R")
                i, letters = i + 1, letters - 1
        return "".join(out)


def cheapest_edits(initials: str, faults: list[str]) -> tuple[int, str]:
    """Cost and audit of the cheapest edits that bring the turns into the order ``(s?(ua)+)?``.

    The audit has a letter for each edit: K keeps a turn, R gives it the
    other role, D deletes it and I inserts an empty one. Among equally cheap
    audits the ASCII-least is chosen.
    """
    # A truncated turn costs at least 3 whatever happens to it, so only what goes beyond that is compared.
    deletes = [None if f in ("blank", "duplicate") else DELETE - TRUNCATED * (f == "truncated") for f in faults]
    table = _Alignment(initials, deletes)
    whole = range(0, int(table.left[0]) + table.most // INSERT + 2, 2)
    found = [(table.cost(0, letters), "", 0, letters) for letters in whole]
    before, spent = "", 0
    for i, initial in enumerate(initials):       # a system turn may open the target, once all before it are deleted
        if initial == "s" and deletes[i] is not None:
            found += [(spent + table.cost(i + 1, letters), before + "K", i + 1, letters)
                      for letters in range(2, int(table.left[i + 1]) + table.most // INSERT + 2, 2)]
        before, spent = before + "D", spent + (deletes[i] or 0)
        if spent > table.most:
            break
    least = min(found)[0]
    audit = min(head + table.audit(i, letters) for cost, head, i, letters in found if cost == least)
    return least + sum(DELETE if d is None else TRUNCATED * (d != DELETE) for d in deletes), audit


def apply_edits(roles: list[str], texts: list[str], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns after the edits of an audit."""
    left, turns, out = len(audit) - audit.count("D"), iter(zip(roles, texts)), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            out.append((role if edit == "K" else ROLES["ua"[left % 2]], text))
            left -= 1
    return out


@F.pandas_udf(REPAIR)
def _repair(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    out = []
    for r, t in zip(roles, texts):
        r, t = list(r), list(t)
        faults, initials = faults_of(r, t), "".join(x[:1] or " " for x in r)
        cost, audit = cheapest_edits(initials, faults)
        illegal = sum(initials[i:i + 2] not in IN_ORDER for i in range(len(r) - 1))
        repaired = [{"role": role, "text": text} for role, text in apply_edits(r, t, audit)]
        out.append((*map(faults.count, COUNTED), illegal, cost, audit, repaired))
    return pd.DataFrame(out, columns=REPAIR.names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A repaired
    conversation has an optional system turn and then one or more pairs of a
    user and an assistant turn, or nothing at all. ``blank``, ``duplicate``
    and ``truncated`` count turns by their first fault: no visible character,
    role and text seen earlier in the conversation, or no sentence end.
    ``illegal`` counts neighbours whose roles may not follow each other and
    ``gaps`` the missing turn numbers. Blank and duplicate turns are always
    deleted. ``cost`` and ``audit`` describe the edits, see
    :func:`cheapest_edits`; ``repaired`` holds the turns after them.

    Turns are ordered by ``turn`` (null first), role and text. Null roles and
    texts count as empty. Rows with a null ``conv_id`` are one conversation.
    An empty table gives no rows; extra columns are ignored. A conversation
    is repaired as a whole in one task, whose time and memory grow with its
    turns times the cost of a quick repair.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    grouped = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    return grouped.select("conv_id", gaps.alias("gaps"), _repair("turns.role", "turns.text").alias("repair")).select(
        "conv_id", "gaps", "repair.*")
