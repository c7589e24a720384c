"""Repairs the structure of conversations, so that a user and an assistant take turns after at most one system message.

Turns are aligned, by weighted edit distance, with every feasible length of the string `ua`, repeated, with or without a
leading `s`. The cheapest edits over all lengths are the repair, and their initials its audit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, RENAME, INSERT, CUT = 2, 1, 5, 5
NEVER = 1 << 40

LAST_SIGN = re.compile(r"([^ \t-\r])[ \t-\r]*\Z")
ROLE = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}

# The table of a conversation of more turns is made twice, a part at a time, which bounds its memory.
KEPT_TURNS = 256

_TURNS = "array<struct<role:string,text:string>>"
_REPAIRED = f"gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns {_TURNS}"


class Alignment:
    """Costs of aligning a conversation's last turns with the last roles of the target.

    All targets end alike, so one table serves all their lengths. Row i has the turns from i on. Its columns are diagonals:
    in column `fewer` as many roles are left as turns, one more role in each later column. A repair that is known to be
    possible costs `bound`, so only diagonals that its deletions and insertions could reach are in the table. `rest` is
    for roles without the leading `s`, `whole` for those of targets where it is still to come.
    """

    def __init__(self, initials: list[str], faulty: list[bool], cut: list[bool]):
        self.n, self.initials = len(initials), initials
        self.faulty, self.cut = faulty, cut
        stay = [i for i in range(self.n) if not faulty[i]]
        renamed = sum(initials[i] != "ua"[k % 2] for k, i in enumerate(stay))
        self.bound = min(DELETE * self.n, DELETE * (self.n - len(stay)) + CUT * sum(cut[i] for i in stay) + renamed + INSERT * (len(stay) % 2))
        self.fewer = self.bound // DELETE
        self.diagonal = np.arange(-self.fewer, self.bound // INSERT + 1)
        self.step = max(KEPT_TURNS, isqrt(self.n))
        end = np.where(self.diagonal >= 0, INSERT * self.diagonal, NEVER)
        self.saved = {self.n: (end, np.full(len(end), NEVER))}
        self.part: dict[int, tuple[np.ndarray, np.ndarray]] = dict(self.saved)
        for start in range((self.n - 1) // self.step * self.step, -1, -self.step):
            self._fill(start)
            self.saved[start] = self.part[start]

    def _fill(self, start: int) -> None:
        """Makes the rows from `start` to the next saved one."""
        end = min(start + self.step, self.n)
        self.part = {end: self.saved[end]}
        for i in range(end - 1, start - 1, -1):
            rest, whole = self.part[i + 1]
            left = self.n - i + self.diagonal
            shorter, without_s = np.append(rest[1:], NEVER) + DELETE, np.append(whole[1:], NEVER) + DELETE
            if not self.faulty[i]:
                kept = rest + CUT * self.cut[i]
                shorter = np.minimum(shorter, kept + RENAME * np.where(left % 2, self.initials[i] != "a", self.initials[i] != "u"))
                if self.initials[i] == "s":
                    without_s = np.minimum(without_s, np.where((left % 2 == 1) & (left >= 3), kept, NEVER))
            shorter = np.where(left >= 0, shorter, NEVER)
            inserted = INSERT * self.diagonal
            self.part[i] = np.minimum.accumulate(shorter - inserted) + inserted, without_s

    def _row(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if i not in self.part:
            self._fill(i // self.step * self.step)
        return self.part[i]

    def cheapest(self) -> tuple[int, str]:
        """The least cost and, of the edits that reach it for any length, the least string of initials.

        All ways with equal initials so far are followed together, and go on with the least initial that one of them allows.
        """
        rest, whole = self._row(0)
        even = np.where((self.n + self.diagonal) % 2 == 0, rest, NEVER)
        cost = int(min(even.min(), whole.min()))
        ways = {(False, int(k)) for k in np.flatnonzero(even == cost)} | {(True, int(k)) for k in np.flatnonzero(whole == cost)}
        audit, i, left = [], 0, cost
        while i < self.n or left:
            row = self._row(i)
            below = self._row(i + 1) if i < self.n else None
            options: dict[str, set] = {}
            for before_s, k in ways:
                if below is not None:
                    if k + 1 < len(self.diagonal) and below[before_s][k + 1] + DELETE == left:
                        options.setdefault("D", set()).add((before_s, k + 1))
                    if not self.faulty[i] and self.n - i + self.diagonal[k] > 0:
                        role = "s" if before_s else "ua"[(self.n - i + self.diagonal[k]) % 2]
                        same = self.initials[i] == role
                        if (same or not before_s) and below[0][k] + CUT * self.cut[i] + RENAME * (not same) == left:
                            options.setdefault("K" if same else "R", set()).add((False, k))
                if not before_s and k and row[0][k - 1] + INSERT == left:
                    options.setdefault("I", set()).add((False, k - 1))
            edit = min(options)
            ways = options[edit]
            audit.append(edit)
            left -= {"D": DELETE, "I": INSERT, "K": 0, "R": RENAME}[edit] + CUT * (edit in "KR" and self.cut[i])
            i += edit != "I"
        return cost, "".join(audit)


def repair(turns: list[tuple[str, str]]) -> tuple:
    """Faults, cost, audit and repaired turns of one conversation, given as (role, text) in order."""
    seen, faults = set(), []
    for turn in turns:
        end = LAST_SIGN.search(turn[1])
        faults.append("blank" if not end else "duplicate" if turn in seen else "truncated" if end[1] not in ".!?" else "")
        seen.add(turn)
    initials = [role[:1] for role, _ in turns]
    cost, audit = Alignment(initials, [f in ("blank", "duplicate") for f in faults], [f == "truncated" for f in faults]).cheapest()
    repaired, given, left = [], iter(turns), len(audit) - audit.count("D")
    for edit in audit:
        role, text = next(given) if edit != "I" else ("", "")
        if edit != "D":
            repaired.append({"role": role if edit == "K" else ROLE["ua"[left % 2]], "text": text})
            left -= 1
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repairs every conversation of `turns` (conv_id, turn, role, text).

    A turn's first fault counts: `blank` text, `duplicate` of an earlier turn's role and text, or `truncated`, not ending in
    one of .!? before white space. Blank and duplicate turns are deleted. Other turns are kept (K), deleted (D, cost 2) or
    given the role user or assistant (R, cost 1), and empty turns of these roles are inserted (I, cost 5), so that the roles'
    initials become nothing or `ua`, repeated, behind an optional `s`. A truncated turn that stays costs 5. Of equally cheap
    repairs, that with the least string of initials is chosen.

    Returns a row per conv_id: gaps (numbers missing between the first and last turn), blank, duplicate, truncated, illegal
    (neighbouring turns whose roles don't follow each other), cost, audit and the repaired turns. Turns are taken by number,
    null first, then by role and text. Null roles and texts count as empty. Turns without conv_id are one conversation. A
    conversation is repaired as one record; for long ones the memory grows with their text and the deletions needed.
    """
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for found in batch.column(1).to_pylist():
                found = sorted((t["turn"] is not None, t["turn"] or 0, t["role"] or "", t["text"] or "") for t in found)
                numbers = {number for given, number, _, _ in found if given}
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                out.append((gaps, *repair([turn[2:] for turn in found])))
            kinds = [*[pa.int64()] * 6, pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
            names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]], ["conv_id", *names])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.groupBy("conv_id").agg(F.collect_list(F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")).alias("found"))
            .mapInArrow(repaired, f"conv_id {kind}, {_REPAIRED}"))
