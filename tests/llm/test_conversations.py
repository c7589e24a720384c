"""Repairs of made-up conversations, held against a search through all edits."""

from __future__ import annotations

import random
from functools import cache

import pytest

from brackish.llm import conversations

# Grammar of the roles' initials: a state and an initial give the next state; states 0 and 3 may end.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def best_edits(initials: str, faulty: list[bool], cut: list[bool]) -> tuple[int, str]:
    """The least cost and string of edits, by trying every edit at every turn."""
    @cache
    def best(i: int, state: int, inserted: int):
        found = [(0, "")] if i == len(initials) and state in (0, 3) else []

        def add(cost, letter, state, i, inserted=0):
            if rest := best(i, state, inserted):
                found.append((cost + rest[0], letter + rest[1]))

        if i < len(initials):
            add(2, "D", state, i + 1)
            if not faulty[i]:
                if (state, initials[i]) in STEPS:
                    add(5 * cut[i], "K", STEPS[state, initials[i]], i + 1)
                for role in "ua":
                    if (state, role) in STEPS:
                        add(1 + 5 * cut[i], "R", STEPS[state, role], i + 1)
        for role in "ua" * (inserted < 3):
            if (state, role) in STEPS:
                add(5, "I", STEPS[state, role], i, inserted + 1)
        return min(found, default=None)

    return best(0, 0, 0)


@pytest.mark.parametrize("longest,kept", [(8, 256), (60, 4)])
def test_edits_equal_those_of_a_search(monkeypatch, longest, kept):
    monkeypatch.setattr(conversations, "KEPT_TURNS", kept)
    draw = random.Random(longest)
    for _ in range(1000 if longest < 10 else 50):
        n = draw.randint(0, longest)
        initials = "".join(draw.choices("uauas x", k=n))
        faulty = [draw.random() < 0.1 for _ in range(n)]
        cut = [not f and draw.random() < 0.15 for f in faulty]
        assert conversations.Alignment(list(initials), faulty, cut).cheapest() == best_edits(initials, faulty, cut)


def test_conversations_are_repaired(spark):
    # Made-up turns.
    turns = [(1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "Go on."), (1, 5, "user", "I will."),
             (2, 3, "system", "Be kind."), (2, None, "tool", " \n"), (3, None, None, None), (None, 1, "user", "Cut off"), (4, 1, "user", "Só?\t"), (4, 2, "assistant", "x" * 100_000 + "!")]
    frame = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in conversations.repair_conversations(frame).collect()}
    faults = {c: tuple(r[1:8]) for c, r in found.items()}
    assert faults == {1: (2, 0, 1, 0, 2, 3, "KKDKR"), 2: (0, 1, 0, 0, 1, 4, "DD"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 1, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 0, "KK")}
    assert [tuple(t) for t in found[1].turns] == [("user", "Hello?"), ("assistant", "Yes."), ("user", "Go on."), ("assistant", "I will.")]
    assert conversations.repair_conversations(frame.limit(0)).isEmpty()
