"""Repair of conversations; all turns are made up for the tests."""

import random

import pytest

from vitalframe.llm import repair
from vitalframe.llm.repair import Turn, align, repair_conversations

# What a target may go on with after nothing, a system, a user or an assistant turn.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """Cheapest repair by the turn that comes last in the target, without a table of lengths."""
    best = {}
    for i in range(len(turns), -1, -1):
        now = {}
        for last, wanted in NEXT.items():
            options = [(0, "")] if i == len(turns) and last in ("", "a") else []
            if i < len(turns):
                turn, extra = turns[i], 3 * turns[i].truncated
                options.append((best[last][0] + 4, "D" + best[last][1]))
                if not turn.unusable:
                    after = best[wanted]
                    options.append((after[0] + 3 + extra, "R" + after[1]))
                    if turn.initial == wanted:
                        options.append((after[0] + extra, "K" + after[1]))
                    if turn.initial == "s" and not last:
                        options.append((best["s"][0] + extra, "K" + best["s"][1]))
            now[last] = min(options, default=(1 << 40, ""))
        for _ in range(3):
            now = {last: min(now[last], (now[w][0] + 3, "I" + now[w][1])) for last, w in NEXT.items()}
        best = now
    return best[""]


@pytest.mark.parametrize("block", [1, 2, 5, 256])
def test_alignment_is_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(1500):
        odds = rng.choice((0.1, 0.5))
        turns = []
        for i in range(rng.randrange(14)):
            unusable = rng.random() < odds / 2
            initial = rng.choice(["u", "a", "s", " ", ""]) if rng.random() < odds else "ua"[i % 2]
            turns.append(Turn(initial, unusable, not unusable and rng.random() < odds))
        assert align(turns) == plain_repair(turns), turns


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
        (1, 5, "user", "Why"), (1, 6, "user", "\t\n"), (1, None, None, "Lost."),
        (2, 3, "assistant", "Alone."), (3, None, "user", None), (None, 1, "user", "Nobody's."),
    ]
    log = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, logged string")
    ids = spark.createDataFrame([(4,), (4,), (1,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(log, ids).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 3)
    assert (one.cost, one.audit) == (16, "DKKKDDD")
    assert [tuple(t) for t in one.turns] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello.")]
    assert (got[2].cost, got[2].audit, [tuple(t) for t in got[2].turns]) == (3, "IK", [("user", ""), ("assistant", "Alone.")])
    assert (got[3].blank, got[3].cost, got[3].audit, got[3].turns, got[3].gaps) == (1, 4, "D", [], 0)
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert repair_conversations(log.limit(0)).count() == 0
