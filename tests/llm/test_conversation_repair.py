"""Conversation repair against a search through all edits, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from distinctstar.llm.conversation_repair import Repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
FULL = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """(cost, audit, turns): the first by cost and then by audit of all edits that leave a sound conversation."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, at, last, turns = heapq.heappop(waiting)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit, turns
        expected = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, audit + "I", at, expected, (*turns, (FULL[expected], ""))))
        if at == len(rows):
            continue
        role, text, fault = rows[at]
        heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, last, turns))
        if fault not in ("blank", "duplicate"):
            cut_off = fault == "truncated"
            if role[:1] == expected or (last, role[:1]) == ("", "s"):
                heapq.heappush(waiting, (cost + cut_off, audit + "K", at + 1, role[:1], (*turns, (role, text))))
            heapq.heappush(waiting, (cost + 2 + cut_off, audit + "R", at + 1, expected, (*turns, (FULL[expected], text))))


def expected_report(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    rows, seen = [], set()
    for _, role, text in turns:
        shown = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, kept = cheapest(rows)
    lines = "\n".join(f"{role}:{text}" for role, text in kept)
    counts = [sum(f == kind for *_, f in rows) for kind in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest()


def made_up_conversations():
    rng = random.Random(13)
    roles = ["user", "assistant", "system", "tool", "", "Assistant"]
    texts = ["yes.", "no!", "why?", "so", "", " \n", "a. ", "more. "]
    found = {None: [(1, "user", "hi."), (1, "user", "hi."), (None, "system", "be kind.")], 7: [(None, "user", "x")] * 3}
    for conv in range(10, 150):
        rows = [(rng.choice([None, rng.randrange(12)]), rng.choices(roles, [5, 5, 1, 1, 1, 1])[0],
                 rng.choice(texts) + rng.choice(["", "", str(rng.randrange(9)) + "."])) for _ in range(rng.randrange(1, 14))]
        found[conv] = rows
    found[1000] = [(k, ["user", "assistant"][k % 2 if k % 50 else 1], f"{k}.") for k in range(3000)]
    found[1001] = [(k, "user", f"{k}.") for k in range(300)]
    return found


@pytest.mark.parametrize("segment_rows", [2, 5_000])
def test_equals_a_search_through_all_edits(spark, segment_rows):
    conversations = made_up_conversations()
    rows = [(c, *turn, "clash") for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    report = Repair(spark.createDataFrame(rows, SCHEMA).repartition(5), segment_rows).report()
    found = {r[0]: r[1:] for r in map(tuple, report.collect())}
    assert found == {c: expected_report(turns) for c, turns in conversations.items()}


def test_null_texts_count_as_empty_and_an_empty_table_has_no_report(spark):
    assert Repair(spark.createDataFrame([], SCHEMA)).report().collect() == []
    row = Repair(spark.createDataFrame([(1, 0, None, None, "")], SCHEMA)).report().first()
    assert (row["blank"], row["audit"], row["repaired_sha256"]) == (1, "D", hashlib.sha256(b"").hexdigest())
