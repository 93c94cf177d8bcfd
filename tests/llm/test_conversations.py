"""Conversation repair against trying every edit. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from dimflow.llm.conversation_repair import repair_reports, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string"


def every_repair(rows):
    """(cost, letters, repaired text) of each way to edit a few turns into a sound conversation."""
    def go(i, lines, letters, cost, inserts):
        if inserts < 2:
            for role in ("user", "assistant"):
                yield from go(i, [*lines, f"{role}:"], letters + "I", cost + 5, inserts + 1)
        if i == len(rows):
            if re.fullmatch("(s?(ua)+)?", "".join(line[:1] for line in lines)):
                yield cost, letters, "\n".join(lines)
            return
        role, text, faulty, cut = rows[i]
        yield from go(i + 1, lines, letters + "D", cost + 2, inserts)
        if not faulty:
            yield from go(i + 1, [*lines, f"{role}:{text}"], letters + "K", cost + 5 * cut, inserts)
            for other in ("user", "assistant"):
                yield from go(i + 1, [*lines, f"{other}:{text}"], letters + "R", cost + 1 + 5 * cut, inserts)
    return go(0, [], "", 0, 0)


def expected(turns):
    ordered = sorted(((t is not None, t or 0, r or " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    rows, seen, faults = [], set(), [0, 0, 0]
    for _, _, role, text in ordered:
        words = text.strip(" \t\n\v\f\r")
        fault = 0 if not words else 1 if (role, text) in seen else 2 if words[-1] not in ".!?" else None
        if fault is not None:
            faults[fault] += 1
        seen.add((role, text))
        rows.append((role, text, fault in (0, 1), fault == 2))
    initials = [row[0][:1] for row in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, letters, text = min(every_repair(rows))
    return gaps, *faults, illegal, cost, letters, hashlib.sha256(text.encode()).hexdigest()


def test_repairs_are_the_cheapest_of_all(spark):
    draw = random.Random(5)
    conversations = {
        conv: [(draw.choice([None, *range(6)]), draw.choice(["user", "assistant", "system", "tool", "", None]),
                draw.choice(["Yes.", "No!", "", " \t", "cut off", "é?", None]))
               for _ in range(draw.randint(1, 5))]
        for conv in range(120)
    }
    rows = [(conv, *turn) for conv, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("seen", F.lit("a column of the table's own"))
    reports = repair_reports(turns).cache()
    assert {r[0]: tuple(r)[1:] for r in reports.collect()} == {conv: expected(t) for conv, t in conversations.items()}

    repaired = {}
    for r in repaired_turns(turns, reports).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for r in reports.collect():
        text = "\n".join(repaired.get(r["conv_id"], []))
        assert hashlib.sha256(text.encode()).hexdigest() == r["repaired_sha256"]


def test_long_conversations_and_very_long_texts(spark):
    roles = ["assistant" if i % 2 else "user" for i in range(3001)]
    rows = [(1, i, role, f"{i}.") for i, role in enumerate(roles)]
    rows += [(2, i, "tool", f"{i}.") for i in range(999)]  # no role fits, so paths stay apart to the end
    rows += [(3, 0, "user", "word " * 400_000 + "?"), (3, 1, "assistant", "Fine.")]
    got = {r["conv_id"]: r for r in repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1]["cost"], got[1]["audit"]) == (2, "K" * 3000 + "D")
    assert (got[2]["cost"], got[2]["audit"]) == (1000, "D" + "R" * 998)
    assert (got[3]["cost"], got[3]["audit"]) == (0, "KK")


def test_no_conversations(spark):
    assert repair_reports(spark.createDataFrame([], SCHEMA)).collect() == []
