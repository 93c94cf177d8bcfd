"""Collocations against counting every phrase of small made-up texts in a plain loop."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from dimflow.llm import phrase_trie
from dimflow.llm.collocations import collocations

SCHEMA = "doc_id long, lang string, text string, phrase string"


def plain(rows, least, top, share):
    counts = {}
    for _, lang, text, _ in rows:
        found = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            found[()] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        scored = []
        common = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        for p, a in common.items():
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            if not any(len(q) > len(p) and 100 * b >= share * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in common.items()):
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, found[()], -score))
    return sorted(out)


def made_up_rows():
    draw = random.Random(3)
    words = ["new", "York", "Cité", "of", "the", "a", "\x00", " x", "b c"]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", " \t ", ".", ", ", "\n", "\x0b"]) for _ in range(draw.randint(0, 60)))
        rows.append((i, draw.choice(["en", "en", "fr", None, "und"]), text + "New York City Hall " * draw.randint(0, 3), "a clashing name"))
    return rows + [(None, None, None, None), (1, "en", "", None), (7, "nl", "New York " * 20_000, None), *rows[:5]]


def test_collocations_match_plain_counting(spark):
    rows = made_up_rows()
    found = collocations(spark.createDataFrame(rows, SCHEMA), 5, 40, 80)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 5, 40, 80)
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("words", [1 << 20, 6])
def test_small_tables_burst_and_leave_as_runs(monkeypatch, words):
    monkeypatch.setattr(phrase_trie, "TABLE_SIZE", 8)
    monkeypatch.setattr(phrase_trie, "TASK_SIZE", 100)
    monkeypatch.setattr(phrase_trie, "SLICE", 50)
    monkeypatch.setattr(phrase_trie, "WORDS", words)
    counter, found, runs = phrase_trie.PhraseCounter(7), Counter(), []
    rows = [row for row in made_up_rows()[:100] if row[1] == "en"]
    for _, lang, text, _ in rows:
        runs += counter.add(lang, [text.encode(), b"one more"])
    runs += counter.runs(0)
    parts = {}
    for _, part, *packed in runs:
        text, lengths, counts = (phrase_trie._unpacked(p).to_pybytes() for p in packed)
        sizes, at, phrases = memoryview(lengths).cast("I"), 0, []
        for size, n in zip(sizes, memoryview(counts).cast("q")):
            phrases.append(text[at:at + size].decode())
            found[phrases[-1]] += n
            at += size
        assert [p.split(" ") for p in phrases if p] == sorted(p.split(" ") for p in phrases if p)
        for phrase in phrases:
            assert parts.setdefault(phrase, part) == part
    assert len(runs) > 20
    want = Counter()
    for _, _, text, _ in rows:
        for piece in [*re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text)), "one more"]:
            split = [w for w in re.split("[ \t]+", piece) if w]
            want[""] += len(split)
            want.update(" ".join(split[i:i + k]) for k in range(1, 5) for i in range(len(split) - k + 1))
    assert found == want
