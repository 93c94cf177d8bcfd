"""The byte model's probabilities, and the quality model's held-out accuracy, on made-up texts."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from functools import lru_cache
from math import exp, lgamma, log, log10, pi

import numpy as np
import pyarrow as pa

from dimflow.llm import context_tree, text_arrays
from dimflow.llm.context_tree import score_texts
from dimflow.llm.line_quality import fit_line_field, score_quality


def _keys(*texts: str) -> np.ndarray:
    data = [t.encode() for t in texts]
    return context_tree.byte_strings(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))[0]


def test_probabilities_of_the_next_byte_add_up_to_one():
    seen = _keys("the then that", "other zoo", "")
    contexts = np.unique(seen >> np.uint64(8) << np.uint64(8))
    every = (contexts[:, None] | np.arange(256, dtype=np.uint64)).ravel()
    keys, where = np.unique(np.concatenate([every, seen]), return_inverse=True)
    counts = np.bincount(where[len(every) :], minlength=len(keys)).astype(float) * 5
    trees = [context_tree.Subtrees(keys, counts, bit) for bit in range(8)]
    rows = np.concatenate([t.tops() for t in trees], axis=1)
    cells = sorted({(int(a), int(b)) for a, b in rows[:2].T})
    merged = np.array([[*cell, *rows[2:, (rows[0] == cell[0]) & (rows[1] == cell[1])].sum(axis=1)] for cell in cells]).T
    short = context_tree._short_contexts(merged)
    total = np.exp(sum(t.log_probability(*short) for t in trees)).reshape(-1, 256).sum(axis=1)
    assert np.allclose(total, 1, atol=1e-6)


def test_memory_of_a_block_and_of_a_shard_is_bounded(spark, monkeypatch):
    # made-up texts of random letters
    rng = np.random.default_rng(5)
    texts = pa.chunked_array([pa.array([bytes(rng.integers(97, 123, 20_000, np.uint8)).decode() for _ in range(100)])])
    keys = rng.integers(0, 1000, 1_000_000, np.uint64)
    tracemalloc.start()
    context_tree._distinct(keys)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 4_000_000  # half of what the keys take

    rows = [(i, t.as_py()[:300], i % 4 > 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    whole = {r.doc_id: r.score for r in score_texts(docs).collect()}
    monkeypatch.setattr(context_tree, "_TREE_STRINGS", 5000)
    parts = {r.doc_id: r.score for r in score_texts(docs).collect()}
    assert whole.keys() == parts.keys() and all(abs(whole[i] - parts[i]) < 1e-3 for i in whole)


def _plain_score(training: list[bytes], text: bytes) -> float:
    """log10 of the probability of a text, by the definition of context-tree weighting; a text starts after its lead."""
    depth, counts, longer = context_tree.DEPTH, Counter(), {}
    lead = b"\0" * (depth - 1) + b" "

    def decisions(stream: bytes):
        stream = lead + stream
        for i in range(depth, len(stream)):
            for bit in range(8):
                yield (1 << bit | stream[i] >> (8 - bit)), stream[i] >> (7 - bit) & 1, stream[i - depth : i][::-1]

    for stream in training:
        for node, one, before in decisions(stream):
            for d in range(depth + 1):
                counts[node, before[:d], one] += 1
                if d:
                    longer.setdefault((node, before[: d - 1]), set()).add(before[:d])

    @lru_cache(maxsize=None)
    def weights(node: int, context: bytes) -> tuple[float, float]:
        zeros, ones = counts[node, context, 0], counts[node, context, 1]
        own = lgamma(zeros + 0.5) + lgamma(ones + 0.5) - lgamma(zeros + ones + 1) - log(pi)
        if len(context) == depth:
            return own, 1
        both = np.logaddexp(own, sum(weights(node, c)[0] for c in longer[node, context])) - log(2)
        return both, exp(own - log(2) - both)

    score = 0.0
    for node, one, before in decisions(text):
        mixed, left, last = 0.0, 1.0, 0.5
        for d in range(depth + 1):
            zeros, ones = counts[node, before[:d], 0], counts[node, before[:d], 1]
            if zeros + ones:
                last, share = (ones + 0.5) / (zeros + ones + 1), weights(node, before[:d])[1]
                mixed, left = mixed + left * share * last, left * (1 - share)
        mixed += left * last
        score += log10(mixed if one else 1 - mixed)
    return score


def test_scores_are_those_of_the_definition_and_heed_the_order_of_words(spark, monkeypatch):
    rng = random.Random(3)
    ordered = ["one two three four five six seven eight nine ten " * 3] * 6
    texts = [*ordered, *(" ".join(rng.choices(["red", "green", "blue"], k=20)) for _ in range(6))]
    shuffled = ordered[0].split()
    rng.shuffle(shuffled)
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(50, ordered[0].upper(), False), (51, " ".join(shuffled), False), (52, "red\nzebra", False), (53, None, False)]
    # several blocks, shards and levels of merging
    monkeypatch.setattr(context_tree, "_BLOCK_BYTES", 400)
    monkeypatch.setattr(context_tree, "_BLOCKS_A_SHARD", 2)
    monkeypatch.setattr(context_tree, "_MERGED", 2)
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    streams = {i: "".join(f"{w} " for w in (t or "").lower().split()).encode() + b"\xff" for i, t, _ in rows}
    for i in (0, 7, 50, 51, 52, 53):
        assert abs(got[i] - _plain_score([streams[k] for k in range(len(texts))], streams[i])) < 1e-3
    assert got[51] < 2 * got[50]


def test_scores_against_plain_counts(spark):
    rng = random.Random(1)
    syllables = ["the", "ra", "no", "mi", "sto", "len"]
    texts = [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(80)) for _ in range(60)]
    noise = " ".join("".join(rng.choices("bcdfghjkq", k=6)) for _ in range(80))  # made-up garbage
    rows = [(i, t, i % 5 > 0) for i, t in enumerate(texts)] + [(90, noise, False), (91, None, True), (92, "", None), (93, "The\tRA\nthe", False), (93, "The\tRA\nthe", False)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()
    tokens = {i: [w.lower() for w in (t or "").split()] + ["\n"] for i, t, _ in rows}
    counts = Counter(w for i, _, train in rows if train for w in tokens[i])
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert abs(r.base_score - sum(log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)) < 1e-6
        assert r.score < 0
    bits = {r.doc_id: r.bits_a_byte for r in got}
    assert max(bits[i] for i in range(0, 60, 5)) < bits[90] / 2
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, train boolean")).isEmpty()


def test_quality_of_documents_not_learnt_from(spark):
    rng = random.Random(2)
    words = ["the", "house", "stands", "near", "a", "river", "and", "many", "people", "visit", "it"]
    good = [". ".join(" ".join(rng.choices(words, k=9)).capitalize() for _ in range(6)).replace(". ", ".\n") for _ in range(80)]
    bad = [rng.choice([" | ".join(rng.choices(words, k=30)), "BUY!! " * 30, "same same " * 20]) for _ in range(80)]
    rows = [(i, t, "x") for i, t in enumerate(good + bad)] + [(500, None, "x"), (501, "", "x"), (501, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 160, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = score_quality(docs, fit_line_field(docs, labels)).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    held_out = [(r.score >= 0.5) == (r.doc_id < 80) for r in scores if r.doc_id < 160 and r.doc_id % 2]
    assert sum(held_out) / len(held_out) > 0.95
    assert score_quality(docs, fit_line_field(docs, labels.limit(0))).where("score != 0.5").isEmpty()


def test_words_of_many_texts_are_hashed_in_little_memory(monkeypatch):
    monkeypatch.setattr(text_arrays, "_POWERS", [np.ones(1, np.uint64)] * 2)
    data, offsets = text_arrays.text_buffer(pa.array([f"{'w' * 999} {i}" for i in range(4000)]))
    tracemalloc.start()
    _, _, firsts, hashes = text_arrays.hashed_words(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.diff(firsts).tolist() == [2] * 4000 and len(np.unique(hashes)) == 4001
    assert peak < 20e6
