"""Near duplicates, benchmark leaks and fingerprints against brute force on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimflow.llm.lsh_forest import matched_prefixes, near_duplicate_classes, one_of_each_class, prefix_lengths, tree_prefixes
from dimflow.llm.semantic_leaks import STRIDE, Terms, _counts, _words, benchmark_leaks
from dimflow.llm.weighted_fingerprints import in_ranges, likeness, with_fingerprint, with_next

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "l", "")]


def _prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


def _edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = rng.choice(WORDS)
    return words


def test_classes_are_those_of_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        base = _prose(rng, rng.randint(60, 200))
        texts += [" ".join(base)] + [" ".join(_edited(rng, base, rng.randint(1, 6))) for _ in range(rng.choice([0, 1, 3]))]
    base = _prose(rng, 300)
    texts += [" ".join(_edited(rng, base, 2)) for _ in range(60)] + [texts[0].upper(), "one two", "one two", "One  two", None, "", " "]
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in ((t or "").lower().split() for t in texts)]
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                root[find(i)] = find(j)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    classes = near_duplicate_classes(docs)
    by_class: dict[int, set[int]] = {}
    for r in classes.collect():
        by_class.setdefault(r.class_id, set()).add(r.doc_id)
    want: dict[int, set[int]] = {}
    for i in range(len(texts)):
        want.setdefault(find(i), set()).add(i)
    assert sorted(map(sorted, by_class.values())) == sorted(map(sorted, want.values()))
    assert {r.doc_id for r in one_of_each_class(classes).collect()} == {min(c) for c in want.values()}
    assert near_duplicate_classes(docs.limit(0)).isEmpty()


def test_all_links_of_large_families_count(spark):
    rng = random.Random(9)
    texts = []
    for low, high in ((0, 2), (2, 4)):  # of 200 words; the second family's similarities lie around the limit
        base = _prose(rng, 200)
        texts += [" ".join(_edited(rng, base, rng.randint(low, high))) for _ in range(400)]
    texts = sorted(set(texts))
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    want, root = [0] * len(texts), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared >= 0.8 * (len(a) + len(sets[j]) - shared):
                want[i], want[j] = want[i] + 1, want[j] + 1
                if root[i] != root[j]:
                    root = [root[j] if r == root[i] else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicate_classes(docs).collect()}
    assert all(found[i].n_links <= n for i, n in enumerate(want))
    assert sum(r.n_links for r in found.values()) >= 0.995 * sum(want)
    assert len({(root[i], r.class_id) for i, r in found.items()}) == len(set(root)) == len({r.class_id for r in found.values()})


def test_prefixes_are_shortened_where_few_texts_share_them(spark):
    rng = random.Random(11)
    base = _prose(rng, 400)
    texts = [" ".join(_prose(rng, 100)) for _ in range(100)] + sorted({" ".join(_edited(rng, base, 1)) for _ in range(200)})
    lengths = prefix_lengths(0.8, 0.995)
    assert (lengths[0], lengths[-1]) == (4, 6)
    keys, sizes, labels = tree_prefixes(pa.array(texts), 5, lengths)
    keys, labels = keys.view("int64").tolist(), labels.view("int64")
    table = spark.createDataFrame(list(zip(keys, sizes.tolist(), labels.tolist(), strict=True)), "key long, size long, labels array<long>")
    found = {r.key: r for r in matched_prefixes(table, lengths).collect()}
    assert all(set(found[k].longer) == {0} for k in keys[:100])
    assert {x for k in keys[100:] for x in found[k].longer} == {0, 1, 2}
    # whoever shares a longest prefix shares the shortened one
    shortened: dict[tuple[int, int], set[int]] = {}
    for key, own in zip(keys, labels.reshape(len(keys), -1, 3)[:, :, 2].tolist(), strict=True):
        for tree, longest in enumerate(own):
            shortened.setdefault((tree, longest), set()).add(found[key].prefixes[tree])
    assert all(len(s) == 1 for s in shortened.values())


def test_one_document_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c d")], "doc_id long, text string")
    assert sorted(map(tuple, one_of_each_class(near_duplicate_classes(docs)).collect()), key=str) == [(1, "a b"), (None, "c d")]


def test_leaks_are_found_also_when_rewritten(spark):
    rng = random.Random(6)
    items = [_prose(rng, 40) for _ in range(30)]
    own = [[f"{w}{k}x" if i % 3 == 0 else w for i, w in enumerate(item)] for k, item in enumerate(items)]
    docs = [" ".join(_prose(rng, 200)) for _ in range(100)] + [None, ""]
    for k, item in enumerate(own[:20]):
        item = item if k % 2 else [w for i, w in enumerate(item) if i % 8]  # half of them with words left out
        docs[k] = " ".join(_prose(rng, 13 * k) + item + _prose(rng, 50)).upper()
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(own)] + [(98, None), (99, "")], "item_id long, text string")
    found = benchmark_leaks(table, benchmark).select("doc_id", F.inline("leaks")).collect()
    assert {(r.doc_id, r.item) for r in found} == {(k, k) for k in range(20)}
    assert benchmark_leaks(table, benchmark.limit(0)).where("size(leaks) > 0").isEmpty()
    assert benchmark_leaks(table.limit(0), benchmark).isEmpty()


@pytest.mark.parametrize("dense", [0, 2000])
def test_terms_are_counted_in_all_documents(spark, monkeypatch, dense):
    monkeypatch.setattr("dimflow.llm.semantic_leaks._DENSE", dense)
    rng = random.Random(11)
    docs = [[rng.choice(WORDS[:12]) for _ in range(rng.randint(0, 60))] for _ in range(2500)]
    number = {w: int(next(_words(pa.array([w])))[1][0]) for w in WORDS[:8]}
    terms = Terms.of(np.array(list(number.values()), np.uint64))
    place = {w: int(np.searchsorted(terms.hashes, np.uint64(h))) for w, h in number.items()}
    products, held, strides = Counter(), Counter(), 0
    for words in docs:
        for at in range(0, max(len(words), 1), STRIDE):
            here = Counter(place[w] for w in words[at : at + STRIDE] if w in place)
            products.update({(a, b): here[a] * here[b] for a in here for b in here if a <= b})
            held.update(set(here))
            strides += 1
    counts, n, rows = _counts(spark.createDataFrame([(" ".join(d),) for d in docs], "text string"), terms)
    assert (list(counts), n) == ([held[i] for i in range(8)], strides)
    assert {(r.a, r.b): r.n for r in rows.collect()} == products


def test_an_item_in_a_third_of_the_documents_is_found(spark):
    rng = random.Random(10)
    items = [[f"{w}{k}x" if i % 3 == 0 else w for i, w in enumerate(_prose(rng, 40))] for k in range(30)]
    others = [w for item in items[1:] for w in item[::3]]  # one of these rare words stands before and in each copy
    docs = [_prose(rng, 120) for _ in range(300)]
    for k in range(0, 300, 3):
        docs[k][60:60] = [others[k], *items[0][:20], others[k], *items[0][20:]]
    table = spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = benchmark_leaks(table, benchmark).select("doc_id", F.inline("leaks")).collect()
    assert {(r.doc_id, r.item) for r in found} == {(k, 0) for k in range(0, 300, 3)}


def test_fingerprints_tell_generalised_jaccard(spark):
    rng = random.Random(7)
    rows = []
    for i in range(60):
        a = _prose(rng, 400)
        b = a[: 400 - 6 * i] + _prose(rng, 6 * i)
        rows.append((" ".join(a), " ".join(b)))
    pairs = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    errors = []
    for r in pairs.select("a", "b", likeness("fa", "fb").alias("near")).collect():
        a, b = r.a.split(), r.b.split()
        from math import log

        weights = [(1 + log(a.count(w)) if w in a else 0, 1 + log(b.count(w)) if w in b else 0) for w in {*a, *b}]
        errors.append(r.near - sum(map(min, weights)) / sum(map(max, weights)))
    assert abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 0.3
    odd = with_fingerprint(spark.createDataFrame([("",), ("x  y",), ("y x",)], "a string"), "a", "f")
    same = {r.a: r.f for r in odd.collect()}
    assert same["x  y"] == same["y x"] != same[""] and len(same[""]) == 1


def test_each_row_meets_the_next(spark):
    rng = random.Random(8)
    ids = [None, None, *[rng.randint(0, 10**6) for _ in range(300)], *[5] * 20]
    rows = [(i, f"text {k}") for k, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = with_next(in_ranges(docs, "doc_id", "text", rows=20), "doc_id", "text", {"text": "next"}).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]), reverse=True)
    want = {(a, b, order[(k + 1) % len(order)][1]) for k, (a, b) in enumerate(order)}
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
    assert with_next(in_ranges(docs.limit(0), "doc_id", "text"), "doc_id", "text", {"text": "next"}).isEmpty()
