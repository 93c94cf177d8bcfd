"""Repeated lines: the index against a dictionary, and whole documents against a plain count."""

from __future__ import annotations

from collections import Counter

import numpy as np

from dimflow.llm.line_index import LineIndex, drop_repeated_lines
from dimflow.llm.text_arrays import mix

SPACE = " \t\n\r\x0b\x0c"


def test_index_gives_every_key_its_count():
    keys = mix(np.arange(5000, dtype=np.uint64))
    counts = np.arange(5000) % 97 + 1
    index = LineIndex(keys, counts)
    assert (index.count(keys[::-1]) == counts[::-1]).all()
    assert (index.count(mix(np.arange(10_000, 20_000, dtype=np.uint64))) > 0).mean() < 0.01
    assert len(LineIndex(keys[:0], counts[:0]).count(keys[:0])) == 0


def _key(line: str) -> str:
    return line.strip(SPACE).translate({i: i + 32 for i in range(65, 91)})


def test_lines_of_many_documents_go(spark):
    texts = [f"Menu \nown line {i}\n\n\tmenu\nÉ{i % 5}" for i in range(30)] + [None, "", "\n", "menu", "MENU\r\nlast", "own line 1\nown line 1"]
    rows = [(i, t, "kept", -1) for i, t in enumerate(texts)] + [(0, texts[0], "kept", -1), (None, "menu", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, n_lines int")
    found = Counter(k for _, t, *_ in rows for k in {_key(line) for line in (t or "").split("\n")})
    want = []
    for doc_id, text, other, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not _key(line) or found[_key(line)] < 10]
        want.append((doc_id, text if len(kept) == len(lines) else "\n".join(kept), other, len(lines), len(lines) - len(kept)))
    got = drop_repeated_lines(docs).select("doc_id", "text", "other", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert drop_repeated_lines(docs.limit(0)).isEmpty()
