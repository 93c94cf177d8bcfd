"""Token pieces against the tokenizers library, and packed bins against what a bin may hold."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from dimflow.llm.packing import best_fit, pack
from dimflow.llm.tokens import WordTokenizer, token_pieces

# odd texts, made up for the test
TEXTS = [None, "", "  ", "It's  the CAFÉ!! 123\x1cx", "<|endoftext|> a", "word " * 50, "é été", "same", "same"]


def test_pieces_join_to_the_ids_of_the_whole_text(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, piece int")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = sorted(token_pieces(docs, length=16).collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == [16 * k for k in range(len(own))]
        assert all(r.length == 16 for r in own[:-1]) and len(own[-1].ids) == 4 * own[-1].length


def test_ascii_words_are_split_as_the_tokenizer_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, tokenizer = WordTokenizer(path, 10_000), Tokenizer.from_file(path)
    assert words.ascii_parts.findall("it's.") == ["it", "'s", "."]
    random.seed(5)
    for _ in range(300):  # random strings, made up for the test
        text = " ".join("".join(random.choices("abzAZ019'sTrevmLl#~_-.,!\x7f\x01é", k=7)) for _ in range(10))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_bins_are_full_and_without_gaps(spark):
    random.seed(3)
    sizes = [random.choice([100, 60, 51, 49, 30, 7, 3, 1]) for _ in range(3000)]
    items = spark.createDataFrame([(i, s, 5) for i, s in enumerate(sizes)], "id long, length int, offset int").repartition(7)
    rows = pack(items, capacity=100).collect()
    assert sorted((r.id, r.length) for r in rows) == list(enumerate(sizes))
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100
    assert len(ends) <= (best_fit(np.array(sizes), 100)[0].max() + 1) * 1.02
    assert pack(items.limit(0)).isEmpty()


def test_items_that_never_fit_together_stay_alone(spark):
    rows = pack(spark.range(200).selectExpr("id", "60 AS length").repartition(5), capacity=100).collect()
    assert len({r.sequence_id for r in rows}) == 200 and {r.offset for r in rows} == {0}
