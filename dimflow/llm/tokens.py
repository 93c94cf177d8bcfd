"""Token ids of whole texts, cut into pieces of a sequence's length."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from dimflow.llm.rows import release_memory


def ascii_parts(tokenizer) -> re.Pattern | None:
    """Finds the parts of a lower-case ASCII word that a tokenizer encodes one by one; None if it works another way.

    It fits tokenizers that compose and lower-case letters, split by one pattern and
    map bytes to characters: all but the pattern leave such a word as it is.
    """
    plan = json.loads(tokenizer.to_str())
    steps = [*((plan["normalizer"] or {}).get("normalizers") or ()), *((plan["pre_tokenizer"] or {}).get("pretokenizers") or ())]
    if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]:
        return None
    spaces, split, to_bytes = steps[1], steps[3], steps[4]
    pattern = split["pattern"].get("Regex", "\\p").replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")
    plain = spaces["pattern"] == {"Regex": r"\s+"} and (split["behavior"], split["invert"]) == ("Removed", True)
    if not plain or to_bytes["add_prefix_space"] or to_bytes["use_regex"] or r"\p" in pattern:
        return None
    return re.compile(pattern)


class WordTokenizer:
    """Encodes with a tokenizer whose tokens never cross white space, each distinct word once.

    Keeps the ids of up to ``most`` words, and then starts anew.
    """

    def __init__(self, path: str, most: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most = most
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.ascii_parts = ascii_parts(self.tokenizer)
        #: Added tokens, and control characters that only Python takes for white space.
        self.unusual = [*(t.content for t in self.tokenizer.get_added_tokens_decoder().values()), *"\x1c\x1d\x1e\x1f"]

    def _word(self, word: str) -> bytes:
        t, ids = self.tokenizer, b""
        if self.ascii_parts and word.isascii() and word.isprintable():
            parts = self.ascii_parts.findall(word.lower())
        else:
            parts = [part for part, _ in t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(word))]
        for part in parts:
            if part not in self.parts:
                self.parts[part] = array("I", [x.id for x in t.model.tokenize(part)]).tobytes()
            ids += self.parts[part]
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit integers."""
        if any(mark in text for mark in self.unusual):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        known = self.words
        if len(known) > self.most:
            self.forget_words()
        split = text.split()
        try:
            return b"".join(map(known.__getitem__, split))
        except KeyError:
            for w in split:
                if w not in known:
                    known[w] = self._word(w)
            return b"".join(map(known.__getitem__, split))

    def forget_words(self) -> None:
        self.words.clear()
        self.parts.clear()


@lru_cache(maxsize=1)
def _tokenizer(path: str, most: int) -> WordTokenizer:
    return WordTokenizer(path, most)


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 0, doc_id: str = "doc_id", text: str = "text", known_words: int = 800_000, forget: bool = False
) -> DataFrame:
    """The token ids of each text and ``end_id`` after them, in pieces of ``length`` tokens (the last may be shorter).

    Returns the id column, ``piece`` (from 0), ``start`` (the document's ids
    before the piece), ``length`` and ``ids`` (binary, little-endian unsigned
    32-bit integers). A NULL or empty text has one piece with ``end_id`` alone.
    Every row is a document of its own. ``tokenizer`` is a JSON file of the
    tokenizers library, by default word_bpe_49k.json in the folder that
    TOKENIZER_DIR names; white space must separate its tokens. Each Python worker
    keeps the ids of up to ``known_words`` words, at some 300 bytes each; with
    ``forget`` only until its partition ends, which leaves room for other stages.
    """
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), known_words)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                rows, piece, ids = [], [], []
                for row, t in enumerate(part.column(1).to_pylist()):
                    of_text = words.encode(t or "") + end
                    for k, start in enumerate(range(0, len(of_text), 4 * length)):
                        rows.append(row)
                        piece.append(k)
                        ids.append(of_text[start : start + 4 * length])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array([k * length for k in piece], pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "piece", "start", "length", "ids"])
        if forget:
            words.forget_words()
            release_memory()

    docs = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", doc_id)
