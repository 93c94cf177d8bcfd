"""Find secrets in texts: known shapes, and random strings that a tokenizer compresses badly.

A vocabulary learnt from text has long tokens for what people write, so words
and names take few tokens. A random key has no such tokens: it takes one for
every two characters or so. Digests and identifiers are just as random but no
secrets, and are told apart by their shape first.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from dimflow.llm.rows import with_columns

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: What may be a random key: a run of the letters of base64, with a digit in it or a capital after a small letter.
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
#: Digests (as hexadecimal digits), UUIDs, plain numbers and dates, paths, and words in one case joined by marks.
_KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_/+=-]+|/?(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[/_=+-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*)/?"
)
#: How such a vocabulary splits text before it looks for tokens.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_spans(text: str, vocabulary, least_chars_a_token: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, in characters, by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    for m in _RUN.finditer(text):
        run = m[0]
        if _MIXED.search(run) and not _KNOWN.fullmatch(run) and len(run) < least_chars_a_token * len(vocabulary.encode_ordinary(run)):
            found.append(("random", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(docs: DataFrame, vocabulary: str | None = None, least_chars_a_token: float = 2.4, text: str = "text") -> DataFrame:
    """docs and ``spans``, an array of (kind, start, end) in characters with the end exclusive.

    Kinds: ``assign``, a value of 12 or more characters given to a name such as
    password or token; ``access``, an access key id; ``hex``, 16 or more
    hexadecimal digits; ``random``, a string of 20 or more characters that has
    fewer characters for each token than ``least_chars_a_token``. Spans of
    different kinds may overlap. A NULL or empty text has an empty array. A
    column named spans is replaced. ``vocabulary`` is a file of tokens and their
    ranks, by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ranks = _vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        spans = []
        for first in range(0, len(batch), 1000):
            texts = batch.column(batch.schema.get_field_index(text)).slice(first, 1000).to_pylist()
            spans += [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t or "", ranks, least_chars_a_token)] for t in texts]
        return [pa.array(spans, kind)]

    return with_columns(docs, "spans array<struct<kind: string, start: bigint, end: bigint>>", compute)
