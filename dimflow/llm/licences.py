"""Find licences in texts by Dice's coefficient over pairs of neighbouring words.

A passage (a line, a paragraph or the whole text) is normalised to its words and
compared with licence templates. The coefficient of two sets can't be high if
their sizes differ much, so most templates, and most passages, are ruled out by
size alone.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from dimflow.llm.rows import with_columns

#: Names under which texts refer to a licence, by SPDX identifier.
NAMES = {
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
}
#: Sentences that put something under a licence.
NOTICES = ("Licensed under {}.", "Released under {}.", "Distributed under {}.", "This work is licensed under {}.", "This software is licensed under {}.")
#: Whole licences that are short.
TEXTS = {
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
}

_WORD = re.compile(r"[a-z0-9]+")


def pairs(text: str) -> frozenset[tuple[str, str]]:
    """The pairs of neighbouring words of a text; case and punctuation don't count."""
    words = _WORD.findall(text.lower())
    return frozenset(zip(words, words[1:], strict=False))


@lru_cache(maxsize=1)
def templates() -> list[tuple[str, frozenset[tuple[str, str]]]]:
    notices = [(licence, pairs(form.format(name))) for licence, name in NAMES.items() for form in NOTICES]
    return sorted(notices + [(licence, pairs(text)) for licence, text in TEXTS.items()], key=lambda t: len(t[1]))


def best_template(passage: str, least: float) -> tuple[str, float] | None:
    """(licence, coefficient) of the template most like the passage, if it reaches ``least``; the first by name of equal ones."""
    own = pairs(passage)
    best = None
    for licence, template in templates():
        small, large = sorted((len(own), len(template)))
        if 2 * small < least * (small + large):
            continue
        dice = 2 * len(own & template) / max(small + large, 1)
        if dice >= least and (best is None or (-dice, licence) < (-best[1], best[0])):
            best = licence, dice
    return best


def find_licences(text: str, least: float) -> list[dict]:
    """The passages that are a licence, by place; of those that overlap, the one most like its template."""
    shortest, longest = (len(t) * f for t, f in ((templates()[0][1], least / (2 - least)), (templates()[-1][1], (2 - least) / least)))
    spans = [(0, len(text))]
    start = 0
    for paragraph in text.split("\n\n"):
        spans.append((start, start + len(paragraph)))
        at = start
        for line in paragraph.split("\n"):
            spans.append((at, at + len(line)))
            at += len(line) + 1
        start += len(paragraph) + 2
    matches = []
    for start, end in set(spans):
        # a pair of words takes three characters at least, and hardly more than thirty
        if 3 * shortest <= end - start <= 30 * (longest + 1) and (best := best_template(text[start:end], least)):
            matches.append({"licence": best[0], "dice": best[1], "start": start, "end": end})
    found: list[dict] = []
    for match in sorted(matches, key=lambda m: (-m["dice"], m["start"], m["end"])):
        if all(match["end"] <= other["start"] or other["end"] <= match["start"] for other in found):
            found.append(match)
    return sorted(found, key=lambda m: m["start"])


def licence_passages(docs: DataFrame, least: float = 0.85, text: str = "text") -> DataFrame:
    """docs and ``licences``: an array of (licence, dice, start, end), places in characters with the end exclusive.

    Lines, paragraphs between empty lines and the whole text are compared. A
    NULL or empty text has an empty array. Rows are looked at one by one and all
    stay; a column named licences is replaced.
    """
    kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = []
        for first in range(0, len(batch), 1000):
            found += [find_licences(t or "", least) for t in batch.column(batch.schema.get_field_index(text)).slice(first, 1000).to_pylist()]
        return [pa.array(found, kind)]

    return with_columns(docs, "licences array<struct<licence: string, dice: double, start: bigint, end: bigint>>", compute)
