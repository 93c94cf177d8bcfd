"""Derive metadata and plain-text records from the response records of web archives.

Each response gives a ``metadata`` record (title, links, size of the text) and a
``conversion`` record (the page as plain text). Both refer to the response by its
id, keep its address, date, HTTP headers and payload digest, and name each other.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNSEEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript|head)\b.*?</\1\s*>", re.S | re.I)
_BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|nav|header|footer|blockquote|pre)|br)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)

FIELDS = (
    "record_id string, warc_type string, refers_to string, concurrent_to string, target_uri string, date string, content_type string,"
    " source_headers string, source_payload_digest string, block_digest string, block string"
)


def plain_text(html: str) -> str:
    """What a reader sees of a page: a line for each block, without white space at its ends or empty lines."""
    text = _TAG.sub("", _BREAK.sub("\n", _UNSEEN.sub(" ", html)))
    lines = (" ".join(line.split()) for line in unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _derived_id(response: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response} {kind}')}>"


def derive(record_id: str | None, target_uri: str | None, date: str | None, block: bytes | None) -> list[tuple]:
    """The two records of one response, whose block is an HTTP message."""
    head, _, payload = (block or b"").partition(b"\r\n\r\n")
    headers = head.decode("latin-1")
    charset = _CHARSET.search(headers) or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        html = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        html = payload.decode("utf-8", "replace")
    text = plain_text(html)
    title = _TITLE.search(html)
    fields = [f"title: {' '.join(unescape(title[1]).split())}"] if title else []
    fields += [f"outlink: {unescape(next(filter(None, m.groups()), ''))}" for m in _LINK.finditer(html)]
    fields.append(f"text-length: {len(text)}")
    ids = {kind: _derived_id(record_id or digest(block or b""), kind) for kind in ("metadata", "conversion")}
    found = []
    for kind, other, content, body in (
        ("metadata", "conversion", "application/warc-fields", "".join(f"{f}\r\n" for f in fields)),
        ("conversion", "metadata", "text/plain; charset=utf-8", text),
    ):
        found.append((ids[kind], kind, record_id, ids[other], target_uri, date, content, headers, digest(payload), digest(body.encode("utf-8", "replace")), body))
    return found


def derivative_records(responses: DataFrame) -> DataFrame:
    """Two records for each response (record_id, target_uri, date, block), in the columns of ``FIELDS``.

    The block is the HTTP message as archived. A NULL or empty one gives records
    without headers or text. A NULL id stays NULL in refers_to; repeated
    responses give repeated records. Other columns aren't returned.
    """
    names = [f.split()[0] for f in FIELDS.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = zip(*[c.to_pylist() for c in batch.slice(first, 500).columns], strict=True)
                records = [record for row in rows for record in derive(*row)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*records, strict=True)], names)

    columns = [F.col(c).cast("string") for c in ("record_id", "target_uri", "date")]
    return responses.select(*columns, F.col("block").cast("binary")).mapInArrow(run, FIELDS)


def warc_record() -> Column:
    """A derived record as it stands in a WARC file, from the columns of ``FIELDS``."""
    named = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "concurrent_to",
        "WARC-Target-URI": "target_uri",
        "WARC-Date": "date",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
    }
    lines = [F.concat(F.lit(f"{name}: "), F.col(column), F.lit("\r\n")) for name, column in named.items()]
    header = F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit("\r\n\r\n"))
    return F.concat(header, F.col("block"), F.lit("\r\n\r\n"))
