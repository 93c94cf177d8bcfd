"""Secrets, licences and archive records on small made-up texts; none of the credentials is real."""

from __future__ import annotations

from dimflow.llm.licences import NAMES, TEXTS, licence_passages
from dimflow.llm.secret_spans import secret_spans
from dimflow.llm.warc_derivatives import derivative_records, plain_text, warc_record

RANDOM_KEY = "x9Qv7LmZ2rT4kWc8Yp3Nf6Jh"  # made up
LETTERS_KEY = "xQvLmZrTkWcYpNfJhBdGsKqWz"  # made up, without a digit
DIGEST = "9e107d9d372bb6826bd81d3542a419d6"


def _spans(spark, texts):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    return {r.doc_id: [tuple(s) for s in r.spans] for r in secret_spans(docs).collect()}


def test_known_shapes_and_random_strings(spark):
    found = _spans(spark, [
        'é Password = "abcdefghijkl" end',
        "password: secret: abcdefghijklmno",
        "AKIA1234567890ABCD and AKIA123",
        f"key {RANDOM_KEY}.",
        f"md5 {DIGEST}",
        "internationalisation_of_long_names 2024-01-01/2024-12-31 plain words",
        None,
        "",
        f"key {LETTERS_KEY}, getElementByIdentifierAndReturnValue(), /Usr/Share/Documentation/Readme",
    ])
    assert found[8] == [("random", 4, 4 + len(LETTERS_KEY))]
    assert found[0] == [("assign", 2, 26)]
    assert found[1] == []  # the first name takes "secret" as its value, which is too short
    assert found[2] == [("access", 0, 18)]
    assert found[3] == [("random", 4, 4 + len(RANDOM_KEY))]
    assert found[4] == [("hex", 4, 36)]
    assert found[5] == found[6] == found[7] == []


def test_licences_in_lines_paragraphs_and_whole_texts(spark):
    mit = " ".join(TEXTS["MIT"].split())
    texts = {
        0: "Some prose.\nReleased under the MIT License!\nMore prose.",
        1: mit[:300] + "\n" + mit[300:],
        2: f"Intro of the file\n\n{mit}\n\nint main() {{}}",
        3: "A licence to drive is needed under the law of this land.",
        4: None,
        5: "",
        6: f"THIS WORK IS LICENSED UNDER {NAMES['GPL-3.0'].upper()}.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: [(x.licence, texts[r.doc_id][x.start : x.end]) for x in r.licences] for r in licence_passages(docs).collect()}
    assert found[0] == [("MIT", "Released under the MIT License!")]
    assert found[1] == [("MIT", texts[1])]
    assert found[2] == [("MIT", mit)]
    assert found[3] == found[4] == found[5] == []
    assert found[6] == [("GPL-3.0", texts[6])]


def test_a_response_gives_two_linked_records(spark):
    page = "<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><p>Caf&eacute;<br>x <b>y</b></p><a href='/z?a=1&amp;b'>go</a></body></html>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n{page}".encode()
    rows = [("<urn:1>", "http://a/", "2024-01-01T00:00:00Z", bytearray(block)), (None, None, None, None)]
    records = derivative_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary"))
    found = {(r.refers_to, r.warc_type): r for r in records.withColumn("record", warc_record()).collect()}
    assert len(found) == 4
    meta, text = found["<urn:1>", "metadata"], found["<urn:1>", "conversion"]
    assert meta.block == "title: A & B\r\noutlink: /z?a=1&b\r\ntext-length: 11\r\n"
    assert text.block == plain_text(page) == "Café\nx y\ngo"
    assert (meta.concurrent_to, text.concurrent_to) == (text.record_id, meta.record_id)
    assert meta.source_payload_digest == text.source_payload_digest and text.source_headers.startswith("HTTP/1.1 200")
    head, body = text.record.split("\r\n\r\n")[:2]
    assert f"Content-Length: {len(body.encode())}" in head and "WARC-Refers-To: <urn:1>" in head
    assert found[None, "conversion"].block == ""
