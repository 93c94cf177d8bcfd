"""Main texts of small made-up web pages."""

from __future__ import annotations

import time

from dimflow.llm.article_text import article_texts, main_text

SENTENCE = "This sentence of an article is long enough to count."


def test_a_marked_article_is_kept_whole():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
      <article><header><h1>Caf&eacute; &amp; bar</h1></header><p><b>Short.<br>Next<p> {SENTENCE}
         \t{SENTENCE}</p><p class="ad">Buy!</p><ul><li><a href="/x">A link of its own</a></li></ul><!-- <p>no</p> -->
      <form>Your mail: <input></form><aside>By the way</aside>x<i>y</i>z<p hidden>unseen</p>
      <section class="reader-comments"><p>{SENTENCE}</p></section></article>
      <div>{SENTENCE}</div><footer>&copy; Site</footer>"""
    assert main_text(page) == f"Café & bar\n\nShort. Next\n\n{SENTENCE} {SENTENCE}\n\nA link of its own\n\nxyz"


def test_an_unmarked_page_is_read_from_surge_to_dive():
    links = "".join(f"<div><a href='/{i}'>A link to page number {i}</a></div>" for i in range(8))
    page = f"""<body class="has-sidebar">{links}<h1>Title</h1><div class="post-header">By a writer</div><p>{SENTENCE} <a href=x>More</a>.
      <p>{SENTENCE}<div class='cookie-notice'>We use them. {SENTENCE}</div><p>{SENTENCE}</p>{links}<div>Imprint</div>{links}"""
    assert main_text(page) == f"Title\n\nBy a writer\n\n{SENTENCE} More.\n\n{SENTENCE}\n\n{SENTENCE}"
    assert main_text(f"<form><p>{SENTENCE}</p></form>") == SENTENCE  # the page as a whole is a form
    assert main_text(links) == main_text("") == main_text(None) == ""
    assert main_text(SENTENCE) == SENTENCE


def test_time_grows_with_the_length_of_any_page():
    for part in ("<!--", "<script>", "<a ", '<a ">"', "<", '<a href="', "<p>", "<div class=ad>", "</p", "&amp", "<a '>"):
        started = time.perf_counter()
        main_text(part * (1_000_000 // len(part)))
        assert time.perf_counter() - started < 15, part


def test_tables_with_nulls_and_clashing_columns(spark):
    long_page = "<article>" + f"<p>{SENTENCE}</p>" * 20_000
    rows = [(1, None, "old", "more"), (2, "", None, None), (3, f"<p>{SENTENCE}", "old", None), (3, f"<p>{SENTENCE}", "old", None), (None, long_page, "", "")]
    schema = "page_id long, html string, text string, source string"
    found = article_texts(spark.createDataFrame(rows, schema))
    assert found.columns == ["page_id", "html", "source", "text", "n_chars"]
    texts = sorted((r["page_id"] or 9, r["text"][:20], r["n_chars"]) for r in found.collect())
    whole = 20_000 * (len(SENTENCE) + 2) - 2
    assert texts == [(1, "", 0), (2, "", 0), *[(3, SENTENCE[:20], len(SENTENCE))] * 2, (9, SENTENCE[:20], whole)]
    assert article_texts(spark.createDataFrame([], schema)).collect() == []
