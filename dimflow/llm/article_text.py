"""The main text of web pages, found by how text is distributed over their lines.

Markup is stripped first: every block element (paragraph, heading, list item …)
becomes a line, and what is no text of the page's own goes (scripts, menus,
adverts, forms, reader comments …, by element or by its class and id). Then the
lengths of all lines are summed over sliding windows. Where the sum leaves zero
lies a surge point, where it falls back to zero a dive point, and the text between
a surge and its dive is kept if it reaches a share of the page's peak. A page that
marks its article (``<article>``, ``<main>``) is read within the marks only, and
there links count as text too; elsewhere only text outside of links has a length.

Scanning moves forward only, so time grows with a page's length whatever it holds.
A NULL or empty page gives an empty text. Cut pages are read up to their end.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from dimflow.llm.rows import with_columns

#: Lines in a window.
WINDOW = 3
#: A stretch of text counts if one of its windows reaches this share of the page's fullest window.
PEAK_SHARE = 0.2

#: Elements that start and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements whose content is no markup and no text of the page.
RAW = frozenset("iframe math noembed noframes noscript script select style svg template textarea title".split())
#: Elements without text of the article.
APART = frozenset("aside button dialog footer form menu nav".split())
#: Elements that hold the article.
MARKS = frozenset("article main".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in a class or id that set an element apart from the article.
APART_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "newsletter popup promo promoted related respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: As above, unless the same name also speaks of the article, as in ``entry-header``.
PAGE_WORDS = frozenset("footer header masthead menu nav navbar navigation notice notices toolbar".split())
ARTICLE_WORDS = frozenset("article body content entry main page post story wrapper".split())

_OPENING = re.compile(r"<(?:!--|[!?]|/?[A-Za-z])")
_NAME = re.compile(r"[A-Za-z][^\s/>]*")
_REST_OF_TAG = re.compile(r"""[^>"']*+(?:"[^"]*+"[^>"']*+|'[^']*+'[^>"']*+)*+>""")
_NAMES = re.compile(r"""\s(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\s(?:hidden(?=[\s/>=])|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Line:
    text: str
    linked: int  # characters inside links
    marked: bool  # inside an element that holds the article
    apart: bool = False  # stands for an element that was left out


def names_apart(attributes: str) -> bool:
    """Whether an element's class or id names something that isn't part of an article."""
    for values in _NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            words = set(_WORD.findall(name))
            if words & APART_WORDS or (words & PAGE_WORDS and not words & ARTICLE_WORDS):
                return True
    return False


def page_lines(html: str, forms: bool = False) -> list[Line]:
    """The page's lines in order, one for each block with text and one for each element left out.

    ``forms`` reads forms like other elements, for pages that lie in one as a whole.
    """
    lines: list[Line] = []
    pieces: list[str] = []
    linked = links = marks = 0
    skipped, depth = "", 0  # the element being left out, and how many of its name are open
    strict = True  # tags end outside of quotes

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            lines.append(Line(text, linked, marks > 0))
        pieces.clear()
        linked = 0

    at = 0
    while at < len(html):
        found = _OPENING.search(html, at)
        text = html[at:found.start()] if found else html[at:]
        if text and not skipped:
            pieces.append(text)
            linked += len(text) if links else 0
        if not found:
            break
        start = found.start()
        if found[0] == "<!--":
            end = html.find("-->", start + 2)
            if end < 0:
                break
            at = end + 3
            continue
        end = _REST_OF_TAG.match(html, found.end()) if strict and found[0][-1] not in "!?" else None
        if end is None:
            strict = strict and found[0][-1] in "!?"
            at = html.find(">", found.end()) + 1
            if not at:
                break
        else:
            at = end.end()
        if found[0][-1] in "!?":
            continue
        closing = found[0][1] == "/"
        name = _NAME.match(html, found.end() - 1)[0].lower()
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
            # a paragraph ends where any other block starts or ends
            if depth and not (skipped == "p" and name in BLOCKS):
                continue
            own_end, skipped = closing and name == skipped, ""
            if own_end:
                continue
        if closing:
            if name == "a":
                links = max(0, links - 1)
            elif name in BLOCKS:
                end_line()
                marks = max(0, marks - 1) if name in MARKS else marks
            continue
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            if not end:
                break
            at = html.find(">", end.end()) + 1 or len(html)
            continue
        if name in BLOCKS:
            end_line()
            marks += name in MARKS
        elif name == "br":
            pieces.append("\n")
        elif name == "a":
            links += 1
        if name in VOID or name in MARKS or name in ("html", "body"):
            continue
        attributes = html[found.end():at]
        outside = name == "header" and not marks
        if (name in APART and not (forms and name == "form")) or outside or names_apart(attributes) or _HIDDEN.search(attributes):
            end_line()
            lines.append(Line("", 0, marks > 0, apart=True))
            skipped, depth = name, 1
    if not skipped:
        end_line()
    return lines


def between_surge_and_dive(lengths: list[int]) -> list[tuple[int, int]]:
    """The stretches (first line, line after the last) whose windows stay above zero and come near the page's peak.

    They start and end at a line that has a length itself.
    """
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    least = PEAK_SHARE * max(sums, default=0)
    stretches, surge = [], None
    for i, total in enumerate([*sums, 0]):
        if surge is None and i < len(lengths) and lengths[i]:
            surge = i
        elif not total and surge is not None:
            if max(sums[surge:i]) >= least:
                stretches.append((surge, i))
            surge = None
    return stretches


def main_text(html: str | None) -> str:
    """The article's blocks in page order, a blank line between them; empty if the page has none."""
    for forms in (False, True):
        lines = page_lines(html or "", forms)
        marked = [line for line in lines if line.marked and line.text]
        if marked:
            lines, lengths = marked, [len(line.text) for line in marked]
        else:
            lengths = [len(line.text) - line.linked if 2 * line.linked < len(line.text) else 0 for line in lines]
        kept = [line.text for a, b in between_surge_and_dive(lengths) for line in lines[a:b] if line.text]
        if kept:
            return "\n\n".join(kept)
    return ""


def article_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the main text of each page in ``text`` and its length in ``n_chars``; columns of these names are replaced."""

    def extract(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [main_text(page) for page in batch.column(html).to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return with_columns(pages, "text string, n_chars long", extract)
