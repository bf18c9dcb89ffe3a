"""Main text of web pages: blocks judged by stop words, length and links, short ones by their neighbours."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of the languages that pages are expected in.
STOP_WORDS = frozenset(
    """
    the of and to in is that it for was as with be by on not he are this from at or have an they which you were her she
    all will one would there their we him been has when who more no if out so what up its about into than them can only
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie
    nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch
    de la le les et en un une du que est pour qui dans par pas au sur elle avec il ne se ce sont plus aux ou mais son
    el los las del una con no su para es al lo como más pero sus le ya o fue este ha sí porque esta entre cuando muy
    di che non per sono una della alla dei nel il gli ma anche come più do da em um uma não com os as dos mais foi
    het een van is niet op te zijn voor met aan er maar ook
    """.split()
)
RAW = "script|style|noscript|template|svg|textarea|title|iframe|object"
# Elements that never hold the article, and words in class, id or role that mark such elements.
ASIDE = frozenset("nav header footer aside menu dialog select button".split())
FORM = frozenset(["form", "fieldset"])
ASIDE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising banner banners sponsor sponsored promo promotion sidebar sidebars menu
    navigation navbar nav breadcrumb breadcrumbs footer cookie cookies consent gdpr notice notices alert popup modal newsletter
    subscribe subscription signup login share sharing social related recommended comment comments disqus respondent replies
    widget widgets pagination pager toolbar masthead contentinfo complementary search""".split()
)
# Words that labels of such elements add, as in related-posts; with any other word a label may come from a heading.
ASIDE_PARTS = frozenset(
    """area article articles bar block body bottom box button buttons container content entries form icons inner item items left link links list
    media module outer panel post posts right row section site slot thread title top unit wrap wrapper""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(["article", "main"])
BLOCK = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the first kind ends an open element of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_WORD = re.compile(r"[^\W\d_]+")


READERS = frozenset("comment comments disqus replies respondent".split())


def _attributes(tag: str) -> dict[str, str]:
    """Attributes of an opening tag by lower-case name; of repeated ones the first."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), value.strip("\"'").lower())
    return found


def _marked_aside(name: str, given: dict[str, str]) -> str | None:
    """``aside`` or ``comments`` if class, id or role say that an element isn't part of the article.

    A label counts only as a whole: each of its words has to be usual for such elements, as in
    ``related-posts``.  One word among others, as in ``overflow-hidden`` or ``search-methods``, says
    nothing.  Ids are often made from headings, so those of headings are ignored, and those of
    sections count only if they name comments or related pages.
    """
    if "hidden" in given or given.get("aria-hidden") == "true":
        return "aside"
    for key in ("class", "id", "role"):
        if key == "id" and name in HEADINGS:
            continue
        for label in given.get(key, "").split():
            words = set(re.split(r"[-_:]+|\d+", label)) - {""}
            if label == "hidden":
                return "aside"
            if not words & ASIDE_WORDS or not words <= ASIDE_WORDS | ASIDE_PARTS:
                continue
            if words & READERS:
                return "comments"
            if key == "id" and name == "section" and "related" not in words:
                continue
            if name not in ARTICLE or words & {"related", "ad", "promo", "sponsored"}:
                return "aside"
    return None


def blocks(html: str) -> list[tuple[str, int, str]]:
    """``(text, characters inside links, place)`` of each block in page order; place is where it stands.

    Places are ``article``, ``body``, ``form``, ``inset`` (an article inside an aside, as a teaser or
    behind a menu that was never closed), ``aside`` and ``comments``.
    """
    found: list[tuple[str, int, str]] = []
    stack: list[tuple[str, str]] = [("", "body")]  # open elements, with the place of what they hold
    parts: list[str] = []
    linked, in_link, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            found.append((text, linked, stack[-1][1]))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at : token.start()])
            linked += (token.start() - at) * (in_link > 0)
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        closing = token[2] == "/"
        given = _attributes(token[4]) if token[4] and not closing else {}
        if name == "a":  # an anchor that only names a place is no link
            in_link = int(not closing and ("href" in given or not given.keys() & {"name", "id"}))
        marks = _marked_aside(name, given) if given and name not in VOID and name not in ("html", "body") else None
        if name not in BLOCK and not marks and not (closing and any(name == n for n, _ in stack[1:])):
            continue
        if name in BLOCK or marks:
            end_block()
        if name in VOID:
            continue
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                end_block()
                del stack[depth:]
            continue
        if stack[-1][0] in CLOSES.get(name, ()) or name in BLOCK and stack[-1][0] == "p":
            stack.pop()
        place = stack[-1][1]
        if place != "comments":
            if marks:
                place = marks
            elif name in ASIDE:
                place = "aside"
            elif name in FORM and place != "aside":
                place = "form" if place in ("body", "form") else "aside"
            elif name in ARTICLE:
                place = "inset" if place in ("aside", "inset") else "article"
        stack.append((name, place))
    parts.append(html[at:])
    end_block()
    return found


def main_text(html: str | None, short: int = 70, dense: float = 0.2, links: float = 0.5) -> str:
    """The article of a page as one line of text; empty if there is none.

    First pass: blocks in menus, headers, footers, side columns, forms, notices, adverts and
    comments are out, and so are runs of two or more blocks made mostly of links.  Of the
    rest, a block longer than ``short`` characters in which at least ``dense`` of the words
    are stop words is in.  If the long blocks of a page hold less than half as many stop words,
    its language isn't among those listed, and all that aren't mostly links are in.  Second pass:
    a block that is still open takes the label of the nearest decided block; of two equally
    near, or if no block is in, it is in.  When a page marks its article, all text in the
    mark counts, lists of links too.  A page whose only long text stands in a form, or in an
    article inside an aside, has its article there.
    """
    page = blocks(html or "")
    places = {place for *_, place in page}
    if "article" in places:
        return " ".join(text for text, _, place in page if place == "article")
    first = ""
    for place in ("body", "form", "inset"):
        text, sure = _prose([b for b in page if b[2] == place], short, dense, links)
        if sure:
            return text
        first = first or text
    return first


def _prose(page: list[tuple[str, int, str]], short: int, dense: float, links: float) -> tuple[str, bool]:
    """The text of the blocks that are in, and whether any was in by itself."""
    linky = [False, *(linked > links * len(text) for text, linked, _ in page), False]
    counts = [(len(words), sum(w in STOP_WORDS for w in words)) for words in (_WORD.findall(text.lower()) if len(text) > short else [] for text, *_ in page)]
    prose = [c for c, link in zip(counts, linky[1:], strict=False) if not link]
    foreign = 2 * sum(stops for _, stops in prose) < dense * sum(words for words, _ in prose)
    label: list[bool | None] = []
    for k, (words, stops) in enumerate(counts, 1):
        if linky[k] and (linky[k - 1] or linky[k + 1]):
            label.append(False)
        else:
            label.append(True if words and (stops >= dense * words or foreign and not linky[k]) else None)
    inside = np.array([k for k, x in enumerate(label) if x], int)
    outside = np.array([k for k, x in enumerate(label) if x is False and inside.size], int)
    for k, x in enumerate(label):
        if x is None:
            far = len(page)
            label[k] = np.abs(inside - k).min(initial=far) <= np.abs(outside - k).min(initial=far)
    return " ".join(text for (text, *_), keep in zip(page, label, strict=True) if keep), bool(inside.size)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, html)`` -> ``(page_id, url, text)``, one row per row of ``pages``.

    Null, empty and textless pages have an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                texts = [main_text(x.as_py()) for x in part.column(2)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
