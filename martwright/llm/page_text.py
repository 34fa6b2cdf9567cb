"""The main text of web pages by maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score positive, tags negative,
and the main text is the contiguous stretch with the highest sum, found in one
scan: menus and link lists are mostly tags, articles mostly words.

The weights are learned from pages that label their own article with an
``article`` or ``main`` element: a token's weight is the logarithm of how much
more frequent it is inside than outside.  An ``article`` or ``main`` element is
such a label only if it holds most of the words, which teasers and comments do
not.  Every page is then scored by these weights alone, labelled or not.

Elements that are no reading text by their kind, role or class (scripts, forms,
menus, adverts, comments and the like) are left out wherever they stand, unless
one holds more words than all that would remain: then it is a wrapper around
the page.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import free_name, table
from martwright.llm.words import slices

LABELLED_PAGES = 2000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|svg|math|iframe|object|title|select|canvas|video|audio)\b[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

MAIN = {"article", "main"}
# elements that hold no reading text
LEFT_OUT = {"head", "nav", "footer", "aside", "form", "button", "menu", "dialog"}
# words in an element's class, id or role that mark it as something other than reading text
LEFT_OUT_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "disqus", "footer", "login", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pager", "pagination", "popup",
    "promo", "recommended", "related", "search", "share", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
# elements without an end tag
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# elements that run inside a line, so that text goes on across their tags
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
    "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}


# tags common in running text; without labelled pages to learn from they count less against a stretch
TEXT_TAGS = ("p", "h1", "h2", "h3", "h4", "h5", "h6", "b", "i", "em", "strong", "br", "blockquote")


class Token(NamedTuple):
    """A piece of text or a tag; ``place`` is 1 inside the labelled element, -1 outside, 0 on unlabelled pages."""

    text: str
    tag: str
    place: int
    left_out: bool


def _left_out(tag: str, attributes: str, inside: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not inside:
        return True
    if tag in MAIN or tag in ("body", "html"):
        return False
    return any(LEFT_OUT_NAMES & set(re.split(r"[^a-z]+", html.unescape(names).lower()))
               for names in _NAMES.findall(attributes))


def page_tokens(page: str) -> list[Token]:
    """Text pieces and tags of a page in order, without markup declarations and script-like elements."""
    # no tag can begin behind the last ">"; looking for its end there would take time with the square of the length
    last = page.rfind(">") + 1
    page = page[:last] + page[last:].split("<!--")[0].replace("<", "&lt;")
    parts: list[tuple[str, str, bool, str]] = []  # text, tag, whether it ends an element, attributes
    at = 0
    for match in _TOKEN.finditer(page):
        if match.start() > at:
            parts.append((page[at : match.start()], "", False, ""))
        if match[3]:
            parts.append(("", match[3].lower(), bool(match[2]), match[4]))
        at = match.end()
    if at < len(page):
        parts.append((page[at:], "", False, ""))

    ends = Counter(tag for _, tag, ending, _ in parts if ending)
    wrappers: set[int] = set()
    while True:
        out, left_out = _placed(parts, ends.copy(), wrappers)
        words = Counter()
        for token in out:
            if not token.tag and not token.left_out:
                words[token.place] += len(token.text.split())
        if words[1] > words[-1]:
            return out
        largest = max(left_out, key=left_out.get, default=None)
        if largest is None or left_out[largest] <= words.total():
            return [token._replace(place=0) for token in out]
        wrappers.add(largest)


def _placed(parts: list[tuple[str, str, bool, str]], ends: Counter, wrappers: set[int]) -> tuple[list[Token], Counter]:
    """Tokens placed by every ``article`` or ``main`` element, and the words in each left-out part that may be a wrapper.

    ``ends`` counts the end tags.  Parts that begin at one of ``wrappers`` are not left out.
    """
    out, main, skipped, depth = [], 0, "", 0
    begin, left_out = None, Counter()
    for at, (text, tag, ending, attributes) in enumerate(parts):
        if tag in MAIN and not skipped:
            main = max(0, main + (-1 if ending else 1))
        if skipped:
            depth += (tag == skipped) * (-1 if ending else 1)
        elif (tag and not ending and tag not in VOID and ends[tag] and at not in wrappers
              and _left_out(tag, attributes, main > 0)):
            # an element that is never closed is not trusted to end where its text does
            skipped, depth = tag, 1
            begin = at if tag == "form" or tag not in LEFT_OUT and tag != "header" else None
        if skipped and text and begin is not None:
            left_out[begin] += len(text.split())
        out.append(Token(text, tag, 1 if main else -1, bool(skipped)))
        ends[tag] -= ending
        if skipped and not depth:
            skipped = ""
    return out, left_out


class Weights(NamedTuple):
    """Scores of a word, of each known tag, and of any other tag."""

    word: float = 1.0
    tags: dict[str, float] = dict.fromkeys(TEXT_TAGS, -0.1)
    other: float = -1.0


def learn_weights(pages: list[str]) -> Weights:
    """Log-ratios of each token's share inside and outside the labelled element; pages without one teach nothing."""
    inside, outside = Counter(), Counter()
    for page in pages:
        for token in page_tokens(page):
            if token.place:
                count = inside if token.place > 0 and not token.left_out else outside
                count[token.tag] += 1 if token.tag else len(token.text.split())
    if not inside[""] or not outside:
        return Weights()
    total_in, total_out = sum(inside.values()), sum(outside.values())
    ratio = {t: math.log((inside[t] + 0.5) / total_in) - math.log((outside[t] + 0.5) / total_out)
             for t in inside | outside}
    word = min(3.0, max(0.3, ratio.pop("")))
    return Weights(word, {t: min(-0.02, max(-1.0, r)) for t, r in ratio.items()})


def main_text(page: str, weights: Weights) -> str:
    """The text of the best stretch: white space inside a block as one blank, blocks joined by one blank."""
    tokens = page_tokens(page)
    best, begin, end, total, start = 0.0, 0, 0, 0.0, 0
    for i, token in enumerate(tokens):
        if token.left_out:
            continue
        total += weights.tags.get(token.tag, weights.other) if token.tag else weights.word * len(token.text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, begin, end = total, start, i + 1
    pieces = [" " if t.tag and t.tag not in INLINE else html.unescape(t.text)
              for t in tokens[begin:end] if t.tag or not t.left_out]
    return " ".join("".join(pieces).split())


def extract_text(pages: DataFrame, weights: Weights, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` plus the main text of each page; NULL and empty pages have an empty one, equal pages equal ones.

    If ``pages`` already has a column called ``name``, the added one gets an underscore.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in batches:
            found: list[str] = []
            for batch in slices([pa.RecordBatch.from_arrays([whole], names=["html"])], "html"):
                found += [main_text(page or "", weights) for page in batch.column("html").to_pylist()]
            yield pa.array(found, pa.string())

    return pages.withColumn(free_name(pages, name), F.arrow_udf(extract, "string")(F.col(html_col)))


def learn(pages: DataFrame, sample: int = LABELLED_PAGES, id_col: str = "page_id", html_col: str = "html") -> Weights:
    """Weights from at most ``sample`` pages that label their article, drawn by a hash of the id."""
    labelled = pages.where(F.lower(html_col).rlike("<(article|main)[ >]"))
    ids = labelled.select(F.col(id_col).alias("picked")).orderBy(F.xxhash64("picked"), "picked").limit(sample)
    rows = pages.join(F.broadcast(ids), F.col(id_col) == F.col("picked"), "left_semi").select(html_col).toLocalIterator()
    return learn_weights([row[0] for row in rows if row[0]])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, learn(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
