"""The main text of web pages, without what a site repeats around it.

Elements that never belong to an article go by their kind. What a site's template adds beyond them is
found by counting: the subtree of every container is hashed, and containers that recur on many pages
of a host are taken out of its pages. Copies of a page count once, since they share their text too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.session import ensure_rdd_checkpoint_dir
from tracelens.tables import read_table

#: A container is part of the template if so many different pages of the host have it, and such a share of them:
#: on a large host, short lists and tables of articles recur by chance.
MANY_PAGES, SHARE = 10, 0.1

#: Comments, declarations and tags. Attribute values in quotes may hold ">"; elsewhere a "<" ends a broken tag.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^<>"'])*+)>""", re.S)
#: Elements whose content is not markup.
RAW = {"script", "style", "template", "noscript", "iframe", "textarea", "title", "svg"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stay within a line of text; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: Elements that hold no article text, wherever they stand.
ASIDE = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "head"}
#: Elements that do so only if they hold most of it: some sites put whole pages in one form.
DOUBTFUL = {"form", "header"}
#: Classes, ids and roles of menus, notices, adverts and the like. A longer name that has one of these as a part says
#: nothing: "has-sidebar" is a page with a sidebar, "share-price" a section on shares.
ASIDE_NAMES = {
    "ad", "ad-container", "ad-slot", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs",
    "consent", "contentinfo", "cookie", "cookie-banner", "cookie-consent", "cookie-notice", "cookies", "footer", "masthead",
    "menu", "menubar", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
    "related-articles", "related-posts", "share", "share-buttons", "sharing", "sidebar", "site-footer", "site-header",
    "social", "social-share", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Those of what readers write.
COMMENT_NAMES = {"comment", "comment-form", "comment-list", "comments", "comments-area", "replies", "respond"}
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
#: Elements that may be part of a template. Paragraphs and headings are not: a repeated sentence is text.
CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "header", "figure", "fieldset", "center"}
MAIN = {"article", "main"}


class Element(NamedTuple):
    """An element, the range of text pieces that it holds, and the hash of its subtree.

    ``aside`` tells whether it belongs to the article: 0 yes, 1 unless it holds most of the text, 2 no.
    """

    tag: str
    aside: int
    first: int
    end: int
    subtree: int


def _aside(tag: str, attributes: str, in_main: bool) -> int:
    names = set(" ".join(x.strip("\"'") for x in NAMES.findall(attributes)).lower().split())
    if tag in ASIDE or names & COMMENT_NAMES:
        return 2 if tag not in ("html", "body") else 0
    doubtful = tag in DOUBTFUL and not (tag == "header" and in_main) or names & ASIDE_NAMES
    return int(bool(doubtful) and tag not in MAIN and tag not in ("html", "body"))


def parse(page: str) -> tuple[list[str | None], list[Element]]:
    """A page's text pieces, None where a block ends, and its elements in the order in which they close.

    Elements that are never closed end with the one around them, paragraphs and list items with the next.
    A subtree's hash is made of its own text and the hashes of its children. The time grows with the page,
    also if it is deeply nested or its markup broken.
    """
    pieces: list[str | None] = []
    elements: list[Element] = []
    stack: list[tuple[str, int, int, xxhash.xxh64]] = []
    opened: Counter[str] = Counter()
    at = 0

    def close() -> None:
        tag, aside, first, subtree = stack.pop()
        opened[tag] -= 1
        elements.append(Element(tag, aside, first, len(pieces), subtree.intdigest() - (1 << 63)))
        if stack:
            stack[-1][3].update(subtree.digest())

    def add(text: str) -> None:
        pieces.append(text)
        if stack:
            stack[-1][3].update(" ".join(text.split()).encode())

    while found := MARKUP.search(page, at):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if not closing and tag in RAW:
            end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag not in INLINE:
            pieces.append(None)
        elif tag == "br":
            pieces.append(" ")
        if closing:
            while opened[tag]:
                last = stack[-1][0] == tag
                close()
                if last:
                    break
        elif tag not in VOID and tag not in INLINE and not attributes.endswith("/"):
            if tag in ("p", "li") and stack and stack[-1][0] == tag:
                close()
            stack.append((tag, _aside(tag, attributes, any(opened[name] for name in MAIN)), len(pieces), xxhash.xxh64(tag)))
            opened[tag] += 1
    add(page[at:])
    while stack:
        close()
    return pieces, elements


def _within(elements: Iterable[Element], n: int) -> list[bool]:
    """Which of n pieces are in any of the elements."""
    change = [0] * (n + 1)
    for element in elements:
        change[element.first] += 1
        change[element.end] -= 1
    return [depth > 0 for depth in accumulate(change[:-1])]


def _text_before(pieces: list[str | None], kept: list[bool]) -> list[int]:
    """The kept characters before each piece and in all, without white space at either end of a piece."""
    return [0, *accumulate(len(piece.strip()) if keep and piece else 0 for piece, keep in zip(pieces, kept))]


def _kept(pieces: list[str | None], elements: list[Element]) -> list[bool]:
    """Which pieces are in an article, if the page marks any with text, and in no aside."""
    never = _within((e for e in elements if e.aside == 2), len(pieces))
    article = _within((e for e in elements if e.tag in MAIN and e.aside == 0), len(pieces))
    kept = [own and not out for own, out in zip(article, never)]
    before = _text_before(pieces, kept)
    if not before[-1]:
        kept = [not out for out in never]
        before = _text_before(pieces, kept)
    asides = _within((e for e in elements if e.aside == 1 and 2 * (before[e.end] - before[e.first]) <= before[-1]), len(pieces))
    return [own and not out for own, out in zip(kept, asides)]


def template_candidates(page: str) -> tuple[int, list[int]]:
    """A hash of the page's own text, and those of the containers with text that may belong to the site's template."""
    pieces, elements = parse(page)
    kept = _kept(pieces, elements)
    own = " ".join(" ".join(piece or " " for piece, keep in zip(pieces, kept) if keep).split())
    before = _text_before(pieces, kept)
    return xxhash.xxh64_intdigest(own, 0) - (1 << 63), sorted(
        {e.subtree for e in elements if e.tag in CONTAINERS and before[e.end] > before[e.first]})


def main_text(page: str, template: set[int]) -> str:
    """The page's blocks without asides and without the containers whose hash is in ``template``.

    If the page marks an article, only the articles count. A recurring container with most of the text
    stays: pages that are copies of each other have their text in common, not just their template.
    """
    pieces, elements = parse(page)
    kept = _kept(pieces, elements)
    if template:
        before = _text_before(pieces, kept)
        recurring = _within((e for e in elements if e.tag in CONTAINERS and e.subtree in template
                             and 2 * (before[e.end] - before[e.first]) < before[-1]), len(pieces))
        kept = [own and not out for own, out in zip(kept, recurring)]
    blocks, block = [], []
    for piece, keep in [*zip(pieces, kept), (None, True)]:
        if piece is None:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
        elif keep:
            block.append(piece)
    return "\n".join(filter(None, blocks))


def extract(pages: DataFrame, *, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, ``text``) for every row; null and empty pages have an empty text.

    Pages without a readable host take part in no template. Repeated rows stay.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(page).cast("string"), F.lit("")).alias("page"))
    kind = rows.schema["key"].dataType.simpleString()

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [template_candidates(value) for value in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([own for own, _ in found], pa.int64()),
                 pa.array([subtrees for _, subtrees in found], pa.list_(pa.int64()))], ["key", "host", "own", "subtrees"])

    hosted = rows.select("key", F.try_parse_url("url", F.lit("HOST")).alias("host"), "page").where("host IS NOT NULL")
    ensure_rdd_checkpoint_dir(pages.sparkSession)
    parsed = hosted.mapInArrow(candidates, f"key {kind}, host string, own long, subtrees array<bigint>").checkpoint()
    subtrees = parsed.select("key", "host", "own", F.explode("subtrees").alias("subtree"))
    hosts = parsed.select("host", "own").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    recurring = (subtrees.select("host", "subtree", "own").distinct().groupBy("host", "subtree").count()
                 .where(F.col("count") >= MANY_PAGES).join(hosts, "host")
                 .where(F.col("count") >= SHARE * F.col("pages")).select("host", "subtree"))
    templates = (subtrees.join(recurring, ["host", "subtree"]).groupBy(F.col("key").alias("own"))
                 .agg(F.collect_set("subtree").alias("template")))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(value, set(template or ())) for value, template in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.string())], ["key", "url", "text"])

    return (rows.join(templates, rows["key"].eqNullSafe(templates["own"]), "left").select("key", "url", "page", "template")
            .mapInArrow(texts, f"key {kind}, url string, text string")
            .withColumnsRenamed({"key": key, "url": url}))


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
