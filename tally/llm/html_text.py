"""The main text of web pages: the best-scoring stretch of words among tags.

A page is read as a row of tokens. Words score positive and tags negative, each by
weights for where it stands: in which elements, and under which class names. The
weights come from pages that mark their main text themselves. The stretch with the
largest sum, found in one pass, is the content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages that weights are learned from, at most.
LABELLED_PAGES = 2000

# What a tag holds besides its name. It ends where another tag begins, so that no stretch of
# text is read again for each unclosed tag before it.
_INSIDE = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    rf"|<svg(?=[\s/]){_INSIDE}/>"
    rf"|<(script|style|noscript|template|svg|textarea|iframe|select|title)(?=[\s/>]){_INSIDE}+>.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*(?:>|$)"
    rf"|<(/?)([a-zA-Z][\w:-]*)({_INSIDE}+)>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD_PARTS = re.compile(r"[a-z]+")

#: Elements that stand inside a line; all others end the block before them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may be left open and end where the next of their kind begins.
OPEN_ENDED = frozenset("p li dt dd tr td th option".split())
#: Elements by which a page marks its main text itself.
MARKED = frozenset("article main".split())
#: Names of elements and class names that mark main text, and those that mark the rest.
MAIN = MARKED | frozenset("content story entry post".split())
ASIDE = frozenset(
    "nav header footer aside form menu button dialog navigation navbar breadcrumb breadcrumbs sidebar banner masthead "
    "ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent notice popup modal newsletter "
    "subscribe signup login search share sharing social related recommended comment comments disqus respond replies "
    "pagination pager copyright widget".split()
)
#: Elements that never hold the main text, whatever is marked in them.
APART = frozenset("nav header footer aside menu button dialog".split())
#: Elements of mere layout. They hold main text on one site and menus on the next, so
#: only their class names count.
LAYOUT = frozenset(
    "html body div section p center table thead tbody tfoot tr td th ul ol li dl dt dd h1 h2 h3 h4 h5 h6 "
    "blockquote pre figure figcaption address hgroup fieldset details summary".split()
)
#: Weight of a word or tag whose surroundings say nothing.
WORD, TAG = 1.0, -0.5
#: A block that is no content costs at most this, so that text may go on behind it.
INTERRUPTION = -5.0
#: Surroundings named in ASIDE and MAIN count as seen so often before any page is read.
PRIOR = 50


class Element(NamedTuple):
    """An open element: where its tag begins, its name, and what it says about its text."""

    at: int
    name: str
    features: tuple[str, ...]


def _features(name: str, attributes: str) -> tuple[str, ...]:
    """What an element says about the text in it: its name and its class names.

    Class names of the whole page tell no part of it from another. Those of an element that
    marks main text often say what it is about or what stands beside it, such as
    ``category-social`` or ``has-sidebar``, so there only whole names count.
    """
    if name in ("html", "body"):
        return ()
    found = {name} - LAYOUT
    for values in _NAMES.findall(attributes):
        names = "".join(values).lower()
        found.update(names.split() if name in MARKED else _WORD_PARTS.findall(names))
    return tuple(found)


def blocks(html: str) -> Iterator[tuple[str, int, tuple[Element, ...]]]:
    """The text of each block, tags since the last one, and the elements it stands in."""
    stack: list[Element] = []
    text: list[str] = []
    tags = at = 0
    where: tuple[Element, ...] = ()

    for markup in _MARKUP.finditer(html):
        text.append(html[at : markup.start()])
        at = markup.end()
        closing, name, attributes = markup.group(2), markup.group(3), markup.group(4)
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "br":
                text.append(" ")
            tags += name == "a"
            continue
        if joined := " ".join(unescape("".join(text)).split()):
            yield joined, tags, where
            tags = 0
        text = []
        tags += 1
        if closing:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].name == name), None)
            if depth is not None:
                del stack[depth:]
        else:
            if name in OPEN_ENDED and stack and stack[-1].name == name:
                stack.pop()
            if name not in VOID and not attributes.endswith("/"):
                stack.append(Element(markup.start(), name, _features(name, attributes)))
        where = tuple(stack)
    text.append(html[at:])
    if joined := " ".join(unescape("".join(text)).split()):
        yield joined, tags, where


class Weights:
    """How much words weigh in elements of each name and class.

    ``inside`` and ``outside`` count words of labelled pages in and out of the main
    text, by the names around them.
    """

    def __init__(self, inside: dict[str, int] | None = None, outside: dict[str, int] | None = None):
        inside, outside = inside or {}, outside or {}
        main, rest = sum(inside.values()) or 1, sum(outside.values()) or 1
        self.by_name = {}
        for name in {*inside, *outside, *MAIN, *ASIDE}:
            a = 1 + PRIOR * (name in MAIN) + 1000 * inside.get(name, 0) / main
            b = 1 + PRIOR * (name in ASIDE) + 1000 * outside.get(name, 0) / rest
            self.by_name[name] = log(a / b)

    def word(self, where: tuple[Element, ...], wrappers: frozenset[int] = frozenset()) -> float:
        """The weight of a word: the clearest sign against it, or else the clearest for it.

        Class names of ``wrappers``, elements known to hold main text, don't count against it.
        """
        signs = [
            sign
            for element in where
            for name in element.features
            if (sign := self.by_name.get(name, 0.0)) > 0 or element.at not in wrappers or element.name in APART
        ]
        low, high = min(signs, default=0.0), max(signs, default=0.0)
        return WORD + (low if low < -1 else max(high, 0.0))


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Bounds of the neighbouring scores with the largest sum; the first of equal ones."""
    best, bounds, total, begin = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, k
        total += score
        if total > best:
            best, bounds = total, (begin, k + 1)
    return bounds


def _marked_text(found: list[tuple[str, int, tuple[Element, ...]]], weights: Weights) -> tuple[int, frozenset[int]]:
    """Words of the largest element named as main text, and the elements around it.

    Only what stands in the element itself is asked whether its words are main text.
    """
    words, around = Counter(), {}
    for text, _, where in found:
        depth = next((k for k in range(len(where) - 1, -1, -1) if not MAIN.isdisjoint(where[k].features)), None)
        if depth is not None and weights.word(where[depth:]) > 0 and APART.isdisjoint(e.name for e in where[:depth]):
            words[where[depth].at] += len(text.split())
            around[where[depth].at] = frozenset(e.at for e in where[:depth])
    if not words:
        return 0, frozenset()
    largest, n = words.most_common(1)[0]
    return n, around[largest]


def _best_blocks(
    found: list[tuple[str, int, tuple[Element, ...]]], weights: Weights, wrappers: frozenset[int] = frozenset()
) -> list[str]:
    """The blocks of the best stretch, without those that score negative."""
    scores, values = [], []
    for text, tags, where in found:
        weight = weights.word(where, wrappers)
        values.append(weight)
        scores += [TAG * tags, max(weight * len(text.split()), INTERRUPTION)]
    begin, stop = best_stretch(scores)
    return [text for k, (text, _, _) in enumerate(found) if begin <= 2 * k + 1 < stop and values[k] > 0]


def main_text(html: str, weights: Weights) -> str:
    """The blocks of the best stretch, one a line, without those that score negative.

    Layout wrappers may be named after a sidebar they stand beside. If an element named
    as main text holds more words than what is found, the names around it are mistaken,
    and the page is judged again without them.
    """
    found = list(blocks(html))
    best = _best_blocks(found, weights)
    words, wrappers = _marked_text(found, weights)
    if words > sum(len(text.split()) for text in best):
        best = _best_blocks(found, weights, wrappers)
    return "\n".join(best)


def _count_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inside, outside = Counter(), Counter()
        for html in batch.column(0).to_pylist():
            for text, _, where in blocks(html):
                names = {name for element in where for name in element.features}
                counts = inside if names & MARKED else outside
                for name in names:
                    counts[name] += len(text.split())
        names = sorted({*inside, *outside})
        yield pa.record_batch(
            [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in (inside, outside))],
            names=["name", "inside", "outside"],
        )


def learn_weights(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", most: int = LABELLED_PAGES) -> Weights:
    """Weights from those of ``most`` pages that mark their main text as such.

    Such pages hold an ``article`` or ``main`` element. The pages looked at are those
    with the smallest hashes of their ids. Of the names found there, the 10,000 with the
    most words count. If none is marked, the weights are those of
    the names known from the start.
    """
    number = F.xxhash64(F.col(id_col).cast("string"))
    last = pages.select(number.alias("number")).orderBy("number").limit(most).agg(F.max("number")).first()[0]
    marked = F.col(html_col).rlike("(?i)<(article|main)[ >]")
    chosen = pages.where((number <= F.lit(last)) & marked).select(F.col(html_col).cast("string").alias("html"))
    counts = (
        chosen.mapInArrow(_count_names, "name string, inside long, outside long")
        .groupBy("name")
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .orderBy(F.desc(F.col("inside") + F.col("outside")), "name")
        .limit(10_000)
        .collect()
    )
    return Weights({r.name: r.inside for r in counts}, {r.name: r.outside for r in counts})


def _extract(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [main_text(html or "", weights.value) for html in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    return run


def extract_texts(pages: DataFrame, weights: Weights, carry: list[str], html_col: str = "html") -> DataFrame:
    """The main text of every page: ``row`` (a struct of the ``carry`` columns) and ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out. Character references are decoded, white space inside a
    block becomes one space, and each block is a line. A null or empty page has an
    empty text, and so has one without content.
    """
    rows = pages.select(F.struct(*carry).alias("row"), F.col(html_col).cast("string").alias("html"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_extract(pages.sparkSession.sparkContext.broadcast(weights)), f"row {kind}, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length in code points."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    found = extract_texts(pages, learn_weights(pages), ["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
