"""Extracts the main text of web pages.

A page is read as a sequence of words and tags.  Words score positive and tags negative, and
one linear scan finds the contiguous region with the highest sum: the content, with few tags
among many words.  What is left of menus, adverts and the like inside it goes as well.

The weights come from pages that label their own content with ``<article>`` or ``<main>``.
They tell which elements hold content and which stand beside it, by tag and by the words of
``class``, ``id`` and ``role``.  If text stands beside the content, only the outermost element
that holds no content is to blame: links aren't bad because menus have many.  The weights
then serve all pages, also those without such labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import free_name

#: Pages from which weights are learned, about as many as there are labelled ones among this many.
SAMPLE_PAGES = 5_000

#: Comments, elements with raw text, other markup, tags, text.  What is never closed reaches to
#: the end, as in browsers, so that a scan never goes back.
TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?:script|style|title|textarea|iframe|noscript|noframes|xmp|template|svg|math)(?=[\s/>])
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)
    |(?P<text><?[^<]*)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
LABELS = frozenset(["article", "main"])
#: Elements that say nothing about what they hold.
PLAIN = frozenset("html body div span section p".split())
#: Names that by custom stand for something other than content; labelled pages can outvote them.
BESIDE = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs button comment comments consent cookie cookies dialog disclaimer "
    "footer form head header legal login menu modal nav navbar navigation newsletter notice notices pagination popup promo related reply replies "
    "search select share sharing sidebar social sponsored subscribe toolbar widget".split()
)
#: So many words speak against a name in ``BESIDE`` before any page is read.
CUSTOM_WORDS = 100
#: What a word is worth in elements of which nothing is known.
UNKNOWN = math.log(2)
#: What a tag costs, in content and beside it.
LEAST_TAG, MOST_TAG = 0.05, 0.5


class Element(NamedTuple):
    parent: int
    names: tuple[str, ...]
    tag: str


def read_page(html: str) -> tuple[list[Element], list[tuple[int, str | None, bool]]]:
    """Elements in order of appearance, and tokens: their element, their text (``None`` for a tag) and whether a block ends."""
    elements, tokens, open_, counts = [Element(-1, (), "")], [], [0], Counter()
    place, end = 0, len(html)

    def close(tag: str) -> None:
        while counts[tag]:
            last = elements[open_.pop()].tag
            counts[last] -= 1
            if last == tag:
                break

    while place < end:
        token = TOKEN.match(html, place)
        place = token.end()
        if token["text"]:
            tokens.append((open_[-1], unescape(token["text"]), False))
        elif token["tag"]:
            tag = token["tag"].lower()
            block = tag in BLOCKS
            if token["close"]:
                tokens.append((open_[-1], None, block))
                close(tag)
                continue
            if block:
                close("p")
            if tag not in VOID:
                words = {w for value in ATTRIBUTE.findall(token["attributes"]) for w in re.findall("[a-z]+", value.lower())}
                # A header inside the content holds its title.
                if tag not in PLAIN and not (tag == "header" and any(counts[label] for label in LABELS)):
                    words.add(tag)
                elements.append(Element(open_[-1], tuple(sorted(words)), tag))
                open_.append(len(elements) - 1)
                counts[tag] += 1
            tokens.append((open_[-1], " " if tag == "br" else None, block))
        elif (raw := re.match("<([a-z]+)", token[0], re.IGNORECASE)) and not token[0].startswith("<!"):
            closing = re.compile(rf"</{raw[1]}(?=[\s/>])[^>]*(?:>|\Z)", re.IGNORECASE).search(html, place)
            place = closing.end() if closing else end
    return elements, tokens


def label_words(html: str) -> Counter:
    """Words inside (``name, True``) and beside (``name, False``) the labelled content, by the names of elements."""
    elements, tokens = read_page(html)
    inside, custom, holds = [False], [False], {0}
    for number, element in enumerate(elements[1:], 1):
        inside.append(inside[element.parent] or element.tag in LABELS)
        custom.append(custom[element.parent] or not BESIDE.isdisjoint(element.names))
        above = number
        while element.tag in LABELS and above not in holds:
            holds.add(above)
            above = elements[above].parent
    blamed, names = [0], [frozenset()]
    for number, element in enumerate(elements[1:], 1):
        blamed.append(number if element.parent in holds else blamed[element.parent])
        names.append(names[element.parent].union(element.names))
    found: Counter = Counter()
    for element, text, _ in tokens:
        count = len(text.split()) if text else 0
        if count and inside[element] and not custom[element]:
            found.update({(name, True): count for name in names[element]})
        elif count and not inside[element]:
            found.update({(name, False): count for name in elements[blamed[element]].names})
    return found


def _log_odds(name: str, content: int, beside: int) -> float:
    return math.log((content + 2) / (beside + 1 + CUSTOM_WORDS * (name in BESIDE)))


def custom_weights() -> dict[str, float]:
    """Weights for pages of which none is labelled."""
    return {name: _log_odds(name, 0, 0) for name in BESIDE}


def learn_weights(pages: DataFrame, html: str = "html", sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """What each name of an element says for its words being content, as log odds.

    Learned from the labelled pages in a sample of about ``sample_pages``, chosen by a hash
    of the page and never more than twice as many.  Names that no such page has are judged by custom.
    """
    share = min(1.0, sample_pages / max(1, pages.count()))
    chosen = pages.filter(F.pmod(F.xxhash64(html), F.lit(1_000_000)) < share * 1_000_000).filter(F.regexp_like(html, F.lit(r"(?i)<(article|main)[\s>]")))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = sum(map(label_words, batch[html]), Counter())
            yield pd.DataFrame([(name, inside, words) for (name, inside), words in found.items()], columns=["name", "inside", "words"])

    words = chosen.select(html).limit(2 * sample_pages).mapInPandas(counted, "name string, inside boolean, words bigint")
    known = words.groupBy("name").agg(F.sum(F.when(F.col("inside"), F.col("words"))), F.sum(F.when(~F.col("inside"), F.col("words")))).collect()
    return custom_weights() | {name: _log_odds(name, content or 0, beside or 0) for name, content, beside in known}


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous region with the highest sum, the first of several; empty if no score is positive."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for place, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, place
        total += score
        if total > best:
            best, region = total, (start, place + 1)
    return region


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The text of the best region, a line for each block, white space within a block as one space."""
    elements, tokens = read_page(html or "")
    worth = [math.inf]
    for element in elements[1:]:
        worth.append(min([worth[element.parent], *(weights.get(name, UNKNOWN) for name in element.names)]))
    word = [UNKNOWN if w == math.inf else max(0.0, w) for w in worth]
    tag = [-min(MOST_TAG, max(LEAST_TAG, -w)) for w in worth]
    scores = [tag[element] if text is None else word[element] * len(text.split()) for element, text, _ in tokens]
    start, end = best_region(scores)
    blocks, block = [], []
    for element, text, ends in [*tokens[start:end], (0, None, True)]:
        if ends:
            blocks.append(" ".join("".join(block).split()))
            block = []
        if text and word[element] > 0:
            block.append(text)
    return "\n".join(filter(None, blocks))


def extract_main_text(pages: DataFrame, html: str = "html", weights: dict[str, float] | None = None) -> DataFrame:
    """``pages`` without ``html``, with ``text``: the article without menus, adverts, forms, comments and markup.

    NULL and empty pages, and those without words, have an empty text.  Every row gives one
    row, and an empty table an empty result.  A column already called ``text`` stays, and the
    new one gets an underscore.  ``weights`` are learned from ``pages`` unless given.
    """
    weights = learn_weights(pages, html) if weights is None else weights
    extracted = F.pandas_udf(lambda column: column.map(lambda page: main_text(page, weights)).astype(object), "string")
    return pages.withColumn(free_name(pages, "text"), extracted(F.col(html))).drop(html)
