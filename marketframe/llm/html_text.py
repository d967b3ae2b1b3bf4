"""Extracts the main text of web pages.

A page becomes a flat list of text blocks. Each block is described by its word
count and link density, those of the blocks before and after it, and what its
containers are for. A decision tree, trained on a small table of labelled
blocks, tells text from boilerplate.

Null and empty pages give an empty text. Pages may end anywhere and leave
elements open. Nothing but rejected blocks is left out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Markup, in page order: comments and declarations, elements whose content
#: isn't text, then tags. What is left open runs to the end of the page, but a button
#: left open is only a tag, and an svg element may close itself.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<button\b[^>]*>(?:(?!<(?:button|div|p|h[1-6]|ul|ol|table|section|article|main)\b).)*?</button\s*>"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|select|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(?P<close>/?)(?P<tag>[a-z][a-z0-9]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)",
    re.I | re.S,
)
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that run on inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark meta link q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that another of their kind, or the next block, closes.
SHORT = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
#: Words in the class, id or role of containers that hold no article text.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer form login masthead"
    " menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted promotion reader related replies"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe tags teaser toolbar widget".split()
)


#: Classes that say what else a page has, such as ``with-sidebar``.
LAYOUT = re.compile(r"(?<!\S)(?:with|has|no|layout)[-_]\S*", re.I)


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    boilerplate: int  # 1 inside a container that is named or meant for it
    article: int  # 1 inside article or main


#: Labelled blocks: words, link density, the same of the block before and of
#: the block after, boilerplate container, article container; 1 for text.
LABELLED = """
 6 1.00   0 0.00   5 1.00  1 0  0
 1 1.00   1 1.00   1 1.00  1 0  0
 1 1.00   1 1.00  90 0.00  1 0  0
 8 0.00   1 1.00  12 0.00  1 0  0
30 0.00   1 1.00  60 0.00  1 0  0
65 0.05  70 0.00  20 0.00  1 0  0
90 0.00  80 0.00  85 0.00  1 0  0
12 0.00  80 0.00   0 0.00  1 0  0
15 0.00  90 0.00   8 0.30  1 1  0
45 0.00  50 0.00  90 0.00  1 1  0
 4 0.00  12 0.00   3 0.00  1 1  0
70 0.00   6 0.00  50 0.00  1 1  0
12 0.00   8 0.00  90 0.00  0 1  1
 7 0.00  10 0.00  45 0.00  0 1  1
 9 0.00   1 1.00   5 0.00  0 1  1
 2 0.00  80 0.00  70 0.00  0 1  1
 1 0.00   2 0.00   3 0.00  0 1  1
 3 0.00  65 0.00   9 0.00  0 1  1
 4 0.00   6 0.00   0 0.00  0 1  1
 6 0.00   3 1.00   2 1.00  0 1  1
 8 0.10  30 0.00  12 0.00  0 1  1
 5 0.00 120 0.00  14 0.10  0 1  1
25 0.00   4 0.00  10 0.00  0 1  1
85 0.00  12 0.00  60 0.00  0 1  1
90 0.00  95 0.00   8 0.00  0 1  1
60 0.10  85 0.00   0 0.00  0 1  1
40 0.30  30 0.00  55 0.10  0 1  1
 6 0.50  40 0.00  55 0.10  0 1  1
 4 1.00  60 0.00   4 1.00  0 1  0
 5 1.00   4 1.00  12 0.00  0 1  0
 9 0.90  70 0.00  60 0.00  0 1  0
80 0.00   3 1.00  75 0.00  0 0  1
75 0.00  80 0.00   5 0.05  0 0  1
35 0.00  60 0.00  45 0.00  0 0  1
22 0.10   5 0.00   7 0.00  0 0  1
 3 1.00   2 1.00   4 1.00  0 0  0
 2 1.00   2 1.00  40 0.00  0 0  0
12 0.00  90 0.00   3 1.00  0 0  0
 7 0.00   3 1.00   2 1.00  0 0  0
 4 0.00   5 0.00   6 0.00  0 0  0
10 0.00   6 0.00  90 0.00  0 0  0
 8 0.40  70 0.00   2 1.00  0 0  0
 6 0.00  12 0.00   4 0.00  0 0  0
 9 0.00  40 0.00  70 0.00  0 0  0
30 0.70   4 1.00   5 1.00  0 0  0
50 0.80  20 0.60  90 0.90  0 0  0
"""


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order."""
    out: list[Block] = []
    text: list[str] = []
    linked: list[str] = []
    open_elements: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, boilerplate (1: by name, 2: by tag), article
    in_link = article_seen = False

    def end_block() -> None:
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            words = whole.count(" ") + 1
            links = len(html.unescape(" ".join(linked)).split()) if linked else 0
            out.append(Block(whole, words, min(1.0, links / words), min(1, open_elements[-1][1]), open_elements[-1][2]))
        text.clear()
        linked.clear()

    def put(piece: str) -> None:
        text.append(piece)
        if in_link:
            linked.append(piece)

    at = 0
    for markup in MARKUP.finditer(page):
        if markup.start() > at:
            put(page[at : markup.start()])
        at = markup.end()
        tag = markup["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not markup["close"]
            elif tag == "br":
                text.append(" ")
            continue
        end_block()
        if markup["close"]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth][0] == tag:
                    del open_elements[depth:]
                    break
            continue
        in_link = False
        while open_elements[-1][0] in SHORT and (tag == open_elements[-1][0] or open_elements[-1][0][0] in "ph"):
            open_elements.pop()
        if tag in VOID:
            continue
        _, boilerplate, article = open_elements[-1]
        names = " ".join(filter(None, (x for m in ROLE.findall(markup["attrs"]) for x in m))) if markup["attrs"] else ""
        names = LAYOUT.sub("", names)
        if tag in BOILERPLATE and tag != "form" or tag == "header" and not article:
            boilerplate = 2
        elif tag == "form" or names and not BOILERPLATE_NAMES.isdisjoint(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())):
            boilerplate = boilerplate or int(tag not in ("html", "body", "article", "main"))
        if tag in ("article", "main"):
            # The page's own article makes a text container of what holds it, whatever its
            # name. Later ones may be comments or teasers.
            if boilerplate == 1 and (tag == "main" or not article_seen):
                boilerplate = 0
            article, article_seen = 1, True
        open_elements.append((tag, boilerplate, article))
    put(page[at:])
    end_block()
    return out


def features(found: list[Block]) -> list[tuple[float, ...]]:
    """What the tree looks at, per block; a missing neighbour has no words."""
    sizes = [(0, 0.0), *((b.words, b.link_density) for b in found), (0, 0.0)]
    return [(*sizes[i + 1], *sizes[i], *sizes[i + 2], b.boilerplate, b.article) for i, b in enumerate(found)]


def train_tree(rows: list[tuple[tuple[float, ...], int]], least: int = 1):
    """A binary decision tree that lowers the Gini impurity at each split: a
    label, or (feature, threshold, tree up to it, tree beyond it)."""
    ones = sum(label for _, label in rows)
    if ones in (0, len(rows)):
        return int(ones > 0)

    def impurity(side: list) -> float:
        p = sum(label for _, label in side) / len(side)
        return len(side) * p * (1 - p)

    best = None
    for f in range(len(rows[0][0])):
        values = sorted({x[f] for x, _ in rows})
        for a, b in zip(values, values[1:]):
            cut = (a + b) / 2
            sides = [r for r in rows if r[0][f] <= cut], [r for r in rows if r[0][f] > cut]
            if min(map(len, sides)) >= least and (best is None or (cost := sum(map(impurity, sides))) < best[0]):
                best = (sum(map(impurity, sides)), f, cut, sides)
    if best is None:
        return int(2 * ones >= len(rows))
    return best[1], best[2], train_tree(best[3][0], least), train_tree(best[3][1], least)


def labelled_blocks(table: str = LABELLED) -> list[tuple[tuple[float, ...], int]]:
    rows = [tuple(map(float, line.split())) for line in table.strip().splitlines()]
    return [(r[:-1], int(r[-1])) for r in rows]


def classify(tree, row: tuple[float, ...]) -> int:
    while isinstance(tree, tuple):
        tree = tree[2 if row[tree[0]] <= tree[1] else 3]
    return tree


def main_text(page: str | None, tree) -> str:
    found = blocks(page or "")
    return "\n".join(b.text for b, row in zip(found, features(found)) if classify(tree, row))


def extract_text(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) with their main ``text`` and its length
    ``n_chars`` in code points; one row per page."""
    tree = train_tree(labelled_blocks())
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, tree) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(run, schema)
