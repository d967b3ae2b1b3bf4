"""Finds test items that leaked into documents, allowing for some edits.

Texts are compared as lower-case words. With a budget of k edited words, an
item is split into k+1 pieces: whatever the edits, one piece survives whole.
An automaton finds exact piece hits in a document, and Myers' bit-parallel
distance checks the words around each hit. Items are matched in blocks of
bounded size, so neither the documents nor the items are ever joined in full.

Null and empty texts match nothing. Items of fewer than ``min_words`` words
are ordinary phrases and are not searched. Repeated rows are each reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"\w+")
#: Edited words allowed for each word of an item.
EDIT_RATE = 0.1
MIN_WORDS = 8
#: Items searched in one pass over the documents.
BLOCK = 20_000


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class Pattern:
    """One item as bit masks: bit i of ``masks[w]`` says that word i is w."""

    def __init__(self, item: list[str]):
        self.size = len(item)
        self.masks: dict[str, int] = {}
        for i, w in enumerate(item):
            self.masks[w] = self.masks.get(w, 0) | 1 << i

    def best_end(self, text: list[str]) -> tuple[int, int]:
        """The least edit distance of the item to any part of ``text``, and
        where the first such part ends (exclusive)."""
        full, top = (1 << self.size) - 1, 1 << (self.size - 1)
        up, down, score = full, 0, self.size
        best = (score, 0)
        for end, w in enumerate(text, 1):
            same = self.masks.get(w, 0)
            carry = (((same & up) + up) ^ up) | same | down
            rise, fall = (down | ~(carry | up)) & full, up & carry
            if rise & top:
                score += 1
            elif fall & top:
                score -= 1
            rise, fall = rise << 1 & full, fall << 1 & full  # a match may start anywhere, so row 0 stays 0
            vertical = same | down
            up, down = (fall | ~(vertical | rise)) & full, rise & vertical
            if score < best[0]:
                best = (score, end)
        return best


class Matcher:
    """All items of one block, searched together."""

    def __init__(self, items: list[tuple[int, list[str]]], edit_rate: float):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (item_id, item) in enumerate(items):
            budget = int(len(item) * edit_rate)
            self.items.append((item_id, len(item), budget, Pattern(item), Pattern(item[::-1])))
            cuts = [i * len(item) // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(" " + " ".join(item[a:b]) + " ", []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """For each leaked item: its id, the least distance, and the words
        [start, end) of the document that come closest."""
        found: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, int] = {}
        doc = words(text)
        line = " " + " ".join(doc) + " "
        at, n_before = 0, 0  # words that start before the character ``at``
        for last, (size, owners) in self.automaton.iter(line):
            hit = last + 1 - size
            if hit < at:
                n_before -= line.count(" ", hit, at)
            else:
                n_before += line.count(" ", at, hit)
            at = hit
            for n, offset in owners:
                item_id, length, budget, forward, backward = self.items[n]
                start = max(0, n_before - offset - budget)
                if tried.get(n, -1) == start:
                    continue
                tried[n] = start
                near = doc[start : n_before - offset + length + budget]
                distance, end = forward.best_end(near)
                if distance <= budget and (n not in found or distance < found[n][0]):
                    _, back = backward.best_end(near[:end][::-1])
                    found[n] = (distance, start + end - back, start + end)
        for n, match in found.items():
            yield self.items[n][0], *match


def find_leaks(documents: DataFrame, items: DataFrame, edit_rate: float = EDIT_RATE, min_words: int = MIN_WORDS, block: int = BLOCK) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``,
    ``distance`` in words, and the document's closest words ``start_word`` to
    ``end_word`` (exclusive). ``items`` has item_id and text; ``documents``
    has doc_id and text. Each block of ``block`` items costs one pass."""
    spark = documents.sparkSession
    schema = T.StructType(
        [documents.schema["doc_id"], items.schema["item_id"]]
        + [T.StructField(c, T.IntegerType()) for c in ("distance", "start_word", "end_word")]
    )
    blocks = max(1, -(-items.count() // block))
    found = []
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).select("item_id", "text").toLocalIterator()
        cut = [(r.item_id, w) for r in rows if len(w := words(r.text)) >= min_words]
        shared = spark.sparkContext.broadcast(cut)

        def run(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            matcher = Matcher(shared.value, edit_rate)
            for batch in batches:
                rows = [(d, *m) for d, text in zip(batch["doc_id"], batch["text"]) for m in (matcher.find(text) if shared.value else ())]
                yield pd.DataFrame(rows, columns=schema.names)

        found.append(documents.select("doc_id", "text").mapInPandas(run, schema))
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def drop_leaked(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold none of ``items``; all columns are kept. A row
    without doc_id can't be told apart by its id and stays."""
    leaked = find_leaks(documents, items, **options).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(*documents.columns)
