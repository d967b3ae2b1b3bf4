"""Ranks documents for queries over bit-sliced Bloom signatures.

Documents are taken in blocks. A block has a bit matrix with a column for each document;
a term sets the bits of its rows. Ands of a query term's rows say which
documents may hold it: never too few, sometimes too many. Terms that occur several
times are set again at higher levels. Summed with the weights of the terms, the
levels bound each document's score from above. A document is left out only if the bound is below
a score that enough documents of the task have already; all others are scored exactly.

A term is a run of letters, digits and characters beyond ASCII, with A-Z in lower
case. Weights fall with the number of documents that hold a term, and scores with the
document's length against the mean. Null and empty texts have no terms and match
nothing; documents without doc_id are not ranked, rows that share one are ranked each.
An empty table on either side gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.words import hash_words, mix

#: Documents in a block, bits a distinct term of its longest document gets, and rows a term sets.
BLOCK, BITS, ROWS = 1024, 8, 3
#: Bits of the largest matrix; blocks of long documents are halved until theirs fits.
CELLS = 1 << 26
#: Occurrences from which a term is set at each level.
LEVELS = (1, 2, 4)
#: Queries per pass over the documents.
QUERIES = 1000

_SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_CASE = bytes.maketrans(_SEPARATORS + bytes(range(0x41, 0x5B)), b" " * len(_SEPARATORS) + bytes(range(0x61, 0x7B)))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_CASE).split()


def term_statistics(documents: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """The number of documents with terms, of all terms, and of the documents that
    hold each ``wanted`` term."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total, found = 0, 0, Counter()
        for batch in batches:
            for text in batch["text"]:
                words = terms(text)
                held, total = held + bool(words), total + len(words)
                found.update(wanted.intersection(words))
        rows = [(None, held, total), *((term, n, 0) for term, n in found.items())]
        yield pd.DataFrame(rows, columns=["term", "n", "total"])

    counted = documents.select("text").mapInPandas(run, "term binary, n long, total long")
    rows = counted.groupBy("term").agg(F.sum("n"), F.sum("total")).collect()
    found = {None if r[0] is None else bytes(r[0]): r[1:] for r in rows}
    held, total = found.pop(None, (0, 0))
    return held, total, {term: n for term, (n, _) in found.items()}


def term_score(tf: np.ndarray | int, length_factor: np.ndarray) -> np.ndarray:
    """What an occurrence count adds, per weight, in whole numbers."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * length_factor)


class Queries:
    """Queries with their terms' hashes and weights, ready to rank blocks of documents."""

    def __init__(self, queries: list[tuple[object, Counter]], weights: dict[bytes, int], n_documents: int, n_terms: int, top: int):
        self.vocabulary = sorted(weights)
        place = {term: i for i, term in enumerate(self.vocabulary)}
        self.hashes = hash_words(self.vocabulary)
        self.queries = []
        for query_id, words in queries:
            held = sorted(place[w] for w in words if w in place)
            weight = np.array([weights[self.vocabulary[i]] * words[self.vocabulary[i]] for i in held], np.int64)
            self.queries.append((query_id, np.array(held, np.int64), weight))
        self.n_documents, self.n_terms, self.top = n_documents, n_terms, top
        self.best = [[] for _ in self.queries]  # heaps of (score, -doc_id)

    def levels(self, hashes: np.ndarray, counts: np.ndarray, columns: np.ndarray, n_columns: int) -> Iterator[np.ndarray]:
        """For each level, which documents (columns) may hold which term of the vocabulary
        that often."""
        longest = int(np.bincount(columns).max())
        n_rows = np.uint64(1 << max(6, (BITS * longest - 1).bit_length()))
        for level, least in enumerate(LEVELS):
            often = counts >= least
            maybe = None
            # Rows of one term come from its hash, mixed anew for each level and row.
            stored, wanted = hashes[often] + np.uint64(level), self.hashes + np.uint64(level)
            for _ in range(ROWS):
                stored, wanted = mix(stored), mix(wanted)
                slices = np.zeros((int(n_rows), n_columns), bool)
                slices[(stored % n_rows).astype(np.int64), columns[often]] = True
                packed = np.packbits(slices, axis=1)[(wanted % n_rows).astype(np.int64)]
                maybe = packed if maybe is None else maybe & packed
            yield np.unpackbits(maybe, axis=1, count=n_columns)

    def add(self, block: list[tuple[int, list[bytes]]]) -> None:
        """Rank a block of documents, given as doc_id and terms."""
        sizes = np.array([len(words) for _, words in block])
        if len(block) > 1 and BITS * int(sizes.max()) * len(block) > CELLS:
            self.add(block[: len(block) // 2])
            self.add(block[len(block) // 2 :])
            return
        ids = np.array([doc_id for doc_id, _ in block], np.int64)
        hashed = hash_words([w for _, words in block for w in words])
        columns = np.repeat(np.arange(len(block)), sizes)
        order = np.lexsort((hashed, columns))
        hashed, columns = hashed[order], columns[order]
        first = np.flatnonzero((np.diff(columns, prepend=-1) != 0) | (np.diff(hashed, prepend=~hashed[:1]) != 0))
        counts = np.diff(first, append=len(hashed))
        hashed, columns = hashed[first], columns[first]
        starts = np.searchsorted(columns, np.arange(len(block) + 1))
        factor = 75 + 25 * sizes * self.n_documents // self.n_terms
        # A level adds the difference to the highest score of the counts it stands for.
        upto = [term_score(least - 1, factor) for least in LEVELS[1:]] + [np.full(len(block), 1_000_000)]
        gains = np.diff(np.array(upto), axis=0, prepend=0)
        maybe = [m.astype(np.float32) for m in self.levels(hashed, counts, columns, len(block))]
        for (query_id, held, weight), best in zip(self.queries, self.best):
            if not len(held):
                continue
            bound = sum(gain * (weight.astype(np.float64) @ m[held]) for gain, m in zip(gains, maybe))
            for column in np.argsort(-bound, kind="stable"):
                if bound[column] <= 0 or len(best) == self.top and bound[column] < best[0][0]:
                    break
                own = hashed[starts[column] : starts[column + 1]]
                at = np.minimum(np.searchsorted(own, self.hashes[held]), len(own) - 1)
                tf = np.where(own[at] == self.hashes[held], counts[starts[column] + at], 0)
                score = int((weight * term_score(tf, factor[column])).sum())
                if score > 0:
                    (heapq.heappush if len(best) < self.top else heapq.heappushpop)(best, (score, -int(ids[column])))

    def results(self) -> list[tuple]:
        return [(query_id, -doc_id, score) for (query_id, _, _), best in zip(self.queries, self.best) for score, doc_id in best]


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = 20, per_pass: int = QUERIES) -> DataFrame:
    """The ``top`` documents for each query (item_id and text): item_id, ``rank`` from 1,
    doc_id and score, ties by ascending doc_id. Queries go to the executors in blocks of
    ``per_pass``, and each block costs two passes over the documents."""
    schema = T.StructType([queries.schema["item_id"], T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    passes, results = max(1, -(-queries.count() // per_pass)), []
    for number in range(passes):
        part = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        asked = [(r["item_id"], Counter(terms(r["text"]))) for r in part.select("item_id", "text").toLocalIterator()]
        n_documents, n_terms, held = term_statistics(documents, {term for _, words in asked for term in words})
        weights = {term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for term, n in held.items()}

        def run(batches: Iterator[pd.DataFrame], asked=asked, weights=weights, n_documents=n_documents, n_terms=n_terms) -> Iterator[pd.DataFrame]:
            ranked = Queries(asked, weights, n_documents, n_terms, top)
            for batch in batches:
                # Documents of like length share a block, as the longest one sets its size.
                batch = batch.iloc[np.argsort(batch["text"].str.len().fillna(0).to_numpy(), kind="stable")]
                for start in range(0, len(batch), BLOCK):
                    rows = batch.iloc[start : start + BLOCK]
                    block = [(doc_id, words) for doc_id, text in zip(rows["doc_id"], rows["text"]) if (words := terms(text))]
                    if block and weights:
                        ranked.add(block)
            yield pd.DataFrame(ranked.results(), columns=schema.names)

        texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
        results.append(texts.mapInPandas(run, schema))
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
