"""Removes passages that an earlier document has already.

A passage counts from ``WINDOW`` words on. Each window of that length picks
one of its shorter word runs, the one with the least hash, as its anchor; equal
windows pick equal anchors, wherever they stand, so documents that share a
passage meet at its anchors. The words of all windows that picked an anchor are its
surroundings. Where an earlier document has the same ones, all these windows are
repeated. Where they differ, the match is extended window by window. What a document
shares with one of a smaller id is dropped: overlapping windows merge into maximal repeats.

Only anchors are shuffled for all documents. Windows are for the first document of
each different surroundings of an anchor, so copies cost nothing there. A frequent anchor or window
leaves a task as one or two rows: what the task can decide alone is dealt by doc_id.

Null texts have no words. Rows without doc_id are neither cut nor compared; rows
that share a doc_id don't cut each other, and equal ones are cut alike. An empty
table gives an empty one. All columns are kept, whatever their names, but for
``n_words`` and ``n_removed``, which are written anew.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.words import BASE, hash_windows, hash_words, mix, split_words

#: Words of the shortest passage that counts, and of an anchor.
WINDOW, ANCHOR = 13, 5
#: The white space a text starts with, if any, then each word with what follows it.
PIECES = re.compile(rb"\A\s*|\S+\s*")
#: Marks of shuffled rows, see ``settle``.
REPEATED, COMPARE, SEEN = 1, 2, 3
SETTLED = "key long, around long, doc_id long, place long, mark byte"


def version(text: str | None) -> int:
    """Tells apart the texts of rows that share a doc_id."""
    return zlib.crc32((text or "").encode()) & 0xFFFF


def anchors(words: list[bytes], window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """The anchors that windows picked: their hashes, those of their surroundings,
    the first window of each and the number of windows."""
    hashes = hash_words(words)
    runs, windows = hash_windows(hashes, anchor), hash_windows(hashes, window)
    if not len(windows):
        return runs[:0], runs[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    picked = np.arange(len(windows)) + np.lib.stride_tricks.sliding_window_view(runs, window - anchor + 1).argmin(axis=1)
    first = np.flatnonzero(np.diff(picked, prepend=-1))
    count = np.diff(first, append=len(windows))
    weights = np.cumprod(np.full(window, BASE))  # so that the order of windows counts
    nth = np.arange(len(windows)) - np.repeat(first, count)
    return runs[picked[first]], mix(np.add.reduceat(windows * weights[nth], first)), first, count


def settle(key: np.ndarray, around: np.ndarray, doc_id: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Rows to shuffle by ``key``. What these rows show by themselves is marked
    REPEATED or COMPARE and dealt by doc_id instead; two rows marked SEEN then stand
    for a key with different surroundings."""
    mark = np.zeros(len(key), np.int8)
    order = np.lexsort((doc_id, around, key))
    k, a, d = key[order], around[order], doc_id[order]
    new_key = np.diff(k, prepend=~k[:1]) != 0
    new_around = new_key | (np.diff(a, prepend=~a[:1]) != 0)
    first = np.flatnonzero(new_around)
    repeated = d > d[first][np.cumsum(new_around) - 1]
    group = np.cumsum(new_key) - 1
    several = (np.bincount(group, new_around) > 1)[group]
    mark[order] = np.where(repeated, REPEATED, np.where(several, COMPARE, 0))
    ends = order[several & (new_key | np.append(new_key[1:], True))]  # the least and the greatest surroundings
    columns = [np.where(mark > 0, doc_id, key), around, doc_id, place, mark]
    seen = [key[ends], around[ends], doc_id[ends], place[ends], np.full(len(ends), SEEN, np.int8)]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(both)) for both in zip(columns, seen)], names=SETTLED.replace(",", "").split()[::2])


def judged(settled: DataFrame) -> DataFrame:
    """doc_id, ``place`` and ``mark`` of what is REPEATED or left to COMPARE."""
    free, met = F.col("mark") == 0, Window.partitionBy("key")
    everywhere = met.orderBy("around").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = F.when(free | (F.col("mark") == SEEN), F.col("around"))
    rows = settled.withColumn("several", F.min(known).over(everywhere) < F.max(known).over(everywhere))
    rows = rows.withColumn("least", F.min(F.when(free, F.col("doc_id"))).over(Window.partitionBy("key", "around")))
    mark = F.when(~free, F.col("mark")).when(F.col("least") < F.col("doc_id"), REPEATED).when(F.col("several"), COMPARE)
    return rows.select("doc_id", "place", mark.alias("mark")).where(F.col("mark").isin(REPEATED, COMPARE))


def seeds(documents: DataFrame) -> DataFrame:
    """The anchors of all documents, settled. A ``place`` packs the text's version,
    the first window and the number of windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                hashes, around, first, count = anchors(split_words(text))
                found.append((hashes.view(np.int64), around.view(np.int64), np.full(len(hashes), doc_id, np.int64), version(text) << 40 | first << 8 | count))
            if found:
                yield settle(*map(np.concatenate, zip(*found)))

    return documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SETTLED)


def windows(texts: DataFrame) -> DataFrame:
    """The single windows at the ``places`` of each text, settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, row, places in zip(batch["id"].to_pylist(), batch["row"], batch["places"]):
                text = row["text"].as_py()
                own, starts = version(text), window_numbers(places.values.to_numpy(), version(text))
                words = np.array(split_words(text), object)
                near = covered(starts, len(words))
                hashes = np.zeros(len(words), np.uint64)
                hashes[near] = hash_words(words[near])
                found.append((hash_windows(hashes, WINDOW)[starts].view(np.int64), np.full(len(starts), doc_id), own << 40 | starts << 8 | 1))
            if found:
                key, doc_id, place = map(np.concatenate, zip(*found))
                yield settle(key, np.zeros(len(key), np.int64), doc_id, place)

    return texts.mapInArrow(run, SETTLED)


def window_numbers(places: np.ndarray, own: int) -> np.ndarray:
    """The windows at those ``places`` that are of the text's ``own`` version."""
    places = places[places >> 40 == own]
    first, count = places >> 8 & 0xFFFFFFFF, places & 0xFF
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def covered(starts: np.ndarray, n_words: int) -> np.ndarray:
    """Which words lie in the windows that begin at ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return np.cumsum(edges)[:-1] > 0


def places_by_document(rows: DataFrame) -> DataFrame:
    """The places of each document together, no more than it has words."""
    return rows.groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_list("place").alias("places"))


def remove_repeats(documents: DataFrame, folder: str) -> DataFrame:
    """``documents`` with what is left of each ``text``, and with ``n_words`` and
    ``n_removed``. A word is cut with the white space after it; all else stays
    as it was, so texts without repeats don't change. What the anchors show is
    written to the shared ``folder``."""
    judged(seeds(documents)).write.parquet(f"{folder}/anchors")
    found = documents.sparkSession.read.schema("doc_id long, place long, mark int").parquet(f"{folder}/anchors")
    # Rows are dealt by doc_id once and used twice. That needs one key that is
    # never null, so rows without doc_id get a hash; the cut leaves them out.
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", F.lit("no doc_id")))
    rows = documents.select(key.alias("id"), F.struct(*documents.columns).alias("row"))
    compared = places_by_document(found.where(F.col("mark") == COMPARE))
    extended = judged(windows(rows.join(compared, rows["id"] == compared["found_in"])))
    repeated = places_by_document(found.where(F.col("mark") == REPEATED).unionByName(extended))

    @F.pandas_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def cut(texts: pd.Series, nameless: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        done = []
        for text, no_id, places in zip(texts, nameless, repeated):
            n_words, n_removed = len(split_words(text)), 0
            if places is not None and not no_id:
                gone = covered(window_numbers(places, version(text)), n_words)
                n_removed = int(gone.sum())
            if n_removed:
                indent, *words = PIECES.findall(text.encode())
                text = (indent + b"".join(w for w, g in zip(words, gone) if not g)).decode()
            done.append((text, n_words, n_removed))
        return pd.DataFrame(done, columns=["text", "n_words", "n_removed"])

    joined = rows.join(repeated, rows["id"] == repeated["found_in"], "left")
    done = joined.select("row", cut("row.text", F.col("row.doc_id").isNull(), "places").alias("cut"))
    kept = [F.col("cut.text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c not in ("n_words", "n_removed")]
    return done.select(*kept, "cut.n_words", "cut.n_removed")
