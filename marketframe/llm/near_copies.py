"""Joins documents whose sets of word shingles are nearly equal.

The method is PartEnum. Two sets with a Jaccard similarity of at least 4/5
differ in at most a quarter of the smaller one's elements. So the domain of
shingles is cut into more parts than that, and similar sets of a size band
must agree on whole parts: what a set holds of one part is a signature, and
each set gives as many as could be spoilt, and one more. Parts that hold the
most shingles outside a list of frequent ones go first. That order is the same
for all sets, so similar ones still share a signature, while a phrase that many
texts use makes none by itself.

Sets that share a signature are compared exactly, but not all with all. Each
group is first compared with one of its members, which joins most true groups at
once. What is then still apart is compared with the group's most typical member,
the one with the fewest shingles of its own. How far sets x and y are from that
member c, and how many shingles nobody else has, bounds how near they can be: they
differ in at least ``far(x) - (far(y) - 2 * own(y))`` shingles, as those that only
y has make y differ from both c and x. Only pairs that these bounds leave open are
compared. No true link is lost.

Shingles are 64-bit hashes of five lower-case words; a shorter text is one
shingle. Null and empty texts have none and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.components import connected_components
from marketframe.llm.words import hash_windows, hash_words, lower_words, mix

SHINGLE = 5
#: Sets are similar when LINK[1] * common >= LINK[0] * all.
LINK = (4, 5)
#: Parts for each shingle that may differ.
SLACK = 1.3
#: Largest and smallest set of a size band, as a ratio.
BAND = 2.0
#: Documents searched for frequent shingles, and how many of them must use one.
FREQUENT_SAMPLE, FREQUENT = 20_000, 20


def shingles(text: str | None) -> np.ndarray:
    """The text's distinct shingles, sorted."""
    words = lower_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(hash_windows(hash_words(words), min(SHINGLE, len(words))))


def set_id(found: np.ndarray) -> int:
    """A number for the set as a whole: equal sets have equal ids."""
    return int(mix(np.array([mix(found).sum(dtype=np.uint64) + np.uint64(len(found))]))[0].view(np.int64)) if len(found) else 0


def bands(size: int) -> list[int]:
    """The size bands a set belongs to: its own, and the next one if a similar
    set may be that large. A band is named by its number."""
    own = int(np.floor(np.log(size) / np.log(BAND) + 1e-9))
    reach = size * LINK[1] / LINK[0]
    return [own, own + 1] if reach >= BAND ** (own + 1) else [own]


def signatures(found: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The set's signatures in each of its bands."""
    size, out = len(found), []
    spoilt = size // 4  # shingles in which a similar set may differ
    if not spoilt:  # of so small a set only equal ones are similar
        return np.zeros(0, np.uint64)
    rare = np.ones(size, bool) if not len(frequent) else frequent[np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)] != found
    for band in bands(size):
        largest = int(np.ceil(BAND ** (band + 1)))
        parts = max(int(SLACK * (largest // 4)), largest // 4 + 1)
        part = (mix(found + np.uint64(band)) % np.uint64(parts)).astype(np.int64)
        counts = np.bincount(part, minlength=parts)
        telling = np.bincount(part, weights=rare, minlength=parts)
        values = np.zeros(parts, np.uint64)
        np.add.at(values, part, mix(found))
        names = mix(values * np.uint64(31) + np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B1) + np.uint64(band))
        held = np.flatnonzero(counts)
        order = held[np.lexsort((names[held], -counts[held], -telling[held]))]
        out.append(names[order[: spoilt + 1]])
        if len(held) <= spoilt:  # then similar sets may agree on empty parts alone
            out.append(names[counts == 0])
    return np.concatenate(out)


def frequent_shingles(documents: DataFrame) -> np.ndarray:
    """Shingles that many documents of a bounded sample use. They only decide
    which signatures go first, never what is found."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"shingle": np.concatenate([shingles(t) for t in batch["text"]] or [np.zeros(0, np.uint64)]).view(np.int64)})

    ids = documents.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(FREQUENT_SAMPLE)
    sample = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    counts = sample.mapInPandas(run, "shingle long").groupBy("shingle").count().where(F.col("count") >= FREQUENT)
    return np.sort(counts.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def describe(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per document: doc_id, n_shingles, set_id, and its signatures, unless it has
    no doc_id or the same task has met an equal set of one that has."""
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long, signatures array<long>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: set[int] = set()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text)
                own = set_id(found)
                if own in met or not len(found) or pd.isna(doc_id):
                    rows.append((doc_id, len(found), own, None))
                    continue
                met.add(own)
                rows.append((doc_id, len(found), own, signatures(found, frequent).view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "signatures"])

    return documents.select("doc_id", "text").mapInPandas(run, schema)


def read_sets(wanted: DataFrame, documents: DataFrame, described: DataFrame) -> DataFrame:
    """set_id and ``shingles`` (packed) of the ``wanted`` set_ids, each read from
    the text of one of its documents."""
    holders = described.where("doc_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(wanted.distinct(), "set_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({"set_id": [set_id(f) for f in found], "shingles": [f.tobytes() for f in found]})

    texts = documents.select("doc_id", "text").join(holders, "doc_id").select("text")
    return texts.mapInPandas(run, "set_id long, shingles binary").dropDuplicates(["set_id"])


@F.pandas_udf(T.LongType())
def _difference(left: pd.Series, right: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(left, right):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        out.append(len(x) + len(y) - 2 * len(np.intersect1d(x, y, assume_unique=True)))
    return pd.Series(out, dtype="int64")


def within(differing: Column, sizes: Column) -> Column:
    """Whether sets that differ in so many shingles, and have ``sizes`` together,
    are similar."""
    return differing * (LINK[0] + LINK[1]) <= sizes * (LINK[1] - LINK[0])


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a and b, set ids) with ``far``, the number of shingles that one
    of the two has alone, and whether they are ``similar``."""
    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    other = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(one, "a").join(other, "b")
    measured = both.select("a", "b", _difference("left", "right").alias("far"), ((F.length("left") + F.length("right")) / 8).alias("sizes"))
    return measured.select("a", "b", "far", within(F.col("far"), F.col("sizes")).alias("similar"))


def own_shingles(sets: DataFrame) -> DataFrame:
    """Per set_id, in how many shingles (``own``) it differs from all other
    ``sets``. Sets without any are left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.frombuffer(s, np.int64) for s in batch["shingles"]]
            if found:
                yield pd.DataFrame({"set_id": np.repeat(batch["set_id"].to_numpy(), [len(f) for f in found]), "shingle": np.concatenate(found)})

    holders = sets.mapInPandas(run, "set_id long, shingle long").groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
    return holders.where("set_id = last").groupBy("set_id").agg(F.count("*").alias("own"))


def open_pairs(placed: DataFrame) -> DataFrame:
    """Pairs of sets (a < b) of one pivot but different components that may be
    similar, judged by how ``far`` each is from the ``pivot`` and how many shingles
    are its ``own``."""
    placed = placed.withColumn("shift", F.col("far") - 2 * F.col("own"))
    group = placed.groupBy("pivot").agg(F.max("shift").alias("reach"), F.max("size").alias("largest"), F.max(F.when(F.col("set_id") == F.col("pivot"), F.col("component"))).alias("centre"))
    # Of two sets in different components, one at least is not in the pivot's. The
    # pivot itself has been compared with all of them.
    sizes = F.col("size") + F.least(F.col("size") * LINK[1] / LINK[0], F.col("largest"))
    seeking = placed.join(group, "pivot").where((F.col("component") != F.col("centre")) & within(F.col("far") - F.col("reach"), sizes) & within(F.col("own"), sizes))
    x, y = seeking.alias("x"), placed.where("set_id != pivot").alias("y")
    sizes = F.col("x.size") + F.col("y.size")
    may_link = (
        within(F.abs(F.col("x.size") - F.col("y.size")), sizes)
        & within(F.col("x.own") + F.col("y.own"), sizes)
        & within(F.col("x.far") - F.col("y.shift"), sizes)
        & within(F.col("y.far") - F.col("x.shift"), sizes)
    )
    met = x.join(y, (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.component") != F.col("y.component")) & may_link)
    return met.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def components(documents: DataFrame, folder: str) -> DataFrame:
    """Per document: doc_id, ``n_shingles`` and ``component_id``, the smallest
    doc_id reachable by links, its own included. Rows without doc_id link with
    nothing. Intermediate tables go to the shared ``folder``."""
    spark = documents.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    described = stored(describe(documents, frequent_shingles(documents)), "described")
    signed = described.where("doc_id IS NOT NULL AND signatures IS NOT NULL").select("set_id", F.col("n_shingles").cast("int").alias("size"), F.explode("signatures").alias("signature"))
    group = Window.partitionBy("signature")
    shared = stored(signed.withColumn("first", F.min("set_id").over(group)).withColumn("last", F.max("set_id").over(group)).where("first < last").select("signature", "set_id", "size", "first").distinct(), "shared")

    # Each group against its first member.
    pairs = stored(shared.where("set_id != first").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct(), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
    links = stored(compare(pairs, read_sets(ends, documents, described)).where("similar").select("a", "b"), "links")
    joined = connected_components(links, f"{folder}/joined")

    def still_apart(members: DataFrame, key: str) -> DataFrame:
        """``members`` of groups (rows of one ``key``) with several components."""
        group = Window.partitionBy(key)
        labelled = members.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        return labelled.withColumn("low", F.min("component").over(group)).withColumn("high", F.max("component").over(group)).where("low < high").drop("low", "high")

    # Then what is still apart against the most typical member.
    apart = stored(still_apart(shared.drop("first"), "signature").drop("component"), "apart")
    sets = stored(read_sets(apart.select("set_id"), documents, described), "sets")
    members = apart.join(own_shingles(sets), "set_id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    pivots = members.groupBy("signature").agg(F.min_by("set_id", F.struct(F.col("own") / F.col("size"), "set_id")).alias("pivot"))
    # Signatures of one pivot are one group from here on, so that pairs meet once.
    members = stored(members.join(pivots, "signature").select("pivot", "set_id", "size", "own").distinct(), "members")
    distances = stored(compare(members.where("set_id != pivot").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")), sets), "distances")
    links = stored(links.unionAll(distances.where("similar").select("a", "b")), "more_links")
    joined = connected_components(links, f"{folder}/more_joined")

    # Then the pairs that may be similar in spite of their distances from it.
    known_far = distances.select(F.col("a").alias("pivot"), F.col("b").alias("set_id"), "far")
    placed = stored(still_apart(members, "pivot").join(known_far, ["pivot", "set_id"], "left").withColumn("far", F.coalesce("far", F.lit(0))), "placed")
    rest = stored(compare(open_pairs(placed), sets).where("similar").select("a", "b"), "rest")
    if not rest.isEmpty():
        joined = connected_components(stored(links.unionAll(rest), "all_links"), f"{folder}/all_joined")

    known = described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    known = known.join(joined, known["set_id"] == joined["node"], "left").select("set_id", "least", F.coalesce("component", "set_id").alias("component"))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    answer = known.join(least, "component").select("set_id", "component_id")
    rows = described.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_id")).alias("set_id"))
    return rows.join(answer, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
