"""Approximate nearest neighbours by cosine, over balanced posting lists.

Vectors are grouped around centroids, and a vector near the border between
clusters is listed with each of them. A query finds its nearest centroids by
walking an in-memory graph that links each centroid to those around it, and
reads the lists of all centroids that are not much farther than the nearest, and
more if those hold too few vectors.
Within the lists read, cosines are exact, in double precision.

The centroids come from a bounded sample, and clusters are split until none is
much larger than the others; every vector is listed. Lists are cut into shards
of bounded size, and the queries of a list into blocks, so equal vectors, which
no clustering can part, don't end up in one task.

Vectors that are null or zero, or hold null or non-finite components, take no
part. Rows that share a vec_id are one candidate, with the best of their cosines,
and none for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors from which centroids are made, at most, and vectors a centroid.
SAMPLE, PER_CENTROID = 40_000, 60
#: Links of each centroid, and centroids a walk keeps in view.
LINKS, VIEW = 32, 128
#: A vector is listed with at most so many centroids whose distance is within
#: this factor of the nearest one's.
COPIES, BORDER = 6, 1.2
#: A query reads at most so many lists, within this factor.
LISTS, REACH = 64, 2.0
#: Vectors in a shard of a list, and queries in a block, on average.
SHARD = 4_000


class Centroids(NamedTuple):
    at: np.ndarray  # unit vectors
    links: np.ndarray  # for each centroid, the numbers of those around it
    starts: np.ndarray  # where walks begin
    members: np.ndarray  # vectors of the sample that are nearest to each

    def walk(self, queries: np.ndarray, lists: int, factor: float, enough: int = 0) -> list[np.ndarray]:
        """For each query, the centroids nearest to it, nearest first, whose
        distance is within ``factor`` of the nearest one's; at most ``lists``. Farther
        ones follow until all have ``enough`` members."""
        view = min(VIEW, len(self.at))
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.at)), bool)
        near = np.broadcast_to(self.starts, (len(queries), len(self.starts)))
        seen[rows, near] = True
        score = queries @ self.at[self.starts].T
        done = np.zeros(near.shape, bool)
        while True:
            # Of the centroids in view, each query follows the nearest one not followed yet.
            best = np.where(done, -np.inf, score).argmax(axis=1)[:, None]
            if done[rows, best].all():
                break
            done = done.copy()
            done[rows, best] = True
            new = self.links[near[rows, best][:, 0]]
            gained = np.einsum("qd,qkd->qk", queries, self.at[new])
            gained[seen[rows, new]] = -np.inf
            seen[rows, new] = True
            near, score, done = np.hstack([near, new]), np.hstack([score, gained]), np.hstack([done, np.isneginf(gained)])
            keep = np.argsort(-score, axis=1, kind="stable")[:, :view]
            near, score, done = near[rows, keep], score[rows, keep], done[rows, keep]
        distance = np.sqrt(np.maximum(2 - 2 * score, 0))
        within = (distance <= factor * distance[:, :1] + 1e-6) & (np.arange(score.shape[1]) < lists)
        held = np.cumsum(self.members[near], axis=1) - self.members[near]
        within = (within | (held < enough)) & np.isfinite(score)
        return [n[w] for n, w in zip(near, within)]


def unit(vectors) -> np.ndarray:
    found = np.stack([np.asarray(v, np.float64) for v in vectors])
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def split_evenly(points: np.ndarray, size: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Centroids of ``points``, split in two along their widest spread until no
    part holds more than ``size`` of them."""
    if len(points) <= size:
        return [points.mean(axis=0)]
    way = points - points.mean(axis=0)
    axis = rng.standard_normal(points.shape[1])
    for _ in range(8):
        axis = way.T @ (way @ axis)
        length = np.linalg.norm(axis)
        if length < 1e-12:  # equal vectors
            return [points[0]]
        axis /= length
    side = way @ axis
    order = np.argsort(side, kind="stable")
    half = len(points) // 2
    return split_evenly(points[order[:half]], size, rng) + split_evenly(points[order[half:]], size, rng)


def make_centroids(sample: np.ndarray, per_centroid: int = PER_CENTROID) -> Centroids:
    at = np.array(split_evenly(sample, per_centroid, np.random.default_rng(0)))
    assign = lambda: np.concatenate([(part @ at.T).argmax(axis=1) for part in np.array_split(sample, 1 + len(sample) // 4096)])
    for _ in range(3):  # let them settle in the middle of what is nearest to them
        nearest = assign()
        total = np.zeros_like(at)
        np.add.at(total, nearest, sample)
        at = np.where(np.bincount(nearest, minlength=len(at))[:, None] > 0, total, at)
        at = at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-12)
    alike = at @ at.T
    np.fill_diagonal(alike, -np.inf)
    links = np.argsort(-alike, axis=1)[:, : min(LINKS, max(len(at) - 1, 1))]
    far = np.random.default_rng(1).integers(0, len(at), (len(at), 4))  # a few long links keep the graph in one piece
    return Centroids(at, np.hstack([links, far]), np.unique(np.linspace(0, len(at) - 1, 16).astype(int)), np.bincount(assign(), minlength=len(at)))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding, as doubles, of the vectors that can be compared."""
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return doubles.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def list_vectors(vectors: DataFrame, centroids: Centroids, lists: int, factor: float, enough: int = 0) -> DataFrame:
    """A row for each list that a vector belongs to, or that a query reads."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for from_row in range(0, len(batch), 1024):
                part = batch.iloc[from_row : from_row + 1024]
                near = centroids.walk(unit(part["embedding"]), lists, factor, enough)
                yield part.loc[part.index.repeat([len(n) for n in near])].assign(list=np.concatenate(near).astype(np.int32))

    return vectors.select("vec_id", "embedding").mapInPandas(run, "vec_id long, embedding array<double>, list int")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, sample: int = SAMPLE) -> DataFrame:
    """For each of ``queries`` its ``k`` nearest ``vectors`` found: query_id,
    rank (from 1), vec_id and score, the cosine. Ties go to the smaller vec_id.
    Both inputs have vec_id and embedding; a query never finds its own id."""
    vectors, queries = usable(vectors), usable(queries)
    few = vectors.orderBy(F.xxhash64("vec_id")).limit(sample).select("embedding").toPandas()["embedding"]
    schema = "query_id long, vec_id long, score double"
    if not len(few):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centroids = make_centroids(unit(few))
    listed = list_vectors(vectors, centroids, COPIES, BORDER)
    asked = list_vectors(queries, centroids, LISTS, REACH, k + 1)

    # Large lists are cut into shards, and their queries into blocks: every block meets every shard.
    sizes = listed.groupBy("list").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    blocks = asked.groupBy("list").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("blocks"))
    grid = F.broadcast(sizes.join(blocks, "list"))  # a row per centroid at most
    pick = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(grid, "list").select("list", every("shards").alias("shard"), pick("blocks").alias("block"), F.col("vec_id"), "embedding")
    right = listed.join(grid, "list").select("list", pick("shards").alias("shard"), every("blocks").alias("block"), F.col("vec_id"), "embedding")

    def compare(ask: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        if not len(ask) or not len(have):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        have = have.sort_values("vec_id")
        points = unit(have["embedding"])
        ids, first = np.unique(have["vec_id"].to_numpy(), return_index=True)
        out = []
        for q, v in zip(ask["vec_id"], unit(ask["embedding"])):
            score = np.where(ids == q, -np.inf, np.maximum.reduceat(points @ v, first))
            edge = np.partition(score, -min(k, len(score)))[-min(k, len(score))]
            at = np.flatnonzero(score >= edge - 1e-12)
            at = at[np.lexsort((ids[at], -score[at].round(12)))][:k]
            out += [(q, ids[i], score[i]) for i in at if np.isfinite(score[i])]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    cells = ["list", "shard", "block"]
    found = left.groupBy(cells).cogroup(right.groupBy(cells)).applyInPandas(compare, schema)
    # A vector of several lists is found several times, always with the same score.
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = once.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.round("score", 12)).alias("far"), "vec_id", "score"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
