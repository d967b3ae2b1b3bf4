"""Mixes sources to target weights by entropy balancing.

Each document gets a rate, how often the mix takes it. Rates stay as close to 1 as
they can, by relative entropy, while the words taken of each source meet its target.
The optimum tilts them exponentially, ``exp(tilt * size)`` with one tilt per source,
at most ``MOST``. The tilts solve a convex dual by Newton steps, each one
aggregate over the distinct sizes of each source. Rates are then rounded into copies,
from long documents to short ones, and each size makes up for what the last one missed.

Sources weigh ``WEIGHTS``, repeating, in code-point order with NULL last, and share all
words. What a target exceeds ``MOST`` times its source's size is shared again.

Null and empty texts have size 0 and are never taken. Rows without doc_id count like
others; which rows of one size get an extra copy depends on their hashed doc_id, and
equal rows may differ in it. An empty table gives an empty one.
"""

from __future__ import annotations


import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
#: The most copies of a document.
MOST = 3
#: Newton steps stop at this relative distance from every target.
TOLERANCE, STEPS = 1e-4, 40
#: Hash ranges in which documents of one size are ranked.
RANGES = 1024


def kept(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the shared ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_sources(sizes: DataFrame, folder: str) -> DataFrame:
    """source, source_size and its ``number`` in code-point order, NULL last. Sorted
    partitions count their own rows; only their totals meet on the driver."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.monotonically_increasing_id()  # partition and row in it
    placed = kept(totals.orderBy(F.col("source").asc_nulls_last()).withColumn("place", place), f"{folder}/sources")
    part, offsets, before = F.shiftright("place", 33), [], 0
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((row["part"], before))
        before += row["count"]
    offsets = sizes.sparkSession.createDataFrame(offsets, "part long, before long")
    rows = placed.withColumn("part", part).join(offsets, "part")
    return rows.select("source", "source_size", (F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("number"))


def with_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sources`` with the ``target`` of each: its share of all words by weight. A source
    at its limit leaves the rest to the others, until none is above."""
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    limit, share = MOST * F.col("source_size"), 0.0
    while True:
        above = F.lit(share) * weight > limit
        row = sources.agg(F.sum("source_size"), F.sum(F.when(above, limit)), F.sum(F.when(~above, weight))).first()
        rest = (row[0] or 0) - (row[1] or 0)
        if not row[2] or rest / row[2] <= share:
            return sources.withColumn("target", F.least(limit.cast("double"), F.lit(share) * weight))
        share = rest / row[2]


def balance(groups: DataFrame, sources: DataFrame, folder: str) -> DataFrame:
    """number and ``tilt`` of each source below its limit. ``groups`` has number, size
    and the ``count`` of documents."""
    mean = groups.groupBy("number").agg((F.sum(F.col("size") * F.col("count")) / F.sum("count")).alias("mean"))
    nothing = F.lit(None).cast("double")
    state = sources.where((F.col("target") > 0) & (F.col("target") < MOST * F.col("source_size"))).join(mean, "number")
    state = state.select("number", "target", "mean", F.lit(0.0).alias("tilt"), nothing.alias("low"), nothing.alias("high"), F.lit(False).alias("met"))
    for step in range(STEPS):
        state = kept(state, f"{folder}/tilts-{step}")
        if state.where("NOT met").isEmpty():
            break
        rate = tilted_rate(F.col("tilt"), F.col("mean"))
        words = F.col("count") * F.col("size") * rate
        slope = F.when(rate < MOST, words * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = groups.join(state, "number").groupBy("number").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        at = state.join(sums, "number").withColumn("short", F.col("words") < F.col("target"))
        low, high = F.when(F.col("short"), F.col("tilt")).otherwise(F.col("low")), F.when(F.col("short"), F.col("high")).otherwise(F.col("tilt"))
        at = at.withColumns({"low": low, "high": high})
        # A Newton step on the logarithm of the words, which is almost a line; a step out of
        # the known bounds is replaced by their middle.
        newton = F.col("tilt") + F.try_divide(F.log(F.col("target") / F.col("words")) * F.col("words"), F.col("slope"))
        outside = newton.isNull() | F.isnan(newton) | (newton <= F.col("low")) | (newton >= F.col("high"))
        middle = F.coalesce((F.col("low") + F.col("high")) / 2, F.col("tilt") + F.when(F.col("short"), 1 + F.abs("tilt")).otherwise(-1 - F.abs("tilt")))
        met = F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target")
        following = F.when(met, F.col("tilt")).when(F.coalesce(outside, F.lit(False)), middle).otherwise(newton)
        state = at.select("number", "target", "mean", following.alias("tilt"), "low", "high", met.alias("met"))
    return state.select("number", "tilt", "mean")


def tilted_rate(tilt, mean):
    return F.least(F.lit(float(MOST)), F.exp(tilt * F.col("size") / mean))


def round_copies(batch: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each size of one source, longest first. What a size takes too
    much or too little, the next ones make up for."""
    batch = batch.sort_values("size", ascending=False)
    copies, owed = [], 0.0
    for size, count, rate in zip(batch["size"].tolist(), batch["count"].tolist(), batch["rate"].tolist()):
        owed += rate * count * size
        n = min(MOST * count, max(0, round(owed / size)))
        owed -= n * size
        copies.append(n)
    return batch.assign(copies=copies)[["number", "size", "count", "copies"]]


def mix(documents: DataFrame, folder: str) -> DataFrame:
    """doc_id, source, ``size``, ``source_size``, the source's ``target``, ``copies``
    and ``taken``, the words the mix takes of the document, repeats counted. Steps are
    written to the shared ``folder``."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \x09-\x0D]+")).cast("long")
    sizes = kept(documents.select("doc_id", "source", size.alias("size")), f"{folder}/sizes")
    sources = kept(with_targets(numbered_sources(sizes, folder)), f"{folder}/targets")
    same = sizes["source"].eqNullSafe(sources["source"])
    numbered = sizes.join(sources, same).select("doc_id", sizes["source"], "size", "source_size", "target", "number")
    groups = kept(numbered.where("size > 0").groupBy("number", "size").count(), f"{folder}/groups")
    tilts = balance(groups, sources, folder)
    # Sources without a tilt are at their limit.
    rate = F.coalesce(tilted_rate(F.col("tilt"), F.col("mean")), F.lit(float(MOST)))
    rates = groups.join(tilts, "number", "left").select("number", "size", "count", rate.alias("rate"))
    # One source's rows here are its distinct sizes, fewer than its longest document has words.
    copies = rates.groupBy("number").applyInPandas(round_copies, "number long, size long, count long, copies long")
    # All documents of a size get the same copies, and the first by hash one more. They are
    # ranked within ranges of the hash, so that a size many documents have is split.
    order = F.xxhash64("doc_id")
    hashed = numbered.withColumns({"order": order, "range": F.pmod(F.shiftright(order, 20), F.lit(RANGES))})
    keys = ["number", "size"]
    ranges = hashed.groupBy(*keys, "range").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranges.withColumn("before", before).join(copies, keys, "left").select(
        *keys, "range", F.expr("coalesce(copies div count, 0)").alias("each"), (F.coalesce(F.expr("copies % count"), F.lit(0)) - F.col("before")).alias("extra")
    )
    rank = F.row_number().over(Window.partitionBy(*keys, "range").orderBy("order", "doc_id"))
    taken = hashed.join(starts, [*keys, "range"]).withColumn("copies", F.col("each") + (rank <= F.col("extra")).cast("long"))
    return taken.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
