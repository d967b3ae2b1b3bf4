"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Per ``node`` of ``links`` (columns a and b, both long), ``component``:
    the smallest node it can reach. Nodes without links are left out.

    Each round every node takes the least component among its neighbours, and
    then that component's own component, so paths shrink by half or more. Each
    round's result is written to the shared ``folder``."""
    spark = links.sparkSession
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    state = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    step = 0
    while True:
        state.write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
        near = both.join(state, both["b"] == state["node"]).groupBy("a").agg(F.min("component").alias("near"))
        hooked = state.join(near, state["node"] == near["a"]).select("node", "component", F.least("component", "near").alias("next"))
        roots = state.select(F.col("node").alias("next"), F.col("component").alias("root"))
        jumped = hooked.join(roots, "next").select("node", F.least("next", "root").alias("component"), (F.least("next", "root") != F.col("component")).alias("moved"))
        step += 1
        jumped.write.parquet(f"{folder}/{step}-moved")
        jumped = spark.read.parquet(f"{folder}/{step}-moved")
        if jumped.where("moved").isEmpty():
            return state
        state = jumped.drop("moved")
