"""Writing and reading the stored layers (bronze, silver, gold, reports).

A layer is a snapshot table: writing commits a new snapshot that replaces
the previous one for readers, and nothing stored is overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.sources.warehouse import SnapshotTable


def write_layer(df: DataFrame, path: str, sort_by: list[str] | None = None) -> str:
    """Commit ``df`` as the layer's new snapshot in one Spark job.

    With ``sort_by`` the files come out globally sorted (range-partitioned,
    then sorted in each partition), so file order follows key order.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    return SnapshotTable(df.sparkSession, path).replace(df)


def read_layer(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The layer's current snapshot."""
    return SnapshotTable(spark, path).read(schema)
