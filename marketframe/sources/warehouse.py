"""The warehouse table on Parquet, and its JDBC counterpart.

A Parquet warehouse table (like every stored layer) is a root folder of snapshots,
``<root>/snapshot=<n>/``, each written by one Spark job commit. The current
snapshot is the highest-numbered one whose ``_SUCCESS`` marker exists, so a
failed write never becomes visible. An append (the incremental load) writes
``snapshot=<n>-load=<m>/`` beside it, with a marker of its own, and readers take
the snapshot with all its committed loads. A merge that replaces rows writes the
next snapshot instead, because Spark cannot overwrite a path it reads.
One writer at a time is assumed.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_PREFIX, LOAD = "snapshot=", "-load="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class SnapshotTable:
    """A table stored as committed Parquet snapshots under one root folder.

    Writing never overwrites or deletes: ``replace`` commits a new snapshot,
    which readers then take as current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self) -> dict[tuple[int, int], bool]:
        """(snapshot, load) of every folder, and whether it is committed. The
        snapshot itself is load 0."""
        fs, jroot = _fs(self.spark, self.root)
        found = {}
        for status in fs.listStatus(jroot) if fs.exists(jroot) else []:
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
                snapshot, _, load = name[len(SNAPSHOT_PREFIX):].partition(LOAD)
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                found[int(snapshot), int(load or 0)] = fs.exists(marker)
        return found

    def snapshot_numbers(self) -> list[int]:
        return sorted(n for (n, load), committed in self._folders().items() if committed and not load)

    def _path(self, n: int, load: int = 0) -> str:
        return f"{self.root}/{SNAPSHOT_PREFIX}{n:06d}" + (f"{LOAD}{load:06d}" if load else "")

    def current_paths(self) -> list[str]:
        """The newest committed snapshot and its committed loads."""
        committed = sorted(key for key, done in self._folders().items() if done)
        newest = max((n for n, load in committed if not load), default=None)
        if newest is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return [self._path(n, load) for n, load in committed if n == newest]

    def exists(self) -> bool:
        return bool(self.snapshot_numbers())

    def read(self, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*self.current_paths())

    def create(self, df: DataFrame) -> str:
        """Write ``df`` as the first snapshot (or the next one)."""
        return self.replace(df)

    def append(self, df: DataFrame) -> None:
        """Add rows to the current snapshot: all of them once the job commits,
        none if it fails."""
        current = self.snapshot_numbers()[-1]
        load = 1 + max(load for n, load in self._folders() if n == current)
        self._write(df, self._path(current, load))

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` whole as the next snapshot; it becomes current once
        its job commits."""
        path = self._path(1 + max((n for n, _ in self._folders()), default=-1))
        self._write(df, path)
        return path

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("errorifexists").parquet(path)


# The warehouse table is a snapshot table.
ParquetWarehouseTable = SnapshotTable


class MonthlyTable:
    """A table with a ``date`` column, stored by month, whose merges rewrite only the
    months that they touch.

    ``<root>/version=<n>/month=<yyyy-MM>/`` holds the months that merge ``n`` wrote.
    The manifest, a snapshot table with a row for each month, says in which version each
    month is current; committing it makes all months of a merge visible at once.
    Rows without a date have a month of their own.
    """

    NO_DATE = "none"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = SnapshotTable(spark, f"{self.root}/manifest")

    def versions(self) -> dict[str, int]:
        """The current version of every month. There is one entry per calendar
        month, so the driver holds them all."""
        entries = self.manifest.read().where("month IS NOT NULL").collect() if self.manifest.exists() else []
        return {r["month"]: r["version"] for r in entries}

    def month(self) -> Column:
        return F.coalesce(F.date_format("date", "yyyy-MM"), F.lit(self.NO_DATE))

    def _listed(self, prefix: str) -> list[str]:
        """What follows ``prefix`` in the folders that begin with it."""
        fs, jpath = _fs(self.spark, f"{self.root}/{prefix}*")
        return [status.getPath().getName().partition("=")[2] for status in fs.globStatus(jpath) or []]

    def read(self, months: set[str] | None = None) -> DataFrame:
        """The table, or only some of its months."""
        schema = T.StructType.fromJson(json.loads(self.manifest.read().first()["schema"]))
        paths = [f"{self.root}/version={v:06d}/month={m}" for m, v in self.versions().items() if months is None or m in months]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame) -> None:
        """Replace the months that ``rows`` has by those rows, in one commit."""
        before = self.versions()
        # A merge that failed may have left a version that no manifest names.
        version = 1 + max(map(int, self._listed("version=")), default=-1)
        path = f"{self.root}/version={version:06d}"
        rows.withColumn("month", self.month()).hint("rebalance", "month").write.mode("errorifexists").partitionBy("month").parquet(path)
        written = self._listed(f"version={version:06d}/month=")
        # The entry without a month keeps the schema of a table that has no rows.
        current = {None: version} | before | {m: version for m in written}
        schema = rows.schema.json()
        self.manifest.replace(self.spark.createDataFrame([(m, v, schema) for m, v in current.items()], "month string, version int, schema string").coalesce(1))

    def merge(self, batch: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the months of ``batch`` by ``merged(stored rows of these months, batch)``."""
        months = {r["month"] for r in batch.select(self.month().alias("month")).distinct().collect()}
        if months:
            self.write(merged(self.read(months), batch))


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None) -> DataFrame:
    """A warehouse table (``schema.table``) or a query result over JDBC.

    Pass a SELECT statement to have the database do the work, for example
    ``SELECT symbol, MAX(date) AS max_date FROM t GROUP BY symbol``.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if table_or_query.lstrip().upper().startswith("SELECT"):
        return reader.option("query", table_or_query).load()
    return reader.option("dbtable", table_or_query).load()


def merge_statement(target: str, staging: str, columns: list[str], keys: list[str]) -> str:
    """SQL MERGE of ``staging`` into ``target`` on ``keys``: matched rows take
    every other column from staging, NULLs included; new keys are inserted."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) "
        f"VALUES ({', '.join('s.' + c for c in columns)})"
    )


def merge_jdbc(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    target: str,
    staging: str,
    keys: list[str],
    properties: dict | None = None,
    num_partitions: int = 8,
) -> int:
    """Upsert ``rows`` into ``target`` with one transactional MERGE.

    Executors write the rows to ``staging`` in parallel (at most
    ``num_partitions`` connections); then one statement, run in a single
    transaction on the driver's connection, merges staging into the target,
    so readers see all of the load or none of it.
    """
    props = dict(properties or {})
    writer = (
        rows.write.format("jdbc")
        .option("url", url)
        .option("dbtable", staging)
        .option("numPartitions", num_partitions)
        .option("truncate", True)
        .mode("overwrite")
    )
    for k, v in props.items():
        writer = writer.option(k, v)
    writer.save()

    statement = merge_statement(target, staging, rows.columns, keys)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        if k in ("user", "password"):
            jprops.setProperty(k, str(v))
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            n = stmt.executeUpdate(statement)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()
    return int(n)
