"""The raw landing zone as files.

A fetch lands each response whole as ``<root>/fetched=<day>/<name>``. These
helpers read such a tree into the (path, modified_at, length, body) listing
the landing operators work on, and store each symbol's current file whole,
replacing only that symbol's previous one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.session import ensure_utc, is_local, local_path
from marketframe.sources.warehouse import SnapshotTable, _fs


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, one row per file, read whole.

    ``path`` is relative to ``root``; ``modified_at`` is the file's
    modification time as a UTC wall-clock timestamp.
    """
    ensure_utc(spark)
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .text(root, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("_full"),
            F.col("_metadata.file_modification_time").alias("_mtime"),
            F.col("value").alias("body"),
        )
    )
    no_scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    root_path = re.sub(no_scheme, "", root.rstrip("/"))
    full = F.regexp_replace(F.col("_full"), no_scheme, "")
    rel = F.substring(full, len(root_path) + 2, 1 << 30)
    return raw.select(
        rel.alias("path"),
        F.col("_mtime").cast("timestamp_ntz").alias("modified_at"),
        F.octet_length("body").cast("bigint").alias("length"),
        "body",
    )


def write_files(rows: DataFrame, folder: str) -> DataFrame:
    """Each row's ``body`` as a file of its own, ``<folder>/<file>``, written by the
    executors when the result is; a row without a body gets none. Returns the files
    with their lengths.

    A file is written under a name that Spark's readers skip and then renamed, so it is
    never seen in part. Arrow opens the store: starting a Spark writer for each small
    file takes longer than all the rest of a fetch."""
    where = local_path(folder) if is_local(folder) else folder

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = fs.FileSystem.from_uri(where)
        made = set()
        for batch in batches:
            bodies = [(file, body.encode()) for file, body in zip(batch["file"], batch["body"]) if body is not None]
            for file, body in bodies:
                parent = f"{top}/{file}".rpartition("/")[0]
                if parent not in made:
                    store.create_dir(parent)
                    made.add(parent)
                draft = f"{parent}/_{uuid.uuid4().hex}"
                with store.open_output_stream(draft) as out:
                    out.write(body)
                store.move(draft, f"{top}/{file}")
            yield pd.DataFrame({"file": [file for file, _ in bodies], "length": [len(body) for _, body in bodies]})

    return rows.select("file", "body").mapInPandas(run, "file string, length long")


class ResponseFiles(SnapshotTable):
    """Fetched responses, each landed as a file of its own by the executors.

    One fetch is one load: ``<root>/files/<load>/fetched=<day>/<name>`` holds a response,
    and the list of the load's files, once committed, makes all of them visible at once.
    What a failed fetch left behind is never read. The store must be one that Arrow can open.
    """

    def land(self, responses: DataFrame) -> None:
        """Store ``responses`` (path, body) in one job; those without a body don't land.
        The path is ``landing/fetched=<day>/<name>``, as fetches give it."""
        (self.append if self.exists() else self.replace)(responses)

    def _files(self, load: str) -> str:
        return f"{self.root}/files/{load.rpartition('/')[2]}"

    def _write(self, df: DataFrame, path: str) -> None:
        store, folder = _fs(self.spark, self._files(path))
        store.mkdirs(folder)
        day, name = (F.regexp_extract("path", "^landing/fetched=([^/]*)/(.*)$", i) for i in (1, 2))
        # Readers skip names that begin with a dot or an underscore, and encode percent signs.
        safe = F.regexp_replace(F.replace(F.url_encode(name), F.lit("%"), F.lit("~")), "^([._])", "~00$1")
        super()._write(write_files(df.select(F.concat(F.lit("fetched="), day, F.lit("/"), safe).alias("file"), "body"), self._files(path)), path)

    def listing(self) -> DataFrame:
        """The landed files and their lengths; none of them is opened."""
        return super().read()

    def read(self, schema=None) -> DataFrame:
        """The landed files: path, modified_at, length and body."""
        ensure_utc(self.spark)
        folders = [self._files(load) for load in self.current_paths()]
        raw = self.spark.read.option("recursiveFileLookup", True).text(folders, wholetext=True)
        day = F.regexp_extract("_metadata.file_path", "/fetched=([^/]*)/[^/]*$", 1)
        name = F.ltrim(F.url_decode(F.replace("_metadata.file_name", F.lit("~"), F.lit("%"))), F.lit("\0"))
        return raw.select(
            F.concat(F.lit("landing/fetched="), day, F.lit("/"), name).alias("path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
            F.octet_length("value").cast("bigint").alias("length"),
            F.col("value").alias("body"),
        )


# Columns of the landing layer.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("n_fetches", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)


def store_current_files(current: DataFrame, root: str) -> None:
    """Store each symbol's current body whole in the landing layer.

    The layer is a snapshot table. A new snapshot holds
    this batch's files and, for every symbol not in the batch, its file from
    the previous snapshot, so only the symbols fetched again are replaced and
    nothing stored is deleted.
    """
    spark = current.sparkSession
    table = SnapshotTable(spark, root)
    rows = current.select(*[f.name for f in LANDING_SCHEMA.fields])
    if table.exists():
        previous = table.read(LANDING_SCHEMA).select(*rows.columns)
        rows = previous.join(rows.select("symbol"), "symbol", "left_anti").select(*rows.columns).unionByName(rows)
    table.replace(rows)


def read_current_files(spark: SparkSession, root: str) -> DataFrame:
    """The landing layer."""
    return SnapshotTable(spark, root).read(LANDING_SCHEMA)
