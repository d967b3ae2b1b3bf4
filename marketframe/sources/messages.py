"""Tick message streams: a Kafka topic, or a stored message log replayed.

Both give a streaming DataFrame with the Kafka source's columns (key, value,
topic, partition, offset, timestamp, timestampType), ``timestamp`` being the
broker append time as a wall-clock UTC timestamp.

A stored log is replayed through Spark's file source: it is written as one
file per slice of broker time, dated by that slice, and the stream takes them
oldest first. One file per micro-batch is what a processing-time trigger of the
slice's length sees on a live topic; many at once are what a stream sees that has
a backlog. Spark checkpoints which files it has read, so a restarted query
resumes at the next slice.

A stream that takes a whole log at once needs no such order, so it reads the log's own
files and copies nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.schemas import MESSAGE_SCHEMA
from marketframe.session import ensure_utc
from marketframe.sources import tables


def kafka_messages(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A Kafka topic as a stream (needs the Kafka connector on the classpath)."""
    ensure_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    df = reader.load()
    return df.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))


def stored_messages(spark: SparkSession, folder: str) -> DataFrame:
    """``folder``'s message log as a stream over the log's own files. One micro-batch takes
    all files that are there, in no order of broker time."""
    schema = tables.tick_messages(spark, folder).schema
    # The braces make this a pattern: as a plain path, a stream takes only a folder, and
    # the log may be a single file.
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/tick_messages.{{parquet}}")


def slice_of(ts_col, slice_s: int):
    """Index of the ``slice_s``-second slice of broker time holding ``ts_col``."""
    return F.floor(F.unix_micros(ts_col.cast("timestamp")) / F.lit(slice_s * 1_000_000)).cast("long")


def slice_range(log: DataFrame, slice_s: int) -> tuple[int, int]:
    """First and last slice index covered by the log (one small aggregate)."""
    row = log.select(slice_of(F.col("timestamp"), slice_s).alias("s")).agg(F.min("s"), F.max("s")).first()
    if row is None or row[0] is None:
        return 0, -1
    return int(row[0]), int(row[1])


def append_slices(log: DataFrame, folder: str, slice_s: int, first: int, last: int) -> None:
    """Add the slices ``first`` to ``last`` of ``log`` to the message files in
    ``folder``, one file each, dated by the slice. One task writes a slice, so
    ``slice_s`` bounds what it holds. Files are written beside the folder and
    then moved into it, so a stream never sees half a file; the store must let
    file times be set."""
    spark = log.sparkSession
    sliced = log.select(*MESSAGE_SCHEMA.names, slice_of(F.col("timestamp"), slice_s).alias("slice")).where(F.col("slice").between(first, last))
    written = f"{folder}-{first}"
    sliced.repartition("slice").write.partitionBy("slice").parquet(written)
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(path(folder))
    for number in range(first, last + 1):
        for part, file in enumerate(store.globStatus(path(f"{written}/slice={number}/part-*")) or []):
            store.setTimes(file.getPath(), number * slice_s * 1000, -1)
            store.rename(file.getPath(), path(f"{folder}/{number}-{part}.parquet"))


def replay_messages(spark: SparkSession, folder: str, batch_bytes: int | None = None) -> DataFrame:
    """The message files in ``folder`` as a stream, one slice per micro-batch, or as
    many whole slices as have about ``batch_bytes`` together."""
    ensure_utc(spark)
    limit = ("maxBytesPerTrigger", batch_bytes) if batch_bytes else ("maxFilesPerTrigger", 1)
    return spark.readStream.schema(MESSAGE_SCHEMA).option(*limit).parquet(folder)
