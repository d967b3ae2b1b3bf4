"""An append sink for micro-batches that is safe under replay.

Each micro-batch is written once as its own committed folder,
``<root>/batch_id=<id>/attempt=<uuid>/``. When a batch is replayed after a
failure, an already committed attempt makes the write a no-op; an attempt
that never committed holds no ``_SUCCESS`` marker and is never read. Nothing
is deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.sources.warehouse import _fs


class BatchSink:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _committed(self, spark: SparkSession, pattern: str) -> list[str]:
        fs, jpath = _fs(spark, f"{self.root}/{pattern}/_SUCCESS")
        found = fs.globStatus(jpath)
        return sorted(str(s.getPath().getParent().toString()) for s in (found or []))

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write one micro-batch; returns False when it was empty or already
        written."""
        spark = df.sparkSession
        if self._committed(spark, f"batch_id={batch_id}/attempt=*"):
            return False
        path = f"{self.root}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return not spark.read.schema(df.schema).parquet(path).isEmpty()

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.write(df, batch_id)

    def read(self, spark: SparkSession, schema: T.StructType, batch: int | None = None) -> DataFrame:
        """Every committed batch, or only one, one attempt each, with its batch_id."""
        paths = self._committed(spark, f"batch_id={'*' if batch is None else batch}/attempt=*")
        chosen: dict[str, str] = {}
        for p in paths:
            chosen.setdefault(p.rstrip("/").split("/")[-2], p)
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        if not chosen:
            return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in full])
        batch_id = F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=([0-9]+)", 1).cast("long")
        df = spark.read.schema(schema).parquet(*chosen.values())
        return df.withColumn("batch_id", batch_id).select(*full.fieldNames())
