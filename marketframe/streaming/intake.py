"""What each trigger interval of a tick topic brought in, beside the windowed averages.

The intake is a query of its own over the topic. It sets defective messages aside, as
they were sent, and keeps a ledger with one row per trigger interval that a micro-batch
read. The latest event time so far is part of each row, so a micro-batch needs only the
rows of the one before it to know the watermark, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators import ticks
from marketframe.streaming.sinks import BatchSink
from marketframe.streaming.windowed import newest_event

ASIDE_SCHEMA = T.StructType().add("partition", T.IntegerType()).add("offset", T.LongType()).add("value", T.BinaryType())
LEDGER_SCHEMA = (
    T.StructType()
    .add("batch_start", T.TimestampType())
    .add("n_messages", T.LongType())
    .add("n_defective", T.LongType())
    .add("n_late", T.LongType())
    .add("latest_event", T.TimestampType())
)
DEFECTIVE = "symbol IS NULL OR price IS NULL OR tick_timestamp IS NULL"


class Intake:
    """Called with each micro-batch of messages; a replayed batch adds nothing."""

    def __init__(self, root: str, trigger_s: int = ticks.TRIGGER_S, delay_s: int = ticks.WATERMARK_DELAY_S):
        self.aside = BatchSink(f"{root}/aside")
        self.ledger = BatchSink(f"{root}/ledger")
        self.trigger_s = trigger_s
        self.delay_s = delay_s

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        latest = newest_event(self.ledger.read(messages.sparkSession, LEDGER_SCHEMA, batch_id - 1))
        decoded = ticks.with_micro_batch(ticks.parse_ticks(messages, keep_value=True), self.trigger_s).withColumn("defective", F.expr(DEFECTIVE))
        # Only defective messages are needed as they were sent.
        kept = [F.when(F.col("defective"), F.col(c)).alias(c) for c in ASIDE_SCHEMA.names]
        decoded = decoded.select("batch", "tick_timestamp", "defective", *kept).persist()
        try:
            self.aside.write(decoded.where("defective").select(*ASIDE_SCHEMA.names), batch_id)
            marks = F.broadcast(ticks.micro_batch_watermarks(decoded, self.delay_s, latest))
            entries = decoded.join(marks, "batch", "left").groupBy("batch").agg(
                F.count(F.lit(1)).alias("n_messages"),
                F.count_if("defective").alias("n_defective"),
                F.count_if(ticks.missed_windows(F.col("tick_timestamp"), F.col("watermark")) > 0).alias("n_late"),
                F.greatest(F.max("tick_timestamp"), latest).alias("latest_event"),
            )
            start = F.timestamp_seconds(F.col("batch") * self.trigger_s).alias("batch_start")
            self.ledger.write(entries.select(start, *LEDGER_SCHEMA.names[1:]), batch_id)
        finally:
            decoded.unpersist()
