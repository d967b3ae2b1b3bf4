"""Last-N tick average per symbol as a stream that keeps its place.

The state of a symbol is its last N prices. Each micro-batch is put into arrival order
(broker timestamp, partition, offset), goes on from the state that the one before
it stored, and stores its own. A symbol's ticks are worked on in chunks, as in the
batch job, so no task holds all that a busy symbol has in a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators.ticks import ARRIVAL_ORDER, LAST_N, last_n_average, parse_ticks
from marketframe.streaming.sinks import BatchSink

LAST_N_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("tick_timestamp", T.TimestampType()),
        T.StructField("n_ticks", T.IntegerType()),
        T.StructField("rolling_avg", T.DoubleType()),
    ]
)
STATE_SCHEMA = T.StructType().add("symbol", T.StringType()).add("prices", T.ArrayType(T.DoubleType()))
# What the sink keeps besides, to find each symbol's last prices.
_KEPT_SCHEMA = T.StructType([*LAST_N_SCHEMA.fields]).add("arrival", T.TimestampNTZType()).add("prices", T.ArrayType(T.DoubleType()))


class LastNAverages:
    """Called with each micro-batch of ticks; a replayed batch adds nothing.

    ``sink`` gets one row per tick with a symbol and a price, keyed by (partition, offset).
    ``state`` keeps, per micro-batch, the last prices of every symbol so far.
    """

    def __init__(self, sink: BatchSink, n: int = LAST_N):
        self.sink = sink
        self.state = BatchSink(f"{sink.root}-state")
        self.n = n

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        spark = ticks.sparkSession
        before = self.state.read(spark, STATE_SCHEMA, batch_id - 1).drop("batch_id")
        ticks = ticks.persist()
        try:
            self.sink.write(last_n_average(ticks, self.n, before=before), batch_id)
        finally:
            ticks.unpersist()
        ends = self.sink.read(spark, _KEPT_SCHEMA, batch_id).where("prices IS NOT NULL")
        latest = ends.groupBy("symbol").agg(F.max_by("prices", F.struct(*ARRIVAL_ORDER)).alias("prices"))
        self.state.write(before.join(latest, "symbol", "left_anti").unionByName(latest), batch_id)


def last_n_stream(messages: DataFrame) -> DataFrame:
    """The ticks of a message stream, as ``start_append_query`` takes them."""
    return parse_ticks(messages)


def start_append_query(ticks: DataFrame, sink: BatchSink, checkpoint: str, n: int = LAST_N) -> StreamingQuery:
    """Start appending each tick's last-``n`` average to ``sink``. What was read is kept
    in ``checkpoint``, and the last prices beside the sink."""
    return ticks.writeStream.foreachBatch(LastNAverages(sink, n)).option("checkpointLocation", checkpoint).start()
