"""Tick jobs in batch form over a stored message log (``tick_messages``)."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import minute_bars, ticks
from marketframe.plans.warehouse import GOLD_FEATURE_CTES
from marketframe.session import ensure_utc, run_folder
from marketframe.sources import tables

TICK_TOPIC = "market-ticks"


def decoded(spark: SparkSession, folder: str, keep_text: bool = False) -> DataFrame:
    ensure_utc(spark)
    return ticks.parse_ticks(tables.tick_messages(spark, folder), keep_text=keep_text)


def stored_ticks(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The decoded ticks, written once for a job that reads them several times."""
    path = f"{run_folder(spark, job)}/ticks"
    decoded(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def parse_ticks_job(spark: SparkSession, folder: str) -> DataFrame:
    return decoded(spark, folder)


def sliding_window_average_job(spark: SparkSession, folder: str) -> DataFrame:
    return ticks.sliding_window_average(decoded(spark, folder))


def tumbling_minute_average_job(spark: SparkSession, folder: str) -> DataFrame:
    return ticks.tumbling_window_average(decoded(spark, folder), 60)


def minute_bar_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute price bars per symbol with the features of the daily bars."""
    return minute_bars.tick_bar_features(minute_bars.tick_bars(stored_ticks(spark, folder, "minute_bar_features")))


def last_n_average_job(spark: SparkSession, folder: str) -> DataFrame:
    return ticks.last_n_average(decoded(spark, folder))


def print_lines(lines: DataFrame) -> None:
    """Print every line from the executors holding it; nothing is collected.
    The printer is a local function so that it is shipped by value."""

    def print_partition(rows) -> None:
        out = sys.stdout
        for r in rows:
            out.write(r["line"] + "\n")
        out.flush()

    lines.select("line").foreachPartition(print_partition)


def tick_console_lines_job(spark: SparkSession, folder: str, echo: bool = True) -> DataFrame:
    """The console line of every tick, stored once and then printed."""
    path = f"{run_folder(spark, 'tick_console_lines')}/lines"
    ticks.console_lines(ticks.last_n_average(decoded(spark, folder, keep_text=True))).write.parquet(path)
    lines = spark.read.parquet(path)
    if echo:
        print_lines(lines)
    return lines


def write_topic(messages: DataFrame, topic: str, brokers: str) -> None:
    """Write key/value messages to a Kafka topic (needs the Kafka connector)."""
    out = messages.select("key", "value", F.lit(topic).alias("topic"))
    out.write.format("kafka").option("kafka.bootstrap.servers", brokers).save()


def tick_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Re-encode decoded ticks and write them to a topic folder under the run
    folder, keeping each message's source partition and offset; with a
    broker, ``write_topic`` sends the same messages to Kafka."""
    messages = ticks.publish_messages(decoded(spark, folder))
    path = f"{run_folder(spark, 'tick_publish')}/topic={TICK_TOPIC}"
    messages.select("partition", "offset", "key", "value").write.parquet(path)
    return spark.read.parquet(path)


def late_ticks_job(spark: SparkSession, folder: str) -> DataFrame:
    return ticks.late_ticks(stored_ticks(spark, folder, "late_ticks"))


# DuckDB statements of what the tick jobs return, over ``tick_messages``.
# PARSED_TICKS_SQL is a common table expression ``t`` the others build on.
PARSED_TICKS_SQL = r"""
m AS (SELECT partition, "offset", timestamp AS arrival, decode(value) AS txt FROM tick_messages),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS doc FROM m),
t AS (
  SELECT partition, "offset",
    CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN doc->>'$.symbol' END AS symbol,
    CASE WHEN json_type(doc, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(doc->>'$.price' AS DOUBLE) END AS price,
    CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(doc->>'$.timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_cast(doc->>'$.timestamp' AS TIMESTAMP) END AS tick_timestamp,
    arrival,
    CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN doc->>'$.timestamp' END AS timestamp_text
  FROM j)
"""

PARSE_TICKS_SQL = "WITH " + PARSED_TICKS_SQL + 'SELECT partition, "offset", symbol, price, tick_timestamp, arrival FROM t'

SLIDING_WINDOW_AVERAGE_SQL = "WITH " + PARSED_TICKS_SQL + """
, x AS (SELECT symbol, price, epoch_us(tick_timestamp) AS us FROM t WHERE tick_timestamp IS NOT NULL)
SELECT symbol, avg(price) AS rolling_avg, make_timestamp((us // 10000000 + i) * 10000000) AS tick_timestamp
FROM x CROSS JOIN range(1, 4) AS r(i)
GROUP BY symbol, make_timestamp((us // 10000000 + i) * 10000000)
"""

TUMBLING_MINUTE_AVERAGE_SQL = "WITH " + PARSED_TICKS_SQL + """
SELECT symbol, avg(price) AS rolling_avg, count(*) AS n_ticks,
       make_timestamp((epoch_us(tick_timestamp) // 60000000 + 1) * 60000000) AS tick_timestamp
FROM t WHERE tick_timestamp IS NOT NULL
GROUP BY symbol, make_timestamp((epoch_us(tick_timestamp) // 60000000 + 1) * 60000000)
"""

MINUTE_BAR_FEATURES_SQL = "WITH " + PARSED_TICKS_SQL + """
, o AS (
  SELECT *, (epoch_us(tick_timestamp) // 60000000 + 1) * 60000000 AS minute
  FROM t WHERE symbol IS NOT NULL AND price IS NOT NULL AND tick_timestamp IS NOT NULL),
bars AS (
  SELECT symbol, make_timestamp(minute) AS date, first(price ORDER BY tick_timestamp, arrival, partition, "offset") AS open,
         max(price) AS high, min(price) AS low, last(price ORDER BY tick_timestamp, arrival, partition, "offset") AS close,
         count(*) AS volume
  FROM o GROUP BY symbol, minute),
features AS (SELECT * FROM (WITH """ + GOLD_FEATURE_CTES.lstrip() + """))
SELECT symbol, date AS tick_timestamp, open, high, low, close, volume AS n_ticks, previous_close, price_change,
       daily_return_pct AS return_pct, moving_avg_7, moving_avg_20, rolling_volatility_20
FROM features
"""

LAST_N_CTE = """
, l AS (
  SELECT partition, "offset", symbol, price, tick_timestamp, timestamp_text,
         CAST(count(*) OVER w AS INTEGER) AS n_ticks, avg(price) OVER w AS rolling_avg
  FROM t WHERE symbol IS NOT NULL AND price IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY arrival, partition, "offset" ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
"""

LAST_N_AVERAGE_SQL = (
    "WITH " + PARSED_TICKS_SQL + LAST_N_CTE
    + 'SELECT partition, "offset", symbol, price, tick_timestamp, n_ticks, rolling_avg FROM l'
)

TICK_CONSOLE_LINES_SQL = (
    "WITH " + PARSED_TICKS_SQL + LAST_N_CTE
    + """SELECT partition, "offset", '[' || coalesce(timestamp_text, '') || '] ' || symbol || ': price='
       || printf('%.2f', price) || ' rolling_avg(' || n_ticks || ' ticks)=' || printf('%.2f', rolling_avg) AS line
FROM l"""
)

# Micro-batch k holds the messages with broker time in [10k s, 10k s + 10 s);
# its watermark is the greatest event time of earlier batches minus 60 s.
COUNTED_WINDOWS_CTE = """
, b AS (SELECT *, epoch_us(arrival) // 10000000 AS batch, epoch_us(tick_timestamp) // 10000000 AS base
        FROM t WHERE tick_timestamp IS NOT NULL),
per AS (SELECT batch, max(tick_timestamp) AS mx FROM b GROUP BY batch),
marks AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                        - INTERVAL 60 SECOND AS watermark FROM per),
e AS (SELECT b.*, marks.watermark FROM b JOIN marks USING (batch)),
counted AS (
  SELECT symbol, price, batch, make_timestamp((base + i) * 10000000) AS window_end
  FROM e CROSS JOIN range(1, 4) AS r(i)
  WHERE watermark IS NULL OR make_timestamp((base + i) * 10000000) > watermark)
"""

LATE_TICKS_SQL = "WITH " + PARSED_TICKS_SQL + COUNTED_WINDOWS_CTE + """
SELECT partition, "offset", symbol, price, tick_timestamp, watermark,
  CAST((CASE WHEN make_timestamp((base + 1) * 10000000) <= watermark THEN 1 ELSE 0 END)
     + (CASE WHEN make_timestamp((base + 2) * 10000000) <= watermark THEN 1 ELSE 0 END)
     + (CASE WHEN make_timestamp((base + 3) * 10000000) <= watermark THEN 1 ELSE 0 END) AS INTEGER) AS windows_dropped
FROM e WHERE watermark IS NOT NULL AND make_timestamp((base + 1) * 10000000) <= watermark
"""

STREAM_WINDOW_AVERAGE_SQL = "WITH " + PARSED_TICKS_SQL + COUNTED_WINDOWS_CTE + """
SELECT symbol, avg(price) AS rolling_avg, window_end AS tick_timestamp FROM counted GROUP BY symbol, window_end
"""

STREAM_WINDOW_REVISIONS_SQL = "WITH " + PARSED_TICKS_SQL + COUNTED_WINDOWS_CTE + """
, per_batch AS (SELECT symbol, window_end, batch, sum(price) AS s, count(price) AS c
                FROM counted GROUP BY symbol, window_end, batch)
SELECT symbol,
  CASE WHEN sum(c) OVER w > 0 THEN sum(s) OVER w / sum(c) OVER w END AS rolling_avg,
  window_end AS tick_timestamp, make_timestamp(batch * 10000000) AS batch_start
FROM per_batch
WINDOW w AS (PARTITION BY symbol, window_end ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def tick_window_average_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed stream's final averages, computed in one batch job from
    the 10 s micro-batch split of the log, without running the stream."""
    return ticks.stream_window_averages(stored_ticks(spark, folder, "tick_window_average_batch"))


def tick_window_revisions_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed stream's per-micro-batch revisions, in one batch job."""
    return ticks.stream_window_revisions(stored_ticks(spark, folder, "tick_window_revisions_batch"))
