"""Column lists and schemas shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Daily bar columns, in the order bronze, silver and gold keep them.
BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]

# Feature columns added by the gold step, in output order.
FEATURE_COLUMNS = [
    "previous_close",
    "price_change",
    "daily_return_pct",
    "moving_avg_7",
    "moving_avg_20",
    "rolling_volatility_20",
    "volume_avg_20",
]

GOLD_COLUMNS = BAR_COLUMNS + FEATURE_COLUMNS

# The reporting mart keeps ten gold columns in this order.
MART_COLUMNS = [
    "symbol",
    "date",
    "close",
    "daily_return_pct",
    "moving_avg_7",
    "moving_avg_20",
    "rolling_volatility_20",
    "volume",
    "volume_avg_20",
    "price_change",
]

KEY_COLUMNS = ["symbol", "date"]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    BAR_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
)

# A landed file as the landing zone lists it.
LANDED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

# A message as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

TICK_COLUMNS = ["partition", "offset", "symbol", "price", "tick_timestamp"]
