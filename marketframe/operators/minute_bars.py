"""Price bars built from ticks, with the features that daily bars have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.features import price_features, rounded
from marketframe.operators.ticks import ARRIVAL_ORDER

MINUTE_S = 60


def tick_bars(ticks: DataFrame, size_s: int = MINUTE_S) -> DataFrame:
    """One bar per symbol and window [s, s + size), labelled by the window's end:
    open, high, low, close and n_ticks.

    Open and close are the prices of the first and last tick by event time, ties
    in arrival order, so neither the order of rows nor their partitions matter:
    each task sends one partial bar per symbol and window. Ticks without symbol,
    price or event time are left out, and windows without ticks have no bar.
    """
    moment = F.struct("tick_timestamp", *ARRIVAL_ORDER)
    whole = ticks.where("symbol IS NOT NULL AND price IS NOT NULL AND tick_timestamp IS NOT NULL")
    bars = whole.groupBy(F.window("tick_timestamp", f"{size_s} seconds").alias("w"), "symbol").agg(
        F.min_by("price", moment).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", moment).alias("close"),
        F.count(F.lit(1)).alias("n_ticks"),
    )
    return bars.select("symbol", F.col("w.end").alias("tick_timestamp"), "open", "high", "low", "close", "n_ticks")


def tick_bar_features(bars: DataFrame) -> DataFrame:
    """``bars`` with previous_close, price_change, return_pct, moving averages and
    volatility, counted over the symbol's bars in order of time."""
    return rounded(price_features(bars, ("symbol",), "tick_timestamp")).withColumnRenamed("daily_return_pct", "return_pct")
