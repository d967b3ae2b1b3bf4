"""As-of joins: what was known of a symbol before a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.rounding import round_half_away


def latest_before(asked: DataFrame, history: DataFrame, values: list[str]) -> DataFrame:
    """For each (symbol, day) in ``asked``: ``found``, a struct of date and ``values``
    from the symbol's latest ``history`` row dated before that day, or NULL.

    Both sides are merged in date order and the last row seen is carried along, so
    no day is paired with all earlier ones. A symbol's share is one row per day. A
    NULL value on the latest row stays NULL. NULL symbols are left out.
    """
    days = asked.where("symbol IS NOT NULL").select("symbol", F.col("day").alias("date")).distinct()
    known = history.select("symbol", "date", F.struct("date", *values).alias("row"))
    # On the same day the question comes first, so that day's own row doesn't answer it.
    earlier = Window.partitionBy("symbol").orderBy("date", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    merged = known.unionByName(days, allowMissingColumns=True)
    answered = merged.withColumn("found", F.last("row", ignorenulls=True).over(earlier)).where("row IS NULL")
    return answered.select("symbol", F.col("date").alias("day"), "found")


def live_returns(averages: DataFrame, prices: DataFrame, size_s: int) -> DataFrame:
    """Each windowed average with its symbol's last stored close before the day on
    which the window starts, and the move since then.

    ``averages`` has symbol, rolling_avg and tick_timestamp, the end of a window of
    ``size_s`` seconds. Every row stays, also without symbol or stored close.
    """
    started = averages.withColumn("day", F.to_date(F.col("tick_timestamp") - F.expr(f"INTERVAL {size_s} SECONDS")))
    closes = latest_before(started, prices, ["close"])
    joined = started.join(closes, ["symbol", "day"], "left").withColumn("previous_close", F.col("found.close"))
    change = F.col("rolling_avg") - F.col("previous_close")
    return joined.select(
        "symbol",
        "rolling_avg",
        "tick_timestamp",
        F.col("found.date").alias("close_date"),
        "previous_close",
        round_half_away(change, 4).alias("price_change"),
        round_half_away(F.try_divide(change, F.col("previous_close")) * 100, 4).alias("daily_return_pct"),
    )
