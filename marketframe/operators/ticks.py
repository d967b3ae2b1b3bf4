"""Tick operators in batch form: decoding, event-time windows, last-N
averages, console lines, publishing, and the exact outcome of the windowed
stream's watermark for a given split of the input into micro-batches.

Arrival order is (broker timestamp, partition, offset). Event time is the
tick's own ``tick_timestamp``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions import ticks as codec

ARRIVAL_ORDER = ["arrival", "partition", "offset"]
WINDOW_SIZE_S = 30
WINDOW_SLIDE_S = 10
WATERMARK_DELAY_S = 60
TRIGGER_S = 10
LAST_N = 10
# Micro-batches whose running maximum one task computes: a good eleven hours of 10 s each.
BATCH_BLOCK = 4096


def parse_ticks(messages: DataFrame, keep_text: bool = False, keep_value: bool = False) -> DataFrame:
    """One row per message: partition, offset, symbol, price, tick_timestamp
    and arrival (the broker timestamp). Defective messages keep NULL fields.
    With ``keep_text`` the event time's text as sent is kept too, and with
    ``keep_value`` the whole message.

    Each step is a projection of its own, so each message is parsed once, and only
    if its fields can't be cut out of its text."""
    step = messages.select(
        "partition", "offset", F.col("timestamp").alias("arrival"), F.col("value").cast("string").alias("_text"), "value"
    )
    step = step.withColumn("_plain", codec.is_plain(F.col("_text")))
    step = step.withColumn("_doc", codec.tick_document(F.when(~F.col("_plain"), F.col("_text"))))
    step = step.withColumn("_parts", codec.plain_parts(F.when(F.col("_plain"), F.col("_text"))))
    fields = codec.tick_fields(F.col("_plain"), F.col("_parts"), F.col("_doc"))
    step = step.select("partition", "offset", *fields, "_plain", "arrival", "value")
    step = step.withColumn("tick_timestamp", codec.parse_event_time(F.col("timestamp_text"), F.col("_plain")))
    cols = ["partition", "offset", "symbol", "price", "tick_timestamp", "arrival"]
    if keep_text:
        cols.append("timestamp_text")
    if keep_value:
        cols.append("value")
    return step.select(*cols)


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast(T.TimestampType()))


def sliding_window_average(
    ticks: DataFrame, size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S
) -> DataFrame:
    """Mean price per symbol and epoch-aligned window [s, s + size), labelled
    by the window end. No lateness rule; a partial aggregation per task keeps
    hot symbols cheap before the shuffle."""
    win = F.window("tick_timestamp", f"{size_s} seconds", f"{slide_s} seconds")
    return (
        ticks.where(F.col("tick_timestamp").isNotNull())
        .groupBy(win.alias("w"), "symbol")
        .agg(F.avg("price").alias("rolling_avg"))
        .select("symbol", "rolling_avg", F.col("w.end").alias("tick_timestamp"))
    )


def tumbling_window_average(ticks: DataFrame, size_s: int = 60) -> DataFrame:
    """Mean price and tick count per symbol and [s, s + size) window."""
    win = F.window("tick_timestamp", f"{size_s} seconds")
    return (
        ticks.where(F.col("tick_timestamp").isNotNull())
        .groupBy(win.alias("w"), "symbol")
        .agg(F.avg("price").alias("rolling_avg"), F.count(F.lit(1)).alias("n_ticks"))
        .select("symbol", "rolling_avg", "n_ticks", F.col("w.end").alias("tick_timestamp"))
    )


def arrival_span(ticks: DataFrame) -> tuple[int, int, int] | None:
    """(first, last) arrival in epoch microseconds and the row count. Only
    the broker timestamp is read, so no message is decoded."""
    row = ticks.agg(
        F.min(_micros(F.col("arrival"))).alias("lo"), F.max(_micros(F.col("arrival"))).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"]), int(row["n"])


def _last(arr: Column, k: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - (k - 1), F.lit(1)), k)


def last_n_average(ticks: DataFrame, n: int = LAST_N, rows_per_chunk: int = 200_000, before: DataFrame | None = None) -> DataFrame:
    """For every tick with a symbol and a price: n_ticks, the number of the
    symbol's ticks so far capped at ``n``, and rolling_avg, the mean of
    those last prices in arrival order.

    A symbol's ticks are cut into chunks of consecutive arrival time, sized
    so that a chunk of all symbols together holds about ``rows_per_chunk``
    rows on average; no task then holds much more of even the hottest
    symbol. Inside a chunk a row-frame window collects the earlier
    prices; the first rows of a chunk take the rest from a small table of
    chunk tails (the last n - 1 prices of each chunk), carried forward over
    the chunks of each symbol. The sum runs left to right in arrival order.

    ``before`` holds the last prices of each symbol ahead of these ticks. With it,
    the result also has ``arrival`` and, on the last row of each chunk, ``prices``: the
    last ``n`` prices there, from which later ticks can go on.
    """
    span = arrival_span(ticks)
    width = 1
    if span is not None:
        lo, hi, count = span
        width = max(1, math.ceil((hi - lo + 1) * rows_per_chunk / max(count, 1)))
    t = ticks.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
    t = t.withColumn("_us", _micros(F.col("arrival")))
    t = t.withColumn("_chunk", F.floor(F.col("_us") / F.lit(width)).cast("long"))
    w = Window.partitionBy("symbol", "_chunk").orderBy(*ARRIVAL_ORDER)
    t = (
        t.withColumn("_prev", F.collect_list("price").over(w.rowsBetween(-(n - 1), -1)))
        .withColumn("_tail", F.collect_list("price").over(w.rowsBetween(-(n - 2), 0)))
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy("symbol", "_chunk")))
    )
    tails = t.where(F.col("_rn") == F.col("_cnt")).select("symbol", "_chunk", "_tail")
    if before is not None:
        tails = tails.unionByName(before.select("symbol", F.lit(-(1 << 62)).alias("_chunk"), F.col("prices").alias("_tail")))
    wc = Window.partitionBy("symbol").orderBy("_chunk").rowsBetween(-(n - 1), -1)
    prefix = tails.select(
        "symbol", "_chunk", _last(F.flatten(F.collect_list("_tail").over(wc)), n - 1).alias("_prefix")
    )
    joined = t.join(prefix, ["symbol", "_chunk"], "left")
    empty = F.array().cast("array<double>")
    history = _last(F.concat(F.coalesce("_prefix", empty), F.col("_prev")), n - 1)
    window = F.concat(history, F.array(F.col("price")))
    out = joined.withColumn("_win", window)
    return out.select(
        "partition",
        "offset",
        "symbol",
        "price",
        "tick_timestamp",
        F.size("_win").alias("n_ticks"),
        (F.aggregate("_win", F.lit(0.0), lambda acc, x: acc + x) / F.size("_win")).alias("rolling_avg"),
        *[c for c in ("timestamp_text",) if c in ticks.columns],
        *([] if before is None else ["arrival", F.when(F.col("_rn") == F.col("_cnt"), F.col("_win")).alias("prices")]),
    )


def console_lines(last_n: DataFrame) -> DataFrame:
    """partition, offset and the consumer's console line for each result.
    ``last_n`` must carry ``timestamp_text`` (parse_ticks(keep_text=True))."""
    line = codec.console_line(
        F.col("timestamp_text"), F.col("symbol"), F.col("price"), F.col("n_ticks"), F.col("rolling_avg")
    )
    return last_n.select("partition", "offset", line.alias("line"))


def publish_messages(ticks: DataFrame) -> DataFrame:
    """Symbol-keyed JSON messages for every fully decoded tick."""
    good = ticks.where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("tick_timestamp").isNotNull()
    )
    return good.select(
        "partition",
        "offset",
        F.encode(F.col("symbol"), "UTF-8").alias("key"),
        codec.encode_tick(F.col("symbol"), F.col("price"), F.col("tick_timestamp")).alias("value"),
    )


# ----------------------------------------------- the watermark, batch by batch


def with_micro_batch(ticks: DataFrame, trigger_s: int = TRIGGER_S) -> DataFrame:
    """Tag each tick with its micro-batch: batch k holds the messages whose
    broker timestamp lies in [k * trigger, (k + 1) * trigger) since the epoch."""
    return ticks.withColumn(
        "batch", F.floor(_micros(F.col("arrival")) / F.lit(trigger_s * 1_000_000)).cast("long")
    )


def micro_batch_watermarks(batched: DataFrame, delay_s: int = WATERMARK_DELAY_S, latest: Column | None = None) -> DataFrame:
    """batch, watermark: the greatest event time of all earlier batches minus
    the delay; NULL before any event. One row per non-empty batch. ``latest`` is
    the greatest event time before the first of these batches, if there is one.

    The maximum runs in two levels: within blocks of ``BATCH_BLOCK`` batches, and
    over the blocks' own maxima, which fit one row."""
    per = batched.where(F.col("tick_timestamp").isNotNull()).groupBy("batch").agg(
        F.max("tick_timestamp").alias("_max")
    )
    per = per.withColumn("_block", F.floor(F.col("batch") / BATCH_BLOCK))
    within = Window.partitionBy("_block").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    blocks = per.groupBy("_block").agg(F.max("_max").alias("_most")).agg(F.array_sort(F.collect_list(F.struct("_block", "_most"))).alias("_all"))
    running = F.transform("_all", lambda b, i: F.struct(b["_block"].alias("_block"), F.array_max(F.slice("_all", 1, i)["_most"]).alias("_before")))
    before = blocks.select(F.inline(running))
    earlier = F.greatest(F.max("_max").over(within), F.col("_before"), F.lit(None) if latest is None else latest)
    return per.join(before, "_block").select("batch", (earlier - F.expr(f"INTERVAL {delay_s} SECONDS")).alias("watermark"))


def _window_ends(ts: Column, size_s: int, slide_s: int) -> Column:
    """The ends of the ``size / slide`` windows holding ``ts``, as timestamps."""
    base = F.floor(_micros(ts) / F.lit(slide_s * 1_000_000))
    k = size_s // slide_s
    return F.array(
        *[F.timestamp_micros(((base + F.lit(i)) * F.lit(slide_s * 1_000_000)).cast("long")) for i in range(1, k + 1)]
    )


def missed_windows(ts: Column, watermark: Column, size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S) -> Column:
    """How many windows of an event at ``ts`` end at or before the watermark; none
    while there is no watermark."""
    missed = F.size(F.filter(_window_ends(ts, size_s, slide_s), lambda end: end <= watermark))
    return F.when(ts.isNotNull() & watermark.isNotNull(), missed).otherwise(0)


def counted_windows(
    ticks: DataFrame,
    trigger_s: int = TRIGGER_S,
    size_s: int = WINDOW_SIZE_S,
    slide_s: int = WINDOW_SLIDE_S,
    delay_s: int = WATERMARK_DELAY_S,
    latest: Column | None = None,
) -> DataFrame:
    """Every (tick, window) pair the windowed stream counts: one row per tick
    with an event time and per window of it whose end is later than the
    watermark in force for the tick's micro-batch. Columns: the tick's
    columns, batch, watermark and window_end. ``latest`` is the greatest event
    time before these ticks. There is one watermark per trigger interval, so
    they are broadcast."""
    batched = with_micro_batch(ticks.where(F.col("tick_timestamp").isNotNull()), trigger_s)
    marked = batched.join(F.broadcast(micro_batch_watermarks(batched, delay_s, latest)), "batch")
    exploded = marked.withColumn("window_end", F.explode(_window_ends(F.col("tick_timestamp"), size_s, slide_s)))
    return exploded.where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))


def late_ticks(
    ticks: DataFrame,
    trigger_s: int = TRIGGER_S,
    size_s: int = WINDOW_SIZE_S,
    slide_s: int = WINDOW_SLIDE_S,
    delay_s: int = WATERMARK_DELAY_S,
) -> DataFrame:
    """Ticks the watermark keeps out of at least one of their windows, with
    that watermark and the number of windows they miss."""
    batched = with_micro_batch(ticks.where(F.col("tick_timestamp").isNotNull()), trigger_s)
    marked = batched.join(micro_batch_watermarks(batched, delay_s), "batch")
    out = marked.withColumn("windows_dropped", missed_windows(F.col("tick_timestamp"), F.col("watermark"), size_s, slide_s))
    return out.where(F.col("windows_dropped") > 0).select(
        "partition", "offset", "symbol", "price", "tick_timestamp", "watermark", F.col("windows_dropped").cast("int")
    )


def stream_window_averages(ticks: DataFrame, **kw) -> DataFrame:
    """The windowed stream's final value per (symbol, window), computed in
    one batch job from the micro-batch split."""
    counted = counted_windows(ticks, **kw)
    return counted.groupBy("symbol", "window_end").agg(F.avg("price").alias("rolling_avg")).select(
        "symbol", "rolling_avg", F.col("window_end").alias("tick_timestamp")
    )


def joint_ticks(ticks: DataFrame, trigger_s: int = TRIGGER_S, slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """The ticks of a symbol that came in one micro-batch and lie in the same windows,
    added up: symbol, total and n_prices, with their latest event time and arrival.
    Windows and watermarks treat such a row as they do each of its ticks.

    Ticks without an event time are left out last: an earlier filter would be moved
    below the decoding and decode every message a second time."""
    slide = F.floor(_micros(F.col("tick_timestamp")) / F.lit(slide_s * 1_000_000))
    joint = with_micro_batch(ticks, trigger_s).groupBy("symbol", "batch", slide.alias("_slide")).agg(
        F.sum("price").alias("total"), F.count("price").alias("n_prices"), F.max("tick_timestamp").alias("tick_timestamp"), F.max("arrival").alias("arrival")
    )
    return joint.drop("batch", "_slide").where("tick_timestamp IS NOT NULL")


def window_totals(counted: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Per micro-batch and window that gained one of the ``counted`` joint ticks, the
    totals over all ticks counted so far: symbol, window_end, batch, total, n_prices, and latest_event,
    the greatest event time that the batch brought the window. ``before`` holds such
    totals of earlier ticks, one row per window."""
    gained = counted.select("symbol", "window_end", "batch", "total", "n_prices", F.col("tick_timestamp").alias("latest_event"))
    if before is not None:
        gained = gained.unionByName(before.select(*[c for c in gained.columns if c != "batch"], F.lit(None).cast("long").alias("batch")))
    # Dealt out by window once, for both the sums per batch and the running sums.
    per = gained.repartition("symbol", "window_end").groupBy("symbol", "window_end", "batch").agg(
        F.sum("total").alias("total"), F.sum("n_prices").alias("n_prices"), F.max("latest_event").alias("latest_event")
    )
    upto = Window.partitionBy("symbol", "window_end").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    running = per.withColumns({"total": F.sum("total").over(upto), "n_prices": F.sum("n_prices").over(upto)})
    return running.where("batch IS NOT NULL")


def revisions(totals: DataFrame, trigger_s: int = TRIGGER_S, keep: tuple[str, ...] = ()) -> DataFrame:
    """The new average of each window in ``totals``, dated by its micro-batch's start;
    the columns ``keep`` stay."""
    return totals.select(
        "symbol",
        F.when(F.col("n_prices") > 0, F.col("total") / F.col("n_prices")).alias("rolling_avg"),
        F.col("window_end").alias("tick_timestamp"),
        F.timestamp_seconds(F.col("batch") * F.lit(trigger_s)).alias("batch_start"),
        *keep,
    )


def stream_window_revisions(ticks: DataFrame, trigger_s: int = TRIGGER_S, slide_s: int = WINDOW_SLIDE_S, **kw) -> DataFrame:
    """The rows an update-mode stream emits: per micro-batch and window that
    gained a counted tick, the average over all ticks counted so far."""
    counted = counted_windows(joint_ticks(ticks, trigger_s, slide_s), trigger_s, slide_s=slide_s, **kw)
    return revisions(window_totals(counted), trigger_s)
