"""Rebuilds the warehouse from all landed fetches, as daily runs would have.

A daily run loads the rows of each symbol's current file that are newer than the
symbol's high-water mark. A run changes something only for symbols fetched that
day, and a mark depends on the same symbol's earlier runs alone. So all runs are
one job: every fetch day of a symbol gives a series, and a running maximum over its
earlier series stands in for the mark that the run before would have left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.operators import bars, features, incremental, landing, quality
from marketframe.schemas import GOLD_COLUMNS, KEY_COLUMNS
from marketframe.session import ensure_utc, run_folder
from marketframe.sources import tables
from marketframe.sources.layers import read_layer, write_layer
from marketframe.sources.warehouse import ParquetWarehouseTable

SERIES = ("symbol", "run_date")


def fetched_series(files: DataFrame) -> DataFrame:
    """Per symbol and day with a landed file, that day's newest one: symbol,
    run_date, path, accepted and its parsed ``days``. Responses without a series
    never land."""
    parsed = landing.parse_files(files).withColumn("run_date", F.to_date("modified_at"))
    landed = F.coalesce(F.col("reason") != landing.NO_SERIES, F.lit(True))
    newest = F.max_by(F.struct("path", "accepted", "days"), F.when(landed, F.struct("modified_at", "path")))
    return parsed.groupBy(*SERIES).agg(newest.alias("file")).where("file IS NOT NULL").select(*SERIES, "file.*")


def loaded_rows(gold: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows that the runs load, one after the other, with their run_date."""
    last = gold.groupBy(*SERIES).agg(F.max("date").alias("last"))
    before = Window.partitionBy("symbol").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = last.join(incremental.high_water_marks(stored), "symbol", "left").select(
        *SERIES, F.greatest("max_date", F.max("last").over(before)).alias("mark")
    )
    new = gold.join(marks, list(SERIES)).where("mark IS NULL OR date > mark")
    return incremental.nan_to_null(new.select(*GOLD_COLUMNS, "run_date"))


def run_reports(run_dates: DataFrame, series: DataFrame, gold: DataFrame, loaded: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per run: the load audit, the failures of the nine data checks after
    the load, and the run's status.

    Everything is summed per day first; the running totals then go over one row per
    fetch day.
    """
    by_symbol = Window.partitionBy("symbol").orderBy("run_date")
    sizes = series.select(*SERIES).join(gold.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n")), list(SERIES), "left").fillna(0, ["n"])
    read = sizes.select("run_date", (F.col("n") - F.coalesce(F.lag("n").over(by_symbol), F.lit(0))).alias("read"))
    flawed = lambda df: [F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in quality.STAGING_CHECKS.not_null]
    new = loaded.groupBy("run_date").agg(F.count(F.lit(1)).alias("new"), *flawed(loaded))
    start = stored.agg(F.count(F.lit(1)).alias("new"), *flawed(stored))
    # A key fails from the run on that stores it a second time; NULL is before all runs.
    keys = stored.select(*KEY_COLUMNS, F.lit(None).cast("date").alias("run_date")).unionByName(loaded.select(*KEY_COLUMNS, "run_date"))
    twice = keys.groupBy(*KEY_COLUMNS).agg(F.array_sort(F.collect_list(F.coalesce("run_date", F.lit("0001-01-01").cast("date")))).alias("runs")).where(F.size("runs") > 1)
    repeated = twice.groupBy(F.nullif(F.col("runs")[1], F.lit("0001-01-01").cast("date")).alias("run_date")).agg(F.count(F.lit(1)).alias("repeated"))
    parts = [run_dates, read, new, start, repeated]
    days = parts[0]
    for part in parts[1:]:
        days = days.unionByName(part, allowMissingColumns=True)
    totals = days.groupBy("run_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in days.columns if c != "run_date"])
    so_far = Window.orderBy(F.col("run_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    upto = lambda c: F.sum(c).over(so_far)
    failures = 2 * upto("repeated")
    for checks in (quality.STAGING_CHECKS, quality.FACT_CHECKS):
        for column in checks.not_null:
            failures = failures + upto(f"no_{column}")
    out = totals.select("run_date", upto("read").alias("rows_read"), F.col("new").alias("rows_new"), upto("new").alias("rows_total"), failures.alias("failures"))
    return out.where("run_date IS NOT NULL").select(
        "run_date", "rows_read", (F.col("rows_read") - F.col("rows_new")).alias("rows_skipped"), "rows_new", "rows_total", "failures",
        F.when(F.col("failures") > 0, "failed").otherwise("passed").alias("status"),
    )


def backfill(files: DataFrame, stored: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The warehouse after all runs, with the run_date that loaded each row (NULL for
    ``stored`` ones), and the report of each run. Both are stored under ``root``. A
    failed check stops neither its own run's load nor later runs."""
    spark = ensure_utc(files.sparkSession)
    write_layer(fetched_series(files), f"{root}/series")
    series = read_layer(spark, f"{root}/series")
    daily = bars.flatten_days(series, keep=SERIES)
    write_layer(features.gold_features(daily, carry=("run_date",), by=SERIES), f"{root}/gold")
    gold = read_layer(spark, f"{root}/gold")
    table = ParquetWarehouseTable(spark, f"{root}/warehouse")
    table.create(stored.select(*GOLD_COLUMNS, F.lit(None).cast("date").alias("run_date")))
    table.append(loaded_rows(gold, stored))
    after = table.read()
    loaded = after.where("run_date IS NOT NULL")
    run_dates = files.select(F.to_date("modified_at").alias("run_date")).distinct()
    write_layer(run_reports(run_dates, series, gold, loaded, stored), f"{root}/runs")
    return after, read_layer(spark, f"{root}/runs")


def daily_run_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse after one run per fetch day, each loading only its new rows."""
    return backfill(tables.quote_files(spark, folder), tables.daily_prices(spark, folder), run_folder(spark, "daily_run_backfill"))[0]
