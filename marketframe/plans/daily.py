"""The daily batch, step by step: landing -> bronze -> silver -> gold.

Each job function takes a SparkSession and the folder holding the input
tables (``quote_files``, ``watchlist`` ...) and returns a DataFrame. Jobs
that own a layer write it under a fresh run folder in the shared root and
return what they wrote, read back, so the result is the stored layer.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions import names
from marketframe.operators import bars, features, landing
from marketframe.schemas import BAR_COLUMNS, KEY_COLUMNS
from marketframe.session import ensure_utc, run_folder
from marketframe.sources import tables
from marketframe.sources.landing import read_current_files, store_current_files
from marketframe.sources.layers import read_layer, write_layer


@dataclass
class Layers:
    """Where one run of the daily batch keeps its layers."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def report(self) -> str:
        return f"{self.root}/quality_report"


def new_layers(spark: SparkSession, job: str) -> Layers:
    return Layers(run_folder(spark, job))


# ---------------------------------------------------------------- steps


def land(spark: SparkSession, files: DataFrame, layers: Layers) -> DataFrame:
    """Store each symbol's current file whole and return the landing table
    (symbol, path, modified_at, accepted, n_fetches)."""
    parsed = landing.parse_files(files)
    current = landing.current_files(parsed, keep_body=True)
    store_current_files(current, layers.landing)
    return read_current_files(spark, layers.landing)


def bronze_from_landing(spark: SparkSession, landed: DataFrame, layers: Layers) -> DataFrame:
    """Validate the current files, quarantine rejected ones, write bronze
    sorted by (symbol, date) and return it.

    The landing layer already holds each current file's verdict, so the
    quarantine is a filter on stored columns; bronze re-parses only the
    current bodies, whose days are NULL unless the file is accepted.
    """
    write_layer(landed.where(~F.col("accepted")).select("symbol", "path", "reason"), layers.quarantine)
    current = landed.select(F.col("symbol").alias("_landed_symbol"), "path", "modified_at", "body")
    parsed = landing.parse_files(current).withColumn("symbol", F.col("_landed_symbol"))
    write_layer(bars.bronze_bars(parsed), layers.bronze, sort_by=KEY_COLUMNS)
    return read_layer(spark, layers.bronze)


def silver_from_bronze(spark: SparkSession, bronze: DataFrame, layers: Layers) -> DataFrame:
    write_layer(bars.silver_bars(bronze), layers.silver)
    return read_layer(spark, layers.silver)


def gold_from_silver(spark: SparkSession, silver: DataFrame, layers: Layers) -> DataFrame:
    """Write gold as one snapshot that replaces the previous one."""
    write_layer(features.gold_features(silver), layers.gold)
    return read_layer(spark, layers.gold)


def build_gold(spark: SparkSession, files: DataFrame, layers: Layers) -> DataFrame:
    landed = land(spark, files, layers)
    bronze = bronze_from_landing(spark, landed, layers)
    silver = silver_from_bronze(spark, bronze, layers)
    return gold_from_silver(spark, silver, layers)


# ------------------------------------------------------------ job functions


def symbol_from_file_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol of every landed series file, from its name alone."""
    return landing.symbols_from_file_names(tables.quote_files(spark, folder).select("path"))


def raw_file_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """The file name each watched symbol lands under."""
    wl = tables.watchlist(spark, folder)
    symbols = wl.select(names.normalize_symbol(F.col("symbol")).alias("symbol")).distinct()
    return symbols.select("symbol", names.raw_file_name(F.col("symbol")).alias("file_name"))


def file_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every landed series file: usable or why not."""
    return landing.validate_files(tables.quote_files(spark, folder))


def raw_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's current raw file, stored whole in the landing layer."""
    ensure_utc(spark)
    layers = new_layers(spark, "raw_landing")
    landed = land(spark, tables.quote_files(spark, folder), layers)
    return landed.select("symbol", "path", "modified_at", "accepted", "n_fetches")


def raw_to_bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily bars of every symbol's current accepted file."""
    ensure_utc(spark)
    layers = new_layers(spark, "raw_to_bronze")
    landed = land(spark, tables.quote_files(spark, folder), layers)
    return bronze_from_landing(spark, landed, layers)


def bronze_to_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze bars cast to the silver schema, row for row."""
    ensure_utc(spark)
    layers = new_layers(spark, "bronze_to_silver")
    landed = land(spark, tables.quote_files(spark, folder), layers)
    bronze_from_landing(spark, landed, layers)
    return silver_from_bronze(spark, read_layer(spark, layers.bronze), layers)


def silver_to_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver bars with per-symbol returns, averages and volatility."""
    ensure_utc(spark)
    layers = new_layers(spark, "silver_to_gold")
    return build_gold(spark, tables.quote_files(spark, folder), layers)


def gold_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten gold rows in (symbol, date) order."""
    return features.preview(silver_to_gold_job(spark, folder))


def distinct_symbols_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted symbols present in the bronze bars."""
    return raw_to_bronze_job(spark, folder).select("symbol").distinct().orderBy("symbol")


def fetch_history_bars(files: DataFrame) -> DataFrame:
    """Bars of every accepted fetch, current or not, tagged with their file."""
    parsed = landing.parse_files(files)
    return bars.flatten_days(parsed, keep=("path", "symbol", "modified_at"))


def fetch_history_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return fetch_history_bars(tables.quote_files(spark, folder))


def fetch_revisions(history: DataFrame) -> DataFrame:
    """Trading days whose values differ between accepted fetches.

    Grouping is by (symbol, date); a group holds one row per fetch of that
    day, so its size is bounded by the number of fetches of one symbol.
    """
    values = F.struct("open", "high", "low", "close", "volume")
    grouped = history.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct(values).alias("n_versions"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.max_by("close", F.struct("modified_at", "path")).alias("latest_close"),
    )
    return grouped.where((F.col("n_files") >= 2) & (F.col("n_versions") > 1))


def fetch_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_revisions(fetch_history_bars_job(spark, folder))


def merged_history(history: DataFrame) -> DataFrame:
    """One bar per (symbol, date) across every accepted fetch: the values of
    the newest fetch holding that day (ties to the greater path). Older
    fetches fill in days that later, shorter fetches no longer cover."""
    newest = F.max_by(F.struct("open", "high", "low", "close", "volume"), F.struct("modified_at", "path"))
    return history.groupBy("symbol", "date").agg(newest.alias("_b")).select("symbol", "date", "_b.*")


def merged_history_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold features over the merged history of all accepted fetches, a
    longer history than the current files alone, so early frames are full."""
    return features.gold_features(merged_history(fetch_history_bars_job(spark, folder)))


def watchlist_coverage(file_names: DataFrame, landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per watched symbol: its file name, current path, status and last date."""
    last = bronze.groupBy("symbol").agg(F.max("date").alias("last_date"))
    out = file_names.join(landed.select("symbol", "path", "accepted"), "symbol", "left").join(last, "symbol", "left")
    status = (
        F.when(F.col("path").isNull(), F.lit("missing"))
        .when(~F.col("accepted"), F.lit("rejected"))
        .otherwise(F.lit("ok"))
    )
    return out.select("symbol", "file_name", "path", status.alias("status"), "last_date")


def watchlist_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    layers = new_layers(spark, "watchlist_coverage")
    landed = land(spark, tables.quote_files(spark, folder), layers)
    bronze = bronze_from_landing(spark, landed, layers)
    return watchlist_coverage(raw_file_names_job(spark, folder), landed, bronze)


def layer_counts(landed: DataFrame, bronze: DataFrame, silver: DataFrame, gold: DataFrame, stored: DataFrame) -> DataFrame:
    """Row counts of every layer; an empty layer counts 0."""
    layers = {"landing": landed, "bronze": bronze, "silver": silver, "gold": gold, "warehouse": stored}
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("layer"), "n_rows") for name, df in layers.items()]
    return reduce(DataFrame.unionByName, counts)


def row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    layers = new_layers(spark, "row_counts")
    gold = build_gold(spark, tables.quote_files(spark, folder), layers)
    return layer_counts(
        read_current_files(spark, layers.landing),
        read_layer(spark, layers.bronze),
        read_layer(spark, layers.silver),
        gold,
        tables.daily_prices(spark, folder),
    )


# DuckDB statements of what two of the jobs above return, over the input
# tables registered as views under their own names.
SYMBOL_FROM_FILE_NAME_SQL = r"""
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$', 0) AS file_name FROM quote_files)
SELECT path, file_name, upper(substr(file_name, 1, length(file_name) - 15)) AS symbol
FROM f WHERE suffix(file_name, '_daily_raw.json')
"""

RAW_FILE_NAMES_SQL = r"""
WITH s AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol FROM watchlist)
SELECT symbol, lower(symbol) || '_daily_raw.json' AS file_name FROM s
"""
