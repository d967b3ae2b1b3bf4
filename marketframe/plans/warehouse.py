"""Warehouse jobs: the incremental load, merges, models and data checks.

Job functions take a SparkSession and the folder of input tables; the
warehouse before any load is the ``daily_prices`` table. Jobs that change
the warehouse work on their own copy of it, a Parquet warehouse table under
a fresh run folder, and return the table as it stands afterwards.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import corrections, features, incremental, market, quality
from marketframe.plans import daily, models
from marketframe.schemas import BAR_COLUMNS, GOLD_COLUMNS, KEY_COLUMNS
from marketframe.session import ensure_utc, run_folder
from marketframe.sources import quotes, tables
from marketframe.sources.landing import ResponseFiles
from marketframe.sources.layers import read_layer, write_layer
from marketframe.sources.warehouse import MonthlyTable, ParquetWarehouseTable

log = logging.getLogger(__name__)


def load_incremental(gold: DataFrame, table: ParquetWarehouseTable) -> Row:
    """Load the gold rows newer than each symbol's mark into ``table``.

    Reads the marks from the warehouse, counts the audit in one job, and,
    when any row is new, appends the new rows in one job commit. Running it
    again on the result adds nothing. Returns the audit row.
    """
    stored = table.read()
    marks = incremental.high_water_marks(stored)
    audit = incremental.load_audit(gold, stored, marks).first()
    if audit["rows_new"] > 0:
        table.append(incremental.incremental_filter(gold, marks))
    else:
        log.info("incremental load: nothing new")
    log.info("incremental load audit: %s", audit.asDict())
    return audit


def new_warehouse(spark: SparkSession, folder: str, job: str) -> ParquetWarehouseTable:
    """A private warehouse table seeded with the stored ``daily_prices``."""
    table = ParquetWarehouseTable(spark, f"{run_folder(spark, job)}/warehouse/daily_prices")
    table.create(tables.daily_prices(spark, folder).select(*GOLD_COLUMNS))
    return table


def monthly_warehouse(spark: SparkSession, folder: str, root: str) -> MonthlyTable:
    """The same, stored by month for jobs that replace rows."""
    table = MonthlyTable(spark, f"{root}/warehouse")
    table.write(tables.daily_prices(spark, folder).select(*GOLD_COLUMNS))
    return table


def model_checks(staging: DataFrame, fact: DataFrame) -> list[tuple[DataFrame, quality.ModelChecks]]:
    return [(staging, quality.STAGING_CHECKS), (fact, quality.FACT_CHECKS)]


def status_path(report_path: str) -> str:
    return f"{report_path}_status"


def run_status(spark: SparkSession, report_path: str) -> str:
    """'passed' or 'failed', as the run that wrote the report stored it."""
    return read_layer(spark, status_path(report_path)).first()["status"]


def run_quality_checks(staging: DataFrame, fact: DataFrame, report_path: str, strict: bool = True) -> DataFrame:
    """Write the nine-check report and the run's status beside it, then raise if
    any check failed (``strict``). Returns the stored report. A caller that does
    not raise can exit on ``run_status(spark, report_path)``."""
    spark = staging.sparkSession
    write_layer(quality.check_report(model_checks(staging, fact)), report_path)
    report = read_layer(spark, report_path)
    failed = F.count_if(~F.col("passed"))
    write_layer(report.agg(F.when(failed > 0, "failed").otherwise("passed").alias("status"), failed.alias("failed_checks")), status_path(report_path))
    rows = report.collect()
    if strict:
        quality.enforce(rows)
    elif not all(r["passed"] for r in rows):
        log.warning("data checks failed: %s", [r.asDict() for r in rows if not r["passed"]])
    return report


@dataclass
class DailyBatchResult:
    mart: DataFrame
    audit: Row
    report: DataFrame
    layers: daily.Layers


def run_daily_batch(
    spark: SparkSession,
    files: DataFrame,
    table: ParquetWarehouseTable,
    layers: daily.Layers,
    strict: bool = True,
) -> DailyBatchResult:
    """Raw files to mart: land, bronze (with quarantine), silver, gold, the
    incremental load, the staging/fact/mart views and the nine checks, which
    run after the load has committed. With ``strict`` a failed check raises
    after the report is written; the load is not undone."""
    ensure_utc(spark)
    gold = daily.build_gold(spark, files, layers)
    audit = load_incremental(gold, table)
    staging = models.staging_view(table.read())
    fact = models.fact_view(staging)
    mart = models.performance_mart(fact)
    report = run_quality_checks(staging, fact, layers.report, strict=strict)
    return DailyBatchResult(mart=mart, audit=audit, report=report, layers=layers)


def run_day(
    spark: SparkSession, watchlist: DataFrame, transport: quotes.Transport, fetched_on: dt.date, table: ParquetWarehouseTable, root: str, **rate
) -> DataFrame:
    """The whole day's work: fetch the watch list, land the answers as files, and run
    the daily batch on those files alone. Returns one row per step with its status
    and the rows it made: step_no, step, status, n_rows. The report is stored too.

    Answers without a series don't land, and files that cannot be parsed go to the
    quarantine; neither fails a step. Failed data checks fail the last step only.
    An error in a step is raised, and what was committed before it stays.
    """
    landed = ResponseFiles(spark, f"{root}/files")
    files = quotes.land_daily_series(watchlist, transport, fetched_on, landed, **rate)
    layers = daily.Layers(root)
    result = run_daily_batch(spark, files, table, layers, strict=False)
    counts = {"ingest": landed.listing(), "bronze": read_layer(spark, layers.bronze), "silver": read_layer(spark, layers.silver), "gold": read_layer(spark, layers.gold)}
    n_rows = {step: df.count() for step, df in counts.items()}
    n_rows |= {"load": result.audit["rows_new"], "models": result.mart.count(), "checks": result.report.agg(F.sum("failures")).first()[0]}
    failed = run_status(spark, layers.report) == "failed"
    rows = [(i, step, "FAILED" if step == "checks" and failed else "SUCCESS", n) for i, (step, n) in enumerate(n_rows.items(), 1)]
    write_layer(spark.createDataFrame(rows, "step_no int, step string, status string, n_rows long").coalesce(1), f"{root}/steps")
    return read_layer(spark, f"{root}/steps")


def correct_warehouse(table: MonthlyTable, fetched: DataFrame, path: str) -> DataFrame:
    """Bring ``table`` in line with ``fetched`` bars, one per symbol and date: revised
    days are corrected, missing ones filled in, new ones added, and the features after
    them renewed. Only months that hold such rows are rewritten, in one commit. The
    affected rows are stored under ``path``. Returns the table as it is afterwards,
    each row with what was done to it; a second run keeps every row."""
    write_layer(corrections.affected_rows(table.read(), fetched), path)
    affected = read_layer(table.spark, path)
    table.merge(affected, incremental.upsert)
    after = table.read().join(affected.select(*KEY_COLUMNS, "action"), KEY_COLUMNS, "left")
    return after.select(*GOLD_COLUMNS, F.coalesce("action", F.lit(corrections.KEPT)).alias("action"))


# ------------------------------------------------------------ job functions


def staging_view_job(spark: SparkSession, folder: str) -> DataFrame:
    return models.staging_view(tables.daily_prices(spark, folder))


def fact_view_job(spark: SparkSession, folder: str) -> DataFrame:
    return models.fact_view(staging_view_job(spark, folder))


def performance_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    return models.performance_mart(fact_view_job(spark, folder))


def market_beta_job(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each symbol's daily returns follow the market's."""
    return market.market_beta(performance_mart_job(spark, folder))


def _models(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    staging = staging_view_job(spark, folder)
    return staging, models.fact_view(staging)


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    staging, fact = _models(spark, folder)
    return quality.not_null_failures(staging, quality.STAGING_CHECKS).unionByName(
        quality.not_null_failures(fact, quality.FACT_CHECKS)
    )


def check_unique_key_job(spark: SparkSession, folder: str) -> DataFrame:
    staging, fact = _models(spark, folder)
    return quality.duplicate_keys(staging, quality.STAGING_CHECKS).unionByName(
        quality.duplicate_keys(fact, quality.FACT_CHECKS)
    )


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The nine checks' report, written to the run folder. A failing check marks
    the stored run as failed; the report is returned all the same."""
    staging, fact = _models(spark, folder)
    path = f"{run_folder(spark, 'quality_report')}/quality_report"
    return run_quality_checks(staging, fact, path, strict=False)


def high_water_marks_job(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.high_water_marks(tables.daily_prices(spark, folder))


def incremental_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    gold = daily.silver_to_gold_job(spark, folder)
    marks = incremental.high_water_marks(tables.daily_prices(spark, folder))
    return incremental.incremental_filter(gold, marks)


def load_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    gold = daily.silver_to_gold_job(spark, folder)
    return incremental.load_audit(gold, tables.daily_prices(spark, folder))


def incremental_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse after loading the new gold rows."""
    gold = daily.silver_to_gold_job(spark, folder)
    table = new_warehouse(spark, folder, "incremental_load")
    load_incremental(gold, table)
    return table.read()


def upsert_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse after merging the gold batch into the months it has."""
    gold = daily.silver_to_gold_job(spark, folder)
    table = monthly_warehouse(spark, folder, run_folder(spark, "upsert_prices"))
    incremental.assert_unique_keys(gold)
    table.merge(gold, incremental.upsert)
    return table.read()


def warehouse_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse corrected by all landed fetches, and what was done to each row."""
    fetched = daily.merged_history(daily.fetch_history_bars_job(spark, folder))
    root = run_folder(spark, "warehouse_corrections")
    return correct_warehouse(monthly_warehouse(spark, folder, root), fetched, f"{root}/corrections")


def warehouse_feature_recompute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every gold feature recomputed from the stored bars alone."""
    return features.gold_features(tables.daily_prices(spark, folder).select(*BAR_COLUMNS))


def incremental_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Features of newly arriving bronze bars, with stored history as context."""
    bronze = daily.raw_to_bronze_job(spark, folder)
    return incremental.incremental_features(tables.daily_prices(spark, folder), bronze)


def raw_to_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily batch; returns the mart over the loaded warehouse."""
    ensure_utc(spark)
    layers = daily.new_layers(spark, "raw_to_mart")
    table = new_warehouse(spark, folder, "raw_to_mart")
    result = run_daily_batch(spark, tables.quote_files(spark, folder), table, layers, strict=False)
    return result.mart


# DuckDB statements of what the warehouse jobs return, over ``daily_prices``.
STAGING_VIEW_SQL = """
SELECT symbol, date, open, high, low, close, volume, previous_close, price_change,
       daily_return_pct, moving_avg_7, moving_avg_20, rolling_volatility_20, volume_avg_20
FROM daily_prices
"""

PERFORMANCE_MART_SQL = """
SELECT symbol, date, close, daily_return_pct, moving_avg_7, moving_avg_20,
       rolling_volatility_20, volume, volume_avg_20, price_change
FROM daily_prices
"""

MARKET_BETA_SQL = """
WITH r AS (SELECT symbol, date, daily_return_pct AS own FROM daily_prices WHERE daily_return_pct IS NOT NULL AND NOT isnan(daily_return_pct)),
j AS (SELECT *, avg(own) OVER (PARTITION BY date) AS market FROM r)
SELECT symbol, count(*) AS n_days,
       CASE WHEN min(market) < max(market) THEN covar_samp(own, market) / var_samp(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM j GROUP BY symbol
"""

CHECK_NOT_NULL_SQL = """
SELECT 'staging' AS model, 'symbol' AS column_name, symbol, date FROM daily_prices WHERE symbol IS NULL
UNION ALL SELECT 'staging', 'date', symbol, date FROM daily_prices WHERE date IS NULL
UNION ALL SELECT 'staging', 'close', symbol, date FROM daily_prices WHERE close IS NULL
UNION ALL SELECT 'staging', 'volume', symbol, date FROM daily_prices WHERE volume IS NULL
UNION ALL SELECT 'fact', 'symbol', symbol, date FROM daily_prices WHERE symbol IS NULL
UNION ALL SELECT 'fact', 'date', symbol, date FROM daily_prices WHERE date IS NULL
UNION ALL SELECT 'fact', 'close', symbol, date FROM daily_prices WHERE close IS NULL
"""

CHECK_UNIQUE_KEY_SQL = """
WITH d AS (SELECT symbol, date, count(*) AS n FROM daily_prices GROUP BY symbol, date HAVING count(*) > 1)
SELECT 'staging' AS model, symbol, date, n FROM d
UNION ALL SELECT 'fact', symbol, date, n FROM d
"""

QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE symbol IS NULL) AS s, count(*) FILTER (WHERE date IS NULL) AS d,
         count(*) FILTER (WHERE close IS NULL) AS c, count(*) FILTER (WHERE volume IS NULL) AS v
  FROM daily_prices),
u AS (SELECT count(*) AS k FROM (SELECT 1 FROM daily_prices GROUP BY symbol, date HAVING count(*) > 1)),
r AS (
  SELECT 'staging' AS model, 'not_null' AS check_name, 'symbol' AS columns, s AS failures FROM c
  UNION ALL SELECT 'staging', 'not_null', 'date', d FROM c
  UNION ALL SELECT 'staging', 'not_null', 'close', c FROM c
  UNION ALL SELECT 'staging', 'not_null', 'volume', v FROM c
  UNION ALL SELECT 'staging', 'unique', 'symbol,date', k FROM u
  UNION ALL SELECT 'fact', 'not_null', 'symbol', s FROM c
  UNION ALL SELECT 'fact', 'not_null', 'date', d FROM c
  UNION ALL SELECT 'fact', 'not_null', 'close', c FROM c
  UNION ALL SELECT 'fact', 'unique', 'symbol,date', k FROM u)
SELECT model, check_name, columns, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""

HIGH_WATER_MARKS_SQL = "SELECT symbol, max(date) AS max_date FROM daily_prices GROUP BY symbol"

# Gold features over a relation of bars named ``bars``, as common table
# expressions to follow a ``WITH bars AS (...)``; ties are nudged away from
# zero by 1e-9 before rounding, as the Spark job does.
GOLD_FEATURE_CTES = """
f AS (
  SELECT symbol, date, open, high, low, close, volume,
         lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous_close
  FROM bars),
g AS (
  SELECT *, close - previous_close AS price_change,
         (close - previous_close) / nullif(previous_close, 0) * 100 AS daily_return_pct
  FROM f),
h AS (
  SELECT *,
    avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
    avg(close) OVER w20 AS ma20, stddev_samp(daily_return_pct) OVER w20 AS vol20, avg(volume) OVER w20 AS va20
  FROM g WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, date, open, high, low, close, volume, previous_close,
  round(price_change + sign(price_change) * 1e-9, 4) AS price_change,
  round(daily_return_pct + sign(daily_return_pct) * 1e-9, 4) AS daily_return_pct,
  round(ma7 + sign(ma7) * 1e-9, 4) AS moving_avg_7,
  round(ma20 + sign(ma20) * 1e-9, 4) AS moving_avg_20,
  round(vol20 + sign(vol20) * 1e-9, 4) AS rolling_volatility_20,
  round(va20 + sign(va20) * 1e-9, 2) AS volume_avg_20
FROM h
"""

WAREHOUSE_FEATURE_RECOMPUTE_SQL = (
    "WITH bars AS (SELECT symbol, date, open, high, low, close, volume FROM daily_prices),"
    + GOLD_FEATURE_CTES
)

# Over ``daily_prices`` and ``fetched``, the newest fetched bar of each symbol and date.
WAREHOUSE_CORRECTIONS_SQL = (
    """
WITH m AS (
  SELECT symbol, date, s.symbol IS NOT NULL AS was_stored, f.symbol IS NOT NULL AS was_fetched,
         s AS old, f AS new,
         f.symbol IS NOT NULL AND (s.symbol IS NULL
           OR (s.open, s.high, s.low, s.close, s.volume) IS DISTINCT FROM (f.open, f.high, f.low, f.close, f.volume)) AS changed
  FROM daily_prices s FULL JOIN fetched f USING (symbol, date)),
a AS (
  SELECT *, bool_or(changed) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS affected FROM m),
bars AS (
  SELECT symbol, date, if(was_fetched, new.open, old.open) AS open, if(was_fetched, new.high, old.high) AS high,
         if(was_fetched, new.low, old.low) AS low, if(was_fetched, new.close, old.close) AS close,
         if(was_fetched, new.volume, old.volume) AS volume
  FROM m),
renewed AS (WITH """
    + GOLD_FEATURE_CTES.strip()
    + """)
SELECT r.*, if(a.was_stored, 'updated', 'inserted') AS action FROM renewed r JOIN a USING (symbol, date) WHERE a.affected
UNION ALL
SELECT s.*, 'kept' FROM daily_prices s JOIN a USING (symbol, date) WHERE NOT a.affected
"""
)
