"""All fetch days at once against one daily batch after another."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketframe.plans import backfill, daily, warehouse
from marketframe.schemas import GOLD_COLUMNS
from marketframe.session import run_folder
from marketframe.sources.warehouse import ParquetWarehouseTable
from tests.helpers import assert_same


def one_run_per_day(spark, files, stored):
    """The warehouse and the reports after a real run for each fetch day."""
    table = ParquetWarehouseTable(spark, run_folder(spark, "runs") + "/warehouse")
    table.create(stored.select(*GOLD_COLUMNS))
    day = F.to_date("modified_at")
    loaded, reports = [], []
    for row in files.select(day.alias("day")).distinct().orderBy("day").collect():
        before = table.read()
        seen = {(r.symbol, r.date) for r in before.select("symbol", "date").collect()}
        run = warehouse.run_daily_batch(spark, files.where(day <= row.day), table, daily.new_layers(spark, "run"), strict=False)
        failures = sum(r.failures for r in run.report.collect())
        reports.append((row.day, run.audit.rows_read, run.audit.rows_skipped, run.audit.rows_new, run.audit.rows_total, failures, "failed" if failures else "passed"))
        loaded += [(r.symbol, r.date, row.day) for r in table.read().collect() if (r.symbol, r.date) not in seen]
    runs = spark.createDataFrame(loaded, "symbol string, date date, run_date date")
    return table.read().join(runs, ["symbol", "date"], "left").select(*GOLD_COLUMNS, "run_date"), reports


def made_up_files(spark):
    """Made up for the test: one symbol is fetched on three days, revised, broken and
    late; another has no stored rows; one answer has no series."""

    def body(days, close="10.5"):
        day = lambda c: {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": c, "5. volume": "5"}
        return json.dumps({"Time Series (Daily)": {f"2024-01-{d:02d}": day(close) for d in days}})

    at = lambda day, hour: dt.datetime(2024, 2, day, hour)
    rows = [
        ("a/aaa_daily_raw.json", at(1, 9), body([2, 3, 4])),
        ("b/aaa_daily_raw.json", at(1, 10), body([2, 3, 4, 5], "11")),
        ("c/aaa_daily_raw.json", at(2, 9), body([5, 6], "oops")),
        ("d/aaa_daily_raw.json", at(4, 9), body([5, 8, 9], "12")),
        ("e/new_daily_raw.json", at(2, 9), body([8])),
        ("f/new_daily_raw.json", at(4, 9), '{"Note": "made up"}'),
        ("g/_SUCCESS", at(3, 9), ""),
    ]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, body string")


def test_backfill_equals_run_after_run(spark):
    stored = spark.createDataFrame([("AAA", dt.date(2024, 1, 3), 9.0, None), ("OLD", dt.date(2024, 1, 3), None, None)], "symbol string, date date, close double, volume bigint")
    stored = stored.select(*[F.col(c) if c in stored.columns else F.lit(None).cast("double").alias(c) for c in GOLD_COLUMNS])
    files = made_up_files(spark)
    expected, reports = one_run_per_day(spark, files, stored)
    after, runs = backfill.backfill(files, stored, run_folder(spark, "backfill"))
    assert_same(after.toPandas(), expected.toPandas(), ["symbol", "date"])
    assert [tuple(r) for r in runs.orderBy("run_date").collect()] == reports
    again, _ = backfill.backfill(files, after, run_folder(spark, "backfill"))
    assert again.count() == after.count()


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_backfill_of_stored_tables_adds_nothing_twice(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    after = backfill.daily_run_backfill_job(spark, folder)
    assert after.where("run_date IS NOT NULL").count() > 0
    assert after.groupBy("symbol", "date").count().where("count > 1").isEmpty()
    files = spark.read.parquet(f"{folder}/quote_files.parquet")
    again, _ = backfill.backfill(files, after, run_folder(spark, "again"))
    assert again.where("run_date IS NOT NULL").isEmpty()
