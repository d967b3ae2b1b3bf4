"""Incremental load, merge, checks and features on small built tables."""

import datetime as dt

import pandas as pd
import pytest

from marketframe.operators import  quality
from marketframe.plans import warehouse
from marketframe.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from marketframe.session import run_folder
from marketframe.sources.warehouse import ParquetWarehouseTable
from tests import plain_rules as ref
from tests.helpers import assert_same


def d(day):
    return dt.date(2024, 1, day)


def gold_row(symbol, day, close, ret=0.0):
    return (symbol, d(day), close, close, close, close, 100, None, None, ret, close, close, None, 100.0)


def frame(spark, rows):
    return spark.createDataFrame(rows, GOLD_SCHEMA)


@pytest.fixture
def stored(spark):
    return frame(spark, [gold_row("AAA", 2, 10.0), gold_row("AAA", 4, 11.0), gold_row("CCC", 2, 5.0)])


@pytest.fixture
def batch(spark):
    return frame(
        spark,
        [
            gold_row("AAA", 3, 10.5),
            gold_row("AAA", 4, 99.0),
            gold_row("AAA", 8, 12.0),
            gold_row("BBB", 2, 7.0, ret=float("nan")),
        ],
    )


def test_incremental_load_and_audit(spark, stored, batch):
    table = ParquetWarehouseTable(spark, run_folder(spark, "t") + "/w")
    table.create(stored)
    audit = warehouse.load_incremental(batch, table)
    assert audit.asDict() == {"rows_read": 4, "rows_skipped": 2, "rows_new": 2, "rows_total": 5}
    after = {(r.symbol, r.date): r for r in table.read().collect()}
    assert len(after) == 5
    assert after[("AAA", d(4))].close == 11.0
    assert after[("BBB", d(2))].daily_return_pct is None
    again = warehouse.load_incremental(batch, table)
    assert again.asDict() == {"rows_read": 4, "rows_skipped": 4, "rows_new": 0, "rows_total": 5}
    assert table.read().count() == 5


def test_nine_checks_each_fail_once(spark):
    rows = [
        ("AAA", d(2), 1.0, 10),
        ("AAA", d(2), 2.0, 10),
        (None, d(3), 1.0, 10),
        ("BBB", None, 1.0, 10),
        ("BBB", d(3), None, None),
    ]
    df = spark.createDataFrame(rows, "symbol string, date date, close double, volume bigint")
    report = quality.check_report([(df, quality.STAGING_CHECKS), (df, quality.FACT_CHECKS)]).collect()
    assert len(report) == 9
    assert all(r.failures == 1 and not r.passed for r in report)
    with pytest.raises(quality.DataQualityError):
        quality.enforce(report)
    nulls = quality.not_null_failures(df, quality.STAGING_CHECKS).collect()
    assert sorted(r.column_name for r in nulls) == ["close", "date", "symbol", "volume"]


def test_failed_check_marks_the_run_as_failed(spark, stored):
    root = run_folder(spark, "checks")
    warehouse.run_quality_checks(stored, stored, f"{root}/good")
    assert warehouse.run_status(spark, f"{root}/good") == "passed"
    twice = stored.unionByName(stored)
    assert warehouse.run_quality_checks(twice, stored, f"{root}/bad", strict=False).count() == 9
    assert warehouse.run_status(spark, f"{root}/bad") == "failed"


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_load_jobs_on_stored_tables(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    files = pd.read_parquet(f"{folder}/quote_files.parquet")
    stored = pd.read_parquet(f"{folder}/daily_prices.parquet")
    gold = ref.gold(ref.bronze(files))
    marks = stored.groupby("symbol")["date"].max()
    keep = gold.apply(lambda r: r.symbol not in marks or r.date > marks[r.symbol], axis=1)
    new = gold[keep]
    assert_same(warehouse.incremental_filter_job(spark, folder).toPandas(), new, ["symbol", "date"])
    audit = warehouse.load_audit_job(spark, folder).first().asDict()
    assert audit == {"rows_read": len(gold), "rows_skipped": len(gold) - len(new), "rows_new": len(new), "rows_total": len(stored) + len(new)}
    loaded = pd.concat([stored[GOLD_COLUMNS], new], ignore_index=True)
    assert_same(warehouse.incremental_load_job(spark, folder).toPandas(), loaded, ["symbol", "date"])
    keys = set(zip(gold.symbol, gold.date))
    kept = stored[[(s, x) not in keys for s, x in zip(stored.symbol, stored.date)]]
    merged = pd.concat([kept[GOLD_COLUMNS], gold], ignore_index=True)
    assert_same(warehouse.upsert_prices_job(spark, folder).toPandas(), merged, ["symbol", "date"])
    mart = warehouse.raw_to_mart_job(spark, folder).toPandas()
    assert_same(mart, loaded[list(mart.columns)], ["symbol", "date"])
