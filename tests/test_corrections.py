"""Corrections of the stored warehouse by later fetches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketframe.operators import corrections
from marketframe.plans import daily, warehouse
from marketframe.schemas import BAR_SCHEMA, GOLD_COLUMNS
from marketframe.session import run_folder
from marketframe.sources.warehouse import MonthlyTable
from tests.helpers import assert_same, duck

FIRST = dt.date(2024, 1, 1)


def bars(spark, symbol, closes):
    """Bars on the days with the given numbers, made up for the test."""
    rows = [(symbol, FIRST + dt.timedelta(days=n), 1.0, 2.0, 1.0, close, 5) for n, close in closes.items()]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def stored_table(spark, rows):
    table = MonthlyTable(spark, run_folder(spark, "corrections") + "/warehouse")
    table.write(rows.select(*[F.col(c) if c in rows.columns else F.lit(-1.0).alias(c) for c in GOLD_COLUMNS]))
    return table


def correct(table, fetched):
    return warehouse.correct_warehouse(table, fetched, run_folder(table.spark, "corrections") + "/affected")


def test_a_change_reaches_twenty_rows_further(spark):
    table = stored_table(spark, bars(spark, "A", {n: 10.0 for n in range(60)}).unionByName(bars(spark, "B", {0: 1.0, 2: None})))
    before = table.versions()
    fetched = bars(spark, "A", {35: 10.0, 36: 11.0}).unionByName(bars(spark, "B", {2: 3.0, 1: 2.0, 80: 4.0}))
    rows = {(r.symbol, (r.date - FIRST).days): r for r in correct(table, fetched).collect()}
    assert {n for (s, n), r in rows.items() if s == "A" and r.action == "updated"} == set(range(36, 57))
    assert {n: r.action for (s, n), r in rows.items() if s == "B"} == {0: "kept", 1: "inserted", 2: "updated", 80: "inserted"}
    assert rows["A", 35].previous_close == -1.0 and rows["A", 37].price_change == -1.0 and rows["B", 2].previous_close == 2.0
    assert len(rows) == 64
    again = correct(table, fetched)
    assert again.where("action <> 'kept'").isEmpty() and again.count() == 64
    assert before.keys() <= table.versions().keys()


def test_only_months_with_affected_rows_are_rewritten(spark):
    table = stored_table(spark, bars(spark, "A", {n: 10.0 for n in range(0, 120, 2)}))
    correct(table, bars(spark, "A", {100: 12.0}))
    assert table.versions() == {"2024-01": 0, "2024-02": 0, "2024-03": 0, "2024-04": 1}


def test_empty_sides(spark):
    empty = bars(spark, "A", {0: 1.0}).limit(0)
    filled = correct(stored_table(spark, empty), bars(spark, "A", {0: 1.0, 1: 2.0}))
    assert [r.action for r in filled.collect()] == ["inserted"] * 2
    kept = correct(stored_table(spark, bars(spark, "A", {0: 1.0})), empty)
    assert [r.action for r in kept.collect()] == ["kept"]


def test_one_exchange_serves_merge_and_features(spark):
    df = corrections.affected_rows(bars(spark, "A", {0: 1.0}), bars(spark, "A", {1: 1.0}))
    assert df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_stored_tables_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    con = duck(folder)
    con.register("fetched", daily.merged_history(daily.fetch_history_bars_job(spark, folder)).toPandas())
    expected = con.execute(warehouse.WAREHOUSE_CORRECTIONS_SQL).df()
    actual = warehouse.warehouse_corrections_job(spark, folder).toPandas()
    assert_same(actual, expected, ["symbol", "date"])
    assert set(actual["action"]) == {"inserted", "updated", "kept"}
