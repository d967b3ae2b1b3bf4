"""Live averages against stored closes, and merges by month."""

import datetime as dt

from marketframe.operators import as_of
from marketframe.session import run_folder
from marketframe.sources.warehouse import MonthlyTable

DAY = dt.date(2024, 3, 5)


def test_moves_since_the_last_stored_close(spark):
    days = [(0, 50.0), (-1, 40.0), (-9, 30.0), (3, 99.0)]
    prices = [("A", DAY + dt.timedelta(d), c) for d, c in days] + [("B", DAY - dt.timedelta(2), None), ("B", DAY - dt.timedelta(3), 7.0), ("Z", DAY - dt.timedelta(1), 0.0), (None, DAY - dt.timedelta(1), 5.0)]
    at = lambda h, m, s: dt.datetime(2024, 3, 5, h, m, s)
    # The first window starts on the day before, 20 s before midnight.
    averages = [("A", 44.0, at(0, 0, 10)), ("A", 44.0, at(14, 0, 0)), ("B", 8.0, at(14, 0, 0)), ("a", 8.0, at(14, 0, 0)), ("Z", 8.0, at(14, 0, 0)), (None, 8.0, at(14, 0, 0)), ("A", None, at(15, 0, 0))]
    got = as_of.live_returns(
        spark.createDataFrame(averages, "symbol string, rolling_avg double, tick_timestamp timestamp"),
        spark.createDataFrame(prices, "symbol string, date date, close double"),
        30,
    )
    before = lambda d: DAY - dt.timedelta(d)
    assert {(r.symbol, r.tick_timestamp.hour): tuple(r)[3:] for r in got.collect()} == {
        ("A", 0): (before(9), 30.0, 14.0, 46.6667),
        ("A", 14): (before(1), 40.0, 4.0, 10.0),
        ("B", 14): (before(2), None, None, None),
        ("a", 14): (None, None, None, None),
        ("Z", 14): (before(1), 0.0, 8.0, None),
        (None, 14): (None, None, None, None),
        ("A", 15): (before(1), 40.0, None, None),
    }


def test_merge_after_one_that_failed(spark):
    root = run_folder(spark, "monthly")
    table = MonthlyTable(spark, root)
    rows = spark.createDataFrame([("A", dt.date(2024, 1, 2))], "symbol string, date date")
    table.write(rows)
    rows.write.parquet(f"{root}/version=000001/month=2024-01")
    table.write(rows)
    assert table.versions() == {"2024-01": 2} and table.read().count() == 1
