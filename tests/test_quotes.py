"""Fetching with a stand-in transport."""

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketframe.operators import landing
from marketframe.plans import warehouse
from marketframe.schemas import GOLD_SCHEMA
from marketframe.session import run_folder
from marketframe.sources import quotes
from marketframe.sources.landing import ResponseFiles
from marketframe.sources.warehouse import ParquetWarehouseTable


def test_fetch_lands_responses(spark):
    wl = spark.createDataFrame([("qxv",), (" QXV",), ("BRK.B",)], "symbol string")
    calls = []

    def transport(symbol):
        # Made-up responses standing in for the quote service.
        calls.append(symbol)
        return 200, '{"Time Series (Daily)": {"2024-01-02": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1"}}}'

    got = quotes.fetch_daily_series(quotes.fetch_requests(wl), transport, dt.date(2024, 1, 3), partitions=2, min_interval_s=0)
    rows = sorted(r.path for r in got.collect())
    assert rows == ["landing/fetched=2024-01-03/brk.b_daily_raw.json", "landing/fetched=2024-01-03/qxv_daily_raw.json"]
    assert {r.symbol: r.accepted for r in landing.validate_files(got).collect()} == {"QXV": True, "BRK.B": True}


def test_http_error_fails(spark):
    wl = spark.createDataFrame([("A",)], "symbol string")
    got = quotes.fetch_daily_series(quotes.fetch_requests(wl), lambda s: (503, ""), dt.date(2024, 1, 3), min_interval_s=0)
    with pytest.raises(Exception, match="HTTP 503"):
        got.collect()


def series_body(close):
    """A made-up response with one day."""
    return '{"Time Series (Daily)": {"2024-01-02": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "%s", "5. volume": "1"}}}' % close


def test_each_request_is_sent_once_and_lands_as_a_file(spark, tmp_path):
    sent = tmp_path / "sent"
    sent.mkdir()
    answers = {"A": series_body(5), "B": series_body("oops"), "C": '{"Note": "made up"}'}

    def transport(symbol):
        (sent / f"{symbol}-{uuid.uuid4()}").touch()
        return 200, answers[symbol]

    watchlist = spark.createDataFrame([("a",), ("B",), ("C ",)], "symbol string")
    files = ResponseFiles(spark, run_folder(spark, "files"))
    landed = quotes.land_daily_series(watchlist, transport, dt.date(2024, 1, 3), files, min_interval_s=0)
    assert landed.count() == 2 and {r.path[-17:]: r.body for r in landed.collect()} == {"/a_daily_raw.json": series_body(5), "/b_daily_raw.json": series_body("oops")}
    assert sorted(p.name[0] for p in sent.iterdir()) == ["A", "B", "C"]
    # Another day's fetch adds its files.
    quotes.land_daily_series(watchlist, transport, dt.date(2024, 1, 4), files, min_interval_s=0)
    assert files.read().count() == 4


def test_answers_land_as_plain_files_under_their_names(spark):
    answers = {s: series_body(i) for i, s in enumerate(["QXV", "^GSPC", "_X", ".Y", "A B+C%", "D/E"])}
    root = run_folder(spark, "files")
    watchlist = spark.createDataFrame([(s,) for s in answers], "symbol string")
    landed = quotes.land_daily_series(watchlist, lambda s: (200, answers[s]), dt.date(2024, 1, 3), ResponseFiles(spark, root), min_interval_s=0)
    assert {r.path: r.body for r in landed.collect()} == {f"landing/fetched=2024-01-03/{s.lower()}_daily_raw.json": body for s, body in answers.items()}
    files = [p for p in Path(root).rglob("*_daily_raw.json*") if p.is_file()]
    assert len(files) == len(answers) and "qxv_daily_raw.json" in {p.name for p in files}


def test_a_day_reports_each_step(spark):
    table = ParquetWarehouseTable(spark, run_folder(spark, "day") + "/warehouse")
    old = spark.createDataFrame([("A", dt.date(2024, 1, 1), 5.0)], "symbol string, date date, close double")
    table.create(old.select(*[F.col(f.name) if f.name in old.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in GOLD_SCHEMA.fields]))
    answers = {"A": series_body(5), "B": series_body("oops"), "C": '{"Note": "made up"}'}
    watchlist = spark.createDataFrame([(s,) for s in answers], "symbol string")
    steps = warehouse.run_day(spark, watchlist, lambda s: (200, answers[s]), dt.date(2024, 1, 3), table, run_folder(spark, "day"), min_interval_s=0)
    assert [tuple(r) for r in steps.orderBy("step_no").collect()] == [
        (1, "ingest", "SUCCESS", 2), (2, "bronze", "SUCCESS", 1), (3, "silver", "SUCCESS", 1), (4, "gold", "SUCCESS", 1),
        (5, "load", "SUCCESS", 1), (6, "models", "SUCCESS", 2), (7, "checks", "FAILED", 1),
    ]
