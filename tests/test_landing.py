"""Landing, bronze, silver and gold against the plain-Python rules."""

import datetime as dt
import json

import pandas as pd
import pytest

from marketframe.operators import landing
from marketframe.plans import daily
from tests import plain_rules as ref
from tests.helpers import assert_same

GOLD_KEYS = ["symbol", "date"]


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(folder):
    return pd.read_parquet(f"{folder}/quote_files.parquet")


def test_file_validation(spark, folder, files):
    expected = ref.validate(files)[["path", "symbol", "accepted", "reason", "n_days"]]
    expected["n_days"] = expected["n_days"].astype("Int64")
    actual = daily.file_validation_job(spark, folder).toPandas()
    actual["n_days"] = actual["n_days"].astype("Int64")
    assert_same(actual, expected, ["path"])


def test_raw_landing(spark, folder, files):
    expected = ref.landing(ref.validate(files))
    assert_same(daily.raw_landing_job(spark, folder).toPandas(), expected, ["symbol"])


def test_raw_to_bronze(spark, folder, files):
    assert_same(daily.raw_to_bronze_job(spark, folder).toPandas(), ref.bronze(files), GOLD_KEYS)


def test_bronze_to_silver_keeps_rows(spark, folder, files):
    silver = daily.bronze_to_silver_job(spark, folder)
    assert [f.simpleString() for f in silver.schema.fields] == [
        "symbol:string", "date:date", "open:double", "high:double", "low:double", "close:double", "volume:bigint",
    ]
    assert_same(silver.toPandas(), ref.bronze(files), GOLD_KEYS)


def test_silver_to_gold(spark, folder, files):
    assert_same(daily.silver_to_gold_job(spark, folder).toPandas(), ref.gold(ref.bronze(files)), GOLD_KEYS)


def test_gold_preview_is_first_ten(spark, folder, files):
    expected = ref.gold(ref.bronze(files)).sort_values(GOLD_KEYS).head(10)
    assert_same(daily.gold_preview_job(spark, folder).toPandas(), expected, GOLD_KEYS)


def test_distinct_symbols(spark, folder, files):
    got = [r.symbol for r in daily.distinct_symbols_job(spark, folder).collect()]
    assert got == sorted(set(ref.bronze(files)["symbol"]))


def test_fetch_history_and_revisions(spark, folder, files):
    valid = ref.validate(files)
    hist = ref.bars(valid, keep_path=True)
    hist = hist[["path", "symbol", "modified_at", "date", "open", "high", "low", "close", "volume"]]
    assert_same(daily.fetch_history_bars_job(spark, folder).toPandas(), hist, ["path", "date"])
    rows = []
    for (sym, d), g in hist.groupby(["symbol", "date"]):
        versions = {tuple(x) for x in g[["open", "high", "low", "close", "volume"]].itertuples(index=False)}
        if len(g) >= 2 and len(versions) > 1:
            latest = g.sort_values(["modified_at", "path"]).iloc[-1]
            rows.append((sym, d, len(g), len(versions), g["close"].min(), g["close"].max(), latest.close))
    expected = pd.DataFrame(
        rows, columns=["symbol", "date", "n_files", "n_versions", "min_close", "max_close", "latest_close"]
    )
    assert_same(daily.fetch_revisions_job(spark, folder).toPandas(), expected, GOLD_KEYS)


def test_watchlist_coverage(spark, folder, files):
    wl = pd.read_parquet(f"{folder}/watchlist.parquet")
    land = ref.landing(ref.validate(files)).set_index("symbol")
    last = ref.bronze(files).groupby("symbol")["date"].max()
    rows = []
    for sym in sorted({s.strip().upper() for s in wl["symbol"]}):
        path = land["path"].get(sym)
        status = "missing" if path is None else ("ok" if land["accepted"][sym] else "rejected")
        rows.append((sym, sym.lower() + "_daily_raw.json", path, status, last.get(sym)))
    expected = pd.DataFrame(rows, columns=["symbol", "file_name", "path", "status", "last_date"])
    assert_same(daily.watchlist_coverage_job(spark, folder).toPandas(), expected, ["symbol"])


def test_row_counts(spark, folder, files):
    valid = ref.validate(files)
    b = ref.bronze(files)
    stored = len(pd.read_parquet(f"{folder}/daily_prices.parquet"))
    got = {r.layer: r.n_rows for r in daily.row_counts_job(spark, folder).collect()}
    assert got == {"landing": len(ref.landing(valid)), "bronze": len(b), "silver": len(b), "gold": len(b), "warehouse": stored}


def _series(days: dict) -> str:
    return json.dumps({"Meta Data": {"2. Symbol": "IGNORED"}, "Time Series (Daily)": days}, indent=4)


DAY = {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": "1.5", "5. volume": "10"}


def test_small_bodies(spark):
    # Made-up landed files covering each rejection rule.
    when = dt.datetime(2024, 7, 1, 12, 0)
    bodies = {
        "landing/fetched=2024-07-01/brk.b_daily_raw.json": _series({"2024-01-02": DAY}),
        "landing/fetched=2024-07-01/note_daily_raw.json": json.dumps({"Note": "limit"}),
        "landing/fetched=2024-07-01/empty_daily_raw.json": _series({}),
        "landing/fetched=2024-07-01/nohigh_daily_raw.json": _series({"2024-01-02": {k: v for k, v in DAY.items() if k != "2. high"}}),
        "landing/fetched=2024-07-01/fracvol_daily_raw.json": _series({"2024-01-02": dict(DAY, **{"5. volume": "1.5"})}),
        "landing/fetched=2024-07-01/baddate_daily_raw.json": _series({"2024-02-30": DAY}),
        "landing/fetched=2024-07-01/notobj_daily_raw.json": _series({"2024-01-02": "x"}),
        "landing/fetched=2024-07-01/trunc_daily_raw.json": _series({"2024-01-02": DAY})[:40],
        "landing/fetched=2024-07-01/other.json": _series({"2024-01-02": DAY}),
        "landing/fetched=2024-07-01/_SUCCESS": "",
        "landing/fetched=2024-07-01/extra_daily_raw.json": _series({"2024-01-02": dict(DAY, **{"6. x": {"k": 1}})}),
    }
    dup = '{"Time Series (Daily)": {"2024-01-02": {"1. open": "9"}, "2024-01-02": %s}}' % json.dumps(DAY)
    bodies["landing/fetched=2024-07-01/dup_daily_raw.json"] = dup
    bodies["landing/fetched=2024-07-01/dupbad_daily_raw.json"] = dup.replace('{"1. open": "9"}', '"x"')
    bodies["landing/fetched=2024-07-01/text_daily_raw.json"] = json.dumps({"Time Series (Daily)": "{}"})
    bodies["landing/fetched=2024-07-01/more_daily_raw.json"] = _series({"2024-01-02": DAY}) + " more"
    rows = [(p, when, len(b.encode()), b) for p, b in bodies.items()]
    files = spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, body string")
    got = {r.symbol: (r.accepted, r.reason, r.n_days) for r in landing.validate_files(files).collect()}
    assert got == {
        "BRK.B": (True, None, 1),
        "NOTE": (False, "no_series", None),
        "EMPTY": (True, None, 0),
        "NOHIGH": (False, "bad_day", 1),
        "FRACVOL": (False, "bad_day", 1),
        "BADDATE": (False, "bad_day", 1),
        "NOTOBJ": (False, "bad_day", 1),
        "TRUNC": (False, "no_series", None),
        "EXTRA": (True, None, 1),
        "DUP": (True, None, 1),
        "DUPBAD": (True, None, 1),
        "TEXT": (False, "no_series", None),
        "MORE": (False, "no_series", None),
    }
    bars = {r.symbol: r for r in daily.bars.bronze_bars(landing.parse_files(files)).collect()}
    assert set(bars) == {"BRK.B", "EXTRA", "DUP", "DUPBAD"}
    assert bars["DUP"].open == 1.0 and bars["DUP"].volume == 10


def test_merged_history_gold(spark, folder, files):
    hist = ref.bars(ref.validate(files), keep_path=True)
    newest = hist.sort_values(["modified_at", "path"]).groupby(["symbol", "date"], as_index=False).last()
    merged = newest[["symbol", "date", "open", "high", "low", "close", "volume"]]
    assert_same(daily.merged_history_gold_job(spark, folder).toPandas(), ref.gold(merged), GOLD_KEYS)
