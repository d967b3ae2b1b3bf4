"""Reading a landing tree of files, and the warehouse snapshot table."""

import os
import tempfile

from marketframe.operators import landing
from marketframe.session import run_folder
from marketframe.sources.landing import read_current_files, read_landed_files, store_current_files
from marketframe.sources.warehouse import ParquetWarehouseTable


def test_read_landed_tree(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    # Made-up landed files: one series, one quota note, a marker and a partial write.
    files = {
        "fetched=2024-07-01/aaa_daily_raw.json": '{\n "Time Series (Daily)": {"2024-06-28": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "7"}}\n}',
        "fetched=2024-07-01/bbb_daily_raw.json": '{"Note": "limit"}',
        "fetched=2024-07-01/_SUCCESS": "",
        "fetched=2024-07-02/aaa_daily_raw.json.tmp": '{"Time',
    }
    for rel, body in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as fh:
            fh.write(body)
    listed = read_landed_files(spark, root)
    got = {r.path: r.body for r in listed.collect()}
    assert {p: b for p, b in got.items() if b} == {p: b for p, b in files.items() if b}
    verdicts = {r.symbol: r.reason for r in landing.validate_files(listed).collect()}
    assert verdicts == {"AAA": None, "BBB": "no_series"}


def test_landing_layer_replaces_only_fetched_symbols(spark):
    root = run_folder(spark, "landing-layer")
    row = "path string, modified_at timestamp_ntz, accepted boolean, reason string, n_fetches bigint, body string, symbol string"
    first = spark.createDataFrame([("a1", None, True, None, 1, "x", "A"), ("b1", None, True, None, 1, "y", "B")], row)
    store_current_files(first, root)
    second = spark.createDataFrame([("a2", None, True, None, 2, "z", "A")], row)
    store_current_files(second, root)
    got = {r.symbol: r.path for r in read_current_files(spark, root).collect()}
    assert got == {"A": "a2", "B": "b1"}


def test_snapshots(spark):
    table = ParquetWarehouseTable(spark, run_folder(spark, "snap") + "/t")
    df = spark.createDataFrame([(1,)], "x int")
    table.create(df)
    table.append(df)
    assert table.read().count() == 2
    table.replace(df)
    assert table.snapshot_numbers() == [0, 1] and table.read().count() == 1


def test_unfinished_load_stays_unseen(spark):
    table = ParquetWarehouseTable(spark, run_folder(spark, "snap") + "/t")
    df = spark.createDataFrame([(1,)], "x int")
    table.create(df)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.root}/snapshot=000000-load=000001")
    assert table.read().count() == 1
    table.append(df)
    assert table.read().count() == 2


def test_landing_layer_keeps_empty_symbol(spark):
    root = run_folder(spark, "landing") + "/landing"
    row = "path string, modified_at timestamp_ntz, accepted boolean, reason string, n_fetches bigint, body string, symbol string"
    store_current_files(spark.createDataFrame([("p", None, True, None, 1, "x", "")], row), root)
    assert read_current_files(spark, root).first()["symbol"] == ""


def test_merge_statement():
    from marketframe.sources.warehouse import merge_statement

    sql = merge_statement("finance.daily_prices", "finance.daily_prices_stage", ["symbol", "date", "close"], ["symbol", "date"])
    assert sql == (
        "MERGE INTO finance.daily_prices t USING finance.daily_prices_stage s ON t.symbol = s.symbol AND t.date = s.date "
        "WHEN MATCHED THEN UPDATE SET close = s.close "
        "WHEN NOT MATCHED THEN INSERT (symbol, date, close) VALUES (s.symbol, s.date, s.close)"
    )
