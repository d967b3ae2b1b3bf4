"""Tick decoding, last-N averages, console lines and publishing."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketframe.functions import ticks as codec
from marketframe.operators import ticks
from marketframe.schemas import MESSAGE_SCHEMA
from tests.helpers import assert_same

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def messages(spark, values, arrivals=None):
    rows = []
    for i, v in enumerate(values):
        raw = v if isinstance(v, bytes) else json.dumps(v).encode() if not isinstance(v, str) else v.encode()
        at = arrivals[i] if arrivals else T0 + dt.timedelta(milliseconds=10 * i)
        rows.append((None, bytearray(raw), "t", 0, i, at, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_plain_messages_skip_the_parser_and_decode_alike(spark):
    # Made-up messages; the same fields in another order always take the parser.
    cases = [("A", "12.5", "2024-03-05T14:30:01.25"), ("a [b]", "0", "2024-02-29T00:00:00"), ("", "7.10", "2023-02-29T10:00:00"), ("B.C", "123456789012345", "2024-03-05T24:00:00")]
    plain = ['{"symbol": "%s", "price": %s, "timestamp": "%s"}' % c for c in cases]
    turned = ['{"timestamp": "%s", "price": %s, "symbol": "%s"}' % c[::-1] for c in cases]
    others = [plain[0].replace(*c) for c in [("12.5", "-12.5"), ("12.5", "012.5"), ("A", "\\\\u0041"), ("A", "é"), ("}", ', "x": 1}'), ("}", "} "), ("T", " ")]]
    kinds = messages(spark, plain + turned + others).orderBy("offset").select(codec.is_plain(F.col("value").cast("string")))
    assert [r[0] for r in kinds.collect()] == [True] * 4 + [False] * 11
    fields = [tuple(r) for r in ticks.parse_ticks(messages(spark, plain + turned)).orderBy("offset").select("symbol", "price", "tick_timestamp").collect()]
    assert fields[:4] == fields[4:]
    assert fields[0] == ("A", 12.5, dt.datetime(2024, 3, 5, 14, 30, 1, 250000)) and fields[2] == ("", 7.1, None)


def test_window_totals_deal_out_the_ticks_once(spark):
    at = dt.datetime(2024, 3, 5, 14, 30)
    counted = spark.createDataFrame([("A", at, 7, 3.0, 2, at), ("A", at, 8, 4.0, 1, at)], "symbol string, window_end timestamp, batch long, total double, n_prices long, tick_timestamp timestamp")
    before = spark.createDataFrame([("A", at, 10.0, 5, at)], "symbol string, window_end timestamp, total double, n_prices long, latest_event timestamp")
    totals = ticks.window_totals(counted, before)
    assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.batch, r.total, r.n_prices) for r in totals.collect()) == [(7, 13.0, 7), (8, 17.0, 8)]


def test_decoding_cases(spark):
    # Made-up messages, including deliberately defective ones.
    vals = [
        "nope",
        '{"symbol":"A","price":3,"x":1}',
        '{"symbol":"A","price":"12.5"}',
        '{"symbol":"A","price":"abc","timestamp":"z"}',
        '{"symbol":"A","price":1.5,"timestamp":"2024-03-05T14:30:01"}',
        '{"symbol":"a b","price":1.5,"timestamp":"2024-03-05T14:30:01.123456"}',
        '{"symbol":7,"price":null,"timestamp":"2024-03-05 14:30:01"}',
        "null",
        "",
        '{"symbol":"A","price":2',
        '{"symbol":7,"price":2,"x":{"symbol":"Z"}}',
        '{"symbol":"A","price":"NaN"}',
        '{"symbol":"A","price":2} more',
        '{"symbol":"A","price":2},{"symbol":"B","price":3}',
    ]
    got = [(r.symbol, r.price, r.tick_timestamp) for r in ticks.parse_ticks(messages(spark, vals)).orderBy("offset").collect()]
    assert got == [
        (None, None, None),
        ("A", 3.0, None),
        ("A", None, None),
        ("A", None, None),
        ("A", 1.5, dt.datetime(2024, 3, 5, 14, 30, 1)),
        ("a b", 1.5, dt.datetime(2024, 3, 5, 14, 30, 1, 123456)),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, 2.0, None),
        ("A", None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_last_n_small(spark):
    # Made-up ticks: one symbol with prices 1 to 12, another interleaved.
    vals = []
    for p in range(1, 13):
        vals.append({"symbol": "S", "price": float(p), "timestamp": "2024-01-01T09:00:00"})
        vals.append({"symbol": "O", "price": 100.0 + p})
    out = ticks.last_n_average(ticks.parse_ticks(messages(spark, vals))).where("symbol = 'S'").orderBy("offset").collect()
    assert [r.n_ticks for r in out] == list(range(1, 11)) + [10, 10]
    assert [r.rolling_avg for r in out] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5, 5.5, 6.5, 7.5]


@pytest.mark.parametrize("rows_per_chunk", [1, 3, 7, 50])
def test_last_n_chunks_equal_one_window(spark, rows_per_chunk):
    # Random made-up ticks, most of them on one hot symbol.
    rng = random.Random(7)
    vals, arrivals = [], []
    for i in range(400):
        sym = rng.choice(["HOT"] * 6 + ["A", "B", "C"])
        vals.append({"symbol": sym, "price": round(rng.uniform(1, 200), 2)})
        arrivals.append(T0 + dt.timedelta(milliseconds=rng.randrange(0, 5000)))
    decoded = ticks.parse_ticks(messages(spark, vals, arrivals))
    got = ticks.last_n_average(decoded, rows_per_chunk=rows_per_chunk)
    w = Window.partitionBy("symbol").orderBy("arrival", "partition", "offset").rowsBetween(-9, 0)
    expected = decoded.select(
        "partition", "offset", "symbol", "price", "tick_timestamp",
        F.count(F.lit(1)).over(w).cast("int").alias("n_ticks"), F.avg("price").over(w).alias("rolling_avg"),
    )
    assert_same(got.toPandas(), expected.toPandas(), ["partition", "offset"])


def test_console_line_formatting(spark):
    vals = [{"symbol": "X", "price": 2.675, "timestamp": "2024-01-01T10:00:00.5"}, {"symbol": "X", "price": -1.005}]
    lines = [r.line for r in ticks.console_lines(ticks.last_n_average(ticks.parse_ticks(messages(spark, vals), keep_text=True))).orderBy("offset").collect()]
    assert lines == [
        "[2024-01-01T10:00:00.5] X: price=2.67 rolling_avg(1 ticks)=2.67",
        "[] X: price=-1.00 rolling_avg(2 ticks)=%.2f" % ((2.675 + -1.005) / 2),
    ]


def test_publish_round_trip(spark, sf01):
    decoded = ticks.parse_ticks(spark.read.parquet(f"{sf01}/tick_messages.parquet"))
    published = ticks.publish_messages(decoded)
    back = ticks.parse_ticks(published.select("key", "value", F.lit(0).alias("partition"), "offset", F.lit(None).cast("timestamp_ntz").alias("timestamp")))
    good = decoded.where("symbol IS NOT NULL AND price IS NOT NULL AND tick_timestamp IS NOT NULL")
    a = back.select("offset", "symbol", "price", "tick_timestamp").toPandas()
    e = good.select("offset", "symbol", "price", "tick_timestamp").toPandas()
    assert_same(a.drop_duplicates(), e.drop_duplicates(), ["offset", "symbol", "price", "tick_timestamp"], tol=0)
    keys = {bytes(r.key).decode() == r.symbol for r in published.join(good, ["partition", "offset"]).select("key", "symbol").collect()}
    assert keys == {True}
    one = json.loads(bytes(published.first().value).decode())
    assert set(one) == {"symbol", "price", "timestamp"} and len(one["timestamp"]) == 26
