"""Streaming jobs on small replayed logs: late data, restarts, replays."""

import datetime as dt
import json
from pathlib import Path

import pytest

from marketframe.operators import ticks
from marketframe.schemas import MESSAGE_SCHEMA
from marketframe.session import run_folder
from marketframe.streaming import intake, last_n
from marketframe.streaming.sinks import BatchSink
from tests.helpers import assert_same

BASE = dt.datetime(2024, 1, 1, 10, 0, 0)
# Ticks made up for the test, in four slices of broker time; the last holds one tick late for two of its
# windows and one behind the watermark for all three.
STEPS = [
    (0, [("AAA", 10, "10:00:05"), ("AAA", 20, "10:00:10"), None]),
    (1, [("AAA", 30, "10:00:12")]),
    (2, [("BBB", 50, "10:01:25")]),
    (3, [("AAA", 100, "10:00:07"), ("AAA", 999, "09:59:40")]),
]


def late_log(spark):
    rows, off = [], 0
    for k, msgs in STEPS:
        for m in msgs:
            v = b"not json" if m is None else json.dumps({"symbol": m[0], "price": m[1], "timestamp": "2024-01-01T" + m[2]}).encode()
            rows.append((None, bytearray(v), "t", 0, off, BASE + dt.timedelta(seconds=10 * k, milliseconds=off), 0))
            off += 1
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _at(hms):
    return dt.datetime.fromisoformat("2024-01-01T" + hms)


def test_an_empty_sink_reads_without_python_tasks(spark):
    empty = BatchSink(run_folder(spark, "empty") + "/s").read(spark, intake.LEDGER_SCHEMA)
    assert empty.dtypes[:-1] == [(f.name, f.dataType.simpleString()) for f in intake.LEDGER_SCHEMA] and empty.isEmpty()
    assert "ExistingRDD" not in empty._jdf.queryExecution().executedPlan().toString()


def test_last_n_stream_splits_a_busy_symbol(spark, monkeypatch):
    # Ticks made up for the test: one symbol has nearly all of them, in two micro-batches.
    value = lambda i: bytearray(json.dumps({"symbol": "T" if i % 40 == 7 else "S", "price": float(i * i % 97), "timestamp": "2024-01-01T09:00:00"}).encode())
    log = spark.createDataFrame([(None, value(i), "t", 0, i, BASE + dt.timedelta(milliseconds=100 * i), 0) for i in range(180)], MESSAGE_SCHEMA)
    expected = ticks.last_n_average(ticks.parse_ticks(log)).toPandas()
    monkeypatch.setattr(last_n, "last_n_average", lambda *args, **kw: ticks.last_n_average(*args, rows_per_chunk=7, **kw))
    averages = last_n.LastNAverages(BatchSink(run_folder(spark, "busy") + "/sink"))
    for batch, part in enumerate(("offset < 100", "offset >= 100", "offset >= 100")):
        averages(ticks.parse_ticks(log.where(part)), min(batch, 1))
    got = averages.sink.read(spark, last_n._KEPT_SCHEMA).drop("batch_id")
    assert got.where("prices IS NOT NULL").count() > 20
    assert_same(got.select(*last_n.LAST_N_SCHEMA.names).toPandas(), expected, ["partition", "offset"])


BACKLOG = 1 << 20  # more than all message files of the log have together


def _revised(run):
    return sorted(((r.batch_start, r.symbol, r.tick_timestamp, r.rolling_avg) for r in run.revisions().collect()))
