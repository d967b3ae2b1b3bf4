"""Fetching daily series from a quote service, one request per symbol.

Requests are a DataFrame of symbols; ``mapInPandas`` sends them from the
executors. The number of partitions bounds how many requests are in flight,
and each task spaces its own requests, so the overall rate stays at most
``partitions / min_interval_s`` requests per second. The transport is a
callable, so the same job runs against the live service or a stand-in.
Responses come back as landed files (path, modified_at, length, body), the
same shape the landing operators read. Each action on them would send the requests
again, so jobs land them first (``land_daily_series``) and read the files.
"""

from __future__ import annotations

import sys

import datetime as dt
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions import names
from marketframe.operators import landing
from marketframe.schemas import LANDED_FILE_SCHEMA
from marketframe.sources.landing import ResponseFiles

# Python workers receive this module's functions by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Request parameters of the daily-series endpoint.
SERIES_FUNCTION = "TIME_SERIES_DAILY"
OUTPUT_SIZE = "compact"
TIMEOUT_S = 30

Transport = Callable[[str], tuple[int, str]]


def http_transport(base_url: str, api_key: str, timeout_s: int = TIMEOUT_S) -> Transport:
    """GET ``base_url`` with the daily-series query for one symbol."""

    def get(symbol: str) -> tuple[int, str]:
        query = urllib.parse.urlencode(
            {"function": SERIES_FUNCTION, "symbol": symbol, "outputsize": OUTPUT_SIZE, "apikey": api_key}
        )
        with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout_s) as resp:
            return resp.status, resp.read().decode("utf-8")

    return get


def fetch_requests(watchlist: DataFrame) -> DataFrame:
    """One request per distinct watched symbol: symbol, file_name."""
    symbols = watchlist.select(names.normalize_symbol(F.col("symbol")).alias("symbol")).distinct()
    return symbols.select("symbol", names.raw_file_name(F.col("symbol")).alias("file_name"))


class FetchError(RuntimeError):
    """The quote service answered with an HTTP error."""


def fetch_daily_series(
    requests: DataFrame,
    transport: Transport,
    fetched_on: dt.date,
    partitions: int = 4,
    min_interval_s: float = 15.0,
) -> DataFrame:
    """Fetch every request; an HTTP error status fails the job."""
    folder = f"landing/fetched={fetched_on.isoformat()}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            out = []
            for symbol, file_name in zip(batch["symbol"], batch["file_name"]):
                if last is not None:
                    wait = min_interval_s - (time.monotonic() - last)
                    if wait > 0:
                        time.sleep(wait)
                last = time.monotonic()
                status, body = transport(symbol)
                if status >= 400:
                    raise FetchError(f"{symbol}: HTTP {status}")
                out.append((f"{folder}/{file_name}", dt.datetime.utcnow(), len(body.encode("utf-8")), body))
            yield pd.DataFrame(out, columns=["path", "modified_at", "length", "body"])

    return requests.repartition(partitions).mapInPandas(run, LANDED_FILE_SCHEMA)


def land_daily_series(
    watchlist: DataFrame, transport: Transport, fetched_on: dt.date, files: ResponseFiles, **rate
) -> DataFrame:
    """Fetch every watched symbol once and land each answer that has a series.
    Returns the landed files, which are read without any further request.

    The few tasks that send requests only pass the answers on; all cores land them."""
    answers = fetch_daily_series(fetch_requests(watchlist), transport, fetched_on, **rate)
    files.land(landing.bodies_with_series(answers.repartition("path")))
    return files.read()
