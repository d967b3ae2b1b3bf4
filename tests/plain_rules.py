"""A plain-Python statement of the landing rules, for checking the Spark jobs.

It follows the rules one file at a time with ``json.loads``, which keeps the
last occurrence of a repeated key, exactly as the rules ask.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd

SUFFIX = "_daily_raw.json"
FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
DECIMAL = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
WHOLE = re.compile(r"^[0-9]+$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _text(v):
    if isinstance(v, str):
        return v
    if v is None:
        return None
    return json.dumps(v)


def _valid_day(key, day) -> bool:
    if not DATE.match(key):
        return False
    try:
        dt.date.fromisoformat(key)
    except ValueError:
        return False
    if not isinstance(day, dict):
        return False
    for f in FIELDS:
        if f not in day or day[f] is None:
            return False
    for f in FIELDS[:4]:
        if not DECIMAL.match(_text(day[f])):
            return False
    vol = _text(day[FIELDS[4]])
    return bool(WHOLE.match(vol)) and int(vol) < 2**63


def validate(files: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in files.itertuples():
        name = r.path.split("/")[-1]
        if not name.endswith(SUFFIX):
            continue
        symbol = name[: -len(SUFFIX)].upper()
        try:
            doc = json.loads(r.body)
        except ValueError:
            doc = None
        series = doc.get("Time Series (Daily)") if isinstance(doc, dict) else None
        if not isinstance(series, dict):
            rows.append((r.path, symbol, False, "no_series", None, r.modified_at, {}))
            continue
        ok = all(_valid_day(k, v) for k, v in series.items())
        rows.append((r.path, symbol, ok, None if ok else "bad_day", len(series), r.modified_at, series if ok else {}))
    return pd.DataFrame(rows, columns=["path", "symbol", "accepted", "reason", "n_days", "modified_at", "series"])


def landing(valid: pd.DataFrame) -> pd.DataFrame:
    landed = valid[valid["reason"] != "no_series"]
    out = []
    for sym, g in landed.groupby("symbol"):
        best = g.sort_values(["modified_at", "path"]).iloc[-1]
        out.append((sym, best.path, best.modified_at, bool(best.accepted), len(g)))
    return pd.DataFrame(out, columns=["symbol", "path", "modified_at", "accepted", "n_fetches"])


def bars(valid: pd.DataFrame, paths=None, keep_path=False) -> pd.DataFrame:
    out = []
    for r in valid.itertuples():
        if not r.accepted or (paths is not None and r.path not in paths):
            continue
        for k, d in r.series.items():
            row = [r.symbol, dt.date.fromisoformat(k)] + [float(d[f]) for f in FIELDS[:4]] + [int(d[FIELDS[4]])]
            if keep_path:
                row = [r.path, r.modified_at] + row
            out.append(tuple(row))
    cols = ["symbol", "date", "open", "high", "low", "close", "volume"]
    return pd.DataFrame(out, columns=(["path", "modified_at"] if keep_path else []) + cols)


def bronze(files: pd.DataFrame) -> pd.DataFrame:
    valid = validate(files)
    current = set(landing(valid)["path"])
    return bars(valid, paths=current)


def _round(x, k):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    x = x + math.copysign(1e-9, x) if x != 0 else x
    return round(x, k)


def gold(b: pd.DataFrame) -> pd.DataFrame:
    """Gold features by direct loops, one symbol at a time."""
    out = []
    for sym, g in b.groupby("symbol"):
        g = g.sort_values("date").reset_index(drop=True)
        closes = [None if pd.isna(c) else float(c) for c in g["close"].tolist()]
        vols = [None if pd.isna(v) else int(v) for v in g["volume"].tolist()]
        rets = []
        for i in range(len(g)):
            prev = closes[i - 1] if i > 0 else None
            change = None if prev is None or closes[i] is None else closes[i] - prev
            ret = None if change is None or prev == 0 else change / prev * 100
            rets.append(ret)
            w7 = [c for c in closes[max(0, i - 6): i + 1] if c is not None]
            w20 = [c for c in closes[max(0, i - 19): i + 1] if c is not None]
            r20 = [x for x in rets[max(0, i - 19): i + 1] if x is not None]
            v20 = [v for v in vols[max(0, i - 19): i + 1] if v is not None]
            vol = None
            if len(r20) >= 2:
                m = sum(r20) / len(r20)
                vol = math.sqrt(sum((x - m) ** 2 for x in r20) / (len(r20) - 1))
            out.append(
                (
                    sym, g["date"][i], g["open"][i], g["high"][i], g["low"][i], closes[i],
                    vols[i], prev,
                    _round(change, 4), _round(ret, 4),
                    _round(sum(w7) / len(w7), 4) if w7 else None,
                    _round(sum(w20) / len(w20), 4) if w20 else None,
                    _round(vol, 4),
                    _round(sum(v20) / len(v20), 2) if v20 else None,
                )
            )
    cols = ["symbol", "date", "open", "high", "low", "close", "volume", "previous_close", "price_change",
            "daily_return_pct", "moving_avg_7", "moving_avg_20", "rolling_volatility_20", "volume_avg_20"]
    return pd.DataFrame(out, columns=cols)
