"""Rules for one daily-series response body.

A usable body is a JSON object whose ``Time Series (Daily)`` value is an
object mapping ``YYYY-MM-DD`` keys to day objects with the five fields below,
prices as decimal numbers and volume as a whole number, all given as text.
Everything here is a column expression evaluated inside the JVM; a body is
parsed once and its days are checked without leaving the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Envelope key holding the series, and the five day fields in bar order.
SERIES_KEY = "Time Series (Daily)"
OPEN_FIELD = "1. open"
HIGH_FIELD = "2. high"
LOW_FIELD = "3. low"
CLOSE_FIELD = "4. close"
VOLUME_FIELD = "5. volume"
PRICE_FIELDS = [OPEN_FIELD, HIGH_FIELD, LOW_FIELD, CLOSE_FIELD]
DAY_FIELDS = PRICE_FIELDS + [VOLUME_FIELD]

# Text patterns: a trading-day key, a decimal price, a whole-number volume.
DATE_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
WHOLE_PATTERN = r"^[0-9]+\z"

_END = "end of body"
_ENVELOPE = f"array<struct<`{SERIES_KEY}`: map<string, variant>, `{_END}`: boolean>>"


def parsed_body(body: Column) -> Column:
    """The body parsed once, as the first element of an array that ends with a
    marker, so that text after the JSON object shows."""
    return F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{_END}":true}}]')), _ENVELOPE, {"allowSingleQuotes": "false"})


def series_days(parsed: Column) -> Column:
    """The series of a parsed_body() column: date key -> the day as a variant, with
    repeated keys in order of appearance. NULL when the body is not one JSON
    object or has no object as its series (a quota note, an error message,
    truncated text)."""
    whole = (F.size(parsed) == 2) & F.get(parsed, F.lit(1))[_END]
    return F.when(whole, F.get(parsed, F.lit(0))[SERIES_KEY])


def typed_days(places: Column, days: Column) -> Column:
    """(key, pos, day) structs of the days at these ``places``, with each day's five fields as text; all are NULL
    where the day is not an object."""
    fields = lambda day: F.struct(*[F.try_variant_get(day, f"$['{f}']", "string").alias(f) for f in DAY_FIELDS])
    return F.transform(places, lambda d: F.struct(d["key"].alias("key"), d["pos"].alias("pos"), fields(F.get(days, d["pos"])).alias("day")))


def positioned(days: Column) -> Column:
    """(key, pos) structs sorted by key then position, so the last
    occurrence of a repeated key is the last of its run."""
    n = F.size(F.map_keys(days))
    zipped = F.arrays_zip(F.map_keys(days).alias("key"), F.sequence(F.lit(0), n - 1).alias("pos"))
    return F.array_sort(F.when(n > 0, zipped))


def last_occurrences(ordered: Column) -> Column:
    """Keep each key's last occurrence from a positioned() array.

    ``ordered`` should be a column reference, not an expression, because it
    is read again inside the lambda."""
    n = F.size(ordered)
    return F.filter(
        ordered,
        lambda e, i: (i == n - 1) | (F.element_at(ordered, i + 2)["key"] != e["key"]),
    )


def day_is_valid(key: Column, day: Column) -> Column:
    """A day is valid when its key is a real calendar date and all five fields
    are present, prices as decimal numbers and the volume as a whole number
    that fits a long."""
    checks = [
        key.rlike(DATE_KEY_PATTERN),
        F.try_to_date(key, "yyyy-MM-dd").isNotNull(),
        day.isNotNull(),
    ]
    for f in PRICE_FIELDS:
        checks.append(day[f].rlike(DECIMAL_PATTERN))
    checks.append(day[VOLUME_FIELD].rlike(WHOLE_PATTERN))
    checks.append(day[VOLUME_FIELD].try_cast("bigint").isNotNull())
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return F.coalesce(ok, F.lit(False))


def day_bar(key: Column, day: Column) -> list[Column]:
    """Typed bar columns of one valid day: date, open, high, low, close, volume."""
    return [
        F.try_to_date(key, "yyyy-MM-dd").alias("date"),
        day[OPEN_FIELD].try_cast("double").alias("open"),
        day[HIGH_FIELD].try_cast("double").alias("high"),
        day[LOW_FIELD].try_cast("double").alias("low"),
        day[CLOSE_FIELD].try_cast("double").alias("close"),
        day[VOLUME_FIELD].try_cast("bigint").alias("volume"),
    ]
