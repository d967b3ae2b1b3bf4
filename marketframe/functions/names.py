"""File-name rules of the landing zone.

A daily series for symbol ``S`` lands as ``<lower-case S>_daily_raw.json``;
reading the symbol back upper-cases the name without the suffix. The
payload's own metadata is never consulted.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix of a landed daily-series file, matched case-sensitively.
RAW_SUFFIX = "_daily_raw.json"


def last_segment(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def is_raw_file_name(file_name: Column) -> Column:
    """True for names ending with the raw suffix; ``*.tmp`` and markers are not."""
    return file_name.endswith(RAW_SUFFIX)


def symbol_from_file_name(file_name: Column) -> Column:
    """``brk.b_daily_raw.json`` -> ``BRK.B``; NULL when the suffix is absent."""
    stem = F.regexp_replace(file_name, re.escape(RAW_SUFFIX) + "$", "")
    return F.when(is_raw_file_name(file_name), F.upper(stem))


def normalize_symbol(entry: Column) -> Column:
    """Watchlist entries are typed by hand: trim white space, upper-case."""
    return F.upper(F.regexp_replace(entry, r"^\s+|\s+$", ""))


def raw_file_name(symbol: Column) -> Column:
    """The file name a symbol lands under; the inverse of symbol_from_file_name."""
    return F.concat(F.lower(symbol), F.lit(RAW_SUFFIX))
