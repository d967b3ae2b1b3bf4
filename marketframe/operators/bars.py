"""Bronze and silver bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions import series
from marketframe.schemas import BAR_COLUMNS, BAR_SCHEMA


def flatten_days(files: DataFrame, keep: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """One bar per parsed day of accepted files.

    ``files`` carries ``days`` from landing.parse_files, which is NULL for
    rejected files, so rejected files and empty series give no rows without
    a filter on the parse. ``explode_outer`` is used on purpose: a plain
    explode makes the optimizer infer a ``size(days) > 0`` filter and push
    it, parse and all, into the scan, evaluating the parse twice. The
    explode is row-local: no shuffle.
    """
    day = F.explode_outer(F.col("days")).alias("_d")
    rows = files.select(*keep, day).where(F.col("_d").isNotNull())
    return rows.select(*keep, *series.day_bar(F.col("_d.key"), F.col("_d.day")))


def bronze_bars(current: DataFrame) -> DataFrame:
    """Bars of every symbol's current file (symbol, date, OHLC, volume)."""
    return flatten_days(current).select(*BAR_COLUMNS)


def silver_bars(bronze: DataFrame) -> DataFrame:
    """Cast bronze to the silver schema: no row dropped, added or merged.

    A value its type cannot hold becomes NULL (``try_cast``) instead of
    failing the job; the date is not altered.
    """
    cols = []
    for field in BAR_SCHEMA.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            cols.append(c.try_cast("date").alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return bronze.select(*cols)
