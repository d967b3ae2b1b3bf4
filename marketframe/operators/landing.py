"""Landing zone: which landed files are series files, which are usable, and
which one is each symbol's current file.

Input is a listing of landed files with columns path, modified_at and body
(and usually length), as ``sources.landing`` reads them. Each body is parsed
once, row-locally; nothing here shuffles except the per-symbol choice of the
current file, which aggregates one small struct per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions import names, series
from marketframe.session import ensure_utc

NO_SERIES = "no_series"
BAD_DAY = "bad_day"


def series_files(files: DataFrame) -> DataFrame:
    """Rows whose last path segment is a raw series file name, with that
    name and the symbol it encodes. Bodies are not read."""
    file_name = names.last_segment(F.col("path"))
    return (
        files.withColumn("file_name", file_name)
        .where(names.is_raw_file_name(F.col("file_name")))
        .withColumn("symbol", names.symbol_from_file_name(F.col("file_name")))
    )


def symbols_from_file_names(files: DataFrame) -> DataFrame:
    """path, file_name and symbol of every landed series file."""
    return series_files(files).select("path", "file_name", "symbol")


def parse_files(files: DataFrame) -> DataFrame:
    """Series files with their verdict and parsed days.

    Adds: accepted, reason, n_days and ``days``, an array of
    (key, pos, day) structs holding each distinct date key's last
    occurrence, ``day`` being the five fields as text. A body that is not a
    JSON object with an object-valued series is 'no_series'; a series with
    any invalid day (or a day that is not an object) is 'bad_day'; an empty
    series is accepted.

    Each step is its own projection so that every JSON document is parsed
    once per row: Catalyst keeps an expensive expression in its own
    projection when it is referenced more than once.
    """
    ensure_utc(files.sparkSession)
    step = series_files(files).withColumn("_parsed", series.parsed_body(F.col("body")))
    step = step.withColumn("_series", series.series_days(F.col("_parsed")))
    step = step.withColumn("_ordered", series.positioned(F.col("_series")))
    step = step.withColumn("_last", series.last_occurrences(F.col("_ordered")))
    step = step.withColumn("days", series.typed_days(F.col("_last"), F.map_values("_series")))
    has_series = F.col("_series").isNotNull()
    all_valid = F.forall(F.col("days"), lambda d: series.day_is_valid(d["key"], d["day"]))
    return (
        step.withColumn(
            "reason",
            F.when(~has_series, F.lit(NO_SERIES)).when(~F.coalesce(all_valid, F.lit(True)), F.lit(BAD_DAY)),
        )
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("n_days", F.when(has_series, F.size(F.array_distinct(F.map_keys("_series"))).cast("bigint")))
        .withColumn("days", F.when(F.col("accepted"), F.col("days")))
        .drop("_parsed", "_series", "_ordered", "_last")
    )


def bodies_with_series(files: DataFrame) -> DataFrame:
    """path and body of every file; the body is NULL where it holds no series. Days
    are not checked."""
    parsed = files.select("path", "body", series.parsed_body(F.col("body")).alias("_parsed"))
    return parsed.select("path", F.when(series.series_days(F.col("_parsed")).isNotNull(), F.col("body")).alias("body"))


def validate_files(files: DataFrame) -> DataFrame:
    """One verdict per series file: path, symbol, accepted, reason, n_days."""
    return parse_files(files).select("path", "symbol", "accepted", "reason", "n_days")


def current_files(parsed: DataFrame, keep_days: bool = False, keep_body: bool = False) -> DataFrame:
    """Each symbol's current file among the files that landed.

    Responses without a series never land; files with a bad day do. The
    current file is the newest by modified_at, ties going to the greater
    path. Output: symbol, path, modified_at, accepted, n_fetches (and the
    parsed ``days``, or the reason and body, of the current file on request).

    The landed condition goes into the aggregate instead of a filter: a
    filter on a parse-derived column would be pushed below the parse and
    re-evaluate it.
    """
    landed = F.col("reason").isNull() | (F.col("reason") != NO_SERIES)
    fields = [F.col("path"), F.col("modified_at"), F.col("accepted")]
    if keep_days:
        fields.append(F.col("days"))
    if keep_body:
        fields += [F.col("reason"), F.col("body")]
    best = F.max_by(F.struct(*fields), F.when(landed, F.struct("modified_at", "path")))
    out = parsed.groupBy("symbol").agg(
        best.alias("_cur"), F.count_if(landed).alias("n_fetches")
    )
    cols = [
        "symbol",
        F.col("_cur.path").alias("path"),
        F.col("_cur.modified_at").alias("modified_at"),
        F.col("_cur.accepted").alias("accepted"),
        "n_fetches",
    ]
    if keep_days:
        cols.append(F.col("_cur.days").alias("days"))
    if keep_body:
        cols += [F.col("_cur.reason").alias("reason"), F.col("_cur.body").alias("body")]
    return out.where(F.col("n_fetches") > 0).select(*cols)
