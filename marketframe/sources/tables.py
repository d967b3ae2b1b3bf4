"""Reading the stored input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.session import ensure_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (columns pruned lazily)."""
    ensure_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watchlist")


def quote_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_files")


def daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_prices")


def tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tick_messages")
