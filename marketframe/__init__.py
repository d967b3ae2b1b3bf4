"""marketframe: a Spark-native market-data pipeline.

Daily quote responses become typed bars with per-symbol features, an
incremental warehouse load keeps a Parquet table current, reporting views and
data checks sit on top, and tick streams get event-time and last-N averages.
Every step is a DataFrame -> DataFrame function; I/O stays at the edges.
"""

__version__ = "0.1.0"
