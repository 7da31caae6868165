"""Writers for the engine's tables.

Append-only logs are Parquet folders partitioned by a UTC date column, so that readers
prune by time.  Tables that are merged in place are in :mod:`eventide.sources.buckets`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_by_day(df: DataFrame, path: str, time_col: str) -> None:
    """Append rows to a log table partitioned by the UTC day of ``time_col``."""
    df.withColumn("day", F.to_date(F.col(time_col))).write.mode("append").partitionBy("day").parquet(path)
