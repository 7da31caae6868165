"""Join helpers: broadcast a side only behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension side that may be broadcast to every executor.  A
# metadata row is about a hundred bytes, so this keeps a broadcast near 100 MB.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_bounded(
    side: DataFrame, row_bound: int, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Hint a broadcast of ``side`` when ``row_bound`` proves it small enough.

    ``row_bound`` must be an upper bound on the rows of ``side``, usually the
    row count of the raw table it derives from (cheap: Parquet footers).
    Beyond the bound the side is left to a shuffled sort-merge join, where
    adaptive execution still converts small sides and splits skewed keys.
    """
    if row_bound <= max_rows:
        return F.broadcast(side)
    return side
