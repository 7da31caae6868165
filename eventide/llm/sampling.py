"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, key: str, size: int, *order: str) -> DataFrame:
    """At most ``size`` rows, by a fixed random order of ``key``, then ``order``.

    A hash threshold first leaves about twice as many, so that however many tasks
    read the table, few rows meet where the sample is cut.
    """
    place = F.xxhash64(F.lit(size), key)
    share = min(1.0, 2 * size / max(rows.count(), 1))
    few = rows.where(F.shiftrightunsigned(place, 11) <= int(share * 2**53))
    return few.orderBy(place, key, *order).limit(size)
