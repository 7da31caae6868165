"""How many entities are active, from stored sketches.

A sketch per arrival hour stands for the distinct entities that got features in it, within
about 1%.  Sketches of several hours merge into one of their union, so a count over any range
of hours reads one small row per hour and no records.  Merging records a second time changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.buckets import BucketedTable

SKETCH_SCHEMA = "arrival_hour timestamp, entities binary"
# The sketch has 2^14 registers: 16 KB at most, with a standard error of 0.8%.
SKETCH_SIZE = 14


def entity_sketches(records: DataFrame) -> DataFrame:
    """A sketch of the distinct entities in each arrival hour's records."""
    hour = F.date_trunc("hour", "arrived_at").alias("arrival_hour")
    return records.groupBy(hour).agg(F.hll_sketch_agg("entity_id", SKETCH_SIZE).alias("entities"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per arrival hour."""
    return sketches.groupBy("arrival_hour").agg(F.hll_union_agg("entities").alias("entities"))


def sketch_table(root: str) -> BucketedTable:
    """Sketches kept in a table, into which those of new records are merged."""
    return BucketedTable(root, SKETCH_SCHEMA, ("arrival_hour",), merged_sketches, buckets=16)


def entities_in(sketches: DataFrame) -> DataFrame:
    """One row: the estimated number of distinct entities over all given hours."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("entities")).cast("double").alias("entities"))


def rolling_entities(sketches: DataFrame, hours: int = 24) -> DataFrame:
    """For each hour with records, the entities active in it and in the ``hours`` that end with it.

    Takes one sketch per hour.  Each goes to the hours whose range it lies in, so no task sees the whole history.
    """
    reach = F.sequence("arrival_hour", F.col("arrival_hour") + F.expr(f"INTERVAL {hours - 1} HOURS"), F.expr("INTERVAL 1 HOUR"))
    counted = sketches.select("arrival_hour", "entities", F.explode(reach).alias("hour"))
    own = F.max(F.when(F.col("hour") == F.col("arrival_hour"), F.hll_sketch_estimate("entities")))
    return (
        counted.groupBy("hour")
        .agg(
            own.cast("double").alias("entities_in_hour"),
            F.hll_sketch_estimate(F.hll_union_agg("entities")).cast("double").alias("entities_in_range"),
        )
        .where(F.col("entities_in_hour").isNotNull())
    )
