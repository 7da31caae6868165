"""How far each partition of a topic has been read.

Partitions progress at their own pace, so a job that reads a topic in bounded runs keeps one
offset per partition; a single position over all of them would skip what a lagging partition
lands later.  Offsets are dictionaries from partition to the last offset read.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_partition(offsets: dict[int, int], matches) -> Column:
    partition, offset = F.col("topic_partition"), F.col("partition_offset")
    return reduce(or_, [(partition == p) & matches(offset, last) for p, last in sorted(offsets.items())], F.lit(False))


def beyond(messages: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Messages after the given offsets, and all of partitions that have none.

    These are plain comparisons, so the scan skips row groups and files that were read before.
    """
    unknown = ~F.col("topic_partition").isin(list(offsets)) if offsets else F.lit(True)
    return messages.where(unknown | _any_partition(offsets, lambda offset, last: offset > last))


def up_to(messages: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Messages up to the given offsets, none of other partitions."""
    return messages.where(_any_partition(offsets, lambda offset, last: offset <= last))


def last_offsets(messages: DataFrame) -> dict[int, int]:
    """The greatest offset of each partition; one row per partition reaches the driver."""
    return dict(map(tuple, messages.groupBy("topic_partition").agg(F.max("partition_offset")).collect()))


def broker_starting_offsets(topic: str, partitions: int, offsets: dict[int, int]) -> str:
    """Where a broker read of the topic resumes, as the connector's ``startingOffsets`` takes it."""
    earliest = -2
    return json.dumps({topic: {str(p): offsets[p] + 1 if p in offsets else earliest for p in range(partitions)}})
