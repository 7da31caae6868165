"""Replay a partitioned event topic in bounded runs.

Each run takes the messages beyond the offset recorded for their partition, lands them with
their outcome and records the new offsets together with the folder they are in.  A partition
that lags behind, or is absent from a run, goes on from its own offset later.  A run that dies
leaves no record, so the next one reads the same messages again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.operators import ingest
from eventide.sources import offsets as O

RUNS_SCHEMA = "run int, folder string, offsets map<int,bigint>"
LANDED_SCHEMA = (
    "topic_partition int, partition_offset bigint, seq bigint, arrived_at timestamp, event_time timestamp, "
    "user_id string, content_id string, event_type string, dwell_time_ms int, payload string, reason string"
)


def _runs(spark: SparkSession, root: str) -> list:
    try:
        return spark.read.schema(RUNS_SCHEMA).parquet(f"{root}/runs").orderBy("run").collect()
    except AnalysisException:
        return []


def read_offsets(spark: SparkSession, root: str) -> dict[int, int]:
    """The last offset read of each partition."""
    runs = _runs(spark, root)
    return runs[-1]["offsets"] if runs else {}


def replay(spark: SparkSession, root: str, topic: DataFrame) -> dict[int, int]:
    """Land what is new in ``topic`` (an event log as landed so far) and return the offsets reached.

    Copies of a message share its offset, so one that lands again is not read again.
    """
    session.prepare(spark)
    runs = _runs(spark, root)
    before = runs[-1]["offsets"] if runs else {}
    new = O.beyond(topic, before)
    reached = O.last_offsets(new)
    if not reached:
        return before
    folder = f"{root}/landed/{uuid.uuid4().hex}"
    outcomes = ingest.event_outcomes(O.up_to(new, reached), keep=("topic_partition", "partition_offset"))
    ingest.dedupe(outcomes.drop("status")).write.parquet(folder)
    after = before | reached
    record = spark.createDataFrame([(len(runs) + 1, folder, after)], RUNS_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{root}/runs")
    return after


def landed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message read so far, once; ``reason`` is null for valid events."""
    folders = [run["folder"] for run in _runs(spark, root)]
    return spark.read.schema(LANDED_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], LANDED_SCHEMA)


def landed_events(spark: SparkSession, root: str) -> DataFrame:
    """The valid events read so far."""
    return landed_messages(spark, root).where(F.col("reason").isNull()).select(*ingest.EVENT_COLUMNS)


def progress(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: the last offset, and how many messages were read, valid and rejected."""
    return (
        landed_messages(spark, root)
        .groupBy("topic_partition")
        .agg(
            F.max("partition_offset").alias("last_offset"),
            F.count("*").alias("messages"),
            F.count_if(F.col("reason").isNull()).alias("valid_events"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_messages"),
        )
    )
