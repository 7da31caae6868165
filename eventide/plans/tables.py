"""Batch jobs that write or merge the engine's tables.

* ``land_events``: valid events to the events table, rejects with their
  reason to the quarantine table.
* ``write_user_features``: the per-user hourly feature table.
* ``append_feature_log``: the four features in long format, appended.
* ``append_metadata_history``: valid changelog records, from the earliest,
  appended to the metadata history table.
* ``merge_dimension``: new changelog records merged into the content
  dimension by content id (last arrival wins, nothing is deleted).
* ``merge_feature_store``: new feature records merged into the store by
  (entity, feature) under the newest-window rule.
* ``correct_late_windows``: dropped late events to a side table, and the
  batch values of the windows they belong to upserted into the store.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.functions import rules as R
from eventide.operators import enrich, ingest, lateness, store
from eventide.plans import batch
from eventide.sources import logs, sinks
from eventide.sources.buckets import BucketedTable


def land_events(spark: SparkSession, base_dir: str, events_path: str, quarantine_path: str) -> None:
    session.prepare(spark)
    log = logs.read_interaction_log(spark, base_dir)
    sinks.append_by_day(ingest.decode_events(log), events_path, "event_time")
    sinks.append_by_day(ingest.reject_events(log), quarantine_path, "arrived_at")


def write_user_features(spark: SparkSession, base_dir: str, path: str) -> None:
    sinks.append_by_day(batch.batch_user_features(spark, base_dir), path, "window_start")


def append_feature_log(spark: SparkSession, base_dir: str, path: str) -> None:
    sinks.append_by_day(batch.feature_log(spark, base_dir), path, "computed_at")


def append_metadata_history(spark: SparkSession, base_dir: str, path: str) -> None:
    session.prepare(spark)
    metadata = ingest.decode_metadata(logs.read_content_changelog(spark, base_dir))
    sinks.append_by_day(metadata, path, "arrived_at")


def dimension_table(root: str) -> BucketedTable:
    """The content dimension: the last record to arrive of each content id."""
    schema = (
        "content_id string, seq bigint, arrived_at timestamp, category string, creator_id string, "
        "publish_timestamp timestamp"
    )
    return BucketedTable(root, schema, ("content_id",), enrich.metadata_latest)


def merge_dimension(spark: SparkSession, base_dir: str, dimension_root: str) -> int:
    """Merge the changelog into the content dimension; returns the new version."""
    session.prepare(spark)
    incoming = ingest.decode_metadata(logs.read_content_changelog(spark, base_dir))
    return dimension_table(dimension_root).merge(incoming)


def merge_feature_store(spark: SparkSession, base_dir: str, store_root: str) -> int:
    """Merge the feature log messages into the store; returns the new version."""
    session.prepare(spark)
    records = ingest.decode_feature_records(logs.read_feature_records(spark, base_dir))
    return store.store_table(store_root).merge(records)


def correct_late_windows(
    spark: SparkSession, base_dir: str, dropped_path: str, store_root: str, corrected_at: datetime
) -> int:
    """Set dropped late events aside and upsert their windows' batch values.

    ``corrected_at`` is the time of this correction.  It counts as the arrival of
    the corrected rows, so that they replace the values stored before.
    """
    audited = lateness.audit_late_events(
        batch.ingest_events(spark, base_dir), rows_hint=logs.count_rows(spark, base_dir, "interaction_log")
    )
    sinks.append_by_day(lateness.dropped_hourly_events(audited), dropped_path, "event_time")
    corrected = batch.corrected_windows(spark, base_dir, audited)
    rows = corrected.select(
        "entity_id",
        "feature_name",
        "value_double",
        "value_map",
        "computed_at",
        F.lit(corrected_at).cast("timestamp").alias("arrived_at"),
        F.lit(None).cast("bigint").alias("seq"),
    )
    return store.store_table(store_root).merge(rows)


def correct_late_metadata(spark: SparkSession, base_dir: str, store_root: str, corrected_at: datetime) -> int:
    """Upsert the category affinity that metadata arriving after its events has changed.

    ``corrected_at`` counts as the arrival of the corrected maps.
    """
    rows = batch.late_metadata_correction(spark, base_dir).select(
        F.col("user_id").alias("entity_id"),
        F.lit(R.CATEGORY_AFFINITY).alias("feature_name"),
        F.lit(None).cast("double").alias("value_double"),
        F.col("affinity").alias("value_map"),
        "computed_at",
        F.lit(corrected_at).cast("timestamp").alias("arrived_at"),
        F.lit(None).cast("bigint").alias("seq"),
    )
    return store.store_table(store_root).merge(store.newest_records(rows))
