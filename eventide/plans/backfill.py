"""Recompute one user feature for a range of hours after its definition has changed."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.functions import rules as R
from eventide.operators import ingest, store
from eventide.plans import tables
from eventide.sources import logs, sinks


def mean_known_dwell() -> Column:
    """Mean dwell time over only those events that have one; 0.0 if none has."""
    return F.coalesce(F.avg("dwell_time_ms"), F.lit(0.0))


def recomputed_windows(events: DataFrame, feature_name: str, definition: Column, start: datetime, end: datetime) -> DataFrame:
    """Feature rows of all user hours that begin from ``start`` up to but not including ``end``.

    ``definition`` aggregates a window's events, late ones included.  The hours are UTC hours.
    """
    within = events.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    hourly = within.groupBy(F.col("user_id").alias("entity_id"), R.hour_window(F.col("event_time")).alias("window"))
    return hourly.agg(definition.cast("double").alias("value_double")).select(
        "entity_id",
        F.lit(feature_name).alias("feature_name"),
        "value_double",
        F.lit(None).cast("map<string,bigint>").alias("value_map"),
        F.col("window.end").alias("computed_at"),
    )


def backfill(
    spark: SparkSession,
    base_dir: str,
    store_root: str,
    log_path: str,
    feature_name: str,
    definition: Column,
    start: datetime,
    end: datetime,
) -> int:
    """Append the recomputed windows to the feature log, merge them into the store and return its version.

    They replace stored values of the same or an older window, and never one of a newer window.
    Done again, the backfill changes no value.
    """
    session.prepare(spark)
    events = ingest.decode_events(logs.read_interaction_log(spark, base_dir))
    rows = recomputed_windows(events, feature_name, definition, start, end)
    sinks.append_by_day(rows, log_path, "computed_at")
    table = store.store_table(store_root)
    # The store prefers what arrived last of one window, so the new values arrive after all others.
    last = table.read(spark).agg(F.max("arrived_at")).head()[0]
    arrived = max(datetime.now(timezone.utc), last.astimezone(timezone.utc) if last else datetime.min.replace(tzinfo=timezone.utc))
    arrived += timedelta(microseconds=1)
    return table.merge(rows.withColumns({"arrived_at": F.lit(arrived), "seq": F.lit(None).cast("bigint")}))


def feature_backfill(
    spark: SparkSession,
    base_dir: str,
    feature_name: str = R.AVG_DWELL_TIME,
    definition: Column | None = None,
    start: datetime = datetime(2026, 3, 3, tzinfo=timezone.utc),
    end: datetime = datetime(2026, 3, 4, tzinfo=timezone.utc),
) -> DataFrame:
    """The feature store of the landed records after one feature's backfill.

    By default, average dwell time leaves out events without a dwell from now on.
    """
    root = session.scratch_dir(spark, "backfill")
    tables.merge_feature_store(spark, base_dir, f"{root}/store")
    definition = mean_known_dwell() if definition is None else definition
    backfill(spark, base_dir, f"{root}/store", f"{root}/log", feature_name, definition, start, end)
    return store.store_table(f"{root}/store").read(spark).select(
        "entity_id", "feature_name", "value_double", "value_map", "computed_at"
    )
