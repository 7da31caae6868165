"""Batch jobs over the landed logs.

Every function takes ``(spark, base_dir)`` where ``base_dir`` holds the
landed tables (``interaction_log.parquet`` and so on), reads whole tables and
returns a DataFrame without collecting anything.  They are the replay and
backfill counterparts of the streaming job and share its operators, so a
batch result and a stream result differ only by what the watermark drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import session
from eventide.functions import rules as R
from eventide.operators import activity, enrich, export, features, health, ingest, lateness, quality, store, vectors
from eventide.sources import logs


def _events(spark: SparkSession, base_dir: str, shared: bool = False) -> DataFrame:
    """Decoded valid events.

    ``shared=True`` is for jobs that feed the events into several branches:
    each branch prunes different columns, so Spark could not reuse one scan
    and would decode the log once per branch.  The decoded events are then
    checkpointed once to the shared checkpoint folder (this also cuts the
    lineage, so a lost executor recomputes from the checkpoint).
    """
    session.prepare(spark)
    events = ingest.decode_events(logs.read_interaction_log(spark, base_dir))
    if shared:
        session.checkpoint_dir(spark)
        events = events.checkpoint(eager=True)
    return events


def _metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return ingest.decode_metadata(logs.read_content_changelog(spark, base_dir))


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata history, checkpointed: the enrichment reads it twice."""
    session.checkpoint_dir(spark)
    bound = _changelog_rows(spark, base_dir)
    return enrich.metadata_history(_metadata(spark, base_dir), bound).checkpoint(eager=True)


def _changelog_rows(spark: SparkSession, base_dir: str) -> int:
    """Upper bound on metadata versions: the raw changelog's row count."""
    return logs.count_rows(spark, base_dir, "content_changelog")


def _event_rows(spark: SparkSession, base_dir: str) -> int:
    """Upper bound on events: the raw log's row count."""
    return logs.count_rows(spark, base_dir, "interaction_log")


# ---------------------------------------------------------------- ingest


def ingest_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid user events with their event time, one row per message."""
    return _events(spark, base_dir)


def rejected_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined user-event messages with the first reason each fails."""
    session.prepare(spark)
    return ingest.reject_events(logs.read_interaction_log(spark, base_dir))


def ingest_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per outcome (valid or a reject reason) and their share."""
    session.prepare(spark)
    outcomes = ingest.classify_events(logs.read_interaction_log(spark, base_dir))
    per = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
    # At most eight outcome rows, so a window over all of them is one tiny task.
    everything = Window.partitionBy()
    return per.select(
        "outcome",
        "messages",
        (F.col("messages") / F.sum("messages").over(everything)).alias("share"),
    )


def ingest_events_arrival_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ingest that takes the arrival time when the timestamp is unusable."""
    session.prepare(spark)
    return ingest.decode_events_with_arrival_fallback(logs.read_interaction_log(spark, base_dir))


def ingest_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid content-metadata records, tombstones and broken JSON dropped."""
    return _metadata(spark, base_dir)


def metadata_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity interval of each metadata version in arrival order."""
    history = enrich.metadata_history(_metadata(spark, base_dir), _changelog_rows(spark, base_dir))
    return history.select(*enrich.HISTORY_COLUMNS)


def metadata_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current content dimension: last valid record per content id."""
    return enrich.metadata_latest(_metadata(spark, base_dir))


def feature_record_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid feature-log messages decoded into typed rows."""
    session.prepare(spark)
    return ingest.decode_feature_records(logs.read_feature_records(spark, base_dir))


def metric_record_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engine-metric messages decoded into typed records."""
    session.prepare(spark)
    return ingest.decode_metric_records(logs.read_metric_records(spark, base_dir))


def event_type_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw event-type spelling, its event count and how the rules read it."""
    ev = _events(spark, base_dir)
    return ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("events")).select(
        "event_type", "events", R.counted_as(F.col("event_type")).alias("counted_as")
    )


# ---------------------------------------------------------------- enrichment


def _enriched_with_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.enrich_with_outcome(
        _events(spark, base_dir),
        _history(spark, base_dir),
        _changelog_rows(spark, base_dir),
        _event_rows(spark, base_dir),
    )


def enriched_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with the content category in force when it arrived."""
    return _enriched_with_outcome(spark, base_dir).select(*enrich.ENRICHED_COLUMNS)


def enrichment_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per enrichment outcome (matched or why a category is missing)."""
    return enrich.enrichment_coverage(_enriched_with_outcome(spark, base_dir))


# ---------------------------------------------------------------- features


def batch_user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and UTC hour: click rate and average dwell over the whole log."""
    return features.user_hourly_features(_events(spark, base_dir)).select(
        *features.USER_FEATURE_COLUMNS
    )


def user_hourly_click_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click-rate feature alone, stamped with the window end."""
    uf = features.user_hourly_features(_events(spark, base_dir))
    return uf.select("user_id", F.col("window_end").alias("computed_at"), "click_rate")


def user_hourly_avg_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    """The average-dwell feature alone, null dwell counted as zero."""
    uf = features.user_hourly_features(_events(spark, base_dir))
    return uf.select("user_id", F.col("window_end").alias("computed_at"), "avg_dwell_time")


def content_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likes and shares over views per content item and sliding window."""
    return features.content_engagement(_events(spark, base_dir)).select(
        *features.ENGAGEMENT_COLUMNS
    )


def category_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw event count per user, UTC hour and content category."""
    return features.category_affinity(enriched_events(spark, base_dir)).select(
        *features.AFFINITY_COLUMNS
    )


def category_affinity_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category affinity feature as one map per user and hour."""
    return features.affinity_maps(category_affinity(spark, base_dir))


def feature_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four features over the whole log in long entity-feature format."""
    return _feature_log_of(spark, base_dir, _events(spark, base_dir, shared=True))


def _feature_log_of(spark: SparkSession, base_dir: str, events: DataFrame) -> DataFrame:
    enriched = enrich.enrich_events(
        events, _history(spark, base_dir), _changelog_rows(spark, base_dir), _event_rows(spark, base_dir)
    )
    return features.feature_log(
        features.user_hourly_features(events),
        features.content_engagement(events),
        features.category_affinity(enriched),
    ).select(*features.FEATURE_LOG_COLUMNS)


def feature_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities per feature and window end in the feature log."""
    return feature_log(spark, base_dir).groupBy("feature_name", "computed_at").agg(
        F.count(F.lit(1)).alias("entities")
    )


def approx_hourly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per UTC hour (HyperLogLog++, 1% target error)."""
    ev = _events(spark, base_dir)
    return ev.groupBy(R.hour_window(F.col("event_time")).alias("w")).agg(
        F.approx_count_distinct("user_id", 0.01).cast("double").alias("users")
    ).select(F.col("w.start").alias("window_start"), "users")


# ---------------------------------------------------------------- late data


def _audited(spark: SparkSession, base_dir: str, events: DataFrame | None = None) -> DataFrame:

    return lateness.audit_late_events(
        events if events is not None else _events(spark, base_dir),
        rows_hint=_event_rows(spark, base_dir),
    )


def late_event_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with the watermark at its arrival, a late flag and the running late count."""
    return _audited(spark, base_dir).select(*lateness.AUDIT_COLUMNS)


def late_event_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """One total of late and dropped events over the whole log, with the final watermark."""
    return lateness.late_event_total(_audited(spark, base_dir))


def dropped_hourly_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events left out of their hour window because it had closed on arrival."""
    return lateness.dropped_hourly_events(_audited(spark, base_dir))


def dropped_sliding_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(event, sliding window) pairs left out because the window had closed."""
    return lateness.dropped_sliding_pairs(_audited(spark, base_dir))


def user_features_after_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """User hourly features without the events a stream drops."""
    return lateness.user_features_after_drops(_audited(spark, base_dir))


def content_engagement_after_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Content engagement without the pairs a stream drops."""
    return lateness.content_engagement_after_drops(_audited(spark, base_dir))


def _audited_enriched(spark: SparkSession, base_dir: str, events: DataFrame | None = None) -> DataFrame:
    return enrich.enrich_with_outcome(
        _audited(spark, base_dir, events),
        _history(spark, base_dir),
        _changelog_rows(spark, base_dir),
        _event_rows(spark, base_dir),
    )


def category_affinity_after_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """User category affinity without the events a stream drops."""
    return lateness.category_affinity_after_drops(_audited_enriched(spark, base_dir))


def metrics_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metrics side stream replayed on the stored log, one row per 2 s of arrival."""
    return lateness.metrics_timeline(_audited(spark, base_dir))


def metrics_log_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric rows encoded as unkeyed JSON messages."""
    return export.encode_metric_messages(metrics_timeline(spark, base_dir))


def _enriched_audited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audited events with their category, kept once for all that reads them.

    The audit keeps every column of the enriched events, so one decode, one
    enrichment join and one audit serve every branch.
    """
    enriched = enrich.enrich_events_keeping(
        _events(spark, base_dir),
        _history(spark, base_dir),
        _changelog_rows(spark, base_dir),
        _event_rows(spark, base_dir),
    )
    return _audited(spark, base_dir, enriched)


def _paired_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature values over all events and over those that a stream keeps."""
    return quality.paired_values(_enriched_audited(spark, base_dir))


def feature_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature window, how the dropped late events change each value."""
    return quality.feature_skew(_paired_values(spark, base_dir))


def event_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late events per arrival hour and band of seconds behind the watermark."""
    return lateness.lateness_profile(_audited(spark, base_dir))


def feature_drift_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature and hour, the share of windows whose streaming value differs from batch."""
    return quality.drift_by_hour(_paired_values(spark, base_dir))


def corrected_windows(spark: SparkSession, base_dir: str, audited: DataFrame) -> DataFrame:
    """Batch feature rows of the windows that dropped events of the given audit.

    Only the events inside such a window are enriched and aggregated again.
    """
    affected = quality.affected_windows(
        lateness.dropped_hourly_events(audited), lateness.dropped_sliding_pairs(audited)
    ).checkpoint(eager=True)
    rows = quality.recompute_windows(
        audited, _history(spark, base_dir), _changelog_rows(spark, base_dir), affected
    )
    return quality.late_correction(rows, affected)


def late_correction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows of the windows that dropped late events, recomputed in batch."""
    return corrected_windows(spark, base_dir, _audited(spark, base_dir))


def late_metadata_correction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category affinity of the user hours whose events arrived before their content's metadata, corrected."""
    bound = _changelog_rows(spark, base_dir)
    history = _history(spark, base_dir)
    enriched = enrich.enrich_with_outcome(_events(spark, base_dir), history, bound, _event_rows(spark, base_dir))
    return features.corrected_affinity(enrich.relabelled_by_later_metadata(enriched, history, bound))


def event_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every event, the feature values that were being served when it arrived."""
    return vectors.event_feature_vectors(_enriched_audited(spark, base_dir), _event_rows(spark, base_dir))


def published_feature_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows whose published feature value is missing, unexpected or differs from the event log's."""
    return quality.published_disagreements(_records(spark, base_dir), feature_log(spark, base_dir))


# ---------------------------------------------------------------- exports


def feature_log_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature-log rows encoded as keyed JSON messages."""
    return export.encode_feature_messages(feature_log(spark, base_dir))


def feature_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature-log rows exported as messages and decoded again."""
    return export.decode_feature_messages(feature_log_export(spark, base_dir))


# ---------------------------------------------------------------- feature store


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return ingest.decode_feature_records(logs.read_feature_records(spark, base_dir))


def _store(spark: SparkSession, base_dir: str) -> DataFrame:

    return store.latest_store(_records(spark, base_dir))


def feature_store_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest value per entity and feature, newest window winning."""
    return _store(spark, base_dir).select(*store.STORE_COLUMNS)


def feature_store_arrival_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest value per entity and feature, last arrival winning (compacted topic)."""
    return store.arrival_order_store(_records(spark, base_dir)).select(*store.STORE_COLUMNS)


def entity_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer lookup requests with each requested entity's latest features."""
    requests = logs.read_lookup_requests(spark, base_dir)
    bound = logs.count_rows(spark, base_dir, "lookup_requests")
    wanted = store.records_of_requested(requests, _records(spark, base_dir), bound)
    return store.lookup(requests, store.latest_store(wanted), bound)


def lookup_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each lookup request was served from the records that had arrived by then."""
    requests = logs.read_lookup_requests(spark, base_dir)
    bound = logs.count_rows(spark, base_dir, "lookup_requests")
    wanted = store.records_of_requested(requests, _records(spark, base_dir), bound)
    session.checkpoint_dir(spark)
    return store.lookup_as_of(requests, wanted.checkpoint(eager=True))


def store_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole store, numbered in entity then feature order, with value labels."""
    return store.listing(_store(spark, base_dir), logs.count_rows(spark, base_dir, "feature_records"))


def active_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct entities with any feature in the store."""
    return store.active_entities(_store(spark, base_dir))


def approx_active_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct entities with features, for very large stores."""
    return store.approx_active_entities(_records(spark, base_dir))


def rolling_active_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival hour, about how many entities got features in it and in the 24 hours that end with it."""
    return activity.rolling_entities(activity.entity_sketches(_records(spark, base_dir)))


def feature_update_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid feature records read from the log, overwrites included."""
    return _records(spark, base_dir).agg(F.count(F.lit(1)).alias("updates"))


def feature_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and sorted list of distinct feature names in the store."""
    return store.feature_types(_store(spark, base_dir))


def entity_feature_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per entity with its latest value of each registry feature."""
    registry = logs.read_feature_registry(spark, base_dir)
    return store.wide(_store(spark, base_dir), registry, registry.count())


def feature_freshness(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Seconds since each expected feature last arrived, with a label."""
    return health.freshness(
        _records(spark, base_dir), logs.read_feature_registry(spark, base_dir), as_of
    )


def _metric_fields(spark: SparkSession, base_dir: str) -> DataFrame:

    session.prepare(spark)
    return health.decode_metric_fields(logs.read_metric_records(spark, base_dir))


def latest_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last metric record to arrive, with defaults for missing fields."""
    return health.latest_metrics(_metric_fields(spark, base_dir))


def watermark_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far event time trails the wall clock, from the latest metrics."""
    return health.watermark_lag(latest_metrics(spark, base_dir))


def store_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of store and engine health figures, as the dashboard shows them.

    Each log is decoded once, the feature log into one row per entity and feature.
    Each figure is a one-row aggregate; the rows are stacked with the other
    figures' columns left empty and folded into one row by a global
    aggregate, so no join is needed.
    """
    session.checkpoint_dir(spark)
    keys = _records(spark, base_dir).groupBy(*store.STORE_KEY).agg(
        F.count(F.lit(1)).alias("updates"), F.max("arrived_at").alias("arrived_at")
    ).checkpoint(eager=True)
    metrics = latest_metrics(spark, base_dir).checkpoint(eager=True)
    fresh = health.freshness(keys, logs.read_feature_registry(spark, base_dir))

    def freshness_of(name: str) -> F.Column:
        return F.max(F.when(F.col("feature_name") == name, F.col("age_label")))

    parts = [
        store.active_entities(keys).select(F.col("entities").alias("active_entities")),
        keys.agg(F.coalesce(F.sum("updates"), F.lit(0)).alias("feature_updates")),
        store.feature_types(keys).select("feature_types", F.col("names").alias("feature_names")),
        metrics.select("late_events_dropped"),
        health.watermark_lag(metrics).select("lag_label"),
        fresh.agg(
            freshness_of("click_rate").alias("click_rate_freshness"),
            freshness_of("engagement_rate").alias("engagement_rate_freshness"),
            freshness_of("category_affinity_score").alias("affinity_freshness"),
        ),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    columns = [
        "active_entities",
        "feature_updates",
        "feature_types",
        "feature_names",
        "late_events_dropped",
        "lag_label",
        "click_rate_freshness",
        "engagement_rate_freshness",
        "affinity_freshness",
    ]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def output_log_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both output logs replayed from the start, each message routed to its decoder."""
    session.prepare(spark)
    feats = logs.read_feature_records(spark, base_dir).select(
        F.lit("feature").alias("source"),
        "seq",
        "arrived_at",
        ingest.feature_record_accepted(F.col("payload")).alias("accepted"),
    )
    metrics = logs.read_metric_records(spark, base_dir).select(
        F.lit("metric").alias("source"),
        "seq",
        "arrived_at",
        ingest.metric_record_accepted(F.col("payload")).alias("accepted"),
    )
    return feats.unionByName(metrics).dropDuplicates(["source", "seq"])


def metric_log_late_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late events summed over emitting tasks and engine restarts, per run and in total."""
    session.prepare(spark)
    return health.metric_log_late_total(logs.read_table(spark, base_dir, "task_metrics"))
