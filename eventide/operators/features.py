"""The four windowed features and the long feature-log format.

All windows are half-open, epoch-aligned event-time buckets (so UTC hours).
Each feature is one ``groupBy(key, window)`` aggregate: Spark runs it as a
partial aggregate in every map task and a final one after a single shuffle on
the key, so a hot user or a popular content item only ever sends one partial
row per task, never its raw events.  The same functions serve batch tables and
watermarked streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import rules as R

USER_FEATURE_COLUMNS = [
    "user_id",
    "window_start",
    "window_end",
    "event_count",
    "click_count",
    "click_rate",
    "avg_dwell_time",
]

ENGAGEMENT_COLUMNS = [
    "content_id",
    "window_start",
    "window_end",
    "event_count",
    "view_count",
    "like_share_count",
    "engagement_rate",
]

AFFINITY_COLUMNS = ["user_id", "window_start", "window_end", "category", "event_count"]

FEATURE_LOG_COLUMNS = ["entity_id", "feature_name", "computed_at", "value_double", "value_map"]


def _named(extra: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in extra.items()]


def _user_counts(**extra: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(R.is_click(F.col("event_type"))).alias("click_count"),
        F.coalesce(F.sum(F.col("dwell_time_ms").cast("bigint")), F.lit(0)).alias("dwell_sum"),
        *_named(extra),
    ]


def user_hourly_counts(events: DataFrame, window: str = R.USER_WINDOW, **extra: Column) -> DataFrame:
    """Per (user, window): event count, click count and the dwell sum.

    The dwell sum is a ``bigint`` so results never depend on partitioning;
    a null dwell adds nothing but the event still counts.  ``window`` is a
    tumbling window length (one hour by default); ``extra`` adds aggregates by name.
    """
    w = F.window(F.col("event_time"), window)
    return events.groupBy("user_id", w.alias("window")).agg(*_user_counts(**extra))


def user_category_counts(enriched: DataFrame, window: str = R.USER_WINDOW) -> DataFrame:
    """The counts of :func:`user_hourly_counts`, split by category."""
    w = F.window(F.col("event_time"), window)
    return enriched.groupBy("user_id", "category", w.alias("window")).agg(*_user_counts())


def user_features_from_counts(counts: DataFrame, *extra: str) -> DataFrame:
    return counts.select(
        "user_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "event_count",
        "click_count",
        R.ratio_or_zero(F.col("click_count"), F.col("event_count")).alias("click_rate"),
        R.ratio_or_zero(F.col("dwell_sum"), F.col("event_count")).alias("avg_dwell_time"),
        *extra,
    )


def user_hourly_features(events: DataFrame, window: str = R.USER_WINDOW, **extra: Column) -> DataFrame:
    """Click rate and average dwell per user and UTC hour (or ``window``).

    ``avg_dwell_time`` is the dwell sum over *all* events of the window, so
    dwell 500 and null give 250, not the 500 a plain ``avg`` would.
    """
    return user_features_from_counts(user_hourly_counts(events, window, **extra), *extra)


def sliding_pairs(
    events: DataFrame, window: str = R.CONTENT_WINDOW, slide: str = R.CONTENT_SLIDE
) -> DataFrame:
    """(event, sliding window) pairs of events that name a content item.

    By default each event falls in three 15-minute windows that start every
    5 minutes; Spark expands them in the scan stage, before any shuffle.
    """
    return events.where(F.col("content_id").isNotNull()).withColumn(
        "window", F.window(F.col("event_time"), window, slide)
    )


def _engagement_counts(**extra: Column) -> list[Column]:
    et = F.col("event_type")
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(R.is_view(et)).alias("view_count"),
        F.count_if(R.is_like_or_share(et)).alias("like_share_count"),
        *_named(extra),
    ]


def engagement_from_counts(counts: DataFrame, *extra: str) -> DataFrame:
    return counts.select(
        "content_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "event_count",
        "view_count",
        "like_share_count",
        R.ratio_or_zero(F.col("like_share_count"), F.col("view_count")).alias("engagement_rate"),
        *extra,
    )


def engagement_from_pairs(pairs: DataFrame, **extra: Column) -> DataFrame:
    """Aggregate (event, window) pairs into engagement rows."""
    return engagement_from_counts(pairs.groupBy("content_id", "window").agg(*_engagement_counts(**extra)), *extra)


def engagement_from_panes(events: DataFrame, closed_windows: Column | None = None) -> DataFrame:
    """Engagement rows of events, counted once per pane before sliding windows are formed.

    A pane is as long as the windows' slide, so every window is made of whole panes.  Only pane
    counts are repeated for the windows they lie in, never events.  An event leaves out the first
    ``closed_windows`` of its windows.
    """
    closed_windows = F.lit(0) if closed_windows is None else closed_windows
    slide_us = R.CONTENT_SLIDE_SECONDS * 1_000_000
    windows = R.CONTENT_WINDOW_SECONDS // R.CONTENT_SLIDE_SECONDS
    panes = (
        events.where(F.col("content_id").isNotNull() & (closed_windows < windows))
        .groupBy("content_id", F.floor(F.unix_micros("event_time") / slide_us).alias("pane"), closed_windows.alias("closed"))
        .agg(*_engagement_counts())
    )
    end = F.explode(F.sequence(F.col("pane") + F.col("closed") + 1, F.col("pane") + windows)).alias("end")
    sums = ["event_count", "view_count", "like_share_count"]
    counts = panes.select("content_id", end, *sums).groupBy("content_id", "end").agg(*[F.sum(c).alias(c) for c in sums])
    bounds = {name: F.timestamp_micros((F.col("end") - back) * slide_us) for name, back in (("start", windows), ("end", 0))}
    return engagement_from_counts(counts.withColumn("window", F.struct(*_named(bounds))))


def content_engagement(events: DataFrame) -> DataFrame:
    """Likes and shares over views per content item and sliding window.

    A window without views gives 0.0, even with likes, and the rate may
    exceed 1; a window with only clicks still has a row.  Events without a
    content id are skipped.
    """
    return engagement_from_panes(events)


def category_affinity(enriched: DataFrame, window: str = R.USER_WINDOW, **extra: Column) -> DataFrame:
    """Raw event count per user, UTC hour (or ``window``) and category (not normalised)."""
    w = F.window(F.col("event_time"), window)
    agg = enriched.groupBy("user_id", w.alias("window"), "category").agg(
        F.count(F.lit(1)).alias("event_count"), *_named(extra)
    )
    return agg.select(
        "user_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "category",
        "event_count",
        *extra,
    )


def affinity_maps(affinity: DataFrame) -> DataFrame:
    """Fold per-category counts into one map per (user, hour).

    The list collected per group holds one entry per category of that user
    and hour, so it is bounded by the category vocabulary, not by traffic.
    Entries are sorted so the map's order is stable.
    """
    return affinity.groupBy("user_id", "window_end").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct(F.col("category"), F.col("event_count"))))
        ).alias("affinity")
    ).select("user_id", F.col("window_end").alias("computed_at"), "affinity")


def corrected_affinity(relabelled: DataFrame) -> DataFrame:
    """Affinity maps of the user hours that hold relabelled events, and how many each holds."""
    counts = category_affinity(relabelled, relabelled_events=F.count_if("relabelled"))
    entry = F.struct("category", "event_count")
    hours = counts.groupBy("user_id", F.col("window_end").alias("computed_at")).agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("affinity"),
        F.sum("relabelled_events").alias("relabelled_events"),
    )
    return hours.where("relabelled_events > 0")


def feature_rows_from_user_features(user_features: DataFrame) -> DataFrame:
    """Two feature-log rows per user window: click rate and average dwell."""
    long = user_features.select(
        F.col("user_id").alias("entity_id"),
        F.col("window_end").alias("computed_at"),
        F.col("click_rate").alias(R.CLICK_RATE),
        F.col("avg_dwell_time").alias(R.AVG_DWELL_TIME),
    ).unpivot(
        ["entity_id", "computed_at"],
        [R.CLICK_RATE, R.AVG_DWELL_TIME],
        "feature_name",
        "value_double",
    )
    return long.select(
        "entity_id",
        "feature_name",
        "computed_at",
        "value_double",
        F.lit(None).cast("map<string,bigint>").alias("value_map"),
    )


def feature_rows_from_engagement(engagement: DataFrame) -> DataFrame:
    return engagement.select(
        F.col("content_id").alias("entity_id"),
        F.lit(R.ENGAGEMENT_RATE).alias("feature_name"),
        F.col("window_end").alias("computed_at"),
        F.col("engagement_rate").alias("value_double"),
        F.lit(None).cast("map<string,bigint>").alias("value_map"),
    )


def feature_rows_from_affinity_maps(maps: DataFrame) -> DataFrame:
    return maps.select(
        F.col("user_id").alias("entity_id"),
        F.lit(R.CATEGORY_AFFINITY).alias("feature_name"),
        "computed_at",
        F.lit(None).cast("double").alias("value_double"),
        F.col("affinity").alias("value_map"),
    )


def feature_log(
    user_features: DataFrame, engagement: DataFrame, affinity: DataFrame
) -> DataFrame:
    """All four features in the long entity-feature-value format.

    Users and content share one id space; ``computed_at`` is the exclusive
    window end.
    """
    return (
        feature_rows_from_user_features(user_features)
        .unionByName(feature_rows_from_engagement(engagement))
        .unionByName(feature_rows_from_affinity_maps(affinity_maps(affinity)))
    )
