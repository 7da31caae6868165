"""Batch values against streamed and published ones, and the correction of windows that dropped events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import rules as R
from eventide.operators import enrich, features, lateness

WINDOW_KEY = ["entity_id", "feature_name", "computed_at"]
SKEW_KEY = ["entity_id", "feature_name", "computed_at", "category"]


def _both(name: str, batch_value: F.Column, stream_value: F.Column) -> F.Column:
    return F.struct(
        F.lit(name).alias("feature_name"), batch_value.alias("batch_value"), stream_value.alias("stream_value")
    )


def paired_values(audited_enriched: DataFrame) -> DataFrame:
    """Each feature window's value over all events and over those a stream keeps.

    Both values come from one aggregate per feature, which counts all events and
    the kept ones side by side.  Category affinity has one row per category (counts
    as doubles); the other features have a NULL category.  ``stream_value`` is NULL
    where every event of the window was dropped.
    """
    no_category = F.lit(None).cast("string").alias("category")
    flagged = lateness.with_hour_drop_flag(audited_enriched)
    kept = ~F.col("dropped_from_hour")
    click = R.is_click(F.col("event_type"))
    dwell = F.col("dwell_time_ms").cast("bigint")
    any_kept = F.col("kept_events") > 0
    users = (
        flagged.groupBy(F.col("user_id").alias("entity_id"), F.col("hour_end").alias("computed_at"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(click).alias("clicks"),
            F.sum(dwell).alias("dwell"),
            F.count_if(kept).alias("kept_events"),
            F.count_if(kept & click).alias("kept_clicks"),
            F.sum(F.when(kept, dwell)).alias("kept_dwell"),
        )
        .select(
            "entity_id",
            "computed_at",
            F.inline(
                F.array(
                    _both(
                        R.CLICK_RATE,
                        R.ratio_or_zero(F.col("clicks"), F.col("events")),
                        F.when(any_kept, R.ratio_or_zero(F.col("kept_clicks"), F.col("kept_events"))),
                    ),
                    _both(
                        R.AVG_DWELL_TIME,
                        R.ratio_or_zero(F.col("dwell"), F.col("events")),
                        F.when(any_kept, R.ratio_or_zero(F.col("kept_dwell"), F.col("kept_events"))),
                    ),
                )
            ),
        )
        .withColumn("category", no_category)
    )
    kept_pair = ~F.col("pair_dropped")
    view, liked = R.is_view(F.col("event_type")), R.is_like_or_share(F.col("event_type"))
    content = (
        lateness.audited_pairs(audited_enriched)
        .groupBy(F.col("content_id").alias("entity_id"), F.col("window.end").alias("computed_at"))
        .agg(
            F.count_if(view).alias("views"),
            F.count_if(liked).alias("liked"),
            F.count_if(kept_pair).alias("kept_events"),
            F.count_if(kept_pair & view).alias("kept_views"),
            F.count_if(kept_pair & liked).alias("kept_liked"),
        )
        .select(
            "entity_id",
            "computed_at",
            F.lit(R.ENGAGEMENT_RATE).alias("feature_name"),
            R.ratio_or_zero(F.col("liked"), F.col("views")).alias("batch_value"),
            F.when(any_kept, R.ratio_or_zero(F.col("kept_liked"), F.col("kept_views"))).alias("stream_value"),
            no_category,
        )
    )
    affinity = (
        flagged.groupBy(F.col("user_id").alias("entity_id"), F.col("hour_end").alias("computed_at"), "category")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(kept).alias("kept_events"))
        .select(
            "entity_id",
            "computed_at",
            F.lit(R.CATEGORY_AFFINITY).alias("feature_name"),
            F.col("events").cast("double").alias("batch_value"),
            F.when(any_kept, F.col("kept_events").cast("double")).alias("stream_value"),
            "category",
        )
    )
    return users.unionByName(content).unionByName(affinity)


def _differs() -> F.Column:
    return F.col("stream_value").isNull() | (F.col("batch_value") != F.col("stream_value"))


def feature_skew(paired: DataFrame) -> DataFrame:
    """Feature windows (and categories) whose batch and stream values differ."""
    return paired.where(_differs()).select(
        *SKEW_KEY,
        "batch_value",
        "stream_value",
        (F.col("batch_value") - F.coalesce(F.col("stream_value"), F.lit(0.0))).alias("diff"),
    )


def affected_windows(dropped_hourly: DataFrame, dropped_pairs: DataFrame) -> DataFrame:
    """(entity, feature, window end) of every window that dropped something,
    with the number of dropped events or pairs."""
    users = dropped_hourly.groupBy(
        F.col("user_id").alias("entity_id"), F.col("window_end").alias("computed_at")
    ).agg(F.count(F.lit(1)).alias("dropped_events"))
    user_features = users.withColumn(
        "feature_name",
        F.explode(F.array(F.lit(R.CLICK_RATE), F.lit(R.AVG_DWELL_TIME), F.lit(R.CATEGORY_AFFINITY))),
    )
    content = dropped_pairs.groupBy(
        F.col("content_id").alias("entity_id"), F.col("window_end").alias("computed_at")
    ).agg(F.count(F.lit(1)).alias("dropped_events")).withColumn("feature_name", F.lit(R.ENGAGEMENT_RATE))
    cols = ["entity_id", "feature_name", "computed_at", "dropped_events"]
    return user_features.select(*cols).unionByName(content.select(*cols))


def late_correction(feature_log: DataFrame, affected: DataFrame) -> DataFrame:
    """Batch feature rows (which count the dropped events) of affected windows."""
    return feature_log.join(affected, ["entity_id", "feature_name", "computed_at"]).select(
        "entity_id", "feature_name", "computed_at", "value_double", "value_map", "dropped_events"
    )


def drift_by_hour(paired: DataFrame) -> DataFrame:
    """Per feature and UTC hour of window end: windows compared, windows whose
    streaming value differs from batch, and that share."""
    counts = paired.groupBy("feature_name", F.date_trunc("hour", F.col("computed_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("compared"), F.count_if(_differs()).alias("differing")
    )
    return counts.withColumn("share", F.col("differing") / F.col("compared"))


VALUE_TOLERANCE = 1e-9


def _sorted_entries(counts: F.Column) -> F.Column:
    return F.array_sort(F.map_entries(counts))


def published_disagreements(records: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Windows whose published feature value is missing, unexpected or different.

    ``records`` are decoded feature records, of which the last to arrive counts per
    window; ``recomputed`` is a feature log.  Doubles may differ by a relative 1e-9;
    maps are equal when their entries are, in any order.
    """
    known = F.col("computed_at").isNotNull() & F.col("feature_name").isin(*R.FEATURE_NAMES)
    values = F.struct("value_double", "value_map")
    published = records.where(known).groupBy(*WINDOW_KEY).agg(
        F.max_by(values, F.struct("arrived_at", "seq")).alias("p")
    )
    both = published.join(recomputed.select(*WINDOW_KEY, values.alias("r")), WINDOW_KEY, "full")
    p, r = F.col("p.value_double"), F.col("r.value_double")
    close = F.abs(p - r) <= F.lit(VALUE_TOLERANCE) * F.greatest(F.abs(p), F.abs(r))
    same_double = F.coalesce(p.eqNullSafe(r) | close, F.lit(False))
    same_map = _sorted_entries(F.col("p.value_map")).eqNullSafe(_sorted_entries(F.col("r.value_map")))
    status = (
        F.when(F.col("p").isNull(), "missing")
        .when(F.col("r").isNull(), "unexpected")
        .when(~(same_double & same_map), "different")
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *WINDOW_KEY,
        "status",
        p.alias("published_double"),
        F.col("p.value_map").alias("published_map"),
        r.alias("recomputed_double"),
        F.col("r.value_map").alias("recomputed_map"),
    )


def recompute_windows(events: DataFrame, history: DataFrame, history_rows: int, keys: DataFrame) -> DataFrame:
    """Feature rows of the given windows, from all the given events.

    Only events inside a touched window take part: user events are narrowed
    with a semi-join on (user, hour end) and content events after their
    sliding-window expansion on (content, window end), so a very active user
    or item recomputes only the windows that changed, not its whole history.
    """
    user_windows = keys.where(F.col("feature_name") == R.CLICK_RATE).select(
        F.col("entity_id").alias("user_id"), F.col("computed_at").alias("_hour_end")
    )
    content_windows = keys.where(F.col("feature_name") == R.ENGAGEMENT_RATE).select(
        F.col("entity_id").alias("content_id"), F.col("computed_at").alias("_window_end")
    )
    user_events = (
        events.withColumn("_hour_end", R.hour_window(F.col("event_time")).getField("end"))
        .join(user_windows, ["user_id", "_hour_end"], "left_semi")
        .drop("_hour_end")
    )
    pairs = (
        features.sliding_pairs(events)
        .withColumn("_window_end", F.col("window.end"))
        .join(content_windows, ["content_id", "_window_end"], "left_semi")
        .drop("_window_end")
    )
    enriched = enrich.enrich_events(user_events, history, history_rows)
    return features.feature_log(
        features.user_hourly_features(user_events),
        features.engagement_from_pairs(pairs),
        features.category_affinity(enriched),
    )
