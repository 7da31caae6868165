"""Late data: the running watermark, what it drops, and its effect on features.

The watermark follows the stream's bounded-out-of-orderness rule: after each
event it is the greatest event time seen so far minus 30 s and 1 ms.  An
event is *late* when it is older than the watermark at its arrival; it is
*dropped* from a window only when that window had already closed
(``window_end - 1 ms <= watermark``).  Late is not the same as dropped: a late
event whose window is still open counts, and an event can miss one sliding
window yet count in the other two.  Everything here runs on a stored log in
arrival order, so results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import rules as R
from eventide.operators import features, ordered

ARRIVAL_ORDER = ["arrived_at", "seq"]

AUDIT_COLUMNS = ["seq", "arrived_at", "event_time", "watermark", "is_late", "late_count"]
DROPPED_HOURLY_COLUMNS = ["seq", "user_id", "content_id", "event_time", "window_end", "watermark"]
DROPPED_PAIR_COLUMNS = ["seq", "content_id", "window_start", "window_end"]


def audit_late_events(
    events: DataFrame,
    num_ranges: int | None = None,
    initial_max_us: int | None = None,
    initial_late: int = 0,
    rows_hint: int | None = None,
) -> DataFrame:
    """Every event with its watermark, late flag and running late count.

    No event is removed.  ``initial_max_us`` / ``initial_late`` continue the
    watermark and count of input processed earlier (a stream's state).  The
    audit is checkpointed: the drop rules, the after-drop features and the
    metrics all read it, and the ordered scans behind it run once.
    """
    ranged = ordered.arrival_ranges(events, ARRIVAL_ORDER, num_ranges, rows_hint)
    audited = ordered.running_watermark(
        ranged,
        ARRIVAL_ORDER,
        "event_time",
        R.WATERMARK_OFFSET_MS,
        initial_max_us=initial_max_us,
        initial_late=initial_late,
    )
    return audited.drop(ordered.RANGE).checkpoint(eager=True)


def _hour_end(event_time) -> F.Column:
    return R.hour_window(event_time).getField("end")


def with_hour_drop_flag(audited: DataFrame) -> DataFrame:
    """Adds ``hour_end`` and ``dropped_from_hour`` to audited events."""
    end = _hour_end(F.col("event_time"))
    return audited.withColumn("hour_end", end).withColumn(
        "dropped_from_hour", R.closed_by(F.col("hour_end"), F.col("watermark"))
    )


def dropped_hourly_events(audited: DataFrame) -> DataFrame:
    """Events left out of their UTC hour because it had closed on arrival."""
    flagged = with_hour_drop_flag(audited).where(F.col("dropped_from_hour"))
    return flagged.select(
        "seq", "user_id", "content_id", "event_time", F.col("hour_end").alias("window_end"), "watermark"
    )


def kept_in_hour(audited: DataFrame) -> DataFrame:
    """Audited events that their hour window still counted."""
    return with_hour_drop_flag(audited).where(~F.col("dropped_from_hour"))


def accepted_after_close(rows: DataFrame, window_end: Column, allowed_seconds: int) -> DataFrame:
    """Rows that a window still takes when it stays open to late events for a while.

    ``window_end`` is the end of each row's window.  Adds ``after_close``: the window
    had closed when the event arrived.
    """
    last_end = window_end + F.expr(f"INTERVAL {allowed_seconds} SECONDS")
    return rows.where(~R.closed_by(last_end, F.col("watermark"))).withColumn(
        "after_close", R.closed_by(window_end, F.col("watermark"))
    )


def audited_pairs(audited: DataFrame) -> DataFrame:
    """(event, sliding window) pairs with a flag for pairs the window dropped."""
    pairs = features.sliding_pairs(audited)
    return pairs.withColumn("pair_dropped", R.closed_by(F.col("window.end"), F.col("watermark")))


def dropped_sliding_pairs(audited: DataFrame) -> DataFrame:
    """(event, sliding window) pairs whose window had closed on arrival."""
    return audited_pairs(audited).where(F.col("pair_dropped")).select(
        "seq",
        "content_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )


def user_features_after_drops(audited: DataFrame) -> DataFrame:
    """User hourly features as a streaming job yields them."""
    return features.user_hourly_features(kept_in_hour(audited)).select(
        *features.USER_FEATURE_COLUMNS
    )


def content_engagement_after_drops(audited: DataFrame) -> DataFrame:
    """Content engagement as a streaming job yields it."""
    # Windows close in the order of their ends, so an event misses the first ones.
    closed = _dropped_windows_of_event(F.col("event_time"), F.col("watermark"))
    return features.engagement_from_panes(audited, closed).select(*features.ENGAGEMENT_COLUMNS)


def category_affinity_after_drops(audited_enriched: DataFrame) -> DataFrame:
    """User category affinity as a streaming job yields it."""
    return features.category_affinity(kept_in_hour(audited_enriched)).select(
        *features.AFFINITY_COLUMNS
    )


def _dropped_windows_of_event(event_time, watermark) -> F.Column:
    """How many of an event's three sliding windows had closed (0 to 3)."""
    slide_us = R.CONTENT_SLIDE_SECONDS * 1_000_000
    floor_us = F.floor(F.unix_micros(event_time) / F.lit(slide_us)) * F.lit(slide_us)
    wm_us = F.unix_micros(watermark)
    total = F.lit(0)
    for k in (1, 2, 3):
        end_us = floor_us + F.lit(k * slide_us)
        total = total + F.when(wm_us.isNotNull() & (end_us - F.lit(1000) <= wm_us), 1).otherwise(0)
    return total


def late_event_total(audited: DataFrame) -> DataFrame:
    """One durable row: events, late events, drops and the final watermark.

    A single aggregate over the audit; the sliding-window drops are counted
    per event from its three window ends instead of expanding the pairs.
    """
    hour_dropped = R.closed_by(_hour_end(F.col("event_time")), F.col("watermark"))
    pair_drops = F.when(
        F.col("content_id").isNotNull(),
        _dropped_windows_of_event(F.col("event_time"), F.col("watermark")),
    ).otherwise(0)
    return audited.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_late")).alias("late_events"),
        F.count_if(hour_dropped).alias("dropped_from_hour"),
        F.coalesce(F.sum(pair_drops), F.lit(0)).cast("bigint").alias("dropped_sliding_pairs"),
        (F.max("event_time") - F.expr(f"INTERVAL {R.WATERMARK_OFFSET_MS} MILLISECONDS")).alias(
            "final_watermark"
        ),
    )


METRICS_INTERVAL_SECONDS = 2


def metrics_timeline(audited: DataFrame) -> DataFrame:
    """The metrics side stream replayed: the last event of each 2 s of arrival.

    Late count and watermark never fall in arrival order, so the last event holds the
    greatest of each; plain maxima are folded in place, without sorting the events.
    Buckets without events emit nothing, as the engine only reports when an event arrives.
    """
    bucket_us = METRICS_INTERVAL_SECONDS * 1_000_000
    bucket = F.floor(F.unix_micros(F.col("arrived_at")) / F.lit(bucket_us))
    last = audited.groupBy(bucket.alias("bucket")).agg(
        *[F.max(name).alias(name) for name in ("arrived_at", "late_count", "watermark")]
    )
    return last.select(
        F.unix_millis("arrived_at").alias("wall_clock_time"),
        F.col("late_count").alias("late_events_dropped"),
        F.unix_millis("watermark").alias("current_watermark"),
    )


HOURLY_COLUMNS = ["hour_start", "events", "late_events", "late_share"]


def hourly_lateness(audited: DataFrame) -> DataFrame:
    """Events, late events and their share per UTC hour of arrival."""
    counts = audited.groupBy(F.date_trunc("hour", F.col("arrived_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("is_late")).alias("late_events")
    )
    return counts.withColumn("late_share", F.col("late_events") / F.col("events"))


# Lateness bands (seconds behind the watermark) for the lateness profile.
LATENESS_BANDS = [0, 10, 60, 300, 3600]


def lateness_profile(audited: DataFrame) -> DataFrame:
    """Late events per UTC hour of arrival and band of how far behind the
    watermark they arrived, with how many of them a window dropped.

    Used to tune the watermark delay: a delay longer than most bands would
    keep those events at the price of later results.
    """
    behind_s = (F.unix_micros("watermark") - F.unix_micros("event_time")) / F.lit(1_000_000)
    band = F.lit(None).cast("string")
    for low, high in zip(LATENESS_BANDS, LATENESS_BANDS[1:] + [None]):
        label = f"{low}s+" if high is None else f"{low}-{high}s"
        cond = behind_s >= low if high is None else (behind_s >= low) & (behind_s < high)
        band = F.when(band.isNull() & cond, F.lit(label)).otherwise(band)
    late = with_hour_drop_flag(audited).where(F.col("is_late"))
    return (
        late.groupBy(
            R.hour_window(F.col("arrived_at")).getField("start").alias("arrival_hour"),
            band.alias("behind_watermark"),
        )
        .agg(
            F.count(F.lit(1)).alias("late_events"),
            F.count_if(F.col("dropped_from_hour")).alias("dropped_from_hour"),
            F.max(behind_s).alias("max_seconds_behind"),
        )
    )
