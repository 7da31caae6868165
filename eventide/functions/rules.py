"""Feature rules: event-type matching, guarded ratios and event-time windows.

Event types are matched after lower-casing only: ``CLICK`` is a click, while
`` click`` with a space is not, and a null type matches nothing.  Every
event counts in the denominators whatever its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Window lengths and slides of the four features, and the watermark delay.
USER_WINDOW = "1 hour"
CONTENT_WINDOW = "15 minutes"
CONTENT_SLIDE = "5 minutes"
USER_WINDOW_SECONDS = 3600
CONTENT_WINDOW_SECONDS = 900
CONTENT_SLIDE_SECONDS = 300
WATERMARK_DELAY = "30 seconds"
# An event is late when older than the greatest earlier event time minus the
# 30 s delay and one more millisecond (the bounded-out-of-orderness watermark).
WATERMARK_OFFSET_MS = 30_001

# Default category of events without metadata in force.
UNKNOWN_CATEGORY = "Unknown"

# Feature names published to the feature log.
CLICK_RATE = "click_rate"
AVG_DWELL_TIME = "avg_dwell_time"
ENGAGEMENT_RATE = "engagement_rate"
CATEGORY_AFFINITY = "category_affinity_score"
FEATURE_NAMES = [CLICK_RATE, AVG_DWELL_TIME, ENGAGEMENT_RATE, CATEGORY_AFFINITY]


def type_is(event_type: Column, *names: str) -> Column:
    """Lower-cased exact match; NULL types are false."""
    return F.coalesce(F.lower(event_type).isin(*names), F.lit(False))


def is_click(event_type: Column) -> Column:
    return type_is(event_type, "click")


def is_view(event_type: Column) -> Column:
    return type_is(event_type, "view")


def is_like_or_share(event_type: Column) -> Column:
    return type_is(event_type, "like", "share")


def counted_as(event_type: Column) -> Column:
    """How the feature rules classify one spelling of an event type."""
    return (
        F.when(is_click(event_type), "click")
        .when(is_view(event_type), "view")
        .when(is_like_or_share(event_type), "like_share")
        .otherwise("other")
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Floating division that gives 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def hour_window(event_time: Column) -> Column:
    return F.window(event_time, USER_WINDOW)


def sliding_window(event_time: Column) -> Column:
    return F.window(event_time, CONTENT_WINDOW, CONTENT_SLIDE)


def closed_by(window_end: Column, watermark: Column) -> Column:
    """A window is closed once its last millisecond is at or below the watermark."""
    return watermark.isNotNull() & (window_end - F.expr("INTERVAL 1 MILLISECOND") <= watermark)
