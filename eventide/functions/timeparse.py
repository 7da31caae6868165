"""Strict ISO-8601 instants, as the producers write them.

Accepted: ``yyyy-MM-ddTHH:mm:ss``, an optional fraction of up to nine digits,
then ``Z`` or ``+HH:MM`` / ``-HH:MM``.  A date alone, a space instead of ``T``,
a missing zone or epoch numbers are rejected; without the explicit shape
Spark would accept ``2024-01-01``.  Instants are truncated to milliseconds,
the resolution event time is kept in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def parse_instant(text: Column) -> Column:
    """Text to a timestamp truncated to milliseconds, NULL unless strictly ISO-8601."""
    return F.when(text.rlike(ISO_INSTANT_SHAPE), F.date_trunc("millisecond", text.try_cast("timestamp")))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def utc_text(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` (session time zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
