"""Build small landed tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from eventide.sources.logs import SCHEMAS

UTC = dt.timezone.utc
ORIGIN = dt.datetime(2024, 1, 1, 11, 0, 0, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    """An arrival time ``seconds`` after a fixed origin."""
    return ORIGIN + dt.timedelta(seconds=seconds)


def event_payload(user, content, event_type, dwell, ts, **extra) -> str:
    body = {"user_id": user, "content_id": content, "event_type": event_type, "dwell_time_ms": dwell, "timestamp": ts}
    body.update(extra)
    return json.dumps(body)


def write_tables(spark, **tables) -> str:
    """Write each given table (name -> list of row tuples) as Parquet; missing
    tables are written empty.  Returns the folder."""
    folder = tempfile.mkdtemp(prefix="eventide-test-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def log_rows(messages):
    """(seq, arrival seconds, payload) -> interaction_log rows."""
    return [(seq, 0, seq, at(arr), None, payload) for seq, arr, payload in messages]


def changelog_rows(messages):
    """(seq, arrival seconds, payload) -> content_changelog rows."""
    return [(seq, seq, at(arr), None, payload) for seq, arr, payload in messages]


def record_rows(messages):
    """(seq, arrival seconds, payload) -> feature_records rows."""
    return [(seq, at(arr), None, payload) for seq, arr, payload in messages]


def metric_rows(messages):
    """(seq, arrival seconds, payload) -> metric_records rows."""
    return [(seq, at(arr), payload) for seq, arr, payload in messages]


REGISTRY = [
    ("click_rate", "user", 3600, 3600, "double"),
    ("avg_dwell_time", "user", 3600, 3600, "double"),
    ("engagement_rate", "content", 900, 300, "double"),
    ("category_affinity_score", "user", 3600, 3600, "map"),
]
