"""Feature vectors, backfills and late-metadata repairs against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from eventide.operators import enrich, ordered
from eventide.plans import backfill, batch

HOUR = dt.timedelta(hours=1)


def hour_end(moment):
    return moment.replace(minute=0, second=0, microsecond=0) + HOUR


@pytest.fixture(scope="module")
def events(spark, sf_small):
    return batch._audited_enriched(spark, sf_small).collect()


def test_vectors_hold_the_latest_closed_windows(spark, sf_small, events):
    rows = {r["seq"]: r for r in batch.event_feature_vectors(spark, sf_small).collect()}
    assert len(rows) == len(events)
    users, content, maps = defaultdict(list), defaultdict(list), defaultdict(dict)
    for r in batch.category_affinity_after_drops(spark, sf_small).collect():
        maps[r["user_id"], r["window_end"]][r["category"]] = r["event_count"]
    for r in batch.user_features_after_drops(spark, sf_small).collect():
        users[r["user_id"]].append((r["window_end"], r["click_rate"], r["avg_dwell_time"], maps[r["user_id"], r["window_end"]]))
    for r in batch.content_engagement_after_drops(spark, sf_small).collect():
        content[r["content_id"]].append((r["window_end"], r["engagement_rate"]))

    def served(windows, watermark, width):
        closed = [w for w in windows if watermark and w[0] - dt.timedelta(milliseconds=1) <= watermark]
        return max(closed, key=lambda w: w[0], default=(None,) * width)

    for event in events:
        row = tuple(rows[event["seq"]])
        assert row[:5] == tuple(event[name] for name in ("seq", "user_id", "content_id", "event_type", "event_time"))
        assert row[5:9] == served(users[event["user_id"]], event["watermark"], 4)
        assert row[9:] == served(content[event["content_id"]] if event["content_id"] else [], event["watermark"], 2)
    assert sum(row["user_computed_at"] is not None for row in rows.values()) > 100


def test_backfill_replaces_older_values_only(spark, sf_small, events):
    start, end = dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 4)
    dwell = defaultdict(list)
    for event in events:
        if start <= event["event_time"] < end:
            dwell[event["user_id"], hour_end(event["event_time"])].append(event["dwell_time_ms"])
    stored = {(r["entity_id"], r["feature_name"]): tuple(r)[2:5] for r in batch.feature_store_latest(spark, sf_small).collect()}
    expected = dict(stored)
    for (user, computed_at), values in dwell.items():
        known = [v for v in values if v is not None]
        key, old = (user, "avg_dwell_time"), expected.get((user, "avg_dwell_time"))
        if old is None or old[2] is None or old[2] <= computed_at:
            expected[key] = (sum(known) / len(known) if known else 0.0, None, computed_at)
    got = {(r["entity_id"], r["feature_name"]): tuple(r)[2:] for r in backfill.feature_backfill(spark, sf_small).collect()}
    assert got.keys() == expected.keys() and expected != stored
    assert all(got[key] == (pytest.approx(value[0]), *value[1:]) for key, value in expected.items())


def test_late_metadata_relabels_only_what_came_before_it(spark, sf_small, events):
    first = {}
    for version in batch.metadata_history(spark, sf_small).orderBy("valid_from", "seq").collect():
        first.setdefault(version["content_id"], version["category"])
    hours, relabelled = defaultdict(Counter), Counter()
    for event in events:
        hour, category = (event["user_id"], hour_end(event["event_time"])), event["category"]
        if event["outcome"] == enrich.BEFORE_METADATA and first[event["content_id"]] != "Unknown":
            category = first[event["content_id"]]
            relabelled[hour] += 1
        hours[hour][category] += 1
    got = {(r["user_id"], r["computed_at"]): (r["affinity"], r["relabelled_events"]) for r in batch.late_metadata_correction(spark, sf_small).collect()}
    assert relabelled
    assert got == {hour: (dict(hours[hour]), count) for hour, count in relabelled.items()}


def test_vectors_sort_only_what_they_hold(spark, sf_small, monkeypatch):
    sorted_columns, latest = [], ordered.latest_in_key
    monkeypatch.setattr(ordered, "latest_in_key", lambda df, *given: sorted_columns.append(df.columns) or latest(df, *given))
    batch.event_feature_vectors(spark, sf_small)
    by_content, by_user = [set(columns) for columns in sorted_columns]
    assert not {"arrived_at", "dwell_time_ms", "category", "late_count"} & (by_content | by_user)
    # The maps of users are the largest values, so they take part in one sort only.
    assert "_user" in by_user and "_user" not in by_content
