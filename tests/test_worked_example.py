"""Eleven made-up events that pin down windows, nulls, late data and enrichment."""

from __future__ import annotations

import datetime as dt

import pytest

from eventide.plans import batch

from tables import changelog_rows, event_payload, log_rows, write_tables

T = "2024-01-01T{}Z"
EVENTS = [
    (1, 10, event_payload("u1", "c1", "view", 1000, T.format("10:00:00"))),
    (2, 20, event_payload("u1", "c1", "CLICK", 3000, T.format("10:04:00"))),
    (3, 30, event_payload("u2", "c1", "like", None, T.format("10:04:59"))),
    (4, 40, event_payload("u2", "c1", "share", 500, T.format("10:05:00"))),
    (5, 50, event_payload("u1", "c2", "click", 2000, T.format("10:30:00"))),
    (6, 60, event_payload("u1", "c2", "view", None, T.format("10:29:00"))),
    (7, 70, event_payload("u2", "c1", "view", 700, T.format("11:00:00"))),
    (8, 80, event_payload("u1", "c2", "like", 4000, T.format("10:59:45"))),
    (9, 90, event_payload("u2", "c3", "click", 900, T.format("11:00:30"))),
    (10, 100, event_payload("u1", "c1", "click", 8000, T.format("10:59:59"))),
    (11, 110, event_payload("u9", "c9", "view", 1, T.format("13:00:00"))),
]
METADATA = [
    (1, 0, '{"content_id": "c1", "category": "Tech", "creator_id": "k1"}'),
    (2, 55, '{"content_id": "c2", "category": "News", "creator_id": "k2"}'),
    (3, 65, '{"content_id": "c1", "category": "Sports", "creator_id": "k1"}'),
]


def hour(h: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, h, 0, 0)


@pytest.fixture(scope="module")
def example(spark):
    return write_tables(
        spark,
        interaction_log=log_rows(EVENTS),
        content_changelog=changelog_rows(METADATA),
    )


def _by_user(df):
    return {(r["user_id"], r["window_end"]): r for r in df.collect()}


def test_batch_user_features(spark, example):
    rows = _by_user(batch.batch_user_features(spark, example))
    assert len(rows) == 4
    u1 = rows[("u1", hour(11))]
    assert (u1["event_count"], u1["click_count"], u1["click_rate"], u1["avg_dwell_time"]) == (6, 3, 0.5, 3000.0)
    assert (rows[("u2", hour(11))]["click_rate"], rows[("u2", hour(11))]["avg_dwell_time"]) == (0.0, 250.0)
    assert (rows[("u2", hour(12))]["click_rate"], rows[("u2", hour(12))]["avg_dwell_time"]) == (0.5, 800.0)
    assert (rows[("u9", hour(14))]["click_rate"], rows[("u9", hour(14))]["avg_dwell_time"]) == (0.0, 1.0)


def test_after_drops_leaves_out_the_closed_window_event(spark, example):
    rows = _by_user(batch.user_features_after_drops(spark, example))
    u1 = rows[("u1", hour(11))]
    assert (u1["click_rate"], u1["avg_dwell_time"]) == (0.4, 2000.0)


def test_late_audit(spark, example):
    audit = {r["seq"]: r for r in batch.late_event_audit(spark, example).collect()}
    assert [s for s, r in sorted(audit.items()) if r["is_late"]] == [6, 10]
    assert audit[11]["late_count"] == 2
    assert audit[1]["watermark"] is None
    assert audit[10]["watermark"] == dt.datetime(2024, 1, 1, 10, 59, 59, 999000)
    dropped = batch.dropped_hourly_events(spark, example).collect()
    assert [r["seq"] for r in dropped] == [10]
    pairs = sorted(r["window_end"] for r in batch.dropped_sliding_pairs(spark, example).collect())
    assert pairs == [hour(11)]
    total = batch.late_event_total(spark, example).collect()[0]
    assert (total["events"], total["late_events"], total["dropped_from_hour"], total["dropped_sliding_pairs"]) == (
        11,
        2,
        1,
        1,
    )


def test_enrichment_as_of_arrival(spark, example):
    cats = {r["seq"]: r["category"] for r in batch.enriched_events(spark, example).collect()}
    assert cats == {1: "Tech", 2: "Tech", 3: "Tech", 4: "Tech", 5: "Unknown", 6: "News", 7: "Sports",
                    8: "News", 9: "Unknown", 10: "Sports", 11: "Unknown"}
    coverage = {r["outcome"]: r["events"] for r in batch.enrichment_coverage(spark, example).collect()}
    assert coverage == {"matched": 8, "before_metadata": 1, "no_metadata": 2}


def test_affinity_map(spark, example):
    maps = {(r["user_id"], r["computed_at"]): r["affinity"] for r in batch.category_affinity_map(spark, example).collect()}
    assert maps[("u1", hour(11))] == {"News": 2, "Sports": 1, "Tech": 2, "Unknown": 1}
    assert maps[("u2", hour(12))] == {"Sports": 1, "Unknown": 1}


def test_engagement_windows(spark, example):
    rows = {(r["content_id"], r["window_end"]): r["engagement_rate"] for r in batch.content_engagement(spark, example).collect()}
    assert len(rows) == 21
    def c1(h, m):
        return rows[("c1", dt.datetime(2024, 1, 1, h, m))]

    assert c1(10, 5) == 1.0 and c1(10, 10) == 2.0 and c1(10, 15) == 2.0 and c1(10, 20) == 0.0
    after = batch.content_engagement_after_drops(spark, example).collect()
    assert len(after) == 20


def test_feature_log_and_skew(spark, example):
    log = batch.feature_log(spark, example)
    assert log.count() == 4 * 3 + 21
    skew = batch.feature_skew(spark, example).collect()
    keys = {(r["entity_id"], r["feature_name"], r["category"]) for r in skew}
    assert ("u1", "click_rate", None) in keys and ("u1", "category_affinity_score", "Sports") in keys
    correction = batch.late_correction(spark, example).collect()
    assert {(r["entity_id"], r["feature_name"]) for r in correction} == {
        ("u1", "click_rate"),
        ("u1", "avg_dwell_time"),
        ("u1", "category_affinity_score"),
        ("c1", "engagement_rate"),
    }


def test_lateness_profile_and_drift(spark, example):
    profile = batch.event_lateness_profile(spark, example).collect()
    assert sum(r["late_events"] for r in profile) == 2
    assert sum(r["dropped_from_hour"] for r in profile) == 1
    drift = {(r["feature_name"], r["hour"]): r for r in batch.feature_drift_by_hour(spark, example).collect()}
    click = drift[("click_rate", hour(11))]
    assert (click["compared"], click["differing"]) == (2, 1)
