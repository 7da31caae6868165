"""Feature store rules, lookups, listing labels and health figures (made-up records)."""

from __future__ import annotations

import json

import pytest

from eventide.plans import batch

from tables import REGISTRY, at, metric_rows, record_rows, write_tables


def rec(entity, name, value, computed):
    return json.dumps({"entity_id": entity, "feature_name": name, "feature_value": value,
                       "computed_at": f"2024-01-01T{computed}:00:00Z"})


RECORDS = [
    (1, 10, rec("u1", "click_rate", 0.25, "11")),
    (2, 20, rec("u1", "click_rate", 0.03125, "12")),
    # An older window arriving late must not replace the newer value.
    (3, 30, rec("u1", "click_rate", 0.9, "10")),
    (4, 40, rec("u1", "category_affinity_score", {"News": 2, "Ünï": 1}, "12")),
    (5, 50, rec("c1", "engagement_rate", 1.5, "12")),
    (6, 60, rec("u1", "Click_Rate", 1.0, "12")),
    (7, 70, rec("u2", "avg_dwell_time", None, "12")),
]
LOOKUPS = [
    (1, None, " u1\t", "dashboard"),
    (2, None, "U1", "scoring-api"),
    (3, None, "   ", "batch-export"),
    (4, None, None, "dashboard"),
    (5, None, "c1", "dashboard"),
    (6, None, "c1", "dashboard"),
]


@pytest.fixture(scope="module")
def folder(spark):
    from tables import at

    return write_tables(
        spark,
        feature_records=record_rows(RECORDS),
        lookup_requests=[(rid, at(0), eid, client) for rid, _, eid, client in LOOKUPS],
        feature_registry=REGISTRY,
        metric_records=metric_rows(
            [
                (1, 1, '{"late_events_dropped": 4, "current_watermark": 1000, "wall_clock_time": 3500}'),
                (2, 2, '{"late_events_dropped": 1, "current_watermark": 9000, "wall_clock_time": 8000}'),
            ]
        ),
    )


def test_newest_window_wins(spark, folder):
    store = {(r["entity_id"], r["feature_name"]): r for r in batch.feature_store_latest(spark, folder).collect()}
    assert store[("u1", "click_rate")]["value_double"] == 0.03125
    arrival = {(r["entity_id"], r["feature_name"]): r for r in batch.feature_store_arrival_order(spark, folder).collect()}
    assert arrival[("u1", "click_rate")]["value_double"] == 0.9
    assert ("u1", "Click_Rate") in store


def test_lookup_trims_and_matches_exactly(spark, folder):
    rows = batch.entity_lookup(spark, folder).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r["request_id"], set()).add(r["feature_name"])
    assert set(by_request) == {1, 5, 6}
    assert by_request[1] == {"click_rate", "category_affinity_score", "Click_Rate"}


def test_listing_positions_and_labels(spark, folder):
    rows = batch.store_listing(spark, folder).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["entity_id"], r["feature_name"]) for r in rows]
    assert keys == sorted(keys)
    labels = {(r["entity_id"], r["feature_name"]): r["value_label"] for r in rows}
    assert labels[("u1", "click_rate")] == "0.0312"
    assert labels[("c1", "engagement_rate")] == "1.5000"
    assert labels[("u1", "category_affinity_score")] == '{"News": 2, "\\u00dcn\\u00ef": 1}'
    assert labels[("u2", "avg_dwell_time")] == "None"


def test_store_counts(spark, folder):
    assert batch.active_entities(spark, folder).collect()[0]["entities"] == 3
    assert batch.feature_update_count(spark, folder).collect()[0]["updates"] == 7
    types = batch.feature_types(spark, folder).collect()[0]
    assert types["feature_types"] == 5
    assert types["names"] == "Click_Rate, avg_dwell_time, category_affinity_score, click_rate, engagement_rate"
    approx = batch.approx_active_entities(spark, folder).collect()[0]["entities"]
    assert abs(approx - 3) < 0.5


def test_empty_store(spark):
    empty = write_tables(spark, feature_registry=REGISTRY)
    types = batch.feature_types(spark, empty).collect()[0]
    assert (types["feature_types"], types["names"]) == (0, "Waiting...")
    metrics = batch.latest_metrics(spark, empty).collect()[0]
    assert tuple(metrics) == (0, 0, 0)
    assert tuple(batch.watermark_lag(spark, empty).collect()[0]) == (None, "N/A")


def test_freshness_and_lag(spark, folder):
    fresh = {r["feature_name"]: r for r in batch.feature_freshness(spark, folder).collect()}
    # The latest arrival is at 70 s; click_rate last arrived at 30 s.
    assert fresh["click_rate"]["age_seconds"] == 40 and fresh["click_rate"]["age_label"] == "40s"
    assert fresh["avg_dwell_time"]["age_label"] == "0s"
    metrics = batch.latest_metrics(spark, folder).collect()[0]
    assert tuple(metrics) == (1, 9000, 8000)
    lag = batch.watermark_lag(spark, folder).collect()[0]
    assert (lag["lag_seconds"], lag["lag_label"]) == (0.0, "0.0s")


def test_wide_view_and_report(spark, folder):
    wide = {r["entity_id"]: r for r in batch.entity_feature_wide(spark, folder).collect()}
    assert wide["u1"]["click_rate"] == 0.03125
    assert wide["u1"]["category_affinity_score"] == {"News": 2, "Ünï": 1}
    assert wide["c1"]["engagement_rate"] == 1.5 and wide["c1"]["click_rate"] is None
    report = batch.store_health_report(spark, folder).collect()[0]
    assert report["active_entities"] == 3 and report["feature_updates"] == 7
    assert report["click_rate_freshness"] == "40s"


def test_late_total_sums_the_last_count_of_every_task(spark):
    counts = [(1, 0, 2), (1, 0, 5), (1, 0, 5), (1, 1, 3), (1, 1, None), (2, 0, 2), (2, 1, 0)]
    rows = [(seq, at(-seq), run, task, json.dumps({"late_events_dropped": n})) for seq, (run, task, n) in enumerate(counts)]
    rows += [(90, at(0), 2, 0, '{"late_events'), (91, at(1), 3, 0, None)]
    folder = write_tables(spark, task_metrics=rows)
    got = {r["engine_run"]: (r["tasks"], r["late_events"]) for r in batch.metric_log_late_total(spark, folder).collect()}
    assert got == {1: (2, 8), 2: (2, 2), 3: (1, 0), None: (5, 10)}
