"""Export round trips and whole-table laws on the odd tables and sf0.001."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eventide.plans import batch

from compare import _normalise


@pytest.fixture(scope="module", params=["odd_dir", "sf_small"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_feature_roundtrip_is_exact(spark, folder):
    log = batch.feature_log(spark, folder)
    back = batch.feature_roundtrip(spark, folder)
    assert back.where(F.col("msg_key") != F.concat_ws(":", "entity_id", "feature_name")).count() == 0
    cols = ["entity_id", "feature_name", "computed_at", "value_double", "value_map"]
    assert _normalise(back.select(*cols).toPandas()) == _normalise(log.select(*cols).toPandas())


def test_export_format(spark, folder):
    rows = batch.feature_log_export(spark, folder).limit(200).collect()
    for r in rows:
        body = json.loads(r["msg_value"])
        assert set(body) == {"entity_id", "feature_name", "feature_value", "computed_at"}
        assert body["computed_at"].endswith("Z") and len(body["computed_at"]) == 20
        if body["feature_name"] == "category_affinity_score":
            assert isinstance(body["feature_value"], dict)
        else:
            assert isinstance(body["feature_value"], float)


def test_metrics_export_decodes_back(spark, folder):
    rows = batch.metrics_log_export(spark, folder).collect()
    timeline = {r["wall_clock_time"]: r for r in batch.metrics_timeline(spark, folder).collect()}
    assert len(rows) == len(timeline)
    for r in rows:
        body = json.loads(r["msg_value"])
        assert set(body) == {"late_events_dropped", "current_watermark", "wall_clock_time"}
        t = timeline[r["wall_clock_time"]]
        assert body["late_events_dropped"] == t["late_events_dropped"]
        assert body["current_watermark"] == t["current_watermark"]


def test_feature_laws(spark, folder):
    uf = batch.batch_user_features(spark, folder)
    assert uf.where((F.col("click_rate") < 0) | (F.col("click_rate") > 1)).count() == 0
    aff = batch.category_affinity(spark, folder).groupBy("user_id", "window_start").agg(
        F.sum("event_count").alias("n")
    )
    joined = uf.join(aff, ["user_id", "window_start"], "full")
    assert joined.where(F.col("n").isNull() | F.col("event_count").isNull() | (F.col("n") != F.col("event_count"))).count() == 0
    pairs = batch.content_engagement(spark, folder).agg(F.sum("event_count")).collect()[0][0] or 0
    with_content = batch.ingest_events(spark, folder).where(F.col("content_id").isNotNull()).count()
    assert pairs == 3 * with_content


def test_every_message_lands_once(spark, folder):
    from eventide.sources import logs

    total = logs.read_interaction_log(spark, folder).select("seq").distinct().count()
    valid = batch.ingest_events(spark, folder).count()
    rejected = batch.rejected_events(spark, folder).count()
    assert valid + rejected == total


def test_dropped_implies_late_or_boundary(spark, folder):
    audit = batch.late_event_audit(spark, folder)
    dropped = batch.dropped_hourly_events(spark, folder).select("seq")
    not_late = dropped.join(audit.where(~F.col("is_late")), "seq")
    # Only an event on its window's last millisecond can be dropped without being late.
    assert not_late.count() == 0
    la = audit.orderBy("arrived_at", "seq").select("late_count").collect()
    assert all(a["late_count"] <= b["late_count"] for a, b in zip(la, la[1:]))


def test_total_matches_its_parts(spark, folder):
    total = batch.late_event_total(spark, folder).collect()[0]
    assert total["events"] == batch.ingest_events(spark, folder).count()
    assert total["late_events"] == batch.late_event_audit(spark, folder).where(F.col("is_late")).count()
    assert total["dropped_from_hour"] == batch.dropped_hourly_events(spark, folder).count()
    assert total["dropped_sliding_pairs"] == batch.dropped_sliding_pairs(spark, folder).count()


def test_approximate_counts_stay_within_five_percent(spark, folder):
    exact = {
        r["window_start"]: r["n"]
        for r in batch.batch_user_features(spark, folder).groupBy("window_start").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    approx = {r["window_start"]: r["users"] for r in batch.approx_hourly_active_users(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    entities = batch.active_entities(spark, folder).collect()[0]["entities"]
    estimate = batch.approx_active_entities(spark, folder).collect()[0]["entities"]
    assert abs(estimate - entities) <= 0.05 * entities
