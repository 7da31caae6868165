"""Past lookups and published values against plain Python, and the small feature reports."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.plans import batch

from compare import _normalise
from tables import REGISTRY, at, event_payload, log_rows, record_rows, write_tables


def order(record):
    computed = record["computed_at"]
    return (computed is not None, computed.timestamp() if computed else 0, record["arrived_at"], record["seq"])


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_past_lookups_use_only_earlier_records(spark, request, folder):
    base = request.getfixturevalue(folder)
    history = defaultdict(list)
    for r in batch.feature_record_ingest(spark, base).collect():
        history[r["entity_id"]].append(r)
    expected = Counter()
    for q in spark.read.parquet(f"{base}/lookup_requests.parquet").collect():
        best = {}
        for r in history.get((q["entity_id"] or "").strip(" \t\r\n"), []):
            if q["requested_at"] is not None and r["arrived_at"] <= q["requested_at"]:
                name = r["feature_name"]
                best[name] = max(best.get(name, r), r, key=order)
        for name, r in best.items():
            age = None if r["computed_at"] is None else math.floor((q["requested_at"] - r["computed_at"]).total_seconds())
            expected[q["request_id"], r["entity_id"], name, r["value_double"], str(r["value_map"]), r["arrived_at"], age] += 1
    served = Counter(
        (r["request_id"], r["entity_id"], r["feature_name"], r["value_double"], str(r["value_map"]), r["arrived_at"], r["age_seconds"])
        for r in batch.lookup_replay(spark, base).collect()
    )
    assert expected and served == expected


def same_value(a, b):
    if a is None or b is None:
        return a is b
    return a == b if isinstance(a, dict) else math.isclose(a, b, rel_tol=1e-9)


def test_published_values_against_the_event_log(spark, sf_small):
    key = lambda r: (r["entity_id"], r["feature_name"], r["computed_at"])
    names = {row[0] for row in REGISTRY}
    published = {}
    for r in sorted(batch.feature_record_ingest(spark, sf_small).collect(), key=lambda r: (r["arrived_at"], r["seq"])):
        if r["computed_at"] is not None and r["feature_name"] in names:
            published[key(r)] = r
    recomputed = {key(r): r for r in batch.feature_log(spark, sf_small).collect()}
    expected = {}
    for k in published.keys() | recomputed.keys():
        if k not in published:
            expected[k] = "missing"
        elif k not in recomputed:
            expected[k] = "unexpected"
        elif not all(same_value(published[k][c], recomputed[k][c]) for c in ("value_double", "value_map")):
            expected[k] = "different"
    found = batch.published_feature_audit(spark, sf_small).collect()
    assert {key(r): r["status"] for r in found} == expected and len(found) == len(expected)


def test_published_values_of_each_kind(spark):
    """One window each that agrees, differs, is missing and is unexpected (all made up for the test)."""
    stamp = "2024-01-01T11:00:01Z"
    record = lambda name, value, entity="u": (
        f'{{"entity_id": "{entity}", "feature_name": "{name}", "feature_value": {value}, "computed_at": "2024-01-01T12:00:00Z"}}'
    )
    base = write_tables(
        spark,
        interaction_log=log_rows([(1, 1, event_payload("u", None, "click", 7, stamp))]),
        feature_records=record_rows(
            [(1, 1, record("click_rate", 1.0)), (2, 2, record("avg_dwell_time", 8.0)), (3, 3, record("click_rate", 1.0, "v"))]
        ),
    )
    found = {(r["entity_id"], r["feature_name"]): r["status"] for r in batch.published_feature_audit(spark, base).collect()}
    assert found == {
        ("u", "avg_dwell_time"): "different",
        ("u", "category_affinity_score"): "missing",
        ("v", "click_rate"): "unexpected",
    }


def test_single_feature_reports_agree_with_the_features(spark, sf_small):
    users = batch.batch_user_features(spark, sf_small).withColumnRenamed("window_end", "computed_at")
    for report, feature in ((batch.user_hourly_click_rate, "click_rate"), (batch.user_hourly_avg_dwell, "avg_dwell_time")):
        expected = users.select("user_id", "computed_at", feature)
        assert _normalise(report(spark, sf_small).toPandas()) == _normalise(expected.toPandas())


def test_counts_by_event_type_and_feature(spark, sf_small):
    types = Counter(r["event_type"] for r in batch.ingest_events(spark, sf_small).select("event_type").collect())
    profile = batch.event_type_profile(spark, sf_small).collect()
    assert {r["event_type"]: r["events"] for r in profile} == types
    assert all(r["counted_as"] == "click" for r in profile if (r["event_type"] or "").lower() == "click")
    log = batch.feature_log(spark, sf_small).select("feature_name", "computed_at").collect()
    coverage = batch.feature_coverage(spark, sf_small).collect()
    assert {(r["feature_name"], r["computed_at"]): r["entities"] for r in coverage} == Counter(map(tuple, log))


def test_output_logs_replay_each_message_once(spark, sf_small):
    replay = batch.output_log_replay(spark, sf_small)
    accepted = {r["source"]: r["n"] for r in replay.where("accepted").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert accepted["feature"] == batch.feature_record_ingest(spark, sf_small).count()
    for source, table in (("feature", "feature_records"), ("metric", "metric_records")):
        landed = spark.read.parquet(f"{sf_small}/{table}.parquet").select("seq").distinct().count()
        assert replay.where(F.col("source") == source).count() == landed
