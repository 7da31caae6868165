"""Plan properties: pruned scans, no Python in the feature paths, no
single-partition step over event rows."""

from __future__ import annotations

import pytest

from eventide.operators import ingest, lateness
from eventide.plans import batch


def _plan(capsys, df) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["batch_user_features", "content_engagement", "feature_store_latest"])
def test_feature_paths_stay_in_the_jvm(spark, sf_small, capsys, name):
    plan = _plan(capsys, getattr(batch, name)(spark, sf_small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small, capsys):
    plan = _plan(capsys, batch.batch_user_features(spark, sf_small))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("msg_key" not in s and "topic_partition" not in s for s in schemas)
    assert any("payload" in s for s in schemas)


def test_aggregates_are_partial_then_final(spark, sf_small, capsys):
    plan = _plan(capsys, batch.batch_user_features(spark, sf_small))
    assert "partial_count" in plan and "partial_sum" in plan


def test_events_are_counted_before_windows_repeat_them(spark, sf_small, capsys):
    plan = _plan(capsys, batch.content_engagement(spark, sf_small))
    assert "Expand" not in plan
    # The plan lists steps from the scan on.
    steps = plan[plan.index("(1)") :]
    assert 0 < steps.index("partial_count") < steps.index("Generate")


def test_payload_fields_are_taken_in_one_pass(spark, capsys):
    log = spark.range(3).selectExpr("id AS seq", "timestamp_seconds(id) AS arrived_at", "CAST(id AS STRING) AS payload")
    for decode, field in ((ingest.event_outcomes, "user_id"), (ingest.feature_record_fields, "entity_id")):
        plan = _plan(capsys, decode(log.repartition(1)))
        assert "$[0]" in plan and f"$.{field}" not in plan


def test_metrics_hold_the_last_event_and_need_no_sort(spark, capsys):
    events = spark.range(4).selectExpr(
        "id AS seq",
        "timestamp_seconds(id) AS arrived_at",
        "id DIV 2 AS late_count",
        "IF(id = 0, NULL, timestamp_seconds(100 + id)) AS watermark",
    )
    timeline = lateness.metrics_timeline(events)
    assert sorted(map(tuple, timeline.collect())) == [(1000, 0, 101_000), (3000, 1, 103_000)]
    assert "Sort" not in _plan(capsys, timeline)


def test_small_dimension_is_broadcast(spark, sf_small, capsys):
    plan = _plan(capsys, batch.enriched_events(spark, sf_small))
    assert "BroadcastHashJoin" in plan


def test_command_line_lists_jobs(capsys):
    from eventide.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "batch_user_features:" in listed and "late_event_audit:" in listed
