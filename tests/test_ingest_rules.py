"""Validation of dirty user-event, metadata, feature and metric messages.

Every payload here is made up for the test, including the broken ones.
"""

from __future__ import annotations

import datetime as dt

import pytest

from eventide.plans import batch

from tables import changelog_rows, log_rows, metric_rows, record_rows, write_tables

OK_TS = '"2024-01-01T10:00:00Z"'

CASES = [
    # (seq, payload, expected reason or None, expected fields when valid)
    (1, '{"user_id": "u", "timestamp": ' + OK_TS + ', "dwell_time_ms": 5}', None, {"dwell_time_ms": 5}),
    (2, '{"user_id": "u", "timestamp": ' + OK_TS + ', "dwell_time_ms": "12"}', None, {"dwell_time_ms": 12}),
    (3, '{"user_id": "u", "timestamp": ' + OK_TS + ', "dwell_time_ms": 12.7}', None, {"dwell_time_ms": 12}),
    (4, '{"user_id": "u", "timestamp": ' + OK_TS + ', "dwell_time_ms": "abc"}', "bad_dwell", None),
    (5, '{"user_id": "u", "timestamp": ' + OK_TS + ', "dwell_time_ms": 3000000000}', "bad_dwell", None),
    (6, '{"user_id": 7, "timestamp": ' + OK_TS + '}', None, {"user_id": "7", "dwell_time_ms": None}),
    (7, '{"user_id": {"id": "u"}, "timestamp": ' + OK_TS + '}', "bad_user_id", None),
    (8, '{"timestamp": ' + OK_TS + '}', "missing_user_id", None),
    (9, '{"user_id": null, "timestamp": ' + OK_TS + '}', "missing_user_id", None),
    (10, '{"user_id": "u"}', "missing_timestamp", None),
    (11, '{"user_id": "u", "timestamp": "2024-01-01"}', "bad_timestamp", None),
    (12, '{"user_id": "u", "timestamp": "2024-01-01 10:00:00Z"}', "bad_timestamp", None),
    (13, '{"user_id": "u", "timestamp": 1704103200000}', "bad_timestamp", None),
    (14, '{"user_id": "u", "timestamp": "junk"}', "bad_timestamp", None),
    (15, "{'user_id': 'u', 'timestamp': '2024-01-01T10:00:00Z'}", "malformed_json", None),
    (16, '{"user_id": "u", "timestamp": ', "malformed_json", None),
    (17, "", "malformed_json", None),
    (18, None, "malformed_json", None),
    (19, "null", "not_object", None),
    (20, '[{"user_id": "u", "timestamp": ' + OK_TS + "}]", "not_object", None),
    (21, '{"user_id": "u", "timestamp": "2024-01-01T15:30:00.123456+05:30", "event_type": " Click", "x": 1}', None,
     {"event_type": " Click", "event_time": dt.datetime(2024, 1, 1, 10, 0, 0, 123000)}),
    (22, '{"user_id": "u", "timestamp": "2024-01-01T06:00:00-04:00", "content_id": null}', None,
     {"content_id": None, "event_time": dt.datetime(2024, 1, 1, 10, 0, 0)}),
    (23, '{"user_id": "u", "timestamp": ' + OK_TS + '} xyz', "malformed_json", None),
    (24, '{"user_id": "u", "timestamp": ' + OK_TS + '}{"user_id": "v"}', "malformed_json", None),
    (25, '{"user_id": "u", "timestamp": ' + OK_TS + '}, {"user_id": "v"}', "malformed_json", None),
    (26, '{"user_id": "u", "user_id": "v", "timestamp": ' + OK_TS + '}', None, {"user_id": "v"}),
    (27, '{"user_id": 1.50, "timestamp": ' + OK_TS + '}', None, {"user_id": "1.50"}),
    (28, '{"user_id": 1e3, "context": {"user_id": 7}, "timestamp": ' + OK_TS + '}', None, {"user_id": "1e3"}),
]


@pytest.fixture(scope="module")
def dirty(spark):
    messages = [(seq, seq, payload) for seq, payload, _, _ in CASES]
    # The same message landed twice (copy under the same seq) and once more
    # under a new seq (a producer retry): two events.
    copies = [(1, 1, CASES[0][1]), (100, 100, CASES[0][1])]
    return write_tables(spark, interaction_log=log_rows(messages + copies))


def test_valid_events_and_values(spark, dirty):
    valid = {r["seq"]: r.asDict() for r in batch.ingest_events(spark, dirty).collect()}
    expected = {seq for seq, _, reason, _ in CASES if reason is None} | {100}
    assert set(valid) == expected
    for seq, _, reason, fields in CASES:
        if reason is None:
            for k, v in fields.items():
                assert valid[seq][k] == v, (seq, k)


def test_reject_reasons(spark, dirty):
    rejected = {r["seq"]: r["reason"] for r in batch.rejected_events(spark, dirty).collect()}
    assert rejected == {seq: reason for seq, _, reason, _ in CASES if reason is not None}


def test_quality_summary_adds_up(spark, dirty):
    summary = {r["outcome"]: (r["messages"], r["share"]) for r in batch.ingest_quality_summary(spark, dirty).collect()}
    assert sum(m for m, _ in summary.values()) == len(CASES) + 1
    assert abs(sum(s for _, s in summary.values()) - 1.0) < 1e-12


def test_arrival_fallback(spark, dirty):
    rows = {r["seq"]: r for r in batch.ingest_events_arrival_fallback(spark, dirty).collect()}
    for seq in (10, 11, 12, 13, 14):
        assert rows[seq]["time_source"] == "arrival"
    assert rows[1]["time_source"] == "event"
    assert 4 not in rows and 15 not in rows


def test_metadata_rules(spark):
    folder = write_tables(
        spark,
        content_changelog=changelog_rows(
            [
                (1, 1, '{"content_id": "c1", "category": "News"}'),
                (2, 2, None),
                (3, 3, '{"content_id": "c2", "category": null, "publish_timestamp": "bad"}'),
                (4, 4, '{"category": "News"}'),
                (5, 5, '{"content_id": 5, "category": "News"}'),
                (6, 6, '{"content_id": "c1", "category": " news"'),
                (7, 7, '{"content_id": "c1", "category": "Sport", "publish_timestamp": "2024-01-01T00:00:00Z"}'),
            ]
        ),
    )
    meta = {r["seq"]: r for r in batch.ingest_metadata(spark, folder).collect()}
    assert set(meta) == {1, 3, 7}
    latest = {r["content_id"]: r["category"] for r in batch.metadata_latest(spark, folder).collect()}
    assert latest == {"c1": "Sport", "c2": None}
    history = {r["seq"]: r for r in batch.metadata_history(spark, folder).collect()}
    assert history[3]["category"] == "Unknown" and history[1]["valid_to"] == history[7]["valid_from"]


def test_feature_record_rules(spark):
    folder = write_tables(
        spark,
        feature_records=record_rows(
            [
                (1, 1, '{"entity_id": "u", "feature_name": "click_rate", "feature_value": 0, "computed_at": "2024-01-01T11:00:00Z"}'),
                (2, 2, '{"entity_id": "", "feature_name": "click_rate", "feature_value": 0.5}'),
                (3, 3, '{"entity_id": "u", "feature_value": 0.5}'),
                (4, 4, '{"entity_id": "u", "feature_name": "category_affinity_score", "feature_value": {"日本": 2, "News": 1}}'),
                (5, 5, '{"entity_id": "u", "feature_name": "avg_dwell_time", "feature_value": "12.5"}'),
                (6, 6, '{"entity_id": "u", "feature_name": "x", "feature_value": {"a": 1.5}}'),
                (7, 7, '{"entity_id": "u", "feature_name": "click_rate", '),
            ]
        ),
    )
    rows = {r["seq"]: r for r in batch.feature_record_ingest(spark, folder).collect()}
    assert set(rows) == {1, 4, 5, 6}
    assert rows[1]["value_double"] == 0.0 and rows[1]["computed_at"] == dt.datetime(2024, 1, 1, 11)
    assert rows[4]["value_map"] == {"日本": 2, "News": 1}
    assert rows[5]["value_double"] is None and rows[5]["value_map"] is None
    assert rows[6]["value_map"] is None


def test_metric_rules(spark):
    folder = write_tables(
        spark,
        metric_records=metric_rows(
            [
                (1, 1, '{"late_events_dropped": 0, "current_watermark": -9223372036854775808, "wall_clock_time": 1000}'),
                (2, 2, '{"late_events_dropped": 3, "current_watermark": 5000, "wall_clock_time": 1.5}'),
                (3, 3, '{"late_events_dropped": 4'),
                (4, 4, '[1]'),
            ]
        ),
    )
    rows = {r["seq"]: r for r in batch.metric_record_ingest(spark, folder).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["current_watermark"] is None and rows[2]["wall_clock_time"] is None
