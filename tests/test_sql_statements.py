"""Each job that has a DuckDB statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from eventide.plans import batch
from eventide.plans import sql_statements as ref

from compare import assert_same_rows, duck

PAIRS = [
    ("ingest_events", ref.VALID_EVENTS_SQL),
    ("rejected_events", ref.REJECTED_EVENTS_SQL),
    ("batch_user_features", ref.USER_HOURLY_FEATURES_SQL),
    ("content_engagement", ref.CONTENT_ENGAGEMENT_SQL),
    ("enriched_events", ref.ENRICHED_EVENTS_SQL),
    ("category_affinity", ref.CATEGORY_AFFINITY_SQL),
    ("late_event_audit", ref.LATE_EVENT_AUDIT_SQL),
    ("dropped_hourly_events", ref.DROPPED_HOURLY_EVENTS_SQL),
    ("user_features_after_drops", ref.USER_FEATURES_AFTER_DROPS_SQL),
    ("feature_update_count", ref.FEATURE_UPDATE_COUNT_SQL),
    ("active_entities", ref.ACTIVE_ENTITIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql_statements(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(getattr(batch, name)(spark, base), duck(base), sql)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_store_keys_and_values(spark, request, folder):
    base = request.getfixturevalue(folder)
    store = batch.feature_store_latest(spark, base).select(
        "entity_id", "feature_name", "value_double", "computed_at"
    )
    assert_same_rows(store, duck(base), ref.FEATURE_STORE_KEYS_SQL)
