"""Counts of active entities from sketches (made-up records)."""

from __future__ import annotations

import json
import os
import random
import tempfile

import pytest
from eventide.plans import batch
from eventide.sources.logs import SCHEMAS

from tables import record_rows, write_tables

HOURS = (0, 1, 5, 26, 60)


def records(per_hour):
    """(hour, entity) pairs and their messages, some broken and some without an entity."""
    pick, pairs, messages = random.Random(8), set(), []
    for hour in HOURS:
        for _ in range(per_hour):
            entity = f"e{pick.randrange(2 * per_hour)}"
            body = {"entity_id": entity, "feature_name": "click_rate", "feature_value": 1.0, "computed_at": "2024-01-01T00:00:00Z"}
            pairs.add((hour, entity))
            messages.append((len(messages), hour * 3600 + pick.randrange(3600), json.dumps(body)))
    messages += [(len(messages) + i, 3600 * i, text) for i, text in enumerate(["{", json.dumps({"feature_name": "click_rate"})])]
    return pairs, messages


def test_rolling_counts_are_near_the_exact_ones(spark):
    pairs, messages = records(3000)
    rows = batch.rolling_active_entities(spark, write_tables(spark, feature_records=record_rows(messages))).orderBy("hour").collect()
    assert len(rows) == len(HOURS)
    for hour, row in zip(HOURS, rows):
        assert row["entities_in_hour"] == pytest.approx(len({e for h, e in pairs if h == hour}), rel=0.05)
        assert row["entities_in_range"] == pytest.approx(len({e for h, e in pairs if hour - 24 < h <= hour}), rel=0.05)
    assert batch.rolling_active_entities(spark, write_tables(spark)).count() == 0
