"""Jobs that take a topic in bounded runs (all messages made up)."""

from __future__ import annotations

import os
import random
import tempfile

from eventide.plans import batch, incremental, topic_replay
from eventide.sources import logs, offsets

from compare import _normalise
from tables import at, event_payload, log_rows, write_tables


def test_late_events_add_to_stored_sums(spark):
    """The second run gets none of the messages of the first and rewrites only the hours it touches."""
    message = lambda seq, hour, minute, kind="view": (
        seq, seq, event_payload("u", "c", kind, seq, f"2024-01-01T{hour:02}:{minute:02}:00Z")
    )
    first = [message(1, 3, 30), message(2, 8, 58), message(3, 9, 30), message(4, 15, 0)]
    late = [message(5, 9, 25, "like"), message(6, 9, 28, "click")]
    category = [(1, 1, at(0), "c", '{"content_id": "c", "category": "News"}'), (2, 2, at(5), "c", '{"content_id": "c", "category": "Art"}')]
    root = os.path.join(tempfile.mkdtemp(prefix="eventide-incremental-"), "table")
    for landed, so_far in ((first, first), (late, first + late)):
        base = write_tables(spark, interaction_log=log_rows(so_far), content_changelog=category)
        log = spark.createDataFrame(log_rows(landed), logs.SCHEMAS["interaction_log"])
        incremental.apply_new_messages(spark, root, log, logs.read_table(spark, base, "content_changelog"))
        table = incremental.read_table(spark, root)
        assert _normalise(table.toPandas()) == _normalise(batch.feature_log(spark, base).select(*table.columns).toPandas())
    rewritten = {path.split("hour=")[1][:13] for path in table.inputFiles() if "/features/2-" in path}
    assert rewritten == {"2024-01-01-09", "2024-01-01-10"}


def partitioned_topic():
    """A topic of three partitions, with broken messages and copies."""
    pick, rows = random.Random(4), []
    for seq in range(60):
        payload = "{" if seq % 7 == 0 else event_payload(f"u{seq % 5}", "c", "view", 5, f"2024-01-01T0{seq % 9}:00:00Z")
        rows += [(seq, seq % 3, seq // 3, at(seq), None, payload)] * pick.choice([1, 1, 2])
    return rows


def as_table(rows, spark):
    return spark.createDataFrame(rows, logs.SCHEMAS["interaction_log"])


# Offsets below which each partition has landed by the end of each run.
UNEVEN_RUNS = [(15, 2, 0), (15, 2, 0), (16, 9, 20), (20, 20, 20)]


def test_lagging_partitions_lose_nothing(spark):
    rows = partitioned_topic()
    root, table = (os.path.join(tempfile.mkdtemp(prefix="eventide-topic-"), name) for name in ("replay", "table"))
    assert topic_replay.progress(spark, root).count() == 0
    for run in UNEVEN_RUNS:
        landed = [row for row in rows if row[2] < run[row[1]]]
        reached = topic_replay.replay(spark, root, as_table(landed, spark))
        assert reached == {partition: end - 1 for partition, end in enumerate(run) if end}
        base = write_tables(spark, interaction_log=landed)
        incremental.apply_new_messages(spark, table, *[logs.read_table(spark, base, name) for name in ("interaction_log", "content_changelog")])
    # The second run found nothing new.
    assert len(topic_replay._runs(spark, root)) == incremental.last_state(spark, table)[0] == 3
    assert _normalise(topic_replay.landed_events(spark, root).toPandas()) == _normalise(batch.ingest_events(spark, base).toPandas())
    upserted = incremental.read_table(spark, table)
    assert _normalise(upserted.toPandas()) == _normalise(batch.feature_log(spark, base).select(*upserted.columns).toPandas())
    broken = {partition: sum(seq % 7 == 0 for seq in range(partition, 60, 3)) for partition in range(3)}
    assert sorted(map(tuple, topic_replay.progress(spark, root).collect())) == [(p, 19, 20, 20 - broken[p], broken[p]) for p in range(3)]


def test_a_broker_read_resumes_each_partition():
    assert offsets.broker_starting_offsets("events", 3, {0: 4, 2: 0}) == '{"events": {"0": 5, "1": -2, "2": 1}}'
