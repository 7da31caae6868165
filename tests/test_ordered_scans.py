"""Global-order scans against brute force on generated rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventide.operators import ordered


def _rows(n, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for seq in range(n):
        arrived = base + dt.timedelta(seconds=seq // 3)  # ties on arrival, broken by seq
        event = arrived - dt.timedelta(seconds=rnd.choice([0, 0, 1, 5, 40, 90, 3000]))
        rows.append((seq, arrived, event))
    rnd.shuffle(rows)
    return rows


def test_running_watermark_matches_brute_force(spark):
    rows = _rows(3000, 7)
    df = spark.createDataFrame(rows, "seq long, arrived_at timestamp, event_time timestamp")
    ranged = ordered.arrival_ranges(df, ["arrived_at", "seq"], 7)
    out = ordered.running_watermark(ranged, ["arrived_at", "seq"], "event_time", 30_001)
    got = {r["seq"]: (r["watermark"], r["is_late"], r["late_count"]) for r in out.collect()}
    best = None
    late = 0
    for seq, _arr, ev in sorted(rows, key=lambda r: (r[1], r[0])):
        wm = None if best is None else best - dt.timedelta(milliseconds=30_001)
        is_late = wm is not None and ev < wm
        late += int(is_late)
        assert got[seq] == (wm, is_late, late), seq
        best = ev if best is None else max(best, ev)


def test_initial_state_is_continued(spark):
    rows = _rows(500, 3)
    df = spark.createDataFrame(rows, "seq long, arrived_at timestamp, event_time timestamp")
    start = max(r[2] for r in rows) + dt.timedelta(hours=1)
    start_us = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    ranged = ordered.arrival_ranges(df, ["arrived_at", "seq"], 3)
    out = ordered.running_watermark(ranged, ["arrived_at", "seq"], "event_time", 30_001, start_us, 5)
    assert out.where(~F.col("is_late")).count() == 0
    assert out.agg(F.max("late_count")).collect()[0][0] == 505


def test_dense_positions(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice(["a", "b", "é", "Z", "日"]) * rnd.randint(1, 3), rnd.randint(0, 50)) for _ in range(400)]
    rows = list({r: None for r in rows})
    df = spark.createDataFrame(rows, "k string, v int")
    out = ordered.dense_positions(df, ["k", "v"]).collect()
    got = sorted((r["position"], r["k"], r["v"]) for r in out)
    expected = sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1]))
    assert [(k, v) for _, k, v in got] == expected
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))


def test_next_in_key_matches_lead(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    # One key holds most rows so that it spans several ranges.
    rows = [
        (seq, rnd.choice(["hot"] * 8 + ["a", "b", "c"]), base + dt.timedelta(seconds=rnd.randint(0, 50)))
        for seq in range(600)
    ]
    df = spark.createDataFrame(rows, "seq long, k string, t timestamp")
    out = {r["seq"]: r["nxt"] for r in ordered.next_in_key(df, "k", ["t", "seq"], "t", "nxt").collect()}
    by_key = {}
    for seq, k, t in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_key.setdefault(k, []).append((seq, t))
    for items in by_key.values():
        for (seq, _), nxt in zip(items, items[1:] + [(None, None)]):
            assert out[seq] == nxt[1], seq


def test_history_paths_agree(spark, sf_small):
    from eventide.operators import enrich, ingest
    from eventide.sources import logs

    from compare import _normalise

    metadata = ingest.decode_metadata(logs.read_content_changelog(spark, sf_small))
    small = enrich.metadata_history(metadata, 10).toPandas()
    large = enrich.metadata_history(metadata, None).toPandas()
    assert sorted(_normalise(small)) == sorted(_normalise(large))


def test_merged_enrichment_equals_the_join(spark):
    """One item has most of the events and versions; some arrive together, some name nothing known."""
    from eventide.operators import enrich

    pick = random.Random(8)
    moment = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=pick.randint(0, 300))
    item = lambda: pick.choice(["hot"] * 6 + ["a", "b", "never", None])
    events = [(seq, moment(), item()) for seq in range(3000)]
    versions = [(seq, item() or "c", pick.choice(["News", "", None]), None, moment()) for seq in range(400)]
    versions = [v for v in versions if v[1] != "never"]
    metadata = spark.createDataFrame(versions, "seq long, content_id string, category string, creator_id string, arrived_at timestamp")
    intervals = enrich._intervals_with_lead_in(enrich.metadata_history(metadata).checkpoint())
    table = spark.createDataFrame(events, "seq long, arrived_at timestamp, content_id string").repartition(5)
    joined, merged = (
        sorted((r["seq"], r["category"], r["outcome"]) for r in rows.collect())
        for rows in (enrich.join_intervals(table, intervals), enrich.merge_intervals(table, intervals))
    )
    assert len(joined) == len(events)
    assert merged == joined
    assert {outcome for *_, outcome in joined} >= {"matched", "null_category", "no_content_id", "no_metadata"}
