"""Start the streaming engine on top of batch history.

Messages that arrived before the handover are history and are read in batch; the engine streams the
rest.  Windows that the history's last watermark has closed are computed from the history, late events
included, and never change again.  All others stay open: their events go to the engine as if an earlier
micro-batch had published them, with the metadata, the watermark and the late count, so the engine
counts on from there.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide import session
from eventide.functions import rules as R
from eventide.operators import features, ingest, lateness
from eventide.sources import files
from eventide.streaming import jobs
from eventide.streaming.jobs import HISTORY_BATCH, batch_folder, write_once


def hand_over(raw_events: DataFrame, raw_changelog: DataFrame, layout: jobs.Layout, moment: datetime) -> None:
    """Leave the history of both logs in ``layout`` for the engine to go on from.

    Run it before the engine first starts, once all messages that arrived before ``moment`` have
    landed.  The engine then skips these messages in its own inputs.  The state is written last, so a
    handover that was stopped can be run again, and one that is done changes nothing.
    """
    spark = raw_events.sparkSession
    jobs.prepare(spark)
    session.checkpoint_dir(spark)
    state = batch_folder(layout.audit_state, HISTORY_BATCH)
    if files.exists(spark, state):
        return
    in_history = F.col("arrived_at") < F.lit(moment)

    metadata = ingest.decode_metadata(raw_changelog.where(in_history)).withColumn("arrival_day", jobs.arrival_period("day"))
    write_once(metadata, batch_folder(layout.metadata_history, HISTORY_BATCH), layout, ("arrival_day",))

    most = raw_events.where(in_history).count()
    audited = lateness.audit_late_events(ingest.decode_events(raw_events.where(in_history)), rows_hint=most)
    last = jobs.audit_summary(audited)
    watermark = jobs.watermark_after(last["max_us"])
    enriched = jobs.with_category(audited, layout, most)
    windows = {
        "user": features.user_hourly_features(audited),
        "engagement": features.content_engagement(audited),
        "affinity": features.category_affinity(enriched),
    }
    for group, rows in windows.items():
        write_once(rows.where(R.closed_by(F.col("window_end"), watermark)), layout.feature_history(group), layout)

    # With the last watermark in place of their own, the events miss exactly the windows closed above.
    longest_window = F.expr(f"INTERVAL {R.USER_WINDOW_SECONDS} SECONDS")
    carried = enriched.where(F.col("event_time") + longest_window > watermark).withColumn("watermark", watermark)
    write_once(carried, batch_folder(layout.enriched, HISTORY_BATCH), layout)
    write_once(spark.createDataFrame([], jobs.EVENTS_SCHEMA), batch_folder(layout.waiting, HISTORY_BATCH), layout)
    if last["max_us"] is not None:
        closing = jobs.closing_metrics(spark, last["last_arrival_ms"], last["late"], last["max_us"])
        write_once(closing, batch_folder(layout.metrics, HISTORY_BATCH), layout)
    until = moment - timedelta(microseconds=1)
    after = spark.createDataFrame([(last["max_us"], last["late"] or 0, until, HISTORY_BATCH)], jobs.STATE_SCHEMA)
    write_once(after.drop("batch_id"), state, layout)
