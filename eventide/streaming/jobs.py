"""The streaming feature engine.

Queries, each with its own checkpoint below one output root:

* ``event_ingest``: raw event messages -> copies removed, also those of messages
  landed before, however late -> decoded and validated -> one table
  partitioned by arrival hour and ``status`` (``valid`` events and the ``rejected``
  quarantine with reasons).
* ``metadata_ingest``: the content changelog from its earliest record ->
  valid records appended to the metadata history, each once, in a folder per arrival day.
  The dimension carries no watermark, so it never holds back event time.
* ``late_audit``: landed valid events and the progress of the changelog -> events
  wait until the changelog has been read up to their arrival -> per micro-batch, the
  running watermark and late count continued from the previous batch's saved state,
  and the category in force at arrival -> the audited, enriched events, a state row
  and metric records, published once per batch id.  So it makes no difference which
  input lands first.
* ``user_features`` / ``content_engagement`` / ``category_affinity``: the
  published events, minus those the per-event watermark drops from a closed
  window -> 30 s event-time watermark -> windowed aggregates in append mode,
  each closed window written once.  Because drops follow the per-event
  watermark of the audit, the features do not depend on micro-batch sizes.
* ``revise_*``: the published events -> the same aggregates, open for an allowed lateness
  longer, in update mode -> closed windows that took in late events, revised.
* ``lateness_alerts``: the published events -> late share per arrival hour, written
  whole after every micro-batch.
* ``publish_*``: closed windows and metric records -> JSON messages, in a folder of
  messages or on a broker topic.
* ``feature_store``: feature-log messages -> each micro-batch merged into the store
  table, of which only the touched buckets are rewritten.
* ``entity_activity``: feature-log messages -> a sketch of the distinct entities per
  arrival hour, from which active entities are counted over any range of hours.

Every sink writes a micro-batch at most once (file sinks by their commit log,
foreachBatch outputs by one committed folder per batch id and output), so a
job stopped at any point resumes from its checkpoints without gaps or
duplicates.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from eventide import session
from eventide.functions import rules as R
from eventide.operators import activity, enrich, export, features, ingest, lateness, store
from eventide.operators.ingest import EVENT_COLUMNS
from eventide.sources import files


@dataclass(frozen=True)
class Layout:
    """Where one deployment of the engine keeps its tables and checkpoints."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def checkpoint(self, query: str) -> str:
        return self.path("_checkpoints", query)

    @property
    def events(self) -> str:
        return self.path("events")

    @property
    def metadata_history(self) -> str:
        return self.path("metadata_history")

    @property
    def enriched(self) -> str:
        """Audited events with their category, one folder per batch id."""
        return self.path("enriched_events")

    def feature_sink(self, group: str) -> str:
        return self.path("feature_log", group)

    def feature_history(self, group: str) -> str:
        """Windows that had closed before the engine took over from batch jobs."""
        return self.path("feature_history", group)

    def revisions(self, group: str) -> str:
        """Revised rows of closed windows, one folder per batch id."""
        return self.path("feature_revisions", group)

    @property
    def waiting(self) -> str:
        """Events that arrived later than the changelog has been read, by batch id."""
        return self.path("waiting_events")

    @property
    def changelog_progress(self) -> str:
        """Moments up to which all changelog messages have landed."""
        return self.path("changelog_progress")

    @property
    def audit_state(self) -> str:
        return self.path("late_audit_state")

    @property
    def metrics(self) -> str:
        return self.path("metrics_log")

    @property
    def feature_messages(self) -> str:
        """Published feature messages, by feature group and batch id."""
        return self.path("feature_messages")

    @property
    def metric_messages(self) -> str:
        return self.path("metric_messages")

    @property
    def hourly_lateness(self) -> str:
        return self.path("hourly_lateness")

    @property
    def store(self) -> str:
        """The latest-value store, merged in place."""
        return self.path("feature_store")

    @property
    def entity_activity(self) -> str:
        """Sketches of the entities that got features, by arrival hour."""
        return self.path("entity_activity")


def prepare(spark: SparkSession) -> None:
    """Session settings of every job; windows and keys are kept off the heap."""
    session.prepare(spark)
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    # Counting the rows of the state would look each key up once more at every write.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def _start(writer, trigger: dict):
    return writer.trigger(**trigger)


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder that a later query fills, so that readers can start before it."""
    system, path = files.file_system(spark, folder)
    system.mkdirs(path)
    return folder


def write_once(df: DataFrame, folder: str, layout: Layout, partition_by: tuple[str, ...] = ()) -> None:
    """Publish one micro-batch output, unless an earlier attempt already did.

    The output is written aside and moved into place as a whole: a stream that
    reads the table sees all of a batch or nothing, and a crashed attempt leaves
    nothing behind in it.
    """
    spark = df.sparkSession
    if files.exists(spark, folder):
        return
    aside = layout.path("_unpublished", uuid.uuid4().hex)
    df.write.partitionBy(*partition_by).parquet(aside)
    system, path = files.file_system(spark, folder)
    system.mkdirs(path.getParent())
    if not system.rename(files.file_system(spark, aside)[1], path):
        raise OSError(f"could not publish {folder}")


def _table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# Stands for the batch before the first: what batch jobs hand over to the engine.
HISTORY_BATCH = -1


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


# ------------------------------------------------------------------ ingest


# Folders by arrival: events fill an hour each, the changelog's few messages a day.
ARRIVAL_PERIODS = {"hour": "yyyy-MM-dd-HH", "day": "yyyy-MM-dd"}


def arrival_period(period: str) -> Column:
    """The UTC ``hour`` or ``day`` of arrival."""
    return F.date_format("arrived_at", ARRIVAL_PERIODS[period])


def _period_index(table: str, period: str, name: str) -> str:
    """A folder of empty files, named by the batches that landed messages of an arrival hour or day."""
    return f"{table}_by_{period}/{name}"


def _index_periods(spark: SparkSession, table: str, batch_id: int, period: str) -> None:
    """Note which arrival hours or days a published batch holds; done again, it changes nothing."""
    for name in files.names(spark, batch_folder(table, batch_id)):
        if name.startswith(f"arrival_{period}="):
            marker = f"{_period_index(table, period, name.split('=')[1])}/{batch_id}"
            if not files.exists(spark, marker):
                files.create_marker(spark, marker)


def landed_before(spark: SparkSession, table: str, names: list[str], batch_id: int, period: str = "hour") -> DataFrame:
    """``seq`` and ``arrived_at`` of the given arrival hours' (or days') messages from earlier batches.

    Only the folders of these hours are listed, so a batch costs the same however old the table is.
    """
    folders = [
        f"{batch_folder(table, int(batch))}/arrival_{period}={name}"
        for name in names
        for batch in files.names(spark, _period_index(table, period, name))
        if batch.isdigit() and int(batch) < batch_id
    ]
    schema = "seq bigint, arrived_at timestamp"
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*folders).select("seq", "arrived_at")


# About how many messages one task sorts, decodes and writes, and how many are worth a task of their own.
MESSAGES_PER_TASK = 500_000
FEWEST_PER_TASK = 10_000


def _new_messages(batch: DataFrame, batch_id: int, table: str, period: str) -> DataFrame:
    """The batch's messages, each once, without those that earlier batches landed.

    Copies of a message share ``seq`` and ``arrived_at``, so only the arrival
    hours (or days) that the batch touches are read, however far behind they are.
    Removing copies sorts whole messages, so they are dealt to tasks of a bounded size first.
    """
    spark, key = batch.sparkSession, ["seq", "arrived_at"]
    messages = {row[0]: row[1] for row in batch.groupBy(arrival_period(period)).count().collect()}
    before = landed_before(spark, table, list(messages), batch_id, period)
    total = sum(messages.values())
    tasks = max(1, -(-total // MESSAGES_PER_TASK), min(spark.sparkContext.defaultParallelism, total // FEWEST_PER_TASK))
    return batch.repartition(tasks, *key).dropDuplicates(key).join(before, key, "left_anti")


def _land(raw: DataFrame, decode, table: str, layout: Layout, name: str, trigger: dict, period: str, partition_by=()):
    """Decode each micro-batch's new messages and publish them in ``table``.

    Messages that arrived before a handover from batch history are part of that history.
    """
    history_until = _previous_state(raw.sparkSession, layout, 0).changelog_until
    if history_until is not None:
        raw = raw.where(F.col("arrived_at") > F.lit(history_until))

    def run(batch: DataFrame, batch_id: int) -> None:
        folder_column = f"arrival_{period}"
        rows = decode(_new_messages(batch, batch_id, table, period)).withColumn(folder_column, arrival_period(period))
        write_once(rows, batch_folder(table, batch_id), layout, (folder_column, *partition_by))
        _index_periods(batch.sparkSession, table, batch_id, period)

    writer = raw.writeStream.foreachBatch(run).option("checkpointLocation", layout.checkpoint(name))
    return _start(writer, trigger).start()


def start_event_ingest(
    spark: SparkSession, raw_events: DataFrame, layout: Layout, trigger: dict
) -> StreamingQuery:
    """Land validated events and quarantine the rest, each message once."""
    prepare(spark)
    return _land(raw_events, ingest.event_outcomes, layout.events, layout, "event_ingest", trigger, "hour", ("status",))


def start_metadata_ingest(
    spark: SparkSession, raw_changelog: DataFrame, layout: Layout, trigger: dict
) -> StreamingQuery:
    """Append valid metadata records to the history, each message once."""
    prepare(spark)
    return _land(
        raw_changelog, ingest.decode_metadata_fields, layout.metadata_history, layout, "metadata_ingest", trigger, "day"
    )


def mark_changelog_landed(spark: SparkSession, layout: Layout, until: datetime | None = None) -> None:
    """State that every changelog message that arrived up to ``until`` (default: now) has landed.

    Events wait for the changelog to be read up to their arrival.  A changelog message shows
    this for all events before it; this mark does when no message follows.
    """
    mark = spark.createDataFrame([(until or datetime.now(timezone.utc),)], "arrived_at timestamp")
    mark.coalesce(1).write.mode("append").parquet(layout.changelog_progress)


def changelog_progress(spark: SparkSession, layout: Layout) -> DataFrame:
    """Arrivals of read changelog messages, and marks that all up to a moment have landed, as a stream."""
    def arrivals(folder: str, folder_columns: str = "") -> DataFrame:
        schema = "arrived_at timestamp" + folder_columns
        return spark.readStream.schema(schema).parquet(ensure_folder(spark, folder))

    read = arrivals(layout.metadata_history, ", batch_id bigint, arrival_day string")
    marked = arrivals(layout.changelog_progress)
    # Another message of the same instant may still follow.
    before = F.col("arrived_at") - F.expr("INTERVAL 1 MICROSECOND")
    return read.select(before.alias("arrived_at")).unionByName(marked)


def landed_events(spark: SparkSession, layout: Layout) -> DataFrame:
    """The valid landed events as a stream."""
    schema = (
        "seq bigint, arrived_at timestamp, payload string, user_id string, content_id string, "
        "event_type string, dwell_time_ms int, event_time timestamp, reason string, "
        # Folder columns come last, in the order of the folders.
        "batch_id bigint, arrival_hour string, status string"
    )
    return (
        spark.readStream.schema(schema)
        .parquet(ensure_folder(spark, layout.events))
        .where(F.col("status") == "valid")
        .select(*EVENT_COLUMNS)
    )


def read_landed_events(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.parquet(layout.events).where(F.col("status") == "valid").select(*EVENT_COLUMNS)


def read_metadata_history(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.parquet(layout.metadata_history).select(
        "seq", "arrived_at", "content_id", "category", "creator_id", "publish_timestamp"
    )


def read_quarantine(spark: SparkSession, layout: Layout) -> DataFrame:
    return (
        spark.read.parquet(layout.events)
        .where(F.col("status") == "rejected")
        .select("seq", "arrived_at", "payload", "reason")
    )


# ------------------------------------------------------------------ features

ENRICHED_SCHEMA = (
    "seq bigint, arrived_at timestamp, event_time timestamp, user_id string, content_id string, "
    "event_type string, dwell_time_ms int, category string, watermark timestamp, is_late boolean, "
    "late_count bigint, batch_id bigint"
)


def audited_events(spark: SparkSession, layout: Layout) -> DataFrame:
    """Audited, enriched events as a stream."""
    return spark.readStream.schema(ENRICHED_SCHEMA).parquet(ensure_folder(spark, layout.enriched))


def published_events(spark: SparkSession, layout: Layout, delay: str = R.WATERMARK_DELAY) -> DataFrame:
    """Audited, enriched events as a stream, with an event-time watermark 30 s behind.

    The count behind the watermark keeps later filters behind it too: every event
    advances the watermark, also one that a feature leaves out.
    """
    return (
        audited_events(spark, layout)
        .withWatermark("event_time", delay)
        .observe("published_events", F.count(F.lit(1)).alias("events"))
    )


def start_user_features(spark: SparkSession, layout: Layout, trigger: dict) -> StreamingQuery:
    """Click rate and average dwell per user and hour, each closed window once."""
    prepare(spark)
    kept = lateness.kept_in_hour(published_events(spark, layout))
    rows = features.user_hourly_features(kept).select(*features.USER_FEATURE_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", layout.checkpoint("user_features"))
        .outputMode("append")
    )
    return _start(writer, trigger).start(layout.feature_sink("user"))


def start_content_engagement(spark: SparkSession, layout: Layout, trigger: dict) -> StreamingQuery:
    """Engagement per content item and sliding window, each closed window once."""
    prepare(spark)
    pairs = lateness.audited_pairs(published_events(spark, layout)).where(~F.col("pair_dropped"))
    rows = features.engagement_from_pairs(pairs).select(*features.ENGAGEMENT_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", layout.checkpoint("content_engagement"))
        .outputMode("append")
    )
    return _start(writer, trigger).start(layout.feature_sink("engagement"))


def start_category_affinity(spark: SparkSession, layout: Layout, trigger: dict) -> StreamingQuery:
    """Hourly category counts per user from the published enriched events."""
    prepare(spark)
    kept = lateness.kept_in_hour(published_events(spark, layout))
    rows = features.category_affinity(kept).select(*features.AFFINITY_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", layout.checkpoint("category_affinity"))
        .outputMode("append")
    )
    return _start(writer, trigger).start(layout.feature_sink("affinity"))


# ------------------------------------------------------------------ revisions of closed windows

ALLOWED_LATENESS_SECONDS = 3600
SINK_KEYS = {
    "user": ["user_id", "window_end"],
    "engagement": ["content_id", "window_end"],
    "affinity": ["user_id", "window_end", "category"],
}


def _revisable_rows(events: DataFrame, group: str, allowed_seconds: int) -> DataFrame:
    """A feature group's aggregate over all accepted events, with how many came after the close."""
    late = F.count_if("after_close")
    if group == "engagement":
        pairs = features.sliding_pairs(events)
        accepted = lateness.accepted_after_close(pairs, F.col("window.end"), allowed_seconds)
        return features.engagement_from_pairs(accepted, late_events=late)
    hours = lateness.with_hour_drop_flag(events)
    accepted = lateness.accepted_after_close(hours, F.col("hour_end"), allowed_seconds)
    aggregate = features.user_hourly_features if group == "user" else features.category_affinity
    return aggregate(accepted, late_events=late)


def start_revisions(
    spark: SparkSession,
    layout: Layout,
    group: str,
    trigger: dict,
    allowed_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> StreamingQuery:
    """Revise one feature group's closed windows when late events still count.

    ``group`` is ``user``, ``engagement`` or ``affinity``.  A window's state is kept for
    ``allowed_seconds`` after it closes.  Each micro-batch writes the whole new row of
    every closed window that it added events to.
    """
    prepare(spark)
    delay = f"{R.WATERMARK_OFFSET_MS // 1000 + allowed_seconds} seconds"
    rows = _revisable_rows(published_events(spark, layout, delay), group, allowed_seconds)
    # Windows that batch history closed stay as they are.
    closed_by_history = R.closed_by(F.col("window_end"), watermark_after(_previous_state(spark, layout, 0).max_event_us))

    def run(batch: DataFrame, batch_id: int) -> None:
        revised = batch.where((F.col("late_events") > 0) & ~closed_by_history).drop("late_events")
        write_once(revised, batch_folder(layout.revisions(group), batch_id), layout)

    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(run)
        .option("checkpointLocation", layout.checkpoint(f"revise_{group}"))
    )
    return _start(writer, trigger).start()


def read_revised(spark: SparkSession, layout: Layout, group: str) -> DataFrame:
    """One feature group's closed windows, each as last revised."""
    closed = read_closed_windows(spark, layout, group).withColumn("batch_id", F.lit(-1))
    revised = spark.read.schema(f"{SINK_SCHEMAS[group]}, batch_id bigint").parquet(layout.revisions(group))
    columns = [name for name in closed.columns if name != "batch_id"]
    return (
        closed.unionByName(revised)
        .groupBy(*SINK_KEYS[group])
        .agg(F.max_by(F.struct(*columns), "batch_id").alias("last"))
        .select("last.*")
    )


def read_revised_feature_log(spark: SparkSession, layout: Layout) -> DataFrame:
    """The feature log with every closed window as last revised."""
    groups = [read_revised(spark, layout, group) for group in SINK_KEYS]
    return features.feature_log(*groups).select(*features.FEATURE_LOG_COLUMNS)


# ------------------------------------------------------------------ late audit and metrics


STATE_SCHEMA = "max_event_us bigint, late_count bigint, changelog_until timestamp, batch_id bigint"
EVENTS_SCHEMA = (
    "seq bigint, arrived_at timestamp, event_time timestamp, user_id string, content_id string, "
    "event_type string, dwell_time_ms int"
)


@dataclass(frozen=True)
class _AuditState:
    """What the audit carries from batch to batch."""

    max_event_us: int | None = None
    late_count: int = 0
    changelog_until: datetime | None = None
    batch_id: int | None = None


def _previous_state(spark: SparkSession, layout: Layout, batch_id: int) -> _AuditState:
    """The state after the last batch before ``batch_id``."""
    for earlier in range(batch_id - 1, HISTORY_BATCH - 1, -1):
        folder = batch_folder(layout.audit_state, earlier)
        if files.exists(spark, folder):
            row = spark.read.schema(STATE_SCHEMA).parquet(folder).head()
            return _AuditState(row["max_event_us"], row["late_count"], row["changelog_until"], earlier)
    return _AuditState()


def watermark_after(max_event_us: int | None) -> Column:
    """The watermark once the given event time is the greatest seen; none before the first event."""
    if max_event_us is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(max_event_us - R.WATERMARK_OFFSET_MS * 1000))


def _latest(*values):
    return max((value for value in values if value is not None), default=None)


def _waiting_events(spark: SparkSession, state: _AuditState, layout: Layout) -> DataFrame:
    """The events that the last batch left waiting for the changelog."""
    if state.batch_id is None:
        return spark.createDataFrame([], EVENTS_SCHEMA)
    return spark.read.schema(EVENTS_SCHEMA).parquet(batch_folder(layout.waiting, state.batch_id))


def _release(batch: DataFrame, batch_id: int, waiting: DataFrame, until: datetime | None, layout: Layout) -> DataFrame:
    """New and waiting events up to ``until``; later ones go on waiting."""
    events = batch.where(F.col("seq").isNotNull()).select(*EVENT_COLUMNS).unionByName(waiting)
    arrived, last = F.col("arrived_at"), F.lit(until)
    # A plain comparison lets the scan skip files without later events.
    write_once(events.where(arrived.isNull() | last.isNull() | (arrived > last)), batch_folder(layout.waiting, batch_id), layout)
    return events.where(arrived <= last)


def audit_summary(audited: DataFrame):
    """Greatest event time, late count and last arrival of audited events; nulls if there are none."""
    return audited.agg(
        F.max(F.unix_micros("event_time")).alias("max_us"),
        F.max("late_count").alias("late"),
        F.unix_millis(F.max("arrived_at")).alias("last_arrival_ms"),
    ).head()


def with_category(audited: DataFrame, layout: Layout, rows_hint: int | None = None) -> DataFrame:
    """Audited events, at most ``rows_hint``, with the category in force at arrival, by the metadata read so far."""
    spark = audited.sparkSession
    metadata = _table_or_none(spark, layout.metadata_history)
    if metadata is None:
        metadata = spark.createDataFrame([], ingest.METADATA_SCHEMA)
    bound = metadata.count()
    return enrich.enrich_events_keeping(audited, enrich.metadata_history(metadata, bound), bound, rows_hint)


def closing_metrics(spark: SparkSession, last_arrival_ms: int, late_count: int, max_event_us: int) -> DataFrame:
    """The metric record that ends a batch, with the watermark after it."""
    return spark.createDataFrame(
        [(last_arrival_ms, late_count, max_event_us // 1000 - R.WATERMARK_OFFSET_MS, True)],
        "wall_clock_time bigint, late_events_dropped bigint, current_watermark bigint, closing boolean",
    )


def _audit_batch(layout: Layout):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state_target = batch_folder(layout.audit_state, batch_id)
        if files.exists(spark, state_target):
            return
        state = _previous_state(spark, layout, batch_id)
        new = batch.agg(F.max("changelog_at").alias("changelog_at"), F.count("seq").alias("events")).head()
        until = _latest(state.changelog_until, new["changelog_at"])
        waiting = _waiting_events(spark, state, layout)
        most = new["events"] + waiting.count()
        ready = _release(batch, batch_id, waiting, until, layout)
        audited = lateness.audit_late_events(
            ready, initial_max_us=state.max_event_us, initial_late=state.late_count, rows_hint=most
        )
        summary = audit_summary(audited)
        new_max, new_late = _latest(state.max_event_us, summary["max_us"]), _latest(state.late_count, summary["late"])
        if summary["last_arrival_ms"] is not None:
            write_once(with_category(audited, layout, most), batch_folder(layout.enriched, batch_id), layout)
            closing = closing_metrics(spark, summary["last_arrival_ms"], new_late, new_max)
            timeline = lateness.metrics_timeline(audited).withColumn("closing", F.lit(False))
            write_once(timeline.unionByName(closing), batch_folder(layout.metrics, batch_id), layout)
        after = spark.createDataFrame([(new_max, new_late, until, batch_id)], STATE_SCHEMA).drop("batch_id")
        write_once(after, state_target, layout)

    return run


def start_late_audit(spark: SparkSession, layout: Layout, trigger: dict) -> StreamingQuery:
    """Running watermark and late count carried across micro-batches and restarts.

    Events are taken once the changelog has been read up to their arrival.
    Each batch continues from the state row saved by the previous batch id,
    so the audit equals the stored-log audit whatever the batch sizes.  The
    batch's events are published with their watermark and the category in
    force at arrival for the feature queries.  The batch's metric records
    (last event per 2 s of arrival, then a closing record with the
    post-batch watermark) go to the metrics log.
    """
    prepare(spark)
    progress = changelog_progress(spark, layout).withColumnRenamed("arrived_at", "changelog_at")
    writer = (
        landed_events(spark, layout)
        .unionByName(progress, allowMissingColumns=True)
        .writeStream.foreachBatch(_audit_batch(layout))
        .option("checkpointLocation", layout.checkpoint("late_audit"))
    )
    return _start(writer, trigger).start()


# Share of late events in an arrival hour above which the hour raises an alert.
LATE_SHARE_THRESHOLD = 0.07


def start_lateness_alerts(
    spark: SparkSession, layout: Layout, trigger: dict, threshold: float = LATE_SHARE_THRESHOLD
) -> StreamingQuery:
    """After each micro-batch, the arrival hours with too large a share of late events.

    The state is one row per arrival hour.  Every batch writes all hours with a flag,
    so an hour whose share falls back loses its alert.
    """
    prepare(spark)
    hours = lateness.hourly_lateness(audited_events(spark, layout).where(F.col("batch_id") != HISTORY_BATCH))
    flagged = hours.withColumn("is_alert", F.col("late_share") > F.lit(threshold))

    def run(batch: DataFrame, batch_id: int) -> None:
        # Coalescing would hold the state of all hours in one task; only the finished hours go to one.
        write_once(batch.repartition(1), batch_folder(layout.hourly_lateness, batch_id), layout)

    writer = (
        flagged.writeStream.outputMode("complete")
        .foreachBatch(run)
        .option("checkpointLocation", layout.checkpoint("lateness_alerts"))
    )
    return _start(writer, trigger).start()


def read_lateness_alerts(spark: SparkSession, layout: Layout) -> DataFrame:
    """The alerts after the last micro-batch."""
    hours = spark.read.parquet(layout.hourly_lateness)
    last = hours.agg(F.max("batch_id")).collect()[0][0]
    return hours.where((F.col("batch_id") == F.lit(last)) & F.col("is_alert")).select(*lateness.HOURLY_COLUMNS)


# ------------------------------------------------------------------ feature store


def start_feature_store(
    spark: SparkSession, raw_records: DataFrame, layout: Layout, trigger: dict
) -> StreamingQuery:
    """Keep the latest-value store current as feature records stream in.

    Each micro-batch is merged into the store table under the newest-window rule and
    rewrites only the buckets whose entities it names.  The table itself is the state.
    """
    prepare(spark)
    table = store.store_table(layout.store)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Copies of a record are equal, so they can't change which one wins.
        records = ingest.feature_record_fields(batch.select("seq", "arrived_at", "payload"))
        table.merge(store.newest_records(records), version=batch_id + 1)

    writer = raw_records.writeStream.foreachBatch(merge).option("checkpointLocation", layout.checkpoint("feature_store"))
    return _start(writer, trigger).start()


def read_store(spark: SparkSession, layout: Layout) -> DataFrame:
    """The current store."""
    return store.store_table(layout.store).read(spark).select(*store.STORE_COLUMNS)


def start_entity_activity(
    spark: SparkSession, raw_records: DataFrame, layout: Layout, trigger: dict
) -> StreamingQuery:
    """Keep count of the entities that get features, reading each record once."""
    prepare(spark)
    table = activity.sketch_table(layout.entity_activity)

    def merge(batch: DataFrame, batch_id: int) -> None:
        records = ingest.feature_record_fields(batch.select("seq", "arrived_at", "payload"))
        table.merge(activity.entity_sketches(records), version=batch_id + 1)

    writer = raw_records.writeStream.foreachBatch(merge).option("checkpointLocation", layout.checkpoint("entity_activity"))
    return _start(writer, trigger).start()


def read_entity_activity(spark: SparkSession, layout: Layout) -> DataFrame:
    """One sketch of the active entities per arrival hour, for :mod:`eventide.operators.activity`."""
    return activity.sketch_table(layout.entity_activity).read(spark)


# ------------------------------------------------------------------ readers


def read_closed_windows(spark: SparkSession, layout: Layout, group: str) -> DataFrame:
    """One feature group's closed windows, with those of the history the engine took over."""
    rows = spark.read.schema(SINK_SCHEMAS[group]).parquet(layout.feature_sink(group))
    if files.exists(spark, layout.feature_history(group)):
        rows = rows.unionByName(spark.read.schema(SINK_SCHEMAS[group]).parquet(layout.feature_history(group)))
    return rows


def read_feature_log(spark: SparkSession, layout: Layout) -> DataFrame:
    """The published feature log in long entity-feature format."""
    groups = [read_closed_windows(spark, layout, group) for group in SINK_KEYS]
    return features.feature_log(*groups).select(*features.FEATURE_LOG_COLUMNS)


def read_user_features(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_closed_windows(spark, layout, "user")


def read_content_engagement(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_closed_windows(spark, layout, "engagement")


def read_category_affinity(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_closed_windows(spark, layout, "affinity")


def read_audit(spark: SparkSession, layout: Layout) -> DataFrame:
    audited = spark.read.schema(ENRICHED_SCHEMA).parquet(layout.enriched)
    return audited.where(F.col("batch_id") != HISTORY_BATCH).select(*lateness.AUDIT_COLUMNS)


def read_metrics(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.parquet(layout.metrics)


def final_metrics(spark: SparkSession, layout: Layout) -> DataFrame:
    """The last metric record written: the durable late total and watermark."""
    last = F.max_by(
        F.struct("late_events_dropped", "current_watermark"),
        F.struct("batch_id", "closing", "wall_clock_time"),
    )
    return read_metrics(spark, layout).agg(last.alias("m")).select(
        "m.late_events_dropped", "m.current_watermark"
    )


# ------------------------------------------------------------------ publishing messages

SINK_SCHEMAS = {
    "user": (
        "user_id string, window_start timestamp, window_end timestamp, event_count bigint, click_count bigint, "
        "click_rate double, avg_dwell_time double"
    ),
    "engagement": (
        "content_id string, window_start timestamp, window_end timestamp, event_count bigint, view_count bigint, "
        "like_share_count bigint, engagement_rate double"
    ),
    "affinity": "user_id string, window_start timestamp, window_end timestamp, category string, event_count bigint",
}
METRICS_SCHEMA = (
    "wall_clock_time bigint, late_events_dropped bigint, current_watermark bigint, closing boolean, batch_id bigint"
)
MESSAGES_SCHEMA = "seq bigint, arrived_at timestamp, msg_key string, payload string, feature_group string, batch_id bigint"


@dataclass(frozen=True)
class Topic:
    """A broker topic that takes published messages (needs the Spark Kafka connector)."""

    servers: str
    name: str


def _send(messages: DataFrame, folder: str, layout: Layout, topic: Topic | None) -> None:
    """Send ordered messages to the topic or, without one, to a folder of their own."""
    if topic is not None:
        export.write_kafka_messages(messages, topic.servers, topic.name)
        return
    key = F.col("msg_key") if "msg_key" in messages.columns else F.lit(None).cast("string")
    rows = messages.select(
        F.monotonically_increasing_id().alias("seq"),
        F.current_timestamp().alias("arrived_at"),
        key.alias("msg_key"),
        F.col("msg_value").alias("payload"),
    )
    write_once(rows, folder, layout)


def _long_rows(group: str, rows: DataFrame) -> DataFrame:
    if group == "user":
        return features.feature_rows_from_user_features(rows)
    if group == "engagement":
        return features.feature_rows_from_engagement(rows)
    # Every category row of a closed hour is emitted in the same micro-batch
    # (the window closes at one watermark step), so the map is complete.
    return features.feature_rows_from_affinity_maps(features.affinity_maps(rows))


def start_feature_publisher(
    spark: SparkSession, layout: Layout, group: str, trigger: dict, topic: Topic | None = None
) -> StreamingQuery:
    """Publish one feature group's closed windows as keyed JSON messages.

    ``group`` is ``user``, ``engagement`` or ``affinity``.  Reads the group's
    exactly-once file sink as a stream and writes each micro-batch, ordered by window
    end within each key, to a compacted topic or to the folder of feature messages.
    A topic takes messages at least once; the key makes a replayed batch overwrite,
    not add.
    """
    prepare(spark)
    closed_windows = spark.readStream.schema(SINK_SCHEMAS[group])
    rows = closed_windows.parquet(ensure_folder(spark, layout.feature_sink(group)))
    if files.exists(spark, layout.feature_history(group)):
        rows = rows.unionByName(closed_windows.parquet(layout.feature_history(group)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        messages = export.encode_feature_messages(_long_rows(group, batch))
        ordered_messages = messages.repartition("msg_key").sortWithinPartitions("msg_key", "computed_at")
        folder = batch_folder(f"{layout.feature_messages}/feature_group={group}", batch_id)
        _send(ordered_messages, folder, layout, topic)

    writer = rows.writeStream.foreachBatch(publish).option(
        "checkpointLocation", layout.checkpoint(f"publish_{group}")
    )
    return _start(writer, trigger).start()


def start_metric_publisher(
    spark: SparkSession, layout: Layout, trigger: dict, topic: Topic | None = None
) -> StreamingQuery:
    """Publish the audit's metric records as JSON messages, in the order they were taken."""
    prepare(spark)
    rows = spark.readStream.schema(METRICS_SCHEMA).parquet(ensure_folder(spark, layout.metrics))

    def publish(batch: DataFrame, batch_id: int) -> None:
        messages = export.encode_metric_messages(batch.orderBy("batch_id", "closing", "wall_clock_time"))
        _send(messages, batch_folder(layout.metric_messages, batch_id), layout, topic)

    writer = rows.writeStream.foreachBatch(publish).option("checkpointLocation", layout.checkpoint("publish_metrics"))
    return _start(writer, trigger).start()


def published_feature_messages(spark: SparkSession, layout: Layout) -> DataFrame:
    """The folder of feature messages as a stream that the feature store takes."""
    return spark.readStream.schema(MESSAGES_SCHEMA).parquet(ensure_folder(spark, layout.feature_messages))


# ------------------------------------------------------------------ the whole job


def run_feature_job(
    spark: SparkSession,
    raw_events: DataFrame,
    raw_changelog: DataFrame,
    layout: Layout,
    trigger: dict | None = None,
    changelog_until: datetime | None = None,
) -> list[StreamingQuery]:
    """Start every query of the engine.

    With an ``availableNow`` trigger (replay or catch-up) the queries run one
    after another in dependency order and this returns when all are drained;
    with a processing-time trigger they run side by side and are returned.

    ``changelog_until`` states that all changelog messages up to then have landed (see
    :func:`mark_changelog_landed`).  A replay takes its start for it unless told otherwise.
    """
    trigger = trigger or {"availableNow": True}
    prepare(spark)
    if changelog_until or trigger.get("availableNow"):
        mark_changelog_landed(spark, layout, changelog_until)
    return _run_steps(
        [
            lambda: start_metadata_ingest(spark, raw_changelog, layout, trigger),
            lambda: start_event_ingest(spark, raw_events, layout, trigger),
            lambda: start_late_audit(spark, layout, trigger),
            lambda: start_user_features(spark, layout, trigger),
            lambda: start_content_engagement(spark, layout, trigger),
            lambda: start_category_affinity(spark, layout, trigger),
        ],
        trigger,
    )


def run_revising_job(
    spark: SparkSession,
    raw_events: DataFrame,
    raw_changelog: DataFrame,
    layout: Layout,
    trigger: dict | None = None,
    allowed_seconds: int = ALLOWED_LATENESS_SECONDS,
    changelog_until: datetime | None = None,
) -> list[StreamingQuery]:
    """The feature job with closed windows revised for late events.

    Triggers and ``changelog_until`` work as in :func:`run_feature_job`.
    """
    trigger = trigger or {"availableNow": True}
    engine = run_feature_job(spark, raw_events, raw_changelog, layout, trigger, changelog_until)
    return engine + _run_steps(
        [
            lambda group=group: start_revisions(spark, layout, group, trigger, allowed_seconds)
            for group in SINK_KEYS
        ],
        trigger,
    )


def run_serving_job(
    spark: SparkSession,
    raw_events: DataFrame,
    raw_changelog: DataFrame,
    layout: Layout,
    trigger: dict | None = None,
    changelog_until: datetime | None = None,
) -> list[StreamingQuery]:
    """The feature job, its publishers and the feature store that reads what they publish.

    Triggers and ``changelog_until`` work as in :func:`run_feature_job`.
    """
    trigger = trigger or {"availableNow": True}
    engine = run_feature_job(spark, raw_events, raw_changelog, layout, trigger, changelog_until)
    publishers = [
        lambda group=group: start_feature_publisher(spark, layout, group, trigger) for group in SINK_SCHEMAS
    ]
    return engine + _run_steps(
        [
            *publishers,
            lambda: start_metric_publisher(spark, layout, trigger),
            lambda: start_feature_store(spark, published_feature_messages(spark, layout), layout, trigger),
        ],
        trigger,
    )


def _run_steps(steps: list, trigger: dict) -> list[StreamingQuery]:
    """Start queries in order, each after the one before has drained if the trigger ends."""
    queries = []
    for step in steps:
        query = step()
        if trigger.get("availableNow"):
            query.awaitTermination()
        queries.append(query)
    return queries
