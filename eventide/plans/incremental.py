"""Keep the batch feature table current as new events land.

All features are ratios and counts of sums, so the table keeps the sums of every window: per user,
hour and category, and per content item and sliding window.  Each run takes the messages beyond the
last processed offset of their partition, sums up their valid events and adds these sums to the stored
ones.  No event is read a second time, however late others of its window arrive: an event's
category is settled when it arrives, so later metadata doesn't change it.

Sums and features lie in one folder per hour of window end, and a run rewrites only the hours it
touches.  A state row per run names its folders and the last processed offsets, so a stopped
job resumes where it left off and a window never appears twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.functions import rules as R
from eventide.operators import enrich, features, ingest
from eventide.sources import offsets

STATE_SCHEMA = "version int, offsets map<int,bigint>, attempt string, hours array<string>"
COUNTS = ["event_count", "click_count", "dwell_sum", "view_count", "like_share_count"]
# Users and content share one id space; only users' windows are split by category.
WINDOW_KEY = ["is_user", "entity_id", "category", "computed_at"]
SUMS_SCHEMA = "is_user boolean, entity_id string, category string, computed_at timestamp, " + ", ".join(
    f"{name} bigint" for name in COUNTS
)
FEATURES_SCHEMA = (
    "entity_id string, feature_name string, computed_at timestamp, value_double double, value_map map<string,bigint>"
)
SCHEMAS = {"sums": SUMS_SCHEMA, "features": FEATURES_SCHEMA}


def _state(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished run; empty before the first."""
    try:
        return spark.read.schema(STATE_SCHEMA).parquet(f"{root.rstrip('/')}/_state")
    except AnalysisException:
        return spark.createDataFrame([], STATE_SCHEMA)


def last_state(spark: SparkSession, root: str) -> tuple[int, dict[int, int]]:
    """(current version, last processed offset per partition); (0, {}) before the first run."""
    row = _state(spark, root).agg(F.max("version"), F.max_by("offsets", "version")).collect()[0]
    return row[0] or 0, row[1] or {}


def _folder(root: str, table: str, attempt: str) -> str:
    return f"{root.rstrip('/')}/{table}/{attempt}"


def read_table(spark: SparkSession, root: str, hours: list[str] | None = None, table: str = "features") -> DataFrame:
    """The current features, or ``sums``, of all windows or of those that end in the given hours."""
    runs = _state(spark, root).select("version", "attempt", F.explode("hours").alias("hour"))
    if hours is not None:
        runs = runs.where(F.col("hour").isin(hours))
    newest = runs.groupBy("hour").agg(F.max_by("attempt", "version").alias("attempt")).collect()
    folders = [f"{_folder(root, table, r['attempt'])}/hour={r['hour']}" for r in newest]
    return spark.read.schema(SCHEMAS[table]).parquet(*folders) if folders else spark.createDataFrame([], SCHEMAS[table])


def window_sums(enriched: DataFrame) -> DataFrame:
    """What the given events add to the sums of each window they fall in."""
    users = features.user_category_counts(enriched).select(
        F.lit(True).alias("is_user"), F.col("user_id").alias("entity_id"), "category",
        F.col("window.end").alias("computed_at"), "event_count", "click_count", "dwell_sum",
    )
    content = features.content_engagement(enriched).select(
        F.lit(False).alias("is_user"), F.col("content_id").alias("entity_id"),
        F.col("window_end").alias("computed_at"), "event_count", "view_count", "like_share_count",
    )
    return users.unionByName(content, allowMissingColumns=True)


def feature_rows(sums: DataFrame) -> DataFrame:
    """All four features of the windows with the given sums."""

    def ending(length_seconds: int) -> F.Column:
        start = F.col("computed_at") - F.expr(f"INTERVAL {length_seconds} SECONDS")
        return F.struct(start.alias("start"), F.col("computed_at").alias("end")).alias("window")

    by_category = sums.where("is_user").withColumnRenamed("entity_id", "user_id")
    totals = [F.sum(name).alias(name) for name in ("event_count", "click_count", "dwell_sum")]
    users = by_category.groupBy("user_id", "computed_at").agg(*totals).select("*", ending(R.USER_WINDOW_SECONDS))
    content = sums.where("not is_user").withColumnRenamed("entity_id", "content_id")
    return features.feature_log(
        features.user_features_from_counts(users),
        features.engagement_from_counts(content.select("*", ending(R.CONTENT_WINDOW_SECONDS))),
        by_category.withColumnRenamed("computed_at", "window_end"),
    )


def _write_by_hour(rows: DataFrame, folder: str) -> None:
    by_hour = rows.withColumn("hour", _window_hour()).hint("rebalance", "hour")
    by_hour.write.partitionBy("hour").parquet(folder)


def _window_hour() -> F.Column:
    return F.date_format("computed_at", "yyyy-MM-dd-HH")


def apply_new_messages(
    spark: SparkSession, root: str, event_log: DataFrame, changelog: DataFrame
) -> int:
    """Add every message of ``event_log`` beyond the last processed offsets to the table.

    ``event_log`` and ``changelog`` are the raw logs as landed so far; the changelog must reach up to
    the arrival of the last event.
    Returns the new version number (unchanged when nothing new landed).
    """
    session.prepare(spark)
    session.checkpoint_dir(spark)
    version, before = last_state(spark, root)
    new_raw = offsets.beyond(event_log, before)
    reached = offsets.last_offsets(new_raw)
    if not reached:
        return version
    # Folders per attempt: a run that dies before recording its state leaves
    # unused folders, and the rerun writes new ones.
    attempt = f"{version + 1}-{uuid.uuid4().hex[:12]}"
    changelog_rows = changelog.count()
    history = enrich.metadata_history(ingest.decode_metadata(changelog), changelog_rows).checkpoint(eager=True)
    new_events = ingest.decode_events(offsets.up_to(new_raw, reached))
    enriched = enrich.enrich_events(new_events, history, changelog_rows).checkpoint(eager=True)
    added = window_sums(enriched).checkpoint(eager=True)
    hours = [row[0] for row in added.select(_window_hour()).distinct().collect()]

    stored = read_table(spark, root, hours, "sums")
    sums = stored.unionByName(added).groupBy(*WINDOW_KEY).agg(*[F.sum(name).alias(name) for name in COUNTS])
    _write_by_hour(sums, _folder(root, "sums", attempt))
    written = spark.read.schema(SUMS_SCHEMA).parquet(_folder(root, "sums", attempt))
    _write_by_hour(feature_rows(written), _folder(root, "features", attempt))

    run = (version + 1, before | reached, attempt, hours)
    spark.createDataFrame([run], STATE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_state")
    return version + 1
