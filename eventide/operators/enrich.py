"""Content dimension: metadata history, current record and as-of enrichment.

The changelog is a compacted topic: the last record per content id wins, and
tombstones delete nothing.  Enrichment joins each event to the metadata
version in force when the event *arrived* (not its event time), so metadata
that lands later never revises an earlier event, and metadata wins a tie on
``arrived_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import rules as R
from eventide.operators import ordered
from eventide.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, broadcast_if_bounded

HISTORY_COLUMNS = ["seq", "content_id", "category", "creator_id", "valid_from", "valid_to"]

ENRICHED_COLUMNS = [
    "seq",
    "arrived_at",
    "event_time",
    "user_id",
    "content_id",
    "event_type",
    "dwell_time_ms",
    "category",
]

# Outcomes of the enrichment, by why a category was or was not found.
MATCHED = "matched"
NULL_CATEGORY = "null_category"
BEFORE_METADATA = "before_metadata"
NO_METADATA = "no_metadata"
NO_CONTENT_ID = "no_content_id"


def metadata_history(metadata: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Validity interval of every metadata version, in arrival order.

    ``valid_to`` is the arrival of the next version of the same content id, or
    NULL for the current one.  Of two versions that arrive at the same
    instant the higher ``seq`` is in force.  A null category reads as
    ``Unknown``; ``category_was_null`` keeps the distinction for coverage.

    The next version is found over ranges of (content id, arrival), so a content
    id with a very long history is split over tasks; ``row_bound``, an upper bound
    on the number of versions, sets how many ranges there are.
    """
    base = metadata.select(
        "seq",
        "content_id",
        F.coalesce(F.col("category"), F.lit(R.UNKNOWN_CATEGORY)).alias("category"),
        "creator_id",
        F.col("arrived_at").alias("valid_from"),
        F.col("category").isNull().alias("category_was_null"),
    )
    with_next = ordered.next_in_key(
        base, "content_id", ["valid_from", "seq"], "valid_from", "valid_to", rows_hint=row_bound
    )
    return with_next.select(
        "seq", "content_id", "category", "creator_id", "valid_from", "valid_to", "category_was_null"
    )


def metadata_latest(metadata: DataFrame) -> DataFrame:
    """The whole last record per content id in arrival order (compaction).

    ``max_by`` is a partial aggregate, so a content id with many versions is
    folded inside each map task before the shuffle.
    """
    rec = F.struct("seq", "arrived_at", "category", "creator_id", "publish_timestamp")
    return (
        metadata.groupBy("content_id")
        .agg(F.max_by(rec, F.struct("arrived_at", "seq")).alias("r"))
        .select(
            "content_id",
            "r.seq",
            "r.arrived_at",
            "r.category",
            "r.creator_id",
            "r.publish_timestamp",
        )
    )


def _intervals_with_lead_in(history: DataFrame) -> DataFrame:
    """History plus, per content id, an open-ended interval before its first
    version, so that one join classifies every event that names it."""
    versions = history.select(
        "content_id",
        "valid_from",
        "valid_to",
        "category",
        F.when(F.col("category_was_null"), F.lit(NULL_CATEGORY)).otherwise(F.lit(MATCHED)).alias("outcome"),
    )
    lead_in = history.groupBy("content_id").agg(F.min("valid_from").alias("valid_to")).select(
        "content_id",
        F.lit(None).cast("timestamp").alias("valid_from"),
        "valid_to",
        F.lit(R.UNKNOWN_CATEGORY).alias("category"),
        F.lit(BEFORE_METADATA).alias("outcome"),
    )
    return versions.unionByName(lead_in)


def _outcome_columns(found: Column) -> dict[str, Column]:
    """Category and outcome from the interval found for an event, if any."""
    without = F.when(F.col("content_id").isNull(), F.lit(NO_CONTENT_ID)).otherwise(F.lit(NO_METADATA))
    return {
        "category": F.coalesce(found["category"], F.lit(R.UNKNOWN_CATEGORY)),
        "outcome": F.coalesce(found["outcome"], without),
    }


def join_intervals(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Events joined to the interval in force at their arrival; each matches one at most."""
    i = intervals.select("content_id", "valid_from", "valid_to", F.struct("category", "outcome").alias("_found")).alias("i")
    cond = (
        (F.col("e.content_id") == F.col("i.content_id"))
        & (F.col("i.valid_from").isNull() | (F.col("i.valid_from") <= F.col("e.arrived_at")))
        & (F.col("i.valid_to").isNull() | (F.col("e.arrived_at") < F.col("i.valid_to")))
    )
    joined = events.alias("e").join(i, cond, "left").select("e.*", "i._found")
    return joined.withColumns(_outcome_columns(F.col("_found"))).drop("_found")


def merge_intervals(events: DataFrame, intervals: DataFrame, rows_hint: int | None = None) -> DataFrame:
    """The rows of :func:`join_intervals`, found in one sequence of versions and events.

    The work is one sort, however many versions and events a content item has.
    """
    # A version counts from its arrival on; of those that arrive together only the one in force has a span.
    in_force = intervals.where("valid_from is null or valid_to is null or valid_from < valid_to")
    versions = in_force.select(
        "content_id", F.col("valid_from").alias("_at"), F.lit(0).alias("_turn"), F.struct("category", "outcome").alias("_found")
    )
    asking = events.withColumns({"_at": F.col("arrived_at"), "_turn": F.lit(1)})
    merged = ordered.latest_in_key(
        asking.unionByName(versions, allowMissingColumns=True), "content_id", ["_at", "_turn"], "_found", rows_hint
    )
    return merged.where("_turn = 1").withColumns(_outcome_columns(F.col("_found"))).drop("_at", "_turn", "_found")


def enrich_with_outcome(
    events: DataFrame, history: DataFrame, history_row_bound: int, rows_hint: int | None = None
) -> DataFrame:
    """Events with the category in force at arrival and the enrichment outcome.

    All columns of ``events`` are kept, so audit columns ride along.  The metadata
    intervals are broadcast when ``history_row_bound`` proves them few; beyond that,
    they are merged with the events.  ``rows_hint``, an upper bound on the events,
    then sets over how many ranges.
    """
    intervals = _intervals_with_lead_in(history)
    if 2 * history_row_bound <= DEFAULT_BROADCAST_MAX_ROWS:
        return join_intervals(events, F.broadcast(intervals))
    return merge_intervals(events, intervals, rows_hint and rows_hint + 2 * history_row_bound)


def enrich_events_keeping(
    events: DataFrame, history: DataFrame, history_row_bound: int, rows_hint: int | None = None
) -> DataFrame:
    """Events with their category, keeping every column of ``events``."""
    return enrich_with_outcome(events, history, history_row_bound, rows_hint).drop("outcome")


def enrich_events(
    events: DataFrame, history: DataFrame, history_row_bound: int, rows_hint: int | None = None
) -> DataFrame:
    """Each event once, with the category in force when it arrived."""
    return enrich_with_outcome(events, history, history_row_bound, rows_hint).select(*ENRICHED_COLUMNS)


def enrichment_coverage(enriched_with_outcome: DataFrame) -> DataFrame:
    """Events per enrichment outcome."""
    return enriched_with_outcome.groupBy("outcome").agg(F.count(F.lit(1)).alias("events"))


def relabelled_by_later_metadata(enriched_with_outcome: DataFrame, history: DataFrame, history_row_bound: int) -> DataFrame:
    """Events that arrived before any metadata of their content take the category of its first version.

    All others keep theirs.  ``relabelled`` tells whose category changed.
    """
    first = history.groupBy("content_id").agg(F.min_by("category", F.struct("valid_from", "seq")).alias("_first"))
    joined = enriched_with_outcome.join(broadcast_if_bounded(first, history_row_bound), "content_id", "left")
    changed = (F.col("outcome") == BEFORE_METADATA) & (F.col("_first") != R.UNKNOWN_CATEGORY)
    return joined.withColumn("relabelled", F.coalesce(changed, F.lit(False))).withColumn(
        "category", F.when(F.col("relabelled"), F.col("_first")).otherwise(F.col("category"))
    ).drop("_first")
