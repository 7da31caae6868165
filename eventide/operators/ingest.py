"""Decode and validate raw JSON messages into typed records.

Each decoder is a narrow projection (no shuffle): the payload is parsed once,
every rule is a column expression, and the first failing rule names the
reason.  Landing may repeat whole rows under the same ``seq``; those copies
are one message, so every decoder has a ``dedupe`` step on ``seq``.  The copy
removal runs after the payload has been reduced to a few typed columns, so the
shuffle it needs never carries the multi-kilobyte raw payloads, and partial
aggregation folds copies inside each map task before anything is sent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import jsonfields as J
from eventide.functions.timeparse import parse_instant

# Reject reasons of user-event messages, in the order they are tested.
REJECT_REASONS = [
    "malformed_json",
    "not_object",
    "missing_user_id",
    "bad_user_id",
    "missing_timestamp",
    "bad_timestamp",
    "bad_dwell",
]

EVENT_COLUMNS = [
    "seq",
    "arrived_at",
    "user_id",
    "content_id",
    "event_type",
    "dwell_time_ms",
    "event_time",
]

EVENT_FIELDS = (
    "struct<user_id: variant, content_id: string, event_type: string, timestamp: string, dwell_time_ms: variant>"
)


def dedupe(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per message id; rows sharing it are copies of one message."""
    return df.dropDuplicates([key])


def observed(decoded: DataFrame, what: str) -> DataFrame:
    """Count decoded messages as an observed metric of the running query.

    The count shows up in query listeners and streaming progress.  It also
    marks the end of decoding: the validity filters that follow stay above it
    instead of being pushed into the decoding projections, where every
    condition would parse the payload again.
    """
    name = f"decoded_{what}_{uuid.uuid4().hex[:8]}"
    return decoded.observe(name, F.count(F.lit(1)).alias("messages"))


def _event_parts(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All decoded fields plus the first reject reason (NULL when valid), beside the columns to ``keep``.

    The steps are separate projections so that the payload is parsed once
    and its fields are taken once per row, all together; the optimizer does not merge
    projections that would repeat an expensive expression.
    """
    payload, items = F.col("payload"), F.col("_items")
    parsed = log.select(*keep, "seq", "arrived_at", "payload", J.as_items(payload).alias("_items"))
    fields = parsed.select(
        *keep,
        "seq",
        "arrived_at",
        "payload",
        J.is_alone(items).alias("_is_json"),
        J.object_fields(items, EVENT_FIELDS).alias("_f"),
    )
    user, dwell, timestamp = F.col("_f.user_id"), F.col("_f.dwell_time_ms"), F.col("_f.timestamp")
    user_kind, dwell_kind = F.col("_user_kind"), F.col("_dwell_kind")
    kinds = fields.select("*", J.kind(user).alias("_user_kind"), J.kind(dwell).alias("_dwell_kind"))
    typed = kinds.select(
        "*",
        "_f.content_id",
        "_f.event_type",
        J.id_text(payload, user, "user_id", user_kind).alias("user_id"),
        # Only a JSON string can have the shape of an instant.
        parse_instant(timestamp).alias("event_time"),
        J.int32(dwell, dwell_kind).alias("dwell_time_ms"),
    )
    user_ok = (user_kind == "STRING") | J.is_number_kind(user_kind)
    reason = (
        F.when(~F.col("_is_json"), F.lit("malformed_json"))
        .when(F.col("_f").isNull(), F.lit("not_object"))
        .when(J.is_absent_or_null(user_kind), F.lit("missing_user_id"))
        .when(~user_ok, F.lit("bad_user_id"))
        .when(timestamp.isNull(), F.lit("missing_timestamp"))
        .when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
        .when(~J.is_absent_or_null(dwell_kind) & F.col("dwell_time_ms").isNull(), F.lit("bad_dwell"))
    )
    return typed.select(
        *keep,
        "seq",
        "arrived_at",
        "payload",
        "user_id",
        "content_id",
        "event_type",
        "dwell_time_ms",
        "event_time",
        reason.alias("reason"),
        "_dwell_kind",
    )


def event_outcomes(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message decoded, with ``reason`` NULL for valid events, beside the log's columns to ``keep``.

    No copy removal: for streams that remove copies before decoding.  Valid
    rows carry no payload; rejected rows keep it for the quarantine.
    """
    parts = _event_parts(log, keep).drop("_dwell_kind")
    return parts.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    ).withColumn("status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")))


def decode_events(log: DataFrame) -> DataFrame:
    """Valid user events, one row per message id.

    ``user_id`` may arrive as a number and is kept as its JSON text;
    ``content_id`` and ``event_type`` are kept exactly as sent;
    ``event_time`` is the payload instant truncated to milliseconds.
    """
    parts = observed(_event_parts(log), "events")
    return dedupe(parts.where(F.col("reason").isNull()).select(*EVENT_COLUMNS))


def reject_events(log: DataFrame) -> DataFrame:
    """Quarantine: each invalid message once, with the first reason it fails."""
    parts = observed(_event_parts(log), "events")
    return dedupe(parts.where(F.col("reason").isNotNull()).select("seq", "arrived_at", "payload", "reason"))


def classify_events(log: DataFrame) -> DataFrame:
    """Every message once with its outcome: ``valid`` or its reject reason."""
    parts = _event_parts(log).select(
        "seq", F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome")
    )
    return dedupe(parts)


def decode_events_with_arrival_fallback(log: DataFrame) -> DataFrame:
    """Event ingest where an unusable timestamp takes the arrival time.

    Malformed JSON, a bad ``user_id`` and a bad dwell still reject; a missing,
    null or malformed timestamp keeps the row with ``time_source = 'arrival'``.
    """
    parts = observed(
        _event_parts(log).select(
            *EVENT_COLUMNS,
            "reason",
            (~J.is_absent_or_null(F.col("_dwell_kind")) & F.col("dwell_time_ms").isNull()).alias("_dwell_bad"),
        ),
        "events",
    )
    timestamp_reasons = F.col("reason").isin("missing_timestamp", "bad_timestamp")
    # A timestamp problem is tested before the dwell, so the dwell is
    # re-tested for rows that were stopped at the timestamp.
    kept = dedupe(parts.where(F.col("reason").isNull() | (timestamp_reasons & ~F.col("_dwell_bad"))))
    use_arrival = F.col("reason").isNotNull()
    return kept.select(
        "seq",
        "arrived_at",
        "user_id",
        "content_id",
        "event_type",
        "dwell_time_ms",
        F.when(use_arrival, F.date_trunc("millisecond", F.col("arrived_at")))
        .otherwise(F.col("event_time"))
        .alias("event_time"),
        F.when(use_arrival, F.lit("arrival")).otherwise(F.lit("event")).alias("time_source"),
    )


METADATA_SCHEMA = (
    "seq bigint, arrived_at timestamp, content_id string, category string, "
    "creator_id string, publish_timestamp timestamp"
)


def _metadata_parts(changelog: DataFrame) -> DataFrame:
    payload = F.col("payload")
    parsed = changelog.select("seq", "arrived_at", "payload", J.parse(payload).alias("_v"))
    v = F.col("_v")
    fields = parsed.select(
        "seq",
        "arrived_at",
        "_v",
        (J.is_json_object(payload, v) & (J.field_kind(v, "content_id") == "STRING")).alias("_valid"),
        J.string_field(v, "content_id").alias("content_id"),
        J.string_field(v, "category").alias("category"),
        J.string_field(v, "creator_id").alias("creator_id"),
        J.field_kind(v, "publish_timestamp").alias("_pub_kind"),
    )
    return fields.select(
        "seq",
        "arrived_at",
        "content_id",
        "category",
        "creator_id",
        parse_instant(J.strict_string_field(v, "publish_timestamp", F.col("_pub_kind"))).alias(
            "publish_timestamp"
        ),
        F.coalesce(F.col("_valid"), F.lit(False)).alias("_valid"),
    )


def decode_metadata_fields(changelog: DataFrame) -> DataFrame:
    """Valid content-metadata records, without removing copies.

    A record is valid when its payload is a JSON object with a string
    ``content_id``.  Tombstones (null payloads) and broken JSON are dropped and
    delete nothing.  ``publish_timestamp`` never rejects a record.
    """
    return observed(_metadata_parts(changelog), "metadata").where(F.col("_valid")).drop("_valid")


def decode_metadata(changelog: DataFrame) -> DataFrame:
    """Valid content-metadata records, one per message id."""
    return dedupe(decode_metadata_fields(changelog))


def _feature_record_valid(payload: Column, v: Column) -> Column:
    eid_kind = J.field_kind(v, "entity_id")
    name_kind = J.field_kind(v, "feature_name")
    eid = J.strict_string_field(v, "entity_id", eid_kind)
    name = J.strict_string_field(v, "feature_name", name_kind)
    return J.is_json_object(payload, v) & (F.length(eid) >= 1) & (F.length(name) >= 1)


def feature_record_accepted(payload: Column) -> Column:
    """True when a feature-log message passes validation."""
    v = J.parse(payload)
    return F.coalesce(_feature_record_valid(payload, v), F.lit(False))


FEATURE_RECORD_FIELDS = "struct<entity_id: variant, feature_name: variant, feature_value: variant, computed_at: string>"


def _feature_record_parts(records: DataFrame) -> DataFrame:
    payload = F.col("payload")
    passthrough = [c for c in records.columns if c != "payload"]
    parsed = records.select(*passthrough, J.as_items(payload).alias("_items"))
    fields = parsed.select(*passthrough, J.object_fields(F.col("_items"), FEATURE_RECORD_FIELDS).alias("_f"))
    entity, name, value = F.col("_f.entity_id"), F.col("_f.feature_name"), F.col("_f.feature_value")
    typed = fields.select(
        "*",
        J.text(entity).alias("entity_id"),
        J.text(name).alias("feature_name"),
        J.kind(value).alias("_value_kind"),
    )
    valid = (
        (J.kind(entity) == "STRING")
        & (F.length("entity_id") >= 1)
        & (J.kind(name) == "STRING")
        & (F.length("feature_name") >= 1)
    )
    return typed.select(
        *passthrough,
        "entity_id",
        "feature_name",
        J.double(value, F.col("_value_kind")).alias("value_double"),
        J.count_map(value).alias("value_map"),
        # Only a JSON string can have the shape of an instant.
        parse_instant(F.col("_f.computed_at")).alias("computed_at"),
        F.coalesce(valid, F.lit(False)).alias("_valid"),
    )


def feature_record_fields(records: DataFrame) -> DataFrame:
    """Decode feature-log messages without removing copies.

    ``entity_id`` and ``feature_name`` must be non-empty strings.  The value is
    ``value_double`` when it is a JSON number and ``value_map`` when it is an
    object of integer counts; anything else leaves both NULL and keeps the row.
    Columns other than ``payload`` pass through.
    """
    return observed(_feature_record_parts(records), "feature_records").where(F.col("_valid")).drop("_valid")


FEATURE_RECORD_COLUMNS = [
    "seq",
    "arrived_at",
    "entity_id",
    "feature_name",
    "value_double",
    "value_map",
    "computed_at",
]


def decode_feature_records(records: DataFrame) -> DataFrame:
    """Valid feature-log messages, one per message id."""
    fields = feature_record_fields(records.select("seq", "arrived_at", "payload"))
    return dedupe(fields.select(*FEATURE_RECORD_COLUMNS))


# Watermark value of a task that has not seen an event yet.
NO_WATERMARK = -9223372036854775808


def metric_record_accepted(payload: Column) -> Column:
    v = J.parse(payload)
    return F.coalesce(J.is_json_object(payload, v), F.lit(False))


def metric_fields(records: DataFrame) -> DataFrame:
    """Metric messages with each field's raw JSON integer and ``_valid``
    (payload is a JSON object), before copy removal."""
    payload = F.col("payload")
    parsed = records.select("seq", "arrived_at", "payload", J.parse(payload).alias("_v"))
    v = F.col("_v")
    kinds = parsed.select(
        "seq",
        "arrived_at",
        "_v",
        F.coalesce(J.is_json_object(payload, v), F.lit(False)).alias("_valid"),
        J.field_kind(v, "late_events_dropped").alias("_late_kind"),
        J.field_kind(v, "current_watermark").alias("_wm_kind"),
        J.field_kind(v, "wall_clock_time").alias("_wall_kind"),
    )
    return kinds.select(
        "seq",
        "arrived_at",
        J.int64_field(v, "late_events_dropped", F.col("_late_kind")).alias("late_events_dropped"),
        J.int64_field(v, "current_watermark", F.col("_wm_kind")).alias("raw_watermark"),
        J.int64_field(v, "wall_clock_time", F.col("_wall_kind")).alias("wall_clock_time"),
        "_valid",
    )


def decode_metric_records(records: DataFrame) -> DataFrame:
    """Engine-metric messages whose payload is a JSON object, one per id.

    Fields are the JSON integers as given, NULL when missing, null or not an
    integer.  The no-watermark sentinel becomes NULL.
    """
    valid = dedupe(observed(metric_fields(records), "metrics").where(F.col("_valid")))
    wm = F.col("raw_watermark")
    return valid.select(
        "seq",
        "arrived_at",
        "late_events_dropped",
        F.when(wm != F.lit(NO_WATERMARK), wm).alias("current_watermark"),
        "wall_clock_time",
    )
