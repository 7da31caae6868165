"""Health figures of the feature engine: freshness, metrics and lag.

Freshness and lag are measured against an explicit ``as_of`` instant (by
default the latest arrival in the log) rather than the wall clock, so a
report can be reproduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import jsonfields as J
from eventide.functions import labels
from eventide.operators.ingest import NO_WATERMARK, dedupe


def freshness(records: DataFrame, registry: DataFrame, as_of=None) -> DataFrame:
    """Whole seconds since each expected feature last arrived, with a label.

    ``records`` are decoded feature records.  The per-name maxima table has
    one row per distinct feature name, so the default ``as_of`` (the greatest
    arrival overall) is a window over that small table.
    """
    per_name = records.groupBy("feature_name").agg(F.max("arrived_at").alias("last_arrival"))
    if as_of is None:
        everything = Window.partitionBy()
        per_name = per_name.withColumn("as_of", F.max("last_arrival").over(everything))
    else:
        per_name = per_name.withColumn("as_of", F.lit(as_of).cast("timestamp"))
    joined = registry.select("feature_name").join(per_name, "feature_name", "left")
    age = F.floor(
        (F.unix_micros(F.col("as_of")) - F.unix_micros(F.col("last_arrival"))) / F.lit(1_000_000)
    ).cast("bigint")
    return joined.select(
        "feature_name",
        "last_arrival",
        age.alias("age_seconds"),
        labels.age_label(age).alias("age_label"),
    )


def decode_metric_fields(records: DataFrame) -> DataFrame:
    """Metric messages that are JSON objects, one per id, with each field's
    raw integer (the no-watermark sentinel kept as is)."""
    from eventide.operators.ingest import metric_fields, observed

    return dedupe(observed(metric_fields(records), "metrics").where(F.col("_valid")).drop("_valid"))


def decode_metric_fields_of_stream(records: DataFrame) -> DataFrame:
    """As :func:`decode_metric_fields` without copy removal (for streams that
    remove copies upstream)."""
    from eventide.operators.ingest import metric_fields, observed

    fields = metric_fields(records.select("seq", "arrived_at", "payload"))
    return observed(fields, "metrics").where(F.col("_valid")).drop("_valid")


def latest_metrics(metric_fields: DataFrame) -> DataFrame:
    """The last metric record to arrive; missing fields read 0, the
    no-watermark sentinel reads NULL, and an empty log gives 0, 0, 0."""
    last = metric_fields.agg(
        F.max_by(
            F.struct("late_events_dropped", "raw_watermark", "wall_clock_time"),
            F.struct("arrived_at", "seq"),
        ).alias("m")
    )
    wm = F.col("m.raw_watermark")
    return last.select(
        F.coalesce(F.col("m.late_events_dropped"), F.lit(0)).cast("bigint").alias("late_events_dropped"),
        F.when(wm == F.lit(NO_WATERMARK), F.lit(None).cast("bigint"))
        .otherwise(F.coalesce(wm, F.lit(0)))
        .cast("bigint")
        .alias("current_watermark"),
        F.coalesce(F.col("m.wall_clock_time"), F.lit(0)).cast("bigint").alias("wall_clock_time"),
    )


def watermark_lag(latest: DataFrame) -> DataFrame:
    """Seconds event time trails the wall clock (never negative), and a label."""
    wm = F.col("current_watermark")
    wall = F.col("wall_clock_time")
    known = wm.isNotNull() & (wm != 0) & (wall != 0)
    lag = F.when(known, F.greatest(F.lit(0.0), (wall - wm).cast("double") / F.lit(1000.0)))
    return latest.select(lag.alias("lag_seconds")).select(
        "lag_seconds", labels.lag_label(F.col("lag_seconds")).alias("lag_label")
    )


def metric_log_late_total(task_metrics: DataFrame) -> DataFrame:
    """Late events per engine run, and over all runs in the row without a run.

    A task's count never falls within a run, so its largest value is its total,
    however late, repeated or incomplete its other records are.
    """
    parsed = task_metrics.select("engine_run", "task_id", J.parse(F.col("payload")).alias("_v"))
    kind = J.field_kind(F.col("_v"), "late_events_dropped")
    counts = parsed.select(
        "engine_run", "task_id", J.int64_field(F.col("_v"), "late_events_dropped", kind).alias("late_events")
    )
    per_task = counts.groupBy("engine_run", "task_id").agg(F.max("late_events").alias("late_events"))
    return per_task.rollup("engine_run").agg(
        F.count("task_id").alias("tasks"), F.coalesce(F.sum("late_events"), F.lit(0)).alias("late_events")
    )
