"""Explicit schemas and readers for the landed message logs.

Every log is a table of broker messages as they landed: a message id ``seq``
that increases in arrival order, the broker receive time ``arrived_at`` and
the raw JSON ``payload``.  Arrival order is ``(arrived_at, seq)`` throughout.
Readers always pass an explicit schema, so a streaming read and a batch read
of the same folder see the same columns, and only the columns a job names are
read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INTERACTION_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("partition_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

CONTENT_CHANGELOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("partition_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

FEATURE_RECORDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

METRIC_RECORDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

TASK_METRICS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("engine_run", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("client", T.StringType()),
    ]
)

FEATURE_REGISTRY = T.StructType(
    [
        T.StructField("feature_name", T.StringType()),
        T.StructField("entity_kind", T.StringType()),
        T.StructField("window_seconds", T.IntegerType()),
        T.StructField("slide_seconds", T.IntegerType()),
        T.StructField("value_kind", T.StringType()),
    ]
)

SCHEMAS = {
    "interaction_log": INTERACTION_LOG,
    "content_changelog": CONTENT_CHANGELOG,
    "feature_records": FEATURE_RECORDS,
    "metric_records": METRIC_RECORDS,
    "task_metrics": TASK_METRICS,
    "lookup_requests": LOOKUP_REQUESTS,
    "feature_registry": FEATURE_REGISTRY,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its explicit schema.

    JSON decoding is the costly step of every job.  A landed log made of a
    few large row groups would give fewer scan tasks than the cluster has
    cores, so such a scan is spread round-robin first; a log of many files
    (the normal case at scale) is read as it is, with no extra shuffle.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    cores = spark.sparkContext.defaultParallelism
    if "payload" in df.columns and df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def count_rows(spark: SparkSession, base_dir: str, name: str) -> int:
    """Row count of a landed table (reads no column data, only Parquet footers
    and row groups), used as an upper bound for broadcast decisions."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name)).count()


def read_interaction_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "interaction_log")


def read_content_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "content_changelog")


def read_feature_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_records")


def read_metric_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_records")


def read_lookup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lookup_requests")


def read_feature_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_registry")


def read_kafka_log(
    spark: SparkSession,
    servers: str,
    topic: str,
    *,
    starting: str = "earliest",
    ending: str = "latest",
) -> DataFrame:
    """Bounded replay of a broker topic into the landed-log layout.

    Needs the Spark Kafka connector on the classpath.  ``seq`` is derived from
    (partition, offset) so that it increases with arrival within a partition;
    ``arrived_at`` is the broker timestamp.
    """
    from pyspark.sql import functions as F

    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .load()
    )
    return raw.select(
        (F.col("offset") * F.lit(1024) + F.col("partition")).alias("seq"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("partition_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("topic"),
    )
