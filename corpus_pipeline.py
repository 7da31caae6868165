"""Turn raw documents into a training corpus of token ids, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before
kept.  The stages but the last return documents with their columns unchanged.

No stage needs ids, texts, sources or extra columns to be there or to be unique: a null text
counts as empty and is judged like one, of rows that repeat a text one stays, a null source is a
source of its own, and a row without an id takes part like any other.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide import session
from eventide.llm import decontamination, mixing, quality, queries, simhash


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier passes."""
    labels = quality.training_labels(queries.table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, quality.train(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs, queries.DUPLICATE_SHINGLE_WORDS, queries.DUPLICATE_BITS)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return decontamination.without_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its share of the words; documents of repeated sources recur."""
    session.checkpoint_dir(spark)
    weight = mixing.repeating_weights(*queries.SOURCE_WEIGHTS)
    plan = mixing.mixing_plan(mixing.measure(docs).checkpoint(), weight, queries.MIX_SHARE, queries.MIX_EPOCHS)
    return mixing.mixed_documents(docs, plan)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token ids and return each document's place in it."""
    return queries.tokenized(spark, docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("source mixing", mixed_to_weights),
    ("token-id output", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing each result before the next."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = session.scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
