"""Named corpus jobs: (spark, base_dir) -> DataFrame over the tables in that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.llm import (
    alignment,
    byte_bpe,
    decontamination,
    mixing,
    quality,
    secret_scan,
    simhash,
    token_files,
    top_k,
    url_filter,
)
from eventide.llm.url_filter import UrlRule

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2.0
DUPLICATE_SHINGLE_WORDS = 3
DUPLICATE_BITS = 3
SITE_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return session.prepare(spark).read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of each document."""
    documents = table(spark, base_dir, "documents")
    mixed = mixing.mix_sources(documents, mixing.repeating_weights(*SOURCE_WEIGHTS), MIX_SHARE, MIX_EPOCHS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        table(spark, base_dir, "documents"), DUPLICATE_SHINGLE_WORDS, DUPLICATE_BITS
    )
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by site rules, else by the URL classifier."""
    pages = table(spark, base_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.train(url_filter.default_labels(spark)), SITE_RULES)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents = table(spark, base_dir, "documents")
    labels = quality.training_labels(table(spark, base_dir, "labels"))
    return quality.score_documents(documents, quality.train(documents, labels))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    found = decontamination.find_passages(
        table(spark, base_dir, "documents").select("doc_id", "text"), table(spark, base_dir, "benchmark")
    )
    hits = F.col("benchmark_hits")
    n_hit = decontamination.hit_words(hits)
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(hits["items"]), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def token_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token ids and report where each lies in the files."""
    return tokenized(spark, table(spark, base_dir, "documents"))


def tokenized(spark: SparkSession, documents: DataFrame) -> DataFrame:
    path = session.scratch_dir(spark, "tokens") + "/orc"
    token_files.write_token_table(documents, path, tokenizer_file())
    return token_files.token_positions(token_files.read_token_table(spark, path))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the base kinds and all spans."""
    rules = secret_scan.BASE_RULES + secret_scan.FORMAT_RULES
    return secret_scan.find_secrets(table(spark, base_dir, "documents"), rules).select(
        "doc_id",
        *[F.size(rule.kind).cast("long").alias(f"n_{rule.kind}") for rule in secret_scan.BASE_RULES],
        F.sha2(secret_scan.spans_text(secret_scan.BASE_RULES).cast("binary"), 256).alias("base_sha256"),
        secret_scan.spans_text(rules).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    return top_k.top_k(table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens by two tokenizers: the groups they share and how usual their links are."""
    aligned = alignment.align_documents(
        table(spark, base_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model")
    )
    groups = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    scored = alignment.link_scores(spark, aligned.withColumn("groups_sha256", groups).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def byte_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded by a byte-level vocabulary for many languages and decoded again, as digests."""
    codec = byte_bpe.ByteBPE(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return codec.round_trip(table(spark, base_dir, "documents")).select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
