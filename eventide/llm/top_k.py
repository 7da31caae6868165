"""Exact top-k search by inner product.

Vectors are dealt into shards and queries into blocks, and every block meets every
shard.  A shard processes its vectors by descending length.  Rotating them onto
their principal directions puts most of each product into the first few
dimensions; the Cauchy-Schwarz inequality bounds the rest, and only vectors
whose bound reaches a query's k-th best score are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide import session

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 1_024
STEP = 1_024  # vectors bounded at a time


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return rows


def best_in_shard(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """The k best (score, id) of every query, score ties to the smaller id; missing ones have id -1."""
    # Products of these sizes are exact as doubles, which multiply much faster than integers.
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(vectors.shape[1], 1)
    exact = np.float64 if largest < 2**53 else np.int64
    length = np.linalg.norm(vectors.astype(float), axis=1)
    order = np.lexsort((ids, -length))
    vectors, ids, length = vectors[order], ids[order], length[order]

    _, rotation = np.linalg.eigh(vectors.T.astype(float) @ vectors)
    rotation = rotation[:, ::-1]
    turned, turned_queries = vectors @ rotation, queries @ rotation
    lead = max(vectors.shape[1] // 4, 1)
    rest, query_rest = np.linalg.norm(turned[:, lead:], axis=1), np.linalg.norm(turned_queries[:, lead:], axis=1)
    query_length = np.linalg.norm(queries.astype(float), axis=1)

    lowest = np.iinfo(np.int64).min
    scores, found = np.full((len(queries), k), lowest), np.full((len(queries), k), -1, np.int64)
    for start in range(0, len(vectors), STEP):
        some = slice(start, start + STEP)
        # Rounding errors stay far below this slack, also when a few vectors are very long.
        needed = scores[:, -1] * (1 - 1e-9 * np.sign(scores[:, -1])) - 1e-3 - 1e-12 * query_length * length[start]
        open_queries = np.flatnonzero(query_length * length[start] >= needed)
        if not len(open_queries):
            break
        bound = turned_queries[open_queries, :lead] @ turned[some, :lead].T + np.outer(query_rest[open_queries], rest[some])
        reaches = bound >= needed[open_queries, None]
        hit, column = open_queries[reaches.any(axis=1)], start + np.flatnonzero(reaches.any(axis=0))
        if not len(hit):
            continue
        product = (queries[hit].astype(exact) @ vectors[column].T.astype(exact)).astype(np.int64)
        own = query_ids[hit, None] == ids[column]
        all_scores = np.hstack([scores[hit], np.where(own, lowest, product)])
        all_ids = np.hstack([found[hit], np.where(own, -1, ids[column])])
        # ~x reverses the order of all integers; -x would leave the smallest one first.
        best = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
        scores[hit], found[hit] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
    return scores, found


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k nearest by inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; components count as
    floor(scale * x).  Rows for which ``is_query`` holds are the queries, and
    every other row is a candidate.  Vectors that are null or hold null or
    non-finite components take no part, nor do rows without an id; shorter
    vectors count as ending in zeros.  Rows repeated under one id are candidates each.
    """
    spark = vectors.sparkSession
    session.ship_package(spark)
    session.checkpoint_dir(spark)
    whole = (
        vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .select(
            "vec_id",
            is_query.alias("is_query"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("embedding"),
        )
        .checkpoint()
    )
    size = whole.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries"), F.max(F.size("embedding")).alias("width")).first()
    shards, blocks, width = size["rows"] // SHARD_VECTORS + 1, size["queries"] // BLOCK_QUERIES + 1, size["width"] or 0
    place = F.xxhash64("vec_id")
    candidates = whole.select(
        "vec_id", "embedding", F.pmod(place, F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )
    queries = whole.where("is_query").select(
        "vec_id", "embedding", F.pmod(place, F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")
    )

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not asked.num_rows or not shard.num_rows or not width:
            return schema.empty_table()
        query_ids = asked["vec_id"].to_numpy()
        scores, found = best_in_shard(
            _matrix(shard["embedding"], width), shard["vec_id"].to_numpy(), _matrix(asked["embedding"], width), query_ids, k
        )
        there = scores > np.iinfo(np.int64).min
        return pa.table([np.repeat(query_ids, there.sum(axis=1)), found[there], scores[there]], schema=schema)

    found = (
        queries.groupBy("block", "shard")
        .cogroup(candidates.groupBy("block", "shard"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
