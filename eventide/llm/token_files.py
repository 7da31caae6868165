"""Token-id tables in ORC, written in document order and read back by stripe.

Each file holds one range of document ids in ascending order.  Token ids are
integers, which ORC run-length encodes; row indexes and a Bloom filter on
``doc_id`` let a reader skip stripes and row groups without decoding them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from eventide import session
from eventide.llm import pieces

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

# Encoded pieces of text that a worker remembers.
REMEMBERED_PIECES = 400_000


@lru_cache(maxsize=1)
def _encoder(definition: str) -> pieces.Memory:
    """Ids of pieces by a byte-level tokenizer, which begins a new token wherever texts are cut."""
    tokenizer = Tokenizer.from_str(definition)

    def encode(new: list[str]) -> pa.Array:
        encoded = (tokenizer.encode_batch_fast(some, add_special_tokens=False) for some in batched(new, 10_000))
        return pieces.id_lists([one.ids for some in encoded for one in some])

    return pieces.Memory(encode, REMEMBERED_PIECES)


def _closed(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """Each list with ``end_id`` after its last id."""
    ends = ids.offsets.to_numpy().astype(np.int64)
    values = np.insert(ids.flatten().to_numpy(), ends[1:], end_id)
    return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(values))


def encode_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """token_ids of every document, closed by ``end_id``, beside its other columns.

    A null or empty text has ``end_id`` alone.  Repeated rows are encoded each for itself, and an
    empty table gives an empty one.
    """
    spark = documents.sparkSession
    session.ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for part in (part for batch in batches for part in pieces.in_parts(batch)):
            words = pieces.cut(pc.fill_null(part.column("text"), ""), at_punctuation=True)
            tokens = _closed(words.join(encoder(words.distinct)), end_id)
            yield part.drop_columns("text").append_column("token_ids", tokens)

    schema = T.StructType([f for f in documents.schema if f.name != "text"]).add("token_ids", T.ArrayType(T.IntegerType()))
    return documents.mapInArrow(encode, schema)


def write_token_table(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode all documents and write them below ``path`` in ascending doc_id order, null first.

    Rows that share an id lie in the order of ``text_hash``, which is stored with them.
    """
    hashed = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    in_order = hashed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text_hash")
    encode_documents(in_order, tokenizer_file, end_id).write.options(**ORC_OPTIONS).orc(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, text_hash and token_ids; filters on doc_id skip files, stripes and row groups."""
    return spark.read.schema("doc_id long, text_hash long, token_ids array<int>").orc(path)


def token_checksum(token_ids: pd.Series) -> pd.Series:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return token_ids.map(lambda ids: zlib.crc32(np.asarray(ids, "<i4")))


def token_positions(table: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of each document of a token table.

    ``start`` counts the ids of all documents before it.  Files hold
    ascending ranges, so a document's start is the size of all earlier files plus the
    running size within its own.  Rows repeated under one doc_id follow each other.
    """
    session.ship_package(table.sparkSession)
    session.checkpoint_dir(table.sparkSession)
    rows = table.select(
        "doc_id",
        "text_hash",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.pandas_udf(token_checksum, "long")(F.col("token_ids")).alias("ids_crc32"),
        F.input_file_name().alias("file"),
    ).checkpoint()
    # One row per file.
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy(F.col("last").asc_nulls_first(), F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("file_start"))
    before = Window.partitionBy("file").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("file_start") + F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    return rows.join(files, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
