"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cover the same bytes, so wherever a token of either ends at the same byte,
the text can be cut.  Shared cuts are found by divide and conquer: look for a common end near
the middle of an interval by bisection, then go on in both halves.  Between neighbouring cuts
lies a group of tokens that belong together; tokens whose bytes overlap are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventide import session
from eventide.llm import pieces
from eventide.operators.joins import broadcast_if_bounded

# Aligned pieces of text that a worker remembers.
REMEMBERED_PIECES = 200_000

# What sentencepiece writes for a space, and how it names single bytes.
SPACE_MARK = "▁"
BYTE_PIECES = {f"<0x{byte:02X}>": bytes([byte]) for byte in range(256)}

ALIGNED_COLUMNS = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"


def next_common(a: np.ndarray, b: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Per place in ``a``, the first at or after it whose end is in ``b`` too; the last ends are equal."""
    places, open_ones = places.copy(), np.arange(len(places))
    while len(open_ones):
        reached = a[places[open_ones]]
        ahead = b[np.searchsorted(b, reached)]
        places[open_ones] = np.searchsorted(a, ahead)
        open_ones = open_ones[ahead != reached]
    return places


def common_ends(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``a`` of all ends that are in ``b`` too, in ascending order.

    Both ascend.  ``last`` are places already known to be such, at least the very last; each
    interval between them is halved at the first common end from its middle on.
    """
    found = [last]
    low, high = np.r_[0, last[:-1] + 1], last
    while len(low):
        middle = (low + high) // 2
        places = next_common(a, b, middle)
        cut = places < high
        found.append(places[cut])
        low, high = np.r_[low, places[cut] + 1], np.r_[middle, high[cut]]
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


ALIGNED = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()), ("links", pa.list_(pa.int64()))]


def _listed(values: pa.Array, last: np.ndarray) -> pa.ListArray:
    """Lists that end at the places ``last`` of their values."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, last + 1], pa.int32()), values)


def align(a_ids: pa.ListArray, b_ids: pa.ListArray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> pa.StructArray:
    """Align the tokens of texts that are not empty; ``*_sizes`` holds the number of bytes of every id."""
    a, b = (ids.flatten().to_numpy() for ids in (a_ids, b_ids))
    a_ends, b_ends = np.cumsum(a_sizes[a], dtype=np.int64), np.cumsum(b_sizes[b], dtype=np.int64)
    a_counts, b_counts = (pc.list_value_length(ids).to_numpy() for ids in (a_ids, b_ids))
    last = np.cumsum(a_counts, dtype=np.int64) - 1
    a_cuts = common_ends(a_ends, b_ends, last)
    sides = [
        pc.binary_join(_listed(pa.array(ids).cast(pa.string()), cuts), ",")
        for ids, cuts in ((a, a_cuts), (b, np.searchsorted(b_ends, a_ends[a_cuts])))
    ]
    group_last = np.searchsorted(a_cuts, last)
    groups = pc.binary_join(_listed(pc.binary_join_element_wise(*sides, "|"), group_last), ";")
    # Between neighbouring ends of either kind lie the shared bytes of exactly one pair of tokens.
    ends = np.union1d(a_ends, b_ends)
    pairs = a[np.searchsorted(a_ends, ends)].astype(np.int64) << 32 | b[np.searchsorted(b_ends, ends)]
    links = _listed(pa.array(pairs), np.searchsorted(ends, a_ends[last]))
    n_groups = np.diff(np.r_[-1, group_last])
    columns = [pa.array(a_counts, pa.int64()), pa.array(b_counts, pa.int64()), pa.array(n_groups, pa.int64()), groups, links]
    return pa.StructArray.from_arrays(columns, [name for name, _ in ALIGNED])


class Aligner:
    """Aligns pieces of text, each beginning with a space, by two tokenizers."""

    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        # The names of special tokens are ordinary text.
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        # Byte-level tokens write bytes as characters: printable Latin-1 for itself, the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in plain]
        byte_of = {chr(byte): byte for byte in plain} | {chr(0x100 + n): byte for n, byte in enumerate(others)}
        names = map(self.a.id_to_token, range(self.a.get_vocab_size()))
        self.a_bytes = pa.array([bytes(byte_of[c] for c in name) if set(name) <= set(byte_of) else name.encode() for name in names])
        names = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.b_bytes = pa.array([BYTE_PIECES.get(name) or name.replace(SPACE_MARK, " ").encode() for name in names])
        self.a_sizes, self.b_sizes = (pc.binary_length(tokens).to_numpy() for tokens in (self.a_bytes, self.b_bytes))
        self.space = self.b.piece_to_id(SPACE_MARK)
        self.align = pieces.Memory(self.align_all, REMEMBERED_PIECES)

    def align_all(self, texts: list[str]) -> pa.Array:
        """One row per text; null where tokens of either kind don't spell it."""
        a_ids, b_ids = [], []
        for some in batched(texts, 10_000):
            a_ids.extend(one.ids for one in self.a.encode_batch_fast(list(some), add_special_tokens=False))
            # The second tokenizer puts a space before every text but the empty one.
            b_ids.extend(ids or [self.space] for ids in self.b.encode([text[1:] for text in some], num_threads=1))
        a, b, data = pieces.id_lists(a_ids), pieces.id_lists(b_ids), pa.array(texts, pa.string()).cast(pa.binary())
        covered = pc.and_(pc.equal(pieces.spelled(a, self.a_bytes), data), pc.equal(pieces.spelled(b, self.b_bytes), data))
        aligned = align(a.filter(covered), b.filter(covered), self.a_sizes, self.b_sizes)
        places = np.cumsum(covered.to_numpy(zero_copy_only=False)) - 1
        return aligned.take(pc.if_else(covered, pa.array(places), None))


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _counted(lists: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
    """The distinct values of each list, and how often each occurs in it."""
    values, kinds = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    sizes = pc.list_value_length(lists).to_numpy()
    keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * max(len(values), 1) + kinds, return_counts=True)
    row, kind = np.divmod(keys, max(len(values), 1))
    ends = pa.array(np.searchsorted(row, np.arange(len(sizes) + 1)), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(values[kind])), pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))


def _align_texts(aligner: Aligner, texts: pa.Array) -> list[pa.Array]:
    """The columns after doc_id for texts without nulls."""
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    words = pieces.cut(spaced)
    aligned = aligner.align(words.distinct)
    known = pa.array(words.total(aligned.is_null().to_numpy(zero_copy_only=False)) == 0)
    n_a, n_b, n_groups, groups, links = (pc.struct_field(aligned, name) for name, _ in ALIGNED)
    numbers = [pc.if_else(known, words.total(pc.fill_null(n, 0).to_numpy()), 0) for n in (n_a, n_b, n_groups)]
    strings = pa.ListArray.from_arrays(pa.array(words.starts, pa.int32()), pc.fill_null(groups, "").take(words.numbers))
    links = words.join(links)
    return [*numbers, pc.if_else(known, pc.binary_join(strings, ";"), ""), *_counted(pc.if_else(known, links, pa.scalar([], links.type)))]


def align_documents(documents: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Per row: doc_id, numbers of tokens and groups, the groups as text, and linked id pairs with how often.

    ``tokenizer_file`` defines a byte-level tokenizer (a) that reads a space and the text, ``model_file``
    a sentencepiece model (b) that adds this space itself and merges no character with a space after it.
    Groups read ``a1,a2|b1;a3|b2``; a pair is a's id times 2^32 plus b's.  Null and empty texts, and texts
    whose tokens of either kind don't spell them exactly, have no tokens.  Repeated rows are aligned each
    for itself, other columns don't take part, and an empty table gives an empty one.
    """
    spark = documents.sparkSession
    session.ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as definition, open(model_file, "rb") as model:
        shared = spark.sparkContext.broadcast((definition.read(), model.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for part in (part for batch in batches for part in pieces.in_parts(batch)):
            columns = _align_texts(aligner, pc.fill_null(part.column("text"), ""))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names)

    schema = T.StructType([documents.schema["doc_id"], *T.StructType.fromDDL(ALIGNED_COLUMNS)])
    names = schema.names
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, in how many rows it is linked, and whether no other pair of its first id is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    # As many rows per first id as the second vocabulary has entries, at most.
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", F.col("count").alias("n_documents"), (F.col("count") == most).alias("is_best"))


def link_scores(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_links, n_best (links of an id to what it is linked with most) and count_sum.

    Counts are documents of the whole table.  ``aligned`` has pairs and times as :func:`align_documents`
    gives them, and is read three times, so write it to a table first.
    """
    session.checkpoint_dir(spark)
    numbered = aligned.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    counts = pair_counts(numbered).checkpoint()
    linked = numbered.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    times = F.col("times").cast("long")
    scores = (
        linked.join(broadcast_if_bounded(counts, counts.count()), "pair")
        .groupBy("_row")
        .agg(
            F.sum(times).alias("n_links"),
            F.sum(F.when(F.col("is_best"), times).otherwise(0)).alias("n_best"),
            F.sum(times * F.col("n_documents")).alias("count_sum"),
        )
    )
    scored = numbered.drop("pairs", "times").join(scores, "_row", "left").drop("_row")
    return scored.fillna(0, ["n_links", "n_best", "count_sum"])
