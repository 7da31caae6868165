"""Near-duplicate detection with SimHash fingerprints and BK-trees.

A fingerprint is the bitwise majority over the hashes of a text's shingles, so
similar texts differ in few bits.  Two fingerprints that differ in at most r
bits agree on at least p - r of p bit blocks; fingerprints are dealt into shards by
the blocks on which they agree, and each shard searches a BK-tree, whose
children are keyed by their distance to the parent, following only edges within
the radius.  A shard reports a star of links per group, never all pairs, and
connected components join the stars.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import session

HASH_SEED = 42
BIT_BLOCKS = 5
# Larger shards are dealt again by more bits.  With all but 12 bits fixed, no
# shard can hold more distinct fingerprints than this.
SHARD_MEMBERS = 4096

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ALL_BITS = 2**64 - 1


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text, as a signed integer; 0 without words.

    Capitals A-Z fold, words end at ASCII white space, repeated shingles count
    each time, and a text shorter than one shingle is one shingle.
    """
    words = (text or "").encode().translate(_FOLD).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    votes = np.zeros(64, np.int64)
    for some in batched(shingles, 1 << 15):
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in some], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    majority = votes * 2 > len(words) - size + 1
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return F.pandas_udf(hashed, "long")(text)


class BKTree:
    """A tree of fingerprints from which near ones are taken out."""

    def __init__(self, values: list[int]):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        self.parent = [-1] * len(values)
        self.left = [1] * len(values)  # values not yet taken, in the subtree
        self.taken = [False] * len(values)
        for new in range(1, len(values)):
            node = 0
            while True:
                self.left[node] += 1
                distance = (values[node] ^ values[new]).bit_count()
                below = self.children[node].setdefault(distance, new)
                if below == new:
                    self.parent[new] = node
                    break
                node = below

    def take_near(self, value: int, radius: int) -> list[int]:
        """Take out and return all values within ``radius`` of ``value``."""
        found, open_nodes = [], [0]
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius and not self.taken[node]:
                found.append(node)
            for edge, child in self.children[node].items():
                if abs(edge - distance) <= radius and self.left[child]:
                    open_nodes.append(child)
        for node in found:
            self.taken[node] = True
            while node >= 0:
                self.left[node] -= 1
                node = self.parent[node]
        return [self.values[node] for node in found]

    def stars(self, radius: int) -> Iterator[tuple[int, int]]:
        """Link every member of a connected group to the group's first member."""
        for start in range(len(self.values)):
            if self.taken[start]:
                continue
            reached = self.take_near(self.values[start], radius)
            while reached:
                value = reached.pop()
                if value != self.values[start]:
                    yield value, self.values[start]
                reached += self.take_near(value, radius)


def finer_masks(mask: int, radius: int) -> list[int]:
    """Masks that fix more bits, so that values within ``radius`` agree on at least one."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    parts = radius + 2 if radius + 2 > BIT_BLOCKS else BIT_BLOCKS
    blocks = [sum(1 << bit for bit in free[i::parts]) for i in range(parts)]
    return [mask | sum(some) for some in combinations(blocks, parts - radius)]


def _signed(value: int) -> int:
    return value - 2**64 if value >> 63 else value


def _shard_links(radius: int):
    """Arrow function over rows sorted by shard: links, or members of shards too large to search."""

    def solve(mask: int, members: np.ndarray) -> list[tuple[int, int | None, int]]:
        if len(members) > SHARD_MEMBERS:
            return [(value, None, mask) for value in members.tolist()]
        tree = BKTree(members.view(np.uint64).tolist())
        return [(_signed(a), _signed(b), mask) for a, b in tree.stars(radius)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("fingerprint", pa.int64()), ("linked", pa.int64()), ("mask", pa.int64())])

        def rows(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], schema=schema)

        open_shard, members, passing = None, np.empty(0, np.int64), False
        for batch in batches:
            if not batch.num_rows:
                continue
            mask, key, value = (batch.column(name).to_numpy() for name in ("mask", "shard", "fingerprint"))
            first = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
            size = np.diff(np.r_[first, len(mask)])
            found: list[tuple[int, int | None, int]] = []
            # The shard left open by the batch before goes on here, or is complete.
            if open_shard == (mask[0], key[0]):
                members = np.r_[members, value[: size[0]]]
                first, size = first[1:], size[1:]
            if len(first) and open_shard:
                found += solve(int(open_shard[0]), members) if not passing else [(v, None, int(open_shard[0])) for v in members.tolist()]
                open_shard, members, passing = None, members[:0], False
            # A shard in the middle of the batch is complete; most have one member and no link.
            for start, n in zip(first[:-1][size[:-1] > 1].tolist(), size[:-1][size[:-1] > 1].tolist(), strict=True):
                found += solve(int(mask[start]), value[start : start + n])
            if len(first):
                open_shard, members = (mask[first[-1]], key[first[-1]]), value[first[-1] :]
            # A large open shard is passed on in parts, so that memory stays bounded.
            if len(members) > SHARD_MEMBERS or passing and len(members):
                found += [(v, None, int(open_shard[0])) for v in members.tolist()]
                members, passing = members[:0], True
            if found:
                yield rows(found)
        if len(members) > 1 and (last := solve(int(open_shard[0]), members)):
            yield rows(last)

    return search


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (fingerprint, linked) that connect all distinct fingerprints within ``radius`` bits."""
    spark = fingerprints.sparkSession
    links, waiting, masks = None, fingerprints.withColumn("mask", F.lit(0).cast("long")), [0]
    while masks:
        finer = [(_signed(mask), _signed(fine)) for mask in masks for fine in finer_masks(mask & _ALL_BITS, radius)]
        table = F.broadcast(spark.createDataFrame(finer, "mask long, fine long"))
        found = (
            waiting.join(table, "mask")
            .select(F.col("fine").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("fine")).alias("shard"), "fingerprint")
            .distinct()
            .repartition("mask", "shard")
            .sortWithinPartitions("mask", "shard", "fingerprint")
            .mapInArrow(_shard_links(radius), "fingerprint long, linked long, mask long")
            .checkpoint()
        )
        new = found.where("linked is not null").select("fingerprint", "linked")
        links = new if links is None else links.unionByName(new)
        waiting = found.where("linked is null").select("fingerprint", "mask")
        masks = [row["mask"] for row in waiting.select("mask").distinct().collect()]
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; the root is the component's smallest node.

    Alternates two steps until nothing changes: larger neighbours move to a node's
    smallest neighbour, then smaller ones do.  Each step keeps at most as many
    links as there were.
    """
    edges = links.toDF("node", "root").where("node <> root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    ).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        large = large.checkpoint()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = small.unionByName(lowest.withColumnRenamed("low", "root")).distinct().checkpoint()


def group_roots(hashed: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Every distinct fingerprint with its group's root and ``first``, an aggregate over its rows."""
    distinct = hashed.groupBy("fingerprint").agg(first.alias("first")).checkpoint()
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    return distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, fingerprint and component_id (the group's smallest doc_id) of every document.

    Texts without words share fingerprint 0 and are linked like any other.
    Repeated rows stay; a group in which every doc_id is null has a null component_id.
    """
    spark = documents.sparkSession
    session.ship_package(spark)
    session.checkpoint_dir(spark)
    hashed = documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    rooted = group_roots(hashed, F.min("doc_id"), max_bits)
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(groups, "root").select("fingerprint", "component_id").checkpoint()
    return hashed.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One document of each near-duplicate group, all columns unchanged.

    It is the one with the smallest doc_id; a document without an id stays only if
    its whole group has none.  Ids may repeat: a row is told by its id and text.
    """
    session.ship_package(documents.sparkSession)
    session.checkpoint_dir(documents.sparkSession)
    text_hash = F.xxhash64("text")
    hashed = documents.select("doc_id", text_hash.alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    kept = (
        group_roots(hashed, first, max_bits)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("root", F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    )
    rows = documents.select("doc_id", text_hash.alias("text_hash"), F.struct("*").alias("document"))
    return (
        rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")))
        .dropDuplicates(["root"])
        .select("document.*")
    )
