"""Find benchmark passages in documents by winnowing.

A window is a fixed number of consecutive words of a benchmark item; an item
with fewer words is one window as a whole.  Each window keeps the minimum hash
of the k-grams inside it as its fingerprint.  Equal windows have equal
fingerprints, so every shared span of at least one window is found; windows
whose fingerprint matches are then compared word for word, and overlapping hits
join into longer spans.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import session

WINDOW_WORDS = 10
# Benchmark text searched for in one pass; a larger benchmark takes several passes.
BLOCK_BYTES = 4_000_000

HITS = "struct<n_words:bigint,starts:array<bigint>,ends:array<bigint>,items:array<string>>"

# ASCII letters and digits and everything beyond ASCII make words; capitals A-Z fold.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
_NO_GRAM = np.uint64(2**64 - 1)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def fingerprints(ids: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` word ids, the minimum hash of its k-grams.

    Grams with an unknown word (id 0) can't be shared and don't count.
    """
    k = (length + 1) // 2
    n = len(ids) - k + 1
    if n < length - k + 1:
        return np.empty(0, np.uint64)
    grams = np.zeros(n, np.uint64)
    known = np.ones(n, bool)
    for j in range(k):
        part = ids[j : j + n]
        grams = (grams ^ part.astype(np.uint64)) * _ODD[j % len(_ODD)]
        grams ^= grams >> np.uint64(29)
        known &= part > 0
    grams[~known] = _NO_GRAM
    spare = length - k
    lowest = grams[: n - spare].copy()
    for j in range(1, spare + 1):
        np.minimum(lowest, grams[j : n - spare + j], out=lowest)
    return lowest


class BenchmarkIndex:
    """Vocabulary, window fingerprints and windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, list[str]]] = {}
        prints: dict[int, list[np.ndarray]] = {}
        for item, text in items:
            words = words_of(text)
            if not words:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32)
            length = min(window, len(ids))
            prints.setdefault(length, []).append(fingerprints(ids, length))
            found = self.windows.setdefault(length, {})
            for key in {ids[i : i + length].tobytes() for i in range(len(ids) - length + 1)}:
                found.setdefault(key, []).append(item)
        self.prints = {length: np.unique(np.concatenate(parts)) for length, parts in prints.items()}

    def search(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, which of them are hit, and the items found."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))
        hit, items, seen = np.zeros(len(ids), bool), set(), set()
        for length, known in self.prints.items():
            lowest = fingerprints(ids, length)
            starts = np.flatnonzero(lowest != _NO_GRAM)
            place = np.minimum(np.searchsorted(known, lowest[starts]), len(known) - 1)
            for start in starts[known[place] == lowest[starts]].tolist():
                key = ids[start : start + length].tobytes()
                if key in self.windows[length]:
                    hit[start : start + length] = True
                    if key not in seen:
                        seen.add(key)
                        items.update(self.windows[length][key])
        return len(ids), hit, items


def _searcher(index):
    """A Pandas function from texts and earlier hits to hits that include this index."""

    def search(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, starts, ends, items in zip(texts, earlier["starts"], earlier["ends"], earlier["items"], strict=True):
            n_words, hit, found = index.value.search(text)
            for start, end in zip(starts if starts is not None else (), ends if ends is not None else (), strict=True):
                hit[start:end] = True
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
            rows.append((n_words, edges[::2], edges[1::2], sorted(found.union(items if items is not None else ()))))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return F.pandas_udf(search, HITS)


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``benchmark_hits`` to every document: word count, hit spans (word positions) and item ids.

    ``benchmark`` has ``item_id`` and ``text``.  Null and empty texts have no
    words and no hits; items without words are never found; items that share an
    id count as one.  An existing column of that name is replaced.
    """
    spark = documents.sparkSession
    session.ship_package(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = documents.withColumn("benchmark_hits", F.lit(None).cast(HITS))
    for block in range(blocks):
        if block:
            session.checkpoint_dir(spark)
            found = found.checkpoint()
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(BenchmarkIndex([tuple(row) for row in part], window))
        found = found.withColumn("benchmark_hits", _searcher(index)(F.col("text"), F.col("benchmark_hits")))
    return found


def hit_words(hits: Column) -> Column:
    """How many words the hit spans cover."""
    lengths = F.zip_with(hits["starts"], hits["ends"], lambda start, end: end - start)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents that share no window with the benchmark, all columns unchanged."""
    rows = documents.select(F.struct("*").alias("document"), "text")
    return find_passages(rows, benchmark, window).where(F.size("benchmark_hits.items") == 0).select("document.*")
