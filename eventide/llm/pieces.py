"""Encode texts piece by piece: cut them at words, compute each distinct piece once.

Most words of a corpus recur, so a tokenizer that never merges across the start of
a word needs to see each of them only once per worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are cut and encoded at a time.
PART_BYTES = 4_000_000
# Bytes of the longest piece that is remembered.
REMEMBERED_BYTES = 64

_LETTER = np.zeros(256, bool)
_LETTER[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b".,;:!?)*#%&$")] = True
# White space of more than one byte, as the number its last three bytes form.
_WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


class Pieces(NamedTuple):
    """Texts as rows of pieces: the distinct pieces, their numbers in order, and where each text begins."""

    distinct: pa.Array
    numbers: pa.Array
    starts: np.ndarray

    def join(self, values: pa.Array) -> pa.Array:
        """Per text, the lists that ``values`` holds for its pieces, in one list; null counts as empty."""
        taken = values.take(self.numbers)
        ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(taken), 0).to_numpy(), dtype=np.int64)]
        return pa.ListArray.from_arrays(pa.array(ends[self.starts], pa.int32()), taken.flatten())

    def total(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of what ``values`` holds for its pieces."""
        return np.diff(np.r_[0, np.cumsum(values[self.numbers.to_numpy()])][self.starts])


def word_starts(data: np.ndarray, at_punctuation: bool) -> np.ndarray:
    """Flags in UTF-8 ``data`` the spaces that follow other characters than white space.

    ``at_punctuation`` adds common punctuation marks that follow a letter.
    """
    starts = np.zeros(len(data) + 1, bool)
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    spaces = np.flatnonzero(data == 0x20)
    last = padded[spaces + 2]
    starts[spaces[(last > 0x20) & (last < 0x7F)]] = True
    # After characters of several bytes, which may be white space themselves.
    spaces = spaces[last >= 0x80]
    pair = padded[spaces + 2].astype(np.int64) | padded[spaces + 1].astype(np.int64) << 8
    triple = pair | padded[spaces].astype(np.int64) << 16
    starts[spaces[~(np.isin(pair, _WIDE_SPACES) | np.isin(triple, _WIDE_SPACES))]] = True
    if at_punctuation:
        marks = np.flatnonzero(_PUNCTUATION[data])
        before, lead = padded[marks + 2], padded[marks + 1]
        # Letters of Latin-1 lie at 0xC3 0x80 to 0xBF, but for the signs of multiplication and division.
        latin = (lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
        starts[marks[_LETTER[before] | latin]] = True
    return starts


def cut(texts: pa.Array, at_punctuation: bool = False) -> Pieces:
    """Cut texts without nulls where words start; an empty text has no pieces."""
    texts = texts.cast(pa.string())
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[ends[0] : ends[-1]] if body else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    starts = word_starts(data, at_punctuation)
    starts[ends] = True
    bounds = np.flatnonzero(starts).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    coded = pieces.dictionary_encode()
    return Pieces(coded.dictionary, coded.indices, np.searchsorted(bounds, ends))


class Memory:
    """What ``compute`` gave for the pieces seen so far.

    ``compute`` turns a list of pieces into an array with one value each.  When more than ``limit``
    pieces are known, only those of the latest texts stay, among them the frequent ones.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array], limit: int):
        self.compute, self.limit = compute, limit
        self.pieces: pa.Array = pa.array([], pa.string())
        self.values: pa.Array | None = None

    def __call__(self, distinct: pa.Array) -> pa.Array:
        """The value of each of the distinct pieces."""
        places = pc.index_in(distinct, value_set=self.pieces)
        new = pc.is_null(places)
        fresh = self.compute(distinct.filter(new).to_pylist())
        known = fresh if self.values is None else pa.concat_arrays([self.values, fresh])
        at = pc.fill_null(places, 0).to_numpy().copy()
        at[new.to_numpy(zero_copy_only=False)] = np.arange(len(known) - len(fresh), len(known))
        values = known.take(pa.array(at))
        short = pc.less_equal(pc.binary_length(distinct), REMEMBERED_BYTES)
        if len(known) > self.limit:
            self.pieces, self.values = distinct.filter(short), values.filter(short)
        else:
            keep = pc.and_(new, short)
            added = [self.values] if self.values is not None else []
            self.pieces = pa.concat_arrays([self.pieces, distinct.filter(keep)])
            self.values = pa.concat_arrays([*added, values.filter(keep)])
        return values


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``PART_BYTES`` of the column ``text``, of one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
    cuts = np.flatnonzero(np.diff(sizes.cumsum() // PART_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
        yield batch.slice(start, end - start)


def id_lists(lists: list[list[int]]) -> pa.ListArray:
    """Lists of token ids as one Arrow array."""
    ends = np.r_[0, np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))]
    ids = np.fromiter(chain.from_iterable(lists), np.int32, ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))


def spelled(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for, where ``tokens`` holds those of each id; null for null."""
    taken = tokens.take(ids.flatten())
    ends = np.r_[0, np.cumsum(pc.binary_length(taken).to_numpy(zero_copy_only=False), dtype=np.int64)]
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    offsets = pa.array(ends[np.r_[0, np.cumsum(sizes)]].astype(np.int32))
    joined = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, offsets.buffers()[1], taken.buffers()[2]])
    return pc.if_else(ids.is_valid(), joined, None)
