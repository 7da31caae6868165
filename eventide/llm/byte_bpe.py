"""Byte-level BPE through sentencepiece: encode texts by a table of byte ranks, and decode.

A rank file lists the byte strings of a vocabulary; a lower rank merges first.  The
vocabulary is written as a sentencepiece BPE model whose pieces spell each byte as one
character and score by negative rank, so that sentencepiece makes the same merges.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from eventide import session
from eventide.llm import pieces

# Where the vocabulary's texts were split before merging: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded pieces of text that a worker remembers.
REMEMBERED_PIECES = 400_000

# Each byte's character: the 256 that begin at U+0100, none of which is special to sentencepiece.
_FIRST_CHARACTER = 0x100
_TO_CHARACTERS = {byte: _FIRST_CHARACTER + byte for byte in range(256)}


def spell(data: bytes) -> str:
    """Bytes as text, one character each."""
    return data.decode("latin-1").translate(_TO_CHARACTERS)


def unspell(piece: str) -> bytes:
    return bytes(ord(character) - _FIRST_CHARACTER for character in piece)


def read_ranks(lines: bytes) -> list[bytes]:
    """Byte strings in order of rank, from lines of base64 text and rank."""
    ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines.splitlines())}
    return [ranked[rank] for rank in range(len(ranked))]


def serialize_model(vocabulary: list[bytes]) -> bytes:
    """The vocabulary as a sentencepiece BPE model; a piece's id is its rank."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=spell(token), score=-rank)
    # Sentencepiece wants a piece for the unknown; with every byte known it never occurs.
    unknown = model.pieces.add(piece="<unk>", score=0)
    unknown.type = unknown.UNKNOWN
    return model.SerializeToString()


class Codec:
    """Encodes pieces of text and decodes ids by one serialized model."""

    def __init__(self, model: bytes, split_pattern: str):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(split_pattern)
        size = self.processor.get_piece_size() - 1
        spelled = self.processor.id_to_piece(list(range(size)))
        self.whole = {piece: rank for rank, piece in enumerate(spelled)}
        self.tokens = pa.array(map(unspell, spelled), pa.binary())
        self.ids_of = pieces.Memory(self.encode, REMEMBERED_PIECES)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text: every match of the split pattern is encoded by itself."""
        matches = [[spell(match.encode()) for match in self.split.findall(text)] for text in texts]
        # A match that is in the vocabulary is one token, whether or not merges lead to it.
        new = list({match for found in matches for match in found if match not in self.whole})
        merged = {}
        for some in batched(new, 10_000):
            merged.update(zip(some, self.processor.encode(list(some), num_threads=1), strict=True))
        return pieces.id_lists(
            [[i for m in found for i in ((self.whole[m],) if m in self.whole else merged[m])] for found in matches]
        )


@lru_cache(maxsize=1)
def _codec(model: bytes, split_pattern: str) -> Codec:
    return Codec(model, split_pattern)


class ByteBPE:
    """A vocabulary shared with the workers of a session.

    ``ranks_file`` is read once by the driver; ``split_pattern`` says what merges can't cross.  It has to
    begin a new match at a space after other characters and at punctuation after a letter.
    """

    def __init__(self, spark, ranks_file: str, split_pattern: str = SPLIT_PATTERN):
        session.ship_package(spark)
        with open(ranks_file, "rb") as file:
            self.model = spark.sparkContext.broadcast(serialize_model(read_ranks(file.read())))
        self.split_pattern = split_pattern

    def encode_documents(self, documents: DataFrame) -> DataFrame:
        """doc_id and token_ids of every row; a null or empty text has no ids.

        Repeated rows are encoded each for itself, an empty table gives an empty one, and other
        columns don't take part.
        """
        return self._run(documents, "token_ids array<int>", lambda codec, ids: [ids])

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """doc_id, the ids of every row as little-endian 32-bit integers, and the bytes they decode to.

        Rows are treated as by :meth:`encode_documents`.
        """
        return self._run(
            documents, "packed_ids binary, decoded binary", lambda codec, ids: [packed(ids), pieces.spelled(ids, codec.tokens)]
        )

    def _run(self, documents: DataFrame, columns: str, results: Callable[[Codec, pa.ListArray], list[pa.Array]]) -> DataFrame:
        model, pattern = self.model, self.split_pattern

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = _codec(model.value, pattern)
            for part in (part for batch in batches for part in pieces.in_parts(batch)):
                words = pieces.cut(pc.fill_null(part.column("text"), ""), at_punctuation=True)
                ids = words.join(codec.ids_of(words.distinct))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *results(codec, ids)], schema.names)

        schema = T.StructType([documents.schema["doc_id"], *T.StructType.fromDDL(columns)])
        return documents.select("doc_id", "text").mapInArrow(run, schema)

    def decode(self, token_ids: Column) -> Column:
        """The bytes that a column of token ids stands for."""
        model, pattern = self.model, self.split_pattern

        def decode(ids: pa.Array) -> pa.Array:
            return pieces.spelled(ids, _codec(model.value, pattern).tokens)

        return F.arrow_udf(decode, "binary")(token_ids)


def packed(ids: pa.ListArray) -> pa.Array:
    """Lists of token ids as little-endian 32-bit integers, one after another."""
    values = ids.flatten().to_numpy().astype("<i4")
    ends = pa.array(4 * np.r_[0, np.cumsum(pc.list_value_length(ids).to_numpy())], pa.int32())
    return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, ends.buffers()[1], pa.py_buffer(values)])
