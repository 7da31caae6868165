"""Byte-level BPE, token alignment and the dataset manifest against plain Python (all texts made up)."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventide.llm import alignment, byte_bpe, merkle, pieces

PARTS = [
    " ", "  ", "\n", "a.", "B'", "'s", "é", "é!", "22", "!?", "　", "<|endoftext|>", "</s>", "<0x41>", "日本", "don't",
    "\r\n", "🙂", "word, ", "\0", "\t", "\x85", "\xa0 ", "tion ", "the ", "   ", "▁",
]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    long = " ".join("".join(pick.choices("aeilnst", k=pick.randint(1, 9))) for _ in range(40_000))
    made = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 15))) for _ in range(600)]
    return [None, "", " ", "  ", "\n", long, "x" * 50_000, "one", "one", *made]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_texts_are_cut_only_where_words_start():
    cut = pieces.cut(pa.array(["", "a b,  c\n d", "é. ü", " x"]), at_punctuation=True)
    words = cut.distinct.take(cut.numbers).to_pylist()
    assert [words[a:b] for a, b in zip(cut.starts, cut.starts[1:])] == [[], ["a", " b", ",", "  c\n d"], ["é", ".", " ü"], [" x"]]


def test_memory_computes_each_piece_once():
    asked = []

    def double(new):
        asked.extend(new)
        return pa.array([[piece, piece] for piece in new], pa.list_(pa.string()))

    memory = pieces.Memory(double, limit=3)
    for some in (["a", "b"], ["b", "c" * 100], ["a", "c" * 100, "d", "e"], ["e", "a"], []):
        assert memory(pa.array(some, pa.string())).to_pylist() == [[piece, piece] for piece in some]
    assert Counter(asked) == {"a": 1, "b": 1, "c" * 100: 2, "d": 1, "e": 1}


def test_byte_bpe_matches_its_own_library_and_decodes_to_the_text(documents, spark, texts):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.ByteBPE(spark, path)
    table = documents([*enumerate(texts), (None, "one")])
    ids = F.col("token_ids")
    encoded = codec.encode_documents(table).select("doc_id", ids, codec.decode(ids)).collect()
    again = codec.round_trip(table).select("packed_ids", "decoded").collect()
    assert len(encoded) == len(texts) + 1
    for (number, found, decoded), (packed, unpacked) in zip(encoded, again, strict=True):
        text = "one" if number is None else texts[number] or ""
        assert found == plain.encode_ordinary(text)
        assert decoded == unpacked == text.encode()
        assert packed == np.array(found, "<u4").tobytes()
    assert codec.encode_documents(table.limit(0)).count() == 0


def plain_alignment(text, a, b, a_bytes, b_bytes):
    """Groups and links by comparing all ends and all pairs of neighbours."""
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    ends = [np.cumsum([len(known[i]) for i in ids]).tolist() for known, ids in ((a_bytes, a_ids), (b_bytes, b_ids))]
    spelled = [b"".join(known[i] for i in ids) for known, ids in ((a_bytes, a_ids), (b_bytes, b_ids))]
    if not text or not spelled[0] == spelled[1] == (" " + text).encode():
        return 0, 0, 0, "", {}
    cuts = sorted(set(ends[0]) & set(ends[1]))
    side = lambda ids, ends, low, high: ",".join(str(i) for i, end in zip(ids, ends) if low < end <= high)
    groups = [side(a_ids, ends[0], low, high) + "|" + side(b_ids, ends[1], low, high) for low, high in zip([0, *cuts], cuts)]
    starts = [[0, *e] for e in ends]
    linked = Counter(
        (x, y)
        for n, x in enumerate(a_ids)
        for m, y in enumerate(b_ids)
        if starts[0][n] < ends[1][m] and starts[1][m] < ends[0][n]
    )
    return len(a_ids), len(b_ids), len(cuts), ";".join(groups), linked


def test_alignment_matches_a_comparison_of_all_ends(spark, documents, texts):
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    with open(files[0]) as definition, open(files[1], "rb") as model:
        aligner = alignment.Aligner(definition.read(), model.read())
    short = [text for text in texts if len(text or "") < 1000]
    expected = [plain_alignment(text or "", a, b, aligner.a_bytes.to_pylist(), aligner.b_bytes.to_pylist()) for text in short]
    table = documents([*enumerate(short), (None, short[-1])])
    aligned = alignment.align_documents(table, *files)
    for row in aligned.where("doc_id is not null").collect():
        *numbers, groups, linked = expected[row["doc_id"]]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["groups"]) == (*numbers, groups)
        assert dict(zip(row["pairs"], row["times"])) == {x << 32 | y: n for (x, y), n in linked.items()}
    expected.append(expected[-1])
    documents_with = Counter(pair for *_, linked in expected for pair in linked)
    most = Counter()
    for (x, _), count in documents_with.items():
        most[x] = max(most[x], count)
    scores = {row["doc_id"]: row for row in alignment.link_scores(spark, aligned).collect()}
    assert len(scores) == len(short) + 1
    for number, (*_, linked) in enumerate(expected[:-1]):
        row = scores[number]
        assert row["n_links"] == sum(linked.values())
        assert row["n_best"] == sum(n for pair, n in linked.items() if documents_with[pair] == most[pair[0]])
        assert row["count_sum"] == sum(n * documents_with[pair] for pair, n in linked.items())
    assert alignment.link_scores(spark, alignment.align_documents(table.limit(0), *files)).count() == 0


def test_alignment_of_long_texts(documents, texts):
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    long = [text for text in texts if len(text or "") >= 1000]
    plain = Tokenizer.from_file(files[0])
    for row in alignment.align_documents(documents(list(enumerate(long))), *files).collect():
        groups = [[side.split(",") for side in group.split("|")] for group in row["groups"].split(";")]
        assert [int(i) for a, _ in groups for i in a] == plain.encode(" " + long[row["doc_id"]]).ids
        assert row["n_groups"] == len(groups) and row["n_b"] == sum(len(b) for _, b in groups)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root over leaves and, per leaf, its siblings left and right on the way there."""
    proofs, level = [[] for _ in leaves], [(leaf, [place]) for place, leaf in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for run in (level[i : i + 3] for i in range(0, len(level), 3)):
            for place, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf].append(("".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1 :])))
            above.append((sha("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        level = above
    return level[0][0], proofs


@pytest.mark.parametrize("sizes", [[], [1], [4], [1, 2, 3, 10, 28], [9, 82, 5, 1, 1]])
def test_manifest_matches_plain_trees(spark, sizes):
    # The first group has no name; ids repeat and one is missing.
    rows = [(g and f"g{g}", i // 2 if (g, i) != (0, 2) else None, sha(f"{g},{i}")) for g, n in enumerate(sizes) for i in range(n)]
    rows = [(group or None, *rest) for group, *rest in rows]
    table = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), "part string, number long, leaf string").repartition(3)
    made = merkle.manifest(table, "part", "number").withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof")))
    got = {row["leaf"]: row for row in made.collect()}
    assert len(got) == len(rows)
    null_first = lambda row: [(value is not None, value or 0) for value in row[1:]]
    trees = {}
    for row in sorted(rows, key=null_first):
        trees.setdefault(row[0] or "", []).append(row[2])
    tops = {name: plain_tree(leaves) for name, leaves in sorted(trees.items())}
    if tops:
        root, ends = plain_tree([subroot for subroot, _ in tops.values()])
        for (name, (subroot, proofs)), end in zip(tops.items(), ends):
            for leaf, proof in zip(trees[name], proofs):
                row = got[leaf]
                assert (row["subroot"], row["root"], row["folded"]) == (subroot, root, root)
                assert [tuple(step) for step in row["proof"]] == proof + end


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = [(i, "a\nb" if i % 3 else None) for i in range(20)]
    table = spark.createDataFrame(rows, "id long, text string")
    changed = F.when(F.col("id") == 4, "ab").otherwise(F.col("text"))
    leaves = table.select("id", F.lit("x").alias("part"), merkle.row_digest(F.col("id"), F.col("text")).alias("leaf"), merkle.row_digest(F.col("id"), changed).alias("now"))
    assert leaves.where("id = 4").first()["leaf"] == sha("1:43:a\nb")
    assert leaves.where("id = 0").first()["leaf"] == sha("1:0-")
    checked = merkle.manifest(leaves, "part", "id").where(merkle.folded(F.col("now"), F.col("proof")) != F.col("root"))
    assert [row["id"] for row in checked.collect()] == [4]
