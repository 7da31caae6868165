"""Corpus operators on documents: odd rows, and results against plain Python (all texts made up)."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from eventide import session
from eventide.llm import decontamination, mixing, quality, secret_scan, simhash, token_files

PICK = random.Random(11)
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "st", "ra", "vo", "é")]


def prose(n, pick=PICK):
    return " ".join(pick.choice(WORDS) for _ in range(n))


LONG = prose(30_000)
ODD = [(1, None), (2, ""), (3, " \n"), (4, LONG), (4, LONG), (None, "one"), (None, None), (5, "Two  words"), (6, LONG + " x")]


@pytest.fixture(scope="module")
def odd(documents):
    return documents(ODD).cache()


def test_mix_meets_every_target(documents):
    rows = [(i, prose(PICK.randint(1, 60)), s) for i, s in enumerate(PICK.choices(["a", "b", "c", None], [70, 10, 10, 10], k=400))]
    table = documents(rows)
    mixed = mixing.mix_sources(table, mixing.repeating_weights(5, 2, 1)).collect()
    sizes, taken = Counter(), Counter()
    for row in mixed:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 2 * row["size"]
    # Share the budget out by hand: full sources stop at twice their size.
    weight, budget, full = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), 1.5 * sum(sizes.values()), set()
    while True:
        left = budget - sum(2 * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[x] for x in weight if x not in full) for s in weight if s not in full}
        over = {s for s in share if share[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for source in weight:
        target = share.get(source, 2 * sizes[source])
        assert abs(taken[source] - target) <= 1
        assert all(math.isclose(r["target"], target) for r in mixed if r["source"] == source)
    assert sorted(map(tuple, mixed), key=str) == sorted(
        map(tuple, mixing.mix_sources(table.repartition(5), mixing.repeating_weights(5, 2, 1)).collect()), key=str
    )


def test_mixed_documents_keep_their_columns(documents, odd):
    for table in (odd, odd.limit(0)):
        plan = mixing.mixing_plan(mixing.measure(table).checkpoint(), mixing.repeating_weights(1))
        mixed = mixing.mixed_documents(table, plan)
        assert mixed.columns == table.columns
        copies = Counter(r["doc_id"] for r in mixed.collect())
        assert max(copies.values(), default=0) <= 4


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain_simhash(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_is_the_majority_of_shingle_hashes():
    for text in (None, "", "One", "One two", prose(40), prose(40).upper(), "é\xa0é É"):
        assert simhash.simhash(text, 3) % 2**64 == plain_simhash(text)


def linked_classes(values, radius):
    """Smallest value reachable from each value, by brute force."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            low = min(root[b] for b in values if (a ^ b).bit_count() <= radius)
            if low < root[a]:
                root[a], changed = low, True
    return root


@pytest.mark.parametrize("members", [4, 4096])
def test_near_links_connect_what_is_near(spark, monkeypatch, members):
    """Also when shards are larger than allowed and are dealt again by finer masks."""
    centres = [PICK.getrandbits(64) for _ in range(6)]
    values = sorted({c ^ sum(1 << b for b in PICK.sample(range(64), PICK.randint(0, 4))) for c in centres for _ in range(30)})
    monkeypatch.setattr(simhash, "SHARD_MEMBERS", members)
    links, waiting = [], [(v, 0) for v in values]
    while waiting:
        rows = {(simhash._signed(m), simhash._signed(v & m), simhash._signed(v)) for v, mask in waiting for m in simhash.finer_masks(mask, 3)}
        columns = [pa.array(c, pa.int64()) for c in zip(*sorted(rows))]
        table = pa.table(columns, names=["mask", "shard", "fingerprint"])
        waiting = []
        for found in simhash._shard_links(3)(iter(table.to_batches(max_chunksize=17))):
            for a, b, mask in zip(*[c.to_pylist() for c in found.columns]):
                if b is None:
                    waiting.append((a % 2**64, mask % 2**64))
                else:
                    links.append((a, b))
    roots = simhash.connected_components(spark.createDataFrame(links, "a long, b long"))
    got = {r["node"]: r["root"] for r in roots.collect()}
    expected = linked_classes(values, 3)
    classes = lambda root: {frozenset(v for v in values if root(v) == r) for r in set(map(root, values))}
    assert classes(lambda v: got.get(simhash._signed(v), simhash._signed(v))) == classes(expected.get)


def test_near_duplicates_of_odd_rows(odd):
    groups = simhash.near_duplicate_groups(odd, 3, 3).collect()
    assert len(groups) == len(ODD)
    component = {r["doc_id"]: r["component_id"] for r in groups if r["doc_id"] is not None}
    assert component == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 4}
    kept = simhash.one_per_group(odd, 3, 3)
    assert kept.columns == odd.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 4, 5]
    assert [r["text"] for r in kept.where("doc_id is null").collect()] == ["one"]
    assert simhash.near_duplicate_groups(odd.limit(0), 3, 3).count() == 0


def test_each_group_keeps_a_row_whatever_its_ids(documents):
    texts = ["one", "Two  words", "three of them", "now four words here"]
    rows = [(None, t) for t in texts[:2] * 2] + [(3, t) for t in texts[2:] * 2] + [(None, texts[2]), (9, texts[3])]
    kept = simhash.one_per_group(documents(rows), 3, 3).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, texts[1]), (0, texts[0]), (3, texts[3]), (3, texts[2])]


def test_passages_match_a_plain_search(spark, documents):
    items = [(1, prose(25)), (2, prose(12)), (3, "Short, ITEM!"), (4, None), (5, ""), (6, " ".join(["ha"] * 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [prose(20) + " " + " ".join(items[0][1].split()[3:17]) + ". " + prose(5), "a short item b", items[1][1].upper(), "ha " * 40]
    texts += [" ".join(items[0][1].split()[:9]), None, "", LONG, LONG + " " + items[1][1]]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall(fold(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    found = decontamination.find_passages(documents(list(enumerate(texts))), benchmark)
    hits = F.col("benchmark_hits")
    got = {r[0]: tuple(r[1:]) for r in found.select("doc_id", hits["n_words"], decontamination.hit_words(hits), hits["items"]).collect()}
    for number, text in enumerate(texts):
        words, hit, named = word.findall(fold(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (key := tuple(words[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    named |= windows[key]
        assert got[number] == (len(words), len(hit), sorted(named))
    clean = decontamination.without_contaminated(documents(list(enumerate(texts))), benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == [4, 5, 6, 7]


def plain_spans(text):
    found = []
    rules = [
        ("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    for order, (kind, pattern, group, least) in enumerate(rules):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return ",".join(span for *_, span in sorted(found))


def test_secrets_match_a_plain_search(documents):
    """All credentials here are invented."""
    parts = ["password=", "Token : '", "secret=", "api_key=", "APIKEY:", "AKIA", "0123456789abcdef", "deadbeef", "A1B2C3D4E5F6G7", "🙂é ", " ", "=", ": ", "xyz123"]
    texts = [None, "", "token=secret: abcdefghijklmnop", LONG + " password=0123456789abcdef0"]
    texts += ["".join(PICK.choice(parts) for _ in range(PICK.randint(1, 14))) for _ in range(300)]
    table = documents(list(enumerate(texts)))
    found = secret_scan.find_secrets(table, secret_scan.BASE_RULES).select("doc_id", secret_scan.spans_text(secret_scan.BASE_RULES))
    assert {r[0]: r[1] for r in found.collect()} == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert secret_scan.find_secrets(table.limit(0)).count() == 0


def test_a_text_with_very_many_secrets(documents):
    """All credentials here are invented."""
    text = " ".join(f"token={i:016x} é" for i in range(150_000))
    found = secret_scan.find_secrets(documents([(1, text)]), secret_scan.BASE_RULES)
    assert found.select(secret_scan.spans_text(secret_scan.BASE_RULES)).first()[0] == plain_spans(text)


def test_trigram_queries_hold_only_mandatory_text():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [{"aki", "kia"}]
    assert secret_scan.trigram_query("[0-9a-f]{16,}") == []
    assert secret_scan.trigram_query("x?abcd|efg") in ([{"abc", "bcd"}, {"efg"}], [{"efg"}, {"abc", "bcd"}], [{"abc", "bcd"}, {"efg"}, {"xab"}])


def test_token_table_round_trip(spark, documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    parts = [" ", "  ", "\n", "a.", "B'", "'s", "é", "22", "!?", "　", "<|endoftext|>", "日本", "don't", "\r\n", "🙂", "", "word, "]
    texts = [None, "", " ", "   ", LONG] + ["".join(PICK.choice(parts) for _ in range(PICK.randint(0, 15))) for _ in range(400)]
    table = documents([*enumerate(texts), (7, texts[7])])
    folder = session.scratch_dir(spark, "token-test") + "/orc"
    token_files.write_token_table(table, folder, path)
    expected = [plain.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    read = token_files.read_token_table(spark, folder)
    assert {r["doc_id"]: r["token_ids"] for r in read.collect()} == dict(enumerate(expected))
    place = 0
    for row in sorted(token_files.token_positions(read).collect(), key=lambda r: (r["doc_id"], r["start"])):
        ids = expected[row["doc_id"]]
        assert (row["start"], row["n_tokens"]) == (place, len(ids))
        assert row["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        place += len(ids)


def test_quality_on_held_out_labels(spark, sf_medium, odd):
    documents = spark.read.parquet(os.path.join(sf_medium, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_medium, "labels.parquet"))
    model = quality.train(documents, quality.training_labels(labels))
    scored = quality.score_documents(documents, model).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in scored) >= 0.95 * len(scored)
    rows = quality.score_documents(odd, model).collect()
    assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert quality.keep_good(odd, model).columns == odd.columns
    unlabelled = quality.train(odd, labels.limit(0))
    assert quality.keep_good(odd, unlabelled).count() == len(ODD)


@pytest.mark.parametrize("seed", range(3))
def test_quality_threshold_is_chosen_on_all_labels(spark, documents, seed):
    # Made-up texts whose labels overlap in length.
    pick = random.Random(seed)
    texts = [prose(pick.randint(20, 80) if i % 2 else pick.randint(1, 50), pick) for i in range(2000)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(2000)], "doc_id long, quality int")
    model = quality.train(documents(list(enumerate(texts))), labels, sample_size=15)
    raw = np.array([np.dot(quality.text_features(t), model.weights) for t in texts])
    errors = lambda level: (raw[1::2] < level).mean() + (raw[::2] >= level).mean()
    assert errors(model.threshold) <= min(errors(level) for level in raw if raw.min() < level) + 0.005


def test_quality_threshold_keeps_to_one_run_of_best_steps(spark):
    # Two levels err equally little; between them lies a worse one.
    rows = [(0, 0.0)] * 3 + [(1, 4.0), (0, 6.0)] + [(1, 10.0)] * 3
    scored = spark.createDataFrame(rows, "quality int, raw double")
    level = quality.quantile_threshold(scored)
    assert 0 < level <= 4 or 6 < level <= 10


def test_starts_follow_the_file_where_ids_repeat(spark, documents):
    texts = ["a", "b c d", "e f", "g h i j k", ""]
    folder = session.scratch_dir(spark, "token-test") + "/orc"
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_table(documents([(5, text) for text in texts]).coalesce(1), folder, path)
    table = token_files.read_token_table(spark, folder).coalesce(1)
    sizes = [len(row["token_ids"]) for row in table.collect()]
    rows = sorted(token_files.token_positions(table).collect(), key=lambda row: row["start"])
    assert [row["n_tokens"] for row in rows] == sizes
    assert [row["start"] for row in rows] == [sum(sizes[:i]) for i in range(len(sizes))]
