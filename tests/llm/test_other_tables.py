"""URL judging, vector search and transcript parsing (all rows made up for the tests)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import top_k, transcripts, url_filter
from eventide.llm.url_filter import UrlRule


def test_urls_by_rule_and_classifier(spark):
    urls = {
        1: "https://lucky-casino.example.net/en/3?x=1", 2: "http://River.Museum.Example.NET/a#b", 3: None, 4: "no scheme/x",
        5: "http://a.example.org/es/1", 6: "http://badexample.org/es/1", 7: "http://x.org?q=/", 8: "https://Shop.COM/de/://x",
    }
    rules = (UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "com", "/de/"))
    pages = spark.createDataFrame([*urls.items(), (1, urls[1])], "page_id long, url string").withColumn("host", F.lit("x"))
    model = url_filter.train(url_filter.default_labels(spark))
    rows = url_filter.judge_urls(pages, model, rules).collect()
    got = {r["page_id"]: tuple(r)[1:5] for r in rows}
    assert len(rows) == 9
    assert got[1] == ("lucky-casino.example.net", "/en/3", None, "block")
    assert got[2] == ("river.museum.example.net", "/a", None, "allow")
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[5] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[6] == ("badexample.org", "/es/1", "org/", "allow")
    assert got[7][:3] == ("x.org", "", None)
    assert got[8] == ("shop.com", "/de/://x", "com/de/", "block")
    assert url_filter.judge_urls(pages.limit(0), model, rules).count() == 0


def test_top_k_matches_all_products(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(700, 12)) * draw.lognormal(size=(700, 1))
    vectors[300:330] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [1.0, None]), (1200, [math.nan] * 12), (1300, [math.inf] * 12), (1400, [0.5]), (1500, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    whole = {i: np.floor(1024 * np.array(v + [0.0] * (12 - len(v)))).astype(int) for i, v in rows + odd[4:]}
    expected = set()
    for query in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = top_k.top_k(table, F.col("vec_id") % 100 == 0)
    assert {tuple(r) for r in found.collect()} == expected
    assert top_k.top_k(table.where("vec_id = 100"), F.lit(True)).count() == 0
    assert top_k.top_k(table.limit(0), F.lit(True)).count() == 0


def test_top_k_beside_a_very_large_vector():
    draw = np.random.default_rng(6)
    vectors = draw.integers(-3000, 3000, (3000, 64))
    vectors[7, 3] = 2**38
    ids = np.arange(len(vectors))
    scores, found = top_k.best_in_shard(vectors, ids, vectors[:20], ids[:20], 10)
    for query in range(20):
        best = sorted((-int(vectors[query] @ v), i) for i, v in enumerate(vectors) if i != query)[:10]
        assert list(zip((-scores[query]).tolist(), found[query].tolist(), strict=True)) == best


def test_roles_come_back_without_some_markers(spark):
    names = {"user": "User: ", "assistant": "[AI] ", "system": "System: "}
    def talk(number, bare):
        turns = [("system", ["Be kind."])] * (number % 2) + [("user", ["How do I do this?"]), ("assistant", ["Like so. " * 12, "Then " + "go on. " * 20])] * 3
        lines = [(role, i == 0, text) for role, texts in turns for i, text in enumerate(texts)]
        return [
            (number, n, role, begins, (names[role] if begins and n not in bare else "") + text)
            for n, (role, begins, text) in enumerate(lines)
        ]

    shape = "conv_id long, line_no long, role string, begins boolean, text string"
    model = transcripts.train(spark.createDataFrame([row for i in range(40) for row in talk(i, {i % 7})], shape))
    lines = spark.createDataFrame(talk(100, {3}) + talk(101, {1, 4}) + [(102, 0, None, None, None), (103, None, None, None, "x")], shape)
    parsed = {(r["conv_id"], r["line_no"]): r["role"] for r in transcripts.parse_lines(lines, model).collect()}
    assert parsed.pop((102, 0)) in transcripts.ROLES
    assert parsed == {(r["conv_id"], r["line_no"]): r["role"] for r in lines.where("conv_id < 102").collect()}
    turns = transcripts.parse_transcripts(lines, model).where("conv_id = 100 and turn = 0").collect()
    assert turns[0]["rendered"] == "<|im_start|>user\nHow do I do this?<|im_end|>\n"
    assert transcripts.parse_transcripts(lines.limit(0), model).count() == 0


def test_long_turns_and_quoted_markers(spark, monkeypatch):
    # Made-up chat turns; an answer quotes lines that look like markers.
    answer = ["[AI] Look:", "Answer: 42", "A) Paris", *["x = 1"] * 37]
    talk = [("user", i == 0, t) for i, t in enumerate(["User: Why?", "Tell me."])] + [("assistant", i == 0, t) for i, t in enumerate(answer)]
    rows = [(1, n, *line) for n, line in enumerate(talk * 4)]
    lines = spark.createDataFrame(rows + [(None, *r[1:]) for r in rows], "conv_id long, line_no long, role string, begins boolean, text string")
    model = transcripts.train(lines.where("conv_id = 1"))
    whole = sorted(map(tuple, transcripts.parse_lines(lines, model).collect()), key=str)
    monkeypatch.setattr(transcripts, "STRETCH_LINES", 7)
    assert sorted(map(tuple, transcripts.parse_lines(lines, model).collect()), key=str) == whole
    turns = {r["turn"]: (r["role"], r["text"]) for r in transcripts.parse_transcripts(lines.where("conv_id = 1"), model).collect()}
    expected = {}
    for start in range(0, len(rows), len(talk)):
        expected |= {start: ("user", "Why?\nTell me."), start + 2: ("assistant", "\n".join(["Look:", *answer[1:]]))}
    assert turns == expected
