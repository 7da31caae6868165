"""The corpus pipeline over a small folder of tables with odd rows (all texts made up)."""

from __future__ import annotations

import random

import corpus_pipeline


def written(spark, folder, documents):
    """A folder with the tables that the pipeline reads."""
    pick = random.Random(3)
    passage = " ".join(f"passage{i}" for i in range(30))
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("one", passage), ("two", None), (None, " ".join(pick.choices("abcdef", k=12)))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return passage


def test_stages_follow_each_other_on_odd_rows(spark, documents, tmp_path):
    pick = random.Random(9)
    prose = lambda n: " ".join("".join(pick.choices("abdegiklmnoprstu", k=pick.randint(2, 8))) for _ in range(n))
    # Even documents are labelled bad: short and full of signs.  Odd ones are prose.
    texts = {i: prose(120) + "." if i % 2 else "!!! $$$ 11 " * 3 + prose(2) for i in range(40)}
    passage = written(spark, str(tmp_path / "rest"), documents([]))
    texts[41], texts[43] = texts[1], prose(60) + " " + passage
    rows = [*texts.items(), (None, prose(150)), (None, None), (45, None), (47, ""), (1, texts[1])]
    sources = [pick.choice(["a", "b", None]) for _ in rows]
    table = documents([(*row, source) for row, source in zip(rows, sources)])
    written(spark, str(tmp_path / "full"), table)

    docs, seen = table, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path / "full")).checkpoint()
        seen[name] = docs
    *kept, tokens = seen.values()
    assert all(stage.columns == table.columns for stage in kept)
    good, unique, clean, mixed = ([row["doc_id"] for row in stage.select("doc_id").collect()] for stage in kept)
    assert {i for i in good if i is not None and i < 40} == set(range(1, 40, 2))
    assert unique.count(1) == 1 and 41 not in unique and set(unique) >= set(range(3, 40, 2)) | {43, None}
    assert set(unique) - set(clean) == {43}
    assert set(mixed) <= set(clean)
    assert tokens.count() == len(mixed)
    assert corpus_pipeline.run(spark, str(tmp_path / "full")).count() == len(mixed)
    assert corpus_pipeline.run(spark, str(tmp_path / "rest")).count() == 0
