"""Fixtures of the corpus tests; all texts are made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, source), with clashing extra columns."""

    def build(rows, kinds="size int, taken int, fingerprint string, start long, rule string, document string"):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), *[None] * len(kinds.split(","))) for r in rows]
        return spark.createDataFrame(full, f"{DOCUMENTS}, {kinds}").repartition(3)

    return build
