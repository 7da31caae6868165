"""Score document quality by pairwise ranking.

A Bradley-Terry model learns from preference pairs: of a good and a bad
document, the good one should score higher.  The score is linear in a few text
features, fitted by logistic loss on feature differences.  A quantile of the
scores then separates documents to keep from documents to reject.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import session
from eventide.llm.sampling import hash_sample

# The score at which a document is still kept.
KEEP_FROM = 0.3
# Steps of the score histogram from which the threshold is chosen.
HISTOGRAM_STEPS = 10_000

_KINDS = np.full(256, 4)
_KINDS[list(b"abcdefghijklmnopqrstuvwxyz") + list(range(128, 256))] = 0
_KINDS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
_KINDS[list(b"0123456789")] = 2
_KINDS[list(b" \t\n\r\x0b\f.,")] = 3


def text_features(text: str | None) -> list[float]:
    """Length, character mix and repetition of one text; a null text counts as empty."""
    data = (text or "").encode()
    counts = np.bincount(_KINDS, weights=np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=5)
    letters, total = counts[0] + counts[1], max(len(data), 1)
    words = data.split()
    n_words = max(len(words), 1)
    lines = data.split(b"\n")
    return [
        math.log1p(len(words)),
        counts[1] / max(letters, 1),
        counts[2] / total,
        counts[4] / total,
        math.sqrt(counts[4] / n_words),
        # Distinct words grow roughly as a power of the length, so compare on that scale.
        math.log1p(len(set(words))) / math.log1p(n_words),
        math.log1p(total / n_words),
        len(set(lines)) / len(lines),
    ]


def features(text: pd.Series) -> pd.Series:
    return text.map(text_features, na_action=None)


def feature_column(text: Column) -> Column:
    return F.pandas_udf(features, "array<double>")(text)


def raw_score(values: Column, weights: tuple[float, ...]) -> Column:
    products = F.zip_with(values, F.lit(list(weights)), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda a, b: a + b)


@dataclass(frozen=True)
class QualityModel:
    """Weights per feature and the raw score at the chosen quantile."""

    weights: tuple[float, ...]
    threshold: float

    def score(self, values: Column) -> Column:
        """Score from 0 to 1; exactly ``KEEP_FROM`` at the threshold."""
        shift = math.log(KEEP_FROM / (1 - KEEP_FROM)) - self.threshold
        return 1 / (1 + F.exp(-(raw_score(values, self.weights) + F.lit(shift))))


def fit_pairs(good: np.ndarray, bad: np.ndarray, pairs: int = 100_000, penalty: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Bradley-Terry weights by Newton steps on the logistic loss of ``good - bad``."""
    draw = np.random.default_rng(7)
    better, worse = good[draw.integers(len(good), size=pairs)], bad[draw.integers(len(bad), size=pairs)]
    spread = np.concatenate([good, bad]).std(axis=0)
    spread[spread == 0] = 1.0
    gaps = (better - worse) / spread
    weights = np.zeros(gaps.shape[1])
    for _ in range(steps):
        doubt = 1 / (1 + np.exp(np.clip(gaps @ weights, -500, 500)))
        slope = penalty * weights - gaps.T @ doubt / pairs
        bend = (gaps * (doubt * (1 - doubt))[:, None]).T @ gaps / pairs + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights / spread


def quantile_threshold(scored: DataFrame) -> float:
    """The quantile of all scores that errs least, both labels weighing the same.

    ``scored`` has ``quality`` and ``raw``, with both labels present.  Scores are counted in
    equal steps from the lowest to the highest.
    """
    low, high = scored.agg(F.min("raw"), F.max("raw")).head()
    width = (high - low) / HISTOGRAM_STEPS or 1.0
    counts = np.zeros((2, HISTOGRAM_STEPS + 1))
    for row in scored.groupBy("quality", F.floor((F.col("raw") - low) / width).cast("int").alias("step")).count().collect():
        counts[row["quality"], row["step"]] = row["count"]
    # Shares of either label below each step.
    bad, good = np.cumsum(counts, axis=1) - counts
    errors = good / counts[1].sum() + 1 - bad / counts[0].sum()
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    # No score lies within an unbroken run of best steps; stay in the middle of the widest.
    widest = max(np.split(best, np.flatnonzero(np.diff(best) > 1) + 1), key=len)
    return float(low + width * (widest[0] + widest[-1]) / 2)


def train(documents: DataFrame, labels: DataFrame, sample_size: int = 10_000) -> QualityModel:
    """Fit on at most ``sample_size`` labelled documents of either label; choose the threshold on all of them.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  The sample is
    the same on every run; only its features and a score histogram reach the
    driver.  Without both labels there is nothing to rank and every document is kept.
    """
    session.ship_package(documents.sparkSession)
    usable = labels.where("doc_id is not null").select(F.col("doc_id").alias("labelled_id"), "quality")
    good, bad = (hash_sample(usable.where(F.col("quality") == q), "labelled_id", sample_size) for q in (1, 0))
    sample = good.unionByName(bad)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
        .select("quality", feature_column(F.col("text")).alias("features"))
        .collect()
    )
    good = np.array([r["features"] for r in rows if r["quality"] == 1])
    bad = np.array([r["features"] for r in rows if r["quality"] == 0])
    if not len(good) or not len(bad):
        return QualityModel((0.0,) * len(text_features("")), -1.0)
    weights = tuple(fit_pairs(good, bad).tolist())
    session.checkpoint_dir(documents.sparkSession)
    scored = (
        documents.select("doc_id", raw_score(feature_column(F.col("text")), weights).alias("raw"))
        .join(usable.where(F.col("quality").isin(0, 1)), F.col("doc_id") == F.col("labelled_id"))
        .select("quality", "raw")
    )
    return QualityModel(weights, quantile_threshold(scored.checkpoint()))


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from: a fifth of the documents, by a checksum of their id, is held out."""
    return labels.where(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Every document's score and whether it passes; empty and null texts are scored too."""
    session.ship_package(documents.sparkSession)
    score = model.score(feature_column(F.col("text")))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int")
    )


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Documents that pass, all columns unchanged."""
    session.ship_package(documents.sparkSession)
    return (
        documents.select(F.struct("*").alias("document"), feature_column(F.col("text")).alias("features"))
        .where(model.score(F.col("features")) >= KEEP_FROM)
        .select("document.*")
    )
