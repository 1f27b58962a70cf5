"""Quality scores by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log1p, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from equiframe.llm.rows import without
from equiframe.session import materialize

STATISTICS = (
    "log_words", "log_word_length", "word_length_spread", "distinct_words", "log_line_words", "distinct_lines",
    "top_word", "digits", "capitals", "sentence_marks", "other_marks", "repeated_marks", "longest_word",
)
SENTENCE_MARKS = np.frombuffer(b".,;:?'\"-()", dtype=np.uint8)
CHARACTER = np.arange(256)
IS_MARK = (CHARACTER > 32) & (CHARACTER < 127) & ~np.isin(CHARACTER, np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", dtype=np.uint8))
# Shares are taken as if every text had so many more ordinary characters, words
# and lines, so that one phone number does not dominate a very short text.
MORE_CHARACTERS, MORE_WORDS, MORE_LINES = 100, 20, 3


def text_statistics(text: str | None) -> list[float]:
    """Transformed statistics of one whole text; logs and square roots bring them closer to normal."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    repeats = Counter(words)
    lines = text.split("\n")
    same = data[1:][data[1:] == data[:-1]]
    n, characters = len(words), int(lengths.sum())
    sentence, marks = int(counts[SENTENCE_MARKS].sum()), int(counts[IS_MARK].sum())
    share = 1 / (characters + MORE_CHARACTERS)
    spread = sqrt(max(int(lengths @ lengths) / n - (characters / n) ** 2, 0))
    return [
        log1p(n), log(characters / n), log1p(spread), sqrt((len(repeats) + MORE_WORDS) / (n + MORE_WORDS)),
        log1p(n / len(lines)), sqrt((len(set(lines)) + MORE_LINES) / (len(lines) + MORE_LINES)),
        sqrt(max(repeats.values()) / (n + MORE_WORDS)), sqrt(int(counts[48:58].sum()) * share),
        sqrt(int(counts[65:91].sum()) * share), sqrt(sentence * share), sqrt((marks - sentence) * share),
        sqrt(int(IS_MARK[same].sum()) * share), log1p(int(lengths.max())),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


def _partial_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task and label: count, sums and sums of products, as one vector."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for label, part in batch.groupby("label"):
            x = np.stack(part["statistics"].to_numpy())
            totals[label] = totals.get(label, 0) + np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])
    for label, moments in totals.items():
        yield pd.DataFrame({"label": [label], "moments": [moments]})


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussian classes. ``whitenings`` are inverse Cholesky factors of the shrunk covariances, computed once."""

    log_priors: np.ndarray
    means: np.ndarray
    whitenings: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1: log densities differ by Mahalanobis distances and log determinants."""
        logs = []
        for log_prior, mean, whitening in zip(self.log_priors, self.means, self.whitenings, strict=True):
            distance = np.square((x - mean) @ whitening.T).sum(1)
            logs.append(log_prior + np.log(np.diag(whitening)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(labelled: DataFrame, shrinkage: float = 0.6, ridge: float = 1e-2) -> QuadraticDiscriminant | None:
    """Fit on all rows of ``label, statistics``; ``None`` where a class has no rows.

    Each class covariance is drawn towards the pooled covariance by
    ``shrinkage``, and every variance gets ``ridge`` of its pooled size on top,
    so constant statistics and tiny classes stay invertible. The driver receives
    only the class moments, whose size depends on the number of statistics.
    """
    d = len(STATISTICS)
    parts = labelled.mapInPandas(_partial_moments, "label int, moments array<double>")
    sums = parts.select("label", F.posexplode("moments")).groupBy("label", "pos").agg(F.sum("col").alias("value")).collect()
    moments = {label: np.zeros(1 + d + d * d) for label in (0, 1)}
    for row in sums:
        moments[row["label"]][row["pos"]] = row["value"]
    counts = np.array([moments[label][0] for label in (0, 1)])
    if not counts.all():
        return None
    means = np.array([moments[label][1:d + 1] / moments[label][0] for label in (0, 1)])
    spreads = [moments[k][d + 1:].reshape(d, d) / counts[k] - np.outer(means[k], means[k]) for k in (0, 1)]
    pooled = (counts[0] * spreads[0] + counts[1] * spreads[1]) / counts.sum()
    floor = np.diag(ridge * np.diag(pooled) + 1e-9)
    factors = [np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * pooled + floor) for spread in spreads]
    return QuadraticDiscriminant(np.log(counts / counts.sum()), means, np.array([np.linalg.inv(f) for f in factors]))


def label_statistics(docs: DataFrame, labels: DataFrame, row_id: str = "doc_id") -> DataFrame:
    """``label, statistics`` of every labelled document; rows with other or no labels are left out."""
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col(row_id).alias("_id"), F.col("quality").cast("int").alias("label"))
    return docs.join(known, F.col(row_id) == F.col("_id")).select("label", "statistics")


def quality_score(model: QuadraticDiscriminant | None, statistics: Column) -> Column:
    """Score column from a statistics column; 0.5 everywhere without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf(DoubleType())
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows.to_numpy()))) if len(rows) else pd.Series(dtype="float64")

    return score(statistics)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column | None = None,
                  text: str = "text", row_id: str = "doc_id", shrinkage: float = 0.6) -> DataFrame:
    """Every document's id with ``held_out, score, predicted``.

    Learns from all labelled rows for which ``held_out`` is false, and scores
    whole texts by their statistics alone. Null and empty texts have statistics
    of 0 and are scored like others. Repeated rows get equal scores, a document
    with several labels counts once for each, and without labels of both kinds
    all scores are 0.5. An empty table gives an empty result.
    """
    held_out = F.lit(False) if held_out is None else held_out
    described = docs.select(row_id, F.coalesce(held_out, F.lit(False)).alias("held_out"), statistics_of(F.col(text)).alias("statistics"))
    described = materialize(described, "quality-statistics")
    model = fit_discriminant(label_statistics(described.where("not held_out"), labels, row_id), shrinkage)
    scored = described.select(row_id, "held_out", quality_score(model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text", row_id: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns; texts are not shuffled."""
    described = materialize(docs.select(row_id, statistics_of(F.col(text)).alias("statistics")), "quality-statistics")
    model = fit_discriminant(label_statistics(described, labels, row_id))
    scored = without(docs, "_score").withColumn("_score", quality_score(model, statistics_of(F.col(text))))
    return scored.where(F.col("_score") >= threshold).drop("_score")
