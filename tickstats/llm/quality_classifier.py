"""Document quality by a regularised quadratic discriminant over text statistics.

Each class has a mean and a covariance of transformed document statistics. The
covariance is shrunk towards its diagonal, so it can be inverted however few
rows are labelled. The score compares the two Gaussian log-densities, each a
Mahalanobis distance by the inverse Cholesky factor plus the log-determinant.
The factors are computed once, on the driver, from grouped sums of the labelled
rows; scoring is a per-row expression with them as constants.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.word_hashes import shingle_hashes, text_slices, word_hashes
from tickstats.session import shared_dir
from tickstats.sources.tables import read_table

STATISTICS = ["log_words", "word_length", "upper", "symbol", "mark", "digit", "distinct_words", "doubled_words", "distinct_runs",
              "line_words"]
SHRINKAGE = 0.05
_CLASS = np.zeros((256, 5), np.int64)
_CLASS[65:91, 0] = 1
_CLASS[[ord(c) for c in "#*$%&|<>"], 1] = 1
_CLASS[[ord(c) for c in "!?"], 2] = 1
_CLASS[48:58, 3] = 1
_CLASS[10, 4] = 1


def _statistics(data: np.ndarray, words: np.ndarray) -> list[float]:
    n = len(words)
    upper, symbol, mark, digit, lines = np.bincount(data, minlength=256) @ _CLASS
    share = lambda k: np.log((k + 0.05) / (1.05 - k))  # a logit that stays finite at 0 and 1
    size = max(1, len(data))
    runs = shingle_hashes(words, 3)
    doubled = np.count_nonzero(words[1:] == words[:-1]) / max(1, n - 1)
    return [np.log1p(n), np.log1p(size / max(1, n)), share(upper / size), share(min(1.0, symbol / max(1, n) / 4)),
            share(min(1.0, mark / max(1, n) / 4)), share(digit / size), share(len(np.unique(words)) / max(1, n)), share(doubled),
            share(len(np.unique(runs)) / max(1, len(runs))), np.log1p(n / (lines + 1))]


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the transformed statistics of every whole text; a null text counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                words, at = word_hashes(data, bounds)
                found = np.array([_statistics(data[bounds[i]:bounds[i + 1]], words[at[i]:at[i + 1]]) for i in range(len(bounds) - 1)], float)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), *(pa.array(c) for c in found.T)],
                                                 ["id", *STATISTICS])
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column)).mapInArrow(
        measure, "id long, " + ", ".join(f"{c} double" for c in STATISTICS)).withColumnRenamed("id", id_column)


@dataclass
class QuadraticDiscriminant:
    """Means, inverse Cholesky factors and log-densities' constants of the two classes."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self) -> Column:
        """Probability of class 1 from the columns in STATISTICS."""
        density = []
        for mean, factor, constant in zip(self.means, self.factors, self.constants):
            centred = [F.col(c) - float(m) for c, m in zip(STATISTICS, mean)]
            parts = [sum((float(w) * x for w, x in zip(row[:k + 1], centred)), F.lit(0.0)) for k, row in enumerate(factor)]
            density.append(float(constant) - 0.5 * sum((p * p for p in parts), F.lit(0.0)))
        return 1 / (1 + F.exp(F.least(F.lit(700.0), density[0] - density[1])))


def fit_discriminant(labelled: DataFrame, label_column: str = "quality", shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Fits both classes from sums over all labelled rows (labels 0 and 1; others are left out).

    A class without rows takes the other's mean and covariance, so scores fall
    back to the share of the classes; without any labels the score is 0.5.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = [F.sum(c) for c in STATISTICS] + [F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs]
    rows = {row[0]: row[1:] for row in labelled.where(F.col(label_column).isin(0, 1)).groupBy(F.col(label_column).cast("int"))
            .agg(F.count("*"), *sums).collect()}
    counts = np.array([rows[k][0] if k in rows else 0 for k in (0, 1)], float)
    means, covariances = np.zeros((2, d)), np.stack([np.eye(d)] * 2)
    for k in rows:
        n, first, second = rows[k][0], np.array(rows[k][1:d + 1]), np.zeros((d, d))
        for (i, j), value in zip(pairs, rows[k][d + 1:]):
            second[i, j] = second[j, i] = value
        means[k] = first / n
        covariances[k] = second / n - np.outer(means[k], means[k])
    for k in (0, 1):
        if k not in rows and 1 - k in rows:
            means[k], covariances[k] = means[1 - k], covariances[1 - k]
    shrunk = [(1 - shrinkage) * c + shrinkage * np.diag(np.diag(c)) + 1e-3 * np.eye(d) for c in covariances]
    cholesky = [np.linalg.cholesky(c) for c in shrunk]
    constants = np.log((counts + 1) / (counts.sum() + 2)) - [np.log(np.diag(c)).sum() for c in cholesky]
    return QuadraticDiscriminant(means, np.stack([np.linalg.inv(c) for c in cholesky]), constants)


def score_quality(docs: DataFrame, labels: DataFrame, cutoff: float = 0.3) -> DataFrame:
    """One row per row of `docs` (doc_id, text): `held_out`, `score`, `predicted`.

    Only labels of documents whose `crc32(doc_id) mod 5` is not 0 are learnt
    from; the others are held out to measure the classifier. A null id is never
    learnt from. `predicted` is 1 from a score of `cutoff` up.
    """
    shared_dir(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    measured = text_statistics(docs).withColumn("held_out", held_out).checkpoint()
    model = fit_discriminant(measured.where(~F.col("held_out")).join(labels.select("doc_id", "quality"), "doc_id"))
    return (measured.select("doc_id", "held_out", model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= cutoff).cast("int")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be of good quality, as the labelled ones teach it."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
