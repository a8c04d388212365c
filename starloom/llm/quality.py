"""Document quality by regularised quadratic discriminant analysis.

A text becomes a short vector of transformed statistics. Each class gets a mean
and a covariance, shrunk towards its diagonal; a text scores by the difference
of the two Gaussian log densities, whose Mahalanobis distances use Cholesky
factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import in_small_batches

# Classes of bytes that are counted: each group of characters is one class.
# Lower-case letters and all other bytes are the rest.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"-()",
    b"!",
    b"#$%&*+=@^~_",
    b"|<>{}[]\\/`",
)
CLASS_OF_BYTE = np.zeros(256, np.intp)
for _number, _characters in enumerate(BYTE_CLASSES, 1):
    CLASS_OF_BYTE[list(_characters)] = _number
SHRINKAGE = 0.02
# Keeps the densities proper where a statistic never varies.
LEAST_VARIANCE = 1e-3


def statistics(text: bytes | None) -> np.ndarray:
    """Transformed statistics of a UTF-8 text; a null text counts as empty."""
    text = text or b""
    words = text.split()
    n_words, n_bytes = len(words), len(text)
    counts = np.zeros(len(BYTE_CLASSES) + 1)
    for at in range(0, n_bytes, 1 << 20):
        piece = np.frombuffer(text, np.uint8, min(1 << 20, n_bytes - at), at)
        counts += np.bincount(CLASS_OF_BYTE[piece], minlength=len(counts))
    shares = np.log((counts[1:] + 0.5) / (n_bytes + 20))
    return np.array(
        [
            *shares,
            np.log1p(n_words),
            np.log((n_bytes + 1) / (n_words + 1)),
            np.sqrt(len(set(words)) / max(n_words, 1)),
            np.log((text.count(b"\n") + 2) / (n_words + 10)),
        ]
    )


N_STATISTICS = len(BYTE_CLASSES) + 4


@dataclass
class QuadraticDiscriminant:
    """Class means, inverse Cholesky factors of the class covariances, and log
    weights (prior over root determinant), for the classes 0 and 1."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float = SHRINKAGE):
        """From the number, sum and sum of outer products of each class's rows.

        A class without rows takes the moments of the other one; with no rows
        at all every text scores one half."""
        size = sums.shape[1]
        seen = counts > 0
        pooled_n = max(counts.sum(), 1)
        means = np.where(seen[:, None], sums / np.maximum(counts, 1)[:, None], sums.sum(axis=0) / pooled_n)
        second = np.where(
            seen[:, None, None], squares / np.maximum(counts, 1)[:, None, None], squares.sum(axis=0) / pooled_n
        )
        covariances = second - means[:, :, None] * means[:, None, :]
        spreads = np.eye(size) * covariances
        covariances = (1 - shrinkage) * covariances + shrinkage * spreads + LEAST_VARIANCE * np.eye(size)
        factors = np.linalg.cholesky(covariances)
        priors = np.log((counts + 1) / (counts.sum() + 2))
        offsets = priors - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, np.linalg.inv(factors), offsets)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        away = np.einsum("cij,ncj->nci", self.whiteners, rows[:, None, :] - self.means)
        density = self.offsets - 0.5 * (away**2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -500, 500)))


def fit(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> QuadraticDiscriminant:
    """Learn from the rows of `texts` that `labels` marks 0 or 1, all of them.

    Spark adds up the moments of each class, so only two rows reach the driver. Rows with a null id or label are left
    out; an id labelled or delivered several times counts each time.
    """

    @F.pandas_udf("array<double>")
    def measure(column: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in column])

    marked = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    measured = in_small_batches(texts).select(F.col(id_col).alias("id"), measure(F.col(text_col).cast("binary")).alias("measured"))
    size = N_STATISTICS
    x = [F.col("measured")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    moments = [F.count("*"), *(F.sum(value) for value in x), *(F.sum(x[i] * x[j]) for i, j in pairs)]
    rows = measured.join(marked, "id").groupBy("label").agg(*(m.alias(f"m{i}") for i, m in enumerate(moments))).collect()
    counts, sums, squares = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for label, count, *totals in rows:
        counts[label], sums[label] = count, totals[:size]
        for (i, j), total in zip(pairs, totals[size:]):
            squares[label, i, j] = squares[label, j, i] = total
    return QuadraticDiscriminant.from_moments(counts, sums, squares)


def quality_score(model: QuadraticDiscriminant, text: Column) -> Column:
    """A text's probability of being of good quality, 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([statistics(t) for t in texts])) if len(texts) else [], dtype="float64")

    return score(text.cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth, by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
