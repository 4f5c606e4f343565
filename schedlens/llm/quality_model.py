"""Document quality by a regularised quadratic discriminant.

Every document becomes a short vector of transformed text statistics.  Each class has
its own mean and covariance, shrunk towards the pooled diagonal; a document's score is
the difference of the two Gaussian log densities, taken from Mahalanobis distances with
the Cholesky factors computed once, as a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.common import documents, fold, keep, labels, require

STATISTICS = (
    "log_words", "mean_word", "long_words", "distinct_words", "top_word", "adjacent_repeats", "upper", "digits",
    "symbols", "bars", "exclamations", "stops", "log_lines", "words_per_line", "repeated_lines",
)
_UPPER, _DIGITS = np.arange(65, 91), np.arange(48, 58)
_SYMBOLS, _STOPS = np.frombuffer(b"#*$%&<>@^~=+\\{}[]_/", np.uint8), np.frombuffer(b".,;:", np.uint8)
_PIECE = 1 << 24


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text; an empty or NULL text gives fixed values."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    seen = np.zeros(256)
    for at in range(0, len(raw), _PIECE):
        seen += np.bincount(raw[at:at + _PIECE], minlength=256)
    words = text.split()
    n, size = len(words), max(1.0, len(raw))
    lines = [x for x in text.split("\n") if x.strip()]
    counts = Counter(words)
    share = lambda codes: float(np.sqrt(seen[codes].sum() / size))
    some = max(1, n)
    return [
        float(np.log1p(n)), float(np.log1p(size / some)), float(np.sqrt(sum(len(w) > 14 for w in words) / some)),
        len(counts) / some if n else 1.0, float(np.sqrt(max(counts.values(), default=0) / some)),
        float(np.sqrt(sum(map(eq, words, words[1:])) / some)), share(_UPPER), share(_DIGITS), share(_SYMBOLS),
        share([124]), share([33]), share(_STOPS), float(np.log1p(len(lines))), float(np.log1p(n / max(1, len(lines)))),
        1.0 - len(set(lines)) / max(1, len(lines)),
    ]


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, x``: the statistics of every whole text, one row per input row."""
    require(docs, [doc_id, text])

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([statistics(t) for t in batch])

    return docs.select(F.col(doc_id).alias("doc_id"), measured(F.col(text)).alias("x"))


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior minus half the log determinant, mean and inverse Cholesky factor."""

    scale: np.ndarray
    constants: tuple[float, float]
    means: tuple[np.ndarray, np.ndarray]
    whiteners: tuple[np.ndarray, np.ndarray]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        x = x / self.scale
        logs = [c - 0.5 * np.square((x - m) @ w.T).sum(1)
                for c, m, w in zip(self.constants, self.means, self.whiteners)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def _moments(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of 1, x and x xT by class, flattened to ``label, k, value`` rows."""
    total: dict[int, np.ndarray] = {}
    for part in rows:
        for label, own in part.groupby("label"):
            x = np.column_stack([np.ones(len(own)), np.stack(own["x"].to_numpy())])
            total[label] = total.get(label, 0) + x.T @ x
    for label, m in total.items():
        yield pd.DataFrame({"label": int(label), "k": np.arange(m.size), "value": m.ravel()})


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit on all rows of ``labelled`` (``x``, ``label`` 0 or 1).

    Only sums over the rows reach the driver: 2 x 256 numbers, whatever the input.  A
    class without rows counts as one row at the overall mean.
    """
    sums = (labelled.select("label", "x").mapInPandas(_moments, "label int, k int, value double")
            .groupBy("label", "k").agg(F.sum("value").alias("value")).toPandas())
    d = len(STATISTICS)
    moments = {}
    for label in (0, 1):
        own = sums[sums["label"] == label].sort_values("k")["value"].to_numpy()
        moments[label] = own.reshape(d + 1, d + 1) if len(own) else np.zeros((d + 1, d + 1))
    pooled = moments[0] + moments[1]
    n = max(1.0, pooled[0, 0])
    centre = pooled[0, 1:] / n
    spread = np.sqrt(np.maximum(np.diag(pooled)[1:] / n - centre**2, 1e-6))
    constants, means, whiteners = [], [], []
    for label in (0, 1):
        m = moments[label]
        own = max(1.0, m[0, 0])
        mean = m[0, 1:] / own if m[0, 0] else centre
        cov = (m[1:, 1:] / own - np.outer(mean, mean) if m[0, 0] else np.zeros((d, d))) / np.outer(spread, spread)
        cov = (1 - shrinkage) * cov + shrinkage * np.eye(d)
        factor = np.linalg.cholesky(cov)
        constants.append(float(np.log(own / n) - np.log(np.diag(factor)).sum()))
        means.append(mean / spread)
        whiteners.append(np.linalg.inv(factor))
    return Discriminant(spread, tuple(constants), tuple(means), tuple(whiteners))


def score(statistics_: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score, predicted`` for rows of :func:`document_statistics`."""

    @F.pandas_udf("double")
    def probability(x: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.stack(x.to_numpy())) if len(x) else [], dtype="float64")

    return statistics_.select("doc_id", probability("x").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, sf_dir: str, held_out: int = 1, folds: int = 3) -> DataFrame:
    """Quality of every document; documents of fold ``held_out`` take no part in the fit."""
    return _scored(documents(spark, sf_dir), labels(spark, sf_dir, "quality"), held_out, folds)


def _scored(docs: DataFrame, marked: DataFrame, held_out: int, folds: int) -> DataFrame:
    x = keep(document_statistics(docs), "statistics")
    out = fold("doc_id", folds) == held_out
    model = fit(x.filter(~out).join(marked, "doc_id"))
    return score(x, model).select("doc_id", F.coalesce(out, F.lit(False)).alias("held_out"), "score", "predicted")
