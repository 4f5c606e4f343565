"""Significance of a difference between two means."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function, evaluated forwards until it settles."""
    c = np.ones_like(x)
    d = 1 / (1 - (a + b) * x / (a + 1))
    value, m = d.copy(), 0
    while True:
        m += 1
        change = np.ones_like(x)
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 / (1 + term * d)
            c = 1 + term / c
            change = c * d
            value *= change
        if not (np.abs(change - 1) > 4e-15).any():
            return value


def student_tails(t_squared: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Probability that Student's t with ``df`` degrees of freedom lies at least this far from 0."""
    a, b = df / 2, np.full_like(df, 0.5)
    ratio = t_squared / df
    x, rest = 1 / (1 + ratio), ratio / (1 + ratio)
    beta = np.array([math.lgamma(v) + math.lgamma(0.5) - math.lgamma(v + 0.5) for v in a])
    with np.errstate(divide="ignore"):
        front = np.exp(-a * np.log1p(ratio) + b * np.log(rest) - beta)
    # The fraction settles quickly on one side only; the other side is its complement.
    far = x < (a + 1) / (a + 2.5)
    p, q = np.where(far, a, b), np.where(far, b, a)
    tail = front * _beta_fraction(p, q, np.where(far, x, rest)) / p
    return np.clip(np.where(far, tail, 1 - tail), 0, 1)


def welch_p_value(mean: Column, variance: Column, n: Column, mean2: Column, variance2: Column, n2: Column) -> Column:
    """Two-sided p-value of Welch's t-test for equal means; NULL if neither side varies or one has under two values."""
    @F.pandas_udf("double")
    def tails(t_squared: pd.Series, df: pd.Series) -> pd.Series:
        return pd.Series(student_tails(t_squared.to_numpy(float), df.to_numpy(float)))

    error, error2 = F.try_divide(variance, n), F.try_divide(variance2, n2)
    both = F.when((n >= 2) & (n2 >= 2) & (error + error2 > 0), error + error2)
    # Shares of the error, not its squares, so that neither very small nor very large values overflow.
    share = error / both
    df = 1 / (F.try_divide(share * share, n - 1) + F.try_divide((1 - share) * (1 - share), n2 - 1))
    distance = (mean - mean2) / F.sqrt(both)
    return F.when(both.isNotNull(), tails(distance * distance, df))
