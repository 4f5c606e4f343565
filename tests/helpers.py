"""Comparison helpers for query results."""

from __future__ import annotations

import math

import pandas as pd


def sorted_frame(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    return df.sort_values(key, kind="mergesort").reset_index(drop=True)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str],
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, same keys, and equal values (floats within tolerance, NULLs equal)."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    got, want = sorted_frame(got, key), sorted_frame(want, key)
    assert len(got) == len(want), (len(got), len(want))
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), want[col].tolist())):
            a_null = a is None or bool(pd.isna(a))
            b_null = b is None or bool(pd.isna(b))
            if a_null or b_null:
                assert a_null and b_null, (col, i, got.loc[i, key].tolist(), a, b)
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), \
                    (col, got.loc[i, key].tolist(), a, b)
            else:
                assert a == b, (col, got.loc[i, key].tolist(), a, b)
