"""Sketch quantiles stay within their rank bound; the drain model matches numpy least squares."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from schedlens.plans import compare, idle, scheduling
from schedlens.sources.tables import load_traces


def _rank_ok(values: list[int], q: float, got: float, scale: float) -> bool:
    """True when ``got`` is a value whose 1-based ascending rank lies within 1 % of n of q·n."""
    n = len(values)
    lo, hi = max(1, math.ceil((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
    xs = sorted(values)
    return any(abs(xs[r - 1] / scale - got) <= 1e-12 * max(1.0, abs(got)) for r in range(lo, hi + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketch_quantiles_within_rank_bound(spark, data_dir, folder):
    t = load_traces(spark, os.path.join(data_dir, folder))
    periods = idle.sleep_periods(t).select("trace_id", "dur").toPandas()
    for r in idle.approx_idle_period_quantiles(t).collect():
        vals = periods.loc[periods.trace_id == r.trace_id, "dur"].tolist()
        assert r.idle_periods == len(vals)
        for q, got in ((0.5, r.p50_sec), (0.9, r.p90_sec), (0.99, r.p99_sec)):
            assert _rank_ok(vals, q, got, 1e9), (r.trace_id, q)
    pairs = scheduling.wakeup_pairs(t).select("trace_id", "latency_ns").toPandas()
    for r in scheduling.approx_wakeup_latency_quantiles(t).collect():
        vals = pairs.loc[pairs.trace_id == r.trace_id, "latency_ns"].tolist()
        assert r.pairs == len(vals)
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert _rank_ok(vals, q, got, 1e6), (r.trace_id, q)


def test_drain_model_matches_least_squares(spark):
    rng = np.random.default_rng(5)
    rows, cat = [], []
    # "fit": a noisy linear relation; "flat": idle share constant, so the fit is not unique;
    # "few": fewer than four traces, so no row.
    for k in range(12):
        mhz, idle_pct = float(rng.uniform(300, 2000)), float(rng.uniform(10, 95))
        rows.append((f"a{k}", 5.0 + 0.7 * mhz - 3.0 * idle_pct + float(rng.normal(0, 4)), mhz, idle_pct))
        cat.append((f"a{k}", "fit", "cfs"))
    for k in range(5):
        rows.append((f"b{k}", float(rng.uniform(0, 100)), float(rng.uniform(300, 2000)), 50.0))
        cat.append((f"b{k}", "flat", "cfs"))
    for k in range(3):
        rows.append((f"c{k}", 1.0 + k, 100.0 * k, 10.0 * k * k))
        cat.append((f"c{k}", "few", "eevdf"))
    rows.append(("a_null", None, 900.0, 40.0))
    cat.append(("a_null", "fit", "cfs"))
    measures = spark.createDataFrame(rows, "trace_id string, drain_uah_per_hour double, power_mhz double, "
                                           "idle_pct double")
    catalog = spark.createDataFrame(cat, "trace_id string, workload string, variant string")
    got = {r.workload: r for r in compare.battery_drain_model(measures, catalog).collect()}
    assert set(got) == {"fit", "flat"}

    fit = [r for r in rows if r[0].startswith("a") and r[1] is not None]
    y = np.array([r[1] for r in fit])
    x = np.column_stack([np.ones(len(fit)), [r[2] for r in fit], [r[3] for r in fit]])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - np.sum((y - x @ beta) ** 2) / np.sum((y - y.mean()) ** 2)
    g = got["fit"]
    assert g.n == 12
    for a, b in ((g.intercept, beta[0]), (g.coef_mhz, beta[1]), (g.coef_idle, beta[2]), (g.r2, r2)):
        assert math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    assert (got["flat"].coef_mhz, got["flat"].coef_idle, got["flat"].intercept) == (None, None, None)
