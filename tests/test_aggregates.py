"""Exact distributed percentiles and exact weighted sums against numpy and Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import types as T

from schedlens.operators.aggregates import exact_percentiles, weighted_totals


@pytest.mark.parametrize("materialize", [False, True])
def test_exact_percentiles_match_numpy(spark, materialize):
    rnd = random.Random(3)
    rows = [("hot", rnd.randrange(-10**12, 10**12)) for _ in range(3000)]
    rows += [("small", v) for v in (5, 5, 5, 9)]
    rows += [("one", 42)]
    rows += [("wide", v) for v in (-(2**62), 0, 2**62, 17, 17)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    ps = (0.0, 0.5, 0.9, 0.99, 1.0)
    # extra columns are dropped by the materialized copy and must not matter
    df = df.withColumn("note", df.g)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", ps, materialize=materialize).collect()}
    for g in ("hot", "small", "one", "wide"):
        ints = sorted(v for k, v in rows if k == g)
        for p, name in zip(ps, ("p0", "p50", "p90", "p99", "p100")):
            h = (len(ints) - 1) * p
            lo, hi = ints[int(np.floor(h))], ints[int(np.ceil(h))]
            want = lo + (h - np.floor(h)) * (hi - lo)
            assert abs(getattr(got[g], name) - want) <= 1e-6 * max(1.0, abs(want)), (g, p)


def test_weighted_totals_exact_for_long_traces(spark):
    # kHz x ns products pass 2^63 for hours of CPU time; the sum must stay exact
    khz, dur = 2_850_000, 3_600 * 10**9
    rows = [("t", khz, dur)] * 8 + [("t", 300_000, 7)]
    schema = T.StructType([T.StructField("trace_id", T.StringType()),
                           T.StructField("freq", T.LongType()), T.StructField("dur", T.LongType())])
    (r,) = weighted_totals(spark.createDataFrame(rows, schema), ["trace_id"], "freq").collect()
    assert r.vd == float(8 * khz * dur + 300_000 * 7)
    assert r.d == 8 * dur + 7
    assert (r.vmin, r.vmax) == (300_000, khz)
