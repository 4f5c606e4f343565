"""Variant comparison on small measured tables, and analysts' SQL files."""

from __future__ import annotations

import os

import pytest
from golden import golden_trace
from pyspark.errors import AnalysisException

from schedlens.plans import compare
from schedlens.sources.tables import run_sql


def _measured(spark, rows):
    """One run per variant: ``variant, mhz, idle_pct, drops``."""
    measures = spark.createDataFrame([(v, float(mhz), float(idle), drops) for v, mhz, idle, drops in rows],
                                     "trace_id string, mhz double, idle_pct double, drops long")
    catalog = spark.createDataFrame([(v, "video", v) for v, *_ in rows],
                                    "trace_id string, workload string, variant string")
    return measures, catalog


def test_more_frame_drops_than_the_baseline_rule_a_variant_out(spark):
    rows = _measured(spark, [("cfs", 850, 85, 2), ("eevdf", 620, 92, 1), ("custom", 500, 95, 15)])
    got = {r.variant: (r.eligible, r["rank"], r.winner) for r in compare.rank_variants(*rows).collect()}
    assert got == {"cfs": (True, 2, False), "eevdf": (True, 1, True), "custom": (False, None, False)}


def test_undominated_variants_survive(spark):
    rows = _measured(spark, [("a", 850, 70, 0), ("b", 600, 90, 0), ("c", 400, 60, 0)])
    assert {r.variant for r in compare.pareto_variants(*rows).collect()} == {"b", "c"}


def test_lower_frequency_counts_as_improvement(spark):
    means = spark.createDataFrame([("video", "cfs", 850.0), ("video", "eevdf", 620.0)],
                                  "workload string, variant string, mean double")
    got = {r.variant: r.improvement_pct for r in compare.relative_improvement(means, direction="lower").collect()}
    assert got == {"cfs": 0.0, "eevdf": pytest.approx(27.06, abs=0.005)}


def test_frame_drops_need_the_frames_table(spark):
    with pytest.raises(ValueError, match="frames"):
        compare.trace_measures(golden_trace(spark), ("drops",))


def test_sql_is_read_from_a_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "switches.sql")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("SELECT count(*) AS n\nFROM ftrace_event WHERE name = 'sched_switch';\n")
    assert run_sql(spark, golden_trace(spark), path).first().n == 14
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_sql(spark, golden_trace(spark), path.replace("switches", "missing"))
