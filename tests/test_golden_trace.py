"""Every metric over the hand-worked two-CPU trace, as literal values."""

from __future__ import annotations

import re

import pytest
from golden import golden_trace
from schedlens.operators.traces import profiled
from schedlens.plans import compare, frequency, idle, power, scheduling, switching

TABLES = ("ftrace_event", "args", "sched_slice", "thread", "thread_group", "counter_track", "counter")


@pytest.fixture(scope="module")
def trace(spark):
    t = golden_trace(spark)
    return t.with_tables(**{name: t.table(name).cache() for name in TABLES})


MODAL = [
    (scheduling.swapper_switch_count, (6, 10, 0.6), (6, 10, 6 / 10.5)),
    (frequency.avg_cpu_frequency, (1002, 300, 1803, 14.0, 10.5), (1112, 300, 2253, 19.0, 10.5)),
    (idle.idle_percentage, (66.67, 14.0, 10.5, 2), (59.52, 12.5, 10.5, 2)),
    (idle.weighted_idle_score, (1.476, 14.0, 31.0, 10.5, 2, 66.7), (1.167, 12.5, 24.5, 10.5, 2, 59.5)),
    (idle.deep_idle_score, (57.14, 6.0, 10.5, 57.1), (28.57, 6.0, 10.5, 28.6)),
    (idle.deep_sleep_ratio, (57.14, 6.0, 10.5), (28.57, 6.0, 10.5)),
    (idle.tiered_idle_score, (1.071, 6.0, 12.5, 10.5, 2, 48.0, 119.0), (1.071, 6.0, 12.5, 10.5, 2, 48.0, 59.5)),
    (power.effective_frequency, (185, 2, 9.5), (427, 2, 10.25)),
    (power.power_efficiency_score, (8.16, 184, 2253, 2, 10.5), (18.79, 423, 2253, 2, 10.5)),
]


@pytest.mark.parametrize("metric, compat, corrected", MODAL, ids=lambda x: getattr(x, "__name__", ""))
def test_metric_in_both_modes(trace, metric, compat, corrected):
    for mode, want in (("compat", compat), ("corrected", corrected)):
        (row,) = metric(trace, mode).collect()
        assert tuple(row)[1:] == pytest.approx(want), mode


def test_power_and_group_metrics(trace):
    assert power.power_proxy(trace).first().power_proxy == pytest.approx(0.0911, abs=5e-5)
    assert power.ranking_score(trace).first().ranking_score == pytest.approx(0.1998, abs=5e-5)
    assert power.workload_quadrant(trace).first().quadrant == "best"
    groups = {r.cgroup: (r.observed_pct, r.entitled_pct, r.virtual_ms) for r in scheduling.group_cpu_share(trace).collect()}
    assert groups["top-app"] == pytest.approx((82.41, 99.01, 642.0), abs=0.005)
    assert groups["background"] == pytest.approx((17.59, 0.99, 13753.73), abs=0.005)


def test_metrics_over_a_capture_profile_use_its_bounds(trace):
    # The profile keeps the first 10 s: 10 s of CPU 0 and 8 s of CPU 1, without the change at 10,000 ms.
    (row,) = frequency.avg_cpu_frequency(profiled(trace, "cpu"), "corrected").collect()
    mean = (4 * 300 + 6 * 1803.5 + 4 * 500.5 + 4 * 1328) / 18
    assert tuple(row)[1:] == pytest.approx((round(mean), 300, 1804, 18.0, 10.0))


def test_a_lost_switch_is_one_gap(trace):
    whole = switching.audit_capture_gaps(trace).filter("cpu = 0").first()
    assert (whole.switches, whole.gaps, whole.first_gap_ts, whole.silent_end_ms) == (9, 0, None, 500.0)
    cut = trace.with_tables(ftrace_event=trace.ftrace_event.filter("NOT (name = 'sched_switch' AND ts = 4200000000)"))
    lossy = switching.audit_capture_gaps(cut).filter("cpu = 0").first()
    assert (lossy.switches, lossy.gaps, lossy.gap_ms, lossy.first_gap_ts) == (8, 1, 1980.0, 3_010_000_000)


def test_events_are_read_once_and_never_hashed_by_trace_alone(spark, trace):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = idle.idle_spans(trace)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "ReusedExchange" in plan
    # The outermost join meets the bucket summaries; bounds are joined below it, on the summaries' side.
    joins = re.findall(r"SortMergeJoin \[([^\]]*)\]", plan)
    assert "_bucket" in joins[0] and "cpu" in joins[0]


def test_variants_ranked_by_score(spark):
    measures = spark.createDataFrame([("a", 0.85, 0), ("b", 1.20, 0), ("c", 1.45, 0)],
                                     "trace_id string, score double, drops long")
    catalog = spark.createDataFrame([("a", "video", "cfs"), ("b", "video", "eevdf"), ("c", "video", "custom")],
                                    "trace_id string, workload string, variant string")
    got = {r.variant: (r.rank, r.winner) for r in compare.rank_variants(measures, catalog, by="score").collect()}
    assert got == {"custom": (1, True), "eevdf": (2, False), "cfs": (3, False)}
