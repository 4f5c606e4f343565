"""Run controls, real-time dependencies and significance of metric changes on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from schedlens.functions.statistics import student_tails
from schedlens.model import SCHEMAS, TraceTables
from schedlens.plans.controls import check_run_controls
from schedlens.plans.dependencies import realtime_dependencies
from schedlens.plans.scoring import metric_changes


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_student_tails_match_closed_forms():
    t = np.array([0.0, 1e-9, 0.3, 1.0, 2.5, 40.0, 1e6])
    for df, tail in ((1.0, lambda v: 1 - 2 / math.pi * math.atan(v) if v < 100 else 2 / math.pi * math.atan(1 / v)),
                     (2.0, lambda v: 2 / (2 + v * v) / (1 + v / math.sqrt(2 + v * v)))):
        assert student_tails(t * t, np.full(len(t), df)) == pytest.approx([tail(v) for v in t], rel=1e-12)
    # With very many degrees of freedom the distribution is the normal one.
    assert student_tails(np.array([4.0]), np.array([1e7]))[0] == pytest.approx(math.erfc(math.sqrt(2)), rel=1e-5)


def test_metric_changes(spark):
    values = {"cfs": [1.0, 2.0, 4.0], "eevdf": [2.0, 3.0, 7.0, None], "custom": [5.0, 5.0], "one": [1.0]}
    flat = {"cfs": [0.1] * 3, "eevdf": [0.3] * 3}
    rows = [(f"{v}{i}", m, "compat", "x", x) for m, per in (("a", values), ("flat", flat), ("no_base", {"eevdf": [1.0, 2.0]}))
            for v, xs in per.items() for i, x in enumerate(xs)]
    catalog = spark.createDataFrame([(f"{v}{i}", "w", v) for v in values for i in range(4)], "trace_id string, workload string, variant string")

    def changes(scale):
        results = spark.createDataFrame([(*r[:4], None if r[4] is None else r[4] * scale) for r in rows],
                                        "trace_id string, metric string, mode string, column_name string, value double")
        return {(r.metric, r.variant): r for r in metric_changes(results, catalog).collect()}

    got = changes(1.0)
    assert set(got) == {("a", "eevdf"), ("a", "custom"), ("a", "one"), ("flat", "eevdf")}
    assert (got["a", "eevdf"].runs, got["a", "eevdf"].baseline_runs) == (3, 3)
    # Only the baseline varies: 2 degrees of freedom, t = (5 - 7/3) / sqrt(7/9).
    t = (5 - 7 / 3) / math.sqrt(7 / 9)
    assert got["a", "custom"].p_value == pytest.approx(1 - t / math.sqrt(2 + t * t))
    assert got["a", "one"].p_value is None and got["flat", "eevdf"].p_value is None
    for key, row in changes(1e-120).items():
        assert row.p_value == pytest.approx(got[key].p_value) if row.p_value is not None else got[key].p_value is None


def test_realtime_dependencies_match_a_plain_walk(spark):
    rnd = random.Random(5)
    events, args, wakers, links, realtime = [], [], [], set(), {1, 2}
    for i in range(60):
        tid, waker, interrupt = rnd.randrange(1, 40), rnd.choice([None, 0, *range(1, 40)]), rnd.random() < 0.1
        events.append(("t", i, i, 0, "sched_waking", i, None))
        args += [("t", i, "pid", tid, None), ("t", i, "prio", 50 if tid == 1 else 120, None)]
        wakers.append(("t", i, waker, interrupt))
        if waker and not interrupt:
            links.add((tid, waker))
    for i, (tid, waker) in enumerate([(1, 50), (50, 51), (51, 1), (2, 51), (51, 2)], start=100):  # in circles
        events.append(("t", i, i, 0, "sched_waking", i, None))
        args += [("t", i, "pid", tid, None), ("t", i, "prio", 99 if tid == 1 else 100, None)]
        wakers.append(("t", i, waker, False))
        links.add((tid, waker))
    events.append(("t", 200, 200, 0, "sched_switch", 200, None))
    args += [("t", 200, "next_pid", 2, None), ("t", 200, "next_prio", 98, None)]
    hops = {}
    for source in realtime:
        level, seen, n = {source}, {source}, 0
        while level:
            n, level = n + 1, {w for tid, w in links if tid in level} - seen
            seen |= level
            for tid in level - realtime:
                hops.setdefault(tid, []).append(n)
    t = TraceTables(ftrace_event=frame(spark, "ftrace_event", events + events[:5]), args=frame(spark, "args", args),
                    waker=frame(spark, "waker", wakers))
    got = {(r.tid, r.hops, r.dependents) for r in realtime_dependencies(t).collect()}
    assert got == {(tid, min(n), len(n)) for tid, n in hops.items()} and (50, 1, 2) in got


def test_run_controls(spark):
    from datetime import datetime
    files, events, args, samples = [], [], [], []
    # Three runs of one workload and a single run of another; "updater" runs in one of the three only.
    for trace, name, apps in (("a", "game_cfs_trace1.trace", ["game", "updater"]), ("b", "game_cfs_trace2.trace", ["game", None]),
                              ("c", "game_eevdf_trace1.trace", ["game"]), ("d", "mail_cfs_trace1.trace", ["mail"])):
        files.append((trace, name, "dev", "system", datetime(2024, 1, 1), 1, 0, 100 * len(apps)))
        for i, app in enumerate(apps):
            events.append((trace, i, 100 * i, 0, "sched_switch", i, None))
            args += [(trace, i, "next_pid", i + 1, None)] + ([(trace, i, "next_comm", None, app)] if app else [])
    tracks = [("a", 1, "batt.capacity_pct", None), ("a", 2, "batt.charge_uah", None)]
    samples = [("a", 1, 5, 1, 80.0), ("a", 2, 3, 1, 81.0), ("a", 3, 0, 2, 100.0), ("a", 4, 50, 2, 130.0)]
    t = TraceTables(trace_files=frame(spark, "trace_files", files), ftrace_event=frame(spark, "ftrace_event", events),
                    args=frame(spark, "args", args), counter=frame(spark, "counter", samples),
                    counter_track=frame(spark, "counter_track", tracks))
    got = {r.trace_id: tuple(r)[1:] for r in check_run_controls(t).collect()}
    assert got == {"a": ("game", 81.0, True, 50.0, "updater"), "b": ("game", None, None, 0.0, None),
                   "c": ("game", None, None, 0.0, None), "d": ("mail", None, None, 0.0, None)}
