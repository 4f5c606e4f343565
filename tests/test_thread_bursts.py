"""Bursts of threads: the CPU time from waking to sleeping, over slices that were cut short."""

from __future__ import annotations

import pytest

from schedlens.model import NS_PER_MS, SCHEMAS, SWITCH_EVENT, TraceTables
from schedlens.plans import switching

# Made up for the test: milliseconds, state of the thread that leaves, thread that comes.  Two times are unknown.
SWITCHES = [(0, None, 5), (10, "R", 7), (30, "S", 5), (35, "S", 0), (40, "R", 5), (42, "S", 0), (50, "R", 7),
            (None, None, 7), (None, "R+", 0)]


def _tables(spark):
    events = [("t", i, None if ms is None else ms * NS_PER_MS, 0, SWITCH_EVENT, i, None) for i, (ms, _, _) in enumerate(SWITCHES)]
    args = [row for i, (_, state, tid) in enumerate(SWITCHES)
            for row in (("t", i, "next_pid", tid, None), ("t", i, "prev_state", None, state))]
    nullable = "trace_id string, id long, ts long, cpu int, name string, arg_set_id long, args string"
    return TraceTables(ftrace_event=spark.createDataFrame(events, nullable), args=spark.createDataFrame(args, SCHEMAS["args"]))


@pytest.mark.parametrize("bucket_ns", [5 * NS_PER_MS, 1000 * NS_PER_MS])
def test_bursts_go_on_over_cuts(spark, bucket_ns):
    got = {r.tid: tuple(r)[2:] for r in switching.size_thread_slices(_tables(spark), bucket_ns).collect()}
    assert got == {5: (2, 1, pytest.approx(14.87), 15.0), 7: (1, 1, 20.0, 20.0)}


def test_slices_are_put_in_order_once(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(switching, "sequence", lambda *a, f=switching.sequence, **b: passes.append(b) or f(*a, **b))
    switching.size_thread_slices(_tables(spark))
    assert len(passes) == 1
