"""Wake-up chain depths against a brute-force walk over a small built trace."""

from __future__ import annotations

import random

import numpy as np

from schedlens.model import SCHEMAS, TraceTables
from schedlens.plans.wakechains import FRAME_BUDGET_NS, wakeup_chain_depth


def _trace(seed: int):
    rnd = random.Random(seed)
    events, args, frames = [], [], []
    for trace in ("busy", "calm"):
        n = 400 if trace == "busy" else 30
        for i in range(n):
            ts = rnd.randrange(0, 2_000) * 1_000
            cpu = rnd.randrange(3)
            if rnd.random() < 0.45:
                nxt = rnd.choice([0, 1, 2, 3, 4, 5])
                events.append((trace, i, ts, cpu, "sched_switch", i, f"next_pid={nxt}"))
                args.append((trace, i, "next_pid", nxt, None))
            else:
                pid = rnd.choice([1, 2, 3, 4, 5])
                if rnd.random() < 0.05:
                    events.append((trace, i, ts, cpu, "sched_waking", None, None))
                else:
                    events.append((trace, i, ts, cpu, "sched_waking", i, f"pid={pid}"))
                    args.append((trace, i, "pid", pid, None))
        frames.append((trace, 1, 100_000, FRAME_BUDGET_NS * 3))
        frames.append((trace, 2, 500_000, 1_000))
        frames.append((trace, 3, 900_000, None))
    events += events[:20]
    return events, args, frames


def _brute(events, args, frames):
    pid = {(a[0], a[1]): a[3] for a in args if a[2] == "pid"}
    nxt = {(a[0], a[1]): a[3] for a in args if a[2] == "next_pid"}
    uniq = sorted(set(events), key=lambda e: (e[0], e[2], e[1]))
    out = {}
    for trace in sorted({e[0] for e in uniq}):
        ev = [e for e in uniq if e[0] == trace]
        running, wakes = {}, []
        for e in ev:
            if e[4] == "sched_switch":
                running[e[3]] = nxt[(trace, e[5])]
            elif e[5] is not None:
                wakes.append((e[2], e[1], pid[(trace, e[5])], running.get(e[3])))
        depth, origin = {}, {}
        for k, (ts, i, tid, waker) in enumerate(wakes):
            parent = None
            if waker not in (None, 0):
                before = [w for w in wakes[:k] if w[2] == waker]
                if before:
                    parent = before[-1]
            if parent is None:
                depth[i], origin[i] = 1, waker
            else:
                depth[i], origin[i] = depth[parent[1]] + 1, origin[parent[1]]
        d = sorted(depth.values())
        deep = max(wakes, key=lambda w: (depth[w[1]], -w[0], -w[1]))
        slow = [(f[2], f[2] + f[3]) for f in frames if f[0] == trace and f[3] and f[3] > FRAME_BUDGET_NS]
        in_slow = [w for w in wakes if any(a <= w[0] < b for a, b in slow)]
        out[trace] = dict(
            wakeups=len(wakes), chained=sum(1 for v in d if v > 1), max_depth=d[-1],
            mean_depth=sum(d) / len(d), p50_depth=float(np.percentile(d, 50)),
            p99_depth=float(np.percentile(d, 99)), deepest_tid=deep[2], deepest_ts=deep[0],
            origin_waker=origin[deep[1]], slow_frame_wakeups=len(in_slow),
            slow_frame_max_depth=max((depth[w[1]] for w in in_slow), default=None))
    return out


def test_chain_depths_match_brute_force(spark):
    events, args, frames = _trace(11)
    t = TraceTables(
        ftrace_event=spark.createDataFrame(events, SCHEMAS["ftrace_event"]),
        args=spark.createDataFrame(args, SCHEMAS["args"]),
        frames=spark.createDataFrame(frames, SCHEMAS["frames"]))
    want = _brute(events, args, frames)
    for bucket_ns in (None, 50_000):
        got = {r.trace_id: r.asDict() for r in wakeup_chain_depth(t, bucket_ns=bucket_ns).collect()}
        assert set(got) == set(want)
        for trace, row in want.items():
            for col, value in row.items():
                g = got[trace][col]
                if isinstance(value, float):
                    assert abs(g - value) < 1e-9, (trace, col, g, value)
                else:
                    assert g == value, (trace, col, g, value)
