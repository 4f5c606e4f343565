"""Paths of slow frames against a plain backward walk over a small made-up trace."""

from __future__ import annotations

import random

import pytest

from schedlens.model import SCHEMAS, TraceTables
from schedlens.plans.criticalpath import critical_path_of_slow_frames

BUDGET = 5_000


def made_up_trace(seed: int):
    rnd = random.Random(seed)
    events, args, wakers = [], [], []
    for i in range(500):
        ts, cpu = rnd.randrange(300) * 100, rnd.randrange(3)
        if rnd.random() < 0.5:
            events.append(("t", i, ts, cpu, "sched_switch", i, None))
            args.append(("t", i, "next_pid", rnd.choice([0, 1, 2, 3, 4, 5]), None))
        else:
            events.append(("t", i, ts, cpu, "sched_waking", i, None))
            args.append(("t", i, "pid", rnd.choice([1, 2, 3, 4, 5]), None))
            wakers.append(("t", i, rnd.choice([None, 0, 1, 2, 3, 4, 5, 5]), rnd.random() < 0.02))
    frames = [("t", f, rnd.randrange(200) * 100, rnd.choice([None, 1_000, 9_000, 15_000])) for f in range(40)]
    frames.append(("t", 99, 0, 6_000))
    threads = [("t", f[1], rnd.randrange(1, 7)) for f in frames if f[1] % 7]
    return events + events[:30], args, wakers, frames, threads


def walk(events, args, wakers, frames, threads):
    value = {a[1]: a[3] for a in args}
    events = sorted(set(events), key=lambda e: (e[2], e[1]))
    end = max(e[2] for e in events)
    waker = {w[1]: w[2] for w in wakers if w[2] and not w[3]}
    wakes = [(e[2], e[1], value[e[1]]) for e in events if e[4] == "sched_waking"]
    slices = []
    for cpu in range(3):
        sw = [e for e in events if e[4] == "sched_switch" and e[3] == cpu]
        slices += [(value[e[1]], e[2], n) for e, n in zip(sw, [x[2] for x in sw[1:]] + [end])]
    rows = set()
    for _, frame, start, dur in frames:
        if not dur or dur <= BUDGET:
            continue
        t, tid, step = start + dur, dict((x[1], x[2]) for x in threads).get(frame), 1
        while True:
            before = [w for w in wakes if w[2] == tid and w[0] < t]
            since = max(start, before[-1][0]) if before else start
            ran = len({ns for who, a, b in slices if who == tid and tid is not None
                       for ns in range(max(a, since), min(b, t), 100)}) * 100
            rows.add((frame, step, tid, since, t, ran, t - since - ran))
            if since == start:
                break
            t, tid, step = since, waker.get(before[-1][1]), step + 1
    return rows


@pytest.mark.parametrize("bucket_ns", [None, 3_000])
def test_paths_match_a_backward_walk(spark, bucket_ns):
    made = made_up_trace(3)
    names = ("ftrace_event", "args", "waker", "frames", "frame_thread")
    t = TraceTables(**{n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in zip(names, made)})
    rows = critical_path_of_slow_frames(t, BUDGET, bucket_ns).collect()
    want = walk(*made)
    assert max(r[1] for r in want) > 6
    assert len(rows) == len(want)
    assert {tuple(r)[1:] for r in rows} == want
