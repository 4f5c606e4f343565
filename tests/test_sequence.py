"""The bucketed sequence operator against one plain window and a brute-force loop."""

from __future__ import annotations

import random

from pyspark.sql import types as T

from schedlens.operators.sequence import sequence

SCHEMA = T.StructType([T.StructField("trace_id", T.StringType()), T.StructField("cpu", T.IntegerType()),
                       T.StructField("id", T.LongType()), T.StructField("ts", T.LongType()),
                       T.StructField("v", T.LongType())])


def _events(seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for trace, n in (("hot", 600), ("a", 40), ("b", 1)):
        for i in range(n):
            cpu = rnd.randrange(3)
            ts = rnd.randrange(0, 5_000)
            v = rnd.choice([None, None, rnd.randrange(100)])
            rows.append((trace, cpu, i, ts, v))
    # events sharing a timestamp, and exact copies of some rows
    rows += [("a", 0, 1000, 50, 1), ("a", 0, 1001, 50, None)]
    rows += rows[:25]
    rnd.shuffle(rows)
    return rows


def _brute(rows):
    seen, uniq = set(), []
    for r in rows:
        if (r[0], r[1], r[2], r[3]) not in seen:
            seen.add((r[0], r[1], r[2], r[3]))
            uniq.append(r)
    out = {}
    groups = {}
    for r in uniq:
        groups.setdefault((r[0], r[1]), []).append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[3], r[2]))
        last = None
        for i, r in enumerate(g):
            if r[4] is not None:
                last = r[4]
            nxt = g[i + 1][3] if i + 1 < len(g) else None
            prv = g[i - 1][4] if i > 0 else None
            out[(r[0], r[2])] = (nxt, prv, last, i + 1)
    return out


def _collect(df):
    return {(r.trace_id, r.id): (r.next_ts, r.prev_v, r.last_v, r.seq) for r in df.collect()}


def test_bucketed_sequence_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, SCHEMA)
    want = _brute(rows)
    for bucket_ns in (None, 1, 97, 1_000, 10_000_000):
        got = _collect(sequence(df, lead=("ts",), lag=("v",), fill=("v",), position=True,
                                bucket_ns=bucket_ns))
        assert got == want, bucket_ns


def test_sequence_keeps_rows_without_neighbours(spark):
    df = spark.createDataFrame([("t", 0, 1, 10, None)], SCHEMA)
    (r,) = sequence(df, lead=("ts",), fill=("v",), position=True, bucket_ns=3).collect()
    assert (r.next_ts, r.last_v, r.seq) == (None, None, 1)
