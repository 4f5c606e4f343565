"""Derived trace tables: bounds, typed event values, rebuilt slices, threads, counter spans.

These replace what a trace engine computes while importing a recording
(trace start and end, the slice and thread tables, counter durations) with
Spark jobs over the exported rows, so any number of traces is processed at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedlens.functions.columns import elapsed_seconds, exit_normalised
from schedlens.model import (FREQ_EVENT, IDLE_EVENT, NS_PER_MS, SWITCH_EVENT, TraceTables)
from schedlens.operators.sequence import DEFAULT_BUCKET_NS, sequence


def trace_listing(trace_files: DataFrame) -> DataFrame:
    """One row per ``trace_id`` of the file listing: repeats count once and, when a
    trace is listed with differing rows, the row pulled last wins."""
    latest = F.max(F.struct("pulled_at", "file_name", "device", "config", "file_bytes",
                            "start_ts", "end_ts")).alias("r")
    return trace_files.groupBy("trace_id").agg(latest).select("trace_id", "r.*")


def trace_bounds(t: TraceTables) -> DataFrame:
    """``trace_id, start_ts, end_ts, duration_sec`` for every trace with events.

    Each bound comes from the listing when it is known there, else from the
    first or last event timestamp.  A capture profile may have replaced the bounds.
    """
    if t.bounds is not None:
        return t.bounds
    ev = t.table("ftrace_event").groupBy("trace_id").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    if t.trace_files is not None:
        listed = trace_listing(t.trace_files).select(
            "trace_id", F.col("start_ts").alias("_ls"), F.col("end_ts").alias("_le"))
        ev = ev.join(listed, "trace_id", "left")
        start, end = F.coalesce("_ls", "_first"), F.coalesce("_le", "_last")
    else:
        start, end = F.col("_first"), F.col("_last")
    return ev.select("trace_id", start.alias("start_ts"), end.alias("end_ts")).withColumn(
        "duration_sec", elapsed_seconds("start_ts", "end_ts"))


# Identical idle and frequency payloads of one CPU share one argument set, so one
# set can back a large share of a long trace's events.  The state join is salted
# over this many ways so that such a set is joined in as many tasks.
STATE_JOIN_SALTS = 16


def event_states(t: TraceTables, names: Sequence[str], salts: int = STATE_JOIN_SALTS, how: str = "inner") -> DataFrame:
    """Events named ``names`` with the integer ``state`` argument of their argument set.

    An equi-join on ``(trace_id, arg_set_id)``: events without a ``state`` argument are
    skipped unless ``how`` is ``left``, and many events may share one argument set.  Each
    event takes a salt from a hash of its id (the same on every retry) and each
    ``state`` row is copied once per salt; the few distinct state payloads make
    the copies cheap while a hot argument set is split ``salts`` ways.
    """
    if t.state_events is not None:
        return t.state_events.filter(F.col("name").isin(list(names)) & F.col("state").isNotNull())
    ev = (t.table("ftrace_event").filter(F.col("name").isin(list(names)))
          .select("trace_id", "id", "ts", "cpu", "name", "arg_set_id",
                  F.pmod(F.xxhash64("trace_id", "id"), F.lit(salts)).cast("int").alias("_salt")))
    st = (t.table("args").filter((F.col("key") == "state") & F.col("int_value").isNotNull())
          .select("trace_id", "arg_set_id", F.col("int_value").alias("state"),
                  F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt")))
    return ev.join(st, ["trace_id", "arg_set_id", "_salt"], how).drop("_salt")


def with_shared_events(t: TraceTables) -> TraceTables:
    """``t`` with its bounds, its frequency and idle events and its idle counters' spans stored once.

    Many metrics can then read them.
    """
    t = t.with_tables(bounds=trace_bounds(t).checkpoint(),
                      state_events=event_states(t, [FREQ_EVENT, IDLE_EVENT], how="left").checkpoint())
    if t.counter is None or t.counter_track is None:
        return t
    return t.with_tables(idle_counters=counter_spans(t, IDLE_COUNTER).checkpoint())


def event_cpus(t: TraceTables, names: Sequence[str] = (FREQ_EVENT, IDLE_EVENT)) -> DataFrame:
    """``trace_id, cpu_count``: distinct CPUs with any frequency or idle event named in ``names``."""
    events = t.table("ftrace_event") if t.state_events is None else t.state_events
    return (events.filter(F.col("name").isin(list(names)))
            .groupBy("trace_id").agg(F.count_distinct("cpu").alias("cpu_count")))


def event_payload(t: TraceTables, name: str, int_keys: Sequence[str] = (),
                  str_keys: Sequence[str] = ()) -> DataFrame:
    """Events called ``name`` with the listed arguments pivoted into columns.

    Arguments are pivoted per argument set before the join, so the join reads
    one row per event; events without an argument set keep NULL payloads.
    """
    ev = (t.table("ftrace_event").filter(F.col("name") == name)
          .select("trace_id", "id", "ts", "cpu", "arg_set_id"))
    keys = list(int_keys) + list(str_keys)
    pivot = [F.max(F.when(F.col("key") == k, F.col("int_value"))).alias(k) for k in int_keys]
    pivot += [F.max(F.when(F.col("key") == k, F.col("string_value"))).alias(k) for k in str_keys]
    a = (t.table("args").filter(F.col("key").isin(keys))
         .groupBy("trace_id", "arg_set_id").agg(*pivot))
    return ev.join(a, ["trace_id", "arg_set_id"], "left")


def unique_rows(df: DataFrame, keys: Sequence[str] = ("trace_id", "id")) -> DataFrame:
    """Keep one row of each group of copies (rows equal in ``keys`` are copies)."""
    return df.dropDuplicates(list(keys))


def sched_slices(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Rebuild scheduling slices from ``sched_switch`` events.

    One slice per switch for thread ``next_pid`` from the switch until the next
    switch on that CPU, or the trace end; ``end_state`` is the next switch's
    ``prev_state``.  Switches without ``next_pid`` end the previous slice but
    open none.  Derived threads have ``utid = tid``.
    """
    sw = event_payload(t, SWITCH_EVENT, int_keys=("next_pid",), str_keys=("prev_state",))
    seq = sequence(sw, lead=("ts", "prev_state"), bucket_ns=bucket_ns, ends=trace_bounds(t))
    return (seq.filter(F.col("next_pid").isNotNull())
            .select("trace_id", "id", "ts", (F.col("next_ts") - F.col("ts")).alias("dur"),
                    "cpu", F.col("next_pid").alias("utid"),
                    F.col("next_prev_state").alias("end_state")))


def threads(t: TraceTables) -> DataFrame:
    """Thread dimension from switch payloads: each ``next_pid`` with its latest ``next_comm``."""
    sw = event_payload(t, SWITCH_EVENT, int_keys=("next_pid",), str_keys=("next_comm",))
    latest = F.max(F.struct("ts", "id", "next_comm")).alias("r")
    return (sw.filter(F.col("next_pid").isNotNull())
            .groupBy("trace_id", F.col("next_pid").alias("tid")).agg(latest)
            .select("trace_id", F.col("tid").alias("utid"), "tid", F.col("r.next_comm").alias("name")))


#: Counter track that holds each CPU's idle state.
IDLE_COUNTER = "cpuidle"


def counter_samples(t: TraceTables, track: str) -> DataFrame:
    """Samples of the counter tracks called ``track``, with the track's CPU."""
    tracks = (t.table("counter_track").filter(F.col("name") == track)
              .select("trace_id", F.col("id").alias("track_id"), "cpu"))
    return t.table("counter").join(tracks, ["trace_id", "track_id"]).select(
        "trace_id", "id", "ts", "track_id", "cpu", "value")


def counter_spans(t: TraceTables, track: str = IDLE_COUNTER,
                  bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Counter samples as spans: a value holds until the next sample of its track.

    ``dur`` runs to the next sample, the last one to the trace end.  Idle exits
    (4294967295 or -1) are written as -1.  Copies of a sample count once.
    """
    if t.idle_counters is not None and track == IDLE_COUNTER:
        return t.idle_counters
    s = counter_samples(t, track).withColumn("value", exit_normalised(F.col("value").cast("long")))
    seq = sequence(s, keys=("trace_id", "track_id"), lead=("ts",), bucket_ns=bucket_ns, ends=trace_bounds(t))
    return seq.select(
        "trace_id", "id", "ts", (F.col("next_ts") - F.col("ts")).alias("dur"),
        "cpu", "track_id", "value")


# Kernel events recorded by the two capture profiles and how long each captures.
CAPTURE_PROFILES = {
    "cpu": (("sched_switch", "sched_waking", "sched_wakeup", "sched_wakeup_new",
             "cpu_frequency", "cpu_idle", "suspend_resume"), 10_000),
    "system": (("sched_switch", "sched_waking", "sched_wakeup", "sched_wakeup_new",
                "cpu_frequency", "cpu_idle", "suspend_resume",
                "task_newtask", "task_rename", "lowmemory_kill"), 30_000),
}


def capture_profile(t: TraceTables, profile: str | None = "cpu",
                    names: Sequence[str] | None = None,
                    duration_ms: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Events and bounds of every trace cut to a capture profile.

    Keeps events whose name is listed and whose ``ts`` lies in the first
    ``duration_ms`` of the trace; returns ``(events, clipped_bounds)``.
    """
    if profile is not None:
        p_names, p_ms = CAPTURE_PROFILES[profile]
        names = names or p_names
        duration_ms = duration_ms or p_ms
    span_ns = int(duration_ms) * NS_PER_MS
    b = trace_bounds(t)
    kept = t.table("ftrace_event").filter(F.col("name").isin(list(names)))
    ev = unique_rows(started_within(kept, b.withColumn("end_ts", F.col("start_ts") + span_ns)))
    clipped = b.select("trace_id", "start_ts",
                       F.least("end_ts", F.col("start_ts") + span_ns).alias("end_ts"))
    clipped = clipped.withColumn("duration_sec", elapsed_seconds("start_ts", "end_ts"))
    return ev.select("trace_id", "id", "ts", "cpu", "name", "arg_set_id", "args"), clipped


def started_within(rows: DataFrame, bounds: DataFrame, keep_end: bool = False) -> DataFrame:
    """``rows`` with ``start_ts <= ts < end_ts`` of their trace in ``bounds``.

    Rows meet the bounds by trace and time bucket, so a long trace is joined in many tasks.
    ``keep_end`` keeps the bound as a column ``_cut``.
    """
    first, last = (F.expr(f"{x} div {DEFAULT_BUCKET_NS}") for x in ("start_ts", "(end_ts - 1)"))
    held = bounds.filter("end_ts > start_ts").select(
        "trace_id", F.col("start_ts").alias("_from"), F.col("end_ts").alias("_cut"),
        F.explode(F.sequence(first, last)).alias("_bucket"))
    inside = (rows.withColumn("_bucket", F.expr(f"ts div {DEFAULT_BUCKET_NS}")).join(held, ["trace_id", "_bucket"])
              .filter((F.col("ts") >= F.col("_from")) & (F.col("ts") < F.col("_cut"))))
    return inside.drop("_from", "_bucket") if keep_end else inside.select(*rows.columns)


def profiled(t: TraceTables, profile: str = "cpu") -> TraceTables:
    """The tables as a capture profile would have recorded them.

    Every metric over the result sees the profile's events and takes its clipped bounds as
    the trace's, so traces of different lengths are compared over equal time.  Slices,
    counter samples, profiler samples and frames that start later are left out.  A slice
    that goes on past the cut ends there; a frame that does has no duration, like any frame
    in flight when a recording stops.
    """
    events, bounds = capture_profile(t, profile)
    cut = {name: started_within(getattr(t, name), bounds)
           for name in ("counter", "samples") if getattr(t, name) is not None}
    past = F.col("ts") + F.col("dur") > F.col("_cut")
    if t.sched_slice is not None:
        dur = F.when(past, F.col("_cut") - F.col("ts")).otherwise(F.col("dur"))
        cut["sched_slice"] = started_within(t.sched_slice, bounds, keep_end=True).withColumn("dur", dur).drop("_cut")
    if t.frames is not None:
        cut["frames"] = started_within(t.frames, bounds, keep_end=True).withColumn(
            "dur", F.when(~past, F.col("dur"))).drop("_cut")
    return t.with_tables(ftrace_event=events, bounds=bounds, state_events=None, idle_counters=None, **cut)


# DuckDB SQL fragments (common table expressions) used by the DuckDB statements of
# the metrics that tests compare with: trace bounds, de-duplicated events with their state argument,
# CPU counts, cpuidle counter spans and switch payloads.
BOUNDS_SQL = """
_ev AS (SELECT trace_id, min(ts) AS mn, max(ts) AS mx FROM ftrace_event GROUP BY trace_id),
_ls AS (SELECT trace_id, start_ts, end_ts FROM (
    SELECT trace_id, start_ts, end_ts, row_number() OVER (PARTITION BY trace_id
        ORDER BY pulled_at DESC, file_name DESC, device DESC, config DESC, file_bytes DESC,
                 start_ts DESC NULLS LAST, end_ts DESC NULLS LAST) AS rn
    FROM trace_files) WHERE rn = 1),
bounds AS (SELECT _ev.trace_id, coalesce(_ls.start_ts, _ev.mn) AS start_ts,
                  coalesce(_ls.end_ts, _ev.mx) AS end_ts,
                  (coalesce(_ls.end_ts, _ev.mx) - coalesce(_ls.start_ts, _ev.mn)) / 1e9 AS T
           FROM _ev LEFT JOIN _ls USING (trace_id))"""

STATE_EVENTS_SQL = """
_se AS (SELECT DISTINCT e.trace_id, e.id, e.ts, e.cpu, e.name, a.int_value AS state
        FROM ftrace_event e JOIN args a
          ON a.trace_id = e.trace_id AND a.arg_set_id = e.arg_set_id AND a.key = 'state'
        WHERE e.name IN ('cpu_frequency', 'cpu_idle') AND a.int_value IS NOT NULL),
_cpus AS (SELECT trace_id, count(DISTINCT cpu) AS n FROM ftrace_event
          WHERE name IN ('cpu_frequency', 'cpu_idle') GROUP BY trace_id)"""

COUNTER_SPANS_SQL = """
_cs AS (SELECT DISTINCT c.trace_id, c.id, c.ts, c.track_id, t.cpu,
               CASE WHEN c.value < 0 OR c.value >= 4000000000 THEN -1
                    ELSE trunc(c.value)::BIGINT END AS value
        FROM counter c JOIN counter_track t ON t.trace_id = c.trace_id AND t.id = c.track_id
        WHERE t.name = 'cpuidle'),
cspan AS (SELECT s.trace_id, s.id, s.ts, s.track_id, s.cpu, s.value,
                 coalesce(lead(s.ts) OVER (PARTITION BY s.trace_id, s.track_id ORDER BY s.ts, s.id),
                          b.end_ts) - s.ts AS dur
          FROM _cs s LEFT JOIN bounds b USING (trace_id))"""

SWITCHES_SQL = """
_sw AS (SELECT DISTINCT e.trace_id, e.id, e.ts, e.cpu,
               np.int_value AS next_pid, pp.int_value AS prev_pid,
               ps.string_value AS prev_state, nc.string_value AS next_comm
        FROM ftrace_event e
        LEFT JOIN args np ON np.trace_id = e.trace_id AND np.arg_set_id = e.arg_set_id AND np.key = 'next_pid'
        LEFT JOIN args pp ON pp.trace_id = e.trace_id AND pp.arg_set_id = e.arg_set_id AND pp.key = 'prev_pid'
        LEFT JOIN args ps ON ps.trace_id = e.trace_id AND ps.arg_set_id = e.arg_set_id AND ps.key = 'prev_state'
        LEFT JOIN args nc ON nc.trace_id = e.trace_id AND nc.arg_set_id = e.arg_set_id AND nc.key = 'next_comm'
        WHERE e.name = 'sched_switch'),
_slices AS (SELECT x.trace_id, x.id, x.ts, coalesce(x.nts, b.end_ts) - x.ts AS dur, x.cpu,
                   x.next_pid AS utid, x.nps AS end_state
            FROM (SELECT _sw.*, lead(ts) OVER w AS nts, lead(prev_state) OVER w AS nps FROM _sw
                  WINDOW w AS (PARTITION BY trace_id, cpu ORDER BY ts, id)) x
            LEFT JOIN bounds b USING (trace_id)
            WHERE x.next_pid IS NOT NULL)"""

TRACE_BOUNDS_SQL = f"""WITH {BOUNDS_SQL}
SELECT trace_id, start_ts, end_ts, T AS duration_sec FROM bounds"""

DERIVE_SCHED_SLICES_SQL = f"""WITH {BOUNDS_SQL}, {SWITCHES_SQL}
SELECT trace_id, id, ts, dur, cpu, utid, end_state FROM _slices"""

DERIVE_THREADS_SQL = f"""WITH {BOUNDS_SQL}, {SWITCHES_SQL}
SELECT trace_id, next_pid AS utid, next_pid AS tid, next_comm AS name FROM (
  SELECT *, row_number() OVER (PARTITION BY trace_id, next_pid ORDER BY ts DESC, id DESC) AS rn
  FROM _sw WHERE next_pid IS NOT NULL) WHERE rn = 1"""

DERIVE_IDLE_COUNTER_SPANS_SQL = f"""WITH {BOUNDS_SQL}, {COUNTER_SPANS_SQL}
SELECT trace_id, id, ts, dur, cpu, track_id, value FROM cspan"""

# DuckDB SQL stating the events kept by the 'cpu' capture profile: its seven
# event kinds in the first 10,000 ms (1e10 ns) of each trace.
CPU_CAPTURE_PROFILE_SQL = f"""WITH {BOUNDS_SQL}
SELECT DISTINCT e.trace_id, e.id, e.ts, e.cpu, e.name, e.arg_set_id, e.args
FROM ftrace_event e JOIN bounds b USING (trace_id)
WHERE e.name IN ('sched_switch', 'sched_waking', 'sched_wakeup', 'sched_wakeup_new',
                 'cpu_frequency', 'cpu_idle', 'suspend_resume')
  AND e.ts >= b.start_ts AND e.ts < b.start_ts + 10000000000"""
