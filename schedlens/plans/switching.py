"""What single context switches tell: lost events, preemptions and how much time threads need at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedlens.model import NS_PER_MS, SWITCH_EVENT, WAKING_EVENT, TraceTables
from schedlens.operators.aggregates import exact_percentiles
from schedlens.operators.sequence import DEFAULT_BUCKET_NS, sequence
from schedlens.operators.traces import BOUNDS_SQL, SWITCHES_SQL, event_payload, sched_slices, trace_bounds

# Above any event id: added to one, it sorts a question after all events of the same time.
_LAST = 1 << 61

# DuckDB SQL stating where switches were lost between two neighbours on a CPU.
AUDIT_CAPTURE_GAPS_SQL = f"""WITH {BOUNDS_SQL}, {SWITCHES_SQL},
n AS (SELECT *, lag(next_pid) OVER w <> prev_pid AS gap, lag(ts) OVER w AS before FROM _sw
      WINDOW w AS (PARTITION BY trace_id, cpu ORDER BY ts, id)),
g AS (SELECT trace_id, cpu, count(*) AS switches, count(*) FILTER (WHERE gap) AS gaps,
             coalesce(sum(ts - before) FILTER (WHERE gap), 0) / 1e6 AS gap_ms, min(before) FILTER (WHERE gap) AS first_gap_ts
      FROM n GROUP BY trace_id, cpu),
e AS (SELECT trace_id, cpu, max(ts) AS last_ts FROM ftrace_event GROUP BY trace_id, cpu)
SELECT e.trace_id, e.cpu, coalesce(g.switches, 0) AS switches, coalesce(g.gaps, 0) AS gaps,
       coalesce(g.gap_ms, 0)::DOUBLE AS gap_ms, g.first_gap_ts, (b.end_ts - e.last_ts) / 1e6 AS silent_end_ms
FROM e JOIN bounds b USING (trace_id) LEFT JOIN g USING (trace_id, cpu)"""

# DuckDB SQL stating which thread pushes which other off a CPU.
PREEMPTION_PAIRS_SQL = f"""WITH {BOUNDS_SQL}, {SWITCHES_SQL},
p AS (SELECT trace_id, arg_set_id, max(int_value) FILTER (WHERE key = 'prev_prio') AS pp,
             max(int_value) FILTER (WHERE key = 'next_prio') AS np FROM args GROUP BY trace_id, arg_set_id),
pr AS (SELECT DISTINCT e.trace_id, e.id, p.pp, p.np FROM ftrace_event e JOIN p USING (trace_id, arg_set_id)),
n AS (SELECT _sw.*, CASE WHEN lag(next_pid) OVER w = prev_pid THEN lag(ts) OVER w END AS since FROM _sw
      WINDOW w AS (PARTITION BY trace_id, cpu ORDER BY ts, id)),
x AS (SELECT n.*, coalesce(pr.np > pr.pp, false) AS against FROM n LEFT JOIN pr USING (trace_id, id)
      WHERE prev_state LIKE 'R%' AND prev_pid <> 0 AND next_pid <> 0 AND prev_pid <> next_pid),
wk AS (SELECT e.trace_id, e.ts, a.int_value AS pid FROM ftrace_event e JOIN args a USING (trace_id, arg_set_id)
       WHERE e.name = 'sched_waking' AND a.key = 'pid')
SELECT trace_id, prev_pid AS preempted_tid, next_pid AS preempting_tid, count(*) AS preemptions,
       count(*) FILTER (WHERE against) AS against_priority,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM wk WHERE wk.trace_id = x.trace_id AND wk.pid = x.next_pid
                                      AND wk.ts >= x.since AND wk.ts <= x.ts)) AS after_waking,
       avg(ts - since) / 1e6 AS mean_run_ms
FROM x GROUP BY trace_id, prev_pid, next_pid"""

# DuckDB SQL stating how much CPU time threads need from waking to sleeping again.
SIZE_THREAD_SLICES_SQL = f"""WITH {BOUNDS_SQL}, {SWITCHES_SQL},
s AS (SELECT *, coalesce(lag(end_state) OVER w LIKE 'R%', false) AS goes_on FROM _slices WHERE utid <> 0
      WINDOW w AS (PARTITION BY trace_id, utid ORDER BY ts, id)),
b AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY trace_id, utid ORDER BY ts, id) AS n FROM s),
g AS (SELECT trace_id, utid, sum(dur) AS d, count(*) AS parts, arg_max(coalesce(end_state, 'R'), (ts, id)) AS last_state
      FROM b GROUP BY trace_id, utid, n)
SELECT trace_id, utid AS tid, count(*) AS bursts, count(*) FILTER (WHERE parts > 1) AS cut_bursts,
       quantile_cont(d, 0.99) / 1e6 AS p99_burst_ms, max(d) / 1e6 AS max_burst_ms
FROM g WHERE last_state NOT LIKE 'R%' GROUP BY trace_id, utid"""


def audit_capture_gaps(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per CPU, where the recorder lost switches: a thread leaves that was never switched in.

    ``silent_end_ms`` is the time from the CPU's last event to the trace's end.  An unknown
    thread proves nothing.
    """
    sw = event_payload(t, SWITCH_EVENT, int_keys=("prev_pid", "next_pid"))
    sw = sequence(sw, lag=("next_pid", "ts"), bucket_ns=bucket_ns)
    gap = F.col("prev_next_pid") != F.col("prev_pid")
    lost = sw.groupBy("trace_id", "cpu").agg(
        F.count(F.lit(1)).alias("switches"), F.count(F.when(gap, 1)).alias("gaps"),
        (F.sum(F.when(gap, F.col("ts") - F.col("prev_ts"))) / NS_PER_MS).alias("gap_ms"),
        F.min(F.when(gap, F.col("prev_ts"))).alias("first_gap_ts"))
    cpus = t.table("ftrace_event").groupBy("trace_id", "cpu").agg(F.max("ts").alias("_last"))
    silent = (F.col("end_ts") - F.col("_last")) / NS_PER_MS
    return cpus.join(lost, ["trace_id", "cpu"], "left").join(trace_bounds(t), "trace_id").select(
        "trace_id", "cpu", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("switches", "gaps")],
        F.coalesce("gap_ms", F.lit(0.0)).alias("gap_ms"), "first_gap_ts", silent.alias("silent_end_ms"))


def preemption_pairs(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Which thread pushes which other off a CPU, how soon, and how often against priority.

    ``after_waking`` counts preemptions by a thread that was woken during the run it ended.
    They and ``mean_run_ms`` leave out runs whose start is not recorded.
    """
    sw = event_payload(t, SWITCH_EVENT, int_keys=("prev_pid", "next_pid", "prev_prio", "next_prio"), str_keys=("prev_state",))
    sw = sequence(sw, lag=("next_pid", "ts"), bucket_ns=bucket_ns).filter(
        "prev_state LIKE 'R%' AND prev_pid <> 0 AND next_pid <> 0 AND prev_pid <> next_pid")
    cut = F.struct(F.col("prev_pid").alias("tid"), F.when(F.col("prev_next_pid") == F.col("prev_pid"), F.col("prev_ts")).alias("since"),
                   F.coalesce(F.col("next_prio") > F.col("prev_prio"), F.lit(False)).alias("against"))
    asks = sw.select("trace_id", F.col("next_pid").alias("tid"), "ts", (F.col("id") + _LAST).alias("id"),
                     F.lit(None).cast("long").alias("woken"), cut.alias("cut"))
    wakes = event_payload(t, WAKING_EVENT, int_keys=("pid",)).filter("pid IS NOT NULL").select(
        "trace_id", F.col("pid").alias("tid"), "ts", "id", F.col("ts").alias("woken"),
        F.lit(None).cast(asks.schema["cut"].dataType).alias("cut"))
    x = sequence(wakes.unionByName(asks), keys=("trace_id", "tid"), fill=("woken",), bucket_ns=bucket_ns,
                 dedup=False).filter("cut IS NOT NULL")
    return x.groupBy("trace_id", F.col("cut.tid").alias("preempted_tid"), F.col("tid").alias("preempting_tid")).agg(
        F.count(F.lit(1)).alias("preemptions"), F.count(F.when(F.col("cut.against"), 1)).alias("against_priority"),
        F.count(F.when(F.col("last_woken") >= F.col("cut.since"), 1)).alias("after_waking"),
        (F.avg(F.col("ts") - F.col("cut.since")) / NS_PER_MS).alias("mean_run_ms"))


def thread_bursts(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """``trace_id, tid, d, n``: CPU time and number of slices from each waking of a thread to its next sleep.

    Slices are read backwards in time: the last end seen is then the one a slice leads to,
    which tells the bursts apart in one pass.  An unknown time comes before all others.
    """
    goes_on = F.coalesce(F.col("end_state").startswith("R"), F.lit(False))
    back = [(-F.coalesce(c, F.lit(-_LAST))).alias(c) for c in ("ts", "id")]
    s = sched_slices(t, bucket_ns).filter("utid <> 0").select(
        "trace_id", F.col("utid").alias("tid"), *back, "dur", F.when(~goes_on, F.struct("ts", "id", "end_state")).alias("end"))
    s = sequence(s, keys=("trace_id", "tid"), fill=("end",), bucket_ns=bucket_ns, dedup=False)
    return (s.filter("last_end.end_state IS NOT NULL").groupBy("trace_id", "tid", "last_end")
            .agg(F.sum("dur").alias("d"), F.count(F.lit(1)).alias("n")).drop("last_end"))


def size_thread_slices(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """How much CPU time each thread needs from waking to sleeping again, cut short or not.

    A slice at least as long as ``p99_burst_ms`` lets nearly all of a thread's work finish at
    once.  Work whose end was not recorded is left out.
    """
    keys = ["trace_id", "tid"]
    bursts = thread_bursts(t, bucket_ns).checkpoint()
    stats = bursts.groupBy(*keys).agg(F.count(F.lit(1)).alias("bursts"), F.count(F.when(F.col("n") > 1, 1)).alias("cut_bursts"),
                                      F.max("d").alias("_max"))
    p99 = exact_percentiles(bursts, keys, "d", [0.99], ["_p99"])
    return stats.join(p99, keys).select(*keys, "bursts", "cut_bursts", (F.col("_p99") / NS_PER_MS).alias("p99_burst_ms"),
                                        (F.col("_max") / NS_PER_MS).alias("max_burst_ms"))
