"""Scheduling metrics: idle-thread switch rates, context switches, run and wake-up statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schedlens.functions.columns import payload_int, rounded_ratio, whole_seconds
from schedlens.model import NS_PER_MS, SWITCH_EVENT, WAKING_EVENT, TraceTables
from schedlens.operators.aggregates import exact_percentiles
from schedlens.operators.sequence import DEFAULT_BUCKET_NS, sequence
from schedlens.operators.timeline import check_mode
from schedlens.operators.traces import (BOUNDS_SQL, SWITCHES_SQL, TRACE_BOUNDS_SQL, event_payload,
                                        sched_slices, trace_bounds, unique_rows)


# DuckDB SQL stating the idle-thread slice count per trace, its rate per whole second.
SWAPPER_SWITCH_COUNT_SQL = f"""
WITH bounds AS ({TRACE_BOUNDS_SQL}),
n AS (SELECT s.trace_id, count(*) AS c FROM sched_slice s
      WHERE EXISTS (SELECT 1 FROM thread t
                    WHERE t.trace_id = s.trace_id AND t.utid = s.utid AND t.tid = 0)
      GROUP BY s.trace_id)
SELECT b.trace_id, coalesce(n.c, 0) AS total_swapper_switches,
       CAST(trunc(b.duration_sec) AS BIGINT) AS trace_duration_sec,
       CASE WHEN trunc(b.duration_sec) = 0 THEN NULL
            ELSE coalesce(n.c, 0) / trunc(b.duration_sec) END AS switches_per_sec
FROM bounds b LEFT JOIN n USING (trace_id)
"""

# DuckDB SQL stating idle-thread slices per second of trace time, two places.
SWAPPER_SWITCH_RATE_SQL = f"""
WITH bounds AS ({TRACE_BOUNDS_SQL}),
n AS (SELECT s.trace_id, count(*) AS c FROM sched_slice s
      WHERE EXISTS (SELECT 1 FROM thread t
                    WHERE t.trace_id = s.trace_id AND t.utid = s.utid AND t.tid = 0)
      GROUP BY s.trace_id)
SELECT b.trace_id, coalesce(n.c, 0) AS total_switches_to_swapper,
       CAST(trunc(b.duration_sec) AS BIGINT) AS duration_seconds,
       CASE WHEN b.duration_sec = 0 THEN NULL
            ELSE round(coalesce(n.c, 0) / b.duration_sec, 2) END AS switches_per_second
FROM bounds b LEFT JOIN n USING (trace_id)
"""

# DuckDB SQL stating switches to the idle thread counted from the payload text.
SWAPPER_SWITCH_RATE_RAW_SQL = f"""
WITH bounds AS ({TRACE_BOUNDS_SQL}),
ev AS (SELECT DISTINCT trace_id, id, args FROM ftrace_event WHERE name = 'sched_switch'),
n AS (SELECT trace_id, count(*) AS c FROM ev
      WHERE regexp_matches(args, 'next_pid=0+([^0-9]|$)') GROUP BY trace_id)
SELECT b.trace_id, coalesce(n.c, 0) AS total_switches_to_swapper,
       b.duration_sec AS trace_duration_sec,
       CASE WHEN b.duration_sec = 0 THEN NULL
            ELSE round(coalesce(n.c, 0) / b.duration_sec, 2) END AS switches_per_sec
FROM bounds b LEFT JOIN n USING (trace_id)
"""

# DuckDB SQL stating run time and slice statistics per non-idle thread, from
# slices rebuilt out of switch events (3 ms target slice).
THREAD_RUN_STATS_SQL = f"""WITH {BOUNDS_SQL}, {SWITCHES_SQL}
SELECT trace_id, utid AS tid, sum(dur) / 1e6 AS run_ms, count(*) AS slices,
       avg(dur) / 1e6 AS mean_slice_ms, max(dur) / 1e6 AS max_slice_ms,
       count(*) FILTER (WHERE end_state LIKE 'R%' AND dur < 3000000) AS short_preempted
FROM _slices WHERE utid <> 0 GROUP BY trace_id, utid"""

# DuckDB SQL stating consecutive slices of a thread that land on another CPU.
CPU_MIGRATIONS_SQL = f"""WITH {BOUNDS_SQL}, {SWITCHES_SQL}
SELECT trace_id, utid AS tid, count(*) AS slices,
       count(*) FILTER (WHERE pc IS NOT NULL AND pc <> cpu) AS migrations
FROM (SELECT *, lag(cpu) OVER (PARTITION BY trace_id, utid ORDER BY ts, id) AS pc
      FROM _slices WHERE utid <> 0)
GROUP BY trace_id, utid"""

# DuckDB SQL stating per-thread delay from a waking to the switch-in directly after it.
WAKEUP_LATENCY_SQL = """
WITH ev AS (
    SELECT DISTINCT e.trace_id, e.id, e.ts, a.int_value AS tid,
           CASE WHEN e.name = 'sched_waking' THEN 'wake' ELSE 'run' END AS kind
    FROM ftrace_event e
    LEFT JOIN args a ON a.trace_id = e.trace_id AND a.arg_set_id = e.arg_set_id
                    AND a.key = CASE WHEN e.name = 'sched_waking' THEN 'pid' ELSE 'next_pid' END
    WHERE e.name IN ('sched_waking', 'sched_switch')),
x AS (SELECT *, lead(kind) OVER w AS nk, lead(ts) OVER w AS nts FROM ev
      WHERE tid IS NOT NULL AND tid <> 0
      WINDOW w AS (PARTITION BY trace_id, tid ORDER BY ts, id)),
p AS (SELECT trace_id, tid, nts - ts AS lat FROM x WHERE kind = 'wake' AND nk = 'run')
SELECT trace_id, tid, count(*) AS wakeups, avg(lat) / 1e6 AS mean_ms,
       quantile_cont(lat, 0.99) / 1e6 AS p99_ms, max(lat) / 1e6 AS max_ms
FROM p GROUP BY trace_id, tid
"""

# DuckDB SQL stating each cgroup's observed busy share against its weight's entitlement.
GROUP_CPU_SHARE_SQL = f"""WITH {BOUNDS_SQL}, {SWITCHES_SQL},
busy AS (SELECT trace_id, utid AS tid, sum(dur) AS b FROM _slices WHERE utid <> 0 GROUP BY trace_id, utid),
g AS (SELECT trace_id, cgroup, max(weight) AS weight FROM thread_group GROUP BY trace_id, cgroup),
m AS (SELECT DISTINCT trace_id, tid, cgroup FROM thread_group),
gb AS (SELECT m.trace_id, m.cgroup, sum(busy.b) AS b FROM m JOIN busy USING (trace_id, tid)
       GROUP BY m.trace_id, m.cgroup),
r AS (SELECT g.trace_id, g.cgroup, g.weight, coalesce(gb.b, 0) / 1e6 AS busy_ms
      FROM g LEFT JOIN gb USING (trace_id, cgroup))
SELECT trace_id, cgroup, weight, busy_ms,
       CASE WHEN sum(busy_ms) OVER t = 0 THEN NULL ELSE 100 * busy_ms / sum(busy_ms) OVER t END
           AS observed_pct,
       100.0 * weight / sum(weight) OVER t AS entitled_pct, busy_ms * 1024 / weight AS virtual_ms
FROM r WINDOW t AS (PARTITION BY trace_id)"""

# DuckDB SQL stating the idle-thread slice count with its rate over the true trace time.
SWAPPER_SWITCH_COUNT_CORRECTED_SQL = f"""
WITH bounds AS ({TRACE_BOUNDS_SQL}),
n AS (SELECT s.trace_id, count(*) AS c FROM sched_slice s
      WHERE EXISTS (SELECT 1 FROM thread t
                    WHERE t.trace_id = s.trace_id AND t.utid = s.utid AND t.tid = 0)
      GROUP BY s.trace_id)
SELECT b.trace_id, coalesce(n.c, 0) AS total_swapper_switches,
       CAST(trunc(b.duration_sec) AS BIGINT) AS trace_duration_sec,
       CASE WHEN b.duration_sec = 0 THEN NULL ELSE coalesce(n.c, 0) / b.duration_sec END
           AS switches_per_sec
FROM bounds b LEFT JOIN n USING (trace_id)
"""

# DuckDB SQL stating switches to the idle thread counted three ways and whether they agree.
SWITCH_COUNT_CROSSCHECK_SQL = f"""WITH {BOUNDS_SQL}, {SWITCHES_SQL},
sup AS (SELECT s.trace_id, count(*) AS c FROM sched_slice s
        WHERE EXISTS (SELECT 1 FROM thread t
                      WHERE t.trace_id = s.trace_id AND t.utid = s.utid AND t.tid = 0)
        GROUP BY s.trace_id),
reb AS (SELECT trace_id, count(*) AS c FROM _slices WHERE utid = 0 GROUP BY trace_id),
raw AS (SELECT trace_id, count(*) AS c
        FROM (SELECT DISTINCT trace_id, id, args FROM ftrace_event WHERE name = 'sched_switch')
        WHERE regexp_matches(args, 'next_pid=0+([^0-9]|$)') GROUP BY trace_id),
x AS (SELECT b.trace_id, coalesce(sup.c, 0) AS supplied, coalesce(reb.c, 0) AS rebuilt,
             coalesce(raw.c, 0) AS raw
      FROM bounds b LEFT JOIN sup USING (trace_id) LEFT JOIN reb USING (trace_id)
      LEFT JOIN raw USING (trace_id))
SELECT trace_id, supplied, rebuilt, raw, supplied = rebuilt AND rebuilt = raw AS agree FROM x"""

# DuckDB SQL stating context switches per trace by kind, and their rate.
CONTEXT_SWITCH_STATS_SQL = f"""
WITH bounds AS ({TRACE_BOUNDS_SQL}),
ev AS (SELECT DISTINCT trace_id, id, arg_set_id FROM ftrace_event WHERE name = 'sched_switch'),
a AS (SELECT trace_id, arg_set_id,
             max(CASE WHEN key = 'prev_pid' THEN int_value END) AS prev_pid,
             max(CASE WHEN key = 'prev_state' THEN string_value END) AS prev_state
      FROM args WHERE key IN ('prev_pid', 'prev_state') GROUP BY trace_id, arg_set_id),
x AS (SELECT ev.trace_id, a.prev_pid, a.prev_state FROM ev LEFT JOIN a USING (trace_id, arg_set_id)),
c AS (SELECT trace_id, count(*) AS switches,
             count(*) FILTER (WHERE prev_pid = 0) AS from_idle,
             count(*) FILTER (WHERE prev_pid <> 0 AND prev_state LIKE 'R%') AS involuntary,
             count(*) FILTER (WHERE prev_pid <> 0 AND NOT coalesce(prev_state LIKE 'R%', false))
                 AS voluntary
      FROM x GROUP BY trace_id)
SELECT b.trace_id, coalesce(c.switches, 0) AS switches, coalesce(c.from_idle, 0) AS from_idle,
       coalesce(c.involuntary, 0) AS involuntary, coalesce(c.voluntary, 0) AS voluntary,
       CASE WHEN b.duration_sec = 0 THEN NULL
            ELSE coalesce(c.switches, 0) / b.duration_sec END AS switches_per_sec
FROM bounds b LEFT JOIN c USING (trace_id)
"""


def idle_thread_slices(t: TraceTables) -> DataFrame:
    """Supplied slices of threads with ``tid = 0`` (a semi join, so each slice counts once)."""
    idle_threads = t.table("thread").filter(F.col("tid") == 0).select("trace_id", "utid")
    return t.table("sched_slice").join(idle_threads, ["trace_id", "utid"], "left_semi")


def _swapper_counts(t: TraceTables) -> DataFrame:
    counts = idle_thread_slices(t).groupBy("trace_id").agg(F.count(F.lit(1)).alias("_n"))
    return trace_bounds(t).join(counts, "trace_id", "left").withColumn(
        "_n", F.coalesce("_n", F.lit(0)).cast("long"))


def swapper_switch_count(t: TraceTables, mode: str = "compat") -> DataFrame:
    """Slices of the idle thread; ``compat`` divides by whole seconds (NULL under 1 s)."""
    den = F.col("duration_sec") if check_mode(mode) == "corrected" else whole_seconds("duration_sec")
    return _swapper_counts(t).select(
        "trace_id", F.col("_n").alias("total_swapper_switches"),
        whole_seconds("duration_sec").alias("trace_duration_sec"),
        rounded_ratio("_n", den).alias("switches_per_sec"))


def swapper_switch_rate(t: TraceTables) -> DataFrame:
    """Idle-thread slices per second of trace time, rounded to two places."""
    return _swapper_counts(t).select(
        "trace_id", F.col("_n").alias("total_switches_to_swapper"),
        whole_seconds("duration_sec").alias("duration_seconds"),
        rounded_ratio("_n", "duration_sec", places=2).alias("switches_per_second"))


def raw_swapper_switches(t: TraceTables) -> DataFrame:
    """``trace_id, _n``: ``sched_switch`` events whose payload text says ``next_pid=0``."""
    sw = unique_rows(t.table("ftrace_event").filter(F.col("name") == SWITCH_EVENT)
                     .select("trace_id", "id", "args"))
    return sw.groupBy("trace_id").agg(
        F.count(F.when(payload_int("args", "next_pid") == 0, 1)).alias("_n"))


def swapper_switch_rate_raw(t: TraceTables) -> DataFrame:
    """Switches to the idle thread counted from raw payload text, and their rate."""
    return (trace_bounds(t).join(raw_swapper_switches(t), "trace_id", "left")
            .withColumn("_n", F.coalesce("_n", F.lit(0)).cast("long"))
            .select("trace_id", F.col("_n").alias("total_switches_to_swapper"),
                    F.col("duration_sec").alias("trace_duration_sec"),
                    rounded_ratio("_n", "duration_sec", places=2).alias("switches_per_sec")))


def context_switch_stats(t: TraceTables) -> DataFrame:
    """Switches per second split into from-idle, involuntary (preempted) and voluntary."""
    sw = unique_rows(event_payload(t, SWITCH_EVENT, int_keys=("prev_pid",), str_keys=("prev_state",)))
    has_pid = F.col("prev_pid").isNotNull()
    preempted = F.coalesce(F.col("prev_state").startswith("R"), F.lit(False))
    agg = sw.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("switches"),
        F.count(F.when(F.col("prev_pid") == 0, 1)).alias("from_idle"),
        F.count(F.when(has_pid & (F.col("prev_pid") != 0) & preempted, 1)).alias("involuntary"),
        F.count(F.when(has_pid & (F.col("prev_pid") != 0) & ~preempted, 1)).alias("voluntary"))
    cols = ("switches", "from_idle", "involuntary", "voluntary")
    return trace_bounds(t).join(agg, "trace_id", "left").select(
        "trace_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols],
        rounded_ratio(F.coalesce("switches", F.lit(0)), "duration_sec").alias("switches_per_sec"))


def thread_run_stats(t: TraceTables, slice_ns: int = 3_000_000,
                     bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per non-idle thread: run time, slice count and lengths, short preempted slices."""
    s = sched_slices(t, bucket_ns).filter(F.col("utid") != 0)
    short = F.coalesce(F.col("end_state").startswith("R"), F.lit(False)) & (F.col("dur") < slice_ns)
    return s.groupBy("trace_id", F.col("utid").alias("tid")).agg(
        (F.sum("dur") / NS_PER_MS).alias("run_ms"), F.count(F.lit(1)).alias("slices"),
        (F.avg("dur") / NS_PER_MS).alias("mean_slice_ms"),
        (F.max("dur") / NS_PER_MS).alias("max_slice_ms"),
        F.count(F.when(short, 1)).alias("short_preempted"))


def cpu_migrations(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per non-idle thread: consecutive slices (by ``ts, id``) that land on another CPU."""
    s = sched_slices(t, bucket_ns).filter(F.col("utid") != 0).withColumnRenamed("utid", "tid")
    seq = sequence(s, keys=("trace_id", "tid"), lag=("cpu",), bucket_ns=bucket_ns, dedup=False)
    return seq.groupBy("trace_id", "tid").agg(
        F.count(F.lit(1)).alias("slices"),
        F.count(F.when(F.col("prev_cpu") != F.col("cpu"), 1)).alias("migrations"))


def served_wakeups(t: TraceTables, runs: DataFrame, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Every waking directly followed by its thread's switch-in, with the columns of both.

    ``runs`` has the switch-ins: ``trace_id, id, ts, tid`` and more.  The result has the waking's
    ``trace_id, id, ts, tid`` and every other column ``c`` of the switch-in as ``next_c``.
    """
    more = [c for c in runs.columns if c not in ("trace_id", "id", "tid")]
    wk = event_payload(t, WAKING_EVENT, int_keys=("pid",)).select(
        "trace_id", "id", "ts", F.col("pid").alias("tid"), F.lit("wake").alias("kind"),
        *[F.lit(None).cast(runs.schema[c].dataType).alias(c) for c in more if c != "ts"])
    ev = wk.unionByName(runs.withColumn("kind", F.lit("run"))).filter(F.col("tid").isNotNull() & (F.col("tid") != 0))
    seq = sequence(ev, keys=("trace_id", "tid"), lead=("kind", *more), bucket_ns=bucket_ns)
    return seq.filter((F.col("kind") == "wake") & (F.col("next_kind") == "run")).select(
        "trace_id", "id", "ts", "tid", *[f"next_{c}" for c in more])


def wakeup_pairs(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """``trace_id, tid, latency_ns`` for every waking directly followed by its thread's switch-in."""
    runs = event_payload(t, SWITCH_EVENT, int_keys=("next_pid",)).select(
        "trace_id", "id", "ts", F.col("next_pid").alias("tid"))
    return served_wakeups(t, runs, bucket_ns).select(
        "trace_id", "tid", (F.col("next_ts") - F.col("ts")).alias("latency_ns"))


def wakeup_latency(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per thread: count, mean, exact p99 and max delay from waking to running (ms)."""
    pairs = wakeup_pairs(t, bucket_ns)
    by = ["trace_id", "tid"]
    stats = pairs.groupBy(*by).agg(F.count(F.lit(1)).alias("wakeups"), F.avg("latency_ns").alias("_mean"),
                                   F.max("latency_ns").alias("_max"))
    p99 = exact_percentiles(pairs, by, "latency_ns", [0.99], ["_p99"], materialize=True)
    return stats.join(p99, by, "left").select(
        *by, "wakeups", (F.col("_mean") / NS_PER_MS).alias("mean_ms"),
        (F.col("_p99") / NS_PER_MS).alias("p99_ms"), (F.col("_max") / NS_PER_MS).alias("max_ms"))


def approx_wakeup_latency_quantiles(t: TraceTables, accuracy: int = 10_000,
                                    bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Approximate p50, p90, p99 wake-up latency over all threads of a trace (sketch-based)."""
    q = F.percentile_approx("latency_ns", [0.5, 0.9, 0.99], accuracy)
    return wakeup_pairs(t, bucket_ns).groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("pairs"), q.alias("_q")).select(
        "trace_id", "pairs",
        *[(F.col("_q")[i] / NS_PER_MS).alias(n) for i, n in enumerate(("p50_ms", "p90_ms", "p99_ms"))])


def group_cpu_share(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per cgroup: observed share of busy time, entitled share by weight, virtual runtime.

    Virtual runtime scales busy time by ``1024 / weight``, the fair scheduler's
    accounting: a group getting exactly its entitlement has equal virtual runtime.
    """
    busy = (sched_slices(t, bucket_ns).filter(F.col("utid") != 0)
            .groupBy("trace_id", F.col("utid").alias("tid")).agg(F.sum("dur").alias("_busy")))
    groups = t.table("thread_group")
    members = groups.select("trace_id", "tid", "cgroup").distinct()
    per_group = (members.join(busy, ["trace_id", "tid"])
                 .groupBy("trace_id", "cgroup").agg(F.sum("_busy").alias("_busy")))
    weights = groups.groupBy("trace_id", "cgroup").agg(F.max("weight").alias("weight"))
    w = Window.partitionBy("trace_id")
    busy_ms = F.coalesce(F.col("_busy"), F.lit(0)).cast("double") / NS_PER_MS
    return (weights.join(per_group, ["trace_id", "cgroup"], "left")
            .withColumn("busy_ms", busy_ms)
            .select("trace_id", "cgroup", "weight", "busy_ms",
                    (F.try_divide(F.col("busy_ms"), F.sum("busy_ms").over(w)) * 100).alias("observed_pct"),
                    (F.try_divide(F.col("weight").cast("double"), F.sum("weight").over(w)) * 100)
                    .alias("entitled_pct"),
                    F.try_divide(F.col("busy_ms") * 1024, F.col("weight").cast("double")).alias("virtual_ms")))


def switch_count_crosscheck(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Switches to the idle thread counted from supplied slices, rebuilt slices and raw text."""
    supplied = idle_thread_slices(t).groupBy("trace_id").agg(F.count(F.lit(1)).alias("supplied"))
    rebuilt = (sched_slices(t, bucket_ns).filter(F.col("utid") == 0)
               .groupBy("trace_id").agg(F.count(F.lit(1)).alias("rebuilt")))
    raw = raw_swapper_switches(t).withColumnRenamed("_n", "raw")
    out = (trace_bounds(t).select("trace_id").join(supplied, "trace_id", "left")
           .join(rebuilt, "trace_id", "left").join(raw, "trace_id", "left"))
    cols = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("supplied", "rebuilt", "raw")]
    out = out.select("trace_id", *cols)
    return out.withColumn("agree", (F.col("supplied") == F.col("rebuilt")) & (F.col("rebuilt") == F.col("raw")))
