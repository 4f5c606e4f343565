"""Idle metrics: idle share, depth-weighted idle scores, deep sleep and idle periods.

Higher is better for all of them: a scheduler that lets CPUs sleep longer and
deeper uses less power.  ``compat`` keeps the metrics' established definitions,
quirks included (exit events removed before spans form, last spans dropped, time summed
over CPUs divided by the trace time alone); ``corrected`` computes the stated
intent.  Every metric returns one row per trace of ``ftrace_event`` unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedlens.functions.columns import (idle_weight, is_asleep, is_exit, ns_to_sec,
                                         rounded_ratio)
from schedlens.model import EXIT_BOUND, IDLE_EXIT, NS_PER_MS, NS_PER_SEC, SWITCH_EVENT, TraceTables
from schedlens.operators.aggregates import exact_percentiles
from schedlens.operators.sequence import DEFAULT_BUCKET_NS, sequence
from schedlens.operators.timeline import IDLE_SPANS_SQL, check_mode, idle_spans
from schedlens.operators.traces import (BOUNDS_SQL, COUNTER_SPANS_SQL, STATE_EVENTS_SQL, SWITCHES_SQL,
                                        TRACE_BOUNDS_SQL, counter_spans, event_cpus, event_payload,
                                        event_states, trace_bounds)


# DuckDB SQL stating the classic idle share: exits and state 0 removed before
# spans form, last spans dropped.
IDLE_PERCENTAGE_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL},
k AS (SELECT * FROM _se WHERE name = 'cpu_idle' AND state > 0 AND state < 4000000000),
sp AS (SELECT trace_id, cpu, lead(ts) OVER (PARTITION BY trace_id, cpu ORDER BY ts, id) - ts AS d
       FROM k),
agg AS (SELECT trace_id, sum(d) / 1e9 AS dd, count(DISTINCT cpu) AS n
        FROM sp WHERE d IS NOT NULL GROUP BY trace_id)
SELECT b.trace_id, round(100 * agg.dd / nullif(b.T * agg.n, 0), 2) AS idle_percentage,
       round(agg.dd, 2) AS total_idle_seconds, round(b.T, 2) AS trace_duration_seconds,
       coalesce(agg.n, 0) AS cpu_count
FROM bounds b LEFT JOIN agg USING (trace_id)"""

# DuckDB SQL stating the true idle share: spans over all idle events, last closed at trace end.
IDLE_PERCENTAGE_CORRECTED_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {IDLE_SPANS_SQL},
agg AS (SELECT trace_id, coalesce(sum(d) FILTER (WHERE state >= 1 AND state < 4000000000), 0) / 1e9
               AS dd FROM ispan GROUP BY trace_id)
SELECT b.trace_id,
       round(100 * coalesce(agg.dd, 0) / nullif(b.T * coalesce(c.n, 0), 0), 2) AS idle_percentage,
       round(coalesce(agg.dd, 0), 2) AS total_idle_seconds, round(b.T, 2) AS trace_duration_seconds,
       coalesce(c.n, 0) AS cpu_count
FROM bounds b LEFT JOIN agg USING (trace_id) LEFT JOIN _cpus c USING (trace_id)"""

# DuckDB SQL stating the classic depth-weighted idle score (weights 0, 1, 3).
WEIGHTED_IDLE_SCORE_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL},
k AS (SELECT * FROM _se WHERE name = 'cpu_idle' AND state < 4000000000),
sp AS (SELECT trace_id, cpu, state,
              lead(ts) OVER (PARTITION BY trace_id, cpu ORDER BY ts, id) - ts AS d FROM k),
agg AS (SELECT trace_id, sum(d) / 1e9 AS dd,
               sum(CASE WHEN state >= 2 THEN 3 WHEN state = 1 THEN 1 ELSE 0 END * d) / 1e9 AS wd,
               count(DISTINCT cpu) AS n
        FROM sp WHERE d IS NOT NULL GROUP BY trace_id)
SELECT b.trace_id, round(agg.wd / nullif(b.T * agg.n, 0), 3) AS idle_efficiency_score,
       round(agg.dd, 2) AS total_idle_seconds, round(agg.wd, 2) AS weighted_idle_seconds,
       round(b.T, 2) AS trace_duration_seconds, coalesce(agg.n, 0) AS cpu_count,
       round(100 * agg.dd / nullif(b.T * agg.n, 0), 1) AS idle_time_pct
FROM bounds b LEFT JOIN agg USING (trace_id)"""

# DuckDB SQL stating the depth-weighted idle score over all idle events, last spans closed.
WEIGHTED_IDLE_SCORE_CORRECTED_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {IDLE_SPANS_SQL},
agg AS (SELECT trace_id,
               coalesce(sum(d) FILTER (WHERE state >= 1 AND state < 4000000000), 0) / 1e9 AS dd,
               coalesce(sum(CASE WHEN state >= 2 THEN 3 ELSE 1 END * d)
                        FILTER (WHERE state >= 1 AND state < 4000000000), 0) / 1e9 AS wd
        FROM ispan GROUP BY trace_id)
SELECT b.trace_id,
       round(coalesce(agg.wd, 0) / nullif(b.T * coalesce(c.n, 0), 0), 3) AS idle_efficiency_score,
       round(coalesce(agg.dd, 0), 2) AS total_idle_seconds,
       round(coalesce(agg.wd, 0), 2) AS weighted_idle_seconds,
       round(b.T, 2) AS trace_duration_seconds, coalesce(c.n, 0) AS cpu_count,
       round(100 * coalesce(agg.dd, 0) / nullif(b.T * coalesce(c.n, 0), 0), 1) AS idle_time_pct
FROM bounds b LEFT JOIN agg USING (trace_id) LEFT JOIN _cpus c USING (trace_id)"""

# DuckDB SQL stating the classic deep idle share: closed spans at state 2 or deeper over T.
DEEP_IDLE_SCORE_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {IDLE_SPANS_SQL},
agg AS (SELECT trace_id, sum(d_closed) / 1e9 AS deep FROM ispan
        WHERE d_closed IS NOT NULL AND state >= 2 AND state < 4294967295 GROUP BY trace_id)
SELECT b.trace_id, round(100 * agg.deep / nullif(b.T, 0), 2) AS idle_efficiency_score,
       round(agg.deep, 2) AS deep_sleep_seconds, round(b.T, 2) AS trace_duration_seconds,
       round(100 * agg.deep / nullif(b.T, 0), 1) AS deep_sleep_percentage
FROM bounds b LEFT JOIN agg USING (trace_id)"""

# DuckDB SQL stating deep idle time as a share of all CPU time, last spans closed.
DEEP_IDLE_SCORE_CORRECTED_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {IDLE_SPANS_SQL},
agg AS (SELECT trace_id, coalesce(sum(d) FILTER (WHERE state >= 2 AND state < 4000000000), 0) / 1e9
               AS deep FROM ispan GROUP BY trace_id)
SELECT b.trace_id,
       round(100 * coalesce(agg.deep, 0) / nullif(b.T * coalesce(c.n, 0), 0), 2) AS idle_efficiency_score,
       round(coalesce(agg.deep, 0), 2) AS deep_sleep_seconds, round(b.T, 2) AS trace_duration_seconds,
       round(100 * coalesce(agg.deep, 0) / nullif(b.T * coalesce(c.n, 0), 0), 1) AS deep_sleep_percentage
FROM bounds b LEFT JOIN agg USING (trace_id) LEFT JOIN _cpus c USING (trace_id)"""

# DuckDB SQL stating the count and length distribution of sleep periods and idle exits per second.
IDLE_PERIOD_STATS_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {IDLE_SPANS_SQL},
p AS (SELECT trace_id, count(*) AS n, avg(d) / 1e9 AS mean_sec,
             quantile_cont(d, 0.5) / 1e9 AS median_sec, max(d) / 1e9 AS max_sec
      FROM ispan WHERE state >= 1 AND state < 4000000000 GROUP BY trace_id),
x AS (SELECT trace_id, count(*) AS exits FROM _se
      WHERE name = 'cpu_idle' AND (state < 0 OR state >= 4000000000) GROUP BY trace_id)
SELECT b.trace_id, coalesce(p.n, 0) AS idle_periods, p.mean_sec, p.median_sec, p.max_sec,
       coalesce(x.exits, 0) AS exits,
       CASE WHEN b.T = 0 THEN NULL ELSE coalesce(x.exits, 0) / b.T END AS exits_per_sec
FROM bounds b LEFT JOIN p USING (trace_id) LEFT JOIN x USING (trace_id)"""

# DuckDB SQL stating the delay from switching a CPU to the idle thread until it enters sleep.
IDLE_ENTRY_LATENCY_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {SWITCHES_SQL},
ev AS (SELECT trace_id, id, ts, cpu, 1 AS is_sw, next_pid, NULL::BIGINT AS state FROM _sw
       UNION ALL
       SELECT trace_id, id, ts, cpu, 0, NULL, state FROM _se WHERE name = 'cpu_idle'),
x AS (SELECT *, sum(is_sw) OVER (PARTITION BY trace_id, cpu ORDER BY ts, id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM ev),
g AS (SELECT trace_id, cpu, grp,
             max(CASE WHEN is_sw = 1 THEN ts END) AS sw_ts,
             max(CASE WHEN is_sw = 1 THEN next_pid END) AS sw_pid,
             min(CASE WHEN is_sw = 0 AND state >= 1 AND state < 4000000000 THEN ts END) AS entry_ts
      FROM x WHERE grp > 0 GROUP BY trace_id, cpu, grp),
d AS (SELECT trace_id, entry_ts - sw_ts AS delay FROM g WHERE sw_pid = 0 AND entry_ts IS NOT NULL),
agg AS (SELECT trace_id, count(*) AS entries, avg(delay) / 1e6 AS mean_ms, max(delay) / 1e6 AS max_ms
        FROM d GROUP BY trace_id)
SELECT b.trace_id, coalesce(agg.entries, 0) AS entries, agg.mean_ms, agg.max_ms
FROM bounds b LEFT JOIN agg USING (trace_id)"""

# DuckDB SQL stating the classic cpuidle-counter deep sleep share over trace time.
DEEP_SLEEP_RATIO_SQL = f"""WITH {BOUNDS_SQL}, {COUNTER_SPANS_SQL},
agg AS (SELECT trace_id, sum(dur) / 1e9 AS deep FROM cspan WHERE value >= 2 GROUP BY trace_id)
SELECT b.trace_id, round(100 * agg.deep / nullif(b.T, 0), 2) AS deep_sleep_percentage,
       round(agg.deep, 2) AS deep_sleep_seconds, b.T AS trace_duration_seconds
FROM bounds b LEFT JOIN agg USING (trace_id)"""

# DuckDB SQL stating the classic cpuidle-counter score weighted 1, 2, 3 by idle tier.
TIERED_IDLE_SCORE_SQL = f"""WITH {BOUNDS_SQL}, {COUNTER_SPANS_SQL},
k AS (SELECT *, CASE WHEN value >= 3 THEN 3 WHEN value = 2 THEN 2 WHEN value = 1 THEN 1 ELSE 0 END AS w
      FROM cspan WHERE value >= 0),
n AS (SELECT trace_id, count(DISTINCT cpu) AS n FROM cspan GROUP BY trace_id),
agg AS (SELECT trace_id, sum(w * dur) / 1e9 AS wd,
               coalesce(sum(dur) FILTER (WHERE w >= 2), 0) / 1e9 AS deep,
               coalesce(sum(dur) FILTER (WHERE w > 0), 0) / 1e9 AS idle
        FROM k GROUP BY trace_id)
SELECT n.trace_id, round(coalesce(agg.wd, 0) / nullif(b.T * n.n, 0), 3) AS efficiency_score,
       round(coalesce(agg.deep, 0), 2) AS deep_sleep_sec, round(coalesce(agg.idle, 0), 2) AS total_idle_sec,
       b.T AS trace_duration_sec, n.n AS num_cpus,
       round(100 * agg.deep / nullif(agg.idle, 0), 1) AS deep_sleep_pct,
       round(100 * coalesce(agg.idle, 0) / nullif(b.T, 0), 1) AS idle_pct
FROM n JOIN bounds b USING (trace_id) LEFT JOIN agg USING (trace_id)"""

# DuckDB SQL stating the tier-weighted cpuidle-counter score with the idle share over total CPU time.
TIERED_IDLE_SCORE_CORRECTED_SQL = f"""WITH {BOUNDS_SQL}, {COUNTER_SPANS_SQL},
k AS (SELECT *, CASE WHEN value >= 3 THEN 3 WHEN value = 2 THEN 2 WHEN value = 1 THEN 1 ELSE 0 END AS w
      FROM cspan WHERE value >= 0),
n AS (SELECT trace_id, count(DISTINCT cpu) AS n FROM cspan GROUP BY trace_id),
agg AS (SELECT trace_id, sum(w * dur) / 1e9 AS wd,
               coalesce(sum(dur) FILTER (WHERE w >= 2), 0) / 1e9 AS deep,
               coalesce(sum(dur) FILTER (WHERE w > 0), 0) / 1e9 AS idle
        FROM k GROUP BY trace_id)
SELECT n.trace_id, round(coalesce(agg.wd, 0) / nullif(b.T * n.n, 0), 3) AS efficiency_score,
       round(coalesce(agg.deep, 0), 2) AS deep_sleep_sec, round(coalesce(agg.idle, 0), 2) AS total_idle_sec,
       b.T AS trace_duration_sec, n.n AS num_cpus,
       round(100 * agg.deep / nullif(agg.idle, 0), 1) AS deep_sleep_pct,
       round(100 * coalesce(agg.idle, 0) / nullif(b.T * n.n, 0), 1) AS idle_pct
FROM n JOIN bounds b USING (trace_id) LEFT JOIN agg USING (trace_id)"""

# DuckDB SQL stating cpuidle-counter deep sleep as a share of total CPU time.
DEEP_SLEEP_RATIO_CORRECTED_SQL = f"""WITH {BOUNDS_SQL}, {COUNTER_SPANS_SQL},
agg AS (SELECT trace_id, coalesce(sum(dur) FILTER (WHERE value >= 2), 0) / 1e9 AS deep,
               count(DISTINCT cpu) AS n FROM cspan GROUP BY trace_id)
SELECT b.trace_id,
       round(100 * coalesce(agg.deep, 0) / nullif(b.T * coalesce(agg.n, 0), 0), 2) AS deep_sleep_percentage,
       round(coalesce(agg.deep, 0), 2) AS deep_sleep_seconds, b.T AS trace_duration_seconds
FROM bounds b LEFT JOIN agg USING (trace_id)"""

# DuckDB SQL stating entries and seconds per idle state, spans over all idle
# events with the last one closed at trace end; exit states give no row.
IDLE_STATE_RESIDENCY_SQL = f"""
WITH bounds AS ({TRACE_BOUNDS_SQL}),
ie AS (SELECT ev.trace_id, ev.id, ev.ts, ev.cpu, st.int_value AS s
       FROM (SELECT DISTINCT trace_id, id, ts, cpu, arg_set_id FROM ftrace_event
             WHERE name = 'cpu_idle') ev
       JOIN args st ON st.trace_id = ev.trace_id AND st.arg_set_id = ev.arg_set_id
                    AND st.key = 'state' AND st.int_value IS NOT NULL),
sp AS (SELECT ie.trace_id, ie.s,
              coalesce(lead(ie.ts) OVER (PARTITION BY ie.trace_id, ie.cpu ORDER BY ie.ts, ie.id),
                       b.end_ts) - ie.ts AS d
       FROM ie JOIN bounds b USING (trace_id))
SELECT trace_id, s AS state, count(*) AS entries, sum(d) / 1e9 AS seconds
FROM sp WHERE s >= 0 AND s < 4000000000 GROUP BY trace_id, s
"""

# CPU-seconds: trace seconds times the CPU count.
def _tn() -> F.Column:
    return F.col("duration_sec") * F.col("cpu_count")


def _sec(c: str) -> F.Column:
    return ns_to_sec(c)


def idle_fraction(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """``trace_id, asleep_ns, cpu_count, duration_sec, idle_pct`` (unrounded, corrected)."""
    spans = idle_spans(t, "corrected", bucket_ns=bucket_ns)
    asleep = spans.filter(is_asleep("state")).groupBy("trace_id").agg(F.sum("dur").alias("asleep_ns"))
    return (trace_bounds(t).join(event_cpus(t), "trace_id", "left")
            .join(asleep, "trace_id", "left")
            .select("trace_id", F.coalesce("asleep_ns", F.lit(0)).alias("asleep_ns"),
                    F.coalesce("cpu_count", F.lit(0)).alias("cpu_count"), "duration_sec")
            .withColumn("idle_pct", rounded_ratio(_sec("asleep_ns"), _tn(), 100.0)))


def idle_percentage(t: TraceTables, mode: str = "compat",
                    bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Share of CPU time asleep.

    ``compat`` keeps only ``0 < state < 4e9`` before forming spans, so each idle
    period lasts until the next idle entry and busy gaps count as idle; ``N`` is
    the number of CPUs with a closed span.  ``corrected`` forms spans over all
    idle events, closes the last at the trace end and counts every CPU with a
    frequency or idle event.
    """
    if check_mode(mode) == "corrected":
        f = idle_fraction(t, bucket_ns)
        return f.select("trace_id", F.round("idle_pct", 2).alias("idle_percentage"),
                        F.round(_sec("asleep_ns"), 2).alias("total_idle_seconds"),
                        F.round("duration_sec", 2).alias("trace_duration_seconds"),
                        F.col("cpu_count").cast("long").alias("cpu_count"))
    keep = (F.col("state") > 0) & (F.col("state") < EXIT_BOUND)
    spans = idle_spans(t, "compat", keep=keep, bucket_ns=bucket_ns)
    agg = spans.groupBy("trace_id").agg(F.sum("dur").alias("_d"),
                                         F.count_distinct("cpu").alias("cpu_count"))
    return trace_bounds(t).join(agg, "trace_id", "left").select(
        "trace_id", F.round(rounded_ratio(_sec("_d"), _tn(), 100.0), 2).alias("idle_percentage"),
        F.round(_sec("_d"), 2).alias("total_idle_seconds"),
        F.round("duration_sec", 2).alias("trace_duration_seconds"),
        F.coalesce("cpu_count", F.lit(0)).cast("long").alias("cpu_count"))


# Column names of the one-line variant of the weighted score.
WEIGHTED_SHORT_NAMES = ("idle_efficiency_score", "total_idle_sec", "weighted_idle_sec",
                        "trace_duration_sec", "cpus", "idle_pct")


def weighted_idle_base(t: TraceTables, mode: str = "compat",
                       bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """``trace_id, duration_sec, cpu_count, _d, _wd``: idle and weighted idle nanoseconds."""
    w = idle_weight("state", "weighted")
    if check_mode(mode) == "corrected":
        spans = idle_spans(t, "corrected", bucket_ns=bucket_ns).filter(is_asleep("state"))
        agg = spans.groupBy("trace_id").agg(F.sum("dur").alias("_d"),
                                             F.sum(w * F.col("dur")).alias("_wd"))
        base = trace_bounds(t).join(event_cpus(t), "trace_id", "left").join(agg, "trace_id", "left")
        return base.select("trace_id", "duration_sec",
                           F.coalesce("cpu_count", F.lit(0)).alias("cpu_count"),
                           F.coalesce("_d", F.lit(0)).alias("_d"),
                           F.coalesce("_wd", F.lit(0)).alias("_wd"))
    spans = idle_spans(t, "compat", keep=F.col("state") < EXIT_BOUND, bucket_ns=bucket_ns)
    agg = spans.groupBy("trace_id").agg(F.sum("dur").alias("_d"),
                                         F.sum(w * F.col("dur")).alias("_wd"),
                                         F.count_distinct("cpu").alias("cpu_count"))
    return trace_bounds(t).join(agg, "trace_id", "left").select(
        "trace_id", "duration_sec", F.coalesce("cpu_count", F.lit(0)).alias("cpu_count"), "_d", "_wd")


def weighted_idle_value(t: TraceTables, mode: str = "compat",
                        bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """``trace_id, score``: the unrounded weighted idle score, used to compare runs."""
    return weighted_idle_base(t, mode, bucket_ns).select(
        "trace_id", rounded_ratio(_sec("_wd"), _tn()).alias("score"))


def weighted_idle_score(t: TraceTables, mode: str = "compat", short_names: bool = False,
                        bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Idle time weighted by depth (1 for state 1, 3 for deeper) per CPU-second.

    ``compat`` drops only ``4294967295`` before spans form (``-1`` and state 0
    stay, with weight 0) and its total idle time includes state 0.
    ``corrected`` spans all idle events, closes the last at the trace end and
    counts only ``1 <= state < 4e9`` as idle.
    """
    base = weighted_idle_base(t, mode, bucket_ns)
    names = WEIGHTED_SHORT_NAMES if short_names else (
        "idle_efficiency_score", "total_idle_seconds", "weighted_idle_seconds",
        "trace_duration_seconds", "cpu_count", "idle_time_pct")
    return base.select(
        "trace_id",
        F.round(rounded_ratio(_sec("_wd"), _tn()), 3).alias(names[0]),
        F.round(_sec("_d"), 2).alias(names[1]),
        F.round(_sec("_wd"), 2).alias(names[2]),
        F.round("duration_sec", 2).alias(names[3]),
        F.col("cpu_count").cast("long").alias(names[4]),
        F.round(rounded_ratio(_sec("_d"), _tn(), 100.0), 1).alias(names[5]))


def deep_idle_score(t: TraceTables, mode: str = "compat",
                    bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Time in deep idle states (2 and above) as a percentage of trace time.

    ``compat`` sums closed spans of ``2 <= state < 4294967295`` over CPUs and
    divides by the trace time alone (so it can pass 100); NULL with no deep span.
    ``corrected`` closes last spans at the trace end and divides by CPU time.
    """
    corrected = check_mode(mode) == "corrected"
    spans = idle_spans(t, mode, bucket_ns=bucket_ns)
    upper = EXIT_BOUND if corrected else IDLE_EXIT
    deep = (spans.filter((F.col("state") >= 2) & (F.col("state") < upper))
            .groupBy("trace_id").agg(F.sum("dur").alias("_d")))
    base = trace_bounds(t).join(deep, "trace_id", "left")
    if corrected:
        base = base.join(event_cpus(t), "trace_id", "left").select(
            "trace_id", "duration_sec", F.coalesce("_d", F.lit(0)).alias("_d"),
            F.coalesce("cpu_count", F.lit(0)).alias("cpu_count"))
        den = _tn()
    else:
        den = F.col("duration_sec")
    pct = rounded_ratio(_sec("_d"), den, 100.0)
    return base.select("trace_id", F.round(pct, 2).alias("idle_efficiency_score"),
                       F.round(_sec("_d"), 2).alias("deep_sleep_seconds"),
                       F.round("duration_sec", 2).alias("trace_duration_seconds"),
                       F.round(pct, 1).alias("deep_sleep_percentage"))


def _counter_idle(t: TraceTables, bucket_ns: int | None) -> tuple[DataFrame, DataFrame]:
    spans = counter_spans(t, "cpuidle", bucket_ns)
    cpus = spans.groupBy("trace_id").agg(F.count_distinct("cpu").alias("cpu_count"))
    return spans, cpus


def deep_sleep_ratio(t: TraceTables, mode: str = "compat",
                     bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Time the ``cpuidle`` counters spend at state 2 or deeper, as a percentage.

    ``compat`` divides by trace time (NULL with no such sample); ``corrected``
    divides by CPU time over the CPUs with any ``cpuidle`` sample.
    """
    spans, cpus = _counter_idle(t, bucket_ns)
    deep = spans.filter(F.col("value") >= 2).groupBy("trace_id").agg(F.sum("dur").alias("_d"))
    base = trace_bounds(t).join(deep, "trace_id", "left")
    if check_mode(mode) == "corrected":
        base = base.join(cpus, "trace_id", "left").select(
            "trace_id", "duration_sec", F.coalesce("_d", F.lit(0)).alias("_d"), "cpu_count")
        den = _tn()
    else:
        den = F.col("duration_sec")
    return base.select("trace_id",
                       F.round(rounded_ratio(_sec("_d"), den, 100.0), 2).alias("deep_sleep_percentage"),
                       F.round(_sec("_d"), 2).alias("deep_sleep_seconds"),
                       F.col("duration_sec").alias("trace_duration_seconds"))


def tiered_idle_base(t: TraceTables, mode: str = "compat",
                     bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """``trace_id, cpu_count, duration_sec, _wd, _deep, _idle`` from ``cpuidle`` counters."""
    spans, cpus = _counter_idle(t, bucket_ns)
    w = idle_weight("value", "tiered")
    kept = spans.filter(F.col("value") >= 0)
    agg = kept.groupBy("trace_id").agg(
        F.sum(w * F.col("dur")).alias("_wd"),
        F.sum(F.when(w >= 2, F.col("dur")).otherwise(0)).alias("_deep"),
        F.sum(F.when(w > 0, F.col("dur")).otherwise(0)).alias("_idle"))
    base = cpus.join(trace_bounds(t), "trace_id").join(agg, "trace_id", "left")
    if check_mode(mode) == "corrected":
        return base.select("trace_id", "cpu_count", "duration_sec",
                           *[F.coalesce(c, F.lit(0)).alias(c) for c in ("_wd", "_deep", "_idle")])
    return base.select("trace_id", "cpu_count", "duration_sec", "_wd", "_deep", "_idle")


def tiered_idle_value(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """``trace_id, score``: the unrounded compat tiered score, used to grade traces."""
    return tiered_idle_base(t, "compat", bucket_ns).select(
        "trace_id", rounded_ratio(_sec("_wd"), _tn()).alias("score"))


def tiered_idle_score(t: TraceTables, mode: str = "compat",
                      bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """``cpuidle`` counter time weighted 1, 2, 3 by idle tier, with deep and idle shares.

    One row per trace with a ``cpuidle`` sample.  ``compat`` divides the idle
    share by trace time (it can pass 100); ``corrected`` by CPU time.
    """
    corrected = check_mode(mode) == "corrected"
    base = tiered_idle_base(t, mode, bucket_ns)
    idle_den = _tn() if corrected else F.col("duration_sec")
    return base.select(
        "trace_id",
        F.round(rounded_ratio(_sec("_wd"), _tn()), 3).alias("efficiency_score"),
        F.round(_sec("_deep"), 2).alias("deep_sleep_sec"),
        F.round(_sec("_idle"), 2).alias("total_idle_sec"),
        F.col("duration_sec").alias("trace_duration_sec"),
        F.col("cpu_count").cast("long").alias("num_cpus"),
        F.round(rounded_ratio("_deep", "_idle", 100.0), 1).alias("deep_sleep_pct"),
        F.round(rounded_ratio(_sec("_idle"), idle_den, 100.0), 1).alias("idle_pct"))


def idle_state_residency(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per trace and idle state (exits excluded, state 0 included): entries and seconds."""
    spans = idle_spans(t, "corrected", bucket_ns=bucket_ns).filter(~is_exit("state"))
    return spans.groupBy("trace_id", F.col("state").cast("long").alias("state")).agg(
        F.count(F.lit(1)).alias("entries"), _sec(F.sum("dur")).alias("seconds"))


def sleep_periods(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Corrected idle spans in a sleeping state (``1 <= state < 4e9``)."""
    return idle_spans(t, "corrected", bucket_ns=bucket_ns).filter(is_asleep("state"))


def idle_period_stats(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Count and length distribution of sleep periods, and idle exits per second.

    The median is exact (linear interpolation) and computed by a distributed
    radix select, so a trace with a huge number of periods is never gathered
    into one task.
    """
    spans = idle_spans(t, "corrected", bucket_ns=bucket_ns)
    asleep = spans.filter(is_asleep("state"))
    stats = spans.groupBy("trace_id").agg(
        F.count(F.when(is_asleep("state"), 1)).alias("idle_periods"),
        F.avg(F.when(is_asleep("state"), F.col("dur"))).alias("_mean"),
        F.max(F.when(is_asleep("state"), F.col("dur"))).alias("_max"),
        F.count(F.when(is_exit("state"), 1)).alias("exits"))
    median = exact_percentiles(asleep, ["trace_id"], "dur", [0.5], ["_median"], materialize=True)
    return (trace_bounds(t).join(stats, "trace_id", "left").join(median, "trace_id", "left")
            .select("trace_id", F.coalesce("idle_periods", F.lit(0)).cast("long").alias("idle_periods"),
                    (F.col("_mean") / NS_PER_SEC).alias("mean_sec"),
                    (F.col("_median") / NS_PER_SEC).alias("median_sec"),
                    _sec("_max").alias("max_sec"),
                    F.coalesce("exits", F.lit(0)).cast("long").alias("exits"),
                    rounded_ratio(F.coalesce("exits", F.lit(0)), "duration_sec").alias("exits_per_sec")))


def approx_idle_period_quantiles(t: TraceTables, accuracy: int = 10_000,
                                 bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Approximate p50, p90 and p99 of sleep period lengths with a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most
    ``1/accuracy`` of the count), combined map-side, for very long traces.
    """
    asleep = sleep_periods(t, bucket_ns)
    q = F.percentile_approx("dur", [0.5, 0.9, 0.99], accuracy)
    return asleep.groupBy("trace_id").agg(F.count(F.lit(1)).alias("idle_periods"), q.alias("_q")).select(
        "trace_id", "idle_periods",
        *[(F.col("_q")[i] / NS_PER_SEC).alias(n) for i, n in enumerate(("p50_sec", "p90_sec", "p99_sec"))])


def idle_entry_latency(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Delay from a switch to the idle thread until the CPU enters a sleep state.

    Switches and idle events of a CPU are merged in time order; every idle event
    carries the latest switch at or before it.  The first sleeping entry carried
    by a switch to ``next_pid = 0`` gives that switch's delay, so entries after
    the next switch never count and switches that reach only state 0 do not count.
    """
    sw = event_payload(t, SWITCH_EVENT, int_keys=("next_pid",)).select(
        "trace_id", "id", "ts", "cpu", F.struct("ts", "id", "next_pid").alias("sw"),
        F.lit(None).cast("long").alias("state"))
    idle = event_states(t, ["cpu_idle"]).select(
        "trace_id", "id", "ts", "cpu", F.lit(None).cast(sw.schema["sw"].dataType).alias("sw"), "state")
    seq = sequence(sw.unionByName(idle), fill=("sw",), bucket_ns=bucket_ns)
    entries = (seq.filter(is_asleep("state") & (F.col("last_sw.next_pid") == 0))
               .groupBy("trace_id", "cpu", F.col("last_sw.id").alias("_sw_id"),
                        F.col("last_sw.ts").alias("_sw_ts"))
               .agg(F.min("ts").alias("_entry_ts"))
               .withColumn("_delay", (F.col("_entry_ts") - F.col("_sw_ts")).cast("double") / NS_PER_MS))
    agg = entries.groupBy("trace_id").agg(F.count(F.lit(1)).alias("entries"),
                                          F.avg("_delay").alias("mean_ms"), F.max("_delay").alias("max_ms"))
    return trace_bounds(t).join(agg, "trace_id", "left").select(
        "trace_id", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"), "mean_ms", "max_ms")
