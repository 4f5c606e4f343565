"""Frequency metrics: time-weighted CPU frequency, residency and active frequency.

Lower time-weighted frequency at equal work means less power, so the average
frequency is the single most telling number when comparing schedulers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedlens.functions.columns import khz_to_mhz, ns_to_sec, rounded_ratio
from schedlens.model import FREQ_EVENT, IDLE_EVENT, TraceTables
from schedlens.operators.aggregates import weighted_totals
from schedlens.operators.sequence import DEFAULT_BUCKET_NS
from schedlens.operators.timeline import (FREQ_SPANS_SQL, TIMELINE_SQL, check_mode, frequency_spans,
                                          state_timeline)
from schedlens.operators.traces import BOUNDS_SQL, STATE_EVENTS_SQL, TRACE_BOUNDS_SQL, trace_bounds


# DuckDB SQL for the frequency events of every trace with their kHz state.
_FREQUENCY_EVENTS_SQL = """
fe AS (SELECT ev.trace_id, ev.id, ev.ts, ev.cpu, st.int_value AS f
       FROM (SELECT DISTINCT trace_id, id, ts, cpu, arg_set_id FROM ftrace_event
             WHERE name = 'cpu_frequency') ev
       JOIN args st ON st.trace_id = ev.trace_id AND st.arg_set_id = ev.arg_set_id
                    AND st.key = 'state' AND st.int_value IS NOT NULL)
"""

# DuckDB SQL stating the time-weighted mean frequency over closed spans.
AVG_CPU_FREQUENCY_SQL = f"""
WITH bounds AS ({TRACE_BOUNDS_SQL}), {_FREQUENCY_EVENTS_SQL},
sp AS (SELECT trace_id, f, lead(ts) OVER (PARTITION BY trace_id, cpu ORDER BY ts, id) - ts AS d
       FROM fe),
agg AS (SELECT trace_id, CAST(sum(CAST(f AS HUGEINT) * d) AS DOUBLE) AS vd, sum(d) AS dd,
               min(f) AS fmin, max(f) AS fmax
        FROM sp WHERE d IS NOT NULL GROUP BY trace_id)
SELECT b.trace_id, round(agg.vd / agg.dd / 1000, 0) AS avg_frequency_mhz,
       CAST(agg.fmin // 1000 AS DOUBLE) AS min_frequency_mhz,
       CAST(agg.fmax // 1000 AS DOUBLE) AS max_frequency_mhz,
       round(agg.dd / 1e9, 2) AS total_time_sec, b.duration_sec AS trace_duration_sec
FROM bounds b LEFT JOIN agg USING (trace_id)
"""

# DuckDB SQL stating the time-weighted mean frequency, last spans closed at trace end.
AVG_CPU_FREQUENCY_CORRECTED_SQL = f"""
WITH bounds AS ({TRACE_BOUNDS_SQL}), {_FREQUENCY_EVENTS_SQL},
sp AS (SELECT fe.trace_id, fe.f,
              coalesce(lead(fe.ts) OVER (PARTITION BY fe.trace_id, fe.cpu ORDER BY fe.ts, fe.id),
                       b.end_ts) - fe.ts AS d
       FROM fe JOIN bounds b USING (trace_id)),
agg AS (SELECT trace_id, CAST(sum(CAST(f AS HUGEINT) * d) AS DOUBLE) AS vd, sum(d) AS dd,
               min(f) AS fmin, max(f) AS fmax
        FROM sp GROUP BY trace_id)
SELECT b.trace_id, round(agg.vd / agg.dd / 1000, 0) AS avg_frequency_mhz,
       round(agg.fmin / 1000, 0) AS min_frequency_mhz,
       round(agg.fmax / 1000, 0) AS max_frequency_mhz,
       round(agg.dd / 1e9, 2) AS total_time_sec, b.duration_sec AS trace_duration_sec
FROM bounds b LEFT JOIN agg USING (trace_id)
"""

# DuckDB SQL stating per-CPU time-weighted frequency and sleep-zeroed frequency, unrounded.
PER_CPU_FREQUENCY_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {FREQ_SPANS_SQL}, {TIMELINE_SQL},
fa AS (SELECT trace_id, cpu, CAST(sum(CAST(f AS HUGEINT) * d) AS DOUBLE) AS fd, sum(d) AS dd
       FROM fspan GROUP BY trace_id, cpu),
ta AS (SELECT trace_id, cpu, CAST(sum(CAST(e AS HUGEINT) * d) AS DOUBLE) AS ed, sum(d) AS dd
       FROM tspan GROUP BY trace_id, cpu)
SELECT ta.trace_id, ta.cpu, fa.fd / nullif(fa.dd, 0) / 1000 AS avg_mhz, fa.dd / 1e9 AS freq_seconds,
       ta.ed / nullif(ta.dd, 0) / 1000 AS effective_mhz, ta.dd / 1e9 AS span_seconds
FROM ta LEFT JOIN fa USING (trace_id, cpu)"""

# DuckDB SQL stating time-weighted frequency while CPUs are awake and their frequency is known.
ACTIVE_FREQUENCY_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {TIMELINE_SQL},
agg AS (SELECT trace_id, CAST(sum(CAST(f AS HUGEINT) * d) AS DOUBLE) AS fd, sum(d) AS dd FROM tspan
        WHERE (i IS NULL OR i < 1) AND f IS NOT NULL GROUP BY trace_id)
SELECT b.trace_id, agg.fd / nullif(agg.dd, 0) / 1000 AS active_mhz,
       coalesce(agg.dd, 0) / 1e9 AS active_seconds
FROM bounds b LEFT JOIN agg USING (trace_id)"""

# DuckDB SQL stating CPU-seconds and share of time per frequency.
FREQUENCY_RESIDENCY_SQL = f"""
WITH bounds AS ({TRACE_BOUNDS_SQL}), {_FREQUENCY_EVENTS_SQL},
sp AS (SELECT fe.trace_id, fe.f,
              coalesce(lead(fe.ts) OVER (PARTITION BY fe.trace_id, fe.cpu ORDER BY fe.ts, fe.id),
                       b.end_ts) - fe.ts AS d
       FROM fe JOIN bounds b USING (trace_id)),
per AS (SELECT trace_id, f AS freq_khz, count(*) AS entries, sum(d) AS dd
        FROM sp GROUP BY trace_id, f)
SELECT trace_id, freq_khz, entries, dd / 1e9 AS seconds,
       CASE WHEN sum(dd) OVER (PARTITION BY trace_id) = 0 THEN NULL
            ELSE dd / sum(dd) OVER (PARTITION BY trace_id) END AS share
FROM per
"""


def frequency_totals(t: TraceTables, mode: str = "compat",
                     bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per trace: ``vd`` = Σ f·d (kHz·ns), ``d`` = Σ d (ns), ``vmin``/``vmax`` kHz over spans."""
    return weighted_totals(frequency_spans(t, mode, bucket_ns), ["trace_id"], "freq")


def avg_cpu_frequency(t: TraceTables, mode: str = "compat",
                      bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Time-weighted mean frequency over frequency spans, all CPUs pooled, idle time included.

    ``compat``: each CPU's last span is dropped and MHz bounds are integer kHz
    divided by 1000.  ``corrected``: the last span ends at the trace end and MHz
    values are real quotients.  One row per trace; NULL values without spans.
    """
    corrected = check_mode(mode) == "corrected"
    tot = frequency_totals(t, mode, bucket_ns)
    to_mhz = (lambda c: F.round(khz_to_mhz(c), 0)) if corrected else \
        (lambda c: khz_to_mhz(c, truncate=True).cast("double"))
    return trace_bounds(t).join(tot, "trace_id", "left").select(
        "trace_id",
        F.round(rounded_ratio("vd", "d") / 1000, 0).alias("avg_frequency_mhz"),
        to_mhz("vmin").alias("min_frequency_mhz"),
        to_mhz("vmax").alias("max_frequency_mhz"),
        F.round(ns_to_sec("d"), 2).alias("total_time_sec"),
        F.col("duration_sec").alias("trace_duration_sec"))


def frequency_residency(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Residency histogram: CPU-seconds per frequency and its share of the trace's time."""
    spans = frequency_spans(t, "corrected", bucket_ns)
    per = spans.groupBy("trace_id", F.col("freq").cast("long").alias("freq_khz")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("dur").alias("_d"))
    total = per.groupBy("trace_id").agg(F.sum("_d").alias("_t"))
    return per.join(total, "trace_id").select(
        "trace_id", "freq_khz", "entries", ns_to_sec("_d").alias("seconds"),
        F.try_divide(F.col("_d").cast("double"), F.col("_t").cast("double")).alias("share"))


def active_frequency(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Time-weighted frequency while CPUs are awake and their frequency is known.

    Uses the corrected timeline; a span counts when its carried idle state is
    unknown, 0 or an exit, and its carried frequency is known.
    """
    tl = state_timeline(t, bucket_ns)
    awake = tl.filter(F.col("freq_khz").isNotNull()
                      & (F.col("idle_state").isNull() | (F.col("idle_state") < 1)))
    tot = weighted_totals(awake, ["trace_id"], "freq_khz")
    return trace_bounds(t).join(tot, "trace_id", "left").select(
        "trace_id", (rounded_ratio("vd", "d") / 1000).alias("active_mhz"),
        F.coalesce(ns_to_sec("d"), F.lit(0.0)).alias("active_seconds"))


def per_cpu_frequency(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per trace and CPU: time-weighted frequency and sleep-zeroed effective frequency."""
    cpus = (t.table("ftrace_event").filter(F.col("name").isin(FREQ_EVENT, IDLE_EVENT))
            .select("trace_id", "cpu").distinct())
    freq = weighted_totals(frequency_spans(t, "corrected", bucket_ns), ["trace_id", "cpu"], "freq")
    eff = weighted_totals(state_timeline(t, bucket_ns), ["trace_id", "cpu"], "effective_khz")
    return (cpus.join(freq.select("trace_id", "cpu", F.col("vd").alias("_fvd"), F.col("d").alias("_fd")),
                      ["trace_id", "cpu"], "left")
            .join(eff.select("trace_id", "cpu", F.col("vd").alias("_evd"), F.col("d").alias("_ed")),
                  ["trace_id", "cpu"], "left")
            .select("trace_id", "cpu",
                    (rounded_ratio("_fvd", "_fd") / 1000).alias("avg_mhz"),
                    ns_to_sec("_fd").alias("freq_seconds"),
                    (rounded_ratio("_evd", "_ed") / 1000).alias("effective_mhz"),
                    ns_to_sec("_ed").alias("span_seconds")))

