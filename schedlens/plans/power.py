"""Power metrics: sleep-zeroed effective frequency, power efficiency and proxies.

A sleeping CPU draws almost nothing whatever its nominal frequency, so these
metrics count sleeping time at frequency 0.  Lower is better.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedlens.functions.columns import khz_to_mhz, ns_to_sec, rounded_ratio
from schedlens.model import FREQ_EVENT, IDLE_EVENT, TraceTables
from schedlens.operators.aggregates import weighted_totals
from schedlens.operators.sequence import DEFAULT_BUCKET_NS
from schedlens.operators.timeline import (COMPAT_POWER_SQL, FREQ_SPANS_SQL, IDLE_SPANS_SQL, TIMELINE_SQL,
                                          check_mode,
                                          compat_power_spans, frequency_events, frequency_spans, state_timeline)
from schedlens.operators.traces import BOUNDS_SQL, STATE_EVENTS_SQL, event_cpus, trace_bounds, unique_rows
from schedlens.plans.frequency import active_frequency, frequency_totals
from schedlens.plans.idle import idle_fraction


# DuckDB SQL stating the classic sleep-zeroed frequency (one-row state carry, last spans dropped).
EFFECTIVE_FREQUENCY_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {COMPAT_POWER_SQL},
agg AS (SELECT trace_id, CAST(sum(CAST(e AS HUGEINT) * d) AS DOUBLE) AS ed, sum(d) AS dd,
               count(DISTINCT cpu) AS n FROM pspan GROUP BY trace_id)
SELECT b.trace_id, round(agg.ed / nullif(agg.dd, 0) / 1000, 0) AS power_score_mhz,
       coalesce(agg.n, 0) AS cpu_count, round(agg.dd / agg.n / 1e9, 2) AS trace_duration_sec
FROM bounds b LEFT JOIN agg USING (trace_id)"""

# DuckDB SQL stating the sleep-zeroed frequency with full state carry, last spans closed.
EFFECTIVE_FREQUENCY_CORRECTED_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {TIMELINE_SQL},
agg AS (SELECT trace_id, CAST(sum(CAST(e AS HUGEINT) * d) AS DOUBLE) AS ed, sum(d) AS dd,
               count(DISTINCT cpu) AS n FROM tspan GROUP BY trace_id)
SELECT b.trace_id, round(agg.ed / nullif(agg.dd, 0) / 1000, 0) AS power_score_mhz,
       coalesce(agg.n, 0) AS cpu_count, round(agg.dd / agg.n / 1e9, 2) AS trace_duration_sec
FROM bounds b LEFT JOIN agg USING (trace_id)"""

# DuckDB SQL stating the classic power efficiency: mean over CPUs of sleep-zeroed
# frequency as a percentage of the trace's highest frequency.
POWER_EFFICIENCY_SCORE_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {COMPAT_POWER_SQL},
per AS (SELECT trace_id, cpu, CAST(sum(CAST(e AS HUGEINT) * d) AS DOUBLE) / nullif(sum(d), 0) AS m
        FROM pspan GROUP BY trace_id, cpu),
fx AS (SELECT trace_id, max(state) AS fmax FROM _se WHERE name = 'cpu_frequency' GROUP BY trace_id),
agg AS (SELECT per.trace_id, avg(per.m / fx.fmax) AS r, avg(per.m) AS am, any_value(fx.fmax) AS fmax
        FROM per JOIN fx USING (trace_id) GROUP BY per.trace_id)
SELECT agg.trace_id, round(100 * agg.r, 2) AS power_efficiency_score,
       round(agg.am / 1000, 0) AS avg_frequency_mhz, CAST(agg.fmax // 1000 AS DOUBLE) AS max_frequency_mhz,
       c.n AS cpu_count, b.T AS trace_duration_sec
FROM agg JOIN bounds b USING (trace_id) JOIN _cpus c USING (trace_id)"""

# DuckDB SQL stating the power efficiency with full state carry and last spans closed.
POWER_EFFICIENCY_SCORE_CORRECTED_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {TIMELINE_SQL},
per AS (SELECT trace_id, cpu, CAST(sum(CAST(e AS HUGEINT) * d) AS DOUBLE) / nullif(sum(d), 0) AS m
        FROM tspan GROUP BY trace_id, cpu),
fx AS (SELECT trace_id, max(state) AS fmax FROM _se WHERE name = 'cpu_frequency' GROUP BY trace_id),
agg AS (SELECT per.trace_id, avg(per.m / fx.fmax) AS r, avg(per.m) AS am, any_value(fx.fmax) AS fmax
        FROM per JOIN fx USING (trace_id) GROUP BY per.trace_id)
SELECT agg.trace_id, round(100 * agg.r, 2) AS power_efficiency_score,
       round(agg.am / 1000, 0) AS avg_frequency_mhz, round(agg.fmax / 1000, 0) AS max_frequency_mhz,
       c.n AS cpu_count, b.T AS trace_duration_sec
FROM agg JOIN bounds b USING (trace_id) JOIN _cpus c USING (trace_id)"""


# DuckDB SQL stating the ordered per-CPU timeline with the state in force on every span.
CPU_STATE_TIMELINE_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {TIMELINE_SQL}
SELECT trace_id, cpu, seq, start_ts, end_ts, f AS freq_khz, i AS idle_state, e AS effective_khz
FROM tspan"""

# DuckDB SQL stating the cubic power proxy: mean over time of (effective / peak frequency)^3.
POWER_PROXY_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {TIMELINE_SQL},
fx AS (SELECT trace_id, max(state) AS fmax FROM _se WHERE name = 'cpu_frequency' GROUP BY trace_id),
agg AS (SELECT t.trace_id, sum(pow(t.e / fx.fmax, 3) * t.d) / nullif(sum(t.d), 0) AS pp
        FROM tspan t JOIN fx USING (trace_id) GROUP BY t.trace_id)
SELECT b.trace_id, agg.pp AS power_proxy, 3.0::DOUBLE AS exponent
FROM bounds b LEFT JOIN agg USING (trace_id)"""

# DuckDB SQL for the unrounded mean frequency, peak frequency and idle fraction of each trace.
_FREQUENCY_AND_IDLE_SQL = """
fa AS (SELECT trace_id, CAST(sum(CAST(f AS HUGEINT) * d) AS DOUBLE) / nullif(sum(d), 0) AS avg_f,
              max(f) AS max_f FROM fspan GROUP BY trace_id),
ia AS (SELECT trace_id, coalesce(sum(d) FILTER (WHERE state >= 1 AND state < 4000000000), 0) AS sd
       FROM ispan GROUP BY trace_id),
idl AS (SELECT b.trace_id, coalesce(ia.sd, 0) / 1e9 / nullif(b.T * coalesce(c.n, 0), 0) AS idle
        FROM bounds b LEFT JOIN ia USING (trace_id) LEFT JOIN _cpus c USING (trace_id))"""

# DuckDB SQL stating the frequency-times-wakefulness ranking score.
RANKING_SCORE_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {FREQ_SPANS_SQL}, {IDLE_SPANS_SQL},
{_FREQUENCY_AND_IDLE_SQL}
SELECT b.trace_id, (fa.avg_f / fa.max_f) * (1 - idl.idle) AS ranking_score,
       100 * fa.avg_f / fa.max_f AS freq_pct_of_max
FROM bounds b LEFT JOIN fa USING (trace_id) LEFT JOIN idl USING (trace_id)"""

# DuckDB SQL stating the idle-share by active-frequency quadrant (cuts 50 % and 1200 MHz).
WORKLOAD_QUADRANT_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {IDLE_SPANS_SQL}, {TIMELINE_SQL},
ia AS (SELECT trace_id, coalesce(sum(d) FILTER (WHERE state >= 1 AND state < 4000000000), 0) AS sd
       FROM ispan GROUP BY trace_id),
idl AS (SELECT b.trace_id, 100 * coalesce(ia.sd, 0) / 1e9 / nullif(b.T * coalesce(c.n, 0), 0) AS idle_pct
        FROM bounds b LEFT JOIN ia USING (trace_id) LEFT JOIN _cpus c USING (trace_id)),
act AS (SELECT trace_id, CAST(sum(CAST(f AS HUGEINT) * d) AS DOUBLE) / nullif(sum(d), 0) / 1000 AS active_mhz
        FROM tspan WHERE (i IS NULL OR i < 1) AND f IS NOT NULL GROUP BY trace_id)
SELECT idl.trace_id, idl.idle_pct, act.active_mhz,
       CASE WHEN idl.idle_pct IS NULL OR act.active_mhz IS NULL THEN NULL
            WHEN idl.idle_pct >= 50 AND act.active_mhz < 1200 THEN 'best'
            WHEN idl.idle_pct >= 50 THEN 'race-to-idle'
            WHEN act.active_mhz < 1200 THEN 'spread-out'
            ELSE 'worst' END AS quadrant
FROM idl LEFT JOIN act USING (trace_id)"""


# DuckDB SQL stating mean frequency weighted by each CPU's capacity, and the capacity in use.
CAPACITY_WEIGHTED_FREQUENCY_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {FREQ_SPANS_SQL}, {TIMELINE_SQL},
ec AS (SELECT DISTINCT trace_id, cpu FROM ftrace_event WHERE name IN ('cpu_frequency', 'cpu_idle')),
ci AS (SELECT ec.trace_id, ec.cpu, i.capacity::DOUBLE AS c, i.max_khz, coalesce(i.capacity > 0 AND i.max_khz > 0, false) AS used
       FROM ec LEFT JOIN cpu_info i USING (trace_id, cpu)),
n AS (SELECT trace_id, count(*) FILTER (WHERE used) AS cpu_count, count(*) FILTER (WHERE NOT used) AS cpus_left_out
      FROM ci GROUP BY trace_id),
fa AS (SELECT trace_id, sum(c * f * d) / nullif(sum(c * d), 0) / 1000 AS m FROM fspan JOIN ci USING (trace_id, cpu)
       WHERE used GROUP BY trace_id),
ta AS (SELECT trace_id, sum(c * e * d) / nullif(sum(c * d), 0) / 1000 AS m,
              100 * sum(c * e / max_khz * d) / nullif(sum(c * d), 0) AS u FROM tspan JOIN ci USING (trace_id, cpu)
       WHERE used GROUP BY trace_id)
SELECT b.trace_id, fa.m AS weighted_mhz, ta.m AS weighted_effective_mhz, ta.u AS capacity_used_pct,
       coalesce(n.cpu_count, 0) AS cpu_count, coalesce(n.cpus_left_out, 0) AS cpus_left_out
FROM bounds b LEFT JOIN n USING (trace_id) LEFT JOIN fa USING (trace_id) LEFT JOIN ta USING (trace_id)"""


def power_spans(t: TraceTables, mode: str = "compat",
                bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Spans with effective frequency ``e`` (kHz): one-row carry in ``compat``, full carry otherwise."""
    if check_mode(mode) == "compat":
        return compat_power_spans(t, bucket_ns)
    return state_timeline(t, bucket_ns).withColumnRenamed("effective_khz", "e")


def effective_frequency(t: TraceTables, mode: str = "compat",
                        bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Pooled time-weighted effective frequency Σe·d / Σd in MHz, sleep counted as 0.

    The reported duration is Σd / N: CPU-seconds covered per CPU.
    """
    tot = weighted_totals(power_spans(t, mode, bucket_ns), ["trace_id"], "e", pre_by=["cpu"])
    n = F.coalesce("n_cpu", F.lit(0))
    return trace_bounds(t).join(tot, "trace_id", "left").select(
        "trace_id", F.round(rounded_ratio("vd", "d") / 1000, 0).alias("power_score_mhz"),
        n.cast("long").alias("cpu_count"),
        F.round(rounded_ratio(ns_to_sec("d"), "n_cpu"), 2).alias("trace_duration_sec"))


def max_frequency(t: TraceTables) -> DataFrame:
    """``trace_id, fmax``: the greatest ``cpu_frequency`` state of each trace (kHz)."""
    return frequency_events(t).groupBy("trace_id").agg(F.max("freq").alias("fmax"))


def power_efficiency_score(t: TraceTables, mode: str = "compat",
                           bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Unweighted mean over CPUs of each CPU's effective frequency, as % of the trace's peak.

    One row per trace with at least one span and a frequency event.
    """
    corrected = check_mode(mode) == "corrected"
    per_cpu = weighted_totals(power_spans(t, mode, bucket_ns), ["trace_id", "cpu"], "e")
    per_cpu = per_cpu.select("trace_id", "cpu", rounded_ratio("vd", "d").alias("_m"))
    fmax = max_frequency(t)
    agg = per_cpu.join(fmax, "trace_id").groupBy("trace_id").agg(
        F.avg(F.try_divide(F.col("_m"), F.col("fmax").cast("double"))).alias("_share"), F.avg("_m").alias("_avg"),
        F.first("fmax").alias("fmax"))
    max_mhz = F.round(khz_to_mhz("fmax"), 0) if corrected else \
        khz_to_mhz("fmax", truncate=True).cast("double")
    return (agg.join(trace_bounds(t), "trace_id").join(event_cpus(t), "trace_id", "left")
            .select("trace_id", F.round(F.col("_share") * 100, 2).alias("power_efficiency_score"),
                    F.round(F.col("_avg") / 1000, 0).alias("avg_frequency_mhz"),
                    max_mhz.alias("max_frequency_mhz"),
                    F.coalesce("cpu_count", F.lit(0)).cast("long").alias("cpu_count"),
                    F.col("duration_sec").alias("trace_duration_sec")))


def power_proxy(t: TraceTables, exponent: float = 3.0,
                bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Σ (e / fmax)^k · d / Σ d over all corrected spans: dynamic power grows with f^2..f^3."""
    spans = state_timeline(t, bucket_ns)
    per_e = spans.groupBy("trace_id", "effective_khz").agg(F.sum("dur").alias("_d"))
    k = float(exponent)
    agg = per_e.join(max_frequency(t), "trace_id").groupBy("trace_id").agg(
        F.sum(F.pow(F.try_divide(F.col("effective_khz").cast("double"), F.col("fmax")), k)
              * F.col("_d")).alias("_num"),
        F.sum("_d").alias("_den"))
    return trace_bounds(t).join(agg, "trace_id", "left").select(
        "trace_id", rounded_ratio("_num", "_den").alias("power_proxy"), F.lit(k).alias("exponent"))


def ranking_score(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """(average / maximum frequency) × (1 − idle fraction); lower is better."""
    freq = frequency_totals(t, "corrected", bucket_ns).select(
        "trace_id", rounded_ratio("vd", "d").alias("_avg"), F.col("vmax").alias("_max"))
    idle = idle_fraction(t, bucket_ns).select("trace_id", "idle_pct")
    ratio = rounded_ratio("_avg", "_max")
    return (trace_bounds(t).select("trace_id").join(freq, "trace_id", "left")
            .join(idle, "trace_id", "left")
            .select("trace_id", (ratio * (1 - F.col("idle_pct") / 100)).alias("ranking_score"),
                    (ratio * 100).alias("freq_pct_of_max")))


def workload_quadrant(t: TraceTables, idle_cut: float = 50.0, mhz_cut: float = 1200.0,
                      bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Classify traces by idle share and active frequency into four power quadrants."""
    idle = idle_fraction(t, bucket_ns).select("trace_id", "idle_pct")
    act = active_frequency(t, bucket_ns).select("trace_id", "active_mhz")
    hi_idle = F.col("idle_pct") >= idle_cut
    hi_mhz = F.col("active_mhz") >= mhz_cut
    quadrant = (F.when(F.col("idle_pct").isNull() | F.col("active_mhz").isNull(), None)
                .when(hi_idle & ~hi_mhz, "best").when(hi_idle & hi_mhz, "race-to-idle")
                .when(~hi_idle & ~hi_mhz, "spread-out").otherwise("worst"))
    return idle.join(act, "trace_id", "left").select("trace_id", "idle_pct", "active_mhz",
                                                     quadrant.alias("quadrant"))


def cpu_state_timeline(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per-CPU timeline for export: position, span bounds and the state in force."""
    return state_timeline(t, bucket_ns).select(
        "trace_id", "cpu", "seq", "start_ts", "end_ts", "freq_khz", "idle_state", "effective_khz")


def capacity_weighted_frequency(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Mean frequency with each CPU weighted by its computing capacity, and the capacity in use.

    On phones with unequal CPUs a small core at full speed does little.  CPUs without a known
    capacity and highest frequency are only counted.  Sums over time are exact per CPU; the
    weights are applied to those few rows.
    """
    cpus = t.table("ftrace_event").filter(F.col("name").isin(FREQ_EVENT, IDLE_EVENT)).select("trace_id", "cpu").distinct()
    info = unique_rows(t.table("cpu_info"), ("trace_id", "cpu")).filter("capacity > 0 AND max_khz > 0").select(
        "trace_id", "cpu", F.col("capacity").cast("double").alias("c"), "max_khz")
    keys = ["trace_id", "cpu"]
    freq = weighted_totals(frequency_spans(t, "corrected", bucket_ns), keys, "freq").select(
        *keys, F.col("vd").alias("fd"), F.col("d").alias("f_ns"))
    eff = weighted_totals(state_timeline(t, bucket_ns), keys, "effective_khz").select(
        *keys, F.col("vd").alias("ed"), F.col("d").alias("e_ns"))
    x = cpus.join(info, keys, "left").join(freq, keys, "left").join(eff, keys, "left")

    def mean(value: F.Column, ns: str) -> F.Column:
        return F.try_divide(F.sum(F.col("c") * value), F.sum(F.col("c") * F.col(ns)))

    sums = x.groupBy("trace_id").agg(
        (mean(F.col("fd"), "f_ns") / 1000).alias("weighted_mhz"),
        (mean(F.col("ed"), "e_ns") / 1000).alias("weighted_effective_mhz"),
        (mean(F.col("ed") / F.col("max_khz"), "e_ns") * 100).alias("capacity_used_pct"),
        F.count("c").alias("cpu_count"), F.count(F.when(F.col("c").isNull(), 1)).alias("cpus_left_out"))
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("cpu_count", "cpus_left_out")]
    return t.table("ftrace_event").select("trace_id").distinct().join(sums, "trace_id", "left").select(
        "trace_id", "weighted_mhz", "weighted_effective_mhz", "capacity_used_pct", *counted)
