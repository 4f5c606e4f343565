"""Whether a scheduler change really helped: equal recording time, side effects, shifted work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schedlens.model import NS_PER_MS, TraceTables
from schedlens.operators.sequence import DEFAULT_BUCKET_NS
from schedlens.operators.traces import (BOUNDS_SQL, CAPTURE_PROFILES, STATE_EVENTS_SQL, profiled, trace_bounds)
from schedlens.operators.timeline import FREQ_SPANS_SQL
from schedlens.plans.compare import BASELINE_VARIANT, catalog_of, trace_measures
from schedlens.plans.profiling import FRAME_JANK_SQL, frame_jank
from schedlens.plans.scheduling import CONTEXT_SWITCH_STATS_SQL, WAKEUP_LATENCY_SQL, context_switch_stats, wakeup_pairs
from schedlens.sources.catalog import TRACE_CATALOG_SQL

# Control groups whose threads run in the background.
BACKGROUND_GROUPS = ("background", "system-background")

# DuckDB SQL stating the scheduler ranking by idle score over the first 10 s of every trace.
EQUAL_LENGTH_RANKING_SQL = f"""WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, cat AS ({TRACE_CATALOG_SQL}),
cut AS (SELECT trace_id, start_ts, least(end_ts, start_ts + 10000000000) AS end_ts FROM bounds),
e AS (SELECT _se.*, cut.end_ts FROM _se JOIN cut USING (trace_id) WHERE ts >= start_ts AND ts < start_ts + 10000000000),
i AS (SELECT trace_id, cpu, state, lead(ts) OVER (PARTITION BY trace_id, cpu ORDER BY ts, id) - ts AS d
      FROM e WHERE name = 'cpu_idle' AND state < 4000000000),
s AS (SELECT trace_id, sum(d * CASE WHEN state >= 2 THEN 3 WHEN state = 1 THEN 1 ELSE 0 END) AS wd,
             count(DISTINCT cpu) AS n FROM i WHERE d IS NOT NULL GROUP BY trace_id),
f AS (SELECT trace_id, state, coalesce(lead(ts) OVER (PARTITION BY trace_id, cpu ORDER BY ts, id), end_ts) - ts AS d
      FROM e WHERE name = 'cpu_frequency'),
m AS (SELECT trace_id, sum(state::HUGEINT * d)::DOUBLE / nullif(sum(d), 0) / 1000 AS mhz FROM f GROUP BY trace_id),
v AS (SELECT cat.workload, cat.variant, count(*) AS runs,
             count(*) FILTER (WHERE cut.end_ts - cut.start_ts < 10000000000) AS short_runs,
             avg(s.wd / nullif((cut.end_ts - cut.start_ts) * s.n, 0)) AS mean_score, avg(m.mhz) AS mean_mhz
      FROM cat LEFT JOIN cut USING (trace_id) LEFT JOIN s USING (trace_id) LEFT JOIN m USING (trace_id)
      WHERE cat.workload IS NOT NULL AND cat.variant IS NOT NULL GROUP BY cat.workload, cat.variant),
r AS (SELECT *, CASE WHEN mean_score IS NOT NULL THEN row_number() OVER (
             PARTITION BY workload ORDER BY mean_score DESC NULLS LAST, variant) END::INTEGER AS score_rank FROM v)
SELECT *, coalesce(score_rank = 1, false) AS winner FROM r"""

# DuckDB SQL stating whether fewer switches came without worse power, frames and background waits.
VERIFY_TUNING_WIN_SQL = f"""WITH cat AS ({TRACE_CATALOG_SQL}), sw AS ({CONTEXT_SWITCH_STATS_SQL}),
fq AS (WITH {BOUNDS_SQL}, {STATE_EVENTS_SQL}, {FREQ_SPANS_SQL}
       SELECT trace_id, sum(f::HUGEINT * d)::DOUBLE / nullif(sum(d), 0) / 1000 AS mhz FROM fspan GROUP BY trace_id),
fj AS ({FRAME_JANK_SQL}), wl AS ({WAKEUP_LATENCY_SQL}),
bg AS (SELECT trace_id, max(max_ms) AS ms FROM wl
       WHERE (trace_id, tid) IN (SELECT (trace_id, tid) FROM thread_group WHERE cgroup IN ('background', 'system-background'))
       GROUP BY trace_id),
v AS (SELECT cat.workload, cat.variant, avg(sw.switches_per_sec) AS switches_per_sec, avg(fq.mhz) AS avg_frequency_mhz,
             avg(fj.frame_drops) AS frame_drops, avg(fj.max_frame_ms) AS max_frame_ms, avg(bg.ms) AS background_wait_ms
      FROM cat LEFT JOIN sw USING (trace_id) LEFT JOIN fq USING (trace_id) LEFT JOIN fj USING (trace_id)
      LEFT JOIN bg USING (trace_id)
      WHERE cat.workload IS NOT NULL AND cat.variant IS NOT NULL GROUP BY cat.workload, cat.variant),
c AS (SELECT v.*, v.switches_per_sec < b.switches_per_sec AS fewer_switches,
             v.avg_frequency_mhz <= b.avg_frequency_mhz AS power_ok,
             CASE WHEN v.frame_drops IS NULL OR b.frame_drops IS NULL OR v.max_frame_ms IS NULL OR b.max_frame_ms IS NULL
                  THEN NULL ELSE v.frame_drops <= b.frame_drops AND v.max_frame_ms <= b.max_frame_ms END AS frames_ok,
             v.background_wait_ms <= b.background_wait_ms AS background_ok
      FROM v LEFT JOIN v b ON b.workload = v.workload AND b.variant = 'cfs')
SELECT *, coalesce(fewer_switches, false) AND coalesce(power_ok, true) AND coalesce(frames_ok, true)
          AND coalesce(background_ok, true) AS won FROM c"""

# DuckDB SQL stating each function's mean share of samples per scheduler, beside the baseline's.
PROFILE_SHIFT_SQL = f"""WITH cat AS ({TRACE_CATALOG_SQL}),
s AS (SELECT trace_id, CASE WHEN NOT regexp_full_match(symbol, '0[xX][0-9a-fA-F]+') THEN symbol END AS symbol, weight
      FROM samples),
tot AS (SELECT trace_id, sum(weight) AS w FROM s GROUP BY trace_id HAVING sum(weight) <> 0),
tr AS (SELECT tot.trace_id, cat.workload, cat.variant, tot.w FROM tot JOIN cat USING (trace_id)
       WHERE cat.workload IS NOT NULL AND cat.variant IS NOT NULL),
v AS (SELECT workload, variant, count(*) AS runs FROM tr GROUP BY workload, variant),
sy AS (SELECT DISTINCT tr.workload, s.symbol FROM s JOIN tr USING (trace_id)),
sh AS (SELECT tr.workload, tr.variant, s.symbol, sum(s.weight / tr.w) AS share
       FROM s JOIN tr USING (trace_id) GROUP BY tr.workload, tr.variant, s.symbol),
m AS (SELECT v.workload, v.variant, sy.symbol, v.runs, coalesce(sh.share, 0) / v.runs AS mean_share
      FROM v JOIN sy USING (workload) LEFT JOIN sh ON sh.workload = v.workload AND sh.variant = v.variant
                                                   AND sh.symbol IS NOT DISTINCT FROM sy.symbol)
SELECT m.*, b.mean_share AS baseline_share, m.mean_share / nullif(b.mean_share, 0) AS ratio
FROM m LEFT JOIN m b ON b.workload = m.workload AND b.variant = 'cfs' AND b.symbol IS NOT DISTINCT FROM m.symbol"""


def known_variants(t: TraceTables) -> DataFrame:
    """``trace_id, workload, variant`` of the listed traces whose file name tells both."""
    return catalog_of(t).filter("workload IS NOT NULL AND variant IS NOT NULL").select("trace_id", "workload", "variant")


def equal_length_scores(t: TraceTables, profile: str = "cpu", bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """``trace_id, start_ts, end_ts, duration_sec, score, mhz`` of every trace cut to ``profile``."""
    cut = profiled(t, profile)
    cut = cut.with_tables(ftrace_event=cut.ftrace_event.checkpoint(), bounds=cut.bounds.checkpoint())
    return trace_bounds(cut).join(trace_measures(cut, ("score", "mhz"), bucket_ns).drop("duration_sec"), "trace_id", "left")


def equal_length_ranking(scores: DataFrame, variants: DataFrame, profile: str = "cpu") -> DataFrame:
    """Rank each workload's schedulers by mean idle score over equally long recordings.

    ``scores`` is the table of :func:`equal_length_scores`.  ``short_runs`` counts traces that
    ended before the profile's duration.  Equal scores rank by name.
    """
    full = CAPTURE_PROFILES[profile][1] * NS_PER_MS
    means = variants.join(scores, "trace_id", "left").groupBy("workload", "variant").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("end_ts") - F.col("start_ts") < full, 1)).alias("short_runs"),
        F.avg("score").alias("mean_score"), F.avg("mhz").alias("mean_mhz"))
    w = Window.partitionBy("workload").orderBy(F.desc_nulls_last("mean_score"), "variant")
    rank = F.when(F.col("mean_score").isNotNull(), F.row_number().over(w)).cast("int")
    return means.withColumn("score_rank", rank).withColumn("winner", F.coalesce(F.col("score_rank") == 1, F.lit(False)))


def verify_tuning_win(t: TraceTables, baseline: str = BASELINE_VARIANT,
                      bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Whether a scheduler that switches less than the baseline won without side effects.

    Compares means over runs: power (average frequency), frames (drops and the longest frame)
    and the longest wait of a background thread.  A check is NULL where a side has no value.
    """
    background = t.table("thread_group").filter(F.col("cgroup").isin(*BACKGROUND_GROUPS)).select("trace_id", "tid")
    longest = wakeup_pairs(t, bucket_ns).groupBy("trace_id", "tid").agg(F.max("latency_ns").alias("ns"))
    waits = longest.join(background, ["trace_id", "tid"], "left_semi").groupBy("trace_id").agg(
        (F.max("ns") / NS_PER_MS).alias("background_wait_ms"))
    runs = (known_variants(t)
            .join(context_switch_stats(t).select("trace_id", "switches_per_sec"), "trace_id", "left")
            .join(trace_measures(t, ("mhz",), bucket_ns).select("trace_id", F.col("mhz").alias("avg_frequency_mhz")),
                  "trace_id", "left")
            .join(frame_jank(t).select("trace_id", "frame_drops", "max_frame_ms"), "trace_id", "left")
            .join(waits, "trace_id", "left"))
    values = ["switches_per_sec", "avg_frequency_mhz", "frame_drops", "max_frame_ms", "background_wait_ms"]
    # Every value of a comparison comes from one stored computation of the means.
    means = runs.groupBy("workload", "variant").agg(*[F.avg(c).alias(c) for c in values]).checkpoint()
    base = means.filter(F.col("variant") == baseline).select("workload", *[F.col(c).alias(f"_{c}") for c in values])

    def no_higher(c: str) -> F.Column:
        return F.col(c) <= F.col(f"_{c}")

    drops, longest_frame = no_higher("frame_drops"), no_higher("max_frame_ms")
    checks = means.join(base, "workload", "left").select(
        "workload", "variant", *values,
        (F.col("switches_per_sec") < F.col("_switches_per_sec")).alias("fewer_switches"),
        no_higher("avg_frequency_mhz").alias("power_ok"),
        F.when(drops.isNotNull() & longest_frame.isNotNull(), drops & longest_frame).alias("frames_ok"),
        no_higher("background_wait_ms").alias("background_ok"))
    won = F.coalesce("fewer_switches", F.lit(False))
    for c in ("power_ok", "frames_ok", "background_ok"):
        won = won & F.coalesce(c, F.lit(True))
    return checks.withColumn("won", won)


def profile_shift_by_variant(t: TraceTables, baseline: str = BASELINE_VARIANT) -> DataFrame:
    """Each function's mean share of profiler samples per scheduler, beside the baseline's.

    A function that a trace never ran has share 0 there.  Shares are added up per scheduler and
    divided by its number of traces, so no row is made for an absent function of a trace.
    Samples without a symbol and raw addresses count as one function, NULL.
    """
    name = F.when(~F.col("symbol").rlike("^0[xX][0-9a-fA-F]+$"), F.col("symbol"))
    per = t.table("samples").groupBy("trace_id", name.alias("symbol")).agg(F.sum("weight").alias("w"))
    total = per.groupBy("trace_id").agg(F.sum("w").alias("total")).filter("total <> 0").join(known_variants(t), "trace_id")
    runs = total.groupBy("workload", "variant").agg(F.count(F.lit(1)).alias("runs"))
    # NULL never equals NULL in a join: the function's name is joined as text beside a flag.
    key = [F.col("symbol").isNull().alias("_none"), F.coalesce("symbol", F.lit("")).alias("_name")]
    shares = per.join(total, "trace_id").groupBy("workload", "variant", *key).agg(
        F.sum(F.col("w") / F.col("total")).alias("share"))
    every = shares.select("workload", "_none", "_name").distinct().join(runs, "workload")
    means = every.join(shares, ["workload", "variant", "_none", "_name"], "left").withColumn(
        "mean_share", F.coalesce("share", F.lit(0.0)) / F.col("runs"))
    usual = F.max(F.when(F.col("variant") == baseline, F.col("mean_share"))).over(
        Window.partitionBy("workload", "_none", "_name"))
    return means.withColumn("baseline_share", usual).select(
        "workload", "variant", F.when(~F.col("_none"), F.col("_name")).alias("symbol"), "runs", "mean_share",
        "baseline_share", F.try_divide("mean_share", "baseline_share").alias("ratio"))
