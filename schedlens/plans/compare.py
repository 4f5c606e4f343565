"""Cross-run scheduler comparison: grades, run averages, improvements, winners, controls.

Scores compare only within one workload, and each scheduler variant is
recorded at least three times, so everything here groups traces by the
catalog's ``workload`` and ``variant``.  The per-trace inputs are gathered once
by :func:`trace_measures`; jobs that use several of them read that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schedlens.functions.columns import rounded_ratio
from schedlens.model import TraceTables
from schedlens.operators.sequence import DEFAULT_BUCKET_NS
from schedlens.operators.timeline import FREQ_SPANS_SQL, IDLE_SPANS_SQL
from schedlens.operators.traces import (BOUNDS_SQL, COUNTER_SPANS_SQL, STATE_EVENTS_SQL, counter_samples,
                                        trace_bounds)
from schedlens.plans.frequency import frequency_totals
from schedlens.plans.idle import idle_fraction, tiered_idle_value, weighted_idle_value
from schedlens.plans.power import power_spans
from schedlens.plans.profiling import frame_jank
from schedlens.operators.aggregates import weighted_totals
from schedlens.sources.catalog import TRACE_CATALOG_SQL, trace_catalog

BASELINE_VARIANT = "cfs"

# Grade cut points (Poor / Moderate / Good / Excellent) of the two idle scores.
WEIGHTED_CUTS = (0.3, 0.8, 1.5)
TIERED_CUTS = (0.5, 1.0, 1.5)


# DuckDB SQL fragments for the per-trace inputs of the comparisons, all unrounded:
# the classic weighted idle score, the counter-based tiered score, corrected mean
# frequency and idle share, frames over budget, and the catalog.
_COMPARE_INPUTS_SQL = f"""{BOUNDS_SQL}, {STATE_EVENTS_SQL}, {FREQ_SPANS_SQL}, {IDLE_SPANS_SQL},
{COUNTER_SPANS_SQL},
cat AS ({TRACE_CATALOG_SQL}),
_wsp AS (SELECT trace_id, cpu, state, lead(ts) OVER (PARTITION BY trace_id, cpu ORDER BY ts, id) - ts AS d
         FROM _se WHERE name = 'cpu_idle' AND state < 4000000000),
_wagg AS (SELECT trace_id, count(DISTINCT cpu) AS n,
                 sum(CASE WHEN state >= 2 THEN 3 WHEN state = 1 THEN 1 ELSE 0 END * d) / 1e9 AS wd
          FROM _wsp WHERE d IS NOT NULL GROUP BY trace_id),
_tk AS (SELECT *, CASE WHEN value >= 3 THEN 3 WHEN value = 2 THEN 2 WHEN value = 1 THEN 1 ELSE 0 END AS w
        FROM cspan WHERE value >= 0),
_tn AS (SELECT trace_id, count(DISTINCT cpu) AS n FROM cspan GROUP BY trace_id),
_tw AS (SELECT trace_id, sum(w * dur) / 1e9 AS wd FROM _tk GROUP BY trace_id),
tiered AS (SELECT _tn.trace_id, coalesce(_tw.wd, 0) / nullif(b.T * _tn.n, 0) AS score
           FROM _tn JOIN bounds b USING (trace_id) LEFT JOIN _tw USING (trace_id)),
_fa AS (SELECT trace_id, CAST(sum(CAST(f AS HUGEINT) * d) AS DOUBLE) / nullif(sum(d), 0) / 1000 AS mhz
        FROM fspan GROUP BY trace_id),
_ia AS (SELECT trace_id, coalesce(sum(d) FILTER (WHERE state >= 1 AND state < 4000000000), 0) AS sd
        FROM ispan GROUP BY trace_id),
_dr AS (SELECT trace_id, count(*) FILTER (WHERE dur > 33333333) AS drops
        FROM (SELECT DISTINCT trace_id, frame_id, dur FROM frames WHERE dur IS NOT NULL) GROUP BY trace_id),
m AS (SELECT b.trace_id, b.T AS duration_sec, _wagg.wd / nullif(b.T * _wagg.n, 0) AS score, _fa.mhz,
             100 * coalesce(_ia.sd, 0) / 1e9 / nullif(b.T * coalesce(c.n, 0), 0) AS idle_pct,
             coalesce(_dr.drops, 0) AS drops
      FROM bounds b LEFT JOIN _wagg USING (trace_id) LEFT JOIN _fa USING (trace_id)
      LEFT JOIN _ia USING (trace_id) LEFT JOIN _cpus c USING (trace_id) LEFT JOIN _dr USING (trace_id)),
mc AS (SELECT m.*, cat.workload, cat.variant FROM m JOIN cat USING (trace_id)
       WHERE cat.workload IS NOT NULL)"""

# DuckDB SQL stating the grade of every trace's weighted and tiered idle score.
SCORE_BAND_SQL = f"""WITH {_COMPARE_INPUTS_SQL},
x AS (SELECT trace_id, 'weighted' AS scale, score FROM m
      UNION ALL SELECT trace_id, 'tiered', score FROM tiered)
SELECT trace_id, scale, score,
       CASE WHEN score IS NULL THEN NULL
            WHEN scale = 'weighted' THEN CASE WHEN score < 0.3 THEN 'Poor' WHEN score < 0.8 THEN 'Moderate'
                                              WHEN score < 1.5 THEN 'Good' ELSE 'Excellent' END
            ELSE CASE WHEN score < 0.5 THEN 'Poor' WHEN score < 1.0 THEN 'Moderate'
                      WHEN score <= 1.5 THEN 'Good' ELSE 'Excellent' END END AS band
FROM x"""

# DuckDB SQL stating the mean, spread and count of repeated runs of the weighted score.
AVERAGE_RUNS_SQL = f"""WITH {_COMPARE_INPUTS_SQL}
SELECT workload, variant, count(score) AS runs, avg(score) AS mean, stddev_samp(score) AS stddev,
       count(score) < 3 AS too_few
FROM mc WHERE variant IS NOT NULL AND score IS NOT NULL GROUP BY workload, variant"""

# DuckDB SQL stating each variant's change in mean weighted score against 'cfs'.
RELATIVE_IMPROVEMENT_SQL = f"""WITH {_COMPARE_INPUTS_SQL},
a AS (SELECT workload, variant, avg(score) AS value FROM mc
      WHERE variant IS NOT NULL AND score IS NOT NULL GROUP BY workload, variant),
base AS (SELECT workload, value AS baseline_value FROM a WHERE variant = 'cfs')
SELECT a.workload, a.variant, a.value, base.baseline_value, a.value - base.baseline_value AS difference,
       CASE WHEN base.baseline_value IS NULL OR base.baseline_value = 0 THEN NULL
            ELSE 100 * (a.value - base.baseline_value) / base.baseline_value END AS improvement_pct
FROM a LEFT JOIN base USING (workload)"""

# DuckDB SQL stating the rank of variants by frequency then idle share, frame drops gating.
RANK_VARIANTS_SQL = f"""WITH {_COMPARE_INPUTS_SQL},
v AS (SELECT workload, variant, avg(mhz) AS mean_mhz, avg(idle_pct) AS mean_idle_pct,
             avg(drops) AS mean_drops FROM mc GROUP BY workload, variant),
base AS (SELECT workload, mean_drops AS base_drops FROM v WHERE variant = 'cfs'),
e AS (SELECT v.*, coalesce(v.mean_drops <= base.base_drops, base.base_drops IS NULL) AS eligible
      FROM v LEFT JOIN base USING (workload)),
r AS (SELECT workload, variant, CAST(rank() OVER (PARTITION BY workload
             ORDER BY mean_mhz ASC NULLS LAST, mean_idle_pct DESC NULLS LAST, variant) AS INTEGER) AS rank
      FROM e WHERE eligible)
SELECT e.workload, e.variant, e.mean_mhz, e.mean_idle_pct, e.mean_drops, e.eligible, r.rank,
       coalesce(r.rank = 1, false) AS winner
FROM e LEFT JOIN r USING (workload, variant)"""

# DuckDB SQL stating the variants no other variant matches or beats on frequency and idle share.
PARETO_VARIANTS_SQL = f"""WITH {_COMPARE_INPUTS_SQL},
v AS (SELECT workload, variant, avg(mhz) AS mean_mhz, avg(idle_pct) AS mean_idle_pct FROM mc
      GROUP BY workload, variant),
k AS (SELECT * FROM v WHERE mean_mhz IS NOT NULL AND mean_idle_pct IS NOT NULL),
s AS (SELECT * FROM k a WHERE NOT EXISTS (
          SELECT 1 FROM k b WHERE b.workload = a.workload AND b.variant IS DISTINCT FROM a.variant
            AND b.mean_mhz <= a.mean_mhz AND b.mean_idle_pct >= a.mean_idle_pct
            AND (b.mean_mhz < a.mean_mhz OR b.mean_idle_pct > a.mean_idle_pct)))
SELECT workload, variant, mean_mhz, mean_idle_pct, count(*) OVER (PARTITION BY workload) AS survivors,
       count(*) OVER (PARTITION BY workload) = 1 AS clear_winner
FROM s"""

# DuckDB SQL stating runs whose duration is more than 10 % away from their workload's median.
VALIDATE_RUNS_SQL = f"""WITH {_COMPARE_INPUTS_SQL},
md AS (SELECT workload, median(duration_sec) AS median_sec FROM mc GROUP BY workload)
SELECT mc.trace_id, mc.workload, mc.duration_sec, md.median_sec,
       CASE WHEN md.median_sec = 0 THEN NULL ELSE abs(mc.duration_sec - md.median_sec) / md.median_sec END
           AS deviation,
       CASE WHEN md.median_sec = 0 THEN NULL
            ELSE abs(mc.duration_sec - md.median_sec) / md.median_sec > 0.10 END AS flagged
FROM mc JOIN md USING (workload)"""

# DuckDB SQL for the battery drain of every trace with charge samples, in µAh per hour.
BATTERY_DRAIN_SQL = """
ch AS (SELECT DISTINCT c.trace_id, c.id, c.ts, c.value FROM counter c
       JOIN counter_track t ON t.trace_id = c.trace_id AND t.id = c.track_id
       WHERE t.name = 'batt.charge_uah'),
fv AS (SELECT trace_id, value AS first_v, ts AS t0 FROM ch
       QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY ts, id) = 1),
lv AS (SELECT trace_id, value AS last_v, ts AS t1 FROM ch
       QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY ts DESC, id DESC) = 1),
cnt AS (SELECT trace_id, count(*) AS n FROM ch GROUP BY trace_id),
dr AS (SELECT trace_id, CASE WHEN n < 2 OR t1 = t0 THEN NULL
                            ELSE (first_v - last_v) / ((t1 - t0) / 3.6e12) END AS drain
       FROM cnt JOIN fv USING (trace_id) JOIN lv USING (trace_id))"""

# DuckDB SQL stating battery drain per trace and its per-workload correlation with the weighted score.
BATTERY_CORRELATION_SQL = f"""WITH {_COMPARE_INPUTS_SQL}, {BATTERY_DRAIN_SQL},
x AS (SELECT dr.trace_id, mc.workload, dr.drain AS drain_uah_per_hour, mc.score
      FROM dr JOIN mc USING (trace_id)),
cw AS (SELECT workload,
              CASE WHEN count(*) < 2 OR stddev_samp(drain_uah_per_hour) = 0 OR stddev_samp(score) = 0
                   THEN NULL
                   ELSE covar_samp(drain_uah_per_hour, score)
                        / (stddev_samp(drain_uah_per_hour) * stddev_samp(score)) END AS correlation
       FROM x WHERE drain_uah_per_hour IS NOT NULL AND score IS NOT NULL GROUP BY workload)
SELECT x.trace_id, x.workload, x.drain_uah_per_hour, x.score, cw.correlation
FROM x LEFT JOIN cw USING (workload)"""

# DuckDB SQL stating the end-to-end comparison: run averages and grade of the weighted
# score, improvement over 'cfs', frequency, idle and drop means with the winner,
# flagged runs and mean battery drain per workload and variant.
SCHEDULER_COMPARISON_REPORT_SQL = f"""WITH {_COMPARE_INPUTS_SQL}, {BATTERY_DRAIN_SQL},
a AS (SELECT workload, variant, count(score) AS runs, avg(score) AS mean FROM mc
      WHERE variant IS NOT NULL AND score IS NOT NULL GROUP BY workload, variant),
base AS (SELECT workload, mean AS base_mean FROM a WHERE variant = 'cfs'),
v AS (SELECT workload, variant, avg(mhz) AS mean_mhz, avg(idle_pct) AS mean_idle_pct,
             avg(drops) AS mean_drops FROM mc GROUP BY workload, variant),
vb AS (SELECT workload, mean_drops AS base_drops FROM v WHERE variant = 'cfs'),
e AS (SELECT v.*, coalesce(v.mean_drops <= vb.base_drops, vb.base_drops IS NULL) AS eligible
      FROM v LEFT JOIN vb USING (workload)),
r AS (SELECT workload, variant, rank() OVER (PARTITION BY workload
             ORDER BY mean_mhz ASC NULLS LAST, mean_idle_pct DESC NULLS LAST, variant) AS rk
      FROM e WHERE eligible),
md AS (SELECT workload, median(duration_sec) AS median_sec FROM mc GROUP BY workload),
fl AS (SELECT mc.workload, mc.variant,
              count(*) FILTER (WHERE md.median_sec <> 0
                               AND abs(mc.duration_sec - md.median_sec) / md.median_sec > 0.10) AS flagged
       FROM mc JOIN md USING (workload) GROUP BY mc.workload, mc.variant),
dm AS (SELECT mc.workload, mc.variant, avg(dr.drain) AS mean_drain
       FROM mc JOIN dr USING (trace_id) GROUP BY mc.workload, mc.variant)
SELECT a.workload, a.variant, a.runs, a.runs < 3 AS too_few, a.mean AS mean_score,
       CASE WHEN a.mean IS NULL THEN NULL WHEN a.mean < 0.3 THEN 'Poor' WHEN a.mean < 0.8 THEN 'Moderate'
            WHEN a.mean < 1.5 THEN 'Good' ELSE 'Excellent' END AS band,
       CASE WHEN base.base_mean IS NULL OR base.base_mean = 0 THEN NULL
            ELSE 100 * (a.mean - base.base_mean) / base.base_mean END AS improvement_pct,
       e.mean_mhz, e.mean_idle_pct, e.mean_drops, coalesce(r.rk = 1, false) AS winner,
       coalesce(fl.flagged, 0) AS flagged_runs, dm.mean_drain
FROM a LEFT JOIN base USING (workload) LEFT JOIN e USING (workload, variant)
LEFT JOIN r USING (workload, variant) LEFT JOIN fl USING (workload, variant)
LEFT JOIN dm USING (workload, variant)"""

def band(score, scale: str = "weighted"):
    """Grade a score column; a value on a cut takes the higher band, except that
    the tiered scale's top cut (1.5) is still Good."""
    s = F.col(score) if isinstance(score, str) else score
    if scale == "weighted":
        a, b, c = WEIGHTED_CUTS
        top = s >= c
    else:
        a, b, c = TIERED_CUTS
        top = s > c
    return (F.when(s.isNull(), None).when(s < a, "Poor").when(s < b, "Moderate")
            .when(~top, "Good").otherwise("Excellent"))


def score_band(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Grade every trace's weighted (event-based) and tiered (counter-based) idle score."""
    weighted = weighted_idle_value(t, "compat", bucket_ns).select(
        "trace_id", F.lit("weighted").alias("scale"), "score")
    tiered = tiered_idle_value(t, bucket_ns).select("trace_id", F.lit("tiered").alias("scale"), "score")
    both = weighted.unionByName(tiered)
    grade = F.when(F.col("scale") == "weighted", band("score", "weighted")).otherwise(band("score", "tiered"))
    return both.withColumn("band", grade)


def battery_drain(t: TraceTables) -> DataFrame:
    """``trace_id, drain_uah_per_hour``: (first − last charge) per hour of elapsed time."""
    s = counter_samples(t, "batt.charge_uah")
    agg = s.groupBy("trace_id").agg(
        F.min(F.struct("ts", "id", "value")).alias("_first"),
        F.max(F.struct("ts", "id", "value")).alias("_last"),
        F.count_distinct("id").alias("_n"))
    hours = (F.col("_last.ts") - F.col("_first.ts")).cast("double") / 3.6e12
    drain = F.when(F.col("_n") >= 2, F.try_divide(F.col("_first.value") - F.col("_last.value"), hours))
    return agg.select("trace_id", drain.alias("drain_uah_per_hour"), F.lit(True).alias("_has_charge"))


MEASURES = ("score", "mhz", "idle_pct", "power_mhz", "drops", "drain")


def trace_measures(t: TraceTables, want: tuple[str, ...] = MEASURES,
                   bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per-trace inputs of the comparisons, one row per trace with events.

    ``score`` (compat weighted idle score), ``mhz`` (corrected average frequency),
    ``idle_pct`` (corrected idle percentage), ``power_mhz`` (corrected effective
    frequency), ``drops`` (frames over budget, 0 for a trace without frames; the
    ``frames`` table itself must be loaded) and ``drain``
    (``drain_uah_per_hour`` and ``_has_charge``), all unrounded, plus
    ``duration_sec``.  Only the parts in ``want`` are computed.
    """
    out = trace_bounds(t).select("trace_id", "duration_sec")
    if "score" in want:
        out = out.join(weighted_idle_value(t, "compat", bucket_ns), "trace_id", "left")
    if "mhz" in want:
        freq = frequency_totals(t, "corrected", bucket_ns).select(
            "trace_id", (rounded_ratio("vd", "d") / 1000).alias("mhz"))
        out = out.join(freq, "trace_id", "left")
    if "idle_pct" in want:
        out = out.join(idle_fraction(t, bucket_ns).select("trace_id", "idle_pct"), "trace_id", "left")
    if "power_mhz" in want:
        eff = weighted_totals(power_spans(t, "corrected", bucket_ns), ["trace_id"], "e").select(
            "trace_id", (rounded_ratio("vd", "d") / 1000).alias("power_mhz"))
        out = out.join(eff, "trace_id", "left")
    if "drops" in want:
        out = out.join(frame_jank(t).select("trace_id", F.col("frame_drops").alias("drops")),
                       "trace_id", "left")
        out = out.withColumn("drops", F.coalesce("drops", F.lit(0)).cast("long"))
    if "drain" in want:
        if t.counter is not None and t.counter_track is not None:
            out = out.join(battery_drain(t), "trace_id", "left")
        else:
            out = (out.withColumn("drain_uah_per_hour", F.lit(None).cast("double"))
                   .withColumn("_has_charge", F.lit(False)))
        out = out.withColumn("_has_charge", F.coalesce("_has_charge", F.lit(False)))
    return out


def with_catalog(measures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach workload and variant; traces without a parsed workload are left out."""
    cat = catalog.filter(F.col("workload").isNotNull() & F.col("variant").isNotNull()).select(
        "trace_id", "workload", "variant")
    return measures.join(cat, "trace_id")


def average_runs(measures: DataFrame, catalog: DataFrame, metric: str = "score",
                 min_runs: int = 3) -> DataFrame:
    """Mean, sample spread and count of repeated runs per workload and variant."""
    m = with_catalog(measures, catalog).filter(F.col(metric).isNotNull())
    runs = F.count(metric)
    return m.groupBy("workload", "variant").agg(
        runs.alias("runs"), F.avg(metric).alias("mean"), F.stddev_samp(metric).alias("stddev"),
        (runs < min_runs).alias("too_few"))


def relative_improvement(averages: DataFrame, baseline: str = BASELINE_VARIANT,
                         direction: str = "higher") -> DataFrame:
    """Each variant's change against the baseline variant of its workload."""
    if direction not in ("higher", "lower"):
        raise ValueError("direction must be 'higher' or 'lower'")
    rows = averages.filter(F.col("mean").isNotNull()).select("workload", "variant", F.col("mean").alias("value"))
    base = rows.filter(F.col("variant") == baseline).select("workload", F.col("value").alias("baseline_value"))
    sign = -1.0 if direction == "lower" else 1.0
    diff = F.col("value") - F.col("baseline_value")
    pct = F.when(F.col("baseline_value") != 0,
                 F.lit(100.0 * sign) * diff / F.col("baseline_value"))
    return rows.join(base, "workload", "left").select(
        "workload", "variant", "value", "baseline_value", diff.alias("difference"),
        pct.alias("improvement_pct"))


def variant_means(measures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per workload and variant: mean score, frequency, idle share and frame drops over runs.

    Measures that were not computed are NULL.
    """
    m = with_catalog(measures, catalog)
    means = [(F.avg(c) if c in m.columns else F.lit(None).cast("double")).alias(f"mean_{c}")
             for c in ("score", "mhz", "idle_pct", "drops")]
    return m.groupBy("workload", "variant").agg(*means)


def rank_variants(measures: DataFrame, catalog: DataFrame,
                  baseline: str = BASELINE_VARIANT, by: str = "frequency") -> DataFrame:
    """Rank variants by lower frequency, then higher idle share; more frame drops than
    the baseline rules a variant out.  ``by="score"`` ranks by higher mean idle score
    and adds it as ``mean_score``."""
    orders = {"frequency": [F.asc_nulls_last("mean_mhz"), F.desc_nulls_last("mean_idle_pct")],
              "score": [F.desc_nulls_last("mean_score")]}
    if by not in orders:
        raise ValueError(f"by must be one of {tuple(orders)}, got {by!r}")
    v = variant_means(measures, catalog)
    base = v.filter(F.col("variant") == baseline).select("workload", F.col("mean_drops").alias("_base_drops"))
    v = v.join(base, "workload", "left").withColumn(
        "eligible", F.coalesce(F.col("mean_drops") <= F.col("_base_drops"), F.col("_base_drops").isNull()))
    w = Window.partitionBy("workload").orderBy(
        F.desc("eligible"), *orders[by], "variant")
    rank = F.when(F.col("eligible"), F.row_number().over(w)).cast("int")
    return v.withColumn("rank", rank).select(
        "workload", "variant", *(["mean_score"] if by == "score" else []),
        "mean_mhz", "mean_idle_pct", "mean_drops", "eligible", "rank",
        F.coalesce(F.col("rank") == 1, F.lit(False)).alias("winner"))


def pareto_variants(measures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Variants no other variant matches or beats on both frequency and idle share.

    A skyline by sorting instead of comparing all pairs: after grouping equal
    frequencies, a variant is dominated when a strictly lower frequency reaches
    at least its idle share (running maximum) or an equal frequency exceeds it.
    """
    v = variant_means(measures, catalog).filter(
        F.col("mean_mhz").isNotNull() & F.col("mean_idle_pct").isNotNull())
    # All from one computation of the means: joining two could miss rows whose last bits differ.
    v = v.withColumn("_step", F.dense_rank().over(Window.partitionBy("workload").orderBy("mean_mhz")))
    steps = Window.partitionBy("workload").orderBy("_step")
    lower = F.max("mean_idle_pct").over(steps.rangeBetween(Window.unboundedPreceding, -1))
    same = F.max("mean_idle_pct").over(steps.rangeBetween(0, 0))
    alive = v.withColumns({"_lower_max": lower, "_same_max": same}).filter(~F.coalesce(
        (F.col("_lower_max") >= F.col("mean_idle_pct")) | (F.col("_same_max") > F.col("mean_idle_pct")), F.lit(False)))
    n = F.count(F.lit(1)).over(Window.partitionBy("workload"))
    return alive.select("workload", "variant", "mean_mhz", "mean_idle_pct", n.alias("survivors")).withColumn(
        "clear_winner", F.col("survivors") == 1)


def validate_runs(measures: DataFrame, catalog: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Flag runs whose duration is far from their workload's median run duration.

    The median is over traces (a dimension-sized group), so the exact built-in
    ``median`` is used.
    """
    cat = catalog.filter(F.col("workload").isNotNull()).select("trace_id", "workload")
    m = measures.select("trace_id", "duration_sec").join(cat, "trace_id")
    med = m.groupBy("workload").agg(F.median("duration_sec").alias("median_sec"))
    dev = F.when(F.col("median_sec") != 0,
                 F.abs(F.col("duration_sec") - F.col("median_sec")) / F.col("median_sec"))
    return m.join(med, "workload").select(
        "trace_id", "workload", "duration_sec", "median_sec", dev.alias("deviation"),
        (dev > tolerance).alias("flagged"))


def battery_correlation(measures: DataFrame, catalog: DataFrame, score: str = "score") -> DataFrame:
    """Battery drain per trace and, per workload, its Pearson correlation with a score."""
    cat = catalog.filter(F.col("workload").isNotNull()).select("trace_id", "workload")
    m = measures.filter(F.col("_has_charge")).select("trace_id", "drain_uah_per_hour", F.col(score).alias("score")).join(cat, "trace_id")
    both = F.col("drain_uah_per_hour").isNotNull() & F.col("score").isNotNull()
    x, y = F.when(both, F.col("drain_uah_per_hour")), F.when(both, F.col("score"))
    corr = m.groupBy("workload").agg(
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("correlation"))
    return m.join(corr, "workload").select("trace_id", "workload", "drain_uah_per_hour", "score",
                                           "correlation")


def battery_drain_model(measures: DataFrame, catalog: DataFrame, min_traces: int = 4) -> DataFrame:
    """Least-squares fit of drain = intercept + coef_mhz·power_mhz + coef_idle·idle_pct.

    Solved per workload from centred cross-product sums (normal equations of a
    two-feature model), so no rows leave the executors; coefficients are NULL
    when the fit is not unique.  ``r2`` comes from a second pass of residuals.
    """
    cat = catalog.filter(F.col("workload").isNotNull()).select("trace_id", "workload")
    m = (measures.select("trace_id", F.col("drain_uah_per_hour").alias("y"),
                         F.col("power_mhz").alias("x1"), F.col("idle_pct").alias("x2"))
         .join(cat, "trace_id").filter(F.col("y").isNotNull() & F.col("x1").isNotNull()
                                       & F.col("x2").isNotNull()))
    means = m.groupBy("workload").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"),
                                      F.avg("x1").alias("m1"), F.avg("x2").alias("m2"))
    c = m.join(means.filter(F.col("n") >= min_traces), "workload").select(
        "workload", "n", "my", "m1", "m2", (F.col("y") - F.col("my")).alias("dy"),
        (F.col("x1") - F.col("m1")).alias("d1"), (F.col("x2") - F.col("m2")).alias("d2"))
    s = c.groupBy("workload", "n", "my", "m1", "m2").agg(
        F.sum(F.col("d1") * F.col("d1")).alias("s11"), F.sum(F.col("d1") * F.col("d2")).alias("s12"),
        F.sum(F.col("d2") * F.col("d2")).alias("s22"), F.sum(F.col("d1") * F.col("dy")).alias("s1y"),
        F.sum(F.col("d2") * F.col("dy")).alias("s2y"), F.sum(F.col("dy") * F.col("dy")).alias("syy"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = det > F.lit(1e-12) * F.col("s11") * F.col("s22")
    b1 = F.when(unique, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det)
    b2 = F.when(unique, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det)
    fit = s.select("workload", "n", "syy", b1.alias("coef_mhz"), b2.alias("coef_idle"),
                   (F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")).alias("intercept"))
    resid = (c.join(fit.select("workload", "coef_mhz", "coef_idle"), "workload")
             .groupBy("workload").agg(F.sum(F.pow(F.col("dy") - F.col("coef_mhz") * F.col("d1")
                                                  - F.col("coef_idle") * F.col("d2"), 2)).alias("ssr")))
    r2 = F.when(F.col("syy") > 0, 1 - F.col("ssr") / F.col("syy"))
    return fit.join(resid, "workload", "left").select(
        "workload", F.col("n").cast("long").alias("n"), "intercept", "coef_mhz", "coef_idle", r2.alias("r2"))


def scheduler_comparison_report(measures: DataFrame, catalog: DataFrame,
                                baseline: str = BASELINE_VARIANT, tolerance: float = 0.10) -> DataFrame:
    """Per workload and variant: runs, averaged score and grade, improvement over the
    baseline, frequency/idle/drop means, winner, flagged runs and mean battery drain."""
    avg = average_runs(measures, catalog)
    imp = relative_improvement(avg, baseline, "higher").select("workload", "variant", "improvement_pct")
    ranks = rank_variants(measures, catalog, baseline).select(
        "workload", "variant", "mean_mhz", "mean_idle_pct", "mean_drops", "winner")
    flagged = (validate_runs(measures, catalog, tolerance).join(catalog.select("trace_id", "variant"), "trace_id")
               .groupBy("workload", "variant").agg(F.count(F.when(F.col("flagged"), 1)).alias("flagged_runs")))
    drains = (with_catalog(measures, catalog).groupBy("workload", "variant")
              .agg(F.avg("drain_uah_per_hour").alias("mean_drain")))
    keys = ["workload", "variant"]
    return (avg.join(imp, keys, "left").join(ranks, keys, "left").join(flagged, keys, "left")
            .join(drains, keys, "left")
            .select("workload", "variant", "runs", "too_few", F.col("mean").alias("mean_score"),
                    band("mean", "weighted").alias("band"), "improvement_pct", "mean_mhz",
                    "mean_idle_pct", "mean_drops", F.coalesce("winner", F.lit(False)).alias("winner"),
                    F.coalesce("flagged_runs", F.lit(0)).cast("long").alias("flagged_runs"), "mean_drain"))


def catalog_of(t: TraceTables) -> DataFrame:
    return trace_catalog(t.table("trace_files"))
