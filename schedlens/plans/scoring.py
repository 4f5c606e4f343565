"""Score every trace with every metric in both modes and keep the results in one table.

The results table is long: one row per ``(trace_id, metric, mode, column_name)``
with the value as DOUBLE, upserted by ``(trace_id, metric, mode)`` with
:func:`schedlens.sources.store.replace_by_key`, so rerunning or restarting
after a stop gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.functions.statistics import welch_p_value
from schedlens.model import TraceTables
from schedlens.operators.sequence import DEFAULT_BUCKET_NS
from schedlens.operators.traces import with_shared_events
from schedlens.plans import frequency, idle, power, scheduling
from schedlens.plans.compare import BASELINE_VARIANT
from schedlens.sources.catalog import TRACE_CATALOG_SQL
from schedlens.sources.store import replace_by_key

RESULT_COLUMNS = ("trace_id", "metric", "mode", "column_name", "value")
RESULT_KEY = ("trace_id", "metric", "mode")

Metric = Callable[[TraceTables, str, int | None], DataFrame]

# The metric queries and the modes each is defined in.
METRICS: dict[str, tuple[Metric, tuple[str, ...]]] = {
    "swapper_switch_count": (lambda t, m, b: scheduling.swapper_switch_count(t, m), ("compat", "corrected")),
    "swapper_switch_rate": (lambda t, m, b: scheduling.swapper_switch_rate(t), ("compat",)),
    "swapper_switch_rate_raw": (lambda t, m, b: scheduling.swapper_switch_rate_raw(t), ("compat",)),
    "avg_cpu_frequency": (lambda t, m, b: frequency.avg_cpu_frequency(t, m, b), ("compat", "corrected")),
    "idle_percentage": (lambda t, m, b: idle.idle_percentage(t, m, b), ("compat", "corrected")),
    "weighted_idle_score": (lambda t, m, b: idle.weighted_idle_score(t, m, bucket_ns=b), ("compat", "corrected")),
    "deep_idle_score": (lambda t, m, b: idle.deep_idle_score(t, m, b), ("compat", "corrected")),
    "deep_sleep_ratio": (lambda t, m, b: idle.deep_sleep_ratio(t, m, b), ("compat", "corrected")),
    "tiered_idle_score": (lambda t, m, b: idle.tiered_idle_score(t, m, b), ("compat", "corrected")),
    "effective_frequency": (lambda t, m, b: power.effective_frequency(t, m, b), ("compat", "corrected")),
    "power_efficiency_score": (lambda t, m, b: power.power_efficiency_score(t, m, b), ("compat", "corrected")),
}


# DuckDB SQL of every metric query by (metric, mode), for the results-table SQL below.
_METRIC_SQL = {
    ("swapper_switch_count", "compat"): scheduling.SWAPPER_SWITCH_COUNT_SQL,
    ("swapper_switch_count", "corrected"): scheduling.SWAPPER_SWITCH_COUNT_CORRECTED_SQL,
    ("swapper_switch_rate", "compat"): scheduling.SWAPPER_SWITCH_RATE_SQL,
    ("swapper_switch_rate_raw", "compat"): scheduling.SWAPPER_SWITCH_RATE_RAW_SQL,
    ("avg_cpu_frequency", "compat"): frequency.AVG_CPU_FREQUENCY_SQL,
    ("avg_cpu_frequency", "corrected"): frequency.AVG_CPU_FREQUENCY_CORRECTED_SQL,
    ("idle_percentage", "compat"): idle.IDLE_PERCENTAGE_SQL,
    ("idle_percentage", "corrected"): idle.IDLE_PERCENTAGE_CORRECTED_SQL,
    ("weighted_idle_score", "compat"): idle.WEIGHTED_IDLE_SCORE_SQL,
    ("weighted_idle_score", "corrected"): idle.WEIGHTED_IDLE_SCORE_CORRECTED_SQL,
    ("deep_idle_score", "compat"): idle.DEEP_IDLE_SCORE_SQL,
    ("deep_idle_score", "corrected"): idle.DEEP_IDLE_SCORE_CORRECTED_SQL,
    ("deep_sleep_ratio", "compat"): idle.DEEP_SLEEP_RATIO_SQL,
    ("deep_sleep_ratio", "corrected"): idle.DEEP_SLEEP_RATIO_CORRECTED_SQL,
    ("tiered_idle_score", "compat"): idle.TIERED_IDLE_SCORE_SQL,
    ("tiered_idle_score", "corrected"): idle.TIERED_IDLE_SCORE_CORRECTED_SQL,
    ("effective_frequency", "compat"): power.EFFECTIVE_FREQUENCY_SQL,
    ("effective_frequency", "corrected"): power.EFFECTIVE_FREQUENCY_CORRECTED_SQL,
    ("power_efficiency_score", "compat"): power.POWER_EFFICIENCY_SCORE_SQL,
    ("power_efficiency_score", "corrected"): power.POWER_EFFICIENCY_SCORE_CORRECTED_SQL,
}


def _long_sql(metric: str, mode: str, sql: str) -> str:
    return (f"SELECT trace_id, '{metric}' AS metric, '{mode}' AS mode, column_name, value FROM "
            f"(SELECT trace_id, COLUMNS(* EXCLUDE (trace_id))::DOUBLE FROM ({sql})) "
            f"UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (trace_id))))")


# DuckDB SQL stating the long results table: every metric column of every trace in both modes.
SCORE_TRACES_SQL = "\nUNION ALL\n".join(_long_sql(m, mode, q) for (m, mode), q in _METRIC_SQL.items())

# DuckDB SQL stating the compat and corrected values of every metric column side by side.
MODE_DIVERGENCE_SQL = f"""WITH r AS ({SCORE_TRACES_SQL}),
g AS (SELECT trace_id, metric, column_name,
             max(value) FILTER (WHERE mode = 'compat') AS compat_value,
             max(value) FILTER (WHERE mode = 'corrected') AS corrected_value,
             count(*) FILTER (WHERE mode = 'compat') AS nc, count(*) FILTER (WHERE mode = 'corrected') AS nr
      FROM r GROUP BY trace_id, metric, column_name)
SELECT trace_id, metric, column_name, compat_value, corrected_value,
       corrected_value - compat_value AS difference,
       coalesce(corrected_value - compat_value <> 0, false)
           OR ((compat_value IS NULL) <> (corrected_value IS NULL)) AS changed
FROM g WHERE nc > 0 AND nr > 0"""

# DuckDB SQL stating every metric column averaged over repeated runs per workload and variant.
VARIANT_METRIC_SUMMARY_SQL = f"""WITH r AS ({SCORE_TRACES_SQL}), cat AS ({TRACE_CATALOG_SQL})
SELECT cat.workload, cat.variant, r.metric, r.mode, r.column_name, count(r.value) AS runs,
       avg(r.value) AS mean, stddev_samp(r.value) AS stddev, min(r.value) AS min, max(r.value) AS max
FROM r JOIN cat USING (trace_id)
WHERE cat.workload IS NOT NULL AND cat.variant IS NOT NULL
GROUP BY cat.workload, cat.variant, r.metric, r.mode, r.column_name"""

# DuckDB SQL stating each metric's difference from 'cfs' and its p-value.  The tail of Student's
# distribution is the integral of a power of the sine, taken by Simpson's rule.
METRIC_CHANGES_SQL = f"""WITH s AS (SELECT *, CASE WHEN min < max THEN stddev ** 2 ELSE 0 END / nullif(runs, 0) AS err
           FROM ({VARIANT_METRIC_SUMMARY_SQL})),
j AS (SELECT v.*, b.runs AS baseline_runs, b.mean AS baseline_mean, b.err AS base_err,
             CASE WHEN v.runs > 1 AND b.runs > 1 AND v.err + b.err > 0 THEN v.err + b.err END AS e
      FROM s v JOIN s b USING (workload, metric, mode, column_name) WHERE v.variant <> 'cfs' AND b.variant = 'cfs'),
d AS (SELECT *, 1 / ((err / e) ** 2 / (runs - 1) + (base_err / e) ** 2 / (baseline_runs - 1)) AS df,
             abs(mean - baseline_mean) / sqrt(e) AS t FROM j),
a AS (SELECT *, atan2(sqrt(df), t) AS phi FROM d),
i AS (SELECT workload, variant, metric, mode, column_name,
             sum(CASE WHEN k IN (0, 2000) THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END / 6000.0
                 * 4 * phi * (k / 2000.0) ** 3 * sin(phi * (k / 2000.0) ** 4) ** (df - 1)) AS area
      FROM a, range(2001) g(k) WHERE e IS NOT NULL GROUP BY ALL)
SELECT a.workload, a.variant, a.metric, a.mode, a.column_name, runs, baseline_runs, mean, baseline_mean,
       CASE WHEN area IS NOT NULL THEN least(1, 2 * area * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi())) END AS p_value
FROM a LEFT JOIN i USING (workload, variant, metric, mode, column_name)"""

# DuckDB SQL stating the final incremental results: the results table for the listed traces.
INCREMENTAL_TRACE_SCORING_SQL = f"""SELECT * FROM ({SCORE_TRACES_SQL})
WHERE trace_id IN (SELECT trace_id FROM trace_files)"""

def to_long(df: DataFrame, metric: str, mode: str) -> DataFrame:
    """Unpivot a one-row-per-trace metric into ``(trace_id, metric, mode, column_name, value)``."""
    cols = [c for c in df.columns if c != "trace_id"]
    wide = df.select("trace_id", *[F.col(c).cast("double").alias(c) for c in cols])
    long = wide.unpivot(["trace_id"], cols, "column_name", "value")
    return long.select("trace_id", F.lit(metric).alias("metric"), F.lit(mode).alias("mode"),
                       "column_name", "value")


def score_traces(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS,
                 metrics: dict[str, tuple[Metric, tuple[str, ...]]] | None = None) -> DataFrame:
    """Every metric column of every trace in both modes, as long rows.

    The events that most metrics are made of are joined with their states and stored once.
    """
    t = with_shared_events(t)
    parts = [to_long(fn(t, mode, bucket_ns), name, mode)
             for name, (fn, modes) in (metrics or METRICS).items() for mode in modes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*RESULT_COLUMNS)


def upsert_results(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Replace the rows of every ``(trace_id, metric, mode)`` in ``rows``; keep the rest."""
    replace_by_key(spark, rows.select(*RESULT_COLUMNS), path, RESULT_KEY)


def score_traces_to_table(spark: SparkSession, t: TraceTables, path: str,
                          bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Score all traces of ``t``, upsert them into the results table at ``path`` and read it back."""
    upsert_results(spark, score_traces(t, bucket_ns), path)
    return read_results(spark, path)


def mode_divergence(results: DataFrame) -> DataFrame:
    """Compat and corrected values side by side for every metric column that has both."""
    compat = F.col("mode") == "compat"
    corrected = F.col("mode") == "corrected"
    g = results.groupBy("trace_id", "metric", "column_name").agg(
        F.max(F.when(compat, F.col("value"))).alias("compat_value"),
        F.max(F.when(corrected, F.col("value"))).alias("corrected_value"),
        F.count(F.when(compat, 1)).alias("_nc"), F.count(F.when(corrected, 1)).alias("_nr"))
    diff = F.col("corrected_value") - F.col("compat_value")
    one_null = F.col("compat_value").isNull() != F.col("corrected_value").isNull()
    return g.filter((F.col("_nc") > 0) & (F.col("_nr") > 0)).select(
        "trace_id", "metric", "column_name", "compat_value", "corrected_value", diff.alias("difference"),
        (F.coalesce(diff != 0, F.lit(False)) | one_null).alias("changed"))


def variant_metric_summary(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every metric column averaged over repeated runs per workload and variant."""
    cat = catalog.filter(F.col("workload").isNotNull() & F.col("variant").isNotNull()).select(
        "trace_id", "workload", "variant")
    return results.join(cat, "trace_id").groupBy("workload", "variant", "metric", "mode", "column_name").agg(
        F.count("value").alias("runs"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def metric_changes(results: DataFrame, catalog: DataFrame, baseline: str = BASELINE_VARIANT) -> DataFrame:
    """Whether each metric's difference from the baseline scheduler exceeds the noise between runs.

    ``p_value`` is that of Welch's t-test.  It is NULL where a side has fewer than two values or
    neither side varies.
    """
    # Rounding can give equal values a variance, so it counts only where the values differ.
    spread = F.when(F.col("min") < F.col("max"), F.col("stddev") * F.col("stddev")).otherwise(0.0)
    s = variant_metric_summary(results, catalog).withColumn("_var", spread)
    usual = F.max(F.when(F.col("variant") == baseline, F.struct("runs", "mean", "_var"))).over(
        Window.partitionBy("workload", "metric", "mode", "column_name"))
    s = s.withColumn("_base", usual).filter((F.col("variant") != baseline) & F.col("_base").isNotNull())
    return s.select("workload", "variant", "metric", "mode", "column_name", "runs",
                    F.col("_base.runs").alias("baseline_runs"), "mean", F.col("_base.mean").alias("baseline_mean"),
                    welch_p_value(F.col("mean"), F.col("_var"), F.col("runs"),
                                  F.col("_base.mean"), F.col("_base._var"), F.col("_base.runs")).alias("p_value"))
