"""Ready-to-run jobs: each takes a SparkSession and an export folder and returns a DataFrame.

The folder holds one table per trace table (``ftrace_event.parquet``,
``args.parquet`` ...).  Jobs that write tables put them under the session's
shared checkpoint folder (``spark.checkpoint.dir``) unless given a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schedlens.operators.traces import with_shared_events
from schedlens.plans import (causes, compare, controls, criticalpath, dependencies, frequency, idle, power, profiling,
                             scheduling, scoring, switching, tuning, wakechains)
from schedlens.sources.tables import load_traces, run_sql, shared_dir, write_result

# Bucket width used to exercise cross-bucket state carry on long traces: 50 ms.
LONG_TRACE_BUCKET_NS = 50_000_000


def _t(spark: SparkSession, path: str):
    return load_traces(spark, path)


def trace_bounds(spark: SparkSession, path: str) -> DataFrame:
    from schedlens.operators.traces import trace_bounds as bounds
    return bounds(_t(spark, path))


def swapper_switch_count(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.swapper_switch_count(_t(spark, path), "compat")


def swapper_switch_count_corrected(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.swapper_switch_count(_t(spark, path), "corrected")


def swapper_switch_rate(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.swapper_switch_rate(_t(spark, path))


def swapper_switch_rate_raw(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.swapper_switch_rate_raw(_t(spark, path))


def avg_cpu_frequency(spark: SparkSession, path: str) -> DataFrame:
    return frequency.avg_cpu_frequency(_t(spark, path), "compat")


def avg_cpu_frequency_corrected(spark: SparkSession, path: str) -> DataFrame:
    return frequency.avg_cpu_frequency(_t(spark, path), "corrected")


def idle_percentage(spark: SparkSession, path: str) -> DataFrame:
    return idle.idle_percentage(_t(spark, path), "compat")


def idle_percentage_corrected(spark: SparkSession, path: str) -> DataFrame:
    return idle.idle_percentage(_t(spark, path), "corrected")


def weighted_idle_score(spark: SparkSession, path: str) -> DataFrame:
    return idle.weighted_idle_score(_t(spark, path), "compat")


def weighted_idle_score_corrected(spark: SparkSession, path: str) -> DataFrame:
    return idle.weighted_idle_score(_t(spark, path), "corrected")


def deep_idle_score(spark: SparkSession, path: str) -> DataFrame:
    return idle.deep_idle_score(_t(spark, path), "compat")


def deep_idle_score_corrected(spark: SparkSession, path: str) -> DataFrame:
    return idle.deep_idle_score(_t(spark, path), "corrected")


def deep_sleep_ratio(spark: SparkSession, path: str) -> DataFrame:
    return idle.deep_sleep_ratio(_t(spark, path), "compat")


def deep_sleep_ratio_corrected(spark: SparkSession, path: str) -> DataFrame:
    return idle.deep_sleep_ratio(_t(spark, path), "corrected")


def tiered_idle_score(spark: SparkSession, path: str) -> DataFrame:
    return idle.tiered_idle_score(_t(spark, path), "compat")


def tiered_idle_score_corrected(spark: SparkSession, path: str) -> DataFrame:
    return idle.tiered_idle_score(_t(spark, path), "corrected")


def effective_frequency(spark: SparkSession, path: str) -> DataFrame:
    return power.effective_frequency(_t(spark, path), "compat")


def effective_frequency_corrected(spark: SparkSession, path: str) -> DataFrame:
    return power.effective_frequency(_t(spark, path), "corrected")


def power_efficiency_score(spark: SparkSession, path: str) -> DataFrame:
    return power.power_efficiency_score(_t(spark, path), "compat")


def power_efficiency_score_corrected(spark: SparkSession, path: str) -> DataFrame:
    return power.power_efficiency_score(_t(spark, path), "corrected")


def idle_state_residency(spark: SparkSession, path: str) -> DataFrame:
    return idle.idle_state_residency(_t(spark, path))


def idle_period_stats(spark: SparkSession, path: str) -> DataFrame:
    return idle.idle_period_stats(_t(spark, path))


def idle_entry_latency(spark: SparkSession, path: str) -> DataFrame:
    return idle.idle_entry_latency(_t(spark, path))


def active_frequency(spark: SparkSession, path: str) -> DataFrame:
    return frequency.active_frequency(_t(spark, path))


def power_proxy(spark: SparkSession, path: str) -> DataFrame:
    return power.power_proxy(_t(spark, path))


def ranking_score(spark: SparkSession, path: str) -> DataFrame:
    return power.ranking_score(_t(spark, path))


def workload_quadrant(spark: SparkSession, path: str) -> DataFrame:
    return power.workload_quadrant(_t(spark, path))


def context_switch_stats(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.context_switch_stats(_t(spark, path))


def thread_run_stats(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.thread_run_stats(_t(spark, path))


def cpu_migrations(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.cpu_migrations(_t(spark, path))


def wakeup_latency(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.wakeup_latency(_t(spark, path))


def wakeup_chain_depth(spark: SparkSession, path: str) -> DataFrame:
    return wakechains.wakeup_chain_depth(_t(spark, path))


def group_cpu_share(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.group_cpu_share(_t(spark, path))


def frame_jank(spark: SparkSession, path: str) -> DataFrame:
    return profiling.frame_jank(_t(spark, path))


def top_symbols(spark: SparkSession, path: str) -> DataFrame:
    return profiling.top_symbols(_t(spark, path))


def inclusive_symbol_weight(spark: SparkSession, path: str) -> DataFrame:
    return profiling.inclusive_symbol_weight(_t(spark, path))


def symbol_caller_breakdown(spark: SparkSession, path: str) -> DataFrame:
    return profiling.symbol_caller_breakdown(_t(spark, path))


def event_type_counts(spark: SparkSession, path: str) -> DataFrame:
    return profiling.event_type_counts(_t(spark, path))


def frequency_residency(spark: SparkSession, path: str) -> DataFrame:
    return frequency.frequency_residency(_t(spark, path))


def per_cpu_frequency(spark: SparkSession, path: str) -> DataFrame:
    return frequency.per_cpu_frequency(_t(spark, path))


def cpu_state_timeline(spark: SparkSession, path: str) -> DataFrame:
    return power.cpu_state_timeline(_t(spark, path))


def long_trace_state_carry(spark: SparkSession, path: str) -> DataFrame:
    return power.cpu_state_timeline(_t(spark, path), bucket_ns=LONG_TRACE_BUCKET_NS)


def approx_idle_period_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return idle.approx_idle_period_quantiles(_t(spark, path))


def approx_wakeup_latency_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.approx_wakeup_latency_quantiles(_t(spark, path))


def switch_count_crosscheck(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.switch_count_crosscheck(_t(spark, path))


def cpu_wait_blame(spark: SparkSession, path: str) -> DataFrame:
    return causes.cpu_wait_blame(_t(spark, path))


def thread_cpu_cycles(spark: SparkSession, path: str) -> DataFrame:
    return causes.thread_cpu_cycles(_t(spark, path))


def sleep_interruptions(spark: SparkSession, path: str) -> DataFrame:
    return causes.sleep_interruptions(_t(spark, path))


def audit_capture_gaps(spark: SparkSession, path: str) -> DataFrame:
    return switching.audit_capture_gaps(_t(spark, path))


def preemption_pairs(spark: SparkSession, path: str) -> DataFrame:
    return switching.preemption_pairs(_t(spark, path))


def size_thread_slices(spark: SparkSession, path: str) -> DataFrame:
    return switching.size_thread_slices(_t(spark, path))


def critical_path_of_slow_frames(spark: SparkSession, path: str) -> DataFrame:
    return criticalpath.critical_path_of_slow_frames(_t(spark, path))


def cpu_capacity_weighted_frequency(spark: SparkSession, path: str) -> DataFrame:
    return power.capacity_weighted_frequency(_t(spark, path))


# Catalog, payloads, capture profiles and ad-hoc SQL.

def build_trace_catalog(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Parse the file listing into the trace dimension and write it as a table."""
    from schedlens.sources.catalog import trace_catalog
    out = out or shared_dir(spark, "trace_catalog")
    write_result(trace_catalog(_t(spark, path).table("trace_files")), out)
    return spark.read.parquet(out)


def parse_event_payloads(spark: SparkSession, path: str) -> DataFrame:
    from schedlens.sources.payload import parse_event_args
    return parse_event_args(_t(spark, path).table("ftrace_event"))


def derive_sched_slices(spark: SparkSession, path: str) -> DataFrame:
    from schedlens.operators.traces import sched_slices
    return sched_slices(_t(spark, path))


def derive_threads(spark: SparkSession, path: str) -> DataFrame:
    from schedlens.operators.traces import threads
    return threads(_t(spark, path))


def derive_idle_counter_spans(spark: SparkSession, path: str) -> DataFrame:
    from schedlens.operators.traces import counter_spans
    return counter_spans(_t(spark, path))


def apply_capture_profile(spark: SparkSession, path: str, profile: str = "cpu",
                          out: str | None = None) -> DataFrame:
    """Cut every trace to a capture profile; the clipped bounds are written for later metrics."""
    from schedlens.operators.traces import capture_profile
    events, bounds = capture_profile(_t(spark, path), profile)
    out = out or shared_dir(spark, f"capture_{profile}")
    write_result(bounds, f"{out}/bounds")
    return events


def run_adhoc_sql(spark: SparkSession, path: str,
                  sql: str = "SELECT trace_id, name, count(*) AS events FROM ftrace_event "
                             "GROUP BY trace_id, name") -> DataFrame:
    return run_sql(spark, _t(spark, path), sql)


def run_query_folder(spark: SparkSession, path: str, folder: str | None = None, out: str | None = None) -> DataFrame:
    """Run every saved SQL file of ``folder`` and store the results; without one, a new folder of samples."""
    from schedlens.sources import queries
    folder = folder or queries.write_sample_queries(spark, shared_dir(spark, "queries"))
    return queries.run_query_folder(spark, _t(spark, path), folder, out or shared_dir(spark, "query_results"))


# Cross-run comparison.

def _compare(spark: SparkSession, path: str, want: tuple[str, ...]):
    from schedlens.plans.compare import catalog_of, trace_measures
    t = _t(spark, path)
    return trace_measures(t, want), catalog_of(t)


def score_band(spark: SparkSession, path: str) -> DataFrame:
    return compare.score_band(_t(spark, path))


def average_runs(spark: SparkSession, path: str) -> DataFrame:
    return compare.average_runs(*_compare(spark, path, ("score",)))


def relative_improvement(spark: SparkSession, path: str) -> DataFrame:
    return compare.relative_improvement(compare.average_runs(*_compare(spark, path, ("score",))))


def rank_variants(spark: SparkSession, path: str) -> DataFrame:
    return compare.rank_variants(*_compare(spark, path, ("mhz", "idle_pct", "drops")))


def pareto_variants(spark: SparkSession, path: str) -> DataFrame:
    return compare.pareto_variants(*_compare(spark, path, ("mhz", "idle_pct")))


def validate_runs(spark: SparkSession, path: str) -> DataFrame:
    return compare.validate_runs(*_compare(spark, path, ()))


def battery_correlation(spark: SparkSession, path: str) -> DataFrame:
    return compare.battery_correlation(*_compare(spark, path, ("score", "drain")))


def battery_drain_model(spark: SparkSession, path: str) -> DataFrame:
    return compare.battery_drain_model(*_compare(spark, path, ("power_mhz", "idle_pct", "drain")))


def scheduler_comparison_report(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Catalog, score every trace once (checkpointed), then write the comparison report."""
    t = with_shared_events(_t(spark, path))
    measures = compare.trace_measures(t, ("score", "mhz", "idle_pct", "drops", "drain")).checkpoint()
    catalog = compare.catalog_of(t).checkpoint()
    out = out or shared_dir(spark, "scheduler_report")
    write_result(compare.scheduler_comparison_report(measures, catalog), out)
    return spark.read.parquet(out)


def equal_length_scheduler_ranking(spark: SparkSession, path: str, profile: str = "cpu",
                                   out: str | None = None) -> DataFrame:
    """Cut every trace to a capture profile, write its bounds and scores, and rank the schedulers."""
    t = _t(spark, path)
    out = out or shared_dir(spark, f"equal_length_{profile}")
    write_result(tuning.equal_length_scores(t, profile), out)
    return tuning.equal_length_ranking(spark.read.parquet(out), tuning.known_variants(t), profile)


def verify_tuning_win(spark: SparkSession, path: str) -> DataFrame:
    return tuning.verify_tuning_win(_t(spark, path))


def profile_shift_by_variant(spark: SparkSession, path: str) -> DataFrame:
    return tuning.profile_shift_by_variant(_t(spark, path))


def check_run_controls(spark: SparkSession, path: str) -> DataFrame:
    return controls.check_run_controls(_t(spark, path))


def realtime_dependencies(spark: SparkSession, path: str) -> DataFrame:
    return dependencies.realtime_dependencies(_t(spark, path))


# Result tables.

def score_traces_to_table(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return scoring.score_traces_to_table(spark, _t(spark, path), out or shared_dir(spark, "trace_scores"))


def mode_divergence(spark: SparkSession, path: str) -> DataFrame:
    return scoring.mode_divergence(scoring.score_traces(_t(spark, path)).checkpoint())


def variant_metric_summary(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return scoring.variant_metric_summary(scoring.score_traces(t).checkpoint(),
                                          compare.catalog_of(t))


def metric_changes(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return scoring.metric_changes(scoring.score_traces(t).checkpoint(), compare.catalog_of(t))


# Streaming and ingestion.

def stream_event_ingest(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    from schedlens.streaming.jobs import stream_event_ingest as run
    out = out or shared_dir(spark, "events_stream")
    return run(spark, path, f"{out}/table", f"{out}/checkpoint")


def live_switch_rate_windows(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    from schedlens.streaming.jobs import live_switch_rate_windows as run
    out = out or shared_dir(spark, "switch_windows")
    return run(spark, path, f"{out}/table", f"{out}/checkpoint")


def incremental_trace_scoring(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    from schedlens.streaming.jobs import incremental_trace_scoring as run
    out = out or shared_dir(spark, "incremental_scores")
    return run(spark, path, f"{out}/table", f"{out}/checkpoint")


def ingest_trace_exports(spark: SparkSession, path: str, out: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    from schedlens.sources.ingest import ingest_trace_exports as run
    return run(spark, path, out or shared_dir(spark, "ingest"), fmt)
