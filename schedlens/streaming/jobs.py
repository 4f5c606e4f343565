"""Streaming jobs over trace exports arriving as files.

Each job reads a table as a file stream, checkpoints its progress and writes
with idempotent micro-batches, so a stop and restart neither loses nor repeats
rows.  Trace timestamps are nanoseconds on each trace's own clock, not event
time, so no watermark is used and late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.functions.columns import payload_int
from schedlens.model import NS_PER_SEC, SCHEMAS, SWITCH_EVENT, TABLES, TraceTables, required_columns
from schedlens.plans.scoring import RESULT_COLUMNS, RESULT_KEY, score_traces
from schedlens.sources.store import (BUCKET, append_unseen, is_dir, read_buckets, replace_by_key, table_exists,
                                     trace_bucket)
from schedlens.sources.tables import load_traces, table_path

EVENT_KEY = ("trace_id", "id")
WINDOW_KEY = ("trace_id", "cpu", "window_start")


# DuckDB SQL stating the final content of the streamed event table: each event once.
STREAM_EVENT_INGEST_SQL = """
SELECT DISTINCT trace_id, id, ts, cpu, name, arg_set_id, args FROM ftrace_event
WHERE trace_id IS NOT NULL AND id IS NOT NULL AND ts IS NOT NULL AND cpu IS NOT NULL AND name IS NOT NULL
"""

# DuckDB SQL stating switches and switches to the idle thread per trace, CPU and second.
LIVE_SWITCH_RATE_WINDOWS_SQL = """
WITH ev AS (SELECT DISTINCT trace_id, id, ts, cpu, args FROM ftrace_event WHERE name = 'sched_switch')
SELECT trace_id, cpu, ts - (((ts % 1000000000) + 1000000000) % 1000000000) AS window_start,
       count(*) AS switches,
       count(*) FILTER (WHERE regexp_matches(args, 'next_pid=0+([^0-9]|$)')) AS to_idle
FROM ev GROUP BY ALL
"""

def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in the export folder ``path``."""
    location = table_path(path, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_dir(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_event_ingest(spark: SparkSession, path: str, table: str, checkpoint: str) -> DataFrame:
    """Ingest ``ftrace_event`` as a stream into a clean table with each event once.

    Rows with a NULL required column are not written.  Every micro-batch
    appends only events whose ``(trace_id, id)`` the table does not hold yet, so
    a batch replayed after a restart writes nothing twice.  It looks for them only in
    the minutes of trace time that its own events fall into.
    """
    required = required_columns("ftrace_event")
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    events = read_stream(spark, path, "ftrace_event").filter(ok)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_unseen(spark, batch, table, EVENT_KEY, time="ts")

    _run(events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    cols = [f.name for f in SCHEMAS["ftrace_event"].fields]
    return spark.read.parquet(table).select(*cols)


def live_switch_rate_windows(spark: SparkSession, path: str, table: str, checkpoint: str) -> DataFrame:
    """Per trace, CPU and one-second window: context switches and switches to the idle thread.

    Every micro-batch appends the switches not seen before to a table beside the
    result (``<table>_switches``) and recounts only the windows it touches, so copies
    count once, late rows update their window, and the stream itself holds no state.
    A batch replayed after a restart recounts the same windows.
    """
    seen = f"{table}_switches"
    sw = read_stream(spark, path, "ftrace_event").filter(F.col("name") == SWITCH_EVENT).select(
        *EVENT_KEY, "cpu", (F.col("ts") - F.pmod(F.col("ts"), F.lit(NS_PER_SEC))).alias("window_start"),
        (payload_int("args", "next_pid") == 0).alias("idle"))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_unseen(spark, batch, seen, EVENT_KEY, time="window_start")
        if not table_exists(spark, seen):
            return
        touched = batch.select(*WINDOW_KEY).distinct().withColumn(BUCKET, trace_bucket("window_start"))
        counts = (read_buckets(spark, seen, touched).join(touched, [BUCKET, *WINDOW_KEY], "left_semi")
                  .groupBy(*WINDOW_KEY).agg(F.count(F.lit(1)).alias("switches"),
                                            F.count(F.when(F.col("idle"), 1)).alias("to_idle")))
        replace_by_key(spark, counts, table, WINDOW_KEY, time="window_start")

    _run(sw.writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return spark.read.parquet(table).select("trace_id", "cpu", "window_start", "switches", "to_idle")


def _only_traces(t: TraceTables, ids: DataFrame) -> TraceTables:
    """Restrict every loaded table to the traces in ``ids`` (a semi join on ``trace_id``)."""
    kept = {}
    for name in TABLES:
        df = getattr(t, name)
        if df is not None:
            kept[name] = df.join(ids, "trace_id", "left_semi")
    return t.with_tables(**kept)


def incremental_trace_scoring(spark: SparkSession, path: str, table: str, checkpoint: str) -> DataFrame:
    """Score each trace once as it appears in the ``trace_files`` listing, upserting results.

    A micro-batch scores the listed traces that the results table does not hold
    yet, reading their events from the tables as they stand then, and upserts the rows by
    ``(trace_id, metric, mode)``; a replayed batch rescored after a restart
    replaces its own rows and never duplicates them.
    """
    listing = read_stream(spark, path, "trace_files").select("trace_id").filter(F.col("trace_id").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        ids = batch.distinct()
        if table_exists(spark, table):
            ids = ids.join(spark.read.parquet(table).select("trace_id").distinct(), "trace_id", "left_anti")
        ids = ids.checkpoint()
        if ids.isEmpty():
            return
        replace_by_key(spark, score_traces(_only_traces(load_traces(spark, path), ids)), table, RESULT_KEY)

    _run(listing.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    if not table_exists(spark, table):
        return spark.createDataFrame([], "trace_id string, metric string, mode string, "
                                         "column_name string, value double")
    return spark.read.parquet(table).select(*RESULT_COLUMNS)
