"""Streaming jobs keep each event once across reruns and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from schedlens import jobs
from schedlens.model import SCHEMAS
from schedlens.sources.store import replace_by_key
from schedlens.streaming.jobs import live_switch_rate_windows, stream_event_ingest


def test_event_ingest_writes_each_event_once(spark, data_dir, scratch_dir):
    path = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(os.path.join(path, "ftrace_event.parquet"))
    want = raw.dropDuplicates(["trace_id", "id"]).count()
    first = jobs.stream_event_ingest(spark, path, out=scratch_dir)
    assert first.count() == want
    assert first.select("trace_id", "id").distinct().count() == want
    # a rerun from the same checkpoint has nothing new to read
    assert jobs.stream_event_ingest(spark, path, out=scratch_dir).count() == want
    # a lost checkpoint replays every file; the table still holds each event once
    table = os.path.join(scratch_dir, "table")
    again = stream_event_ingest(spark, path, table, os.path.join(scratch_dir, "checkpoint-2"))
    assert again.count() == want


def test_switch_windows_count_copies_once(spark, data_dir, scratch_dir):
    path = os.path.join(data_dir, "odd")
    got = jobs.live_switch_rate_windows(spark, path, out=scratch_dir)
    raw = (spark.read.parquet(os.path.join(path, "ftrace_event.parquet"))
           .filter(F.col("name") == "sched_switch").dropDuplicates(["trace_id", "id"]))
    assert got.agg(F.sum("switches")).first()[0] == raw.count()
    assert got.select("trace_id", "cpu", "window_start").distinct().count() == got.count()


def test_replace_by_key_is_idempotent(spark, scratch_dir):
    table = os.path.join(scratch_dir, "results")
    rows = spark.createDataFrame([("a", "m", 1.0), ("b", "m", 2.0)], "trace_id string, metric string, v double")
    replace_by_key(spark, rows, table, ("trace_id", "metric"))
    replace_by_key(spark, rows, table, ("trace_id", "metric"))
    update = spark.createDataFrame([("a", "m", 5.0)], "trace_id string, metric string, v double")
    replace_by_key(spark, update, table, ("trace_id", "metric"))
    got = sorted((r.trace_id, r.v) for r in spark.read.parquet(table).collect())
    assert got == [("a", 5.0), ("b", 2.0)]


def test_switch_windows_take_late_rows_and_survive_a_restart(spark, scratch_dir):
    def export(rows: list) -> None:
        spark.createDataFrame(rows, SCHEMAS["ftrace_event"]).write.mode("append").parquet(
            os.path.join(scratch_dir, "in", "ftrace_event.parquet"))

    def windows(checkpoint: str) -> dict:
        out = live_switch_rate_windows(spark, os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "table"),
                                       os.path.join(scratch_dir, checkpoint))
        return {(r.cpu, r.window_start): (r.switches, r.to_idle) for r in out.collect()}

    second = 1_000_000_000
    early = [("t", 1, 5, 0, "sched_switch", 1, "next_pid=0"), ("t", 2, 3 * second, 0, "sched_switch", 2, "next_pid=7")]
    export(early)
    assert windows("c1") == {(0, 0): (1, 1), (0, 3 * second): (1, 0)}
    # one late row for the first window, and a repeat
    export([("t", 3, 9, 0, "sched_switch", 3, "next_pid=7"), early[0]])
    want = {(0, 0): (2, 1), (0, 3 * second): (1, 0)}
    assert windows("c1") == want
    assert windows("c2") == want  # a lost checkpoint replays every file
