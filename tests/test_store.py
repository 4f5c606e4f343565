"""Keyed table writes: nothing is lost, doubled or left behind over reruns."""

from __future__ import annotations

import pytest

from schedlens.sources import store
from schedlens.sources.store import BUCKET, append_unseen, read_buckets, replace_by_key, trace_bucket

SCHEMA = "trace_id string, day string, v int"


def _table(spark, path):
    rows = spark.read.parquet(path).selectExpr("trace_id", "cast(day AS string)", "v").collect()
    return sorted(map(tuple, rows), key=str)


def test_replace_by_key_over_reruns(spark, scratch_dir):
    path = f"{scratch_dir}/t"

    def write(rows, replaced=None):
        keys = None if replaced is None else spark.createDataFrame([(x,) for x in replaced], "trace_id string")
        replace_by_key(spark, spark.createDataFrame(rows, SCHEMA), path, ("trace_id",), ("day",), keys)

    many = [(f"t{i}", None, i) for i in range(150)]  # more traces than buckets, none with a day
    write(many[:80])
    write(many[80:])
    assert _table(spark, path) == sorted(many, key=str)
    write([("t1", "2026-01-01", 7)])  # the day became known: the row moves
    want = [r for r in many if r[0] != "t1"] + [("t1", "2026-01-01", 7)]
    assert _table(spark, path) == sorted(want, key=str)
    for _ in range(2):  # a NULL key is replaced like any other
        write([(None, None, 1), (None, None, 2)])
    assert _table(spark, path) == sorted([*want, (None, None, 1), (None, None, 2)], key=str)
    write([], replaced=["t1", None])  # nothing new for these: their rows go, also the last of a partition
    assert _table(spark, path) == sorted([r for r in want if r[0] != "t1"], key=str)


def test_appending_events_reads_only_their_minutes(spark, scratch_dir):
    path, minute = f"{scratch_dir}/events", 60 * 1_000_000_000

    def events(minutes):
        return spark.createDataFrame([("t", i, i * minute + 5) for i in minutes], "trace_id string, id long, ts long")

    append_unseen(spark, events(range(-3, 20)), path, ("trace_id", "id"), time="ts")
    late = events([4, 5, 20])
    held = read_buckets(spark, path, late.withColumn(BUCKET, trace_bucket("ts")))
    assert {r.id for r in held.collect()} == {4, 5}
    append_unseen(spark, late, path, ("trace_id", "id"), time="ts")
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(-3, 21))


def test_a_stop_before_old_partitions_are_emptied_loses_no_row(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/t"

    def write(day):
        replace_by_key(spark, spark.createDataFrame([("a", day, 1)], SCHEMA), path, ("trace_id",), ("day",))

    def stop(row):
        raise InterruptedError

    write("2026-01-01")
    with monkeypatch.context() as m:
        m.setattr(store, "_partition_path", stop)
        with pytest.raises(InterruptedError):
            write("2026-01-02")
    assert ("a", "2026-01-02", 1) in _table(spark, path)
    write("2026-01-02")
    assert _table(spark, path) == [("a", "2026-01-02", 1)]


def test_a_large_partition_is_dealt_to_several_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_TASK", 100)
    path = f"{scratch_dir}/t"
    for day in ("2026-01-01", "2026-01-02"):  # the rows move when the day changes
        rows = spark.range(1000).selectExpr("'long' AS trace_id", f"'{day}' AS day", "cast(id AS int) AS v")
        replace_by_key(spark, rows, path, ("trace_id",), ("day",), count=1000, order=("trace_id", "v"))
        assert _table(spark, path) == sorted((("long", day, v) for v in range(1000)), key=str)
        files = spark.read.parquet(path).groupBy("_metadata.file_path").count().collect()
        assert len(files) > 5 and max(r["count"] for r in files) < 400
