"""Folders of saved SQL files: each runs apart, is stored under its name and reported."""

from __future__ import annotations

import os

import pytest

from schedlens import jobs
from schedlens.sources import queries
from schedlens.sources.tables import load_traces


def test_sample_folder(spark, data_dir):
    rows = {r.file_name: (r.status, r.result_rows) for r in jobs.run_query_folder(
        spark, os.path.join(data_dir, "sf0.001")).collect()}
    t = load_traces(spark, os.path.join(data_dir, "sf0.001"))
    assert rows == {
        "broken.sql": ("failed", None),
        "kinds.sql": ("ok", t.ftrace_event.select("trace_id", "name").distinct().count()),
        "unnamed.sql": ("ok", t.thread.filter("name IS NULL").count())}


def test_each_file_runs_apart_and_is_stored(spark, data_dir, scratch_dir):
    files = {
        "text in [brackets].sql": "SELECT 'a -- b; c' AS s, 1 AS n -- a comment ; with a semicolon\n; -- the end",
        "same names.sql": "SELECT 1 AS x, 2 AS X, NULL AS nothing",
        "fails while running.sql": "SELECT CAST('x' AS INT) + id AS n FROM ftrace_event",
        "only comments.sql": "-- nothing yet", "empty.sql": "", "none.sql": "SELECT * FROM counter WHERE false",
        "notes.txt": "not a query"}
    folder = os.path.join(scratch_dir, "in")
    os.mkdir(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    t = load_traces(spark, os.path.join(data_dir, "odd"))
    out = os.path.join(scratch_dir, "out")
    rows = {r.file_name: (r.status, r.result_rows) for r in queries.run_query_folder(spark, t, folder, out).collect()}
    assert rows == {
        "text in [brackets].sql": ("ok", 1), "same names.sql": ("ok", 1), "fails while running.sql": ("failed", None),
        "only comments.sql": ("failed", None), "empty.sql": ("failed", None), "none.sql": ("ok", 0)}
    assert tuple(spark.read.parquet(f"{out}/same names").first()) == (1, 2, None)
    assert spark.read.parquet(f"{out}/text in \\[brackets\\]").first().s == "a -- b; c"


def test_a_missing_folder_is_an_error(spark, data_dir, scratch_dir):
    t = load_traces(spark, os.path.join(data_dir, "odd"))
    with pytest.raises(FileNotFoundError):
        queries.run_query_folder(spark, t, os.path.join(scratch_dir, "nowhere"), scratch_dir)
