"""Ingest keeps good rows once, quarantines bad ones and gives the same tables when it runs again."""

from __future__ import annotations

import os

import pytest

from schedlens.sources import store
from schedlens.sources.ingest import ingest_trace_exports, without_copies

LISTING = {
    "csv": """trace_id,file_name,device,config,pulled_at,file_bytes,start_ts,end_ts
t1,a.trace,phone,cpu,2026-01-02T03:04:05,10,0,9
""",
    "jsonl": """{"trace_id":"t1","file_name":"a.trace","device":"phone","config":"cpu","pulled_at":"2026-01-02T03:04:05","file_bytes":10}
""",
}
# Made up for the test: a repeated row, a value that is no number, a missing key and a trace that no listing names.
ARGS = {
    "csv": """trace_id,arg_set_id,key,int_value,string_value
t1,1,state,3,
t1,1,state,3,
t1,many,state,4,
t1,2,,5,
t2,7,cpu_id,0,
""",
    "jsonl": """{"trace_id":"t1","arg_set_id":1,"key":"state","int_value":3}
{"trace_id":"t1","arg_set_id":1,"key":"state","int_value":3}
{"trace_id":"t1","arg_set_id":"many","key":"state","int_value":4}
{"trace_id":"t1","arg_set_id":2,"int_value":5}
{"trace_id":"t2","arg_set_id":7,"key":"cpu_id","int_value":0}
""",
}


@pytest.mark.parametrize("ext", ["csv", "jsonl"])
def test_bad_rows_are_quarantined_and_reruns_change_nothing(spark, scratch_dir, ext):
    for name, text in (("trace_files", LISTING[ext]), ("args", ARGS[ext])):
        with open(os.path.join(scratch_dir, f"{name}.{ext}"), "w") as f:
            f.write(text)
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        counts = ingest_trace_exports(spark, scratch_dir, out, ext, tables=("args",))
        assert {tuple(r) for r in counts.collect()} == {("t1", "args", 4, 1, 1, 2), ("t2", "args", 1, 1, 0, 0)}
        clean = spark.read.parquet(f"{out}/args").selectExpr(
            "trace_id", "arg_set_id", "key", "int_value", "cast(capture_date AS string)").collect()
        assert sorted(map(tuple, clean)) == [("t1", 1, "state", 3, "2026-01-02"), ("t2", 7, "cpu_id", 0, None)]
        bad = spark.read.parquet(f"{out}/quarantine_args").select("table_name", "reason").collect()
        assert sorted(map(tuple, bad)) == [("args", "null key"), ("args", "unparseable value")]


def test_copies_are_dropped_in_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_TASK", 100)
    rows = spark.range(1000).selectExpr("string(id div 500) AS trace_id", "id div 2 AS id", "'text' AS args")
    single = without_copies(rows, ("trace_id", "id"), 1000)
    assert sorted(r.id for r in single.collect()) == list(range(500))
    assert single.rdd.getNumPartitions() == 11
    # An aggregate would sort all rows before the shuffle too.
    assert "Aggregate" not in single._jdf.queryExecution().sparkPlan().toString()
