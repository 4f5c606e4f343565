"""File-name catalog and payload parsing on small built listings and events."""

from __future__ import annotations

import datetime as dt
import re

from schedlens.model import SCHEMAS
from schedlens.sources.payload import parse_event_args


def _listing_row(trace_id, name, pulled, start=None, end=None):
    return (trace_id, name, "dev-x", "cpu", pulled, 1024, start, end)


def _brute_args(text):
    out = {}
    for pair in re.split(r"\s+(?=\w+=)", text.strip()):
        if "=" not in pair:
            continue
        key, value = pair.split("=", 1)
        value = value.strip()
        out[key] = (int(value) if re.fullmatch(r"-?\d+", value) and abs(int(value)) < 2**63 else None, value)
    return out


def test_payload_text_becomes_typed_rows(spark):
    texts = [
        "prev_comm=bg worker prev_pid=12 prev_prio=120 prev_state=R+ next_comm=swapper/0 next_pid=0 next_prio=120",
        "state=4294967295 cpu_id=3",
        "state=-1 cpu_id=0",
        "comm=Über läufer pid=77 prio=100 target_cpu=2",
        "pid=1 pid=2",
        "big=99999999999999999999 neg=-5 odd=12a",
        "  padded=7   ",
        None,
    ]
    rows = [("t", i, i * 10, 0, "sched_switch", i, txt) for i, txt in enumerate(texts)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, SCHEMAS["ftrace_event"])
    got = {}
    for r in parse_event_args(df).collect():
        got.setdefault(r.id, {})[r.key] = (r.int_value, r.string_value)
    want = {i: _brute_args(txt) for i, txt in enumerate(texts) if txt is not None}
    assert got == want
    assert got[0]["prev_comm"] == (None, "bg worker")
    assert got[4]["pid"] == (2, "2")


def test_copies_of_an_event_share_their_keys(spark):
    # Made up for the test: copies that differ, a part without '=', and ids and names that are missing.
    rows = [("t", 1, 0, 0, "b", 1, "x a=1 a=2 c=5"), ("t", 1, 0, 0, "a", 1, "a=9 b=3"), ("t", 1, 0, 0, None, 1, "a=7 c=8"),
            ("t", None, 0, 0, "a", 1, "a=1 =2"), ("t", None, 0, 0, "b", 1, "a=0"), ("t", 2, 0, 0, "a", 1, ""), ("t", 3, 0, 0, "a", 1, None)]
    df = spark.createDataFrame(rows, "trace_id string, id long, ts long, cpu int, name string, arg_set_id long, args string")
    got = {(r.id, r.key): (r.name, r.string_value) for r in parse_event_args(df).collect()}
    assert got == {(1, "a"): ("b", "2"), (1, "b"): ("a", "3"), (1, "c"): ("b", "5"), (None, "a"): ("a", "1 =2")}


def test_events_are_shuffled_before_their_text_is_split(spark):
    df = spark.createDataFrame([("t", 1, 0, 0, "a", 1, "a=1")], SCHEMAS["ftrace_event"])
    plan = parse_event_args(df)._jdf.queryExecution().sparkPlan().toString()
    pairs = plan.index("Generate")
    assert "Window" in plan[pairs:] and not any(x in plan[:pairs] for x in ("Sort", "Aggregate", "Window", "Exchange"))
