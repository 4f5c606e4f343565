"""A small trace with two CPUs, made up for the tests, whose metrics were worked out by hand."""

from __future__ import annotations

from pyspark.sql import SparkSession

from schedlens.model import SCHEMAS, TraceTables
from schedlens.operators.traces import sched_slices, threads

MS = 1_000_000
EXIT = 4294967295

# cpu -> "milliseconds:state"
FREQUENCY = {0: "0:300000 4000:1803500 10000:2253000", 1: "2000:500500 6000:1328000"}
IDLE = {0: "1000:1 3000:EXIT 5000:2 7000:EXIT 8000:0 8500:EXIT 9000:1", 1: "500:3 4500:EXIT 6500:1 9500:EXIT"}
# cpu -> "milliseconds:prev_pid,prev_state,next_pid"
SWITCHES = {0: "0:0,R,101 990:101,S,0 3010:0,R,102 4200:102,R,101 4990:101,S,0 "
               "7010:0,R,201 7990:201,D,0 8510:0,R,101 8990:101,S,0",
            1: "100:0,R,201 490:201,S,0 4510:0,R,102 6490:102,S,0 9510:0,R,102"}
# cpu -> "milliseconds:pid"
WAKINGS = {0: "2995:102 4190:101 6980:201 8495:101", 1: "9490:102 10500:201"}
NAMES = {0: "swapper", 101: "camera", 102: "encoder", 201: "bg worker"}
GROUPS = {101: ("top-app", 10240), 102: ("top-app", 10240), 201: ("background", 102)}


def _events() -> list[tuple[int, int, str, dict[str, int | str]]]:
    out = []
    for name, table in (("cpu_frequency", FREQUENCY), ("cpu_idle", IDLE), ("sched_switch", SWITCHES),
                        ("sched_waking", WAKINGS)):
        for cpu, text in table.items():
            for item in text.split():
                ms, value = item.split(":")
                if name == "sched_switch":
                    prev, state, after = value.split(",")
                    payload = {"prev_pid": int(prev), "prev_state": state, "next_comm": NAMES[int(after)],
                               "next_pid": int(after)}
                else:
                    payload = {"pid" if name == "sched_waking" else "state": EXIT if value == "EXIT" else int(value)}
                out.append((int(ms) * MS, cpu, name, payload))
    return sorted(out, key=lambda e: e[:3])


def _frame(spark: SparkSession, table: str, rows: list[dict]):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def golden_trace(spark: SparkSession, trace_id: str = "golden") -> TraceTables:
    """The trace from 0 to 10,500 ms; slices, threads and counters are derived from its events."""
    events, args = [], []
    for i, (ts, cpu, name, payload) in enumerate(_events(), 1):
        text = " ".join(f"{k}={v}" for k, v in payload.items())
        events.append({"trace_id": trace_id, "id": i, "ts": ts, "cpu": cpu, "name": name, "arg_set_id": i, "args": text})
        args += [{"trace_id": trace_id, "arg_set_id": i, "key": k,
                  "int_value" if isinstance(v, int) else "string_value": v} for k, v in payload.items()]
    idle = [e for e in events if e["name"] == "cpu_idle"]
    state = {a["arg_set_id"]: a["int_value"] for a in args if a["key"] == "state"}
    t = TraceTables(
        ftrace_event=_frame(spark, "ftrace_event", events), args=_frame(spark, "args", args),
        counter_track=_frame(spark, "counter_track", [
            {"trace_id": trace_id, "id": cpu, "name": "cpuidle", "cpu": cpu} for cpu in (0, 1)]),
        counter=_frame(spark, "counter", [
            {"trace_id": trace_id, "id": e["id"], "ts": e["ts"], "track_id": e["cpu"], "value": float(state[e["id"]])}
            for e in idle]),
        thread_group=_frame(spark, "thread_group", [
            {"trace_id": trace_id, "tid": tid, "cgroup": g, "weight": w} for tid, (g, w) in GROUPS.items()]))
    return t.with_tables(sched_slice=sched_slices(t), thread=threads(t))
