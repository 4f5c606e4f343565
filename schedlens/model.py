"""Table schemas, value encodings and the bundle of trace DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Idle state written by the kernel when a CPU leaves idle: an unsigned -1.
IDLE_EXIT = 4294967295
# Idle states at or above this bound (or below zero) are exits.
EXIT_BOUND = 4_000_000_000
# Idle state meaning "active" and the first sleeping state.
STATE_ACTIVE = 0
STATE_SHALLOW = 1
STATE_DEEP = 2

NS_PER_SEC = 1_000_000_000
NS_PER_MS = 1_000_000

FREQ_EVENT = "cpu_frequency"
IDLE_EVENT = "cpu_idle"
SWITCH_EVENT = "sched_switch"
WAKING_EVENT = "sched_waking"


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "trace_files": _schema(
        ("trace_id", S, False), ("file_name", S, False), ("device", S, False),
        ("config", S, False), ("pulled_at", T.TimestampNTZType(), False),
        ("file_bytes", L, False), ("start_ts", L, True), ("end_ts", L, True)),
    "ftrace_event": _schema(
        ("trace_id", S, False), ("id", L, False), ("ts", L, False), ("cpu", I, False),
        ("name", S, False), ("arg_set_id", L, True), ("args", S, True)),
    "args": _schema(
        ("trace_id", S, False), ("arg_set_id", L, False), ("key", S, False),
        ("int_value", L, True), ("string_value", S, True)),
    "sched_slice": _schema(
        ("trace_id", S, False), ("id", L, False), ("ts", L, False), ("dur", L, False),
        ("cpu", I, False), ("utid", L, False), ("end_state", S, True), ("priority", L, False)),
    "thread": _schema(
        ("trace_id", S, False), ("utid", L, False), ("tid", L, False), ("name", S, True)),
    "thread_group": _schema(
        ("trace_id", S, False), ("tid", L, False), ("cgroup", S, False), ("weight", L, False)),
    "counter_track": _schema(
        ("trace_id", S, False), ("id", L, False), ("name", S, False), ("cpu", I, True)),
    "counter": _schema(
        ("trace_id", S, False), ("id", L, False), ("ts", L, False), ("track_id", L, False),
        ("value", D, False)),
    "frames": _schema(
        ("trace_id", S, False), ("frame_id", L, False), ("ts", L, False), ("dur", L, True)),
    "samples": _schema(
        ("trace_id", S, False), ("ts", L, False), ("cpu", I, False), ("tid", L, False),
        ("symbol", S, True), ("callchain", T.ArrayType(S, True), False), ("weight", L, False)),
    "waker": _schema(
        ("trace_id", S, False), ("id", L, False), ("waker_tid", L, True),
        ("in_interrupt", T.BooleanType(), False)),
    "frame_thread": _schema(
        ("trace_id", S, False), ("frame_id", L, False), ("tid", L, False)),
    "cpu_info": _schema(
        ("trace_id", S, False), ("cpu", I, False), ("cluster", S, False), ("capacity", L, True),
        ("min_khz", L, False), ("max_khz", L, False)),
}

# Columns that identify one logical row; rows equal in them are copies.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "ftrace_event": ("trace_id", "id"),
    "args": ("trace_id", "arg_set_id", "key"),
    "sched_slice": ("trace_id", "id"),
    "thread": ("trace_id", "utid"),
    "counter_track": ("trace_id", "id"),
    "counter": ("trace_id", "id"),
    "frames": ("trace_id", "frame_id"),
    "waker": ("trace_id", "id"),
    "frame_thread": ("trace_id", "frame_id"),
    "cpu_info": ("trace_id", "cpu"),
}

TABLES = tuple(SCHEMAS)


def required_columns(table: str) -> list[str]:
    """Columns of ``table`` that must never be NULL."""
    return [f.name for f in SCHEMAS[table].fields if not f.nullable]


@dataclass(frozen=True)
class TraceTables:
    """The trace DataFrames that operators read.

    ``bounds`` optionally overrides the trace bounds (``trace_id, start_ts,
    end_ts``); capture profiles set it so that later metrics use clipped bounds.
    ``state_events`` optionally holds the frequency and idle events with their state, so
    that several metrics read them from one stored table; ``idle_counters`` likewise holds
    the spans of the ``cpuidle`` counters.
    Any table may be ``None`` when a job does not need it.
    """

    ftrace_event: DataFrame | None = None
    args: DataFrame | None = None
    sched_slice: DataFrame | None = None
    thread: DataFrame | None = None
    thread_group: DataFrame | None = None
    counter_track: DataFrame | None = None
    counter: DataFrame | None = None
    frames: DataFrame | None = None
    samples: DataFrame | None = None
    waker: DataFrame | None = None
    frame_thread: DataFrame | None = None
    cpu_info: DataFrame | None = None
    trace_files: DataFrame | None = None
    bounds: DataFrame | None = None
    state_events: DataFrame | None = None
    idle_counters: DataFrame | None = None

    def with_tables(self, **tables: DataFrame | None) -> "TraceTables":
        return replace(self, **tables)

    def table(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"trace table {name!r} is not loaded")
        return df
