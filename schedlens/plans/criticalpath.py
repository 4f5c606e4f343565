"""What a slow frame waited on: the threads whose wake-ups led to its end, step by step.

From the frame's end the path goes back to the latest waking of the frame's thread, from there
to the latest earlier waking of its waker, and so on to the frame's start.  The earlier waking
is the same whichever frame asks, so it is found once for all wakings in one ordered pass per
thread.  The steps of all frames are then listed by doubling: each round adds the steps that lie
1, 2, 4, ... wakings further back, so a path of n steps takes about log2(n) joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schedlens.model import WAKING_EVENT, TraceTables
from schedlens.operators.sequence import DEFAULT_BUCKET_NS, sequence
from schedlens.operators.traces import event_payload, sched_slices, unique_rows
from schedlens.plans.profiling import FRAME_BUDGET_NS

# Taken from an event id to sort a question before all events of the same time.
_FIRST = 1 << 61
# Width of the time buckets in which steps meet the slices of their thread.
OVERLAP_BUCKET_NS = 10_000_000


def wakings(t: TraceTables, also: Sequence[str] = ()) -> DataFrame:
    """``trace_id, id, ts, tid, waker``: each waking, the woken thread and the thread that woke it.

    ``waker`` is NULL where an interrupt or the idle thread did, or nobody is known.  ``also``
    names further integer arguments of the waking to return.
    """
    wk = unique_rows(event_payload(t, WAKING_EVENT, int_keys=("pid", *also))).filter("pid IS NOT NULL")
    by = unique_rows(t.table("waker")).filter("NOT in_interrupt AND waker_tid <> 0").select(
        "trace_id", "id", F.col("waker_tid").alias("waker"))
    return wk.join(by, ["trace_id", "id"], "left").select(
        "trace_id", "id", "ts", F.col("pid").alias("tid"), "waker", *also)


def slow_frames(t: TraceTables, budget_ns: int = FRAME_BUDGET_NS) -> DataFrame:
    """``trace_id, frame_id, start_ts, end_ts, tid`` of frames over the budget; ``tid`` finished the frame."""
    slow = unique_rows(t.table("frames"), ("trace_id", "frame_id")).filter(F.col("dur") > budget_ns).select(
        "trace_id", "frame_id", F.col("ts").alias("start_ts"), (F.col("ts") + F.col("dur")).alias("end_ts"))
    return slow.join(unique_rows(t.table("frame_thread"), ("trace_id", "frame_id")), ["trace_id", "frame_id"], "left")


def _latest_wakings(woken: DataFrame, asks: DataFrame, bucket_ns: int | None) -> DataFrame:
    """``trace_id, ask, before``: for each of ``asks`` (``trace_id, tid, ts, ask``), its thread's latest
    waking (``ts, id``) strictly earlier than ``ts``."""
    at = F.struct("ts", "id")
    ask_type = asks.schema["ask"].dataType
    rows = woken.select("trace_id", "tid", "ts", "id", at.alias("at"), F.lit(None).cast(ask_type).alias("ask"))
    asked = asks.select("trace_id", "tid", "ts", F.lit(-_FIRST).alias("id"),
                        F.lit(None).cast(rows.schema["at"].dataType).alias("at"), "ask")
    seq = sequence(rows.unionByName(asked), keys=("trace_id", "tid"), fill=("at",), bucket_ns=bucket_ns, dedup=False)
    return seq.filter("ask IS NOT NULL").select("trace_id", "ask", F.col("last_at").alias("before"))


def run_time(steps: DataFrame, slices: DataFrame, key: list[str], width_ns: int = OVERLAP_BUCKET_NS) -> DataFrame:
    """``key, run_ns``: time of each step in which its thread had a slice on any CPU, overlaps once.

    Steps and slices meet by thread and time bucket, and are cut at the buckets' edges.
    """
    def cut(rows: DataFrame) -> DataFrame:
        buckets = F.sequence(F.expr(f"start_ts div {width_ns}"), F.expr(f"(end_ts - 1) div {width_ns}"))
        rows = rows.filter("end_ts > start_ts").withColumn("_bucket", F.explode(buckets))
        return rows.withColumns({"start_ts": F.greatest("start_ts", F.col("_bucket") * width_ns),
                                 "end_ts": F.least("end_ts", (F.col("_bucket") + 1) * width_ns)})

    held = cut(slices.select("trace_id", "tid", "start_ts", "end_ts")).withColumnsRenamed({"start_ts": "_s", "end_ts": "_e"})
    met = cut(steps.select(*key, "tid", "start_ts", "end_ts")).join(held, ["trace_id", "tid", "_bucket"]).select(
        *key, "_bucket", F.greatest("start_ts", "_s").alias("s"), F.least("end_ts", "_e").alias("e")).filter("e > s")
    earlier = Window.partitionBy(*key, "_bucket").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("e") - F.greatest("s", F.coalesce(F.max("e").over(earlier), F.col("s")))
    return met.withColumn("d", F.greatest(fresh, F.lit(0))).groupBy(*key).agg(F.sum("d").alias("run_ns"))


def critical_path_of_slow_frames(t: TraceTables, budget_ns: int = FRAME_BUDGET_NS,
                                 bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """One row per step of every slow frame's path, numbered from 1 at the frame's end.

    A step belongs to thread ``tid`` and lasts from its waking, or the frame's start, to the
    step before it.  ``run_ns`` is the time in which that thread ran, ``wait_ns`` the rest.
    Time that no thread accounts for is a last row with ``tid`` NULL.  The rows of a frame cover it
    without gap or overlap.
    """
    woken = wakings(t).checkpoint()
    frames = slow_frames(t, budget_ns).checkpoint()
    frame = F.struct("frame_id", "start_ts", "end_ts", "tid")
    asks = frames.filter("tid IS NOT NULL").select("trace_id", "tid", F.col("end_ts").alias("ts"), F.struct(
        frame.alias("frame"), F.lit(None).cast("struct<id: bigint, ts: bigint, waker: bigint>").alias("waking")).alias("ask"))
    asks = asks.unionByName(woken.filter("waker IS NOT NULL").select(
        "trace_id", F.col("waker").alias("tid"), "ts", F.struct(
            F.lit(None).cast(asks.schema["ask"].dataType["frame"].dataType).alias("frame"),
            F.struct("id", "ts", "waker").alias("waking")).alias("ask")))
    found = _latest_wakings(woken, asks, bucket_ns).checkpoint()

    first = found.filter("ask.frame IS NOT NULL").select(
        "trace_id", "ask.frame.*", F.col("before.id").alias("id"), F.col("before.ts").alias("ts"))
    # Each waking with the waking that its waker's step begins with, one step further back.
    links = found.filter("ask.waking IS NOT NULL").select(
        "trace_id", F.col("ask.waking.id").alias("id"), F.col("before.id").alias("to"), F.col("before.ts").alias("to_ts"))
    inside = F.col("ts") > F.col("start_ts")
    path = first.filter(inside).select("trace_id", "frame_id", "start_ts", "id", "ts", F.lit(1).alias("step")).checkpoint()
    jump, ahead = links.filter("to IS NOT NULL"), 1
    while True:
        further = path.join(jump, ["trace_id", "id"]).filter("to_ts > start_ts").select(
            "trace_id", "frame_id", "start_ts", F.col("to").alias("id"), F.col("to_ts").alias("ts"),
            (F.col("step") + ahead).alias("step")).checkpoint()
        if further.isEmpty():
            break
        path, ahead = path.unionByName(further), 2 * ahead
        onward = jump.select("trace_id", F.col("id").alias("to"), F.col("to").alias("_to"), F.col("to_ts").alias("_ts"))
        jump = jump.join(onward, ["trace_id", "to"]).select(
            "trace_id", "id", F.col("_to").alias("to"), F.col("_ts").alias("to_ts")).checkpoint()

    # The frame's own thread comes first; each waking inside the frame opens the step before it.
    key = ["trace_id", "frame_id", "step"]
    ends = frames.join(first.select("trace_id", "frame_id", "ts"), ["trace_id", "frame_id"], "left").select(
        "trace_id", "frame_id", F.lit(1).alias("step"), "tid", "start_ts", F.col("ts").alias("since"), "end_ts")
    after = path.join(woken.select("trace_id", "id", F.col("waker").alias("tid")), ["trace_id", "id"]).join(
        links.select("trace_id", "id", "to_ts"), ["trace_id", "id"], "left").select(
        "trace_id", "frame_id", (F.col("step") + 1).alias("step"), "tid", "start_ts", F.col("to_ts").alias("since"),
        F.col("ts").alias("end_ts"))
    steps = ends.unionByName(after).withColumn(
        "start_ts", F.greatest("start_ts", F.coalesce("since", F.col("start_ts")))).drop("since").checkpoint()
    slices = sched_slices(t, bucket_ns).select("trace_id", F.col("utid").alias("tid"), F.col("ts").alias("start_ts"),
                                               (F.col("ts") + F.col("dur")).alias("end_ts"))
    ran = F.coalesce("run_ns", F.lit(0))
    return steps.join(run_time(steps, slices, key), key, "left").select(
        *key, "tid", "start_ts", "end_ts", ran.alias("run_ns"), (F.col("end_ts") - F.col("start_ts") - ran).alias("wait_ns"))
