"""Wake-up dependency chains: who woke whom, followed back to where each chain started.

A ``sched_waking`` event is raised by the thread running on the waking's CPU
and names the thread it makes runnable.  The waker is itself running because of
its own latest earlier wake-up, and so on back to a wake-up raised by the idle
thread (an interrupt) or by a thread with no recorded wake-up.  The number of
wake-ups on that path is the wake-up's chain depth; long chains behind frames
over budget point at serial hand-offs between threads.

The plan, all keyed on ``trace_id`` so one job serves every trace:

1. the waker of each wake-up is the ``next_pid`` of the latest switch on its
   CPU at or before it (a forward fill over the per-CPU event sequence);
2. the parent of a wake-up is the waker's latest wake-up strictly before it
   (a forward fill over the per-thread sequence of wake-ups and wakers);
3. depths come from pointer doubling: every round each wake-up jumps to its
   current ancestor's ancestor and adds that ancestor's count, so a chain of
   length ``L`` resolves in about ``log2(L)`` rounds of one equi-join each.
   Every round's state is checkpointed to the shared checkpoint folder, which
   cuts the lineage and lets lost executors be replaced without recomputing
   earlier rounds.

No step gathers a trace, a CPU or a chain into one task: the sequences are
split into time buckets and the rounds join on the unique wake-up id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedlens.model import SWITCH_EVENT, WAKING_EVENT, TraceTables
from schedlens.operators.aggregates import exact_percentiles
from schedlens.operators.sequence import DEFAULT_BUCKET_NS, sequence
from schedlens.operators.traces import event_payload, unique_rows

# Frame budget of a 30 frames-per-second target, in nanoseconds.
FRAME_BUDGET_NS = 33_333_333

# Pointer doubling needs about log2(longest chain) rounds; 64 rounds cover any
# chain that fits in a BIGINT count.
MAX_ROUNDS = 64


def wakeups_with_waker(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """``trace_id, id, ts, cpu, tid, waker``: each wake-up, its woken thread and its waker.

    ``waker`` is the thread switched in last on the wake-up's CPU at or before it
    (order ``ts, id``), NULL before the CPU's first switch.  Wake-ups without a
    ``pid`` payload are dropped.
    """
    wk = (unique_rows(event_payload(t, WAKING_EVENT, int_keys=("pid",)))
          .filter(F.col("pid").isNotNull())
          .select("trace_id", "id", "ts", "cpu", F.col("pid").alias("tid"),
                  F.lit(None).cast("long").alias("running")))
    sw = (unique_rows(event_payload(t, SWITCH_EVENT, int_keys=("next_pid",)))
          .select("trace_id", "id", "ts", "cpu", F.lit(None).cast("long").alias("tid"),
                  F.col("next_pid").alias("running")))
    seq = sequence(wk.unionByName(sw), keys=("trace_id", "cpu"), fill=("running",),
                   bucket_ns=bucket_ns, dedup=False)
    return seq.filter(F.col("tid").isNotNull()).select(
        "trace_id", "id", "ts", "cpu", "tid", F.col("last_running").alias("waker"))


def wakeup_parents(wakeups: DataFrame, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Add ``parent``: id of the waker's latest wake-up strictly before this one.

    Each wake-up appears twice in one per-thread sequence: as a target row under
    the woken thread, carrying its own id, and as a query row under its waker.
    Query rows sort just before target rows of the same event, so a thread that
    wakes itself does not become its own parent.  Wake-ups raised by the idle
    thread or by an unknown waker start a chain (``parent`` NULL).
    """
    target = wakeups.select("trace_id", "ts", (F.col("id") * 2 + 1).alias("id"),
                            "tid", F.col("id").alias("wid"), F.lit(None).cast("long").alias("ask"))
    query = (wakeups.filter(F.col("waker").isNotNull() & (F.col("waker") != 0))
             .select("trace_id", "ts", (F.col("id") * 2).alias("id"), F.col("waker").alias("tid"),
                     F.lit(None).cast("long").alias("wid"), F.col("id").alias("ask")))
    seq = sequence(target.unionByName(query), keys=("trace_id", "tid"), fill=("wid",),
                   bucket_ns=bucket_ns, dedup=False)
    links = seq.filter(F.col("ask").isNotNull()).select(
        "trace_id", F.col("ask").alias("id"), F.col("last_wid").alias("parent"))
    return wakeups.join(links, ["trace_id", "id"], "left")


def chain_depths(linked: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``trace_id, id, depth, origin``: wake-ups on the chain ending at each wake-up.

    ``origin`` is the id of the chain's first wake-up.  ``linked`` needs
    ``trace_id, id, parent``.  Each round joins only the unfinished wake-ups to
    the state of their current ancestor (finished ones pass through without a
    shuffle) and checkpoints the new state.
    """
    state = linked.select("trace_id", "id", F.col("parent").alias("anc"),
                          F.lit(1).cast("long").alias("depth"), F.col("id").alias("origin"))
    state = state.checkpoint()
    for _ in range(max_rounds):
        active = state.filter(F.col("anc").isNotNull())
        if active.limit(1).count() == 0:
            break
        hop = state.select("trace_id", F.col("id").alias("anc"), F.col("anc").alias("_anc"),
                           F.col("depth").alias("_depth"), F.col("origin").alias("_origin"))
        moved = active.join(hop, ["trace_id", "anc"], "left").select(
            "trace_id", "id", F.col("_anc").alias("anc"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.coalesce("_origin", "origin").alias("origin"))
        state = state.filter(F.col("anc").isNull()).unionByName(moved).checkpoint()
    else:
        raise RuntimeError("wake-up chains did not resolve; the parent links form a cycle")
    return state.drop("anc")


def slow_frame_wakeups(wakeups: DataFrame, frames: DataFrame | None,
                       budget_ns: int = FRAME_BUDGET_NS,
                       bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """``trace_id, id``: wake-ups inside a frame longer than the budget.

    A range join, made an equi-join by listing each slow frame under every time
    bucket it overlaps and matching wake-ups on ``trace_id`` and bucket; a
    wake-up inside two overlapping slow frames is listed once.
    """
    if frames is None:
        return wakeups.select("trace_id", "id").limit(0)
    slow = (unique_rows(frames, ("trace_id", "frame_id"))
            .filter(F.col("dur").isNotNull() & (F.col("dur") > budget_ns))
            .select("trace_id", F.col("ts").alias("f_start"), (F.col("ts") + F.col("dur")).alias("f_end"))
            .withColumn("_bucket", F.explode(F.sequence(F.expr(f"f_start div {bucket_ns}"),
                                                        F.expr(f"(f_end - 1) div {bucket_ns}")))))
    w = wakeups.select("trace_id", "id", "ts", F.expr(f"ts div {bucket_ns}").alias("_bucket"))
    hit = w.join(slow, ["trace_id", "_bucket"]).filter(
        (F.col("ts") >= F.col("f_start")) & (F.col("ts") < F.col("f_end")))
    return hit.select("trace_id", "id").distinct()


def wakeup_chain_depth(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per trace: wake-up chain depth distribution, the deepest chain and chains behind slow frames.

    Columns: ``wakeups``; ``chained`` (wake-ups whose waker was itself woken);
    ``mean_depth``, ``p50_depth``, ``p99_depth``, ``max_depth``; the deepest
    chain's last woken thread ``deepest_tid``, its time ``deepest_ts`` and the
    thread that started it ``origin_waker`` (0 for an interrupt, NULL when the
    CPU had no switch yet); ``slow_frame_wakeups`` and ``slow_frame_max_depth``
    for wake-ups inside frames over budget.
    """
    linked = wakeup_parents(wakeups_with_waker(t, bucket_ns), bucket_ns).checkpoint()
    depths = chain_depths(linked)
    info = linked.select("trace_id", "id", "ts", "tid", "waker")
    origin = info.select("trace_id", F.col("id").alias("origin"), F.col("waker").alias("origin_waker"))
    full = depths.join(info, ["trace_id", "id"]).join(origin, ["trace_id", "origin"], "left")

    deepest = F.struct(F.col("depth"), (-F.col("ts")).alias("_t"), (-F.col("id")).alias("_i"),
                       F.col("ts"), F.col("tid"), F.col("origin_waker"))
    stats = full.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("wakeups"),
        F.sum(F.when(F.col("depth") > 1, 1).otherwise(0)).cast("long").alias("chained"),
        F.avg("depth").alias("mean_depth"),
        F.max("depth").alias("max_depth"),
        F.max(deepest).alias("_deep"))
    pct = exact_percentiles(depths.select("trace_id", "depth"), ["trace_id"], "depth",
                            (0.5, 0.99), names=("p50_depth", "p99_depth"))
    slow = (slow_frame_wakeups(linked, t.frames, bucket_ns=bucket_ns or DEFAULT_BUCKET_NS)
            .join(depths, ["trace_id", "id"])
            .groupBy("trace_id").agg(F.count(F.lit(1)).alias("slow_frame_wakeups"),
                                     F.max("depth").alias("slow_frame_max_depth")))
    return (stats.join(pct, "trace_id", "left").join(slow, "trace_id", "left")
            .select("trace_id", "wakeups", "chained", "mean_depth", "p50_depth", "p99_depth",
                    "max_depth", F.col("_deep.tid").alias("deepest_tid"),
                    F.col("_deep.ts").alias("deepest_ts"),
                    F.col("_deep.origin_waker").alias("origin_waker"),
                    F.coalesce("slow_frame_wakeups", F.lit(0)).cast("long").alias("slow_frame_wakeups"),
                    "slow_frame_max_depth"))
