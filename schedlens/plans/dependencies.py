"""Which ordinary threads real-time threads depend on, directly or through others.

A thread depends on the threads that wake it.  The wakings of all traces are first reduced to
their distinct pairs of threads; only these pairs are walked, outwards from every real-time
thread at once, one join for each further step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedlens.model import SWITCH_EVENT, TraceTables
from schedlens.operators.traces import event_payload
from schedlens.plans.criticalpath import wakings

#: Kernel priorities below this belong to the real-time classes.
ORDINARY_PRIORITY = 100

# DuckDB SQL stating the fewest steps to every thread that real-time threads depend on, and how many do.
REALTIME_DEPENDENCIES_SQL = """WITH RECURSIVE
p AS (SELECT trace_id, arg_set_id, max(int_value) FILTER (WHERE key = 'pid') AS pid,
             max(int_value) FILTER (WHERE key = 'prio') AS prio, max(int_value) FILTER (WHERE key = 'next_pid') AS next_pid,
             max(int_value) FILTER (WHERE key = 'next_prio') AS next_prio FROM args GROUP BY trace_id, arg_set_id),
e AS (SELECT trace_id, id, name, p.* EXCLUDE (trace_id, arg_set_id) FROM ftrace_event JOIN p USING (trace_id, arg_set_id)),
rt AS (SELECT trace_id, pid AS tid FROM e WHERE name = 'sched_waking' AND pid IS NOT NULL AND prio < 100
       UNION SELECT trace_id, next_pid FROM e WHERE name = 'sched_switch' AND next_pid IS NOT NULL AND next_prio < 100),
link AS (SELECT DISTINCT e.trace_id, e.pid AS tid, w.waker_tid AS waker FROM e JOIN waker w USING (trace_id, id)
         WHERE e.name = 'sched_waking' AND e.pid IS NOT NULL AND NOT w.in_interrupt AND w.waker_tid <> 0),
size AS (SELECT trace_id, count(DISTINCT waker) AS n FROM link GROUP BY trace_id),
near AS (SELECT trace_id, tid, 0::BIGINT AS hops FROM rt
         UNION SELECT l.trace_id, l.waker, hops + 1 FROM near JOIN link l USING (trace_id, tid)
               JOIN size s ON s.trace_id = l.trace_id WHERE hops < s.n),
reach AS (SELECT trace_id, tid AS source, tid FROM rt
          UNION SELECT l.trace_id, source, l.waker FROM reach JOIN link l USING (trace_id, tid))
SELECT trace_id, tid, h.hops, count(*) AS dependents
FROM reach JOIN (SELECT trace_id, tid, min(hops) AS hops FROM near GROUP BY trace_id, tid) h USING (trace_id, tid)
WHERE (trace_id, tid) NOT IN (SELECT (trace_id, tid) FROM rt) GROUP BY trace_id, tid, h.hops"""


def dependencies(sources: DataFrame, links: DataFrame) -> DataFrame:
    """``trace_id, source, tid, hops``: every thread that each source depends on, itself with 0 hops.

    ``sources`` has ``trace_id, tid``; ``links`` has ``trace_id, tid, waker``, each pair once.  Every
    round takes one more step from the threads found last and stores the new ones; circles end
    by themselves, as a thread found before is not followed again.
    """
    last = sources.select("trace_id", F.col("tid").alias("source"), "tid", F.lit(0).cast("long").alias("hops")).checkpoint()
    found, hops = last, 0
    while not last.isEmpty():
        hops += 1
        step = last.join(links, ["trace_id", "tid"]).select("trace_id", "source", F.col("waker").alias("tid")).distinct()
        last = step.join(found, ["trace_id", "source", "tid"], "left_anti").withColumn("hops", F.lit(hops).cast("long")).checkpoint()
        found = found.unionByName(last)
    return found


def realtime_dependencies(t: TraceTables) -> DataFrame:
    """``trace_id, tid, hops, dependents``: the ordinary threads that real-time threads wait for.

    ``hops`` is the fewest steps from a real-time thread, ``dependents`` how many real-time threads
    depend on the thread.  If one of these threads keeps its ordinary priority, they all can stall.
    """
    woken = wakings(t, also=("prio",)).groupBy("trace_id", "tid", "waker").agg(F.min("prio").alias("prio")).checkpoint()
    run = event_payload(t, SWITCH_EVENT, int_keys=("next_pid", "next_prio"))
    realtime = (woken.filter(F.col("prio") < ORDINARY_PRIORITY).select("trace_id", "tid")
                .unionByName(run.filter((F.col("next_prio") < ORDINARY_PRIORITY) & F.col("next_pid").isNotNull())
                             .select("trace_id", F.col("next_pid").alias("tid")))
                .distinct().checkpoint())
    links = woken.filter("waker IS NOT NULL").select("trace_id", "tid", "waker")
    return (dependencies(realtime, links).join(realtime, ["trace_id", "tid"], "left_anti")
            .groupBy("trace_id", "tid").agg(F.min("hops").alias("hops"), F.count(F.lit(1)).alias("dependents")))
