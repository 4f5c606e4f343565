"""What must stay constant between runs that are compared: battery level, no charging, the same apps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schedlens.model import SWITCH_EVENT, TraceTables
from schedlens.operators.sequence import DEFAULT_BUCKET_NS, sequence
from schedlens.operators.traces import BOUNDS_SQL, SWITCHES_SQL, counter_samples, event_payload, trace_bounds
from schedlens.plans.compare import BATTERY_DRAIN_SQL, battery_drain, catalog_of
from schedlens.sources.catalog import TRACE_CATALOG_SQL

# DuckDB SQL stating each run's battery level, charging and share of CPU time that stray threads took.
CHECK_RUN_CONTROLS_SQL = f"""WITH {BOUNDS_SQL}, {SWITCHES_SQL}, cat AS ({TRACE_CATALOG_SQL}), {BATTERY_DRAIN_SQL},
tr AS (SELECT trace_id, workload, count(*) OVER (PARTITION BY workload) AS n FROM cat
       WHERE workload IS NOT NULL AND trace_id IN (SELECT trace_id FROM ftrace_event)),
th AS (SELECT trace_id, next_pid AS tid, next_comm AS name FROM _sw WHERE next_pid <> 0
       QUALIFY row_number() OVER (PARTITION BY trace_id, next_pid ORDER BY ts DESC, id DESC) = 1),
bt AS (SELECT trace_id, utid AS tid, sum(dur) AS busy FROM _slices GROUP BY trace_id, utid),
x AS (SELECT * FROM tr JOIN th USING (trace_id) JOIN bt USING (trace_id, tid)),
st AS (SELECT workload, name, true AS stray FROM x WHERE name IS NOT NULL GROUP BY workload, name, n
       HAVING 2 * count(DISTINCT trace_id) < n),
g AS (SELECT x.trace_id, 100 * coalesce(sum(busy) FILTER (WHERE stray), 0) / nullif(sum(busy), 0) AS pct
      FROM x LEFT JOIN st USING (workload, name) GROUP BY x.trace_id),
top AS (SELECT trace_id, name FROM x JOIN st USING (workload, name) GROUP BY trace_id, name
        QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY sum(busy) DESC, name) = 1),
lvl AS (SELECT c.trace_id, c.value FROM counter c JOIN counter_track k ON k.trace_id = c.trace_id AND k.id = c.track_id
        WHERE k.name = 'batt.capacity_pct'
        QUALIFY row_number() OVER (PARTITION BY c.trace_id ORDER BY c.ts, c.id) = 1)
SELECT tr.trace_id, tr.workload, lvl.value AS start_pct, dr.drain < 0 AS charging,
       g.pct::DOUBLE AS stray_busy_pct, top.name AS top_stray
FROM tr LEFT JOIN lvl USING (trace_id) LEFT JOIN dr USING (trace_id) LEFT JOIN g USING (trace_id)
LEFT JOIN top USING (trace_id)"""


def check_run_controls(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per run of a known workload, whether the battery and the running apps were as in its other runs.

    A thread name is stray if fewer than half of the workload's runs have it.  ``stray_busy_pct``
    is the share of busy CPU time that threads with such names took, ``top_stray`` the name that
    took most.  Threads without a name count as busy, never as stray.
    """
    bounds = trace_bounds(t)
    runs = (bounds.select("trace_id").join(catalog_of(t).filter("workload IS NOT NULL").select("trace_id", "workload"), "trace_id")
            .withColumn("_runs", F.count(F.lit(1)).over(Window.partitionBy("workload"))))
    sw = event_payload(t, SWITCH_EVENT, int_keys=("next_pid",), str_keys=("next_comm",))
    sw = sequence(sw, lead=("ts",), bucket_ns=bucket_ns, ends=bounds).filter("next_pid <> 0")
    threads = sw.groupBy("trace_id", "next_pid").agg(
        F.sum(F.col("next_ts") - F.col("ts")).alias("busy"),
        F.max(F.struct("ts", "id", "next_comm"))["next_comm"].alias("name"))
    # One row per run and name, so counting a name's rows counts its runs.
    names = threads.groupBy("trace_id", "name").agg(F.sum("busy").alias("busy")).join(runs, "trace_id")
    seen = F.count(F.lit(1)).over(Window.partitionBy("workload", "name"))
    names = names.withColumn("stray", F.col("name").isNotNull() & (2 * seen < F.col("_runs")))
    apps = names.groupBy("trace_id").agg(
        F.try_divide(100 * F.sum(F.when(F.col("stray"), F.col("busy")).otherwise(0)), F.sum("busy")).alias("stray_busy_pct"),
        F.min(F.when(F.col("stray"), F.struct((-F.col("busy")).alias("_order"), "name")))["name"].alias("top_stray"))
    level = counter_samples(t, "batt.capacity_pct").groupBy("trace_id").agg(
        F.min(F.struct("ts", "id", "value"))["value"].alias("start_pct"))
    charge = battery_drain(t).select("trace_id", (F.col("drain_uah_per_hour") < 0).alias("charging"))
    return (runs.join(level, "trace_id", "left").join(charge, "trace_id", "left").join(apps, "trace_id", "left")
            .select("trace_id", "workload", "start_pct", "charging", "stray_busy_pct", "top_stray"))
