"""Frame pacing and profiler-sample analyses, plus per-kind event counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schedlens.model import NS_PER_MS, NS_PER_SEC, TraceTables
from schedlens.operators.aggregates import exact_percentiles


# DuckDB SQL stating distinct events, repeated copies and first/last time per event kind.
EVENT_TYPE_COUNTS_SQL = """
SELECT trace_id, name, count(DISTINCT id) AS events, count(*) - count(DISTINCT id) AS repeated_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ftrace_event GROUP BY trace_id, name
"""

# DuckDB SQL stating inclusive weight (executing or on the call chain) beside self weight.
INCLUSIVE_SYMBOL_WEIGHT_SQL = """
WITH s AS (SELECT row_number() OVER () AS sid, trace_id, symbol, callchain, weight FROM samples),
names AS (SELECT DISTINCT sid, trace_id, weight, name FROM (
              SELECT sid, trace_id, weight, symbol AS name FROM s
              UNION ALL
              SELECT sid, trace_id, weight, unnest(callchain) AS name FROM s)
          WHERE name IS NOT NULL),
inc AS (SELECT trace_id, name, sum(weight) AS inclusive_weight FROM names GROUP BY trace_id, name),
own AS (SELECT trace_id, symbol AS name, sum(weight) AS self_weight FROM samples
        WHERE symbol IS NOT NULL GROUP BY trace_id, symbol)
SELECT inc.trace_id, inc.name, inc.inclusive_weight, coalesce(own.self_weight, 0) AS self_weight
FROM inc LEFT JOIN own USING (trace_id, name)
"""

# DuckDB SQL stating how each executing function's self weight splits over its nearest callers.
SYMBOL_CALLER_BREAKDOWN_SQL = """
WITH g AS (SELECT trace_id, symbol, callchain[1] AS caller, sum(weight) AS weight FROM samples
           WHERE symbol IS NOT NULL GROUP BY trace_id, symbol, callchain[1])
SELECT trace_id, symbol, caller, weight,
       weight / sum(weight) OVER (PARTITION BY trace_id, symbol) AS share
FROM g
"""

# DuckDB SQL stating frame rate, p99 and max frame time and frames over the 30 fps budget.
FRAME_JANK_SQL = """
WITH f AS (SELECT DISTINCT trace_id, frame_id, ts, dur FROM frames WHERE dur IS NOT NULL)
SELECT trace_id, count(*) AS frames,
       CASE WHEN max(ts + dur) - min(ts) = 0 THEN NULL
            ELSE count(*) / ((max(ts + dur) - min(ts)) / 1e9) END AS mean_fps,
       quantile_cont(dur, 0.99) / 1e6 AS p99_frame_ms, max(dur) / 1e6 AS max_frame_ms,
       count(*) FILTER (WHERE dur > 33333333) AS frame_drops
FROM f GROUP BY trace_id
"""

# DuckDB SQL stating the ten functions with the most self samples per trace.
TOP_SYMBOLS_SQL = """
WITH tot AS (SELECT trace_id, sum(weight) AS total FROM samples GROUP BY trace_id),
s AS (SELECT trace_id, symbol, sum(weight) AS self_weight FROM samples
      WHERE symbol IS NOT NULL GROUP BY trace_id, symbol),
r AS (SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY self_weight DESC, symbol ASC) AS rn
      FROM s)
SELECT r.trace_id, CAST(r.rn AS INTEGER) AS rank, r.symbol, r.self_weight,
       r.self_weight / tot.total AS share
FROM r JOIN tot USING (trace_id) WHERE r.rn <= 10
"""

# Budget of one frame at 30 frames per second.
FRAME_BUDGET_NS = 33_333_333


def frame_jank(t: TraceTables, budget_ns: int = FRAME_BUDGET_NS) -> DataFrame:
    """Frame rate, exact p99 and max frame time, and frames over budget per trace."""
    fr = t.table("frames").filter(F.col("dur").isNotNull()).select("trace_id", "ts", "dur")
    stats = fr.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("frames"), F.min("ts").alias("_first"),
        F.max(F.col("ts") + F.col("dur")).alias("_last"), F.max("dur").alias("_max"),
        F.count(F.when(F.col("dur") > budget_ns, 1)).alias("frame_drops"))
    p99 = exact_percentiles(fr, ["trace_id"], "dur", [0.99], ["_p99"],
                            counts=stats.select("trace_id", F.col("frames").alias("_n")))
    span_sec = (F.col("_last") - F.col("_first")).cast("double") / NS_PER_SEC
    return stats.join(p99, "trace_id", "left").select(
        "trace_id", "frames", F.try_divide(F.col("frames").cast("double"), span_sec).alias("mean_fps"),
        (F.col("_p99") / NS_PER_MS).alias("p99_frame_ms"),
        (F.col("_max").cast("double") / NS_PER_MS).alias("max_frame_ms"),
        F.col("frame_drops").cast("long").alias("frame_drops"))


def top_symbols(t: TraceTables, k: int = 10) -> DataFrame:
    """The ``k`` functions with the most self samples per trace (callers get nothing)."""
    s = t.table("samples")
    total = s.groupBy("trace_id").agg(F.sum("weight").alias("_total"))
    per = (s.filter(F.col("symbol").isNotNull()).groupBy("trace_id", "symbol")
           .agg(F.sum("weight").alias("self_weight")))
    w = Window.partitionBy("trace_id").orderBy(F.desc("self_weight"), F.asc("symbol"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.join(total, "trace_id").select(
        "trace_id", F.col("rank").cast("int").alias("rank"), "symbol", "self_weight",
        F.try_divide(F.col("self_weight").cast("double"), F.col("_total").cast("double")).alias("share"))


def inclusive_symbol_weight(t: TraceTables) -> DataFrame:
    """Inclusive weight (executing or anywhere on the call chain) beside self weight."""
    s = t.table("samples")
    names = F.array_distinct(F.concat(
        F.when(F.col("symbol").isNotNull(), F.array("symbol")).otherwise(F.array().cast("array<string>")),
        F.coalesce("callchain", F.array().cast("array<string>"))))
    ex = s.select("trace_id", "symbol", "weight", F.explode(names).alias("name")).filter(
        F.col("name").isNotNull())
    return ex.groupBy("trace_id", "name").agg(
        F.sum("weight").alias("inclusive_weight"),
        F.sum(F.when(F.col("symbol") == F.col("name"), F.col("weight")).otherwise(0)).alias("self_weight"))


def symbol_caller_breakdown(t: TraceTables) -> DataFrame:
    """How each executing function's self samples split over its nearest callers."""
    s = t.table("samples").filter(F.col("symbol").isNotNull())
    per = s.groupBy("trace_id", "symbol", F.get("callchain", 0).alias("caller")).agg(
        F.sum("weight").alias("weight"))
    w = Window.partitionBy("trace_id", "symbol")
    return per.withColumn("share", F.try_divide(F.col("weight").cast("double"),
                                                F.sum("weight").over(w).cast("double")))


def event_type_counts(t: TraceTables) -> DataFrame:
    """Per trace and event kind: distinct events, repeated copies, first and last time."""
    per_id = (t.table("ftrace_event").groupBy("trace_id", "name", "id")
              .agg(F.count(F.lit(1)).alias("_rows"), F.min("ts").alias("_min"), F.max("ts").alias("_max")))
    return per_id.groupBy("trace_id", "name").agg(
        F.count(F.lit(1)).alias("events"), (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
        F.min("_min").alias("first_ts"), F.max("_max").alias("last_ts"))
