"""Validate raw trace exports and write clean per-trace tables with a quarantine.

Every table is read with its declared schema (never inferred).  A row is bad
when a required column is NULL or, for CSV and JSON lines, when a value does
not parse as its type; bad rows go to the table's quarantine with a reason.  Copies
(rows equal in the table's key columns, or exact repeats where a table has no
key) are kept once.  Clean tables are partitioned by capture date and a hash
bucket of ``trace_id`` and written with a replace-by-trace merge, so rerunning
for a trace replaces its rows and a restart after a stop duplicates nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schedlens.model import ROW_KEYS, SCHEMAS, required_columns
from schedlens.sources.store import replace_by_key, tasks_for
from schedlens.sources.tables import FORMATS, table_path

CORRUPT = "_corrupt_record"
INGESTED = ("ftrace_event", "args", "sched_slice", "thread", "counter_track", "counter", "trace_files")
COUNT_COLUMNS = ("trace_id", "table_name", "rows_in", "rows_clean", "rows_repeated", "rows_bad")


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])



def _ingest_counts_sql(name: str) -> str:
    required = " OR ".join(f"{c} IS NULL" for c in required_columns(name))
    keys = ROW_KEYS.get(name)
    kept = (f"SELECT trace_id, count(*) AS n FROM (SELECT DISTINCT {', '.join(keys or ['*'])} FROM {name} "
            f"WHERE NOT ({required})) GROUP BY trace_id")
    return (f"SELECT s.trace_id, '{name}' AS table_name, s.rows_in, coalesce(k.n, 0) AS rows_clean, "
            f"s.rows_in - coalesce(k.n, 0) - s.rows_bad AS rows_repeated, s.rows_bad FROM "
            f"(SELECT trace_id, count(*) AS rows_in, count(*) FILTER (WHERE {required}) AS rows_bad "
            f"FROM {name} GROUP BY trace_id) s LEFT JOIN ({kept}) k "
            f"ON k.trace_id IS NOT DISTINCT FROM s.trace_id")


# DuckDB SQL stating the ingest counts of a Parquet export: per trace and table, input rows,
# rows kept, copies dropped by the table's key columns and rows with a required column NULL.
INGEST_COUNTS_SQL = "\nUNION ALL\n".join(_ingest_counts_sql(name) for name in INGESTED)

def read_raw(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a table with its declared types, every column nullable so that bad rows surface.

    Text formats keep unparseable lines in ``_corrupt_record``.
    """
    schema = _nullable(SCHEMAS[name])
    kind = FORMATS[fmt]
    reader = spark.read.format(kind)
    if kind in ("csv", "json"):
        schema = schema.add(T.StructField(CORRUPT, T.StringType(), True))
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        if kind == "csv":
            reader = reader.option("header", "true")
    df = reader.schema(schema).load(table_path(path, name, fmt))
    if CORRUPT not in df.columns:
        df = df.withColumn(CORRUPT, F.lit(None).cast("string"))
    return df


def validate(df: DataFrame, name: str) -> DataFrame:
    """Add ``_reason``: why a row is bad, or NULL for a good row."""
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("unparseable value"))
    for c in required_columns(name):
        reason = reason.when(F.col(c).isNull(), F.lit(f"null {c}"))
    return df.withColumn("_reason", reason)


def capture_dates(trace_files: DataFrame) -> DataFrame:
    """``trace_id, capture_date``: the date each trace was pulled (latest listing row)."""
    return (trace_files.filter(F.col("trace_id").isNotNull())
            .groupBy("trace_id").agg(F.to_date(F.max("pulled_at")).alias("capture_date")))


def with_capture_date(rows: DataFrame, dates: DataFrame, salts: int = 16) -> DataFrame:
    """Add each row's capture date; the rows of a very long trace are dealt to ``salts`` tasks."""
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    dates = dates.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.join(dates, ["trace_id", "_salt"], "left").drop("_salt")


def without_copies(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """One row of each group equal in ``keys``; ``count`` rows are dealt to as many tasks as they need.

    Copies meet after the shuffle only, since rows rarely have any: looking for them in each
    input split as well would sort all rows once more.
    """
    copies = Window.partitionBy(*keys).orderBy(*keys)
    return (rows.repartition(tasks_for(count), *keys)
            .withColumn("_earlier", F.lag(F.lit(1)).over(copies)).filter(F.col("_earlier").isNull()).drop("_earlier"))


def ingest_trace_exports(spark: SparkSession, path: str, out: str, fmt: str = "parquet",
                         tables: tuple[str, ...] = INGESTED) -> DataFrame:
    """Validate and write every table of the export at ``path`` under ``out``.

    Writes ``out/<table>`` (clean rows), ``out/quarantine_<table>`` (bad rows as JSON
    text with table name and reason) and ``out/ingest_counts``, and returns the
    counts: one row per ``(trace_id, table_name)`` with
    ``rows_in = rows_clean + rows_repeated + rows_bad``.
    """
    dates = capture_dates(read_raw(spark, path, "trace_files", fmt))
    counts = []
    for name in tables:
        # Validated once: reading fewer columns of a text file later would hide their bad values.
        raw = validate(read_raw(spark, path, name, fmt), name).checkpoint()
        stats = raw.groupBy("trace_id").agg(F.count(F.lit(1)).alias("rows_in"),
                                            F.count("_reason").alias("rows_bad")).checkpoint()
        traces = stats.select("trace_id")
        cols = [f.name for f in SCHEMAS[name].fields]
        good = raw.filter(F.col("_reason").isNull()).select(*cols)
        rows_good = stats.agg(F.sum(F.col("rows_in") - F.col("rows_bad"))).first()[0] or 0
        keys = ROW_KEYS.get(name, cols)
        single = without_copies(good, keys, rows_good).checkpoint()
        replace_by_key(spark, with_capture_date(single, dates), f"{out}/{name}", ("trace_id",),
                       partition_by=("capture_date",), replaced=traces, count=rows_good, order=keys)
        bad = raw.filter(F.col("_reason").isNotNull()).select(
            "trace_id", F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
            F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*cols))).alias("row"))
        replace_by_key(spark, bad, f"{out}/quarantine_{name}", ("trace_id",), replaced=traces)
        written = single.groupBy("trace_id").agg(F.count(F.lit(1)).alias("rows_clean"))
        c = (stats.join(written, "trace_id", "left")
             .select("trace_id", F.lit(name).alias("table_name"), "rows_in",
                     F.coalesce("rows_clean", F.lit(0)).alias("rows_clean"), "rows_bad"))
        counts.append(c.withColumn("rows_repeated", F.col("rows_in") - F.col("rows_clean") - F.col("rows_bad")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    result = result.select(*COUNT_COLUMNS)
    result.write.mode("overwrite").parquet(f"{out}/ingest_counts")
    return spark.read.parquet(f"{out}/ingest_counts")
