"""Run a folder of saved SQL files over the trace tables."""

from __future__ import annotations

import logging
from collections import Counter

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.model import TraceTables
from schedlens.sources.tables import register_views, write_result

log = logging.getLogger(__name__)


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def sql_files(spark: SparkSession, folder: str) -> list[str]:
    """Locations of the ``.sql`` files directly in ``folder``, by name, on any storage Spark reads."""
    path, fs = _file_system(spark, folder)
    if not fs.exists(path):
        raise FileNotFoundError(f"no such folder: {folder}")
    found = [s.getPath().toString() for s in fs.listStatus(path) if s.isFile()]
    return sorted(f for f in found if f.endswith(".sql"))


def storable(df: DataFrame) -> DataFrame:
    """``df`` with columns that a table file can hold: repeated names numbered, untyped NULLs as text."""
    names, seen = [], Counter()
    for c in df.columns:
        seen[c.lower()] += 1
        names.append(c if seen[c.lower()] == 1 else f"{c}_{seen[c.lower()]}")
    df = df.toDF(*names)
    return df.withColumns({f.name: F.col(f"`{f.name.replace('`', '``')}`").cast("string")
                           for f in df.schema if f.dataType.typeName() == "void"})


def run_query_folder(spark: SparkSession, t: TraceTables, folder: str, out: str) -> DataFrame:
    """``file_name, status, result_rows``: run every ``.sql`` file of ``folder``, one query each.

    Each result is written under its file's name in ``out``, as ``out/<name without .sql>``.
    A query that fails is reported and logged, and stops none of the others.
    """
    files = sql_files(spark, folder)
    register_views(t)
    report = []
    for file in files:
        name = file.rsplit("/", 1)[1]
        target = f"{out.rstrip('/')}/{name.removesuffix('.sql')}"
        try:
            text = spark.read.text(_escaped(file), wholetext=True).first()
            write_result(storable(spark.sql(text[0] if text else "")), target)
            report.append((name, "ok", spark.read.parquet(_escaped(target)).count()))
        except (PySparkException, Py4JJavaError) as e:
            log.warning("%s failed: %s", name, e)
            report.append((name, "failed", None))
    return spark.createDataFrame(report, "file_name string, status string, result_rows long")


def _escaped(path: str) -> str:
    """A path whose special characters the reader does not take for a pattern."""
    return "".join("\\" + c if c in "*?[]{}\\" else c for c in path)


#: Queries that a new folder starts with; the last one shows how a failure is reported.
SAMPLE_QUERIES = {
    "kinds.sql": "SELECT trace_id, name, -- per kind\ncount(*) AS n FROM ftrace_event GROUP BY trace_id, name;",
    "unnamed.sql": "-- threads without a name\nSELECT * FROM thread WHERE name IS NULL",
    "broken.sql": "SELECT x FROM no_such_table",
}


def write_sample_queries(spark: SparkSession, folder: str) -> str:
    """Write :data:`SAMPLE_QUERIES` into ``folder``, on any storage; returns the folder."""
    _, fs = _file_system(spark, folder)
    for name, text in SAMPLE_QUERIES.items():
        stream = fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"), False)
        stream.write(bytearray(text.encode()))
        stream.close()
    return folder
