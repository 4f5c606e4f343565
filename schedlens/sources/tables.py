"""Open trace exports as a :class:`TraceTables` bundle, run ad-hoc SQL, store results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from schedlens.model import SCHEMAS, TABLES, TraceTables

FORMATS = {"parquet": "parquet", "csv": "csv", "json": "json", "jsonl": "json"}


def table_path(path: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table inside an export folder, e.g. ``<path>/counter.parquet``."""
    ext = {"json": "jsonl"}.get(fmt, fmt)
    return f"{path.rstrip('/')}/{name}.{ext}"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema; never infers types."""
    reader = spark.read.schema(SCHEMAS[name]).format(FORMATS[fmt])
    if FORMATS[fmt] == "csv":
        reader = reader.option("header", "true").option("mode", "PERMISSIVE")
    return reader.load(table_path(path, name, fmt))


def load_traces(spark: SparkSession, path: str, fmt: str = "parquet",
                tables: tuple[str, ...] = TABLES) -> TraceTables:
    """Open the export folder ``path`` as a bundle of DataFrames.

    Every table is read lazily with its declared schema, so only the columns a
    query touches are scanned and its filters reach the file reader.  Tables
    missing from the folder are left as ``None``.
    """
    loaded = {}
    for name in tables:
        location = table_path(path, name, fmt)
        if _exists(spark, location):
            loaded[name] = read_table(spark, path, name, fmt)
    return TraceTables(**loaded)


def _exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(location)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def register_views(t: TraceTables) -> list[str]:
    """Register every loaded table of ``t`` as a temporary view under its name."""
    names = []
    for name in TABLES:
        df = getattr(t, name)
        if df is not None:
            df.createOrReplaceTempView(name)
            names.append(name)
    return names


def run_sql(spark: SparkSession, t: TraceTables, sql_or_path: str) -> DataFrame:
    """Run an analyst's Spark SQL over the trace views.

    The query is given as text or as the path of a ``.sql`` file on any storage Spark reads.
    """
    register_views(t)
    text = sql_or_path.strip()
    if text.endswith(".sql"):
        text = spark.read.text(text, wholetext=True).first()[0]
    return spark.sql(text.strip().rstrip(";"))


def write_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                 partition_by: tuple[str, ...] = ()) -> str:
    """Store a result table; returns the path written."""
    writer = df.write.format(FORMATS[fmt]).mode(mode)
    if FORMATS[fmt] == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output under the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is visible to every executor, so
    tables written there survive the loss of any one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit output path")
    return f"{base.rstrip('/')}/schedlens/{name}-{uuid.uuid4().hex[:12]}"
