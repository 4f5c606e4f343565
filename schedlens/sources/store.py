"""Idempotent table writes: replace rows by key and append only unseen rows.

Tables are Parquet folders partitioned by a hash bucket of ``trace_id`` (and
optionally more columns); tables of events split each bucket by time as well.  A
write reads and touches only the buckets that hold the incoming keys.  Spark's dynamic
partition overwrite commits whole partitions at job end, and old partitions are
emptied only after that: a stopped job loses no row, and a rerun gives the same table.
These stand in for a transactional MERGE where no table format that provides one is
available.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from schedlens.model import NS_PER_SEC

BUCKET = "trace_bucket"
BUCKETS = 64
#: Minutes of trace time take turns in this many parts of a bucket.
TIME_PARTS = 64
#: About so many rows are sorted in one task, however large a table is.
ROWS_PER_TASK = 1_000_000


def trace_bucket(time: str | None = None) -> Column:
    """A row's bucket, from its ``trace_id`` and, where ``time`` names a column of nanoseconds, its minute."""
    bucket = F.pmod(F.xxhash64("trace_id"), F.lit(BUCKETS))
    if time is not None:
        minute = F.call_function("div", F.col(time), F.lit(60 * NS_PER_SEC))
        bucket = bucket * TIME_PARTS + F.pmod(minute, F.lit(TIME_PARTS))
    return bucket.cast("int")


def read_buckets(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """The stored rows in the buckets of ``rows``; no other folder is read.

    At most ``BUCKETS * TIME_PARTS`` bucket numbers reach Spark's driver.
    """
    held = [r[0] for r in rows.select(BUCKET).distinct().collect()]
    return spark.read.parquet(path).filter(F.col(BUCKET).isin(held))


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding data files or partition folders."""
    if not is_dir(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return any(not n.startswith(("_", ".")) for n in names)


def _same(left: str, right: str, columns: Sequence[str]) -> Column:
    """Equality of all ``columns`` that also holds between NULLs."""
    return reduce(lambda x, y: x & y, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns))


def tasks_for(count: int) -> int:
    """Tasks among which ``count`` rows are dealt where each sorts its share."""
    return 1 + count // ROWS_PER_TASK


def _partition_path(row: Row) -> str:
    return "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in row.asDict().items())


def replace_by_key(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str],
                   partition_by: Sequence[str] = (), replaced: DataFrame | None = None,
                   time: str | None = None, count: int | None = None, order: Sequence[str] = ()) -> None:
    """Write ``rows`` so that every key in them replaces that key's earlier rows.

    ``keys`` decide what is replaced: ``("trace_id",)`` replaces whole traces,
    ``("trace_id", "metric", "mode")`` one metric of a trace.  They include ``trace_id``, and
    ``time`` where that splits the buckets.  ``replaced`` lists the keys
    to replace where some of them have no new rows and should lose their old ones.  NULL
    is a key like any other, and old rows go from whichever partition holds them.  Rows
    of other keys are kept.  The merged partitions are checkpointed before the overwrite.
    A job stopped between the overwrite and the emptying of old partitions can leave a
    moved key's old rows beside the new ones, until it is run again.

    A task sorts its rows by partition to write them.  For a large table, give the ``count``
    of ``rows`` and columns ``order`` that tell them apart: tasks then get equal ranges of rows.
    """
    keys, parts = list(keys), [*partition_by, BUCKET]
    new, left = rows.withColumn(BUCKET, trace_bucket(time)), []
    if table_exists(spark, path):
        gone = (rows if replaced is None else replaced.select(*keys).union(rows.select(*keys))).select(*keys).distinct()
        old = read_buckets(spark, path, gone.withColumn(BUCKET, trace_bucket(time)))
        touched = (old.alias("o").join(gone.alias("g"), _same("o", "g", keys), "left_semi").select(*parts)
                   .union(new.select(*parts)).distinct().checkpoint())
        kept = (old.alias("o").join(touched.alias("t"), _same("o", "t", parts), "left_semi").alias("o")
                .join(gone.alias("g"), _same("o", "g", keys), "left_anti"))
        new = kept.select(*new.columns).unionByName(new).checkpoint()
        count = None if count is None else new.count()
        left = touched.alias("t").join(new.select(*parts).distinct().alias("n"), _same("t", "n", parts),
                                       "left_anti").collect()
    # Either way several tasks write a partition that is much larger than the others.
    spread = (new.hint("rebalance", *parts) if count is None
              else new.repartitionByRange(tasks_for(count), *parts, *order))
    (spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))
    # A partition that lost all its rows is not part of the overwrite; it gets an empty file.
    for row in left:
        new.drop(*parts).limit(0).coalesce(1).write.mode("overwrite").parquet(f"{path}/{_partition_path(row)}")


def append_unseen(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str],
                  time: str | None = None) -> None:
    """Append the rows whose ``keys`` are not yet in the table (one copy of each).

    With ``time``, only the minutes that ``rows`` fall into are searched; copies of a row
    must then agree in that column.
    """
    new = rows.dropDuplicates(list(keys)).withColumn(BUCKET, trace_bucket(time))
    if table_exists(spark, path):
        seen = read_buckets(spark, path, rows.withColumn(BUCKET, trace_bucket(time))).select(*keys)
        new = new.join(seen, list(keys), "left_anti")
    new.hint("rebalance", BUCKET).write.mode("append").partitionBy(BUCKET).parquet(path)
