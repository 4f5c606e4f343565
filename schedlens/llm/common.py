"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.sources.tables import shared_dir

#: Space and the ASCII controls tab to carriage return: what separates words.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Bytes of text that a Python function gets at a time, where it needs several times as much memory.
BATCH_BYTES = 4 << 20


#: Folders written by :func:`keep` and :func:`place` in this process.
_made: set[str] = set()


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of a write as soon as it ends.

    What is written is read from its own files, so nothing needs them.  Otherwise they stay
    until the driver happens to collect its garbage, and fill the executors' disks.
    """
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")
    try:
        yield
    finally:
        spark.conf.set(cleanup, before)


def keep(df: DataFrame, name: str, batch_bytes: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read and never a recomputation of
    the steps before.  ``batch_bytes`` bounds the batches that Python functions get meanwhile.
    A filter on the columns ``by``, the last ones, reads only the files with such rows.
    """
    spark = df.sparkSession
    path = shared_dir(spark, name)
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(size)
    if batch_bytes:
        spark.conf.set(size, str(batch_bytes))
    try:
        with _shuffles_dropped(spark):
            df.write.partitionBy(*by).parquet(path)
    finally:
        spark.conf.set(size, before)
    _made.add(path)
    return spark.read.schema(df.schema).parquet(path)


def forget(*tables: DataFrame) -> None:
    """Delete tables that :func:`keep` wrote in this process and nothing reads any more."""
    for df in tables:
        spark = df.sparkSession
        for file in df.inputFiles()[:1]:
            for path in [p for p in _made if f"/{p.split('://', 1)[-1].strip('/')}/" in unquote(file)]:
                folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
                _made.discard(path)


def place(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like :func:`keep`, with the rows dealt out by ``key``: a join on it moves only the other side.

    Join with ``other.hint("shuffle_hash")``, so that the rows are not sorted either.
    """
    spark = df.sparkSession
    ways = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table, path = f"{name}_{uuid.uuid4().hex}", shared_dir(spark, name)
    with _shuffles_dropped(spark):
        df.repartition(ways, key).write.bucketBy(ways, key).option("path", path).saveAsTable(table)
    _made.add(path)
    placed = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the catalog's entry goes; the files stay
    return placed


def parts(batches: Iterable[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of at most ``most`` bytes or list items in ``column``, or of one row."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        ends = np.cumsum(length(values).fill_null(0).to_numpy().astype(np.int64))
        start = done = 0
        while start < len(ends):
            end = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(start, end - start)
            start, done = end, ends[end - 1]


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def labels(spark: SparkSession, sf_dir: str, column: str) -> DataFrame:
    """``doc_id, label``: one 0/1 label per document; unlabelled rows are left out.

    Where a document has several labels, the highest counts.
    """
    rows = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return (rows.filter(F.col(column).isNotNull() & F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.max(F.col(column).cast("int")).alias("label")))


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document is in, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def replaced(text: Column, characters: str, by: str = "") -> Column:
    """Replace single characters; several times faster than ``translate`` on long texts."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def without_white_space(text: Column) -> Column:
    return replaced(F.coalesce(text, F.lit("")), WHITE_SPACE)


def words_of(text: Column) -> Column:
    """The words of a text, in order, as an array; NULL text has none."""
    return F.array_remove(F.split(replaced(F.coalesce(text, F.lit("")), WHITE_SPACE[1:], " "), " "), "")


def require(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; the table has {df.columns}")


#: Largest table sent whole to every executor, in bytes.
SMALL_TABLE = 40 << 20


def join_measured(big: DataFrame, stored: DataFrame, keys: list[str], how: str, held: Column | None = None) -> DataFrame:
    """Join with a table of :func:`keep`, sent to every executor only if it is small.

    Its bytes are added up first: 16 a column, or ``held`` a row.  A larger table is joined
    by shuffling both sides, which Spark splits where keys are skewed.
    """
    row = held if held is not None else F.lit(16 * len(stored.columns))
    size = stored.agg(F.sum(row)).first()[0] or 0
    return big.join(F.broadcast(stored) if size <= SMALL_TABLE else stored, keys, how)
