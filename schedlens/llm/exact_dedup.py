"""Exact deduplication of incoming documents against an immutable snapshot.

A snapshot keeps one row per distinct text and, per digest bucket, a static binary fuse
filter.  Incoming documents are grouped among themselves first; one row per distinct
text probes the filters, and only the few positives are joined with the snapshot, where
the whole SHA-256 and the byte length must agree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm import fuse_filter
from schedlens.llm.common import documents, fold, keep, require, without_white_space

#: Distinct texts per bucket: a filter of about 60 KB, built by one task.
BUCKET_ROWS = 50_000

# DuckDB SQL for the same groups, kept rows and digests.
EXACT_DEDUP_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept,
       text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS n,
             sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256 FROM documents)
WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""


@dataclass(frozen=True)
class Snapshot:
    """``groups``: sha, n_bytes, best, size, bucket.  ``filters``: one filter per bucket."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def digest_rows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, sha, n_bytes, n_chars``: SHA-256 and bytes of the text without white space."""
    require(docs, [doc_id, text])
    plain = without_white_space(F.col(text))
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.unhex(F.sha2(plain, 256)).alias("sha"),
                       F.octet_length(plain).alias("n_bytes"),
                       F.length(F.coalesce(F.col(text), F.lit(""))).alias("n_chars"))


def _key(sha: Column) -> Column:
    """The first 8 bytes of a digest as a BIGINT."""
    return F.conv(F.hex(F.substring(sha, 1, 8)), 16, -10).cast("long")


def _bucket(sha: Column, buckets: int) -> Column:
    """From other bytes than :func:`_key`, so that a bucket's keys are spread evenly."""
    return F.pmod(F.conv(F.hex(F.substring(sha, 9, 6)), 16, 10).cast("long"), F.lit(buckets)).cast("int")


def _grouped(digests: DataFrame) -> DataFrame:
    """One row per distinct text; ``best`` orders by most characters, then smallest id."""
    best = F.max(F.struct(F.col("n_chars"), (-F.col("doc_id")).alias("minus_id")))
    return digests.groupBy("sha", "n_bytes").agg(best.alias("best"), F.count(F.lit(1)).alias("size"))


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    seed, length, starts, cells = fuse_filter.build(rows["key"].to_numpy(np.int64).view(np.uint64))
    return pd.DataFrame([[int(rows["bucket"].iloc[0]), seed, length, starts, cells]],
                        columns=["bucket", "seed", "length", "starts", "cells"])


def _probe(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if len(rows) == 0 or len(filters) == 0:
        return rows.iloc[:0][["sha"]]
    f = filters.iloc[0]
    hit = fuse_filter.contains(rows["key"].to_numpy(np.int64).view(np.uint64), int(f["seed"]), int(f["length"]),
                               int(f["starts"]), f["cells"])
    return rows.loc[hit, ["sha"]]


def build_snapshot(digests: DataFrame, expected_rows: int | None = None) -> Snapshot:
    """Group ``digests``, write the groups and their filters to the shared folder."""
    rows = digests.count() if expected_rows is None else expected_rows
    buckets = max(1, -(-rows // BUCKET_ROWS))
    groups = keep(_grouped(digests).withColumn("bucket", _bucket(F.col("sha"), buckets)), "snapshot-groups")
    filters = (groups.select("bucket", _key(F.col("sha")).alias("key")).groupBy("bucket")
               .applyInPandas(_build, "bucket int, seed int, length int, starts int, cells binary"))
    return Snapshot(groups, keep(filters, "snapshot-filters"), buckets)


def match_batch(snapshot: Snapshot, digests: DataFrame) -> DataFrame:
    """Groups after adding a batch: ``sha, n_bytes, best, size`` for every text of either side.

    ``digests`` should be a stored table: it is counted first, so that a batch much larger
    than the snapshot probes each filter in several tasks.
    """
    batch = _grouped(digests)
    ways = max(1, -(-digests.count() // (snapshot.buckets * BUCKET_ROWS)))
    probes = batch.select("sha", _bucket(F.col("sha"), snapshot.buckets).alias("bucket"),
                          F.pmod(F.xxhash64("sha"), F.lit(ways)).cast("int").alias("way"),
                          _key(F.col("sha")).alias("key"))
    filters = snapshot.filters.withColumn("way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    positive = (probes.groupBy("bucket", "way").cogroup(filters.groupBy("bucket", "way"))
                .applyInPandas(_probe, "sha binary"))
    known = snapshot.groups.join(positive, "sha", "left_semi").select("sha", "n_bytes", "best", "size")
    old = snapshot.groups.select("sha", "n_bytes", "best", "size")
    # Batch groups without a positive are new; a false positive finds no equal digest and stays new as well.
    met = batch.alias("b").join(known.alias("k"), ["sha", "n_bytes"], "left").select(
        "sha", "n_bytes", F.greatest("b.best", F.coalesce("k.best", "b.best")).alias("best"),
        (F.col("b.size") + F.coalesce("k.size", F.lit(0))).alias("size"))
    return met.unionByName(old.join(met.select("sha", "n_bytes"), ["sha", "n_bytes"], "left_anti"))


def deduplicate(docs: DataFrame, in_snapshot: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Exact groups over a snapshot (rows where ``in_snapshot``, a test of ``doc_id``) and a batch.

    Texts are equal when they are identical without white space; NULL counts as empty.
    The longest original text stays, then the smallest id.  One result row per input row:
    ``doc_id, keep_id, group_size, kept, text_sha256``.  Rows that repeat an id and a
    text count in ``group_size`` and share one verdict.  Other columns are not read.
    """
    require(docs, [doc_id, text])
    rows = keep(digest_rows(docs, doc_id, text).withColumn("old", F.coalesce(in_snapshot, F.lit(False))), "digests")
    snapshot = build_snapshot(rows.filter("old"))
    groups = match_batch(snapshot, rows.filter("NOT old")).select(
        "sha", "n_bytes", (-F.col("best.minus_id")).alias("keep_id"), F.col("size").alias("group_size"))
    return rows.join(groups, ["sha", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact groups of the folder's documents; half of the ids stand for the earlier snapshot."""
    return deduplicate(documents(spark, sf_dir), fold("doc_id", 2) == 0)
