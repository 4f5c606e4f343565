"""Near duplicates: documents whose sets of word n-grams overlap by a given share.

An exact set-similarity join with adaptive multi-match prefixes.  In one order of all
n-grams, two similar documents share at least k of the first n-grams of each, if those
prefixes are lengthened by k.  The join narrows the documents down in four steps:

1. documents with equal sets become one;
2. in hash order, a document whose prefix shares too few n-grams with any other is out,
   and so is one of whose n-grams too few occur elsewhere at all;
3. the rest is ordered by frequency, rarest first.  Where a document's prefix promises
   many candidates it is lengthened, and more shared n-grams are asked for;
4. each n-gram's holders are first compared with one of them.  Only pairs that are not
   yet connected, and that positions and sizes still allow, are compared after that, so
   a large group of copies costs no pair for each two of its members.

Every comparison is of whole sets, so no link between different components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.common import documents, join_measured, keep, require
from schedlens.llm.components import connected_components

#: Share of a set by which its first prefix is lengthened.
EXTRA = 0.04
#: Candidates per prefix entry from which a document's prefix is lengthened, once for each.
COSTLY = (16, 256)
#: Text that a Python worker holds at once; its n-grams take several times as much.
BATCH_BYTES = 4 << 20
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's n-grams of ``words`` words.

    A-Z count as a-z.  A text with fewer words is one n-gram; one without words has none.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(h))
    if not size:
        return h.view(np.int64)
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):  # order matters: each word is mixed into what came before it
        out = (out ^ h[i:len(h) - size + 1 + i]) * _FACTORS[0]
        out ^= out >> np.uint64(29)
    out *= _FACTORS[1]
    return np.unique((out ^ (out >> np.uint64(32))).view(np.int64))


def _least_common(n: int, percent: int) -> int:
    """How many of ``n`` n-grams a similar document must share."""
    return -(-n * percent // 100)


def _summaries(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    @F.pandas_udf("n int, one long, two long, prefix array<long>")
    def summary(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t in batch:
                s = ngram_set(t, words)
                u, n = s.view(np.uint64), len(s)
                two = int(np.bitwise_xor.reduce(u * _FACTORS[2] ^ (u >> np.uint64(31)))) if n else 0
                prefix = s[:n - _least_common(n, percent) + max(1, int(EXTRA * n))]
                rows.append((n, int(s.sum()) if n else 0, two - 2**64 if two >= 2**63 else two, prefix))
            yield pd.DataFrame(rows, columns=["n", "one", "two", "prefix"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), summary(F.col(text)).alias("_s")).select(
        "doc_id", "_s.*")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (``a, b``) whose whole sets are similar."""
    x = pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("_a")), "a")
    x = x.join(sets.select(F.col("id").alias("b"), F.col("grams").alias("_b")), "b")
    common = F.size(F.array_intersect("_a", "_b"))
    return x.filter(common * (100 + percent) >= percent * (F.size("_a") + F.size("_b"))).select("a", "b")


def _enough(rows: DataFrame) -> DataFrame:
    """Pairs that share as many prefix entries as the shorter of their prefixes asks for."""
    return (rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("_hits"), F.min("k").alias("k"))
            .filter("_hits >= k").select("a", "b"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Enough links between ``sets`` (``id, grams``) to connect all similar documents."""
    grams = sets.select("id", F.size("grams").alias("n"), F.explode("grams").alias("g"))
    often = grams.groupBy("g").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    shared = grams.join(often, "g").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "g"))).alias("s"))
    need = F.ceil(F.col("n") * percent / 100).cast("int")
    shared = shared.filter(F.size("s") >= need).withColumn("m", F.size("s"))
    # N-grams that no other document has come first in the order and take their places in the prefix.
    room = F.col("n") - need + 1 - (F.col("n") - F.col("m"))
    cost = F.aggregate(F.slice("s", 1, F.greatest(room, F.lit(1))), F.lit(0).cast("long"),
                       lambda total, e: total + e["df"] - 1) / F.greatest(room, F.lit(1))
    k = F.lit(1)
    for level in COSTLY:
        k = k + (cost > level).cast("int")
    shared = shared.withColumn("k", k).filter(room + F.col("k") - 1 > 0)
    entries = keep(shared.select("id", "n", "m", "k", F.posexplode(F.slice("s", 1, room + F.col("k") - 1)))
                   .select("id", "n", "m", "k", F.col("col.g").alias("g"),
                           (F.col("pos") + 1 + F.col("n") - F.col("m")).alias("at")), "prefixes")
    # The holder with the fewest n-grams of its own is the likeliest to be near the others.
    centre = entries.groupBy("g").agg(F.min(F.struct((1 - F.col("m") / F.col("n")).alias("own"), "id", "k")).alias("c"))
    stars = entries.join(centre, "g").filter("id <> c.id").select(
        F.greatest("id", "c.id").alias("a"), F.least("id", "c.id").alias("b"), F.least("k", "c.k").alias("k"))
    near = keep(_verified(_enough(stars), sets, percent), "star-links")
    part = connected_components(near)
    e = entries.join(part, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
    mixed = e.groupBy("g").agg(F.min("part").alias("p"), F.max("part").alias("q")).filter("p <> q").select("g")
    e = keep(e.join(mixed, "g"), "open-prefixes")
    x, y = e.alias("x"), e.alias("y")
    fewest = percent * (F.col("x.n") + F.col("y.n"))
    k = F.least("x.k", "y.k")
    left = k + F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    rest = x.join(y, (F.col("x.g") == F.col("y.g")) & (F.col("x.id") > F.col("y.id"))
                  & (F.col("x.part") != F.col("y.part")) & (left * (100 + percent) >= fewest)
                  & (F.least("x.m", "y.m") * (100 + percent) >= fewest))
    rest = rest.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), k.alias("k"))
    return near.unionByName(_verified(_enough(rest), sets, percent))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document, one row per input row.

    Two documents link when their n-gram sets overlap by ``percent`` of their union; a
    component is named by its smallest id.  Texts without words have an empty set and stand
    alone.  Ids should be unique: rows that repeat one are taken for one document if their
    texts are equal.  Other columns are not read.
    """
    require(docs, [doc_id, text])
    rows = keep(_summaries(docs, doc_id, text, words, percent), "ngram-summaries", BATCH_BYTES)
    same = ["n", "one", "two"]
    distinct = keep(rows.filter("n > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.first("prefix").alias("prefix")), "distinct-sets")
    grams = distinct.select("id", "n", F.explode("prefix").alias("g"))
    often = grams.groupBy("g").agg(F.count(F.lit(1)).alias("_df")).filter("_df > 1").select("g")
    smallest = F.ceil(F.col("n") * percent / 100)
    asked = F.greatest(F.lit(1), F.floor(smallest * EXTRA))
    chosen = grams.join(often, "g").groupBy("id", "n").agg(F.count(F.lit(1)).alias("_c")).filter(
        F.col("_c") >= asked).select("id").distinct()

    @F.pandas_udf("array<long>")
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([ngram_set(t, words) for t in batch])

    texts = join_measured(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("_t")),
                          keep(chosen, "candidates"), ["id"], "left_semi")
    sets = keep(texts.select("id", whole("_t").alias("grams")).dropDuplicates(["id"]), "candidate-sets", BATCH_BYTES)
    parts = connected_components(_links(sets, percent))
    classes = distinct.select(*same, "id").join(parts, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component_id"))
    return rows.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of the folder's documents that share 85% of their 4-word sequences."""
    return near_duplicates(documents(spark, sf_dir), words=4, percent=85)
