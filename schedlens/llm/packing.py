"""Pack tokenised documents into training sequences of one length with little padding.

Each document is cut into full sequences and one remainder.  Only the histogram of the
remainders' lengths reaches the driver, where cutting stock by column generation turns
it into patterns; documents are then ranked within their length and take the patterns'
places by rank, in parallel.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.llm.common import documents, keep, require
from schedlens.llm.cutting_stock import solve

END = 0
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: Pieces below this length are planned by their exact length.
SHORT = 64
#: Pieces of one length that one task ranks.
RANKED = 50_000


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def token_ids(text: str | None, ranks: str) -> np.ndarray:
    """Token ids of a whole text and the closing id, as unsigned 32-bit numbers."""
    ids = _encoding(ranks).encode(text or "", allowed_special="all")
    return np.array([*ids, END], "<u4")


def cut(docs: DataFrame, ranks: str, size: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``size`` ids: ``doc_id, start, length, ids_crc32, doc_tokens``.

    ``ranks`` is the vocabulary's rank file, present on every executor.  NULL and empty
    texts give one piece that holds the closing id.  Other columns are not read.
    """
    require(docs, [doc_id, text])

    @F.pandas_udf("doc_tokens long, crcs array<long>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t in batch:
                ids = token_ids(t, ranks)
                rows.append((len(ids), [zlib.crc32(ids[at:at + size]) for at in range(0, len(ids), size)]))
            yield pd.DataFrame(rows, columns=["doc_tokens", "crcs"])

    x = docs.select(F.col(doc_id).alias("doc_id"), pieces(F.col(text)).alias("_p"))
    x = x.select("doc_id", F.col("_p.doc_tokens").alias("doc_tokens"), F.posexplode("_p.crcs").alias("_i", "ids_crc32"))
    start = F.col("_i").cast("long") * size
    return x.select("doc_id", start.alias("start"), F.least(F.lit(size), F.col("doc_tokens") - start).alias("length"),
                    "ids_crc32", "doc_tokens")


def _places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int]]:
    """``class, first rank, end rank, pieces a bin, first bin`` for every length in every pattern."""
    rows, bin_, taken = [], 0, {}
    for pattern, bins in plan:
        for length, many in pattern.items():
            first = taken.get(length, 0)
            taken[length] = first + many * bins
            rows.append((length, first, taken[length], many, bin_))
        bin_ += bins
    return rows


def pack(pieces: DataFrame, size: int = 1024, step: int = 4) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of :func:`cut`.

    Lengths from ``SHORT`` on are planned in classes of ``step`` ids, so a few hundred counts reach
    the driver and the plan holds a few thousand rows at any input size.  Every piece gets
    one place; pieces of a sequence follow each other without gaps.  ``pieces`` should be
    a stored table: it is read several times.
    """
    spark = pieces.sparkSession
    x = pieces.withColumn("_class", F.when(F.col("length") < SHORT, F.col("length")).otherwise(
        F.ceil(F.col("length") / step) * step).cast("int"))
    counts = {r["_class"]: r["count"] for r in x.groupBy("_class").count().collect()}
    classes = {min(k, size): 0 for k in counts}
    for k, n in counts.items():
        classes[min(k, size)] += n
    x = x.withColumn("_class", F.least("_class", F.lit(size)))
    places = spark.createDataFrame(_places(solve(classes, size)) or [(0, 0, 0, 1, 0)],
                                   "_class int, _from long, _to long, _many int, _bin long")
    # Rank within a class: by parts of a hash, each ranked by one task, plus the sizes of earlier parts.
    parts = max(1, -(-max(counts.values(), default=1) // RANKED))
    x = x.withColumn("_part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).cast("int"))
    sizes = x.groupBy("_class", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_class", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy("_class", "_part").orderBy("doc_id", "start", "ids_crc32", "length")
    x = x.withColumn("_own", F.row_number().over(own)).join(sizes, ["_class", "_part"])
    x = x.withColumn("_rank", F.col("_own") - 1 + F.col("_before"))
    x = x.join(F.broadcast(places), "_class").filter("_rank >= _from AND _rank < _to")
    x = x.withColumn("sequence_id", F.expr("_bin + (_rank - _from) div _many"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return x.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                    F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))


def rank_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(docs: DataFrame, ranks: str | None = None, size: int = 1024) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece."""
    return pack(keep(cut(docs, ranks or rank_file(), size), "pieces"), size)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents of the folder in sequences of at most 1024 tokens."""
    return pack_documents(documents(spark, sf_dir))
