"""How far each source's vocabulary departs from the other sources of its language.

A source that differs strongly from the rest of its language is often mislabelled, machine
made or full of boilerplate.  The audit counts terms with Spark ML's ``CountVectorizer``:

1. texts become terms, each marked with its language, so that one fit keeps the terms that
   are in enough documents of their own language;
2. the texts of a source that a task reads are merged: a term is vectorized once with its number
   of occurrences, not at each of them, and fitted as often as it has documents, if these are few;
3. the vocabulary is fitted in shards of a bounded number of terms, one after another, as
   ``CountVectorizer`` holds its vocabulary on the driver; each shard reads its own terms only;
4. the sparse vectors are added up per language and source;
5. sources are compared on the terms that both have.  A term that one of them lacks has the
   same share there as every other such term, so those sums need one row per distinct share.

Shares are whole billionths and all arithmetic is on integers, so results are exact.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.llm.common import BATCH_BYTES, documents, join_measured, keep, parts, require
from schedlens.sources.tables import shared_dir

#: Distinct terms of one vocabulary shard, about; they are on the driver for the time of a fit.
TERMS_PER_SHARD = 1 << 20
#: Largest vocabulary that CountVectorizer can be asked for: no term is cut off.
WHOLE_VOCABULARY = 2**31 - 1
#: Bytes of text that a task merges at a time; it needs about ten times as much memory for that.
CHUNK_BYTES = 8 << 20
#: ASCII characters other than letters end a term.
_TO_SPACES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
_VECTORS = "group long, times long, counts struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about :data:`CHUNK_BYTES` of text, or of one row."""
    held, size = [], 0
    for batch in parts(batches, "text", CHUNK_BYTES):
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= CHUNK_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _lines(group: np.ndarray, times: np.ndarray, codes: np.ndarray, terms: pa.Array, marks: pa.Array,
           numbers: pa.Array) -> pa.RecordBatch:
    """The terms with the same ``group`` and ``times`` as one text: a line each, ``<language> <term>``.

    ``codes`` are places in ``terms``, and groups are places in ``marks`` and ``numbers``.
    """
    order = np.lexsort((times, group))
    group, times = group[order], times[order]
    new = np.ones(len(order), bool)
    new[1:] = (group[1:] != group[:-1]) | (times[1:] != times[:-1])
    starts = np.flatnonzero(new)
    lists = pa.ListArray.from_arrays(np.append(starts, len(order)).astype(np.int32), terms.take(pa.array(codes[order])))
    at = pa.array(group[starts])
    mark = marks.take(at)
    lines = pc.binary_join(lists, pc.binary_join_element_wise("\n", mark, ""))
    return pa.RecordBatch.from_arrays(
        [numbers.take(at), pa.array(times[starts], pa.int64()), pc.binary_join_element_wise(mark, lines, "")],
        ["group", "times", "terms"])


def _merged_terms(min_docs: int):
    """Texts of a chunk merged: ``group, times, terms``.

    With a group, the terms that occur so many times in its texts.  Without one, the terms that
    are in so many texts of their language or more, up to ``min_docs``; they are listed again for
    each number, so that the lists that name a term are as many as its texts, or enough.
    """
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            texts = [text.lower().translate(_TO_SPACES) for text in chunk["text"].cast(pa.binary()).to_pylist()]
            found = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string()))
            doc = np.repeat(np.arange(len(texts)), pc.list_value_length(found).to_numpy())
            found = found.flatten().dictionary_encode()
            terms, codes = found.dictionary, found.indices.to_numpy().astype(np.int64)
            empty = pc.index(terms, "").as_py()
            if empty >= 0:
                doc, codes = doc[codes != empty], codes[codes != empty]
            if not len(codes):
                continue
            langs, groups = (chunk[c].combine_chunks().dictionary_encode() for c in ("lang", "group"))
            lang, group = (x.indices.to_numpy().astype(np.int64) for x in (langs, groups))
            marks = pa.array([quote(x, safe="") + " " for x in langs.dictionary.to_pylist()])
            lang_of = np.zeros(len(groups.dictionary), np.int64)
            lang_of[group] = lang

            keys, times = np.unique(group[doc] * len(terms) + codes, return_counts=True)
            yield _lines(keys // len(terms), times, keys % len(terms), terms, marks.take(pa.array(lang_of)), groups.dictionary)
            once = np.unique(doc * len(terms) + codes)
            keys, docs = np.unique(lang[once // len(terms)] * len(terms) + once % len(terms), return_counts=True)
            for least in range(1, min_docs + 1):
                some = keys[docs >= least]
                if len(some):
                    yield _lines(some // len(terms), np.full(len(some), least), some % len(terms), terms, marks,
                                 pa.nulls(len(marks), pa.int64()))
    return merged


def _dealt(shards: int):
    """The lines of a text dealt to ``shards`` texts by their checksum."""
    @F.pandas_udf("array<string>")
    def dealt(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            hands = [[] for _ in range(shards)]
            for term in text.encode().split(b"\n"):
                hands[zlib.crc32(term) % shards].append(term)
            out.append([b"\n".join(hand).decode() for hand in hands])
        return pd.Series(out)
    return dealt


def _shard_counts(part: DataFrame, min_docs: int, shard: int) -> tuple[DataFrame, DataFrame]:
    """``group, term, n`` and ``term, word`` for one shard, by way of its term vectors."""
    spark = part.sparkSession
    rows = part.select("group", "times", F.split("terms", "\n").alias("terms"))
    # Documents with an empty term only keep the vocabulary from being empty, which is an error.
    padding = spark.range(min_docs).select(F.array(F.lit("")).alias("terms"))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="counts", minDF=float(min_docs),
                                 vocabSize=WHOLE_VOCABULARY)
    model = vectorizer.fit(rows.filter("group IS NULL").select("terms").unionByName(padding))
    folder = shared_dir(spark, "term-vectors")
    model.save(f"{folder}/model")
    model.transform(rows.filter("group IS NOT NULL")).select("group", "times", "counts").write.parquet(f"{folder}/vectors")
    number = F.lit(shard << 32)
    vocabulary = spark.read.parquet(f"{folder}/model/data").select(F.posexplode("vocabulary").alias("i", "word"))
    entries = spark.read.schema(_VECTORS).parquet(f"{folder}/vectors").select(
        "group", "times", F.explode(F.arrays_zip("counts.indices", "counts.values")).alias("e"))
    sums = entries.groupBy("group", (F.col("e.indices") + number).alias("term")).agg(
        F.sum(F.col("times") * F.col("e.values").cast("long")).alias("n"))
    return sums, vocabulary.filter("word <> ''").select(
        (F.col("i") + number).alias("term"), F.substring_index("word", " ", -1).alias("word"))


def term_counts(docs: DataFrame, min_docs: int = 3) -> tuple[DataFrame, DataFrame]:
    """``group, term, n``: occurrences per group of the terms in ``min_docs`` documents of the language.

    ``docs`` has ``lang, group, row, text`` without NULLs; a group is a number and has one language.
    Terms are numbers too, others in each language; the second table has the ``word`` of each ``term``.
    """
    spark = docs.sparkSession
    # Texts of a group come together, as they share most terms; large groups are spread over several tasks.
    ways = int(spark.conf.get("spark.sql.shuffle.partitions"))
    near = docs.repartitionByRange(ways, "group", "row")
    schema = "group long, times long, terms string"
    merged = keep(near.select("lang", "group", "text").mapInArrow(_merged_terms(min_docs), schema), "merged-terms", BATCH_BYTES)
    distinct = merged.filter("group IS NULL AND times = 1").select(F.explode(F.split("terms", "\n")).alias("term")).agg(
        F.approx_count_distinct("term")).first()[0]
    shards = max(1, math.ceil(distinct / TERMS_PER_SHARD))
    if shards > 1:
        dealt = merged.select("group", "times", F.posexplode(_dealt(shards)("terms")).alias("shard", "terms"))
        dealt = keep(dealt.filter("terms <> ''").select("group", "times", "terms", "shard"), "terms", BATCH_BYTES, ["shard"])
    counts = words = None
    for shard in range(shards):
        part = merged if shards == 1 else dealt.filter(F.col("shard") == shard)
        found, named = _shard_counts(part, min_docs, shard)
        found = keep(found, "term-counts")
        counts, words = (found, named) if counts is None else (counts.unionByName(found), words.unionByName(named))
    return counts, words


def _share(n: str, total: str) -> Column:
    """Share of ``n + 1`` in ``total`` in whole billionths, plus 1: long division, three digits at a time."""
    share, rest = "1", f"({n} + 1)"
    for unit in (1000000, 1000, 1):
        share += f" + {unit} * (1000 * {rest} div ({total}))"
        rest = f"(1000 * {rest} % ({total}))"
    return F.expr(share)


def _gap(p: str, q: str) -> str:
    return f"((({p}) - ({q})) * (({p}) - ({q}))) div ({q})"


def _exact_sum(value: str) -> Column:
    """Sum of whole numbers below 10^19, added up in two halves so that no sum overflows."""
    high, low = (F.sum(F.expr(f"({value}) {op} 1000000000")) for op in ("div", "%"))
    return high.cast("decimal(28,0)") * F.lit(1000000000).cast("decimal(10,0)") + low


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs, and in which terms.

    Rows of part ``pair`` compare a source with every other source of its language (``item``)
    over all kept terms; rows of part ``term`` name up to ``top`` terms that are more frequent
    in the source than in its language.  Larger values differ more; equal ones rank by item.
    NULL text, lang and source count as empty.  A source without terms still has its pairs,
    and a language without kept terms has pairs of value 0.  Repeated rows count each time;
    an empty table gives no rows; other columns are not read.
    """
    require(docs, ["text", "lang", "source"])
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    names = keep(texts.select("lang", "source").distinct().withColumn("group", F.monotonically_increasing_id()), "groups")
    numbered = join_measured(texts.withColumn("row", F.monotonically_increasing_id()), names, ["lang", "source"], "inner")
    counts, words = term_counts(numbered, min_docs)
    in_lang = keep(counts.groupBy("term").agg(F.sum("n").alias("n"), F.min("group").alias("group")), "language-terms")
    langs = in_lang.groupBy("group").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("m")).join(names, "group").groupBy(
        "lang").agg(F.sum("n").alias("lang_total"), F.sum("m").alias("terms"))
    sizes = counts.groupBy("group").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("own"))
    groups = keep(
        names.join(sizes, "group", "left").join(langs, "lang", "left").na.fill(0, ["total", "own", "terms", "lang_total"])
        .withColumn("absent", F.when(F.col("terms") > 0, _share("0", "total + terms"))), "source-sizes")
    shares = keep(join_measured(counts, groups, ["group"], "inner")
                  .select("group", "term", _share("n", "total + terms").alias("p"), "absent"), "shares")

    # Terms of a source against all that lack them elsewhere: one row per distinct share.
    levels = shares.groupBy("group", "p").agg(F.count(F.lit(1)).cast("decimal(20,0)").alias("m"))
    rivals = keep(groups.select("lang", F.col("group").alias("a")).join(
        groups.select("lang", F.col("group").alias("b"), F.col("absent").alias("q0")), "lang").filter("a <> b")
        .select(F.col("a").alias("group"), "b", "q0"), "rivals")
    each = join_measured(levels, rivals, ["group"], "inner").groupBy("group", "b").agg(
        F.sum(F.expr(f"m * ({_gap('p', 'q0')})")).alias("ab"), F.sum(F.expr(f"m * ({_gap('q0', 'p')})")).alias("ba"))
    # Terms that both have were counted once in each of those sums, as if the other lacked them.
    left = shares.select("term", F.col("group"), "p", F.col("absent").alias("p0"))
    right = shares.select("term", F.col("group").alias("b"), F.col("p").alias("q"), F.col("absent").alias("q0"))
    met = left.join(right, "term").filter("group < b").groupBy("group", "b").agg(
        _exact_sum(f"{_gap('p', 'q')} - {_gap('p', 'q0')} - {_gap('p0', 'q')} + {_gap('p0', 'q0')}").alias("ab"),
        _exact_sum(f"{_gap('q', 'p')} - {_gap('q', 'p0')} - {_gap('q0', 'p')} + {_gap('q0', 'p0')}").alias("ba"))
    both = None
    for part in (each, met):
        part = part.select(F.inline(F.array(
            F.struct("group", "b", F.col("ab").cast("decimal(38,0)").alias("v")),
            F.struct(F.col("b").alias("group"), F.col("group").alias("b"), F.col("ba").cast("decimal(38,0)").alias("v")))))
        both = part if both is None else both.unionByName(part)
    both = both.groupBy("group", "b").agg(F.sum("v").alias("v"))
    one, other = (groups.select("lang", *[F.col(c).alias(f"{c}_{k}") for c in ("group", "source", "own", "absent")], *more)
                  for k, more in (("a", ["terms"]), ("b", [])))
    lacking = F.expr(f"CAST(terms - own_a - own_b AS DECIMAL(20,0)) * ({_gap('absent_a', 'absent_b')})")
    pairs = (one.join(other, "lang").filter("group_a <> group_b")
             .join(both.toDF("group_a", "group_b", "v"), ["group_a", "group_b"], "left")
             .select("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item"),
                     (F.coalesce("v", F.lit(0)) + F.coalesce(lacking, F.lit(0))).cast("long").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                         F.row_number().over(order).alias("rank"))

    usual = join_measured(in_lang, groups, ["group"], "inner").select("term", _share("n", "lang_total + terms").alias("q"))
    marked = shares.join(usual.join(words, "term"), "term").filter("p > q").select(
        "group", F.col("word").alias("item"), F.expr(_gap("p", "q")).alias("value"))
    order = Window.partitionBy("group").orderBy(F.desc("value"), "item")
    marked = marked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    marked = join_measured(marked, names, ["group"], "inner").select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return pairs.unionByName(marked)


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of the folder's documents."""
    return source_divergence(documents(spark, sf_dir))
