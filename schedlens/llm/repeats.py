"""Remove passages that already occurred: every byte inside a long enough repeated string.

A suffix array would order every suffix of the corpus.  Only groups of suffixes that agree
on the first ``width`` bytes matter here, so the suffixes are split by digits, most
significant first, and a group of one leaves at once:

1. the first digit is a window's rarest-looking 32-byte string (its smallest hash), which
   all copies of the window share, and which some 30 neighbouring windows have in common;
2. the second is the whole stretch of text under those neighbours.  A stretch seen before
   settles all its windows in one row;
3. stretches that agree only in part are cut in four and split again, first by what all
   windows of a quarter hold, then by the whole quarter;
4. only windows of quarters where a copy begins or ends are compared one by one.

The groups left after the last digit are exactly the repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.common import documents, forget, join_measured, keep, place, require

_GRAM = 32
#: Windows hashed at once; longer texts are read in such pieces.
_PIECE = 1 << 19
_ROOM = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)


def _powers(base: int, n: int = 1 << 20) -> np.ndarray:
    out, done = np.ones(n, np.uint64), 1
    while done < n:
        out[done:2 * done] = out[:done] * np.uint64(pow(base, done, 2**64))
        done *= 2
    return out


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


class _Hashes:
    """64-bit hashes of any substring of up to a million bytes."""

    def __init__(self, raw: np.ndarray):
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE[raw] * _UP[:len(raw)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * _DOWN[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
        return x ^ (x >> np.uint64(29))


def _stretches(raw: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """``gram, whole, lo, hi, at``: windows ``lo..hi`` share the smallest string, which starts at ``at``."""
    hashed, n = _Hashes(raw), len(raw) - _GRAM + 1
    h = hashed(np.arange(n), np.arange(_GRAM, n + _GRAM))
    x, places, size = (h & ~_ROOM) | np.arange(n, dtype=np.uint64), width - _GRAM + 1, 1
    while size * 2 <= places:
        x, size = np.minimum(x[:-size], x[size:]), size * 2
    if places > size:
        x = np.minimum(x[:size - places], x[places - size:])
    at = (x & _ROOM).astype(np.int64)
    lo = np.r_[0, np.flatnonzero(np.diff(at)) + 1]
    hi = np.r_[lo[1:] - 1, len(at) - 1]
    return h[at[lo]].view(np.int64), hashed(lo, hi + width).view(np.int64), lo, hi, at[lo]


def _pieces(raw: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, max(0, len(raw) - width + 1), _PIECE):
        yield start, raw[start:start + _PIECE + width - 1]


def _frame(held: list[tuple], *columns: str) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held)))))


def _first_digits(width: int):
    """Each stretch's digits, its start ``lo`` and, in one number, how far ``hi`` and ``at`` lie behind it."""
    columns = ["id", "gram", "whole", "lo", "shape"]

    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            held, size = [], 0
            for doc, raw in zip(part["id"], part["raw"]):
                for start, piece in _pieces(np.frombuffer(raw or b"", np.uint8), width):
                    gram, whole, lo, hi, at = _stretches(piece, width)
                    held.append((np.full(len(lo), doc), gram, whole, lo + start, (hi - lo) * width + at - lo))
                    size += len(lo)
                if size > 200_000:
                    yield _frame(held, *columns)
                    held, size = [], 0
            if held:
                yield _frame(held, *columns)

    return rows


def _third_digits(width: int):
    """For each quarter of an open stretch, windows ``first..last``: what all of them hold, and the whole."""
    edges = np.linspace(0, width - _GRAM + 1, 5).astype(int).tolist()
    columns = ["id", "core", "whole", "first", "last"]

    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for doc, raw, open_ in zip(part["id"], part["raw"], part["open"]):
                data = np.frombuffer(raw, np.uint8)
                for r in open_:
                    lo, hi, at = r["lo"], r["hi"], r["at"]
                    start = max(0, at - width)
                    hashed, held, begins, ends = _Hashes(data[start:hi + width]), [], [], []
                    for near, far in zip(edges, edges[1:]):  # by distance from the window's start to ``at``
                        first, last = max(lo, at - far + 1), min(hi, at - near)
                        if first <= last:
                            held.append((near, first, last))
                            begins += [at - near - start, first - start]
                            ends += [at - far + 1 + width - start, last + width - start]
                    both = hashed(np.array(begins), np.array(ends)).view(np.int64).tolist()
                    out += [(doc, core ^ near, whole, first, last)
                            for (near, first, last), core, whole in zip(held, both[::2], both[1::2])]
                if len(out) > 100_000:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)

    return rows


def _last_digits(width: int):
    """Each window of the open quarters: where it starts, ``p``, and its hash ``w``."""
    columns = ["id", "core", "p", "w"]

    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            held, size = [], 0
            for doc, raw, open_ in zip(part["id"], part["raw"], part["open"]):
                data = np.frombuffer(raw, np.uint8)
                for r in open_:
                    first, n = r["first"], r["last"] - r["first"] + 1
                    p = np.arange(n)
                    w = _Hashes(data[first:first + n - 1 + width])(p, p + width).view(np.int64)
                    held.append((np.full(n, doc), np.full(n, r["core"]), p + first, w))
                    size += n
                if size > 200_000:
                    yield _frame(held, *columns)
                    held, size = [], 0
            if held:
                yield _frame(held, *columns)

    return rows


def _looked_up(rows: DataFrame, found: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join with a table that grows with the texts: both sides are dealt by key, neither is sorted."""
    return rows.join(found.hint("shuffle_hash"), keys, how)


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """``id, a, b``: byte ranges made of windows that started earlier.

    ``docs`` (``id, raw``) come from a table placed by ``id``, so its texts never move again.
    """
    stretches = docs.filter(F.octet_length("raw") >= width).mapInPandas(
        _first_digits(width), "id long, gram long, whole long, lo int, shape long")
    hi, at = (F.expr(f"CAST(lo + shape {op} {width} AS INT)") for op in ("div", "%"))
    twice = keep(stretches.groupBy("gram").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("gram"), "grams")
    rows = keep(_looked_up(stretches, twice, ["gram"], "left_semi"), "stretches")
    firsts = keep(rows.groupBy("gram", "whole").agg(F.min(F.struct("id", "lo", "shape")).alias("f"),
                                                    F.count(F.lit(1)).alias("n")), "first-stretches")
    again = _looked_up(rows, firsts.filter("n > 1").select("gram", "whole", "f"), ["gram", "whole"], "inner")
    again = keep(again.filter("id <> f.id OR lo <> f.lo").select(
        "id", F.col("lo").alias("a"), (hi + width).alias("b")), "repeated-stretches")
    partly = firsts.groupBy("gram").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("gram")
    open_ = keep(firsts.join(partly, "gram", "left_semi").select("f.*").groupBy("id").agg(
        F.collect_list(F.struct("lo", hi.alias("hi"), at.alias("at"))).alias("open")), "open-stretches")
    forget(twice, rows, firsts)
    quarters = keep(docs.join(open_.hint("shuffle_hash"), ["id"], "inner").select("id", "raw", "open").mapInPandas(
        _third_digits(width), "id long, core long, whole long, first int, last int"), "quarters")
    firsts = keep(quarters.groupBy("core", "whole").agg(F.min(F.struct("id", "first", "last")).alias("f"),
                                                        F.count(F.lit(1)).alias("n")), "first-quarters")
    quarters_again = _looked_up(quarters, firsts.filter("n > 1").select("core", "whole", "f"), ["core", "whole"], "inner")
    quarters_again = keep(quarters_again.filter("id <> f.id OR first <> f.first").select(
        "id", F.col("first").alias("a"), (F.col("last") + width).alias("b")), "repeated-quarters")
    partly = firsts.groupBy("core").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("core")
    forget(open_, quarters)
    # Only these windows are written one by one, hashed from the text again: each takes more room than its share of it.
    open_ = keep(firsts.join(partly, "core", "left_semi").select("core", "f.*").groupBy("id").agg(
        F.collect_list(F.struct("core", "first", "last")).alias("open")), "open-quarters")
    forget(firsts)
    windows = keep(docs.join(open_.hint("shuffle_hash"), ["id"], "inner").select("id", "raw", "open").mapInPandas(
        _last_digits(width), "id long, core long, p int, w long"), "windows")
    forget(open_)
    # Two hashes of each window, its own and that of its quarter's core, must both agree.
    key = ["core", "w"]
    earliest = windows.groupBy(*key).agg(F.min(F.struct("id", "p")).alias("f"), F.count(F.lit(1)).alias("_n"))
    late = _looked_up(windows, keep(earliest.filter("_n > 1").select(*key, "f"), "repeated-windows"), key, "inner")
    late = late.filter("id <> f.id OR p <> f.p").select("id", F.col("p").alias("a"), (F.col("p") + width).alias("b"))
    return again.unionByName(quarters_again).unionByName(late)


def _merged(ranges: DataFrame) -> DataFrame:
    """``id, spans``: each document's ranges, joined where they touch."""
    sorted_ = ranges.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("r"))
    empty = F.array().cast("array<struct<a:int,b:int>>")

    def add(done, r):
        last = F.element_at(done, -1)
        longer = F.concat(F.slice(done, 1, F.size(done) - 1),
                          F.array(F.struct(last["a"].alias("a"), F.greatest(last["b"], r["b"]).alias("b"))))
        return F.when((F.size(done) > 0) & (r["a"] <= F.get(done, F.size(done) - 1)["b"]), longer).otherwise(
            F.concat(done, F.array(r)))

    return sorted_.select("id", F.aggregate("r", empty, add).alias("spans"))


def remove_repeats(docs: DataFrame, width: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte that lies in a ``width``-byte string which also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same one; strings
    may overlap and are judged on the input.  Texts are UTF-8 bytes, NULL counts as empty,
    and texts shorter than ``width`` keep all.  One result row per input row: ``doc_id,
    n_bytes, n_removed, n_spans, kept_bytes, kept_sha256``; a cut may split a character,
    so what is kept is binary.  Ids must be unique.  Other columns are not read.
    """
    require(docs, [doc_id, text])
    x = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("raw"))
    x = place(x, "id", "texts")
    # Whole texts seen before are settled at once; they hold most of what repeats.
    digests = keep(x.select("id", F.unhex(F.sha2("raw", 256)).alias("sha"), F.octet_length("raw").alias("n"))
                   .filter(F.col("n") >= width), "digests")
    first = keep(digests.groupBy("sha").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("_n"))
                 .filter("_n > 1").select("sha", "first"), "first-texts")
    copies = keep(join_measured(digests, first, ["sha"], "inner").filter("id <> first").select("id", "n"), "copies")
    others = x.join(copies.select("id").hint("shuffle_hash"), ["id"], "left_anti")
    all_ = F.array(F.struct(F.lit(0).alias("a"), F.col("n").alias("b")))
    spans = keep(_merged(repeated_windows(others, width)).unionByName(copies.select("id", all_.alias("spans"))), "spans")

    @F.pandas_udf("binary")
    def rest(raw: pd.Series, cuts: pd.Series) -> pd.Series:
        out = []
        for data, spans_ in zip(raw, cuts):
            if data is None:
                out.append(None)
                continue
            at, kept = 0, []
            for s in spans_:
                kept.append(data[at:s["a"]])
                at = s["b"]
            out.append(b"".join([*kept, data[at:]]))
        return pd.Series(out, dtype=object)

    x = x.join(spans.hint("shuffle_hash"), ["id"], "left")
    cut = rest(F.when(F.col("spans").isNotNull(), F.col("raw")), F.col("spans"))
    x = x.withColumn("kept_bytes", F.coalesce(cut, F.col("raw")))
    n = F.octet_length("raw").cast("long")
    return x.select(F.col("id").alias("doc_id"), n.alias("n_bytes"),
                    (n - F.octet_length("kept_bytes")).alias("n_removed"),
                    F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), "kept_bytes",
                    F.sha2("kept_bytes", 256).alias("kept_sha256"))


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document of the folder repeats earlier text, and a digest of the rest."""
    return remove_repeats(documents(spark, sf_dir)).drop("kept_bytes")
