"""Ordered neighbours inside per-CPU (or per-track, per-thread) event sequences.

Every span metric needs, for each event, the next event's timestamp (``LEAD``),
sometimes the previous event's values (``LAG``) and the latest known value of a
column carried forward (a forward fill).  A plain window partitioned by trace and
CPU puts a whole CPU of a trace into one task, which does not scale for a
recording that is hours long.  :func:`sequence` therefore windows inside time
buckets of ``bucket_ns`` nanoseconds and repairs the bucket edges:

1. rows are hash-partitioned on ``keys + bucket`` and windowed inside a bucket;
2. each non-empty bucket is summarised in one row (first row, last row, last
   non-NULL value of every carried column, row count);
3. a window over the few summaries of a sequence finds, for every bucket, the
   next bucket's first row, the previous bucket's last row, the values carried
   in from earlier buckets and the number of rows before it;
4. the summaries are joined back on ``keys + bucket``; the big side is already
   partitioned on those keys, so the join does not move it again.

The result is exact for any ``bucket_ns``; buckets only change how the work is
split.  ``bucket_ns=None`` uses one window per sequence, which is simpler and
serves as the brute-force check in tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_NS = 1_000_000_000

_BUCKET = "_bucket"
ORDER = ("ts", "id")


def _order_struct(*cols: str, order: Sequence[str]) -> Column:
    fields = [F.col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    return F.struct(*fields, *[F.col(c).alias(c) for c in cols])


def _trace_ends(ends: DataFrame) -> DataFrame:
    return ends.select("trace_id", F.col("end_ts").alias("_trace_end"))


def drop_copies(df: DataFrame, window) -> DataFrame:
    """Drop rows equal to their predecessor in ``(ts, id)`` under ``window``.

    Copies of an event share every column, so after sorting they are adjacent;
    this costs no extra shuffle or sort when the caller windows on the same spec.
    """
    dup = F.lit(True)
    for o in ORDER:
        dup = dup & F.lag(o).over(window).eqNullSafe(F.col(o))
    return df.withColumn("_copy", dup).filter(~F.col("_copy")).drop("_copy")


def sequence(df: DataFrame, keys: Sequence[str] = ("trace_id", "cpu"), *,
             lead: Sequence[str] = (), lag: Sequence[str] = (), fill: Sequence[str] = (),
             position: bool = False, bucket_ns: int | None = DEFAULT_BUCKET_NS,
             dedup: bool = True, ends: DataFrame | None = None) -> DataFrame:
    """Add neighbour columns to every row of the sequences ``keys``, ordered by ``ts, id``.

    For ``c`` in ``lead`` adds ``next_c`` (the next row's value, NULL for the last
    row), for ``c`` in ``lag`` adds ``prev_c``, for ``c`` in ``fill`` adds
    ``last_c``, the latest non-NULL value at or before the row, and with
    ``position`` adds ``seq``, the 1-based position of the row in its sequence.
    With ``dedup`` rows repeating an earlier row's ``(ts, id)`` are dropped first.
    ``ends`` (``trace_id, end_ts``) gives the ``next_ts`` of each sequence's last row.  It is
    joined to the bucket summaries, never to the rows, so a long trace stays spread out.
    """
    keys, lead, lag, fill = list(keys), list(lead), list(lag), list(fill)
    base_cols = [c for c in df.columns]
    if bucket_ns is None:
        part = keys
        x = df
    else:
        part = keys + [_BUCKET]
        x = df.withColumn(_BUCKET, F.expr(f"ts div {int(bucket_ns)}")).repartition(*part)
    w = Window.partitionBy(*part).orderBy(*ORDER)
    if dedup:
        x = drop_copies(x, w)

    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = [F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
             F.lag(F.lit(1)).over(w).isNull().alias("_is_first")]
    inner += [F.lead(c).over(w).alias(f"_in_next_{c}") for c in lead]
    inner += [F.lag(c).over(w).alias(f"_in_prev_{c}") for c in lag]
    inner += [F.last(c, ignorenulls=True).over(running).alias(f"_in_last_{c}") for c in fill]
    if position:
        inner.append(F.row_number().over(w).alias("_in_seq"))
    y = x.select("*", *inner)

    if bucket_ns is None:
        out = [F.col(c) for c in base_cols]
        out += [F.col(f"_in_next_{c}").alias(f"next_{c}") for c in lead]
        out += [F.col(f"_in_prev_{c}").alias(f"prev_{c}") for c in lag]
        out += [F.col(f"_in_last_{c}").alias(f"last_{c}") for c in fill]
        if position:
            out.append(F.col("_in_seq").cast("long").alias("seq"))
        y = y.select(*out)
        if ends is None:
            return y
        closed = F.coalesce("next_ts", "_trace_end").alias("next_ts")
        return y.join(_trace_ends(ends), "trace_id", "left").select(
            *[closed if c == "next_ts" else F.col(c) for c in y.columns])

    # The edge rows hold every column, so that both readers of ``x`` need the same shuffle
    # and Spark reads and moves the events once.
    whole = _order_struct(*[c for c in base_cols if c not in keys], order=ORDER)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if lead:
        aggs.append(F.min(whole).alias("_first"))
    if lag:
        aggs.append(F.max(whole).alias("_last"))
    for c in fill:
        tagged = F.when(F.col(c).isNotNull(), _order_struct(c, order=ORDER))
        aggs.append(F.max(tagged).alias(f"_fl_{c}"))
    summary = x.groupBy(*part).agg(*aggs)

    sw = Window.partitionBy(*keys).orderBy(_BUCKET)
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    edges = [F.col(p) for p in part]
    if lead:
        edges.append(F.lead("_first").over(sw).alias("_next_first"))
    if lag:
        edges.append(F.lag("_last").over(sw).alias("_prev_last"))
    edges += [F.last(F.col(f"_fl_{c}")[c], ignorenulls=True).over(before).alias(f"_carry_{c}")
              for c in fill]
    if position:
        edges.append(F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    summary = summary.select(*edges)
    if ends is not None:
        summary = summary.join(_trace_ends(ends), "trace_id", "left")

    z = y.join(summary, part, "left")
    out = [F.col(c) for c in base_cols]
    after = {c: F.col("_next_first")[c] for c in lead}
    if ends is not None:
        after["ts"] = F.coalesce(after["ts"], "_trace_end")
    out += [F.when(F.col("_is_last"), after[c])
            .otherwise(F.col(f"_in_next_{c}")).alias(f"next_{c}") for c in lead]
    out += [F.when(F.col("_is_first"), F.col("_prev_last")[c])
            .otherwise(F.col(f"_in_prev_{c}")).alias(f"prev_{c}") for c in lag]
    out += [F.coalesce(F.col(f"_in_last_{c}"), F.col(f"_carry_{c}")).alias(f"last_{c}")
            for c in fill]
    if position:
        out.append((F.col("_offset") + F.col("_in_seq")).cast("long").alias("seq"))
    return z.select(*out)
