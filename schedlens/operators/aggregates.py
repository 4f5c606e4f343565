"""Aggregations over spans: exact time-weighted sums and distributed exact percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_totals(spans: DataFrame, by: Sequence[str], value: str, dur: str = "dur",
                    pre_by: Sequence[str] = ()) -> DataFrame:
    """Per ``by``: ``vd`` = Σ value·dur (DOUBLE from an exact sum) and ``d`` = Σ dur.

    Σ kHz × ns passes 2^63 after about an hour of CPU time, so durations are first
    summed in BIGINT per distinct value (a map-side combined aggregation with few
    output rows), and only those partial sums are multiplied and added as DECIMAL.
    ``pre_by`` lists extra grouping columns kept through the first level, such as
    ``cpu`` for a later ``count_distinct``; the result also has ``vmin``/``vmax``.
    """
    by, pre_by = list(by), list(pre_by)
    pre = spans.groupBy(*by, *pre_by, value).agg(F.sum(dur).alias("_d"))
    return pre.groupBy(*by).agg(
        F.sum(F.col(value).cast("decimal(20,0)") * F.col("_d").cast("decimal(20,0)"))
        .cast("double").alias("vd"),
        F.sum("_d").alias("d"),
        F.min(value).alias("vmin"), F.max(value).alias("vmax"),
        *[F.count_distinct(c).alias(f"n_{c}") for c in pre_by])


# Radix select over 64-bit values in four passes of 16 bits each.
_RADIX_SHIFTS = (48, 32, 16, 0)


def kth_smallest(values: DataFrame, by: Sequence[str], value: str,
                 targets: DataFrame) -> DataFrame:
    """Exact k-th smallest BIGINT ``value`` per group, for every row of ``targets``.

    ``targets`` has the ``by`` columns, a 1-based rank ``_k`` in ``1..n``, a
    target id ``_tid`` unique within the group, and any further columns, which
    are carried through.  A radix select: each pass histograms the next 16 bits
    of the values per prefix found so far (combined map-side), joins these counts,
    at most 65,536 a prefix, with the targets and picks the bucket holding the
    wanted rank from running counts.  Values are counted before anything is joined,
    so a trace holding a third of all rows is not gathered in one task.
    """
    by = list(by)
    tcols = [c for c in targets.columns if c not in by]
    v = F.col(value).cast("long")
    state = targets.withColumn("_rem", F.col("_k").cast("long"))
    for level, shift in enumerate(_RADIX_SHIFTS):
        bucket = F.shiftright(v, shift).alias("_b")
        if level == 0:
            hist = (values.groupBy(*by, bucket).agg(F.count(F.lit(1)).alias("_c"))
                    .join(state, by))
        else:
            coarse = F.shiftright(v, shift + 16).alias("_pfx")
            hist = (values.groupBy(*by, coarse, bucket).agg(F.count(F.lit(1)).alias("_c"))
                    .join(state, by + ["_pfx"]))
        w = Window.partitionBy(*by, "_tid").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        state = (hist.filter((F.col("_cum") - F.col("_c") < F.col("_rem"))
                             & (F.col("_rem") <= F.col("_cum")))
                 .select(*by, *tcols, (F.col("_rem") - (F.col("_cum") - F.col("_c"))).alias("_rem"),
                         F.col("_b").alias("_pfx")))
    return state.select(*by, *tcols, F.col("_pfx").alias(value))


def exact_percentiles(values: DataFrame, by: Sequence[str], value: str,
                      percentiles: Sequence[float], names: Sequence[str] | None = None,
                      counts: DataFrame | None = None, materialize: bool = False) -> DataFrame:
    """Exact percentiles with linear interpolation between ranks, per group.

    Matches ``percentile`` / ``quantile_cont``: for ``n`` values and percentile
    ``p`` the position is ``h = (n - 1)·p``; the result is
    ``x[floor(h)] + (h - floor(h))·(x[ceil(h)] - x[floor(h)])`` (0-based).
    ``value`` must be BIGINT.  ``counts`` (``by`` plus ``_n``) may be passed
    when the caller has them.  Returns ``by`` plus one DOUBLE column per
    percentile (``names`` or ``p<percent>``); groups without values give no row.

    The select reads ``values`` once per radix pass.  When ``values`` is costly
    to derive (spans built with windows, joined pairs), ``materialize`` writes
    its ``by`` and ``value`` columns once to the checkpoint folder so that every
    pass scans that narrow copy instead of deriving ``values`` again; ``counts``
    are then taken from the copy.
    """
    by = list(by)
    names = list(names or [f"p{round(p * 100):g}" for p in percentiles])
    if materialize:
        values = values.select(*by, value).checkpoint()
        counts = None
    if counts is None:
        counts = values.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    specs = []
    for i, p in enumerate(percentiles):
        h = (F.col("_n") - 1) * F.lit(float(p))
        for j, rank in enumerate((F.floor(h) + 1, F.ceil(h) + 1)):
            specs.append(F.struct(F.lit(2 * i + j).alias("_tid"), F.lit(i).alias("_pi"),
                                  h.alias("_h"), rank.cast("long").alias("_k")))
    targets = counts.select(*by, F.explode(F.array(*specs)).alias("_t")).select(*by, "_t.*")
    kth = kth_smallest(values, by, value, targets)
    lo = F.max(F.when(F.col("_tid") % 2 == 0, F.col(value))).cast("double")
    hi = F.max(F.when(F.col("_tid") % 2 == 1, F.col(value))).cast("double")
    q = kth.groupBy(*by, "_pi").agg(F.first("_h").alias("_h"), lo.alias("_lo"), hi.alias("_hi"))
    q = q.withColumn("_q", F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo")))
    return q.groupBy(*by).agg(
        *[F.max(F.when(F.col("_pi") == i, F.col("_q"))).alias(n) for i, n in enumerate(names)])
