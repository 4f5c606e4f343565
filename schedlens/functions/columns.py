"""Scalar column helpers: time units, rounding, idle weights and payload parsing.

Times are integer nanoseconds and stay ``BIGINT`` until the last step, so that
timestamps near 2^60 lose nothing; ratios use ``try_divide`` so that an empty
trace yields NULL where SQL engines of the SQLite family do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from schedlens.model import EXIT_BOUND, IDLE_EXIT, NS_PER_SEC


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def elapsed_seconds(start, end) -> Column:
    """``(end - start)`` nanoseconds as DOUBLE seconds, subtracting exact integers first."""
    return (_c(end) - _c(start)).cast("double") / NS_PER_SEC


def ns_to_sec(ns) -> Column:
    return _c(ns).cast("double") / NS_PER_SEC


def whole_seconds(sec) -> Column:
    """Truncate seconds toward zero to a BIGINT (as an INTEGER cast of the seconds does)."""
    return _c(sec).cast("long")


def khz_to_mhz(khz, truncate: bool = False) -> Column:
    """kHz to MHz: integer division when ``truncate`` (1803500 -> 1803), else real division."""
    if truncate:
        return F.floor(_c(khz).cast("long") / 1000).cast("long")
    return _c(khz).cast("double") / 1000


def rounded_ratio(num, den, scale: float = 1.0, places: int | None = None) -> Column:
    """``round(num / den * scale, places)``; NULL when ``den`` is 0 or NULL."""
    r = F.try_divide(_c(num).cast("double"), _c(den).cast("double")) * F.lit(scale)
    return r if places is None else F.round(r, places)


def known_or_default(value, default) -> Column:
    return F.coalesce(_c(value), F.lit(default))


def payload_int(text, key: str) -> Column:
    """Integer value of the digits after the first ``key=`` in payload text, else NULL."""
    raw = F.regexp_extract(_c(text), rf"{key}=(\d+)", 1)
    return F.when(raw != "", raw.try_cast("long"))


def is_exit(state) -> Column:
    """Idle exit markers: 4294967295 (unsigned -1), -1, or anything outside 0..4e9."""
    s = _c(state)
    return (s < 0) | (s >= EXIT_BOUND)


def exit_normalised(state) -> Column:
    """Idle state as BIGINT with every exit marker written as -1."""
    s = _c(state)
    return F.when(is_exit(s), F.lit(-1).cast("long")).otherwise(s.cast("long"))


def is_asleep(state) -> Column:
    """A CPU sleeps in states 1 .. 4e9 (state 0 is active, the rest are exits)."""
    s = _c(state)
    return (s >= 1) & (s < EXIT_BOUND)


# Weights per idle-state tier (state 1, state 2, state 3 and deeper) for the
# idle scores: the weighted score, the tiered counter score and deep-only sums.
IDLE_WEIGHTS = {"weighted": (1, 3, 3), "tiered": (1, 2, 3), "deep": (0, 1, 1)}


def idle_weight(state, scheme: str = "weighted") -> Column:
    """Searched CASE over the idle state: weight of states 1, 2 and 3+ by ``scheme``, else 0."""
    w1, w2, w3 = IDLE_WEIGHTS[scheme]
    s = _c(state)
    return (F.when(s >= 3, w3).when(s == 2, w2).when(s == 1, w1).otherwise(0)).cast("long")


def effective_khz(freq, asleep) -> Column:
    """0 while asleep, else the frequency, with an unknown frequency counting as 0."""
    return F.when(_c(asleep), F.lit(0).cast("long")).otherwise(
        F.coalesce(_c(freq).cast("long"), F.lit(0).cast("long")))

