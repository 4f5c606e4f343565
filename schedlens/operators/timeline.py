"""Per-CPU span builders: state-change events become half-open intervals.

Nearly every metric has one shape: events that change a CPU's frequency or
idle state are turned into spans ``[ts, end_ts)`` with ``LEAD``, optionally
with values carried from earlier events, and the spans are summed with their
durations as weights.  Two span semantics exist:

* ``compat`` keeps the established definitions: each CPU's last span is dropped and,
  for the merged timeline, the other kind's value is looked up only one row back.
* ``corrected`` carries the latest frequency and idle state forward in full and
  closes each CPU's last span at the trace end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schedlens.functions.columns import effective_khz, exit_normalised, is_asleep
from schedlens.model import EXIT_BOUND, FREQ_EVENT, IDLE_EVENT, TraceTables
from schedlens.operators.sequence import DEFAULT_BUCKET_NS, sequence
from schedlens.operators.traces import event_states, trace_bounds

MODES = ("compat", "corrected")


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode


def to_spans(events: DataFrame, t: TraceTables | None = None, *,
             keys: Sequence[str] = ("trace_id", "cpu"), lag: Sequence[str] = (),
             fill: Sequence[str] = (), position: bool = False,
             bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Turn events into spans with ``end_ts`` and ``dur`` (nanoseconds).

    Without ``t`` only closed spans are kept (each sequence's last event opens no
    span); with ``t`` the last span of each sequence ends at the trace end.
    """
    s = sequence(events, keys, lead=("ts",), lag=lag, fill=fill, position=position,
                 bucket_ns=bucket_ns, ends=None if t is None else trace_bounds(t))
    if t is None:
        s = s.filter(F.col("next_ts").isNotNull())
    return s.withColumnRenamed("next_ts", "end_ts").withColumn("dur", F.col("end_ts") - F.col("ts"))


def frequency_events(t: TraceTables) -> DataFrame:
    """``cpu_frequency`` events with ``freq`` in kHz."""
    return event_states(t, [FREQ_EVENT]).select(
        "trace_id", "id", "ts", "cpu", F.col("state").alias("freq"))


def idle_events(t: TraceTables) -> DataFrame:
    """``cpu_idle`` events with their raw ``state``."""
    return event_states(t, [IDLE_EVENT]).select("trace_id", "id", "ts", "cpu", "state")


def frequency_spans(t: TraceTables, mode: str = "compat",
                    bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Frequency spans: each ``cpu_frequency`` event to the next one on its CPU."""
    close = t if check_mode(mode) == "corrected" else None
    return to_spans(frequency_events(t), close, bucket_ns=bucket_ns)


def idle_spans(t: TraceTables, mode: str = "corrected", keep: Column | None = None,
               bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Idle spans: each ``cpu_idle`` event to the next kept one on its CPU.

    ``keep`` filters events **before** spans form, as the established idle
    percentage and weighted score do (so an exit is skipped and the span runs to
    the next idle entry).  ``corrected`` closes the last span at the trace end.
    """
    ev = idle_events(t)
    if keep is not None:
        ev = ev.filter(keep)
    close = t if check_mode(mode) == "corrected" else None
    return to_spans(ev, close, bucket_ns=bucket_ns)


def compat_power_spans(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Merged frequency and idle spans with a one-row state carry (``compat``).

    Each event keeps its own value; the other kind's value is known only when
    the event directly before it on that CPU is of the other kind.  ``e`` (kHz)
    is 0 while asleep (``0 < state < 4e9``), else the frequency, or 0 when
    unknown.  Closed spans only.
    """
    ev = event_states(t, [FREQ_EVENT, IDLE_EVENT]).select(
        "trace_id", "id", "ts", "cpu", "name", "state")
    s = to_spans(ev, None, lag=("name", "state"), bucket_ns=bucket_ns)
    freq = (F.when(F.col("name") == FREQ_EVENT, F.col("state"))
            .when(F.col("prev_name") == FREQ_EVENT, F.col("prev_state")))
    idle = (F.when(F.col("name") == IDLE_EVENT, F.col("state"))
            .when(F.col("prev_name") == IDLE_EVENT, F.col("prev_state")))
    asleep = F.coalesce((idle > 0) & (idle < EXIT_BOUND), F.lit(False))
    return s.select("trace_id", "cpu", "id", "ts", "end_ts", "dur",
                    freq.alias("freq"), idle.alias("idle_state"),
                    effective_khz(freq, asleep).alias("e"))


def state_timeline(t: TraceTables, bucket_ns: int | None = DEFAULT_BUCKET_NS) -> DataFrame:
    """Corrected per-CPU timeline of merged frequency and idle events.

    One row per event: ``seq`` (1-based per CPU), ``start_ts``, ``end_ts`` (next
    event, or the trace end), the latest ``freq_khz`` and ``idle_state`` at or
    before it (exits as -1, NULL when none yet) and ``effective_khz``: 0 while
    asleep (``idle_state >= 1``), else the frequency, or 0 when unknown.
    """
    ev = event_states(t, [FREQ_EVENT, IDLE_EVENT]).select(
        "trace_id", "id", "ts", "cpu", "name",
        F.when(F.col("name") == FREQ_EVENT, F.col("state")).alias("freq"),
        F.when(F.col("name") == IDLE_EVENT, exit_normalised("state")).alias("idle"))
    s = to_spans(ev, t, fill=("freq", "idle"), position=True, bucket_ns=bucket_ns)
    idle = F.col("last_idle")
    return s.select(
        "trace_id", "cpu", "seq", "id", "name", F.col("ts").alias("start_ts"), "end_ts", "dur",
        F.col("last_freq").cast("long").alias("freq_khz"), idle.cast("long").alias("idle_state"),
        effective_khz("last_freq", F.coalesce(is_asleep(idle), F.lit(False))).alias("effective_khz"))


# DuckDB fragments for spans: frequency spans (closed, and closed at trace end),
# idle spans over all idle events closed at trace end, the one-row-carry
# merged spans and the fully carried timeline.  They need BOUNDS_SQL and
# STATE_EVENTS_SQL before them.
FREQ_SPANS_SQL = """
fspan AS (SELECT s.trace_id, s.cpu, s.state AS f, lead(s.ts) OVER w - s.ts AS d_closed,
                 coalesce(lead(s.ts) OVER w, b.end_ts) - s.ts AS d
          FROM _se s JOIN bounds b USING (trace_id) WHERE s.name = 'cpu_frequency'
          WINDOW w AS (PARTITION BY s.trace_id, s.cpu ORDER BY s.ts, s.id))"""

IDLE_SPANS_SQL = """
ispan AS (SELECT s.trace_id, s.cpu, s.state, lead(s.ts) OVER w - s.ts AS d_closed,
                 coalesce(lead(s.ts) OVER w, b.end_ts) - s.ts AS d
          FROM _se s JOIN bounds b USING (trace_id) WHERE s.name = 'cpu_idle'
          WINDOW w AS (PARTITION BY s.trace_id, s.cpu ORDER BY s.ts, s.id))"""

COMPAT_POWER_SQL = """
_m AS (SELECT trace_id, cpu, ts, name, state, lag(name) OVER w AS pn, lag(state) OVER w AS ps,
              lead(ts) OVER w AS nts FROM _se WINDOW w AS (PARTITION BY trace_id, cpu ORDER BY ts, id)),
_fs AS (SELECT trace_id, cpu, nts - ts AS d,
               CASE WHEN name = 'cpu_frequency' THEN state WHEN pn = 'cpu_frequency' THEN ps END AS f,
               CASE WHEN name = 'cpu_idle' THEN state WHEN pn = 'cpu_idle' THEN ps END AS s
        FROM _m WHERE nts IS NOT NULL),
pspan AS (SELECT trace_id, cpu, d, CASE WHEN s > 0 AND s < 4000000000 THEN 0 ELSE coalesce(f, 0) END AS e
          FROM _fs)"""

TIMELINE_SQL = """
_tl AS (SELECT s.trace_id, s.cpu, s.ts,
               row_number() OVER w2 AS seq,
               last_value(CASE WHEN s.name = 'cpu_frequency' THEN s.state END IGNORE NULLS) OVER w AS f,
               last_value(CASE WHEN s.name = 'cpu_idle' THEN
                            CASE WHEN s.state < 0 OR s.state >= 4000000000 THEN -1 ELSE s.state END END
                          IGNORE NULLS) OVER w AS i,
               coalesce(lead(s.ts) OVER w2, b.end_ts) AS end_ts
        FROM _se s JOIN bounds b USING (trace_id)
        WINDOW w AS (PARTITION BY s.trace_id, s.cpu ORDER BY s.ts, s.id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               w2 AS (PARTITION BY s.trace_id, s.cpu ORDER BY s.ts, s.id)),
tspan AS (SELECT trace_id, cpu, seq, ts AS start_ts, end_ts, end_ts - ts AS d, f, i,
                 CASE WHEN i >= 1 THEN 0 ELSE coalesce(f, 0) END AS e FROM _tl)"""
