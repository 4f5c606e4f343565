"""schedlens: CPU scheduling and power-trace analytics on Spark DataFrames.

Trace exports (kernel events, their typed arguments, scheduling slices, threads,
counters, frames and profiler samples) are loaded as one bundle of DataFrames
that can hold any number of traces.  Every operator keys its joins, windows and
aggregates on ``trace_id`` so that one Spark job scores all traces at once.
"""

from schedlens.model import TraceTables

__all__ = ["TraceTables"]
