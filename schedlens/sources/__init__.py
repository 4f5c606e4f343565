"""Readers and writers for trace tables, the trace catalog and ingestion."""

from schedlens.sources.tables import load_traces, run_sql, shared_dir, write_result

__all__ = ["load_traces", "run_sql", "shared_dir", "write_result"]
