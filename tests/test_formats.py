"""Exports in CSV and JSON lines load with the declared schema and score like Parquet."""

from __future__ import annotations

import os

from schedlens.model import TABLES
from schedlens.plans import frequency
from schedlens.sources.tables import load_traces, table_path, write_result

from helpers import assert_frames_match


def test_csv_and_json_exports_match_parquet(spark, data_dir, scratch_dir):
    src = load_traces(spark, os.path.join(data_dir, "odd"))
    want = frequency.avg_cpu_frequency(src, "corrected").toPandas()
    for fmt in ("csv", "json"):
        out = os.path.join(scratch_dir, fmt)
        for name in TABLES:
            df = getattr(src, name)
            if df is not None and name != "samples":
                write_result(df, table_path(out, name, fmt), fmt)
        got = frequency.avg_cpu_frequency(load_traces(spark, out, fmt), "corrected").toPandas()
        assert_frames_match(got, want, ["trace_id"])
