"""Column expressions shared by the metrics (all built-in Spark functions)."""

from schedlens.functions.columns import (
    effective_khz, elapsed_seconds, exit_normalised, idle_weight, is_asleep, is_exit,
    khz_to_mhz, known_or_default, payload_int, rounded_ratio, whole_seconds)

__all__ = [
    "effective_khz", "elapsed_seconds", "exit_normalised", "idle_weight", "is_asleep",
    "is_exit", "khz_to_mhz", "known_or_default", "payload_int", "rounded_ratio",
    "whole_seconds"]
