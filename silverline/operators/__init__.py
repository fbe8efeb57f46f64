"""Reusable DataFrame operators: dedupe, incremental merge, time series,
lookups, data-quality checks and profiling."""
