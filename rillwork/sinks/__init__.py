"""Idempotent sinks that write results to Parquet or text folders."""
