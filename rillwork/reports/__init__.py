"""Batch analyses of recorded input, for tuning and validating the jobs. They take and return DataFrames."""
