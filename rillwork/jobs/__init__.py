"""Deployable jobs. Each takes DataFrames as input and writes all its output under one directory."""
