"""Predefined pipelines that run each job, report and model on a folder of recorded tables.

A plan takes a SparkSession and a folder of the tables in `rillwork.schemas`, and returns a DataFrame.
Plans that write data also take `output`, which defaults to a scratch folder that is deleted when
the application exits. Each `*_sql` module defines the expected results of the matching plan module
in DuckDB SQL, as an independent check.
"""
