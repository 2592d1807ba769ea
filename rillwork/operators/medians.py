"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.operators.ordered import key_count, running_count, scan
from rillwork.scratch import materialize


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return a materialized histogram with the keys, each distinct value of `value_col` and its `occurrences`."""
    occurrences = F.sum(weight_col) if weight_col else F.count("*")
    return materialize(
        df.groupBy(*keys, value_col).agg(occurrences.alias("occurrences")),
        "value-counts",
    )


def lower_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the lower `median`, `row_count` and `distinct_values` per key of a `value_counts` histogram.

    Spark's exact percentiles hold a group's values in memory and compute in doubles. This scans
    the histogram in blocks instead, and keeps 64-bit values exact.
    """
    count_exprs = {
        "_through": running_count("occurrences"),
        "row_count": key_count("occurrences"),
        "distinct_values": key_count(),
    }
    cumulative_count = F.col("_through")
    preceding_count = F.col("_through") - F.col("occurrences")
    is_median = (2 * preceding_count < F.col("row_count")) & (
        2 * cumulative_count >= F.col("row_count")
    )
    medians = scan(histogram, keys, [value_col], count_exprs).where(is_median)
    return medians.select(
        *keys, F.col(value_col).alias("median"), "row_count", "distinct_values"
    )
