"""Query plan helpers shared by the other operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but block predicate pushdown on the new columns. Use for expensive expressions.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    evaluates them multiple times. A single-row generator prevents this, while filters on the
    other columns are still pushed down to the scan.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, F.inline(F.array(computed)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, as in `groupBy`. Keeps the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_skew_aware(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on non-null `keys`, allowing Spark to split a hot key in `left` across tasks.

    AQE splits a skewed join only if no upstream or downstream operator, such as an aggregation on
    the same keys, shares its partitioning. Null-safe join keys give the join a distinct partitioning.
    """
    return join_null_safe(left, right, keys, how)


def repartition_if_few_splits(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than the cluster has cores. Larger scans are not shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def compact_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance a small subset of a large scan before writing, to avoid one small file per task."""
    return rows.hint("rebalance")


def fingerprint(rows: DataFrame) -> str:
    """Return a content checksum that ignores row order but is sensitive to duplicates."""
    row_hash = F.xxhash64(*rows.columns, *(F.isnull(name) for name in rows.columns))
    row_count, hash_sum = rows.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return f"{row_count}_{hash_sum or 0}"
