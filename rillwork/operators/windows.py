"""Tumbling windows over a batch DataFrame, with user-defined aggregates or functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.times import window_start
from rillwork.operators.aggregates import alias_columns
from rillwork.operators.folds import ColumnFunction, ReduceFunction, reduce_in_order

DEFAULT_WINDOW_MS = 5000

WindowFunction = Callable[[DataFrame, list[str]], DataFrame]


def with_window(
    df: DataFrame, time_col: str, window_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """Add `window_start_ms` for the timestamp column `time_col`."""
    return df.withColumn(
        "window_start_ms", window_start(F.unix_millis(time_col), window_ms)
    )


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, Column],
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """Aggregate to one row per key and non-empty window. Without keys, rows are grouped by window only."""
    return (
        with_window(df, time_col, window_ms)
        .groupBy(*keys, "window_start_ms")
        .agg(*alias_columns(aggregates))
    )


def reduce_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
    reduce_fn: ReduceFunction | ColumnFunction,
    *,
    window_ms: int = DEFAULT_WINDOW_MS,
    associative: bool = False,
) -> DataFrame:
    """Reduce each key's window pairwise in (`time_col`, `id_col`) order. See `reduce_in_order`."""
    windowed = with_window(df, time_col, window_ms)
    return reduce_in_order(
        windowed,
        [*keys, "window_start_ms"],
        [time_col, id_col],
        value_col,
        reduce_fn,
        associative,
    )


def process_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_fn: WindowFunction,
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """Apply a function that needs all rows of each window.

    `window_fn` receives the rows of all windows at once, each with its key, `window_start_ms` and
    `window_end_ms`, and the names of those columns to group by. Because it is a DataFrame
    transformation, it is not limited by window size. To apply a plain Python function,
    pass the same arguments to `folds.map_in_order`.
    """
    windowed = with_window(df, time_col, window_ms).withColumn(
        "window_end_ms", F.col("window_start_ms") + window_ms
    )
    return window_fn(windowed, [*keys, "window_start_ms", "window_end_ms"])
