"""Totals, averages and scores over keyed numeric values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import integer_divide
from rillwork.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, window_start
from rillwork.operators.folds import ColumnFunction, StateMachine
from rillwork.operators.medians import lower_medians, value_counts
from rillwork.operators.ordered import running_count, running_sum, scan
from rillwork.operators.pairs import filter_complete_pairs, pair_windows, window_average
from rillwork.operators.windows import DEFAULT_WINDOW_MS, aggregate_windows

RESOLUTIONS_MS = (DEFAULT_WINDOW_MS, MINUTE_MS, HOUR_MS, DAY_MS)


def running_pair_totals(pairs: DataFrame) -> DataFrame:
    """Compute the running count and sum per key in arrival order. Pairs containing a null are skipped."""
    totals = {
        "running_count": running_count(),
        "running_sum": running_sum("pair_value"),
    }
    with_totals = scan(
        filter_complete_pairs(pairs), ["pair_key"], ["arrived_at", "pair_id"], totals
    )
    return with_totals.select("pair_id", "pair_key", *totals)


def pair_averages(pairs: DataFrame, window_size: int) -> DataFrame:
    """Average bounded input per key over count windows of `window_size` values. Incomplete windows are dropped."""
    windows = pair_windows(window_size).numbered(filter_complete_pairs(pairs))
    complete_windows = windows.where(F.col("value_count") == window_size).withColumns(
        window_average()
    )
    return complete_windows.select("pair_key", "window_no", "average", "printed")


def tick_rollup(
    ticks: DataFrame, resolutions_ms: Sequence[int] = RESOLUTIONS_MS
) -> DataFrame:
    """Roll up per-key sums from the finest resolution to each one. `peak_total` is the largest finest-window sum."""
    finest_ms = min(resolutions_ms)
    if any(resolution_ms % finest_ms for resolution_ms in resolutions_ms):
        raise ValueError("every resolution must be a multiple of the finest")
    agg_cols = {"tick_count": F.count("*"), "total": F.sum("tick_value")}
    finest_totals = aggregate_windows(
        ticks, ["tick_key"], "arrived_at", agg_cols, finest_ms
    )
    enclosing_windows = [
        F.struct(
            F.lit(resolution_ms).cast("bigint").alias("window_ms"),
            window_start("window_start_ms", resolution_ms).alias("window_start_ms"),
        )
        for resolution_ms in resolutions_ms
    ]
    return (
        finest_totals.select(
            "tick_key", *agg_cols, F.inline(F.array(*enclosing_windows))
        )
        .groupBy("window_ms", "tick_key", "window_start_ms")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.sum("total").alias("total"),
            F.max("total").alias("peak_total"),
        )
    )


@ColumnFunction
def recency_score(score: Column, value: Column) -> Column:
    """Halve `score`, truncating, and add `value`. A reducer for `reduce_windows` that favours recent values."""
    return integer_divide(score, F.lit(2)) + value


def rising_runs_state_machine(min_length: int = 3) -> StateMachine:
    """Build a state machine that detects strictly increasing runs in keyed pairs.

    A run is emitted when it ends, provided it has at least `min_length` values.
    """

    @ColumnFunction
    def step(state: Column, pair: Column) -> tuple[Column, Column]:
        length = state["run_length"]
        first = state["first_value"]
        last = state["last_value"]
        value = pair["pair_value"]
        is_rising = (length > 0) & (value > last)
        next_state = F.struct(
            F.when(is_rising, length + 1).otherwise(1),
            F.when(is_rising, first).otherwise(value),
            value,
        )
        completed_run = F.array(F.struct(length, first, last, pair["pair_id"]))
        return next_state, F.when(~is_rising & (length >= min_length), completed_run)

    state_schema = "run_length bigint, first_value bigint, last_value bigint"
    return StateMachine(
        step,
        state_schema,
        f"{state_schema}, ending_pair_id bigint",
        default={"run_length": 0},
    )


def tick_median(ticks: DataFrame, group: list[str]) -> DataFrame:
    """Compute the count and lower median of `tick_value` per group. For use as a full-window function."""
    medians = lower_medians(
        value_counts(ticks, group, "tick_value"), group, "tick_value"
    )
    return medians.select(
        *group,
        F.col("row_count").alias("tick_count"),
        F.col("median").alias("median_value"),
    )
