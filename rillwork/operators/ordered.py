"""Skew-tolerant running aggregates over each key's ordered rows.

A plain window function sends all rows of a key to one task. Here a skewed key is split into blocks
of consecutive rows. Each block is scanned independently, then merged with the aggregates of the
preceding blocks. The table is shuffled once, and results do not depend on the block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rillwork.functions.numbers import as_column, widen_to_decimal
from rillwork.operators.basics import join_null_safe, with_columns_no_pushdown
from rillwork.session import parallelism

BLOCK = "_block"
IS_SPLIT = "_is_cut"

# Caps the number of block boundaries regardless of table size, which bounds every broadcast in this module.
MAX_BOUNDARIES = 65_536
BOUNDARIES_PER_TASK = 16
# Random samples are unevenly spaced. Oversampling and keeping every nth sorted row gives similarly sized blocks.
SAMPLES_PER_BOUNDARY = 8
# Splitting takes a second pass, so it pays off only if some key has a full task's share of the rows, or this fraction.
SHARE_WORTH_CUTTING = 1 / 8
# A key with fewer boundaries has well under one task's share of the rows and is not split.
MIN_BOUNDARIES_PER_KEY = 4
# One row in this many is a boundary candidate, so this is the minimum average block size.
MIN_BLOCK_ROWS = 4096
MAX_CANDIDATE_TASKS = 256
# A key is considered skewed if this many keys of its size would make up one task's share of the rows.
SKEWED_KEYS_PER_TASK = 4
# Skew detection samples more rows than boundary selection, since estimating a group's size takes at least two samples.
SKEW_SAMPLES_PER_BLOCK = 16

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class FrameAggregate:
    """An aggregate over a window frame of a key's rows, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int]
    finish: Callable[[Column], Column] = lambda result: result


def running_sum(value: Column | str, data_type: str = "bigint") -> FrameAggregate:
    """Sum 64-bit values up to and including each row. Nulls are ignored, as in all frame aggregates.

    Only the running sum has to fit `data_type`. Block sums use a wider type, so boundaries cannot cause an overflow.
    """
    return FrameAggregate(
        widen_to_decimal(value),
        F.sum,
        _add_null_safe,
        _CUMULATIVE_FRAME,
        lambda total: total.cast(data_type),
    )


def running_count(weight: Column | str | None = None) -> FrameAggregate:
    """Count rows up to and including the current one, each `weight` times. Cheaper than `running_sum`."""
    return FrameAggregate(
        F.lit(1) if weight is None else as_column(weight),
        F.sum,
        _add_null_safe,
        _CUMULATIVE_FRAME,
    )


def running_max(value: Column | str) -> FrameAggregate:
    return FrameAggregate(as_column(value), F.max, F.greatest, _CUMULATIVE_FRAME)


def running_min(value: Column | str) -> FrameAggregate:
    return FrameAggregate(as_column(value), F.min, F.least, _CUMULATIVE_FRAME)


def preceding_max(value: Column | str) -> FrameAggregate:
    """Take the maximum over preceding rows. For a struct starting with the sort columns, this is the previous row."""
    return FrameAggregate(as_column(value), F.max, F.greatest, _PRECEDING_FRAME)


def preceding_min(value: Column | str) -> FrameAggregate:
    return FrameAggregate(as_column(value), F.min, F.least, _PRECEDING_FRAME)


def key_count(weight: Column | str | None = None) -> FrameAggregate:
    """Like `running_count`, but over all rows of the key, including following rows."""
    return FrameAggregate(
        running_count(weight).value, F.sum, F.coalesce, _UNBOUNDED_FRAME
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, FrameAggregate],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add frame aggregates per key, in ascending `order_by` order. Without keys, the whole table is one sequence.

    Each step maps new column names to aggregates, and may reference the columns of earlier steps.
    Rows that tie on `order_by` stay in one block, so it should end in a unique column. `df` is read more
    than once: it must be deterministic, and should be materialized if expensive. Boundaries are chosen from `sample`,
    by default `sample_boundary_candidates(df)`. Sampling before an expensive transformation saves a pass through it.
    """
    blocks, has_split_keys = split_into_blocks(df, keys, order_by, sample)
    block_window = Window.partitionBy(*keys, BLOCK, IS_SPLIT).orderBy(*order_by)
    # An explicit partition count prevents adaptive query execution from coalescing the blocks.
    partitioned = (
        blocks.repartition(parallelism(df.sparkSession), *keys, BLOCK, IS_SPLIT)
        if has_split_keys
        else blocks
    )
    for aggregates in steps:
        scanned = partitioned.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    block_window.rowsBetween(*agg.frame)
                )
                for name, agg in aggregates.items()
            }
        )
        blocks = (
            _merge_block_aggregates(scanned, blocks, keys, aggregates)
            if has_split_keys
            else scanned
        )
        partitioned = blocks = blocks.withColumns(
            {name: agg.finish(F.col(name)) for name, agg in aggregates.items()}
        )
    return blocks.drop(BLOCK, IS_SPLIT)


def sample_boundary_candidates(df: DataFrame) -> DataFrame:
    """Sample candidate rows for block boundaries."""
    return df.sample(fraction=1 / MIN_BLOCK_ROWS, seed=1)


def sample_for_skew_detection(df: DataFrame) -> DataFrame:
    """Sample the rows that `split_by_key_skew` uses to detect skewed keys."""
    return df.sample(fraction=_skew_sample_fraction(), seed=1)


def _skew_sample_fraction() -> float:
    return min(SKEW_SAMPLES_PER_BLOCK / MIN_BLOCK_ROWS, 1.0)


def split_by_key_skew(
    df: DataFrame,
    keys: Sequence[str],
    group: Column,
    sample: DataFrame | None = None,
    worth_combining: int = 6,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into non-skewed keys, to shuffle by key directly, and skewed keys, to pre-aggregate per `group`.

    Pre-aggregation adds a second shuffle, usually of wider rows. It applies to keys that would overload a task, and to
    all keys if the typical row of the remaining keys belongs to a group of more than `worth_combining` rows.
    All rows of a key go to the same output, and an output with no keys assigned does not scan `df`. `df` must be
    deterministic. `sample` defaults to `sample_for_skew_detection(df)`; take it before any expensive transformation.
    """
    max_skewed_keys = min(
        SKEWED_KEYS_PER_TASK * parallelism(df.sparkSession), MAX_BOUNDARIES
    )
    fraction = _skew_sample_fraction()
    # Each group counts towards its key and towards a grand total row, which sorts first.
    top_keys = (
        (sample_for_skew_detection(df) if sample is None else sample)
        .groupBy(_key_hash(keys).alias("key_hash"), group)
        .count()
        .select(
            "count",
            F.posexplode(F.array(F.lit(0), "key_hash")).alias("is_key", "key_hash"),
        )
        .groupBy("is_key", "key_hash")
        .agg(
            F.sum("count").alias("draws"),
            F.sum(F.col("count") * (F.col("count") - 1)).alias("companions"),
        )
        .where(F.col("draws") > MIN_BLOCK_ROWS * fraction)
        .orderBy(F.desc("draws"), "is_key")
        .limit(max_skewed_keys + 1)
        .collect()
    )
    if not top_keys:
        return df, df.limit(0)
    grand_total = top_keys.pop(0)
    skewed_keys = [
        key for key in top_keys if key.draws * max_skewed_keys >= grand_total.draws
    ]
    sample_count = grand_total.draws - sum(key.draws for key in skewed_keys)
    pair_count = grand_total.companions - sum(key.companions for key in skewed_keys)
    # Scale up, since only `fraction` of the other rows in a sampled row's group are also sampled.
    if sample_count + pair_count / fraction > worth_combining * sample_count:
        return df.limit(0), df
    is_skewed = _key_hash(keys).isin([key.key_hash for key in skewed_keys])
    return df.where(~is_skewed), df.where(is_skewed)


def split_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample: DataFrame | None = None,
) -> tuple[DataFrame, bool]:
    """Add `BLOCK`, which increases with `order_by` within a key, and `IS_SPLIT`; also return whether any key was split."""
    boundaries = _choose_boundaries(
        sample_boundary_candidates(df) if sample is None else sample, keys, order_by
    )
    if not len(boundaries):
        return _with_single_block(df, keys), False

    key_hashes = ", ".join(
        f"{key_hash}L" for key_hash in boundaries["key_hash"].unique().to_pylist()
    )
    flagged = df.withColumn(IS_SPLIT, _key_hash(keys)).withColumn(
        IS_SPLIT, F.expr(f"{IS_SPLIT} IN ({key_hashes})")
    )
    single_row = pa.table(
        {
            "cuts": pa.ListArray.from_arrays(
                [0, len(boundaries)], boundaries["position"].combine_chunks()
            )
        }
    )
    schema = StructType().add("cuts", ArrayType(df.select(*keys, *order_by).schema))
    positions = df.sparkSession.createDataFrame(single_row, schema).scalar()
    return (
        _with_block(
            flagged,
            F.when(F.col(IS_SPLIT), F.struct(*keys, *order_by)),
            positions,
            len(boundaries),
        ),
        True,
    )


def _with_block(
    df: DataFrame, position: Column, boundaries: Column, boundary_count: int
) -> DataFrame:
    """Add `BLOCK`, the number of sorted `boundaries` at or before `position`, or 0 if `position` is null.

    The binary search is unrolled to stay in whole-stage codegen, which does not support higher-order functions.
    """
    blocks = df.withColumns({"_position": position, BLOCK: F.lit(0)})
    for bit in reversed(range(boundary_count.bit_length())):
        in_upper_half = F.col("_position") >= F.get(
            boundaries, F.col(BLOCK).bitwiseOR(2**bit - 1)
        )
        blocks = blocks.withColumn(
            BLOCK,
            F.when(in_upper_half, F.col(BLOCK).bitwiseOR(2**bit)).otherwise(
                F.col(BLOCK)
            ),
        )
    return with_columns_no_pushdown(blocks.drop("_position"), **{BLOCK: F.col(BLOCK)})


def _with_single_block(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign one block per key. Catalyst drops literals from a partitioning, so downstream steps can reuse it."""
    constants = {BLOCK: F.lit(0), IS_SPLIT: F.lit(False)}
    return (
        df.withColumns(constants) if keys else with_columns_no_pushdown(df, **constants)
    )


def _choose_boundaries(
    sample: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> pa.Table:
    """Return evenly spaced rows of `_sample_positions` for the skewed keys, or an empty table if none needs splitting."""
    num_tasks = parallelism(sample.sparkSession)
    target_count = BOUNDARIES_PER_TASK * num_tasks
    candidates = _sample_positions(
        sample, keys, order_by, min(SAMPLES_PER_BOUNDARY * target_count, MAX_BOUNDARIES)
    )
    stride = max(1, len(candidates) // target_count)
    boundaries = candidates.take(np.arange(stride // 2, len(candidates), stride))
    _, key_indices, boundaries_per_key = np.unique(
        boundaries["key_hash"].to_numpy(), return_inverse=True, return_counts=True
    )
    if boundaries_per_key.max(initial=0) < len(boundaries) * min(
        1 / num_tasks, SHARE_WORTH_CUTTING
    ):
        return boundaries.slice(0, 0)
    return boundaries.filter(boundaries_per_key[key_indices] >= MIN_BOUNDARIES_PER_KEY)


def _sample_positions(
    sample: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int
) -> pa.Table:
    """Return `position` and `key_hash` for up to `count` random rows, sorted. Keys are sampled in proportion to size."""
    row_hash = F.xxhash64(*keys, *order_by)
    return (
        sample.select(*keys, *order_by)
        .repartition(
            min(parallelism(sample.sparkSession), MAX_CANDIDATE_TASKS), row_hash
        )
        .orderBy(row_hash)
        .limit(count)
        .select(
            F.struct(*keys, *order_by).alias("position"),
            _key_hash(keys).alias("key_hash"),
        )
        .orderBy("position")
        .toArrow()
    )


def _merge_block_aggregates(
    scanned: DataFrame,
    blocks: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, FrameAggregate],
) -> DataFrame:
    per_block = (
        blocks.where(F.col(IS_SPLIT))
        .groupBy(*keys, BLOCK)
        .agg(
            F.max(IS_SPLIT).alias(IS_SPLIT),
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()),
        )
    )
    key_window = Window.partitionBy(*keys, IS_SPLIT).orderBy(BLOCK)
    carry_cols = {name: f"_carried_{name}" for name in aggregates}
    carry_df = per_block.select(
        *keys,
        BLOCK,
        *(
            agg.aggregate(F.col(name))
            .over(
                key_window.rowsBetween(
                    *(
                        _UNBOUNDED_FRAME
                        if agg.frame == _UNBOUNDED_FRAME
                        else _PRECEDING_FRAME
                    )
                )
            )
            .alias(carry_cols[name])
            for name, agg in aggregates.items()
        ),
    )
    # Safe to broadcast: one row per block of a split key, so at most 2 * MAX_BOUNDARIES rows.
    joined = join_null_safe(scanned, F.broadcast(carry_df), [*keys, BLOCK], "left")
    combined = {
        name: agg.combine(F.col(carry_cols[name]), F.col(name))
        for name, agg in aggregates.items()
    }
    return joined.withColumns(combined).drop(*carry_cols.values())


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _add_null_safe(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
