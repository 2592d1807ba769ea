"""Shuffle rows into shards deterministically, using a keyed permutation of global row numbers.

The permutation is a Feistel network with cycle walking (Black and Rogaway, 2002). The mapping from row
number to shard and slot is arithmetic and invertible, so a numbered table can be reshuffled with a
different seed without sorting it again. Only DataFrame functions are used.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.llm.documents import let, unique_column_name
from rillwork.paths import PathLike
from rillwork.scratch import materialize_with_metrics

FEISTEL_ROUNDS = 8
# `monotonically_increasing_id` stores the per-partition row counter in this many low bits, below the partition id.
_COUNTER_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of the integers 0 to `size` - 1, determined by `seed`.

    The network permutes the cells of the smallest nearly square grid with at least `size` cells. An
    out-of-range result is permuted again until it is in range (cycle walking), which takes at most one step
    per unused cell. There are fewer than sqrt(`size`) unused cells, so few values need extra steps.
    """

    size: int
    seed: int = 0

    def forward(self, index: Column) -> Column:
        height, width = self._grid()

        def apply_round(value: Column, round_index: Column) -> Column:
            left, right = _div(value, width), value % width
            return (
                right * height
                + (left + self._scramble(right, round_index, height)) % height
            )

        return self._walk(index, range(FEISTEL_ROUNDS), apply_round)

    def backward(self, position: Column) -> Column:
        """Return the index that `forward` maps to `position`."""
        height, width = self._grid()

        def invert_round(value: Column, round_index: Column) -> Column:
            right, mixed = _div(value, height), value % height
            return (
                F.pmod(
                    mixed - self._scramble(right, round_index, height), F.lit(height)
                )
                * width
                + right
            )

        return self._walk(position, range(FEISTEL_ROUNDS)[::-1], invert_round)

    def _grid(self) -> tuple[int, int]:
        height = math.isqrt(max(self.size, 1) - 1) + 1
        return height, -(-max(self.size, 1) // height)

    def _scramble(self, half: Column, round_index: Column, modulus: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("bigint"), round_index, half),
            F.lit(modulus),
        )

    def _walk(
        self,
        start: Column,
        rounds: Sequence[int],
        round_fn: Callable[[Column, Column], Column],
    ) -> Column:
        def permute(value: Column) -> Column:
            return F.aggregate(F.lit(list(rounds)), value, round_fn)

        def keep_if_in_range(value: Column, fallback: Column) -> Column:
            return F.when(value < self.size, value).otherwise(fallback)

        def cycle_walk(value: Column) -> Column:
            steps = F.array_repeat(value, math.prod(self._grid()) - self.size)
            return keep_if_in_range(
                value,
                F.aggregate(
                    steps, value, lambda acc, _: keep_if_in_range(acc, permute(acc))
                ),
            )

        return let(permute(start.cast("bigint")), cycle_walk)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `row_number`, `shard` and `slot`. Shard sizes differ by at most one row, and slots are contiguous from 0.

    The result depends only on the rows and the seed, not on the input partitioning. Every row gets its own
    slot, including duplicates and rows with nulls, and identical texts are distributed like any other rows.
    """
    numbered, num_rows = number_rows(df, order_by)
    return place_rows(numbered, FeistelPermutation(num_rows, seed), num_shards)


def place_rows(
    numbered: DataFrame, permutation: FeistelPermutation, num_shards: int
) -> DataFrame:
    """Add `shard` and `slot` to the output of `number_rows`. The permuted position is `slot * num_shards + shard`."""
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    position_col = unique_column_name(numbered, "_position")
    permuted = numbered.withColumn(
        position_col, permutation.forward(F.col("row_number"))
    )
    shard_columns = {
        "shard": (F.col(position_col) % num_shards).cast("int"),
        "slot": _div(F.col(position_col), num_shards),
    }
    return permuted.withColumns(shard_columns).drop(position_col)


def number_rows(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return `df` with a zero-based `row_number`, along with its row count.

    Rows are ordered by `order_by` (nulls last), then by row hash. The table is range-partitioned, sorted
    and materialized, with each partition numbering its own rows. Only the per-partition counts are moved
    to a single partition and broadcast, so their size is bounded by the number of shuffle partitions.
    """
    hash_col, source_col, row_id_col, partition_col, offset_col = (
        unique_column_name(df, name)
        for name in ("_digest", "_origin", "_mark", "_task", "_before")
    )
    # Identical rows are interchangeable. Sorting them by source partition spreads them across tasks to avoid skew.
    ordered = df.withColumns(
        {
            hash_col: F.xxhash64(F.struct("*").cast("string")),
            source_col: F.spark_partition_id(),
        }
    )
    ordered = ordered.orderBy(
        *map(F.asc_nulls_last, order_by), hash_col, source_col
    ).drop(hash_col, source_col)
    with_ids = ordered.withColumn(row_id_col, F.monotonically_increasing_id())
    materialized, metrics = materialize_with_metrics(
        with_ids, "numbered", size=F.count("*")
    )

    materialized = materialized.withColumn(
        partition_col, F.shiftright(row_id_col, _COUNTER_BITS)
    )
    preceding_count = F.sum("count").over(Window.orderBy(partition_col)) - F.col(
        "count"
    )
    offsets = (
        materialized.groupBy(partition_col)
        .count()
        .select(partition_col, preceding_count.alias(offset_col))
    )
    row_number = F.col(offset_col) + F.col(row_id_col) % 2**_COUNTER_BITS
    numbered = materialized.join(F.broadcast(offsets), partition_col).withColumn(
        "row_number", row_number
    )
    return numbered.drop(row_id_col, partition_col, offset_col), metrics["size"]


def write_shards(sharded: DataFrame, path: PathLike) -> None:
    """Write a new Parquet table partitioned by `shard`. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(str(path))


def _div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
