"""Ordered per-key folds, for logic that built-in aggregates cannot express.

A rule is either a Column function that runs in the JVM or a plain Python function fed from Arrow batches.
Hot keys are split into blocks that are folded in parallel. Each block is then recomputed with the previous
block's result as its initial state, until the initial states converge. Rules that depend only on recent values
converge immediately. Others fall back to folding task-sized blocks sequentially. The result is exact either way.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from rillwork.functions.numbers import integer_divide
from rillwork.operators.basics import join_null_safe, with_columns_no_pushdown
from rillwork.operators.ordered import (
    BLOCK,
    BOUNDARIES_PER_TASK,
    IS_SPLIT,
    split_into_blocks,
)
from rillwork.scratch import IterationCheckpoint, materialize

Record = Mapping[str, Any]
GroupFunction = Callable[[dict[str, Any], Iterator[Any]], Iterable[Record]]
ReduceFunction = Callable[[Any, Any], Any]
StateUpdateFunction = Callable[
    [Record | None, Record], tuple[Record | None, Iterable[Record]]
]
# Groups by the given keys and returns one row per group: the keys, the initial state `_start` and the `result`.
Fold = Callable[[DataFrame, Sequence[str]], DataFrame]

RESULT_BATCH_ROWS = 10_000
SPECULATIVE_PASSES = 3
# Appending to an array copies it, so a rule's output is buffered for this many rows before being added to the results.
ROWS_PER_CHUNK = 1024


@dataclass(frozen=True)
class ColumnFunction:
    """Decorator for a rule that takes and returns Columns instead of Python values."""

    apply: Callable[[Column, Column], Any]


@dataclass(frozen=True)
class StateMachine:
    """A per-key state machine: `rule(state, row)` returns the new state (null clears it) and zero or more results.

    `default` is used when a key has no state. A `ColumnFunction` operates on structs and returns its results
    as an array, or null if there are none. A Python rule operates on dicts.
    """

    rule: StateUpdateFunction | ColumnFunction
    state_schema: str
    result_schema: str
    default: Record | None = None

    @property
    def state_type(self) -> str:
        return StructType.fromDDL(self.state_schema).simpleString()

    @property
    def results_type(self) -> str:
        return f"array<{StructType.fromDDL(self.result_schema).simpleString()}>"


def map_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    rule: GroupFunction,
    schema: StructType | str,
    constants: Sequence[str] = (),
) -> DataFrame:
    """Call `rule(key, values)` once per key; each yielded mapping becomes a row with the keys and `schema` columns.

    `key` is a dict of the key columns and the `constants` columns, which must not vary within a key.
    Struct values are passed as dicts. A key's values are streamed rather than held in memory, but a single
    task processes all of them, so prefer `reduce_in_order`, `run_state_machine` or `ordered.scan` where possible.
    """
    result_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    output_schema = StructType(
        [
            StructField(f.name, f.dataType)
            for f in [*rows.select(*keys, *constants).schema, *result_schema]
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def apply_rule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            {**key, **result}
            for key, runs in groupby(
                _iter_key_runs(batches, list(keys), value_col), itemgetter(0)
            )
            for result in rule(key, chain.from_iterable(values for _, values in runs))
        )
        while chunk := list(islice(output_rows, RESULT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_rows = rows.repartition(*keys, *constants).sortWithinPartitions(
        *keys, *order
    )
    return sorted_rows.select(*keys, *constants, value_col).mapInArrow(
        apply_rule, output_schema
    )


def reduce_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    rule: ReduceFunction | ColumnFunction,
    associative: bool = False,
) -> DataFrame:
    """Reduce each key's non-null values with `rule(acc, value)`; return the keys, `value_count` and `result`.

    A single value is returned unchanged. The rule must be deterministic and never return null. If it is
    `associative`, the per-block results are reduced in order without recomputing any blocks.
    """
    non_null = rows.where(F.col(value_col).isNotNull()).select(
        *keys, *order, F.col(value_col).alias("result")
    )
    values = non_null.withColumn(
        "_start", F.lit(None).cast(non_null.schema.toNullable()["result"].dataType)
    )
    fold = partial(_reduce, order, rule)
    blocks, has_split_keys = split_into_blocks(values, keys, order)
    if not has_split_keys:
        return fold(values, keys).drop("_start")

    reduced = materialize(fold(blocks, [*keys, BLOCK, IS_SPLIT]), "reduced-blocks")
    partials = reduced.where(IS_SPLIT).drop(IS_SPLIT)
    count = F.sum("value_count").alias("value_count")
    if associative:
        results = _reduce([BLOCK], rule, partials, keys).select(*keys, "result")
        split_key_results = join_null_safe(
            partials.groupBy(*keys).agg(count), results, keys
        )
    else:
        converged, _ = _chain_blocks(partials, blocks.where(IS_SPLIT), keys, fold)
        split_key_results = converged.groupBy(*keys).agg(
            count, F.max_by("result", BLOCK).alias("result")
        )
    return (
        reduced.where(~F.col(IS_SPLIT))
        .select(*keys, "value_count", "result")
        .unionByName(split_key_results)
    )


def run_state_machine(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    machine: StateMachine,
    initial_states: DataFrame,
) -> DataFrame:
    """Run a deterministic `machine` over each key's rows, starting from the key's `state` in `initial_states`.

    Returns one row per block: the keys, `BLOCK`, the ordered `results` and the block's final `state`.
    """
    # Initial states have null ordering columns, so they sort before the key's rows.
    steps = rows.select(*keys, *order, F.struct("*").alias("row"))
    steps = steps.unionByName(
        initial_states.select(*keys, "state"), allowMissingColumns=True
    )
    null_start = F.lit(None).cast(machine.state_type).alias("_start")
    steps = steps.select(
        *keys, *order, F.struct("state", "row").alias("step"), null_start
    )

    def compute_final_states(
        block_steps: DataFrame, block_keys: Sequence[str]
    ) -> DataFrame:
        return _walk(order, machine, block_steps, block_keys).drop("results")

    blocks, has_split_keys = split_into_blocks(steps, keys, order)
    if has_split_keys:
        split_steps = materialize(blocks.where(IS_SPLIT), "cut-steps")
        speculative_states = materialize(
            compute_final_states(split_steps, [*keys, BLOCK]), "block-states"
        )
        converged, split_steps = _chain_blocks(
            speculative_states, split_steps, keys, compute_final_states
        )
        seeded = join_null_safe(
            split_steps.drop("_start"),
            F.broadcast(converged.drop("result")),
            [*keys, BLOCK],
        )
        blocks = blocks.where(~F.col(IS_SPLIT)).unionByName(seeded)
    return (
        _walk(order, machine, blocks, [*keys, BLOCK])
        .drop("_start")
        .withColumnRenamed("result", "state")
    )


def _chain_blocks(
    block_results: DataFrame, blocks: DataFrame, keys: Sequence[str], fold: Fold
) -> tuple[DataFrame, DataFrame]:
    """Recompute blocks until each one starts from the previous block's result.

    Returns the converged results and the input rows with matching block numbers. `block_results` has one
    row per block of a split key, at most 2 * MAX_BOUNDARIES, so any subset of it is safe to broadcast.
    """
    block_keys = [*keys, BLOCK]
    checkpoint = IterationCheckpoint("folded-blocks")

    def recompute_blocks(stale: DataFrame) -> DataFrame:
        reseeded = join_null_safe(blocks.drop("_start"), F.broadcast(stale), block_keys)
        unchanged = join_null_safe(block_results, stale, block_keys, "left_anti")
        return checkpoint.store(unchanged.unionByName(fold(reseeded, block_keys)))[0]

    for _ in range(SPECULATIVE_PASSES):
        if (stale := _find_stale_blocks(block_results, keys)).isEmpty():
            return block_results, blocks
        block_results = recompute_blocks(stale)

    # Sequential fallback: only a key's first stale block has the correct start. Larger blocks mean fewer iterations.
    blocks = blocks.withColumn(BLOCK, integer_divide(BLOCK, F.lit(BOUNDARIES_PER_TASK)))
    block_results, _ = checkpoint.store(fold(blocks, block_keys))
    while not (stale := _find_stale_blocks(block_results, keys)).isEmpty():
        first_stale = stale.groupBy(*keys).agg(
            F.min(BLOCK).alias(BLOCK), F.min_by("_start", BLOCK).alias("_start")
        )
        block_results = recompute_blocks(first_stale)
    return block_results, blocks


def _find_stale_blocks(block_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the blocks that did not start from the previous block's result, with that result as `_start`."""
    with_previous = block_results.withColumn(
        "_due", F.lag("result").over(Window.partitionBy(*keys).orderBy(BLOCK))
    )
    stale = with_previous.where(~F.col("_due").eqNullSafe(F.col("_start")))
    return stale.select(*keys, BLOCK, F.col("_due").alias("_start"))


def _reduce(
    order: Sequence[str],
    rule: ReduceFunction | ColumnFunction,
    rows: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    result_type = rows.schema["_start"].dataType

    def combine(acc: Column, value: Column) -> Column:
        return F.when(acc.isNull(), value).otherwise(
            rule.apply(acc, value).cast(result_type)
        )

    def reduce_group(key: dict[str, Any], values: Iterator[Any]) -> Iterator[Record]:
        acc, count = (next(values), 1) if key["_start"] is None else (key["_start"], 0)
        for value in values:
            acc = rule(acc, value)
            count += 1
        yield {"value_count": count, "result": acc}

    if isinstance(rule, ColumnFunction):
        result_exprs = {
            "value_count": F.size("_values").cast("bigint"),
            "result": F.aggregate("_values", "_start", combine),
        }
        return (
            _collect_sorted_values(rows, keys, order, "result")
            .withColumns(result_exprs)
            .drop("_values")
        )
    schema = StructType(
        [StructField("value_count", LongType()), StructField("result", result_type)]
    )
    return map_in_order(
        rows, keys, order, "result", reduce_group, schema, constants=["_start"]
    )


def _walk(
    order: Sequence[str], machine: StateMachine, steps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run `machine` as a `Fold`, returning each group's final state as `result` and its output as `results`."""
    rule, default = machine.rule, machine.default

    def process_group(
        key: dict[str, Any], values: Iterator[Record]
    ) -> Iterator[Record]:
        state, results = key["_start"], []
        for step in values:
            state, emitted = (
                (step["state"], ())
                if step["row"] is None
                else rule(state or default, step["row"])
            )
            results += emitted
        yield {"result": state, "results": results}

    if isinstance(rule, ColumnFunction):
        folded = with_columns_no_pushdown(
            _collect_sorted_values(steps, keys, order, "step"),
            _values=_run_state_machine_on_array(machine),
        )
        return folded.select(*keys, "_start", "_values.*")
    schema = f"result {machine.state_type}, results {machine.results_type}"
    return map_in_order(
        steps, keys, order, "step", process_group, schema, constants=["_start"]
    )


def _run_state_machine_on_array(machine: StateMachine) -> Column:
    state_fields = StructType.fromDDL(machine.state_schema).names
    empty_results = F.array().cast(machine.results_type)
    default = (
        F.struct(*(F.lit(machine.default.get(name)) for name in state_fields))
        if machine.default
        else F.lit(None)
    )

    def make_acc(state: Column, results: Column) -> Column:
        return F.struct(
            state.cast(machine.state_type).alias("result"), results.alias("results")
        )

    def apply_step(acc: Column, index: Column) -> Column:
        step = F.get("_values", index)
        state, emitted = machine.rule.apply(
            F.coalesce(acc["result"], default.cast(machine.state_type)), step["row"]
        )
        results = F.coalesce(
            F.concat(acc["results"], emitted.cast(machine.results_type)), acc["results"]
        )
        return F.when(
            step["row"].isNull(), make_acc(step["state"], empty_results)
        ).otherwise(make_acc(state, results))

    def fold_chunk(acc: Column, chunk_start: Column) -> Column:
        return F.aggregate(
            F.sequence(
                chunk_start,
                F.least(chunk_start + ROWS_PER_CHUNK, F.size("_values")) - 1,
            ),
            make_acc(acc["result"], empty_results),
            apply_step,
            lambda chunk_acc: make_acc(
                chunk_acc["result"], F.concat(acc["results"], chunk_acc["results"])
            ),
        )

    chunk_starts = F.sequence(F.lit(0), F.size("_values") - 1, F.lit(ROWS_PER_CHUNK))
    return F.aggregate(
        chunk_starts, make_acc(F.col("_start"), empty_results), fold_chunk
    )


def _collect_sorted_values(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's `_start` and sorted `_values` array. Hot keys are split upstream so each group fits in a task."""
    values = F.sort_array(F.collect_list(F.struct(*order, value_col)))[value_col]
    return (
        rows.repartition(*keys, "_start")
        .groupBy(*keys, "_start")
        .agg(values.alias("_values"))
    )


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], keys: list[str], value_col: str
) -> Iterator[tuple[dict[str, Any], list]]:
    """Yield `(key, values)` for each run of consecutive equal keys within each batch."""
    for batch in batches:
        is_start = np.arange(batch.num_rows) == 0
        for key in keys:
            codes = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            is_start[1:] |= codes[1:] != codes[:-1]
        starts = np.flatnonzero(is_start).tolist()
        values = batch[value_col].to_pylist()
        run_keys = (
            batch.select(range(batch.num_columns - 1)).filter(is_start).to_pylist()
        )
        for key, start, end in zip(run_keys, starts, [*starts[1:], batch.num_rows]):
            yield key, values[start:end]
