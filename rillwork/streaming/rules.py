"""Streaming jobs that apply user-defined logic that cannot be expressed as a mergeable aggregate."""

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.functions.numbers import greatest_non_null, zero_if_null
from rillwork.operators.folds import (
    ColumnFunction,
    ReduceFunction,
    StateMachine,
    reduce_in_order,
    run_state_machine,
)
from rillwork.operators.lateness import DEFAULT_WINDOWS, EventWindows
from rillwork.operators.ordered import BLOCK
from rillwork.operators.windows import (
    DEFAULT_WINDOW_MS,
    WindowFunction,
    process_windows,
)
from rillwork.paths import PathLike
from rillwork.scratch import materialize, materialize_with_metrics
from rillwork.streaming.clock import CLOCK_MS
from rillwork.streaming.deliveries import READ_NO, MicroBatch, BatchMaterializer
from rillwork.streaming.job import StreamJob


class WindowRuleJob(StreamJob):
    """Applies `rule` to all rows of each tumbling window when it closes, and appends the results to `windows`.

    `time` is the arrival time column. With `wall_clock` it is set to the processing time, and windows close
    even when no input arrives. See `process_windows` for how `rule` is called; it may itself use
    `reduce_in_order` or `map_in_order`. Rows of the open window are written once and read back when it closes.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: PathLike,
        *,
        keys: Sequence[str],
        time: str,
        rule: WindowFunction,
        result_schema: str,
        window_ms: int = DEFAULT_WINDOW_MS,
        wall_clock: bool = False,
        intake: BatchMaterializer | None = None,
    ):
        super().__init__(
            stream.sparkSession, folder, wall_clock=wall_clock, window_ms=window_ms
        )
        self._keys = list(keys)
        self._time = time
        self._rule = rule
        self._window_ms = window_ms
        self._columns = stream.columns
        self.open_rows = self.buffer_table(
            "open_rows", stream.schema.toNullable().toDDL()
        )
        self.windows = self.append_table("windows", result_schema)
        self.route_in_order(
            "windows", stream, time, self._advance, intake or BatchMaterializer()
        )

    def _advance(self, batch: MicroBatch) -> None:
        df = batch.rows
        open_start_ms = batch.clock_ms - batch.clock_ms % self._window_ms
        is_open = F.col(CLOCK_MS) >= open_start_ms
        is_new_window = open_start_ms > batch.previous_ms
        if is_new_window:
            closed_df = (
                df.where(~is_open)
                .select(self._columns)
                .unionByName(self.open_rows.read(before=batch.number))
            )
            results_df = process_windows(
                closed_df, self._keys, self._time, self._rule, self._window_ms
            )
            self.windows.append(results_df, batch.number)
        open_df = None if batch.is_idle or batch.is_last else df.where(is_open)
        self.open_rows.extend(open_df, batch.number, afresh=is_new_window)


class EventTimeReduceJob(StreamJob):
    """Reduces each event-time window pairwise and appends the result to `windows` once, when it closes.

    `parse` converts the stream to typed rows and drops invalid ones. It must preserve the `order` columns,
    the first of which is the arrival time. Rows with a null `event_ms` are dropped, as are late rows, based on
    a watermark that is updated per row. `rule` combines two structs of the `values` columns, as in
    `reduce_in_order`. Each output row has `window_start_ms`, `value_count` and the result's fields.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: PathLike,
        *,
        order: Sequence[str],
        parse: Callable[[DataFrame], DataFrame],
        event_ms: Column,
        values: Sequence[Column | str],
        rule: ReduceFunction | ColumnFunction,
        associative: bool = False,
        windows: EventWindows = DEFAULT_WINDOWS,
    ):
        super().__init__(stream.sparkSession, folder, **asdict(windows))
        # Break ties by read order so that many duplicates of one row can still be split into blocks.
        self._order = [*order, READ_NO]
        self._rule = rule
        self._associative = associative
        self._definition = windows
        events_df = parse(stream).select(
            *order, event_ms.alias("event_ms"), F.struct(*values).alias("result")
        )
        result_type = events_df.schema["result"].dataType.toNullable()
        base_ddl = "window_start_ms bigint, value_count bigint"
        self.open_windows = self.state_table(
            "open_windows", f"{base_ddl}, result {result_type.simpleString()}"
        )
        self.windows = self.append_table(
            "windows", f"{base_ddl}, {result_type.toDDL()}"
        )
        self.route_in_order(
            "windows",
            events_df.dropna(subset="event_ms"),
            order[0],
            self._advance,
            BatchMaterializer(order[1:]),
        )

    def _advance(self, batch: MicroBatch) -> None:
        state_df = self.open_windows.read(before=batch.number).withColumnRenamed(
            "value_count", "held_count"
        )
        prev_max_event_ms = self.open_windows.note(before=batch.number).get("newest_ms")
        flagged_df = self._definition.mark_late(
            batch.rows, self._order, {"late": 0}, prev_max_event_ms
        )
        on_time_df, metrics = materialize_with_metrics(
            flagged_df.where(~F.col("late")), "on-time", newest_ms=F.max("event_ms")
        )
        max_event_ms = greatest_non_null(prev_max_event_ms, metrics["newest_ms"])

        # A stored partial result has null ordering columns, so it sorts before its window's new rows.
        values_df = on_time_df.unionByName(state_df, allowMissingColumns=True)
        reduced_df = reduce_in_order(
            values_df,
            ["window_start_ms"],
            self._order,
            "result",
            self._rule,
            self._associative,
        )
        value_count = F.col("value_count") + zero_if_null(F.col("held_count") - 1)
        windows_df = reduced_df.join(
            state_df.drop("result"), "window_start_ms", "left"
        ).withColumn("value_count", value_count)
        is_closed = self._definition.is_closed(F.lit(max_event_ms))
        closed_df = batch.close(
            windows_df, self.open_windows, lambda _: is_closed, newest_ms=max_event_ms
        )
        self.windows.append(
            closed_df.select("window_start_ms", "value_count", "result.*"), batch.number
        )


class KeyedRuleJob(StreamJob):
    """Runs a state machine over each key's rows, sorted by `order`, whose first column is the arrival time.

    The output of `machine` is appended to `results` with its key. `number_as` adds a 1-based sequence number
    per key. Once a key's state is cleared, only that counter is stored. Hot keys are split across tasks as
    described in `run_state_machine`, which works best if every counter in the state eventually resets.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: PathLike,
        *,
        keys: Sequence[str],
        order: Sequence[str],
        machine: StateMachine,
        number_as: str | None = None,
    ):
        super().__init__(stream.sparkSession, folder)
        self._keys = list(keys)
        self._order = [*order, READ_NO]
        self._machine = machine
        self._number_as = number_as
        self._columns = [*stream.columns, READ_NO]
        key_schema = stream.select(*keys).schema.toNullable().toDDL()
        self.states = self.upsert_table(
            "state/keys",
            f"{key_schema}, state {machine.state_type}, emitted bigint",
            keys,
        )
        sequence_fields = [f"{number_as} bigint"] if number_as else []
        self.results = self.append_table(
            "results", ", ".join([key_schema, *sequence_fields, machine.result_schema])
        )
        self.route_in_order(
            "results", stream, order[0], self._advance, BatchMaterializer(order[1:])
        )

    def _advance(self, batch: MicroBatch) -> None:
        state_df = self.states.lookup(
            batch.rows.select(*self._keys), before=batch.number
        )
        blocks_df = run_state_machine(
            batch.rows.select(self._columns),
            self._keys,
            self._order,
            self._machine,
            state_df,
        )
        # The row with the stored count has a null block, so it sorts first.
        counts_df = blocks_df.withColumn("emitted", F.size("results")).unionByName(
            state_df, allowMissingColumns=True
        )
        key_window = Window.partitionBy(*self._keys).orderBy(BLOCK)
        window_cols = {
            "emitted": F.sum("emitted").over(key_window),
            "is_last": F.lead(BLOCK).over(key_window).isNull(),
        }
        cumulative_df = materialize(counts_df.withColumns(window_cols), "rule-blocks")

        exploded_df = cumulative_df.select(
            "*", F.posexplode("results").alias("place", "result")
        )
        sequence_number = F.col("emitted") - F.size("results") + F.col("place") + 1
        sequence_cols = (
            [sequence_number.alias(self._number_as)] if self._number_as else []
        )
        self.results.append(
            exploded_df.select(*self._keys, *sequence_cols, "result.*"), batch.number
        )
        has_count = (F.col("emitted") > 0) & bool(self._number_as)
        self.states.upsert(
            cumulative_df.where("is_last"),
            batch.number,
            removed=F.isnull("state") & ~has_count,
        )
