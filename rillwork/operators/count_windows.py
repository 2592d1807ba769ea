"""Count-based tumbling windows per key.

Both operators can resume from `open_windows`, the state left by a previous call. Each open window
is added as an extra row that sorts before the key's new values, so resuming only needs a union
and is unaffected by key skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import integer_divide, zero_if_null
from rillwork.operators.ordered import (
    key_count,
    preceding_max,
    running_count,
    running_max,
    scan,
)


@dataclass(frozen=True)
class CountWindows:
    """Groups each key's values, ordered by (`time_ms`, `row_id`), into windows of `size` values."""

    keys: Sequence[str]
    time_ms: str
    row_id: str
    value: str
    size: int

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(
                f"a count window holds at least one value, not {self.size}"
            )

    def numbered(
        self, df: DataFrame, open_windows: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate each key's values into sequentially numbered windows.

        Returns the keys, a 1-based `window_no`, `value_count`, `value_sum`, the first value's timestamp
        and `is_last`. Only a key's last window can be incomplete. `open_windows` contains the keys,
        `value_count`, `value_sum`, the timestamp and `windows_done`, from which numbering resumes.
        """
        increment = F.col("value_count")
        if open_windows is not None:
            increment += zero_if_null("windows_done") * self.size
        count_exprs = {
            "_place": running_count(increment),
            "_last_place": key_count(increment),
        }
        indexed = scan(
            self._parts(df, open_windows), self.keys, self._order, count_exprs
        )
        window_no = integer_divide(F.col("_place") - 1, F.lit(self.size)) + 1
        return (
            indexed.where(F.col("value_count") > 0)
            .groupBy(*self.keys, window_no.alias("window_no"))
            .agg(
                F.sum("value_count").alias("value_count"),
                F.sum("value_sum").alias("value_sum"),
                F.min(self.time_ms).alias(self.time_ms),
                F.bool_or(F.col("_place") == F.col("_last_place")).alias("is_last"),
            )
        )

    def with_timeout(
        self, df: DataFrame, idle_timeout_ms: int, open_windows: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate into count windows that close early after a gap longer than `idle_timeout_ms`.

        Returns the keys, the first value's ID, the last value's timestamp, `value_count` and `value_sum`;
        `open_windows` has the same columns.
        """
        is_session_start = F.coalesce(
            F.col(self.time_ms) - F.col("_previous_ms") > idle_timeout_ms, F.lit(True)
        )
        indexed = scan(
            self._parts(df, open_windows),
            self.keys,
            self._order,
            {
                "_place": running_count("value_count"),
                "_previous_ms": preceding_max(self.time_ms),
            },
            {
                "_before_burst": running_max(
                    F.when(is_session_start, F.col("_place") - F.col("value_count"))
                )
            },
        )
        window_in_session = integer_divide(
            F.col("_place") - F.col("_before_burst") - 1, F.lit(self.size)
        )
        return (
            indexed.groupBy(
                *self.keys, "_before_burst", window_in_session.alias("_window")
            )
            .agg(
                F.min_by(self.row_id, "_place").alias(self.row_id),
                F.max(self.time_ms).alias(self.time_ms),
                F.sum("value_count").alias("value_count"),
                F.sum("value_sum").alias("value_sum"),
            )
            .drop("_before_burst", "_window")
        )

    @property
    def _order(self) -> list[str]:
        return ["_is_new", self.time_ms, self.row_id]

    def _parts(self, df: DataFrame, open_windows: DataFrame | None) -> DataFrame:
        partials = df.select(
            *self.keys,
            self.time_ms,
            self.row_id,
            F.lit(1).alias("value_count"),
            F.col(self.value).alias("value_sum"),
            F.lit(True).alias("_is_new"),
        )
        if open_windows is None:
            return partials
        return partials.unionByName(
            open_windows.withColumn("_is_new", F.lit(False)), allowMissingColumns=True
        )
