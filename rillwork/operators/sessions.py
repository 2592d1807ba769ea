"""Gap-based sessionization.

Rows of a key belong to one session while consecutive timestamps differ by at most the gap. Rows in
the same gap-sized time bucket always do, so they are pre-aggregated into one *partial session*.
That step combines map-side and spreads a skewed key across its time buckets. Only the partial sessions
are then sorted per key, and their number depends on the time range rather than the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.functions.times import window_start
from rillwork.operators.aggregates import Aggregate, alias_columns
from rillwork.operators.ordered import split_by_key_skew
from rillwork.session import parallelism


@dataclass(frozen=True)
class SessionWindows:
    """A session definition. Partial and merged sessions have the keys, `start_ms`, `last_ms` and the aggregate columns."""

    keys: Sequence[str]
    gap_ms: int
    aggregate: Aggregate = field(default_factory=Aggregate)

    def of(
        self, df: DataFrame, time_ms: str, sample: DataFrame | None = None
    ) -> DataFrame:
        """Sessionize `df` and return the finalized sessions.

        Partial sessions are shuffled twice, by time bucket and by key. Given a `sample` for `split_by_key_skew`, this
        applies only to skewed keys. Rows of other keys are shuffled once and aggregated directly into full sessions.
        """
        if sample is None:
            return self.finish(self.merge(self.pieces(df, time_ms)))
        non_skewed, skewed = split_by_key_skew(
            df, self.keys, window_start(time_ms, self.gap_ms), sample
        )
        # A task may buffer these rows twice, sorted by time and by session, so double the partition count.
        partitioned = non_skewed.repartition(
            2 * parallelism(df.sparkSession), *self.keys
        )
        sessions = (
            self.label(partitioned, start_ms=time_ms, last_ms=time_ms)
            .groupBy(*self.keys, F.col("session_ms").alias("start_ms"))
            .agg(
                F.max(time_ms).alias("last_ms"),
                *alias_columns(self.aggregate.summarise)
            )
        )
        return self.finish(
            sessions.unionByName(self.merge(self.pieces(skewed, time_ms)))
        )

    def pieces(self, df: DataFrame, time_ms: str, *extra_keys: Column) -> DataFrame:
        """Pre-aggregate rows into partial sessions, grouped by key, time bucket and `extra_keys`."""
        time_bucket = window_start(time_ms, self.gap_ms).alias("_slice")
        return (
            df.groupBy(*self.keys, time_bucket, *extra_keys)
            .agg(
                F.min(time_ms).alias("start_ms"),
                F.max(time_ms).alias("last_ms"),
                *alias_columns(self.aggregate.summarise)
            )
            .drop("_slice")
        )

    def label(
        self,
        partial_sessions: DataFrame,
        start_ms: str = "start_ms",
        last_ms: str = "last_ms",
    ) -> DataFrame:
        """Add `session_ms`, the start of the session that each row belongs to. Partial sessions may overlap."""
        key_window = Window.partitionBy(*self.keys).orderBy(start_ms)
        preceding_max_ms = F.max(last_ms).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.coalesce(
            F.col(start_ms) - preceding_max_ms > self.gap_ms, F.lit(True)
        )
        cumulative_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        with_session_starts = partial_sessions.withColumn(
            "session_ms", F.when(is_new_session, F.col(start_ms))
        )
        return with_session_starts.withColumn(
            "session_ms", F.max("session_ms").over(cumulative_window)
        )

    def merge(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions into sessions. Each result is a valid partial session, so it can be merged again."""
        return (
            self.label(partial_sessions)
            .groupBy(*self.keys, F.col("session_ms").alias("start_ms"))
            .agg(
                F.max("last_ms").alias("last_ms"), *alias_columns(self.aggregate.merge)
            )
        )

    def merge_all(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge each key's partial sessions into one session, regardless of the gaps between them."""
        bounds = {"start_ms": F.min("start_ms"), "last_ms": F.max("last_ms")}
        return partial_sessions.groupBy(*self.keys).agg(
            *alias_columns(bounds), *alias_columns(self.aggregate.merge)
        )

    def finish(self, sessions: DataFrame) -> DataFrame:
        """Add `end_ms` (`last_ms` plus the gap) and the aggregate's derived columns."""
        return sessions.withColumns(
            {"end_ms": F.col("last_ms") + self.gap_ms, **self.aggregate.finish}
        )
