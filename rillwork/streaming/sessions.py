"""Streaming sessionization, with partial aggregates for open sessions stored in a state table."""

from pyspark.sql import DataFrame

from rillwork.operators.sessions import SessionWindows
from rillwork.sinks.tables import SnapshotTable
from rillwork.streaming.deliveries import MicroBatch


def close_sessions(
    windows: SessionWindows,
    df: DataFrame,
    batch: MicroBatch,
    state: SnapshotTable,
    wall_clock: bool,
) -> DataFrame:
    """Merge `df` into the open sessions in `state` by `arrived_ms`, and return the sessions that have closed.

    In wall-clock mode, a row is only known to have arrived since the previous micro-batch. A key in this batch
    therefore extends its session regardless of the time elapsed; only a batch without the key proves inactivity.
    """
    partials_df = windows.pieces(df, "arrived_ms").unionByName(
        state.read(before=batch.number)
    )
    merged_df = (
        windows.merge_all(partials_df) if wall_clock else windows.merge(partials_df)
    )
    closed_df = batch.close(
        merged_df,
        state,
        lambda stored: stored["last_ms"] + windows.gap_ms < batch.clock_ms,
    )
    return windows.finish(closed_df)
