"""Sink callbacks that take a micro-batch and its batch ID.

After a failure, the last micro-batch may be replayed with the same rows and batch ID.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rillwork.paths import PathLike
from rillwork.sinks.tables import LINE_SCHEMA, AppendTable

BatchSink = Callable[[DataFrame, int], object]


def line_sink(spark: SparkSession, path: PathLike, column: str) -> BatchSink:
    """Return an exactly-once sink that writes `column` as text, one line per row."""
    table = AppendTable(spark, path, LINE_SCHEMA, "text")
    return lambda batch_df, batch_id: table.append(
        batch_df.select(F.col(column).alias("value")), batch_id
    )


def row_sink(handler: Callable[[Row], None]) -> BatchSink:
    """Return an at-least-once sink that calls `handler` for each row on the executors."""
    return lambda batch_df, batch_id: batch_df.foreach(handler)


def print_sink(column: str) -> BatchSink:
    """Return a sink that prints each row's `column` to the log of the executor processing it."""

    def print_line(row: Row) -> None:
        # Tasks share the log, so emit the line and its newline in one write to avoid interleaving.
        print(f"{row[0]}\n", end="", flush=True)

    return lambda batch_df, batch_id: batch_df.select(column).foreach(print_line)


def tee(*sinks: BatchSink) -> BatchSink:
    """Return a sink that forwards every micro-batch to each of `sinks` in order."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for sink in sinks:
            sink(batch_df, batch_id)

    return write_batch
