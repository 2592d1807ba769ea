"""Time helpers that use epoch milliseconds to keep results independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import as_column, integer_divide, saturating_difference

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_INGESTION_TIME_KEY = "stamped_as_read"


def stamped_as_read(column_name: str) -> Column:
    """Return the micro-batch start time, tagged as ingestion time, for sources with no arrival timestamp."""
    return F.current_timestamp().alias(
        column_name, metadata={_INGESTION_TIME_KEY: True}
    )


def is_ingestion_time_column(stream_df: DataFrame, column_name: str) -> bool:
    """Check whether a column comes from `stamped_as_read`. If so, no timestamp appears in two micro-batches."""
    return stream_df.schema[column_name].metadata.get(_INGESTION_TIME_KEY, False)


def window_start(time_ms: Column | str, window_ms: int) -> Column:
    """Return the start of the epoch-aligned window containing `time_ms`, including for times before 1970."""
    if window_ms < 1:
        raise ValueError(f"a window lasts at least 1 ms, not {window_ms}")
    time_ms = as_column(time_ms)
    return saturating_difference(time_ms, F.pmod(time_ms, F.lit(window_ms)))


def utc_day(time_ms: Column | str) -> Column:
    """Return the UTC date of `time_ms`."""
    return F.date_from_unix_date(
        integer_divide(window_start(time_ms, DAY_MS), F.lit(DAY_MS)).cast("int")
    )


def has_elapsed(
    clock_ms: Column | str, start_ms: Column | str, duration_ms: int
) -> Column:
    """Check whether `clock_ms` has reached `start_ms + duration_ms`. Return false for a null clock or on overflow."""
    return F.coalesce(
        F.try_add(start_ms, F.lit(duration_ms)) <= as_column(clock_ms), F.lit(False)
    )
