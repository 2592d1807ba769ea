"""Ordering, delivery delay and window aggregates for the `epoch_millis,value` feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import saturating_difference
from rillwork.operators.parsing import accepted, parse_feed

FEED_ORDER = ("arrived_at", "line_id")


def valid_lines(lines: DataFrame) -> DataFrame:
    """Parse the feed and return the valid lines with `event_ms`, `value_text` and `value_number`."""
    return accepted(parse_feed(lines))


def delivery_delay() -> Column:
    """Return arrival time minus event time in milliseconds; negative if the sender's clock is ahead."""
    return saturating_difference(F.unix_millis("arrived_at"), F.col("event_ms"))


def window_aggregates() -> dict[str, Column]:
    """Return the aggregates published for each window of valid lines."""
    return {"line_count": F.count("*"), "total": F.sum("value_number")}
