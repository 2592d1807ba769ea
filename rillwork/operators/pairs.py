"""Key-value pair and count window operators shared by the streaming jobs and batch reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import integer_divide
from rillwork.functions.text import format_tuple
from rillwork.operators.count_windows import CountWindows


def filter_complete_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs with a non-null key and value, and add `arrived_ms`."""
    complete = pairs.where(F.isnotnull("pair_key") & F.isnotnull("pair_value"))
    return complete.withColumn("arrived_ms", F.unix_millis("arrived_at"))


def pair_windows(size: int) -> CountWindows:
    """Define count windows of `size` consecutive values per key. The pairs must have `arrived_ms`."""
    return CountWindows(["pair_key"], "arrived_ms", "pair_id", "pair_value", size)


def window_average() -> dict[str, Column]:
    """Return columns for a count window's truncated `average` and for `printed`, formatted as `(count,average)`."""
    average = integer_divide("value_sum", "value_count")
    return {"average": average, "printed": format_tuple("value_count", average)}
