"""Time-based train/test split of messages: train on earlier days and test on the latest day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.times import DAY_MS


def get_latest_day_start_ms(messages: DataFrame) -> int:
    """Return the start of the latest UTC arrival day in epoch milliseconds, or 0 if there are no messages."""
    (latest_ms,) = messages.agg(F.unix_millis(F.max("arrived_at"))).first()
    return (latest_ms or 0) // DAY_MS * DAY_MS


def split_by_latest_day(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into a training set (before the latest day) and a test set (the latest day)."""
    is_train = F.col("arrived_at") < F.timestamp_millis(
        F.lit(get_latest_day_start_ms(messages))
    )
    return messages.where(is_train), messages.where(~is_train)
