"""Sparse bitmaps of topic offsets, with one row per partition and 64-offset word. Offsets need not be contiguous."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import zero_if_null
from rillwork.operators.basics import join_skew_aware

BITMAP_KEYS = ["topic_partition", "word_no"]
BITMAP_SCHEMA = "topic_partition bigint, word_no bigint, bits bigint"


def encode_offset_bitmap(messages: DataFrame) -> DataFrame:
    """Return one `BITMAP_SCHEMA` row per message, with only the bit for its offset set."""
    return _with_offset_bit(messages).select(*BITMAP_KEYS, F.col("bit").alias("bits"))


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge bitmap rows into one row per partition and word using bitwise OR."""
    return bitmaps.groupBy(*BITMAP_KEYS).agg(F.bit_or("bits").alias("bits"))


def filter_unseen_offsets(messages: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Return the messages whose offsets are not set in `bitmap`."""
    joined = join_skew_aware(_with_offset_bit(messages), bitmap, BITMAP_KEYS, "left")
    return joined.where(zero_if_null("bits").bitwiseAND(F.col("bit")) == 0).select(
        messages.columns
    )


def _with_offset_bit(messages: DataFrame) -> DataFrame:
    bit_index = F.col("topic_offset").bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    return messages.withColumns(
        {"word_no": F.shiftright("topic_offset", 6), "bit": bit_mask}
    )
