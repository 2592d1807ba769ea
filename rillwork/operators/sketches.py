"""Mergeable, bounded-size sketches for quantiles, frequent items and set membership."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A KLL sketch of this size has a rank error of at most about 0.15%, and stores 64-bit values exactly.
QUANTILE_SKETCH_SIZE = 2048
# The frequent-items sketch overcounts by at most this factor times the row count, divided by the number of counters.
FREQUENT_ITEMS_ERROR_FACTOR = 3.5
# Five IDs per 64-bit word, with five bits each, give a false positive rate of about 1%.
IDS_PER_WORD = 5
BITS_PER_ID = 5


def quantile_sketch(value: Column | str) -> Column:
    """Aggregate a bigint column into a KLL sketch for `quantiles`."""
    return F.kll_sketch_agg_bigint(value, QUANTILE_SKETCH_SIZE)


def quantiles(sketch_col: str, ranks: Mapping[str, float]) -> list[Column]:
    """Return one quantile column per named rank. Each estimate is one of the sketch's input values."""
    return [
        F.kll_sketch_get_quantile_bigint(sketch_col, F.lit(rank)).alias(name)
        for name, rank in ranks.items()
    ]


def frequent_items(
    df: DataFrame, keys: Sequence[str], item_col: str, share: float, error: float
) -> DataFrame:
    """Return the items in at least `share` of each key's rows: `item_col`, `estimated_count` and the exact `row_count`.

    There are no false negatives, no item below `share - error` is reported, and each estimate is off by
    at most `error` times the row count.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and smaller than the share")
    num_counters = math.ceil(2 * FREQUENT_ITEMS_ERROR_FACTOR / error)
    min_share = share - error / 2
    top_k = F.call_function(
        "approx_top_k",
        F.col(item_col),
        F.lit(math.ceil(1 / (share - error))),
        F.lit(num_counters),
    )
    sketched = df.groupBy(*keys).agg(
        top_k.alias("_top"), F.count("*").alias("row_count")
    )
    estimates = sketched.select(
        *keys, F.inline("_top").alias(item_col, "estimated_count"), "row_count"
    )
    return estimates.where(F.col("estimated_count") >= min_share * F.col("row_count"))


def bloom_filter_word_count(id_count: int) -> int:
    """Return the number of 64-bit words that a Bloom filter needs for `id_count` IDs."""
    return max(1, math.ceil(id_count / IDS_PER_WORD))


def build_bloom_filter(df: DataFrame, item_col: str, num_words: int) -> DataFrame:
    """Build a blocked Bloom filter as a DataFrame of `word_no` and `bits`.

    All bits of an item are in one word, so the filter is built by an aggregation and probed by an
    equi-join, and does not have to fit on a single node.
    """
    return df.groupBy(_word_index(item_col, num_words).alias("word_no")).agg(
        F.bit_or(_bit_mask(item_col)).alias("bits")
    )


def probe_bloom_filter(
    df: DataFrame, item_col: str, bloom: DataFrame, num_words: int, output_col: str
) -> DataFrame:
    """Add the boolean `output_col`, which is false if the item is definitely not in the filter."""
    joined = df.join(
        bloom, _word_index(item_col, num_words) == bloom["word_no"], "left"
    )
    all_bits_set = F.bitwise_not(bloom["bits"]).bitwiseAND(_bit_mask(item_col)) == 0
    return joined.select(
        df["*"], F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
    )


def _word_index(item_col: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(item_col), F.lit(num_words))


def _bit_mask(item_col: str) -> Column:
    """Build the item's bit mask, using consecutive six-bit fields of a second hash as bit positions."""
    digest = F.xxhash64(F.xxhash64(item_col))
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftrightunsigned(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_ID)
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in positions),
    )
