"""Log analysis reports. Each function takes log entries with `found_at`, `word` and `log_number` columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillwork.functions.numbers import zero_if_null
from rillwork.functions.times import HOUR_MS, MINUTE_MS
from rillwork.operators.basics import join_skew_aware
from rillwork.operators.medians import lower_medians, value_counts
from rillwork.operators.windows import DEFAULT_WINDOW_MS, aggregate_windows
from rillwork.scratch import materialize


def top_words(
    entries: DataFrame, top_n: int = 3, window_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """Return the `top_n` most frequent words per window, breaking ties in code point order."""
    counts = aggregate_windows(
        entries, ["word"], "found_at", {"line_count": F.count("*")}, window_ms
    )
    counts = materialize(counts, "window-word-counts")
    # When the rank is the only window function, Spark applies the top-N limit in each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("window_start_ms").orderBy(F.desc("line_count"), "word")
    )
    top_counts = counts.withColumn("place", rank).where(F.col("place") <= top_n)
    totals = counts.groupBy("window_start_ms").agg(
        F.sum("line_count").alias("window_lines")
    )
    ranked = top_counts.join(totals, "window_start_ms")
    return ranked.select(
        "window_start_ms", "place", "word", "line_count", "window_lines"
    )


def detect_word_bursts(
    entries: DataFrame, min_lines: int = 10, rate_factor: int = 5
) -> DataFrame:
    """Find minutes where a word has at least `min_lines` lines and exceeds `rate_factor` times its prior-hour rate."""
    minute_counts = aggregate_windows(
        entries, ["word"], "found_at", {"line_count": F.count("*")}, MINUTE_MS
    )
    # Aggregation leaves at most one row per word and minute, which limits skew from frequent words.
    previous_hour = (
        Window.partitionBy("word")
        .orderBy("window_start_ms")
        .rangeBetween(-HOUR_MS, -MINUTE_MS)
    )
    rates = minute_counts.withColumn(
        "previous_hour_count", zero_if_null(F.sum("line_count").over(previous_hour))
    )
    hourly_rate = F.col("line_count") * (HOUR_MS // MINUTE_MS)
    is_burst = (F.col("line_count") >= min_lines) & (
        hourly_rate > rate_factor * F.col("previous_hour_count")
    )
    return rates.where(is_burst).withColumnRenamed("window_start_ms", "minute_start_ms")


def number_profile(entries: DataFrame, group: list[str]) -> DataFrame:
    """Compute the count, distinct count and lower median of `log_number` per group. For use with `process_windows`."""
    return lower_medians(
        value_counts(entries, group, "log_number"), group, "log_number"
    ).select(
        *group,
        F.col("row_count").alias("line_count"),
        F.col("distinct_values").alias("distinct_numbers"),
        F.col("median").alias("median_number"),
    )


def label_with_profile(entries: DataFrame, group: list[str]) -> DataFrame:
    """Enrich each entry with its window's `window_lines` and `median_number`. For use as a full-window function."""
    profiles = number_profile(entries, group).withColumnRenamed(
        "line_count", "window_lines"
    )
    return join_skew_aware(entries, profiles, group)
