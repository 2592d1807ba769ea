"""Total word counts, and running word counts with one update per occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.text import words
from rillwork.operators.basics import repartition_if_few_splits
from rillwork.operators.ordered import sample_boundary_candidates, running_count, scan


def explode_words(lines: DataFrame, text_col: str, *keep_cols: str) -> DataFrame:
    """Explode `text_col` into one row per word, with `keep_cols`, the 1-based `word_no`, and `word`."""
    exploded = lines.select(
        *keep_cols, F.posexplode(words(text_col)).alias("word_no", "word")
    )
    return exploded.withColumn("word_no", F.col("word_no") + 1)


def word_counts(lines: DataFrame, text_col: str) -> DataFrame:
    """Return each distinct `word` with its `word_count`."""
    texts = (
        lines.select(text_col)
        if lines.isStreaming
        else repartition_if_few_splits(lines.select(text_col))
    )
    return (
        texts.select(F.explode(words(text_col)).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("word_count"))
    )


def running_word_counts(
    lines: DataFrame,
    text_col: str,
    order_by: Sequence[str],
    initial_counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per occurrence with `running_count`, the word's cumulative count in `order_by` order.

    `initial_counts` holds counts to resume from, as returned by `word_counts`. The `order_by` columns must be non-null.
    """
    increments = explode_words(lines, text_col, *order_by).withColumn(
        "word_count", F.lit(1)
    )
    if initial_counts is not None:
        # Initial counts have null sort columns, so they sort first; a join would be skewed on common words.
        increments = increments.unionByName(initial_counts, allowMissingColumns=True)
    sample = explode_words(sample_boundary_candidates(lines), text_col, *order_by)
    counted = scan(
        increments,
        ["word"],
        [*order_by, "word_no"],
        {"running_count": running_count("word_count")},
        sample=sample,
    )
    return counted.where(F.col("word_no").isNotNull()).drop("word_count")
