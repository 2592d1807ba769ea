"""Plans for free text.

A *word* is a sequence of ASCII letters, digits and underscores in the lower-cased text. Lines are processed in
order of `arrived_at`, then `line_id`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import utc_day
from rillwork.jobs.text import (
    RunningWordCountJob,
    WordCountTableJob,
    echo_lines,
    write_word_count_updates,
)
from rillwork.operators.sketches import frequent_items
from rillwork.operators.words import word_counts, explode_words
from rillwork.scratch import resolve_output_folder
from rillwork.sources.tables import read_table, stream_table


def line_echo_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each line unchanged to the line sink, as an end-to-end smoke test of a deployment.

    Returns `line_id` and `printed` as read back from the sink. Null lines are dropped; empty lines are
    kept.
    """
    return echo_lines(
        spark,
        read_table(spark, tables, "text_lines"),
        resolve_output_folder(spark, output),
    )


def word_count_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute the running count at each occurrence of a word.

    One row per `line_id` and `word_no`. Every update is also written as a `(word,count)` text line, for
    consumers that read the counts as a changelog.
    """
    return write_word_count_updates(
        read_table(spark, tables, "text_lines"), resolve_output_folder(spark, output)
    )


def word_count_running_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute the running count at each occurrence of a word with a resumable streaming job.

    Produces the same rows as `word_count_job`, but supports unbounded input.
    """
    job = RunningWordCountJob(
        stream_table(spark, tables, "text_lines"), resolve_output_folder(spark, output)
    )
    return job.flush(one_delivery=True).updates.read()


def word_count_final(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the total count of each word in the documents.

    One row per `word`. Much cheaper than running counts, because words are partially aggregated before the
    shuffle.
    """
    return word_counts(read_table(spark, tables, "documents"), "text")


def word_count_stream_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain a word count table with streaming upserts.

    One row per `word`, with `word_count` and `last_seen_ms`. Each micro-batch upserts only the words
    it contains.
    """
    job = WordCountTableJob(
        stream_table(spark, tables, "text_lines"), resolve_output_folder(spark, output)
    )
    return job.catch_up().counts.read()


def approx_heavy_words(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy hitters (words with a daily frequency of at least 0.2%) using a fixed-size sketch per day.

    One row per `arrival_day` and `word`. The error in `estimated_count` is at most 0.1% of `day_words`, the
    day's exact total. Use this when the vocabulary is too large to count exactly.
    """
    lines = read_table(spark, tables, "text_lines").withColumn(
        "arrival_day", utc_day(F.unix_millis("arrived_at"))
    )
    occurrences = explode_words(lines, "line_text", "arrival_day")
    heavy_hitters = frequent_items(
        occurrences, ["arrival_day"], "word", share=0.002, error=0.001
    )
    return heavy_hitters.withColumnRenamed("row_count", "day_words")
