"""Plans for the recorded polls of a watched folder of `number word` log files.

Each file is read as of the first poll that found it; later appends are ignored. Files and folders whose
names start with a dot or an underscore are hidden. Windows are based on `found_at`, the time of that poll.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.logs import FolderIngestJob, LogWindowCountJob, LogWindowRuleJob
from rillwork.jobs.quarantine import load_log
from rillwork.operators.sightings import parse_log_entries
from rillwork.operators.windows import process_windows
from rillwork.reports.logs import (
    label_with_profile,
    number_profile,
    top_words,
    detect_word_bursts,
)
from rillwork.scratch import resolve_output_folder
from rillwork.sources.tables import read_table, stream_table


def log_folder_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest each non-hidden file once, and report the loaded and ignored lines per path.

    One row per `file_path`. `lines_ignored` counts lines from hidden files and from files that were
    detected again, often because they were still being written when first found.
    """
    return (
        FolderIngestJob(
            stream_table(spark, tables, "log_lines"),
            resolve_output_folder(spark, output),
        )
        .catch_up()
        .files()
    )


def log_window_count_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count occurrences of each logged word per five-second window.

    One row per `word` and `window_start_ms`, with the formatted output line in `printed`.
    `jobs.logs.watch_and_count` runs the same job on a live folder.
    """
    job = LogWindowCountJob(
        stream_table(spark, tables, "log_lines"), resolve_output_folder(spark, output)
    )
    return job.finish(one_delivery=True).windows.read()


def live_log_window_count(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count logged words in processing time until the last window closes, then sum the counts per word.

    One row per `word`. `line_count` verifies that no lines were lost; the number of `windows` depends on
    when the job ran.
    """
    job = LogWindowCountJob(
        stream_table(spark, tables, "log_lines"),
        resolve_output_folder(spark, output),
        wall_clock=True,
    )
    counts_df = job.start(poll_ms=0).drain().windows.read()
    return counts_df.groupBy("word").agg(
        F.sum("line_count").alias("line_count"), F.count("*").alias("windows")
    )


def log_parse_quarantine(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each ingested log line with its parsed number and word or its quarantine reason.

    One row per `file_path` and `line_no`, read back from the `accepted` and `quarantine` outputs. `status`
    is `ok`, `too_few_fields` or `bad_number`.
    """
    load_result = load_log(
        read_table(spark, tables, "log_lines"), resolve_output_folder(spark, output)
    )
    return load_result.all_rows.select(
        "file_path", "line_no", "status", "log_number", "word"
    )


def log_top_words_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three most frequent words in each five-second window.

    One row per `window_start_ms` and rank (`place`). `window_lines` counts all lines in the window, to
    show the top words' share of the total.
    """
    return top_words(parse_log_entries(read_table(spark, tables, "log_lines")))


def log_word_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Detect minutes in which a word's frequency spikes relative to the previous hour.

    One row per `word` and `minute_start_ms` with at least ten lines and more than five times the previous
    hour's rate, which may indicate an incident.
    """
    return detect_word_bursts(parse_log_entries(read_table(spark, tables, "log_lines")))


def window_custom_process(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the median and distinct count of each word's numbers with a full-window function.

    One row per `word` and `window_start_ms`. Neither metric can be merged from partial aggregates, so
    this uses `process_windows`. Even-sized windows use the lower median.
    """
    entries_df = parse_log_entries(read_table(spark, tables, "log_lines"))
    return process_windows(entries_df, ["word"], "found_at", number_profile).drop(
        "window_end_ms"
    )


def live_window_rule_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Enrich each log line with the line count and median number of its word's processing-time window.

    One row per `file_path` and `line_no`, so that a line can be compared with the rest of its window. The
    metrics come from a user-defined rule, which receives all rows of a window once it has closed.
    """
    job = LogWindowRuleJob(
        stream_table(spark, tables, "log_lines"),
        resolve_output_folder(spark, output),
        rule=label_with_profile,
        result_schema="file_path string, line_no bigint, word string, log_number bigint, "
        "window_start_ms bigint, window_lines bigint, median_number bigint",
        wall_clock=True,
    )
    return job.start(poll_ms=0).drain().windows.read()
