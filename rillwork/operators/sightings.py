"""Deduplicate the poll history of a watched directory so that each non-hidden file is read once.

A *sighting* is one file listed by one poll, identified by `file_path` and `found_at`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillwork.functions.numbers import integer_divide
from rillwork.functions.text import is_hidden_path
from rillwork.operators.parsing import accepted, parse_log
from rillwork.scratch import materialize

# Lines are joined to their sighting in pages of this size, so that a large file does not skew the join key.
PAGE_LINES = 100_000


def deduplicate_file_reads(
    lines: DataFrame, seen_files: DataFrame | None = None
) -> DataFrame:
    """Keep the lines of each non-hidden file's earliest sighting; `seen_files` lists sightings from before `lines`."""
    visible = lines.where(~is_hidden_path("file_path"))
    paged = visible.withColumn("_page", integer_divide("line_no", F.lit(PAGE_LINES)))
    pages = paged.select("file_path", "found_at", "_page").distinct()
    if seen_files is not None:
        previously_seen = seen_files.select("file_path", "found_at").join(
            pages, "file_path", "left_semi"
        )
        pages = pages.unionByName(previously_seen, allowMissingColumns=True)
    with_first_seen = pages.withColumn(
        "_first", F.min("found_at").over(Window.partitionBy("file_path"))
    )
    # Duplicates are rare. Materializing gives the planner their size, so lines are shuffled only if it rules out a broadcast.
    duplicates = materialize(
        with_first_seen.where(F.col("found_at") > F.col("_first")).drop("_first"),
        "repeated-sightings",
    )
    return paged.join(duplicates, duplicates.columns, "left_anti").select(
        *lines.columns
    )


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Deduplicate file reads and return the well-formed lines with `log_number` and `word`."""
    return accepted(parse_log(deduplicate_file_reads(lines)))
