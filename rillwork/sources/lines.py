"""Read lines of text from a list, a watched folder or a socket."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.text import is_hidden_path
from rillwork.functions.times import stamped_as_read
from rillwork.paths import PathLike, SharedPath

# Spark ignores files that are much older than the newest it has seen, such as logs restored from a backup.
MAX_FILE_AGE = "36500d"


def create_lines_df(spark: SparkSession, lines: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame in `TEXT_SCHEMA` from strings; `line_id` records the input order."""
    table = pa.table(
        {
            "line_id": pa.array(range(len(lines)), pa.int64()),
            "line_text": pa.array(lines, pa.string()),
        }
    )
    df = spark.createDataFrame(table)
    return df.select(
        "line_id", F.timestamp_millis("line_id").alias("arrived_at"), "line_text"
    )


def create_pairs_df(spark: SparkSession, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Create a DataFrame in `PAIR_SCHEMA` from (key, value) pairs; `pair_id` records the input order."""
    rows = [(pair_id, key, value) for pair_id, (key, value) in enumerate(pairs)]
    df = spark.createDataFrame(
        rows, "pair_id bigint, pair_key bigint, pair_value bigint"
    )
    return df.select(
        "pair_id",
        F.timestamp_millis("pair_id").alias("arrived_at"),
        "pair_key",
        "pair_value",
    )


def watch_folder(spark: SparkSession, path: PathLike) -> DataFrame:
    """Stream lines in `LOG_SCHEMA` from text files as they arrive under `path`.

    Each non-hidden file is read once, so move it in only when it is complete. `file_path` is relative
    to `path` and `found_at` is the time of the poll that discovered the file. Large files are read as
    parallel splits, so `line_no` is always null.
    """
    folder = SharedPath(spark, path)
    lines = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    ).text(str(folder))
    prefix_pattern = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{folder.depth()}}}/"
    encoded_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    log_lines = lines.select(
        F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_path"
        ),
        stamped_as_read("found_at"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line_text"),
    )
    return log_lines.where(~is_hidden_path("file_path"))


def read_feed_from_folder(
    spark: SparkSession, path: PathLike, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed from spooled text files as `line_id`, `arrived_at` and `line_text`.

    Files are ordered by modification time. `line_id` identifies the file split that one task reads,
    and the feed jobs preserve read order for lines with the same ID.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    split_id = F.struct(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    return _as_feed(reader.text(str(path)).withColumn("line_id", split_id))


def read_feed_from_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream a feed from a TCP server. A socket cannot be replayed, so lines may be lost on failure."""
    lines = (
        spark.readStream.format("socket")
        .options(host=host, port=port, numPartitions=1)
        .load()
    )
    return _as_feed(lines.withColumn("line_id", F.lit(0).cast("bigint")))


def _as_feed(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line_id", stamped_as_read("arrived_at"), F.col("value").alias("line_text")
    )
