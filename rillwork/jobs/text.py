"""Text-processing jobs: an echo job for smoke-testing a deployment, and word counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.text import format_tuple
from rillwork.operators.words import running_word_counts, explode_words
from rillwork.paths import PathLike
from rillwork.scratch import materialize
from rillwork.sinks.callbacks import BatchSink
from rillwork.sinks.tables import LINE_SCHEMA, SnapshotTable
from rillwork.sources.lines import create_lines_df
from rillwork.streaming.deliveries import MicroBatch, BatchMaterializer
from rillwork.streaming.job import StreamJob

LINE_ORDER_COLUMNS = ("arrived_at", "line_id")


def echo_lines(
    spark: SparkSession, lines: DataFrame | Sequence[str | None], folder: PathLike
) -> DataFrame:
    """Write a DataFrame or a list of strings unchanged to `folder`/lines and return the stored rows.

    The output is JSON Lines, which preserves empty strings and line breaks. Nulls are dropped.
    """
    lines_df = lines if isinstance(lines, DataFrame) else create_lines_df(spark, lines)
    output = lines_df.select("line_id", F.col("line_text").alias("printed")).dropna(
        subset="printed"
    )
    return SnapshotTable(
        spark, f"{folder}/lines", "line_id bigint, printed string", "json"
    ).replace_if_changed(output)


def write_word_count_updates(lines: DataFrame, folder: PathLike) -> DataFrame:
    """Write a `(word,count)` line per occurrence to `folder`/printed and return the updates as a DataFrame."""
    running_counts = running_word_counts(lines, "line_text", LINE_ORDER_COLUMNS)
    updates = materialize(
        running_counts.select("line_id", "word_no", "word", "running_count"),
        "word-updates",
    )
    output = updates.select(format_tuple("word", "running_count").alias("value"))
    SnapshotTable(
        lines.sparkSession, f"{folder}/printed", LINE_SCHEMA, "text"
    ).replace_if_changed(output)
    return updates


class RunningWordCountJob(StreamJob):
    """Emits a running count for every occurrence of a word, unlike Spark's update mode, which emits one per batch."""

    def __init__(
        self, lines: DataFrame, folder: PathLike, *, sink: BatchSink | None = None
    ):
        super().__init__(lines.sparkSession, folder)
        self.updates = self.append_table(
            "updates", "line_id bigint, word_no int, word string, running_count bigint"
        )
        self._counts = self.upsert_table(
            "state/counts", "word string, word_count bigint", ["word"]
        )
        self._sink = sink or self.printed_lines("printed")
        texts = lines.select(*LINE_ORDER_COLUMNS, "line_text")
        self.route_in_order(
            "updates", texts, "arrived_at", self._count, BatchMaterializer(["line_id"])
        )

    def _count(self, batch: MicroBatch) -> None:
        prev_counts = self._counts.lookup(
            explode_words(batch.rows, "line_text").select("word"), batch.number
        )
        running_counts = running_word_counts(
            batch.rows, "line_text", LINE_ORDER_COLUMNS, prev_counts
        )
        updates = self.updates.append(running_counts, batch.number)
        self._counts.upsert(
            updates.groupBy("word").agg(F.max("running_count").alias("word_count")),
            batch.number,
        )
        self._sink(
            updates.withColumn("printed", format_tuple("word", "running_count")),
            batch.number,
        )


class WordCountTableJob(StreamJob):
    """Upserts word counts into `counts`. Lines may arrive in any order; only the words they contain are updated."""

    def __init__(self, lines: DataFrame, folder: PathLike):
        super().__init__(lines.sparkSession, folder)
        self.counts = self.upsert_table(
            "counts", "word string, word_count bigint, last_seen_ms bigint", ["word"]
        )
        word_counts = (
            explode_words(lines, "line_text", "arrived_at")
            .groupBy("word")
            .agg(
                F.count("*").alias("word_count"),
                F.unix_millis(F.max("arrived_at")).alias("last_seen_ms"),
            )
        )
        self.route_updates(word_counts, self.counts)
