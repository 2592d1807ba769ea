"""Jobs that process a watched folder of `number word` log files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.numbers import zero_if_null
from rillwork.functions.text import is_hidden_path, format_window_count
from rillwork.functions.times import has_elapsed, is_ingestion_time_column
from rillwork.jobs.quarantine import (
    LOG_TRACE_COLUMNS,
    Quarantine,
    rejection_metrics,
    null_unless_rejected,
)
from rillwork.operators.basics import join_skew_aware
from rillwork.operators.parsing import parse_log
from rillwork.operators.sightings import deduplicate_file_reads
from rillwork.operators.windows import DEFAULT_WINDOW_MS, WindowFunction, with_window
from rillwork.paths import PathLike
from rillwork.schemas import LOG_SCHEMA
from rillwork.scratch import materialize
from rillwork.sinks.callbacks import BatchSink
from rillwork.sources.lines import watch_folder
from rillwork.streaming.deliveries import READ_NO, MicroBatch, BatchMaterializer
from rillwork.streaming.job import DEFAULT_POLL_MS, StreamJob
from rillwork.streaming.rules import WindowRuleJob

COUNT_SCHEMA = "word string, window_start_ms bigint, line_count bigint"


class _FileDeduplicator:
    """Deduplicates file reads across recorded polls by tracking paths. A watched folder already does this itself."""

    def __init__(self, job: StreamJob, lines: DataFrame):
        self._is_needed = not is_ingestion_time_column(lines, "found_at")
        self._files = job.upsert_table(
            "state/files", "file_path string, sighted_at timestamp", ["file_path"]
        )

    def only(self, batch: MicroBatch) -> MicroBatch:
        """Return the micro-batch without rows from files already seen in an earlier poll."""
        if batch.is_idle or not self._is_needed:
            return batch
        file_reads = batch.rows.select("file_path", "sighted_at")
        seen_files = self._files.lookup(
            file_reads.select("file_path"), before=batch.number
        )
        all_reads = file_reads.unionByName(
            seen_files.withColumnRenamed("sighted_at", "read_at"),
            allowMissingColumns=True,
        )
        first_seen_at = F.coalesce(F.min("read_at"), F.min("sighted_at")).alias(
            "sighted_at"
        )
        first_reads = materialize(
            all_reads.groupBy("file_path").agg(first_seen_at), "first-sightings"
        )
        self._files.upsert(first_reads, batch.number)
        deduplicated = join_skew_aware(
            batch.rows, first_reads, first_reads.columns, "left_semi"
        )
        return replace(batch, rows=deduplicated, fresh=deduplicated)


class LogWindowCountJob(StreamJob):
    """Counts lines per word in tumbling windows over `found_at`, or over processing time if `wall_clock`.

    Only the first read of each non-hidden file is counted. Closed windows are appended to `windows` and their
    formatted lines are sent to `sink`. If `strict`, a malformed line fails the job instead of being quarantined.
    Lines are read and parsed once, then pre-aggregated into counts per file and word.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: PathLike,
        *,
        window_ms: int = DEFAULT_WINDOW_MS,
        wall_clock: bool = False,
        strict: bool = False,
        sink: BatchSink | None = None,
    ):
        super().__init__(
            lines.sparkSession, folder, wall_clock=wall_clock, window_ms=window_ms
        )
        self._window_ms, self._sink = window_ms, sink or self.printed_lines("printed")
        self._sightings = _FileDeduplicator(self, lines)
        self.windows = self.append_table("windows", f"{COUNT_SCHEMA}, printed string")
        self.open_windows = self.state_table("open_windows", COUNT_SCHEMA)
        self.quarantine = Quarantine(self, lines, LOG_TRACE_COLUMNS, strict)
        words = (
            _parse_visible_files(lines)
            .drop("log_number")
            .withColumn("line_no", null_unless_rejected("line_no"))
        )
        materializer = BatchMaterializer(
            measures=rejection_metrics(), condense=_aggregate_duplicate_lines
        )
        self.route_in_order("counts", words, "found_at", self._advance, materializer)

    def _advance(self, batch: MicroBatch) -> None:
        state = self.open_windows.read(before=batch.number)
        new_counts = with_window(
            self.quarantine.admit(self._sightings.only(batch)),
            "found_at",
            self._window_ms,
        )
        partial_counts = new_counts.select(state.columns).union(state)
        counts = partial_counts.groupBy("word", "window_start_ms").agg(
            F.sum("line_count").alias("line_count")
        )
        is_closed = has_elapsed(
            F.lit(batch.clock_ms), "window_start_ms", self._window_ms
        )
        closed_windows = batch.close(counts, self.open_windows, lambda _: is_closed)
        output_line = format_window_count(
            "window_start_ms", self._window_ms, "line_count"
        )
        stored = self.windows.append(
            closed_windows.withColumn("printed", output_line), batch.number
        )
        if batch.number in self.windows.commits:
            self._sink(stored, batch.number)


class LogWindowRuleJob(WindowRuleJob):
    """A `WindowRuleJob` keyed by word, applied to the valid lines from the first read of each non-hidden file.

    `lines` are recorded polls or come from `watch_folder`. The rule receives `file_path`, `line_no`, `found_at`,
    `word` and `log_number`. Malformed lines are quarantined.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: PathLike,
        *,
        rule: WindowFunction,
        result_schema: str,
        window_ms: int = DEFAULT_WINDOW_MS,
        wall_clock: bool = False,
    ):
        super().__init__(
            _parse_visible_files(lines),
            folder,
            keys=["word"],
            time="found_at",
            rule=rule,
            result_schema=result_schema,
            window_ms=window_ms,
            wall_clock=wall_clock,
            intake=BatchMaterializer(measures=rejection_metrics()),
        )
        self._sightings = _FileDeduplicator(self, lines)
        self.quarantine = Quarantine(self, lines, LOG_TRACE_COLUMNS)

    def _advance(self, batch: MicroBatch) -> None:
        super()._advance(
            replace(batch, rows=self.quarantine.admit(self._sightings.only(batch)))
        )


def watch_and_count(
    spark: SparkSession,
    input_folder: PathLike,
    folder: PathLike,
    *,
    poll_ms: int = DEFAULT_POLL_MS,
    window_ms: int = DEFAULT_WINDOW_MS,
    strict: bool = False,
) -> LogWindowCountJob:
    """Start a processing-time word count over the text files that arrive under `input_folder`."""
    job = LogWindowCountJob(
        watch_folder(spark, input_folder),
        folder,
        window_ms=window_ms,
        wall_clock=True,
        strict=strict,
    )
    return job.start(poll_ms)


class FolderIngestJob(StreamJob):
    """Ingests a stream of folder polls into the raw table `lines`, keeping the first read of each non-hidden file.

    The `sightings` table tracks the paths seen so far. It prevents files from being loaded twice and
    records line counts so that ignored lines can be audited.
    """

    def __init__(self, polled_lines: DataFrame, folder: PathLike):
        super().__init__(polled_lines.sparkSession, folder)
        self.lines = self.append_table("lines", LOG_SCHEMA)
        self.sightings = self.upsert_table(
            "sightings",
            "file_path string, found_at timestamp, lines_seen bigint, lines_loaded bigint, bytes_loaded bigint",
            ["file_path", "found_at"],
            merge={"lines_seen": F.sum, "lines_loaded": F.sum, "bytes_loaded": F.sum},
        )
        self.route_in_order("lines", polled_lines, "found_at", self._load)

    def files(self) -> DataFrame:
        """Return ingestion statistics per file path, including loaded and ignored line counts."""
        is_hidden = is_hidden_path("file_path").alias("hidden")
        return (
            self.sightings.read()
            .groupBy("file_path", is_hidden)
            .agg(
                F.unix_millis(F.min("found_at")).alias("first_found_ms"),
                F.count("*").alias("sightings"),
                F.sum("lines_loaded").alias("lines_loaded"),
                F.sum("bytes_loaded").alias("bytes_loaded"),
                F.sum(F.col("lines_seen") - F.col("lines_loaded")).alias(
                    "lines_ignored"
                ),
            )
        )

    def _load(self, batch: MicroBatch) -> None:
        loaded = self.lines.append(
            deduplicate_file_reads(batch.rows, self.sightings.changes()), batch.number
        )
        line_sizes = loaded.select(
            "file_path", "found_at", F.octet_length("line_text").alias("size")
        )
        file_stats = (
            line_sizes.unionByName(
                batch.rows.select("file_path", "found_at"), allowMissingColumns=True
            )
            .groupBy("file_path", "found_at")
            .agg(
                F.count_if(F.isnull("size")).alias("lines_seen"),
                F.count("size").alias("lines_loaded"),
                zero_if_null(F.sum("size")).alias("bytes_loaded"),
            )
        )
        self.sightings.upsert(file_stats, batch.number)


def _parse_visible_files(lines: DataFrame) -> DataFrame:
    """Parse non-hidden files. `sighted_at` preserves the poll time, since wall-clock mode overwrites `found_at`."""
    visible = lines.where(~is_hidden_path("file_path")).select(
        *LOG_TRACE_COLUMNS, "found_at"
    )
    return parse_log(visible).withColumns(
        {
            "line_text": null_unless_rejected("line_text"),
            "sighted_at": F.col("found_at"),
        }
    )


def _aggregate_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Aggregate identical valid lines into one row with a `line_count`. Malformed lines remain separate rows."""
    keyed_lines = lines.withColumn(READ_NO, null_unless_rejected(READ_NO))
    return keyed_lines.groupBy(keyed_lines.columns).agg(
        F.count("*").alias("line_count")
    )
