"""Verify that streaming jobs match a single-pass run across micro-batch boundaries, stops, crashes and restarts."""

from collections.abc import Callable
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillwork.jobs.feed import CorrectedSumJob, EventTimeSumJob
from rillwork.jobs.index import SessionsToIndexJob, SharedIndexJob, TopicToIndexJob
from rillwork.jobs.logs import FolderIngestJob, LogWindowCountJob
from rillwork.jobs.pairs import CountAverageJob, CountTimeoutJob
from rillwork.jobs.sensors import LatestStateJob, PartitionWatermarkJob, SilenceAlertJob
from rillwork.jobs.sessions import EventTimeSessionsJob, SessionAggregateJob
from rillwork.jobs.text import RunningWordCountJob, WordCountTableJob
from rillwork.jobs.ticks import KeyedWindowSumJob, SlidingSumJob, SourceStatsJob
from rillwork.jobs.topic import ArchiveJob, DedupJob
from rillwork.operators.readings import MESSAGE_ORDER, readings, stronger_reading
from rillwork.reports.sessions import intensity_profile
from rillwork.reports.totals import rising_runs_state_machine, tick_median
from rillwork.schemas import SCHEMAS
from rillwork.sinks.index import FileBackedIndex
from rillwork.streaming.job import StreamJob
from rillwork.streaming.rules import EventTimeReduceJob, KeyedRuleJob, WindowRuleJob
from tests.hostile import generate_adversarial_tables
from tests.support import (
    FileStreamInput,
    assert_matches_sql,
    expected_sql,
    query,
    write_tables,
)


class RestartCase(NamedTuple):
    """A restart scenario. `plan` identifies the expected result; `ends` is True if it requires ending the input."""

    plan: str
    table: str
    build: Callable[[DataFrame, str], StreamJob]
    result: Callable[[StreamJob], DataFrame]
    ends: bool = False


def indexed_job_factory(job_class):
    return lambda stream, folder: job_class(
        stream, folder, FileBackedIndex(stream.sparkSession, f"{folder}/index")
    )


def minute_medians(stream, folder):
    schema = (
        "tick_key string, window_start_ms bigint, tick_count bigint, median_value int"
    )
    return WindowRuleJob(
        stream,
        folder,
        keys=["tick_key"],
        time="arrived_at",
        rule=tick_median,
        result_schema=schema,
        window_ms=60_000,
    )


def runs_of_pairs(stream, folder):
    pairs_df = stream.dropna()
    order_cols = ["arrived_at", "pair_id"]
    return KeyedRuleJob(
        pairs_df,
        folder,
        keys=["pair_key"],
        order=order_cols,
        machine=rising_runs_state_machine(),
        number_as="run_no",
    )


def strongest_readings(stream, folder):
    sent_ms = F.unix_millis("sent_at").alias("sent_ms")
    value_cols = ["user_id", "location", "intensity", sent_ms]
    return EventTimeReduceJob(
        stream,
        folder,
        order=MESSAGE_ORDER,
        parse=readings,
        event_ms=sent_ms,
        values=value_cols,
        rule=stronger_reading,
    )


def session_profiles(stream, folder):
    return SessionAggregateJob(
        stream, folder, aggregate=intensity_profile(), having=F.col("reading_count") > 1
    )


def counted_readings(job):
    return job.windows.read().withColumnRenamed("value_count", "reading_count")


def windows(job):
    return job.windows.read()


def documents(job):
    return job.index.read().selectExpr("*", "doc_source.data AS doc_data")


def distinct_messages(job):
    return job.messages.read().selectExpr("*", "unix_millis(arrived_at) AS arrived_ms")


make_partition_watermark_job = partial(PartitionWatermarkJob, partitions=[0, 1, 5])

CASES = [
    RestartCase(
        "keyed_state_rule_stream",
        "keyed_pairs",
        runs_of_pairs,
        lambda job: job.results.read(),
        ends=True,
    ),
    RestartCase(
        "event_time_reduce_stream",
        "topic_messages",
        strongest_readings,
        counted_readings,
        ends=True,
    ),
    RestartCase(
        "topic_partition_watermark_job",
        "topic_messages",
        make_partition_watermark_job,
        windows,
        ends=True,
    ),
    RestartCase(
        "session_aggregate_stream",
        "topic_messages",
        session_profiles,
        lambda job: job.sessions.read(),
        ends=True,
    ),
    RestartCase(
        "log_window_count_job", "log_lines", LogWindowCountJob, windows, ends=True
    ),
    RestartCase(
        "shared_index_job",
        "topic_messages",
        indexed_job_factory(SharedIndexJob),
        documents,
        ends=True,
    ),
    RestartCase(
        "feed_allowed_lateness",
        "feed_lines",
        CorrectedSumJob,
        lambda job: job.sums.read(),
        ends=True,
    ),
    RestartCase(
        "event_time_sum_job", "feed_lines", EventTimeSumJob, windows, ends=True
    ),
    RestartCase(
        "sensor_sessions_to_index_job",
        "topic_messages",
        indexed_job_factory(SessionsToIndexJob),
        documents,
        ends=True,
    ),
    RestartCase(
        "count_window_timeout", "keyed_pairs", CountTimeoutJob, windows, ends=True
    ),
    RestartCase("count_window_average_job", "keyed_pairs", CountAverageJob, windows),
    RestartCase(
        "count_window_pending_state",
        "keyed_pairs",
        CountAverageJob,
        CountAverageJob.export_pending,
    ),
    RestartCase(
        "word_count_running_stream",
        "text_lines",
        RunningWordCountJob,
        lambda job: job.updates.read(),
    ),
    RestartCase(
        "word_count_stream_upsert",
        "text_lines",
        WordCountTableJob,
        lambda job: job.counts.read(),
    ),
    RestartCase(
        "keyed_window_sum_job", "keyed_ticks", KeyedWindowSumJob, windows, ends=True
    ),
    RestartCase("tick_sliding_sum", "keyed_ticks", SlidingSumJob, windows, ends=True),
    RestartCase(
        "tick_median_stream", "keyed_ticks", minute_medians, windows, ends=True
    ),
    RestartCase(
        "custom_parallel_source",
        "keyed_ticks",
        SourceStatsJob,
        lambda job: job.accounts.read(),
    ),
    RestartCase(
        "log_folder_ingest", "log_lines", FolderIngestJob, FolderIngestJob.files
    ),
    RestartCase(
        "topic_to_index_job",
        "topic_messages",
        indexed_job_factory(TopicToIndexJob),
        documents,
    ),
    RestartCase(
        "topic_archive_tee", "topic_messages", ArchiveJob, ArchiveJob.daily_totals
    ),
    RestartCase("topic_dedup_stream", "topic_messages", DedupJob, distinct_messages),
    RestartCase(
        "sensor_event_time_sessions",
        "topic_messages",
        EventTimeSessionsJob,
        lambda job: job.sessions.read(),
    ),
    RestartCase(
        "sensor_latest_state",
        "topic_messages",
        LatestStateJob,
        lambda job: job.users.read(),
    ),
    RestartCase(
        "sensor_silence_alerts",
        "topic_messages",
        SilenceAlertJob,
        lambda job: job.alerts.read(),
    ),
]


def with_ties_reversed(table):
    """Return rows sorted by arrival time with ties reversed, plus two split indices inside large groups of ties."""
    columns = StructType.fromDDL(SCHEMAS[table]).names
    get_arrival_time = itemgetter(
        columns.index("found_at" if "found_at" in columns else "arrived_at")
    )
    rows = sorted(
        generate_adversarial_tables(seed=3)[table][::-1], key=get_arrival_time
    )
    times = list(map(get_arrival_time, rows))
    peak_times = (
        max(segment, key=times.count)
        for segment in (times[: len(times) // 3], times[len(times) // 2 :])
    )
    return rows, [
        times.index(timestamp) + times.count(timestamp) // 2 for timestamp in peak_times
    ]


def crash():
    raise RuntimeError("crashed after writing, before Spark saved its position")


@pytest.mark.side_by_side
@pytest.mark.parametrize("case", CASES, ids=lambda case: case.plan)
def test_result_matches_sql_after_restarts_and_crash(
    spark, tmp_path, tiny_blocks, case
):
    rows, (first_split, second_split) = with_ties_reversed(case.table)
    source = FileStreamInput(spark, tmp_path / "inbox", SCHEMAS[case.table])

    def create_job():
        return case.build(source.stream, str(tmp_path / "job"))

    source.deliver(rows[:first_split][::-1])
    create_job().catch_up()
    source.deliver(rows[first_split:second_split][::-1])
    with pytest.raises(StreamingQueryException, match="crashed after writing"):
        create_job().start(poll_ms=0, after_batch=crash).wait()
    source.deliver(rows[second_split:][::-1])
    job = create_job().finish() if case.ends else create_job().flush()

    tables = write_tables(tmp_path / "tables", {case.table: rows})
    sql = expected_sql(case.plan)
    assert_matches_sql(case.result(job).select(query(tables, sql).columns), tables, sql)
