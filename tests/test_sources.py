"""Tests for folder, topic, generator and custom sources. No external services are required."""

import os
import time

import pytest
from pyspark.sql import functions as F

from rillwork.jobs.feed import EventTimeSumJob
from rillwork.jobs.logs import watch_and_count
from rillwork.jobs.ticks import KeyedWindowSumJob, SourceStatsJob
from rillwork.jobs.topic import ConsumeJob
from rillwork.operators.parsing import parse_feed
from rillwork.reports.totals import running_pair_totals
from rillwork.schemas import MESSAGE_SCHEMA, TICK_SCHEMA
from rillwork.sources.generators import (
    batch_counter,
    generate_feed,
    generate_ticks,
    streaming_counter,
)
from rillwork.sources.lines import read_feed_from_folder, create_pairs_df
from rillwork.sources.parallel import ReplaySource, read_parallel_stream
from rillwork.sources.topics import Subscription, to_broker_messages
from tests.support import FileStreamInput, frame, messages, to_sorted_rows, text_lines

pytestmark = pytest.mark.side_by_side


def run_until(job, condition, timeout_seconds=180):
    deadline = time.monotonic() + timeout_seconds
    job.wait(until=lambda: condition() or time.monotonic() > deadline)
    assert condition()


def test_folder_watcher_reads_visible_files_once_and_closes_windows_on_processing_time(
    spark, tmp_path
):
    input_dir = tmp_path / "_above" / "my logs"

    def add_files(files):
        for name, text in files.items():
            (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (input_dir / name).write_text(text)

    def run_until_line_count(min_lines):
        job = watch_and_count(
            spark, input_dir, tmp_path / "job", poll_ms=200, window_ms=1000
        )
        output_dir = tmp_path / "job/printed"
        run_until(
            job,
            lambda: sum(int(line.split()[-1]) for line in text_lines(output_dir))
            >= min_lines,
        )
        return job

    add_files(
        {
            "a.log": "1 up\n",
            "x y/b+c%.log": "2 up\nbroken\n",
            ".tmp/c.log": "3 up\n",
            "_d=1.log": "4 up\n",
        }
    )
    run_until_line_count(2)
    add_files({"a.log": "1 up\n5 up\n", "e.log": "6 down\n"})
    job = run_until_line_count(3)

    assert to_sorted_rows(job.windows.read().groupBy("word").sum("line_count")) == [
        ("down", 1),
        ("up", 2),
    ]
    assert to_sorted_rows(job.quarantine.read(), "file_path", "line_text") == [
        ("x y/b+c%.log", "broken")
    ]


def test_spooled_feed_files_are_processed_in_modification_time_order(spark, tmp_path):
    spool_dir = tmp_path / "spool"
    spool_dir.mkdir()
    for mtime, (name, text) in enumerate(
        {"z": "1000,1\n6000,2\n2000,40\n", "a": "3000,80\nbroken\n"}.items(), 1
    ):
        (spool_dir / name).write_text(text)
        os.utime(spool_dir / name, (mtime, mtime))
    job = EventTimeSumJob(
        read_feed_from_folder(spark, spool_dir), tmp_path / "job"
    ).finish()
    assert to_sorted_rows(job.windows.read(), "window_start_ms", "total") == [
        (0, 1),
        (5000, 2),
    ]
    assert to_sorted_rows(job.quarantine.read(), "line_text") == [("broken",)]


@pytest.mark.parametrize(
    ("start", "first_offset"), [("earliest", 0), (10, 1), ("latest", 2)]
)
def test_consumer_group_uses_starting_position_and_resumes_from_checkpoint(
    spark, tmp_path, start, first_offset
):
    source = FileStreamInput(
        spark,
        tmp_path / "readings.parquet",
        MESSAGE_SCHEMA,
        messages((10, "m0"), (11, "m1")),
    )
    subscription = Subscription("readings", "audit/eu", start, tables=str(tmp_path))
    ConsumeJob(spark, subscription, tmp_path / "jobs").catch_up()
    source.deliver(messages((12, "m2"), first_offset=2))
    consumed_df = (
        ConsumeJob(spark, subscription, tmp_path / "jobs").catch_up().messages.read()
    )
    assert to_sorted_rows(consumed_df, "payload") == [
        (f"m{offset}",) for offset in range(first_offset, 3)
    ]


def test_checkpoint_takes_precedence_over_starting_from_latest(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path / "readings.parquet", MESSAGE_SCHEMA)
    for offset, start in enumerate(["earliest", "latest"]):
        source.deliver(messages((offset, start), first_offset=offset))
        job = ConsumeJob(
            spark,
            Subscription("readings", "audit", start, tables=str(tmp_path)),
            tmp_path / "jobs",
        )
        job.catch_up()
    assert to_sorted_rows(job.messages.read(), "payload") == [
        ("earliest",),
        ("latest",),
    ]


def test_broker_options_and_record_decoding(spark):
    assert Subscription(
        "readings", "audit", servers="broker.invalid:9092"
    ).broker_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "readings",
        "groupIdPrefix": "audit",
        "startingOffsets": "latest",
    }
    rate_limited = Subscription(
        "readings",
        "audit",
        99,
        "broker.invalid:9092",
        options={"maxOffsetsPerTrigger": "5"},
    )
    assert rate_limited.broker_options().items() >= {
        ("startingTimestamp", "100"),
        ("maxOffsetsPerTrigger", "5"),
    }
    with pytest.raises(ValueError, match="either servers or tables"):
        Subscription("readings", "audit")

    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    decoded_df = to_broker_messages(
        frame(spark, schema, [(None, "1,café,6".encode(), 2, 9, 0)])
    )
    assert decoded_df.dtypes == frame(spark, MESSAGE_SCHEMA, []).dtypes
    assert to_sorted_rows(decoded_df, "topic_partition", "topic_offset", "payload") == [
        (2, 9, "1,café,6")
    ]


def test_custom_source_resumes_from_checkpointed_offsets(spark, tmp_path):
    class CounterSource:
        def __init__(self, end):
            self.end = end

        def available(self, reader_index, num_readers):
            return self.end

        def read(self, reader_index, num_readers, start, end):
            return (
                (offset, reader_index, None, "K0", offset)
                for offset in range(start, end)
            )

    for end in (3, 5):
        job = SourceStatsJob(
            read_parallel_stream(spark, CounterSource(end), TICK_SCHEMA, readers=2),
            tmp_path,
        )
        job.start(poll_ms=0).drain()
    assert to_sorted_rows(job.accounts.read(), "source_id", "tick_count", "total") == [
        (0, 5, 10),
        (1, 5, 10),
    ]


def test_finish_closes_custom_source_windows_exactly_once(spark, tmp_path):
    ticks_df = frame(
        spark,
        TICK_SCHEMA,
        [(1, 0, 0, "K0", 3), (2, 1, 4999, "K0", 4), (3, 0, 5000, "K0", 5)],
    )
    source = ReplaySource.record(
        ticks_df, "source_id", ["tick_id"], tmp_path / "recording", lanes=3
    )
    for _ in range(2):
        job = KeyedWindowSumJob(
            read_parallel_stream(spark, source, TICK_SCHEMA, readers=2),
            tmp_path / "job",
        ).finish()
        assert to_sorted_rows(job.windows.read(), "window_start_ms", "total") == [
            (0, 7),
            (5000, 5),
        ]


def test_replay_partitions_by_source_id_across_all_readers_in_order(spark, tmp_path):
    ticks_df = frame(spark, TICK_SCHEMA, [(-i, i % 40, 0, "K0", 1) for i in range(400)])
    source = ReplaySource.record(
        ticks_df, "source_id", ["tick_id"], tmp_path / "a recording", lanes=4
    )
    rows_by_reader = [
        [
            row
            for batch in source.read(reader, 4, 0, source.available(reader, 4))
            for row in batch.to_pylist()
        ]
        for reader in range(4)
    ]
    keys_by_reader = [
        [(row["source_id"], row["tick_id"]) for row in partition]
        for partition in rows_by_reader
    ]
    assert all(
        partition and partition == sorted(partition) for partition in keys_by_reader
    )
    assert (
        sum(map(len, keys_by_reader)),
        sum(len(dict(partition)) for partition in keys_by_reader),
    ) == (400, 40)


def test_generated_rows_are_deterministic_and_cover_value_ranges(spark):
    counter_df = batch_counter(spark, 3000, step_ms=50)
    ticks_df = generate_ticks(counter_df)
    assert ticks_df.dtypes == frame(spark, TICK_SCHEMA, []).dtypes
    assert to_sorted_rows(ticks_df) == to_sorted_rows(
        generate_ticks(counter_df.repartition(2))
    )
    assert to_sorted_rows(ticks_df) != to_sorted_rows(
        generate_ticks(counter_df, seed=1)
    )
    assert set(to_sorted_rows(ticks_df, "tick_key", "tick_value")) == {
        (f"K{k}", v) for k in range(3) for v in range(1, 11)
    }

    feed_df = parse_feed(generate_feed(counter_df))
    assert feed_df.agg(
        F.min("value_number"), F.max("value_number"), F.max("event_ms")
    ).first() == (0, 99, 2999 * 50)


def test_generated_ticks_are_summed_in_processing_time_and_printed_without_key(
    spark, tmp_path
):
    job = KeyedWindowSumJob(
        generate_ticks(streaming_counter(spark, 20)),
        tmp_path,
        window_ms=1000,
        wall_clock=True,
    )
    run_until(job.start(poll_ms=200), lambda: text_lines(tmp_path / "printed"))
    closed_windows = job.windows.read().collect()
    assert sorted(text_lines(tmp_path / "printed")) == sorted(
        str(window.total) for window in closed_windows
    )
    assert all(
        window.window_start_ms + 1000 <= time.time() * 1000 for window in closed_windows
    )


def test_create_pairs_df_preserves_input_order(spark):
    totals_df = running_pair_totals(create_pairs_df(spark, [(1, 3), (2, 9), (1, 5)]))
    assert to_sorted_rows(totals_df) == [(0, 1, 1, 3), (1, 2, 1, 9), (2, 1, 2, 8)]
