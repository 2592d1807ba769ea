"""Test the output and emission timing of streaming jobs on small examples. Malformed lines are synthetic."""

import time
from ast import literal_eval
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from rillwork.functions.times import DAY_MS, stamped_as_read
from rillwork.jobs.feed import CorrectedSumJob, EventTimeSumJob, MicroBatchSumJob
from rillwork.jobs.index import SessionsToIndexJob, SharedIndexJob, TopicToIndexJob
from rillwork.jobs.logs import LogWindowCountJob, LogWindowRuleJob
from rillwork.jobs.pairs import CountAverageJob, CountTimeoutJob
from rillwork.jobs.sensors import (
    PartitionWatermarkJob,
    SensorFeedJoinJob,
    SilenceAlertJob,
)
from rillwork.jobs.sessions import EventTimeSessionsJob
from rillwork.jobs.text import RunningWordCountJob
from rillwork.jobs.ticks import KeyedWindowSumJob, SlidingSumJob
from rillwork.jobs.topic import ArchiveJob, DedupJob
from rillwork.operators.folds import StateMachine, reduce_in_order
from rillwork.operators.readings import SessionConfig
from rillwork.plans.feed import feed_micro_batch_sum
from rillwork.reports.logs import label_with_profile
from rillwork.reports.totals import recency_score
from rillwork.schemas import (
    FEED_SCHEMA,
    LOG_SCHEMA,
    MESSAGE_SCHEMA,
    PAIR_SCHEMA,
    TEXT_SCHEMA,
    TICK_SCHEMA,
)
from rillwork.sinks.index import FileBackedIndex
from rillwork.sources.replay import ReplaySource
from rillwork.streaming.deliveries import OutOfOrderInput
from rillwork.streaming.rules import KeyedRuleJob, WindowRuleJob
from tests.support import (
    FileStreamInput,
    frame,
    messages,
    to_sorted_rows,
    text_lines,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


def pairs(*values, key=1, first=0):
    return [(i, i, key, value) for i, value in enumerate(values, first)]


def feed(*texts, first=0):
    return [(i, 1, i, text) for i, text in enumerate(texts, first)]


def test_count_average_prints_full_windows_and_exports_pending_state(spark, tmp_path):
    source = FileStreamInput(
        spark, tmp_path / "in", PAIR_SCHEMA, pairs(3, 5, None, 7, 4, 2)
    )
    job = CountAverageJob(source.stream, tmp_path / "job").catch_up()
    assert to_sorted_rows(job.windows.read(), "window_no", "printed") == [
        (1, "(2,4)"),
        (2, "(2,5)"),
    ]
    assert sorted(text_lines(tmp_path / "job/printed")) == ["(2,4)", "(2,5)"]
    assert to_sorted_rows(job.quarantine.read(), "pair_id", "status") == [
        (2, "null_value")
    ]

    next_source = FileStreamInput(
        spark, tmp_path / "later", PAIR_SCHEMA, pairs(-9, first=6)
    )
    next_job = CountAverageJob(
        next_source.stream, tmp_path / "successor", initial_state=job.export_pending()
    ).flush()
    assert to_sorted_rows(next_job.windows.read(), "average") == [(-3,)]
    assert to_sorted_rows(next_job.export_pending()) == []


def test_count_average_fills_larger_window_across_batches(spark, tmp_path):
    replay = ReplaySource(
        frame(spark, PAIR_SCHEMA, pairs(1, 2, 3, 4, 10, 7)),
        "arrived_at",
        tmp_path,
        period_ms=2,
    )
    job = CountAverageJob(replay.stream, tmp_path, size=5)
    replay.feed(job)
    assert to_sorted_rows(job.windows.read(), "printed") == [("(5,4)",)]
    assert to_sorted_rows(job.export_pending()) == [(1, 1, 7, 5)]


def test_count_timeout_flushes_idle_key_when_another_key_advances_clock(
    spark, tmp_path
):
    source = FileStreamInput(
        spark,
        tmp_path / "in",
        PAIR_SCHEMA,
        [*pairs(4, 7), *pairs(9, key=2, first=60_002)],
    )
    job = CountTimeoutJob(source.stream, tmp_path / "job").catch_up()
    assert to_sorted_rows(job.windows.read()) == [(1, 0, 2, 5, "idle")]
    assert to_sorted_rows(job.flush().open_windows.read(), "pair_key") == [(2,)]


def test_custom_rule_persists_and_clears_state_per_key(spark, tmp_path):
    def emit_pair_difference(state, row):
        if state is None:
            return {"first": row["pair_value"]}, []
        return None, [{"difference": row["pair_value"] - state["first"]}]

    source = FileStreamInput(spark, tmp_path / "in", PAIR_SCHEMA)
    for batch in (
        pairs(3, 5, 7)[::-1] + pairs(1, key=None),
        pairs(4, 2, first=3) + pairs(9, key=None, first=3),
    ):
        source.deliver(batch)
        job = KeyedRuleJob(
            source.stream,
            tmp_path / "job",
            keys=["pair_key"],
            order=["arrived_at", "pair_id"],
            machine=StateMachine(
                emit_pair_difference, "first bigint", "difference bigint"
            ),
        ).flush()
    assert to_sorted_rows(job.results.read()) == [(None, 8), (1, -3), (1, 2)]
    assert to_sorted_rows(job.states.read(), "pair_key", "state.first") == [(1, 2)]


def test_custom_reducer_receives_full_window_across_batches(spark, tmp_path):
    def compute_score(df, group_cols):
        return reduce_in_order(
            df, group_cols, ["arrived_at"], "pair_value", recency_score
        )

    source = FileStreamInput(spark, tmp_path / "in", PAIR_SCHEMA)
    for batch in (pairs(9, 2), pairs(5, 7, first=2)):
        source.deliver(batch)
        job = WindowRuleJob(
            source.stream,
            tmp_path / "job",
            keys=["pair_key"],
            time="arrived_at",
            rule=compute_score,
            result_schema="window_end_ms bigint, result bigint",
            window_ms=3,
        ).catch_up()
    assert to_sorted_rows(job.windows.read()) == [(3, 8)]
    assert to_sorted_rows(job.open_rows.read(), "pair_value") == [(7,)]


def test_job_rejects_restart_with_changed_config(spark, tmp_path):
    stream = FileStreamInput(spark, tmp_path / "in", TICK_SCHEMA).stream
    for _ in range(2):
        KeyedWindowSumJob(stream, tmp_path / "job", window_ms=7000)
    for changed_options in (
        {"window_ms": 5000},
        {"window_ms": 7000, "wall_clock": True},
    ):
        with pytest.raises(ValueError, match="needs a new folder"):
            KeyedWindowSumJob(stream, tmp_path / "job", **changed_options)


def test_out_of_order_batch_fails_before_write(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path / "in", PAIR_SCHEMA, pairs(1, first=10))
    job = CountAverageJob(source.stream, tmp_path / "job").catch_up()
    source.deliver(pairs(2, first=9))
    with pytest.raises(StreamingQueryException, match="OutOfOrderInput"):
        job.catch_up()
    assert to_sorted_rows(job.windows.read()) == []


def test_event_time_sum_emits_on_window_close_and_preserves_single_value_format(
    spark, tmp_path
):
    started_ms = time.time() * 1000
    source = FileStreamInput(
        spark,
        tmp_path / "in",
        FEED_SCHEMA,
        feed("1000,007", "5999,3", "4999,1", "6000,4", "4000,9", "x"),
    )
    job = EventTimeSumJob(source.stream, tmp_path / "job").catch_up()
    assert to_sorted_rows(job.windows.read(), "window_start_ms", "printed_value") == [
        (0, "8")
    ]
    assert to_sorted_rows(job.quarantine.read(), "line_text", "status") == [
        ("x", "too_few_fields")
    ]

    source.deliver(feed("4500,1000", "12000,+05", first=6))
    job.finish().finish()
    single_value_line, *sum_lines = sorted(text_lines(tmp_path / "job/printed"))
    assert single_value_line == "(12000,+05)"
    (first_ms, first_total), (second_ms, second_total) = map(literal_eval, sum_lines)
    assert (first_total, second_total) == (8, 7)
    assert started_ms <= first_ms < second_ms <= time.time() * 1000
    with pytest.raises(RuntimeError, match="has finished"):
        job.start()


def test_corrected_sum_updates_published_sum_and_drops_lines_past_allowed_lateness(
    spark, tmp_path
):
    source = FileStreamInput(
        spark, tmp_path / "in", FEED_SCHEMA, feed("1000,1", "6000,2")
    )
    job = CorrectedSumJob(source.stream, tmp_path / "job").flush()
    assert to_sorted_rows(job.sums.read()) == [(0, 1, 0, 1)]

    source.deliver(
        feed("65999,0", "2000,10", "66000,0", "3000,100", "3000,100", first=2)
    )
    assert to_sorted_rows(job.flush().sums.read()) == [(0, 1, 1, 11), (5000, 1, 0, 2)]
    assert to_sorted_rows(job.dropped.read(), "line_text") == [("3000,100",)] * 2


def test_micro_batch_sum_uses_previous_batch_watermark_across_restarts(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path / "in", FEED_SCHEMA)
    for batch in (
        ["-1,8", "6000,4", "1000,1", "4999,2"],
        ["4000,9", "30000,1", "5000,3"],
        ["29000,2", "60000,1"],
    ):
        source.deliver(feed(*batch))
        job = MicroBatchSumJob(source.stream, tmp_path / "job").catch_up()
    expected = [(-5000, 8), (0, 3), (5000, 7), (25_000, 2), (30_000, 1)]
    assert to_sorted_rows(job.windows.read(), "window_start_ms", "total") == expected


def test_keyed_sum_writes_only_closed_windows_to_custom_sink(spark, tmp_path):
    ticks = [(1, 0, 0, "K0", 3), (2, 1, 6999, "K0", 4), (3, 0, 7000, "K1", 5)]
    received = []
    source = FileStreamInput(spark, tmp_path / "in", TICK_SCHEMA, ticks)
    job = KeyedWindowSumJob(
        source.stream,
        tmp_path / "job",
        window_ms=7000,
        lag_ms=0,
        sink=lambda df, _: received.append(to_sorted_rows(df)),
    )
    job.catch_up()
    assert received == [[("K0", 0, 2, 7)]]


@pytest.mark.parametrize(
    "build",
    [KeyedWindowSumJob, partial(SlidingSumJob, window_ms=5000)],
    ids=["fixed", "sliding"],
)
def test_late_row_counts_within_allowed_lag_and_otherwise_fails_every_restart(
    spark, tmp_path, build
):
    source = FileStreamInput(
        spark,
        tmp_path / "in",
        TICK_SCHEMA,
        [(1, 0, 1000, "K0", 3), (2, 0, 5000, "K0", 4)],
    )
    build(source.stream, tmp_path / "job").catch_up()
    source.deliver([(3, 1, 4999, "K0", 9), (4, 0, 7000, "K0", 1)])
    assert to_sorted_rows(
        build(source.stream, tmp_path / "job").catch_up().windows.read(), "total"
    ) == [(12,)]

    source.deliver([(5, 2, 4999, "K0", 100)])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="windows that had closed"):
            build(source.stream, tmp_path / "job").catch_up()


def test_flushed_job_accepts_same_timestamp_but_rejects_out_of_order_row(
    spark, tmp_path
):
    source = FileStreamInput(
        spark, tmp_path / "in", PAIR_SCHEMA, [(1, 0, 1, 2), (9, 10, 1, 100)]
    )
    job = CountAverageJob(source.stream, tmp_path / "job")
    assert to_sorted_rows(job.catch_up().windows.read()) == []
    assert to_sorted_rows(job.flush().windows.read(), "average") == [(51,)]
    source.deliver([(11, 10, 1, 0)])
    job.catch_up()
    source.deliver([(3, 10, 1, 4)])
    with pytest.raises(StreamingQueryException, match="before the flushed"):
        job.catch_up()


@pytest.mark.parametrize(
    ("build", "schema", "row"),
    [
        (CountAverageJob, PAIR_SCHEMA, lambda i: (i, i, i % 3, None if i % 9 else 1)),
        (EventTimeSumJob, FEED_SCHEMA, lambda i: (i, 1, i, f"{i}000,1")),
        (CorrectedSumJob, FEED_SCHEMA, lambda i: (i, 1, i, f"{i % 70}000,1")),
        (RunningWordCountJob, TEXT_SCHEMA, lambda i: (i, i, "up and up")),
        (
            LogWindowCountJob,
            LOG_SCHEMA,
            lambda i: (str(i % 70), i, 1, "1 up" * (i % 9)),
        ),
    ],
    ids=["pairs", "feed", "corrections", "words", "logs"],
)
def test_micro_batch_is_read_from_source_once(spark, tmp_path, build, schema, row):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source = FileStreamInput(spark, tmp_path / "in", schema)
    for start in (0, 50):
        source.deliver(map(row, range(start, start + 50)))
        build(source.stream.mapInArrow(count_rows, schema), tmp_path / "job").catch_up()
        assert rows_read.value == start + 50


def test_micro_batch_sum_closes_windows_far_from_epoch(spark, tmp_path):
    source = FileStreamInput(
        spark,
        tmp_path / "in",
        FEED_SCHEMA,
        feed("1000,1", f"{17 * 10**17},2", f"{17 * 10**17 + 20_000},3"),
    )
    job = MicroBatchSumJob(source.stream, tmp_path / "job").catch_up()
    assert to_sorted_rows(job.windows.read()) == [(0, 1, 1), (17 * 10**17, 1, 2)]


def test_replay_to_same_output_processes_new_days_incrementally(spark, tmp_path):
    lines = [(1, 1, 0, "1000,1"), (2, 1, 1, "20000,5"), (3, 1, DAY_MS, "40000,7")]

    def run_replay(rows):
        return to_sorted_rows(
            feed_micro_batch_sum(
                spark, write_tables(tmp_path, {"feed_lines": rows}), tmp_path / "job"
            )
        )

    assert run_replay(lines[:2]) == [(0, 1, 1)]
    assert run_replay(lines) == run_replay(lines) == [(0, 1, 1), (20_000, 1, 5)]
    with pytest.raises(OutOfOrderInput, match="gained rows"):
        run_replay([*lines, (4, 1, 2, "40000,1")])


def test_wall_clock_session_stays_open_for_active_key_despite_slow_micro_batches(
    spark, tmp_path
):
    source = FileStreamInput(spark, tmp_path / "in", MESSAGE_SCHEMA)
    index = FileBackedIndex(spark, tmp_path / "index")
    job = SharedIndexJob(
        source.stream,
        tmp_path / "job",
        index,
        rules=SessionConfig(gap_ms=1),
        wall_clock=True,
    )
    for payloads in (["1,a,9", "2,a,6"], ["1,a,9"], ["1,a,6", "2,a,6", "2,a,8"]):
        source.deliver(messages(*((0, payload) for payload in payloads)))
        job.catch_up()
    job.start(poll_ms=0).drain()
    assert to_sorted_rows(
        job.session_writer.sessions.read(), "user_id", "reading_count"
    ) == [(1, 3), (2, 1), (2, 2)]
    assert to_sorted_rows(index.read().where("doc_id LIKE '(%'"), "doc_id") == [
        ("(1,a,8,3)",),
        ("(2,a,7,2)",),
    ]


def test_watermark_waits_for_slowest_partition_and_unknown_partition_fails_job(
    spark, tmp_path
):
    def make_message(arrived_at, partition, sent_ms):
        return partition, arrived_at, None, sent_ms, arrived_at, "1,a,1"

    source = FileStreamInput(
        spark,
        tmp_path / "in",
        MESSAGE_SCHEMA,
        [make_message(1, 0, 1000), make_message(2, 0, 90_000)],
    )
    job = PartitionWatermarkJob(source.stream, tmp_path / "job", partitions=[0, 1])
    assert to_sorted_rows(job.flush(one_delivery=True).windows.read()) == []
    source.deliver(
        [make_message(3, 1, 2000), make_message(4, 1, 6000), make_message(5, 1, 3000)]
    )
    assert to_sorted_rows(job.flush(one_delivery=True).windows.read()) == [
        ("a", 0, 2, 2)
    ]
    source.deliver([make_message(6, 2, 0)])
    with pytest.raises(StreamingQueryException, match="partition 2 is not among"):
        job.flush(one_delivery=True)


def test_wall_clock_window_recovers_lines_after_crash_and_reads_each_file_once(
    spark, tmp_path
):
    def crash():
        raise RuntimeError("crashed")

    def create_job():
        schema = "log_number bigint, window_lines bigint, median_number bigint"
        options = {
            "rule": label_with_profile,
            "result_schema": schema,
            "window_ms": 2**62,
            "wall_clock": True,
        }
        return LogWindowRuleJob(source.stream, tmp_path / "job", **options)

    source = FileStreamInput(
        spark,
        tmp_path / "in",
        LOG_SCHEMA,
        [("a", 0, 1, "9 up"), ("a", 0, 2, "up"), ("a", 5, 1, "8 up")],
    )
    with pytest.raises(StreamingQueryException, match="crashed"):
        create_job().start(poll_ms=0, after_batch=crash).wait()
    source.deliver([("a", 9, 1, "7 up"), ("b", 9, 1, "2 up"), ("b", 9, 2, "4 up")])
    job = create_job().finish()
    assert to_sorted_rows(job.windows.read()) == [(2, 3, 4), (4, 3, 4), (9, 3, 4)]
    assert to_sorted_rows(job.quarantine.read(), "line_text") == [("up",)]


def test_open_window_rows_are_written_once(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path / "in", PAIR_SCHEMA)
    options = {
        "keys": [],
        "time": "arrived_at",
        "rule": lambda df, _: df,
        "result_schema": "pair_value bigint",
    }
    for i in range(3):
        source.deliver(pairs(i, first=i))
        job = WindowRuleJob(source.stream, tmp_path / "job", **options).catch_up()
    assert spark.read.parquet(str(tmp_path / "job/state/open_rows")).count() == 3
    assert to_sorted_rows(job.finish().windows.read()) == [(0,), (1,), (2,)]


def test_log_count_prints_closed_windows_and_quarantines_malformed_lines(
    spark, tmp_path
):
    source = FileStreamInput(
        spark,
        tmp_path / "in",
        LOG_SCHEMA,
        [("a", 5000, 1, "1 up"), ("a", 5000, 2, "up 1")],
    )
    LogWindowCountJob(source.stream, tmp_path / "job").catch_up()
    source.deliver([("b", 9000, 1, "2 up again")])
    job = LogWindowCountJob(source.stream, tmp_path / "job").finish()
    assert text_lines(tmp_path / "job/printed") == [
        "Window: TimeWindow{start=5000, end=10000}count: 2"
    ]
    assert to_sorted_rows(job.quarantine.read()) == [("a", 2, "up 1", "bad_number")]


def test_sessions_are_indexed_after_gap_expires(spark, tmp_path):
    rows = messages(
        (1000, "1,a,6"),
        (2000, "1,a,8"),
        (7000, "1,a,11"),
        (7000, "2,a,9"),
        (12_000, "broken"),
    )
    source = FileStreamInput(spark, tmp_path / "in", MESSAGE_SCHEMA, rows)
    index = FileBackedIndex(spark, tmp_path / "index")
    job = SessionsToIndexJob(source.stream, tmp_path / "job", index).catch_up()
    assert to_sorted_rows(index.read()) == []

    source.deliver(messages((12_001, "3,a,1"), first_offset=5))
    job.catch_up()
    assert to_sorted_rows(index.read(), "doc_id", "doc_version") == [("(1,a,8,3)", 1)]
    assert (job.raw.read().count(), job.open_sessions.read().count()) == (6, 0)
    assert to_sorted_rows(job.quarantine.read()) == [(0, 4, "broken", "too_few_fields")]


def test_topic_to_index_quarantines_only_null_payloads(spark, tmp_path):
    source = FileStreamInput(
        spark,
        tmp_path / "in",
        MESSAGE_SCHEMA,
        messages((1, "m1"), (2, ""), (3, None), (4, "m1")),
    )
    job = TopicToIndexJob(
        source.stream, tmp_path / "job", FileBackedIndex(spark, tmp_path / "index")
    ).catch_up()
    assert to_sorted_rows(job.index.read(), "doc_id", "doc_version") == [
        ("", 1),
        ("m1", 2),
    ]
    assert to_sorted_rows(job.quarantine.read()) == [(0, 2, None, "null_payload")]


def sessions_job(stream, folder, **options):
    return SessionsToIndexJob(
        stream,
        folder,
        FileBackedIndex(stream.sparkSession, folder / "index"),
        **options,
    )


@pytest.mark.parametrize(
    ("build", "schema", "rows"),
    [
        (EventTimeSumJob, FEED_SCHEMA, feed("1,1", "broken")),
        (LogWindowCountJob, LOG_SCHEMA, [("a", 0, 1, "1 up"), ("a", 0, 2, "broken")]),
        (sessions_job, MESSAGE_SCHEMA, messages((0, "1,a,6"), (1, "broken"))),
    ],
    ids=["feed", "log", "topic"],
)
def test_strict_jobs_fail_on_malformed_line(spark, tmp_path, build, schema, rows):
    job = build(
        FileStreamInput(spark, tmp_path / "in", schema, rows).stream,
        tmp_path / "job",
        strict=True,
    )
    with pytest.raises(StreamingQueryException, match="malformed input.*broken"):
        job.finish()


def test_late_reading_merges_two_published_sessions(spark, tmp_path):
    def make_messages(*event_times):
        return [
            (0, offset, None, sent_ms, 99_000, "1,a,6")
            for offset, sent_ms in enumerate(event_times)
        ]

    source = FileStreamInput(
        spark,
        tmp_path / "in",
        MESSAGE_SCHEMA,
        make_messages(1000, 2000, 12_000, 13_000, 40_000, None),
    )
    job = EventTimeSessionsJob(source.stream, tmp_path / "job").catch_up()
    assert to_sorted_rows(job.sessions.read(), "start_ms", "reading_count") == [
        (1000, 2),
        (12_000, 2),
    ]
    assert to_sorted_rows(job.quarantine.read(), "status") == [("no_sent_at",)]

    source.deliver(make_messages(7000, 35_000))
    assert to_sorted_rows(
        job.catch_up().sessions.read(), "start_ms", "reading_count"
    ) == [(1000, 5), (35_000, 2)]


def test_silence_alert_fires_when_other_traffic_advances_clock_strictly_past_deadline(
    spark, tmp_path
):
    source = FileStreamInput(
        spark,
        tmp_path / "in",
        MESSAGE_SCHEMA,
        messages((0, "1,a,1"), (0, "2,a,1"), (100, None)),
    )
    job = SilenceAlertJob(source.stream, tmp_path / "job", silence_ms=100).catch_up()
    assert to_sorted_rows(job.alerts.read()) == []
    source.deliver(messages((100, "2,b,1"), (101, None)))
    assert to_sorted_rows(job.catch_up().alerts.read()) == [(1, 0, 100)]


@pytest.mark.parametrize("from_broker", [False, True], ids=["wall-clock", "broker"])
def test_active_sender_triggers_no_live_alert_despite_slow_micro_batches(
    spark, tmp_path, from_broker
):
    source = FileStreamInput(spark, tmp_path / "in", MESSAGE_SCHEMA)
    stream = (
        source.stream.select("payload", stamped_as_read("arrived_at"))
        if from_broker
        else source.stream
    )
    for payloads in (["1,a,1", "2,a,1"], ["1,a,1", "broken"], ["1,b,1"]):
        source.deliver(messages(*((0, payload) for payload in payloads)))
        job = SilenceAlertJob(
            stream, tmp_path / "job", silence_ms=1, wall_clock=not from_broker
        ).catch_up()
    assert to_sorted_rows(
        job.alerts.read().selectExpr("user_id", "alert_ms - last_seen_ms")
    ) == [(2, 1)]
    assert to_sorted_rows(job.finish(one_delivery=True).alerts.read(), "user_id") == [
        (2,)
    ]


def test_window_join_waits_for_slower_stream(spark, tmp_path):
    topic_source = FileStreamInput(
        spark,
        tmp_path / "topic",
        MESSAGE_SCHEMA,
        messages((1, "1,a,6"), (12, "1,a,9"), (25, None)),
    )
    feed_source = FileStreamInput(spark, tmp_path / "feed", FEED_SCHEMA, feed("0,4"))
    job = SensorFeedJoinJob(
        topic_source.stream, feed_source.stream, tmp_path / "job", window_ms=10
    ).catch_up()
    assert to_sorted_rows(job.windows.read()) == []
    feed_source.deliver(feed("0,5", "broken", first=9))
    assert to_sorted_rows(job.catch_up().windows.read()) == [("a", 0, 1, 6, 2, 9)]
    job.feed_clock.end()
    assert to_sorted_rows(job.catch_up().windows.read()) == [
        ("a", 0, 1, 6, 2, 9),
        ("a", 10, 1, 9, 0, 0),
    ]


def test_both_sinks_recover_after_failure_between_writes(spark, tmp_path):
    def fail_write(*_):
        raise OSError("lost the connection")

    source = FileStreamInput(
        spark,
        tmp_path / "in",
        MESSAGE_SCHEMA,
        messages((1, "1,a,6"), (2, "1,a,5"), (3, None)),
    )
    failing_job = ArchiveJob(source.stream, tmp_path / "job")
    failing_job.strong.append = fail_write
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        failing_job.catch_up()
    job = ArchiveJob(source.stream, tmp_path / "job").catch_up()
    assert (job.archive.read().count(), job.strong.read().count()) == (3, 1)


def test_redelivered_messages_are_deduplicated_after_restart(spark, tmp_path):
    rows = messages((1, "same"), (2, "same"), (3, None), (4, "new"))
    source = FileStreamInput(
        spark, tmp_path / "in", MESSAGE_SCHEMA, [rows[0], rows[2], rows[2]]
    )
    DedupJob(source.stream, tmp_path / "job").catch_up()
    source.deliver(rows * 2)
    deduplicated_df = (
        DedupJob(source.stream, tmp_path / "job").catch_up().messages.read()
    )
    assert to_sorted_rows(deduplicated_df, "topic_offset", "payload") == [
        (0, "same"),
        (1, "same"),
        (2, None),
        (3, "new"),
    ]
