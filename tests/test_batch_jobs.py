"""Tests for the persisted output of batch jobs and models, including reruns and failure recovery."""

import datetime
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rillwork.functions.times import DAY_MS
from rillwork.jobs.feed import audit_late_lines, repair_window_sums, window_sum_table
from rillwork.jobs.index import export_bulk_requests, merge_backlog
from rillwork.jobs.quarantine import load_readings
from rillwork.jobs.repairs import RepairableIndex, normalise_fields
from rillwork.jobs.sessions import SessionTable, backfill_sessions
from rillwork.jobs.text import echo_lines, write_word_count_updates
from rillwork.jobs.topic import GroupCatchUp
from rillwork.models.destinations import DestinationModel
from rillwork.models.summaries import DistinctUsersSketch, IndexBloomFilter
from rillwork.operators.parsing import MalformedInputError
from rillwork.operators.readings import readings
from rillwork.reports.feed import on_time_sums
from rillwork.schemas import COMMIT_SCHEMA, FEED_SCHEMA, INDEX_SCHEMA, MESSAGE_SCHEMA
from rillwork.sinks.tables import SnapshotTable
from rillwork.sources.lines import create_lines_df
from tests.support import frame, messages, to_sorted_rows, text_lines

pytestmark = pytest.mark.side_by_side

FIRST_DAY, SECOND_DAY, THIRD_DAY = (datetime.date(1970, 1, day) for day in (1, 2, 3))
LATE_FEED = [
    (1, 1, 1, "1000,1"),
    (2, 1, 2, "20000,2"),
    (3, 1, 3, "2000,4"),
    (4, 1, 4, "7000,8,more"),
]


def topic(spark, *timed_payloads):
    return frame(spark, MESSAGE_SCHEMA, messages(*timed_payloads))


def test_echo_preserves_text_and_is_idempotent(spark, tmp_path):
    lines = ["uno", "dos", None, "", " two\r\nlines ", "uno"]
    for _ in range(2):
        output_df = echo_lines(spark, lines, tmp_path)
    assert to_sorted_rows(output_df) == [
        (line_id, line) for line_id, line in enumerate(lines) if line is not None
    ]
    assert spark.read.json(str(tmp_path / "lines")).count() == 5


def test_word_count_writes_each_update_exactly_once(spark, tmp_path):
    for _ in range(2):
        write_word_count_updates(
            create_lines_df(spark, ["Hola", "Hola Mundo"]), tmp_path
        )
    assert sorted(text_lines(tmp_path)) == ["(hola,1)", "(hola,2)", "(mundo,1)"]


def test_rerun_with_new_input_exposes_no_duplicates_and_deletes_no_files(
    spark, tmp_path
):
    for lines in (["a", "b"], ["a", "b", "c"]):
        echo_lines(spark, lines, tmp_path)
        write_word_count_updates(create_lines_df(spark, lines), tmp_path)
        (tmp_path / "lines/_remarks").write_text("not the table's")
    assert to_sorted_rows(spark.read.json(str(tmp_path / "lines")), "printed") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert to_sorted_rows(spark.read.text(str(tmp_path / "printed")), "value") == [
        ("(a,1)",),
        ("(b,1)",),
        ("(c,1)",),
    ]
    assert sorted(path.name for path in (tmp_path / "lines").iterdir()) == [
        "_commit-0",
        "_remarks",
        "commit=1",
    ]


def test_load_replaces_readings_and_quarantine_atomically(spark, tmp_path):
    load_result = load_readings(topic(spark, (0, "1,a,6"), (1, "1,a")), tmp_path)
    with pytest.raises(PySparkException):
        load_readings(
            topic(spark, (1, "2,b,7")).withColumn(
                "sent_at", F.raise_error("payload").cast("int")
            ),
            tmp_path,
        )
    assert to_sorted_rows(load_result.accepted, "user_id") == [(1,)]
    assert to_sorted_rows(load_result.quarantine) == [(0, 1, "1,a", "too_few_fields")]
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "loaded")), "outcome") == [
        ("accepted",),
        ("quarantine",),
    ]


def test_repaired_message_merges_sessions_exactly_once_after_failure(spark, tmp_path):
    def fail(*_):
        raise OSError("lost the connection")

    timed_payloads = zip(
        range(0, 24_000, 4000), ["1,a,6", "1,a,6", "1; a;11\r", "1,a,8", "1,a,8", "1;a"]
    )
    failing_job = RepairableIndex(spark, tmp_path)
    failing_job.load(topic(spark, *timed_payloads))
    failing_job.quarantine.replace = fail
    with pytest.raises(OSError):
        failing_job.replay(normalise_fields)

    job = RepairableIndex(spark, tmp_path)
    assert to_sorted_rows(job.replay(normalise_fields)) == [
        ("(1,a,6,2)", 1, 0),
        ("(1,a,7,5)", 0, 1),
        ("(1,a,8,2)", 1, 0),
    ]
    assert to_sorted_rows(job.replay(normalise_fields)) == []
    assert to_sorted_rows(job.index.read(), "doc_source.data", "doc_version") == [
        ("(1,a,7,5)", 1)
    ]
    assert to_sorted_rows(job.sessions.read(), "start_ms", "last_ms") == [(0, 16_000)]
    assert to_sorted_rows(job.quarantine.read(), "payload", "status") == [
        ("1;a", "too_few_fields")
    ]


def test_strict_load_reports_malformed_message_and_writes_nothing(spark, tmp_path):
    with pytest.raises(MalformedInputError, match="topic_partition=0, topic_offset=1"):
        load_readings(
            topic(spark, (0, "1,a,6"), (1, "1,a"), (2, None)), tmp_path, strict=True
        )
    assert list(tmp_path.iterdir()) == []


def test_backfill_overwrites_previous_output(spark, tmp_path):
    backfill_sessions(topic(spark, (0, "1,a,6")), tmp_path)
    backfill_sessions(topic(spark, (0, "2,b,6"), (1, "2,b,9")), tmp_path)
    assert to_sorted_rows(SnapshotTable(spark, tmp_path / "sessions").read()) == [
        (2, "b", 0, 5001, 2, 7, True)
    ]


def test_out_of_order_daily_loads_merge_sessions_across_midnight_idempotently(
    spark, tmp_path
):
    messages_df = topic(
        spark,
        (DAY_MS - 5000, "1,a,6"),
        (DAY_MS, "1,a,8"),
        (DAY_MS + 1, "1,a,10"),
        (2 * DAY_MS, "1,a,6"),
    )
    for day in (SECOND_DAY, FIRST_DAY, SECOND_DAY):
        SessionTable(spark, tmp_path).load_day(messages_df, day)
    with pytest.raises(PySparkException):
        SessionTable(spark, tmp_path).load_day(
            messages_df.withColumn("payload", F.raise_error("payload")), THIRD_DAY
        )
    sessions_df = SessionTable(spark, tmp_path).read()
    assert to_sorted_rows(
        sessions_df, "start_ms", "reading_count", "average_intensity"
    ) == [(DAY_MS - 5000, 3, 8)]


def test_backlog_merge_is_idempotent_and_preserves_unmatched_documents(spark, tmp_path):
    existing_df = frame(
        spark,
        INDEX_SCHEMA,
        [("m1", {"data": "edited"}, 3, 0), ("kept", {"data": None}, 2, 0)],
    )
    backlog_df = topic(spark, (5, "m1"), (7, "m1"), (6, "m2"))
    expected = [
        ("m1", "updated", "edited", 3, 5, 7),
        ("m2", "created", None, None, 1, 6),
    ]
    assert to_sorted_rows(merge_backlog(existing_df, backlog_df, tmp_path)) == expected
    extended_backlog_df = topic(spark, (5, "m1"), (7, "m1"), (6, "m2"), (9, "m2"))
    assert to_sorted_rows(
        merge_backlog(existing_df, extended_backlog_df, tmp_path)
    ) == [("m2", "updated", "m2", 1, 2, 9)]
    assert to_sorted_rows(merge_backlog(existing_df, backlog_df, tmp_path)) == expected
    merged_df = SnapshotTable(spark, tmp_path / "index").read()
    assert to_sorted_rows(merged_df, "doc_id", "doc_source.data", "doc_version") == [
        ("kept", None, 2),
        ("m1", "m1", 5),
        ("m2", "m2", 2),
    ]


def test_bulk_export_pairs_actions_with_sources_and_overwrites_on_rerun(
    spark, tmp_path
):
    texts = ['say "hi"\\', "two\r\nlines", ""]
    export_bulk_requests(topic(spark, (0, "earlier")), tmp_path)
    export_bulk_requests(topic(spark, *enumerate(texts * 2)), tmp_path, "readings")
    lines = [
        json.loads(row.value)
        for row in spark.read.text(str(tmp_path / "requests")).collect()
    ]
    assert sorted(source["data"] for source in lines[1::2]) == sorted(texts)
    assert lines[::2] == [
        {"index": {"_index": "readings", "_id": source["data"]}}
        for source in lines[1::2]
    ]


def test_audit_writes_raw_late_lines_to_side_table(spark, tmp_path):
    audit_late_lines(frame(spark, FEED_SCHEMA, LATE_FEED), tmp_path)
    assert to_sorted_rows(
        SnapshotTable(spark, tmp_path / "late_lines").read(), "line_text"
    ) == [("2000,4",), ("7000,8,more",)]


def test_window_sum_repair_adds_late_data_and_is_idempotent(spark, tmp_path):
    lines_df = frame(spark, FEED_SCHEMA, LATE_FEED)
    sums_table = window_sum_table(spark, tmp_path)
    sums_table.upsert(on_time_sums(lines_df))
    report_df = repair_window_sums(sums_table, lines_df)
    assert to_sorted_rows(report_df, "window_start_ms", "status") == [
        (0, "short"),
        (5000, "missing"),
        (20_000, "complete"),
    ]
    assert to_sorted_rows(sums_table.read()) == [
        (0, 2, 5),
        (5000, 1, 8),
        (20_000, 1, 2),
    ]
    assert (
        to_sorted_rows(repair_window_sums(sums_table, lines_df), "status")
        == [("complete",)] * 3
    )
    assert sums_table.commits.numbers() == [0, 1]


def test_consumer_groups_commit_offsets_after_writing_and_do_not_reprocess(
    spark, tmp_path
):
    def fail(*_):
        raise OSError("lost the connection")

    messages_df = topic(spark, (0, "m0"), (1, "m1"), (2, None))
    commits_df = frame(
        spark, COMMIT_SCHEMA, [(1, "a", 0, 3, 0), (2, "a", 0, 1, 1), (3, "b", 7, 0, 0)]
    )
    failing_job = GroupCatchUp(spark, tmp_path)
    failing_job.positions.replace = fail
    with pytest.raises(OSError):
        failing_job.run(messages_df, commits_df)

    job = GroupCatchUp(spark, tmp_path)
    assert to_sorted_rows(job.run(messages_df.union(messages_df), commits_df)) == [
        ("a", 0, True, 1, 2, 3),
        ("b", 0, False, 3, 0, 3),
    ]
    assert to_sorted_rows(job.run(messages_df, commits_df), "messages_read") == [
        (0,),
        (0,),
    ]
    assert to_sorted_rows(job.consumed(), "group_name", "payload") == [
        ("a", None),
        ("a", "m1"),
    ]


def test_stored_sketches_support_date_range_queries(spark, tmp_path):
    messages_df = topic(
        spark,
        (0, "1,a,1"),
        (DAY_MS, "2,a,1"),
        (2 * DAY_MS, "2,a,1"),
        (2 * DAY_MS, "3,a,1"),
    )
    DistinctUsersSketch(spark, tmp_path).build(readings(messages_df))
    assert to_sorted_rows(
        DistinctUsersSketch(spark, tmp_path).between(SECOND_DAY, THIRD_DAY)
    ) == [("a", 3, 2)]
    assert to_sorted_rows(
        DistinctUsersSketch(spark, tmp_path).between(last=SECOND_DAY)
    ) == [("a", 2, 2)]


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    count = 100_000
    ids_df = spark.range(2 * count).withColumn(
        "doc_id", F.format_string("%d,hall,7", "id")
    )
    IndexBloomFilter(spark, tmp_path).build(ids_df.where(F.col("id") < count))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) <= 4 * count
    hits_df = (
        IndexBloomFilter(spark, tmp_path).probe(ids_df, "doc_id").where("maybe_indexed")
    )
    hits_by_membership = dict(hits_df.groupBy(F.col("id") < count).count().collect())
    assert (
        hits_by_membership[True] == count and hits_by_membership[False] <= 0.015 * count
    )


def test_destination_model_records_holdout_accuracy(spark, tmp_path):
    schema = "user_id bigint, from_location string, to_location string"
    model = DestinationModel(spark, tmp_path)
    model.train(frame(spark, schema, [(1, "a", "c"), (2, "a", "b"), (3, "a", "b")]))
    predictions_df = model.evaluate(
        frame(
            spark, schema, [(1, "a", "c"), (2, "a", "c"), (8, "a", "b"), (9, "z", "a")]
        )
    )
    assert to_sorted_rows(predictions_df, "user_id", "predicted_location") == [
        (1, "c"),
        (2, "b"),
        (8, "b"),
        (9, None),
    ]
    assert to_sorted_rows(model.accuracy.read()) == [(4, 0.5)]
