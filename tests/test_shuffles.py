"""Verify that reports shuffle non-skewed rows once and pre-aggregate hot keys. All messages are synthetic."""

import pytest
from pyspark.sql import functions as F

from rillwork.operators.ordered import split_by_key_skew
from rillwork.operators.readings import sessionize_readings
from rillwork.plans.sessions import session_custom_aggregate
from rillwork.reports.sessions import intensity_profile, parameter_sweep
from rillwork.reports.topic import consumer_lag
from rillwork.schemas import COMMIT_SCHEMA, MESSAGE_SCHEMA
from rillwork.scratch import materialize
from tests.hostile import generate_adversarial_tables
from tests.support import frame, messages, to_sorted_rows, write_tables

SPARSE_MESSAGES = messages(*((no * 7000, f"{no % 200},hall,9") for no in range(600)))
HOT_KEY_MESSAGES = messages(
    *((no % 3, "777,hall,9") for no in range(600)), first_offset=600
)
# No user or minute is a hot key, but each has twenty messages with the same timestamp.
DENSE_MESSAGES = messages(
    *((no % 60 * 60_000, f"{no % 60},hall,9") for no in range(1200))
)
# Synthetic edge cases: ties, a duplicate, malformed payloads, an empty location, and null time, partition and offset.
EDGE_CASE_READINGS = [
    (1, 4, None, None, 0, "-1,,12"),
    (0, 9, None, None, 0, "-1,,7"),
    (0, 9, None, None, 0, "-1,,7"),
    (None, None, None, None, 5000, "-1,,8"),
    (0, 10, None, None, 5000, "-01,,6"),
    (0, 11, None, None, 7000, "-1,,3"),
    (0, 12, None, None, 10_001, "-1,,11"),
    (0, 13, None, None, None, "-1,,20"),
    (0, 14, None, None, None, "-1,,30"),
    (0, 15, None, None, 1, None),
    (0, 16, None, None, 2, ""),
    (0, 17, None, None, 3, "-1,,9.5"),
]


@pytest.fixture(params=[2**40, 1], ids=["ordinary", "heavy"])
def either_side(request, monkeypatch):
    """Cover both skew paths: sample no rows (no hot keys) or all rows (a small table's frequent keys become hot)."""
    monkeypatch.setattr("rillwork.operators.ordered.MIN_BLOCK_ROWS", request.param)


def count_shuffled_rows(df):
    """Execute `df` and return the total number of shuffle records written by its exchanges."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_skew_split_isolates_all_hot_key_rows_including_null_keys(spark, tiny_blocks):
    df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    regular_df, hot_df = split_by_key_skew(df, ["key"], F.col("id"))
    assert to_sorted_rows(regular_df, "id") == [(i,) for i in range(1, 900, 3)]
    assert to_sorted_rows(hot_df.groupBy("key").count()) == [(None, 300), (-1, 300)]


def test_skew_split_skips_hot_path_scan_without_hot_keys(spark, tiny_blocks, capsys):
    regular_df, hot_df = split_by_key_skew(
        spark.range(900).selectExpr("id", "id % 300 AS key"), ["key"], F.col("id")
    )
    hot_df.explain()
    assert "Range" not in capsys.readouterr().out
    assert (regular_df.count(), hot_df.count()) == (900, 0)


def test_parameter_sweep_shuffles_regular_rows_once_and_preaggregates_hot_keys(
    spark, tiny_blocks
):
    assert (
        len(SPARSE_MESSAGES)
        <= count_shuffled_rows(
            parameter_sweep(
                frame(spark, MESSAGE_SCHEMA, SPARSE_MESSAGES + HOT_KEY_MESSAGES)
            )
        )
        < 750
    )


def test_parameter_sweep_preaggregates_all_keys_for_dense_input(spark, tiny_blocks):
    assert (
        0
        < count_shuffled_rows(
            parameter_sweep(frame(spark, MESSAGE_SCHEMA, DENSE_MESSAGES).coalesce(2))
        )
        < 250
    )


def test_parameter_sweep_handles_edge_cases_on_both_skew_paths(spark, either_side):
    sweep_df = parameter_sweep(
        frame(spark, MESSAGE_SCHEMA, EDGE_CASE_READINGS), [0, 5, 10, 50], [1000, 5000]
    )
    assert to_sorted_rows(sweep_df) == [
        (0, 1000, 7, 4, 2, 3),
        (0, 5000, 7, 1, 1, 7),
        (5, 1000, 6, 3, 2, 3),
        (5, 5000, 6, 2, 1, 5),
        (10, 1000, 2, 2, 0, 1),
        (10, 5000, 2, 2, 0, 1),
        (50, 1000, 0, 0, 0, 0),
        (50, 5000, 0, 0, 0, 0),
    ]


def test_custom_aggregate_shuffles_regular_rows_once_and_preaggregates_hot_keys(
    spark, tmp_path, tiny_blocks
):
    tables = write_tables(
        tmp_path, {"topic_messages": SPARSE_MESSAGES + HOT_KEY_MESSAGES}
    )
    assert (
        len(SPARSE_MESSAGES)
        <= count_shuffled_rows(session_custom_aggregate(spark, tables))
        < 750
    )


def test_custom_aggregate_preaggregates_all_keys_for_dense_input(
    spark, tmp_path, tiny_blocks
):
    assert (
        0
        < count_shuffled_rows(
            session_custom_aggregate(
                spark, write_tables(tmp_path, {"topic_messages": DENSE_MESSAGES})
            )
        )
        < 250
    )


def test_custom_aggregate_handles_edge_cases_on_both_skew_paths(
    spark, tmp_path, either_side
):
    tables = write_tables(tmp_path, {"topic_messages": EDGE_CASE_READINGS})
    assert to_sorted_rows(session_custom_aggregate(spark, tables)) == [
        (-1, "", None, 2, 20, 30, 20, 30),
        (-1, "", 0, 5, 6, 12, 7, 6),
    ]


def test_shuffle_once_does_not_change_sessions(spark, tiny_blocks):
    messages_df = frame(
        spark,
        MESSAGE_SCHEMA,
        generate_adversarial_tables(seed=2)["topic_messages"] + HOT_KEY_MESSAGES,
    )
    actual_df, expected_df = (
        sessionize_readings(
            messages_df, aggregate=intensity_profile(), shuffle_once=flag
        )
        for flag in (True, False)
    )
    assert (actual_df.dtypes, to_sorted_rows(actual_df)) == (
        expected_df.dtypes,
        to_sorted_rows(expected_df),
    )


@pytest.mark.parametrize(
    ("topic", "most"),
    [(SPARSE_MESSAGES + HOT_KEY_MESSAGES, 750), (DENSE_MESSAGES, 250)],
    ids=["flood", "dense"],
)
def test_consumer_lag_shuffles_regular_rows_once_and_preaggregates_bursts(
    spark, monkeypatch, tiny_blocks, topic, most
):
    shuffle_counts = []

    def count_and_materialize(df, name):
        shuffle_counts.append(count_shuffled_rows(df))
        return materialize(df, name)

    monkeypatch.setattr("rillwork.reports.topic.materialize", count_and_materialize)
    commits_df = frame(spark, COMMIT_SCHEMA, [(1, "a", 0, 5, 70_000)])
    consumer_lag(frame(spark, MESSAGE_SCHEMA, topic).coalesce(2), commits_df)
    arrival_times = {arrived_at for *_, arrived_at, _ in topic}
    assert len(arrival_times) <= sum(shuffle_counts) < most


def test_consumer_lag_handles_edge_cases_on_both_skew_paths(spark, either_side):
    # Synthetic edge cases: ties, duplicates, out-of-order offsets, and null partitions, offsets and timestamps.
    arrivals = [
        (0, 5, -1),
        (0, 9, 10),
        (0, 9, 10),
        (0, 7, 20),
        (0, None, 30),
        (0, 12, 59_999),
        (0, 20, 60_000),
    ]
    arrivals += [(None, 3, 0), (1, 2, None), (1, 1, None)]
    message_rows = [
        (partition, offset, None, None, arrived_at, None)
        for partition, offset, arrived_at in arrivals
    ]
    commit_rows = [
        (1, "a", 0, 0, -2),
        (2, "a", 0, 8, 10),
        (2, "a", 0, 8, 10),
        (3, None, 0, 50, 10),
        (4, "a", 0, 6, 30),
        (5, "a", 0, 13, 60_000),
        (6, "a", 0, None, 600_000),
        (7, "a", None, 1, 5),
        (8, "a", 1, 0, None),
        (9, "b", 1, 1, None),
        (10, "a", 2, 4, 0),
    ]
    lag_df = consumer_lag(
        frame(spark, MESSAGE_SCHEMA, message_rows),
        frame(spark, COMMIT_SCHEMA, commit_rows),
    )
    assert to_sorted_rows(
        lag_df, "commit_id", "head_offset", "offset_lag", "rewound"
    ) == [
        (1, None, None, False),
        (2, 10, 2, False),
        (2, 10, 2, False),
        (3, 10, 0, False),
        (4, 10, 4, True),
        (5, 21, 8, False),
        (6, 21, None, False),
        (7, 4, 3, False),
        (8, 3, 3, False),
        (9, 3, 2, False),
        (10, None, None, False),
    ]
