"""Scalability tests: predicate pushdown, column pruning, skew handling and task retries."""

import random
import re
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rillwork.jobs.feed import EventTimeSumJob
from rillwork.jobs.pairs import CountAverageJob
from rillwork.jobs.ticks import SlidingSumJob
from rillwork.operators.basics import join_skew_aware
from rillwork.operators.graphs import page_rank
from rillwork.operators.lateness import EventWindows
from rillwork.operators.readings import readings
from rillwork.plans.sessions import sessions_open_at_stop
from rillwork.schemas import SCHEMAS
from rillwork.scratch import checkpoint_root, materialize, scratch_scope
from rillwork.sinks.index import FileBackedIndex, documents
from rillwork.sources.tables import read_table, stream_table
from tests import brute
from tests.hostile import write_adversarial_tables
from tests.support import assert_matches_sql, expected_sql, frame, query, to_sorted_rows


def session_with(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
    return session


def explain_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def test_parsing_preserves_predicate_pushdown_and_column_pruning(
    spark, recorded, capsys
):
    users_df = (
        readings(read_table(spark, recorded, "topic_messages"))
        .where("topic_partition = 2")
        .select("user_id")
    )
    plan = explain_plan(users_df, capsys, "formatted")
    assert "EqualTo(topic_partition,2)" in plan
    assert "ReadSchema: struct<topic_partition:bigint,payload:string>" in plan


def test_skew_join_is_applied_between_aggregations_on_join_key(spark, capsys):
    session = session_with(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_forceOptimizeSkewedJoin=False,
        adaptive_advisoryPartitionSizeInBytes="8k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="8k",
        shuffle_partitions=40,
    )
    df = session.range(90_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 500) AS key"
    )
    joined_df = join_skew_aware(
        df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    spans_df = joined_df.groupBy("key").agg(F.max(F.col("id") - F.col("first")))
    assert dict(spans_df.collect())[-1] == 89_997
    assert "skew=true" in explain_plan(spans_df, capsys)


def test_page_rank_does_not_broadcast_edges_or_scores(spark):
    # Auto-broadcast stays enabled in this session, but any broadcast exceeds the size limit and fails.
    session = session_with(spark, maxBroadcastTableSize=1)
    nodes = range(6)
    edges = [(0, 1), (0, 2), (0, 3), (1, 2), (2, 0), (3, 4)]
    edges_df = frame(session, "source bigint, target bigint", edges).withColumn(
        "weight", F.lit(1)
    )
    scores_df = page_rank(session.range(len(nodes)).toDF("node"), edges_df)
    assert dict(scores_df.collect()) == pytest.approx(
        brute.page_rank(nodes, edges), rel=1e-9, abs=0
    )


def test_open_sessions_preaggregate_readings_before_shuffle(spark, recorded, capsys):
    plan = explain_plan(
        sessions_open_at_stop(
            session_with(spark, autoBroadcastJoinThreshold=-1), recorded
        ),
        capsys,
    )
    operators = re.findall("Exchange|HashAggregate|Generate", plan)
    assert operators[operators.index("Generate") - 1] == "HashAggregate"


def test_initially_empty_index_is_read_without_join(spark, tmp_path, capsys):
    index = FileBackedIndex(spark, tmp_path)
    index.writer("only")(
        documents(frame(spark, "text string, at timestamp", [("m", 0)]), "text", "at"),
        0,
    )
    assert "Join" not in explain_plan(index.read(), capsys)


@pytest.mark.parametrize("windows", [EventWindows(10, 0), EventWindows(7, 18)], ids=str)
def test_late_rows_are_flagged_without_sorting(spark, tiny_blocks, windows):
    rng = random.Random(4)
    grace_periods = {"late": 0, "later": 3, "latest": 40}
    event_times = [i - 150 + rng.choice([0, 0, 9, -12, -60]) for i in range(300)]
    df = frame(spark, "place int, event_ms bigint", enumerate(event_times))
    flagged_df = windows.mark_late(df, ["place"], grace_periods, newest_so_far=-120)

    expected = []
    for i, (event_ms, max_event_ms) in enumerate(
        zip(event_times, accumulate(event_times, max, initial=-120))
    ):
        end_ms = (event_ms // windows.window_ms + 1) * windows.window_ms
        expected.append(
            (
                i,
                *(
                    end_ms + grace <= max_event_ms - windows.delay_ms
                    for grace in grace_periods.values()
                ),
            )
        )
    assert to_sorted_rows(flagged_df, "place", *grace_periods) == expected


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "foreign").write_text("not ours")
    session = session_with(spark, legacy_setCommandRejectsSparkCoreConfs=False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with scratch_scope():
        assert materialize(session.range(3), "numbers").count() == 3
        assert checkpoint_root(session) == str(tmp_path) and list(
            tmp_path.rglob("*.parquet")
        )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["foreign"]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("plan", "table", "build"),
    [
        ("event_time_sum_job", "feed_lines", EventTimeSumJob),
        ("count_window_average_job", "keyed_pairs", CountAverageJob),
        ("tick_sliding_sum", "keyed_ticks", SlidingSumJob),
    ],
)
def test_result_matches_sql_when_every_read_task_is_retried(
    spark, tmp_path, tiny_blocks, plan, table, build
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    tables = write_adversarial_tables(tmp_path / "tables", seed=4)
    flaky_stream = stream_table(spark, tables, table).mapInArrow(
        fail_first_attempt, SCHEMAS[table]
    )
    windows_df = build(flaky_stream, tmp_path / "job").finish().windows.read()
    sql = expected_sql(plan)
    assert_matches_sql(windows_df.select(query(tables, sql).columns), tables, sql)
