"""End-to-end tests for each CLI command, from argument parsing to written output."""

import pytest

from rillwork.cli import main
from rillwork.jobs.sessions import SessionTable
from rillwork.operators.parsing import MalformedInputError
from rillwork.schemas import MESSAGE_SCHEMA
from rillwork.sinks.index import FileBackedIndex
from rillwork.sinks.tables import SnapshotTable
from tests.support import (
    FileStreamInput,
    messages,
    to_sorted_rows,
    text_lines,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

TABLES = {
    "topic_messages": messages((0, "1,a,4"), (8000, "1,a,8"), (9000, None)),
    "index_docs": [("1,a,4", {"data": "1,a,4"}, 2, 0)],
    "feed_lines": [(1, 1, 1, "100,1"), (2, 1, 2, "1200,2"), (3, 1, 3, "900,4")],
    "keyed_pairs": [
        (position, position, 1, value) for position, value in enumerate([3, 5, 7, 4])
    ],
    "text_lines": [(1, 0, "up"), (2, 1, "Up down")],
    "log_lines": [("a", 0, 1, "1 up"), ("_b", 0, 1, "2 up"), ("a", 1000, 1, "3 up")],
    "keyed_ticks": [(1, 0, 0, "K0", 3), (2, 0, 999, "K0", 4), (3, 0, 1000, "K0", 5)],
}
GROUP = "--tables {tables} --topic topic_messages --group g --start earliest"
TOPIC = GROUP + " --index-folder {out}/index --until end"
FEED = "--input {tables}/feed_lines.parquet"
TICKS = "--input {tables}/keyed_ticks.parquet"


def run(spark, tmp_path, command):
    tables_dir = write_tables(tmp_path / "tables", TABLES)
    output_dir = tmp_path / "out"
    main(
        [
            arg.format(tables=tables_dir, out=output_dir)
            for arg in f"{command} --output {{out}}".split()
        ],
        spark,
    )
    return output_dir


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("word-count --lines Hola Hola,Mundo", ["(hola,1)", "(hola,2)", "(mundo,1)"]),
        (
            "running-word-count --input {tables}/text_lines.parquet --until end",
            ["(down,1)", "(up,1)", "(up,2)"],
        ),
        (
            "count-average --input {tables}/keyed_pairs.parquet --size 3 --until caught-up",
            ["(3,5)"],
        ),
        (
            "event-time-sum --input {tables}/feed_lines.parquet --window-ms 1000 --delay-ms 200 --until end",
            ["(100,1)", "(1200,2)"],
        ),
        (
            "keyed-window-sum --input {tables}/keyed_ticks.parquet --window-ms 1000 --lag-ms 0 --until caught-up",
            ["7"],
        ),
    ],
)
def test_commands_write_text_output(spark, tmp_path, command, printed):
    assert sorted(text_lines(run(spark, tmp_path, command) / "printed")) == printed


@pytest.mark.parametrize(
    ("command", "documents"),
    [
        ("topic-to-index", [("1,a,4", 1), ("1,a,8", 1)]),
        ("sessions-to-index --threshold 3 --gap-ms 8000", [("(1,a,6,2)", 1)]),
        (
            "shared-index --threshold 3 --gap-ms 8000 --period-ms 1000",
            [("(1,a,6,2)", 1), ("1,a,4", 1), ("1,a,8", 1)],
        ),
        (
            "shared-index --least-count 1 --existing {tables}/index_docs.parquet",
            [("(1,a,8,1)", 1), ("1,a,4", 3), ("1,a,8", 1)],
        ),
    ],
)
def test_commands_index_documents(spark, tmp_path, command, documents):
    output_dir = run(spark, tmp_path, f"{command} {TOPIC} --index-name readings")
    assert (
        to_sorted_rows(
            FileBackedIndex(spark, output_dir / "index", "readings").read(),
            "doc_id",
            "doc_version",
        )
        == documents
    )


@pytest.mark.parametrize(
    ("command", "table", "column", "values"),
    [
        (
            "word-count-table --input {tables}/text_lines.parquet",
            "counts",
            "word_count",
            [1, 2],
        ),
        (
            "count-timeout --input {tables}/keyed_pairs.parquet --size 3 --idle-ms 9",
            "windows",
            "average",
            [4, 5],
        ),
        (f"micro-batch-sum {FEED} --window-ms 1000", "windows", "total", [2, 5]),
        (f"delay-monitor {FEED}", "hours", "p50_ms", [-897]),
        (
            f"sliding-sum {TICKS} --window-ms 3 --slide-ms 2",
            "windows",
            "total",
            [3, 3, 5, 9],
        ),
        (
            "log-ingest --input {tables}/log_lines.parquet",
            "lines",
            "line_text",
            ["1 up"],
        ),
        (
            "log-ingest --input {tables}/log_lines.parquet --period-ms 1000",
            "lines",
            "line_text",
            ["1 up"],
        ),
        (
            f"keyed-window-sum {TICKS} --window-ms 1000 --period-ms 600",
            "windows",
            "total",
            [5, 7],
        ),
        (
            f"consume {GROUP} --period-ms 5000",
            "topic_messages/g/messages",
            "commit",
            [0, 1, 1],
        ),
        (f"consume {GROUP}", "topic_messages/g/messages", "topic_offset", [0, 1, 2]),
        (f"dedup {GROUP}", "topic_messages/g/messages", "topic_offset", [0, 1, 2]),
        (
            f"archive {GROUP} --threshold 3",
            "topic_messages/g/strong",
            "intensity",
            [4, 8],
        ),
        (f"latest-state {GROUP}", "topic_messages/g/users", "intensity", [8]),
        (
            f"silence-alerts {GROUP} --silence-ms 7000",
            "topic_messages/g/alerts",
            "alert_ms",
            [7000],
        ),
        (
            f"event-time-sessions {GROUP} --threshold 3 --gap-ms 8000",
            "topic_messages/g/sessions",
            "reading_count",
            [2],
        ),
        (
            f"session-profiles {GROUP} --least-count 1",
            "topic_messages/g/sessions",
            "peak_ms",
            [8000],
        ),
        (
            f"location-windows {GROUP} --partitions 0 --window-ms 9000",
            "topic_messages/g/windows",
            "reading_count",
            [2],
        ),
        (
            f"sensor-feed-join {GROUP} --feed {{tables}}/feed_lines.parquet --window-ms 9000",
            "topic_messages/g/windows",
            "feed_total",
            [7],
        ),
    ],
)
def test_commands_write_table_output(spark, tmp_path, command, table, column, values):
    output_dir = run(spark, tmp_path, f"{command} --until end")
    assert to_sorted_rows(spark.read.parquet(str(output_dir / table)), column) == [
        (value,) for value in values
    ]


def test_corrected_sum(spark, tmp_path):
    output_dir = run(
        spark,
        tmp_path,
        f"corrected-sum {FEED} --window-ms 1000 --delay-ms 200 --lateness-ms 1 --until end",
    )
    changes_df = spark.read.parquet(str(output_dir / "sums"))
    assert to_sorted_rows(changes_df.groupBy("window_start_ms").sum("total")) == [
        (0, 5),
        (1000, 2),
    ]


def test_periods_are_committed_separately_and_not_reprocessed_on_rerun(spark, tmp_path):
    command = "count-average --input {tables}/keyed_pairs.parquet --until end"
    for _ in range(2):
        windows_df = spark.read.parquet(
            str(run(spark, tmp_path, f"{command} --period-ms 2") / "windows")
        )
        assert to_sorted_rows(windows_df, "commit", "average") == [(1, 4), (2, 5)]
    with pytest.raises(ValueError, match="needs a new folder"):
        run(spark, tmp_path, command)


@pytest.mark.parametrize(
    "source", ["--generate 1 --until end", f"{TICKS} --wall-clock --until end", TICKS]
)
def test_period_option_requires_recorded_timestamps_and_bounded_input(
    spark, tmp_path, source
):
    with pytest.raises(SystemExit, match="--period-ms"):
        run(spark, tmp_path, f"keyed-window-sum {source} --period-ms 1000")


def test_max_files_per_trigger_splits_backlog_into_micro_batches(spark, tmp_path):
    stream_input = FileStreamInput(spark, tmp_path / "backlog.parquet", MESSAGE_SCHEMA)
    for row in TABLES["topic_messages"]:
        stream_input.deliver([row])
    source = f"--tables {tmp_path} --topic backlog --group g --start earliest --source-option maxFilesPerTrigger=2"
    consumed_df = spark.read.parquet(
        str(
            run(spark, tmp_path, f"consume {source} --until end") / "backlog/g/messages"
        )
    )
    assert to_sorted_rows(consumed_df.groupBy("commit").count()) == [(0, 2), (1, 1)]


@pytest.mark.parametrize(
    ("command", "table", "column", "values"),
    [
        ("log-ingest --watch", "lines", "line_text", ["1 up", "2 up", "5,7"]),
        ("log-window-count --watch", "windows", "line_count", [2]),
        ("corrected-sum --spool", "sums", "total", [7]),
    ],
)
def test_commands_read_text_files(spark, tmp_path, command, table, column, values):
    (tmp_path / "in/nested").mkdir(parents=True)
    (tmp_path / "in/nested/a.txt").write_text("1 up\n2 up\n5,7\n")
    output_dir = run(spark, tmp_path, f"{command} {tmp_path}/in --until end")
    assert to_sorted_rows(spark.read.parquet(str(output_dir / table)), column) == [
        (value,) for value in values
    ]


def test_echo(spark, tmp_path):
    output_dir = run(spark, tmp_path, "echo --lines uno dos tres")
    assert to_sorted_rows(
        spark.read.json(str(output_dir / "lines")), "line_id", "printed"
    ) == [(0, "uno"), (1, "dos"), (2, "tres")]


def test_average_pairs(spark, tmp_path):
    windows_table = SnapshotTable(
        spark,
        run(spark, tmp_path, "average-pairs --pairs 1,3 1,5 2,9 1,7 1,4 1,2")
        / "windows",
    )
    assert to_sorted_rows(windows_table.read()) == [
        (1, 1, 4, "(2,4)"),
        (1, 2, 5, "(2,5)"),
    ]


def test_load_day(spark, tmp_path):
    command = "load-day --input {tables}/topic_messages.parquet --day 1970-01-01 --threshold 3 --gap-ms 8000"
    output_dir = run(spark, tmp_path, command)
    assert to_sorted_rows(
        SessionTable(spark, output_dir / "sessions").read(), "start_ms", "reading_count"
    ) == [(0, 2)]


def test_strict_load(spark, tmp_path):
    with pytest.raises(MalformedInputError, match="topic_offset=2"):
        run(
            spark,
            tmp_path,
            "load-readings --input {tables}/topic_messages.parquet --strict",
        )


def test_plan_writes_result_table(spark, tmp_path):
    output_dir = run(spark, tmp_path, "plan index_topic_reconcile --tables {tables}")
    result_df = SnapshotTable(spark, output_dir / "result").read()
    assert to_sorted_rows(result_df) == [
        ("1,a,4", 1, 2, "ok"),
        ("1,a,8", 1, None, "missing"),
    ]
