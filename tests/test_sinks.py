"""Verify that writes to file-backed tables are idempotent and atomic."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from rillwork.schemas import INDEX_SCHEMA
from rillwork.sinks.callbacks import line_sink, row_sink, tee
from rillwork.sinks.index import ElasticsearchIndex, FileBackedIndex, documents
from rillwork.sinks.tables import AppendTable, SnapshotTable, UpsertTable
from tests.support import frame, to_sorted_rows, text_lines

SCHEMA = "key string, amount bigint"


def make_failing_df(spark):
    return frame(spark, SCHEMA, [("a", 1)]).withColumn(
        "amount", F.raise_error("key").cast("bigint")
    )


def test_append_ignores_replayed_and_empty_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(frame(spark, SCHEMA, [("a", 1)]), 0)
    assert to_sorted_rows(table.append(frame(spark, SCHEMA, [("other", 9)]), 0)) == [
        ("a", 1)
    ]
    assert to_sorted_rows(table.append(frame(spark, SCHEMA, []), 1)) == []
    table.append(frame(spark, SCHEMA, [("a", 1)]), 2)

    assert table.commits.numbers() == [0, 2]
    assert to_sorted_rows(table.read(before=2)) == [("a", 1)]
    assert to_sorted_rows(spark.read.parquet(str(tmp_path)), "key", "amount") == [
        ("a", 1),
        ("a", 1),
    ]


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame(spark, SCHEMA, [("a", 1)]), origin="first")
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark), origin="second")

    assert [path.name for path in tmp_path.iterdir()] == ["commit=0"]
    assert to_sorted_rows(table.read()) == [("a", 1)]
    assert table.note()["origin"] == "first"


def test_retention_only_deletes_versions_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rillwork.sinks.tables.VERSIONS_KEPT", 1)
    df = frame(spark, SCHEMA, [("a", 1)])
    SnapshotTable(spark, str(tmp_path)).replace(df)
    reopened_table = SnapshotTable(spark, str(tmp_path))
    reopened_table.replace(df)
    reopened_table.replace(df)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_commit-0", "commit=2"]


def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rillwork.sinks.tables.PARTS_PER_FOLD", 2)
    monkeypatch.setattr("rillwork.sinks.tables.VERSIONS_KEPT", 2)
    table, rng, expected = (
        UpsertTable(spark, str(tmp_path), SCHEMA, ["key"]),
        random.Random(1),
        {},
    )
    for batch_id in range(7):
        previous_state = dict(expected)
        changes = {
            key: rng.choice([None, batch_id, batch_id])
            for key in rng.sample(["a", "b", "c", "", None], 3)
        }
        table.upsert(
            frame(spark, SCHEMA, changes.items()), batch_id, removed=F.isnull("amount")
        )
        expected = {
            key: amount
            for key, amount in (expected | changes).items()
            if amount is not None
        }

    assert dict(table.read().collect()) == expected
    assert dict(table.read(before=6).collect()) == previous_state
    matched_df = table.lookup(frame(spark, "key string", [(None,), ("a",), ("a",)]))
    assert dict(matched_df.collect()) == {
        key: expected[key] for key in (None, "a") if key in expected
    }
    assert table.commits.numbers() == [3, 5, 6]


def test_index_applies_writes_exactly_once_across_writers(spark, tmp_path):
    def make_documents(*texts):
        return documents(
            frame(spark, "text string, at timestamp", [(text, 5) for text in texts]),
            "text",
            "at",
        )

    index = FileBackedIndex(spark, str(tmp_path))
    index.load(
        frame(
            spark, INDEX_SCHEMA, [("m2", {"data": "edited"}, 4, 0), ("old", None, 1, 0)]
        )
    )
    for _ in range(2):
        index.writer("first")(make_documents("m1", "m2", "m1", None), 0)
    index.writer("second/b")(make_documents("m1", ""), 0)
    assert to_sorted_rows(index.read(), "doc_id", "doc_source.data", "doc_version") == [
        ("", "", 1),
        ("m1", "m1", 3),
        ("m2", "m2", 5),
        ("old", None, 1),
    ]


def test_elasticsearch_index_passes_document_body_and_id_to_connector(spark, tmp_path):
    class Recording(DataSource, DataSourceWriter):
        """Fake connector that writes one file per document, named after the index and the mapped ID."""

        def writer(self, schema, overwrite):
            return self

        def write(self, rows):
            for body in (row.asDict() for row in rows):
                filename = f"{self.options['es.resource']}-{body[self.options['es.mapping.id']]}"
                del body[self.options["es.mapping.exclude"]]
                (tmp_path / filename).write_text(str(body))
            return WriterCommitMessage()

    spark.dataSource.register(Recording)
    index = ElasticsearchIndex("search.invalid:9200", "readings", connector="Recording")
    index.writer("any")(frame(spark, INDEX_SCHEMA, [("m", {"data": "m"}, 1, 0)]), 0)
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "readings-m": "{'data': 'm'}"
    }


def test_tee_writes_to_line_sink_and_row_sink(spark, tmp_path):
    total_amount = spark.sparkContext.accumulator(0)
    sink = tee(
        line_sink(spark, str(tmp_path), "amount"),
        row_sink(lambda row: total_amount.add(row.amount)),
    )
    sink(frame(spark, SCHEMA, [("a", 3), ("b", 4)]), 0)
    assert (sorted(text_lines(tmp_path)), total_amount.value) == (["3", "4"], 7)
