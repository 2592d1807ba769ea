"""Helpers for building small tables, feeding streams and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillwork.plans.catalog import get_all_plans
from rillwork.schemas import SCHEMAS
from rillwork.sources.tables import stream_parquet

# 2024-03-04 00:00 UTC.
MONDAY_MS = 1_709_510_400_000


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows, with timestamps given in epoch milliseconds."""
    target_schema = to_arrow_schema(StructType.fromDDL(schema))
    input_schema = pa.schema(
        f.with_type(pa.timestamp("ms", "UTC")) if pa.types.is_timestamp(f.type) else f
        for f in target_schema
    )
    return pa.Table.from_pylist(
        [dict(zip(input_schema.names, row, strict=True)) for row in rows], input_schema
    ).cast(target_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def messages(
    *timed_payloads: tuple[int, str | None], first_offset: int = 0
) -> list[tuple]:
    """Build single-partition topic rows from (arrival time, payload) pairs. Send time equals arrival time."""
    return [
        (0, offset, None, ts, ts, payload)
        for offset, (ts, payload) in enumerate(timed_payloads, first_offset)
    ]


def expected_sql(plan_name: str) -> str | None:
    """Return the reference SQL for a plan, or None if it has no SQL equivalent."""
    return getattr(
        import_module(f"{get_all_plans()[plan_name].__module__}_sql"),
        plan_name.upper(),
        None,
    )


def query(tables_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(actual_df: DataFrame, tables_dir: str, sql: str) -> None:
    expected = query(tables_dir, sql)
    assert actual_df.columns == expected.columns
    actual_counts, expected_counts = (
        Counter(map(_normalize_row, rows))
        for rows in (actual_df.collect(), expected.fetchall())
    )
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (unexpected, missing) == ([], [])


def text_lines(folder: Path) -> list[str]:
    """Read the lines of all committed text files under `folder`."""
    files = sorted(
        file
        for file in folder.rglob("part-*.txt")
        if file.parent.name.startswith("commit=")
    )
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]


class FileStreamInput:
    """A streaming file source that tests feed by writing rows to a Parquet folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        schema: str,
        rows: Sequence[Sequence] = (),
    ):
        folder.mkdir(parents=True)
        self._folder = folder
        self._schema = schema
        self._deliveries = 0
        self.stream = stream_parquet(spark, folder, schema)
        if rows:
            self.deliver(rows)

    def deliver(self, rows: Iterable[Sequence]) -> None:
        self._deliveries += 1
        pq.write_table(arrow_table(self._schema, rows), self._folder / ".incoming")
        (self._folder / ".incoming").rename(
            self._folder / f"{self._deliveries}.parquet"
        )


def _normalize_row(row: Sequence) -> tuple:
    return tuple(
        f"{value:.12g}" if isinstance(value, float) else value for value in row
    )
