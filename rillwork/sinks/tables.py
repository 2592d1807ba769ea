"""File-backed append, snapshot, buffer and upsert tables.

Every write has a commit number, usually its batch ID, and repeating a number is a no-op.
Reading with `before` returns the state that micro-batch saw on its first attempt.
"""

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillwork.operators.basics import fingerprint, join_null_safe
from rillwork.paths import PathLike, SharedPath
from rillwork.scratch import materialize
from rillwork.sinks.commits import CommitLog

LINE_SCHEMA = "value string"
# Retain superseded files for this many writes to support replays and in-flight readers.
VERSIONS_KEPT = 8
# An upsert table compacts its parts once this many accumulate at the same level.
PARTS_PER_FOLD = 8
MAX_LISTED_KEYS = 256


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types."""
    return rows.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in schema
        )
    )


class AppendTable:
    """An append-only table. Any Spark job can read its folder directly."""

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.commits = CommitLog(spark, path, file_format)

    def append(self, rows: DataFrame, number: int) -> DataFrame:
        """Append `rows` and return the committed rows. A replay returns what the first attempt wrote."""
        self.commits.add(number, conform_to_schema(rows, self.schema), skip_empty=True)
        return self.commits.read(
            [number] if number in self.commits else [], self.schema
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows appended so far."""
        return self.commits.read(self.commits.numbers(before), self.schema)

    def stream(self) -> DataFrame:
        """Read the table as a stream for a downstream job."""
        reader = self.commits.spark.readStream.format(self.commits.file_format).schema(
            self.schema
        )
        return reader.option("recursiveFileLookup", True).load(
            str(self.commits.path.make_folder())
        )


class SnapshotTable:
    """A table that each write fully overwrites. Readers see the previous version until the write commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: str | None = None,
        file_format: str = "parquet",
    ):
        self.schema = StructType.fromDDL(schema) if schema else None
        self.commits = CommitLog(spark, path, file_format)

    def replace(
        self,
        rows: DataFrame,
        number: int | None = None,
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> DataFrame:
        """Commit `rows` and `metadata` as the latest version and return the committed rows.

        Omitting `number` marks a non-streaming write. Only streaming replays need earlier versions, so
        it hides them, which lets any tool read the table's folder directly.
        """
        is_streaming = number is not None
        number = number if is_streaming else self.commits.next_number()
        rows = conform_to_schema(rows, self.schema) if self.schema else rows
        self.commits.add(
            number,
            rows,
            {"schema": rows.schema.jsonValue(), **metadata},
            partition_by,
            counted=is_streaming,
        )
        if not is_streaming:
            self.commits.hide_superseded()
        self.commits.expire(
            keep=(self.commits.numbers() if is_streaming else range(number + 1))[
                -VERSIONS_KEPT:
            ]
        )
        return self.commits.read([number], rows.schema)

    def replace_if_changed(self, rows: DataFrame) -> DataFrame:
        """Like `replace`, but skip the write if the content is unchanged."""
        if not self.exists() or fingerprint(self.read()) != fingerprint(rows):
            return self.replace(rows)
        self.commits.hide_superseded()
        return self.read()

    def clear(self, number: int) -> None:
        """Commit an empty version without running a Spark job. Requires a declared schema."""
        self.commits.add(
            number, None, {"schema": self.schema.jsonValue()}, counted=True
        )

    def is_empty(self, before: int | None = None) -> bool:
        """Return whether the table is known to be empty, without running a Spark job."""
        metadata = self.note(before)
        return not metadata or metadata.get("rows") == 0

    def exists(self, before: int | None = None) -> bool:
        return self.commits.latest(before) is not None

    def note(self, before: int | None = None) -> dict[str, Any]:
        """Return the commit metadata of the latest version."""
        return self.commits.latest_note(before)

    def current_folder(self) -> SharedPath:
        """Return the latest version's folder, for tools that read the files directly."""
        return self.commits.folder(self.commits.next_number() - 1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version. A table with a declared schema is empty until its first write."""
        latest = self.commits.numbers(before)[-1:]
        if not latest and not self.schema:
            raise FileNotFoundError(f"nothing has been written to {self.commits.path}")
        return self.commits.read(
            latest, self.schema or StructType.fromJson(self.note(before)["schema"])
        )


def publish_snapshot(rows: DataFrame, path: PathLike) -> DataFrame:
    """Overwrite the `SnapshotTable` at `path` with `rows` and return the committed rows."""
    return SnapshotTable(rows.sparkSession, path).replace(rows)


class BufferTable(SnapshotTable):
    """A table that buffers rows until they are flushed together. Buffered rows are never rewritten."""

    def extend(
        self, rows: DataFrame | None, number: int, afresh: bool, **metadata: Any
    ) -> None:
        """Append `rows`, if any, to the buffer. If `afresh` is true, clear the buffer first."""
        prev_parts = self._parts(number)
        rows = (
            conform_to_schema(rows, self.schema)
            if self.schema and rows is not None
            else rows
        )
        schema = (
            self.note(number).get("schema") if rows is None else rows.schema.jsonValue()
        )
        self.commits.add(
            number,
            rows,
            {"schema": schema, "earlier": [] if afresh else prev_parts, **metadata},
            counted=True,
        )
        self.commits.expire(
            keep=[*prev_parts, *self.commits.numbers()[-VERSIONS_KEPT:]]
        )

    def is_empty(self, before: int | None = None) -> bool:
        return not self._parts(before)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the buffered rows. Requires a declared schema or an earlier write that recorded one."""
        return self.commits.read(
            self._parts(before),
            self.schema or StructType.fromJson(self.note(before)["schema"]),
        )

    def _parts(self, before: int | None) -> list[int]:
        if (latest := self.commits.latest(before)) is None:
            return []
        metadata = self.commits.note(latest)
        return metadata.get("earlier", []) + (
            [] if metadata.get("rows") == 0 else [latest]
        )


class UpsertTable:
    """A keyed merge-on-read table. Each write appends only its changed rows.

    Each column takes its latest value unless `merge` maps it to an aggregate, such as `F.sum`.
    Small parts are compacted into larger ones as they accumulate, so a reader opens few folders and a row
    is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: str,
        keys: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.commits = CommitLog(spark, path)
        self._merge = dict(merge or {})
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _number bigint, _removed boolean"
        )
        self._recent_parts: deque[list[int]] = deque(maxlen=VERSIONS_KEPT)

    def upsert(
        self,
        rows: DataFrame,
        number: int | None = None,
        removed: Column | None = None,
        **metadata: Any,
    ) -> None:
        """Upsert `rows`, which must be unique by key. Rows where `removed` is true delete their key instead."""
        if removed is not None and self._merge:
            raise ValueError(
                "rows cannot be removed from a table that accumulates values"
            )
        number = self.commits.next_number() if number is None else number
        if number in self.commits:
            return
        system_cols = {
            "_number": F.lit(number),
            "_removed": F.lit(False) if removed is None else removed,
        }
        changes = conform_to_schema(rows.withColumns(system_cols), self._stored_schema)

        prev_metadata = self.note(number)
        retained_parts, parts_to_compact, level = _plan_compaction(
            prev_metadata.get("parts", [])
        )
        if parts_to_compact:
            changes = self._merged(
                changes.unionByName(
                    self.commits.read(parts_to_compact, self._stored_schema)
                )
            )
            # Sort by key to enable data skipping on key ranges.
            changes = changes.sortWithinPartitions(*self.keys)
        if not retained_parts:
            changes = changes.where(~F.col("_removed"))
        parts = [*retained_parts, (number, level)]
        self.commits.add(number, changes, {**prev_metadata, **metadata, "parts": parts})
        self._recent_parts.append([part for part, _ in parts])
        self.commits.expire(keep=chain.from_iterable(self._recent_parts))

    def exists(self, before: int | None = None) -> bool:
        return self.commits.latest(before) is not None

    def note(self, before: int | None = None) -> dict[str, Any]:
        """Return the merged metadata of all commits so far; later values override earlier ones."""
        return self.commits.latest_note(before)

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return one row per key.

        `narrow` filters before the merge. If it keeps a version of a row, it must keep all later versions too.
        """
        parts = self._parts(before)
        versions = self.commits.read(parts, self._stored_schema)
        versions = narrow(versions) if narrow else versions
        merged = self._merged(versions) if len(parts) > 1 else versions
        return merged.where(~F.col("_removed")).select(*self.schema.names)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Materialize and return the rows matching `keys_df`, which has some or all of the key columns.

        If its first column has few distinct values, they are pushed down as a filter, so that a small
        micro-batch skips most of a large table. Otherwise this does a full table scan.
        """
        if not self.exists(before):
            return self.read(before)
        distinct_keys = keys_df.distinct()
        leading_col = F.col(keys_df.columns[0])
        key_values = [
            value
            for (value,) in keys_df.select(leading_col)
            .dropna()
            .distinct()
            .take(MAX_LISTED_KEYS + 1)
        ]

        def filter_by_keys(versions: DataFrame) -> DataFrame:
            if len(key_values) <= MAX_LISTED_KEYS and all(
                isinstance(value, int | str) for value in key_values
            ):
                versions = versions.where(
                    leading_col.isin(key_values) | leading_col.isNull()
                )
            return join_null_safe(
                versions, distinct_keys, distinct_keys.columns, "left_semi"
            )

        return materialize(self.read(before, filter_by_keys), "looked-up")

    def changes(self) -> DataFrame:
        """Return the unmerged rows, for readers that do their own aggregation."""
        return self.commits.read(self._parts(None), self.schema)

    def _parts(self, before: int | None) -> list[int]:
        return [part for part, _ in self.note(before).get("parts", [])]

    def _merged(self, versions: DataFrame) -> DataFrame:
        def merge_column(name: str) -> Column:
            return (
                self._merge[name](name)
                if name in self._merge
                else F.max_by(name, "_number")
            ).alias(name)

        aggregates = [
            merge_column(name)
            for name in self._stored_schema.names
            if name not in self.keys
        ]
        return conform_to_schema(
            versions.groupBy(*self.keys).agg(*aggregates), self._stored_schema
        )


def _plan_compaction(
    parts: list[tuple[int, int]],
) -> tuple[list[tuple[int, int]], list[int], int]:
    """Return the parts to retain, the commit numbers to compact into the new part, and the new part's level.

    `parts` holds (commit number, level) pairs, oldest first.
    """
    parts_to_compact = []
    level = 0
    max_per_level = PARTS_PER_FOLD - 1
    while [part_level for _, part_level in parts[-max_per_level:]] == [
        level
    ] * max_per_level:
        parts_to_compact += [number for number, _ in parts[-max_per_level:]]
        parts, level = parts[:-max_per_level], level + 1
    return parts, parts_to_compact, level
