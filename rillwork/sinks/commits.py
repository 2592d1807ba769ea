"""Atomic, numbered commits to a folder.

After a failure, Spark replays a micro-batch with the same batch ID. Skipping commit numbers that
already exist therefore gives exactly-once writes. Data is staged in a hidden folder and then
renamed, so the file system must support atomic renames, as for Spark's streaming checkpoints.
"""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillwork.paths import ManagedFolder, PathLike, SharedPath

logger = logging.getLogger(__name__)

PREFIX = "commit="
METADATA_FILE = "_note.json"


class CommitLog:
    """A log of `commit=N` subfolders under `path`, each with data files in one format and optional JSON metadata."""

    def __init__(
        self, spark: SparkSession, path: PathLike, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.file_format = file_format
        self._written: dict[int, ManagedFolder] = {}

    def folder(self, number: int) -> SharedPath:
        return self.path / f"{PREFIX}{number}"

    def __contains__(self, number: int) -> bool:
        return self.folder(number).exists()

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the numbers of completed commits in ascending order."""
        commit_numbers = (
            int(name.removeprefix(PREFIX))
            for name in self.path.names()
            if name.startswith(PREFIX)
        )
        return sorted(
            number for number in commit_numbers if before is None or number < before
        )

    def latest(self, before: int | None = None) -> int | None:
        return max(self.numbers(before), default=None)

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def note(self, number: int) -> dict[str, Any]:
        return json.loads((self.folder(number) / METADATA_FILE).read_text())

    def latest_note(self, before: int | None = None) -> dict[str, Any]:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        number = self.latest(before)
        return {} if number is None else self.note(number)

    def add(
        self,
        number: int,
        df: DataFrame | None,
        metadata: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
        skip_empty: bool = False,
        counted: bool = False,
    ) -> None:
        """Write commit `number` unless it already exists.

        With `skip_empty`, empty input creates no commit. With `counted`, the metadata stores the row count as `rows`.
        """
        if number in self:
            logger.debug("%s is already there", self.folder(number))
            return
        staging_folder = self.path.new_folder("_attempt")
        try:
            row_count = (
                0
                if df is None
                else self._write(
                    df, staging_folder, partition_by, skip_empty or counted
                )
            )
            if metadata is not None:
                (staging_folder / METADATA_FILE).write_text(
                    json.dumps({**metadata, "rows": row_count} if counted else metadata)
                )
            if row_count or not skip_empty:
                self._written[number] = staging_folder.move_to(self.folder(number))
        finally:
            staging_folder.discard()
        if skip_empty and row_count:
            logger.info("%d rows appended in %s", row_count, self.folder(number))

    def read(self, numbers: Iterable[int], schema: StructType) -> DataFrame:
        """Read the given commits into a single DataFrame."""
        folders = [str(self.folder(number)) for number in numbers]
        if not folders:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return self.spark.read.load(
            folders, self.file_format, schema, recursiveFileLookup=True
        )

    def expire(self, keep: Iterable[int]) -> None:
        """Discard commits written by this instance, except those in `keep`. Commits from other runs are retained."""
        for number in self._written.keys() - set(keep):
            self._written.pop(number).discard()

    def hide_superseded(self) -> None:
        """Hide all but the latest commit. Folders without metadata were written externally and are left untouched."""
        for number in self.numbers()[:-1]:
            if (self.folder(number) / METADATA_FILE).exists():
                self.folder(number).hide()
                if number in self._written:
                    self._written[number] = ManagedFolder(
                        self.spark, self.folder(number).hidden()
                    )

    def _write(
        self,
        df: DataFrame,
        folder: ManagedFolder,
        partition_by: Sequence[str],
        counted: bool,
    ) -> int | None:
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("rows")) if counted else df
        df.write.format(self.file_format).mode("append").partitionBy(
            *partition_by
        ).save(str(folder))
        return observation.get["rows"] if counted else None


def record_or_validate_settings(
    folder: SharedPath, **settings: int | bool | str
) -> None:
    """Record the settings for the state in `folder` on first use, and raise `ValueError` if they later differ.

    Windows opened with one length or gap cannot be resumed with another.
    """
    settings_log = CommitLog(folder.spark, folder / "_settings")
    settings_log.add(0, None, settings)
    if (recorded := settings_log.latest_note()) != settings:
        raise ValueError(
            f"{folder} was started with {recorded}; {settings} needs a new folder"
        )
