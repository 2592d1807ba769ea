"""Stream from a user-defined parallel source through Spark's Python data source API."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol, Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillwork.paths import PathLike
from rillwork.sinks.tables import SnapshotTable


class ParallelSource(Protocol):
    """A source shared by several readers. Each reader has an integer offset that starts at 0.

    Offsets are saved in the stream's checkpoint. Rereading an offset range must return the same
    rows, so that a job can resume and Spark can retry a failed task.
    """

    def available(self, reader_id: int, readers: int) -> int:
        """Return the end offset currently available to this reader."""

    def read(
        self, reader_id: int, readers: int, start: int, end: int
    ) -> Iterator[pa.RecordBatch | tuple]:
        """Yield the rows from offset `start` (inclusive) to `end` (exclusive). Runs on an executor."""


def read_parallel_stream(
    spark: SparkSession, source: ParallelSource, schema: str, readers: int
) -> DataFrame:
    """Read `source` as a stream with `readers` tasks. The reader count must not change across restarts."""
    if readers < 1:
        raise ValueError("a source needs at least one reader")
    format_name = f"parallel_source_{uuid.uuid4().hex}"

    class ParallelDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _Reader(source, readers)

    spark.dataSource.register(ParallelDataSource)
    return spark.readStream.format(format_name).schema(schema).load()


@dataclass(frozen=True)
class ReplaySource:
    """A `ParallelSource` that replays a table, reading each source instance in order through a single reader.

    Instances are hashed into `lanes` partitions, stored as subfolders of `folder` and assigned to readers
    round-robin. A reader's offset counts its partitions. Each task lists its own files, so it never
    receives the file list of another reader.
    """

    folder: str
    lanes: int
    schema: pa.Schema

    @classmethod
    def record(
        cls,
        df: DataFrame,
        instance_col: str,
        order_by: Sequence[str],
        path: PathLike,
        lanes: int,
    ) -> Self:
        """Write `df` to `path`, unless an earlier run already has, and return a source that replays it."""
        bucketed_df = df.withColumn(
            "lane", F.pmod(F.xxhash64(instance_col), F.lit(lanes)).cast("int")
        )
        sorted_df = bucketed_df.repartitionById(lanes, "lane").sortWithinPartitions(
            "lane", instance_col, *order_by
        )
        table = SnapshotTable(df.sparkSession, path)
        if not table.exists():
            table.replace(sorted_df, partition_by=["lane"], lanes=lanes)
        return cls(
            table.current_folder().uri(),
            table.note()["lanes"],
            to_arrow_schema(df.schema),
        )

    def available(self, reader_id: int, readers: int) -> int:
        return len(range(reader_id, self.lanes, readers))

    def read(
        self, reader_id: int, readers: int, start: int, end: int
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(self.folder)
        for partition_id in range(reader_id, self.lanes, readers)[start:end]:
            entries = file_system.get_file_info(
                FileSelector(f"{root}/lane={partition_id}", allow_not_found=True)
            )
            for path in sorted(
                entry.path for entry in entries if entry.extension == "parquet"
            ):
                with pq.ParquetFile(
                    path, filesystem=file_system, coerce_int96_timestamp_unit="us"
                ) as file:
                    yield from (
                        batch.cast(self.schema) for batch in file.iter_batches()
                    )


class _Reader(DataSourceStreamReader):
    def __init__(self, source: ParallelSource, readers: int):
        self._source = source
        self._readers = readers

    def initialOffset(self) -> dict:
        return {"positions": [0] * self._readers}

    def latestOffset(self) -> dict:
        return {
            "positions": [
                self._source.available(reader_id, self._readers)
                for reader_id in range(self._readers)
            ]
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if len(start["positions"]) != self._readers:
            raise ValueError(
                f"the checkpoint was written with {len(start['positions'])} readers"
            )
        return [
            InputPartition(task)
            for task in zip(range(self._readers), start["positions"], end["positions"])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch | tuple]:
        reader_id, start, end = partition.value
        return iter(self._source.read(reader_id, self._readers, start, end))
