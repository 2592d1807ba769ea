"""Batch and streaming readers for inputs stored as Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillwork.paths import PathLike, SharedPath
from rillwork.schemas import SCHEMAS


def read_table(spark: SparkSession, base_path: PathLike, name: str) -> DataFrame:
    """Read the table `name` from the file or folder `<name>.parquet` under `base_path`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")


def stream_table(spark: SparkSession, base_path: PathLike, name: str) -> DataFrame:
    """Like `read_table`, but return a streaming DataFrame."""
    return stream_parquet(spark, f"{base_path}/{name}.parquet", SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: PathLike, schema: str, **options: str
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream. `options` are passed to Spark's file source.

    By default each micro-batch reads all new files, so row order across a backlog of files does not
    matter. `maxBytesPerTrigger` limits the batch size; for jobs that depend on arrival order, use it
    only if the files were written in that order. Otherwise see `sources.replay`.
    """
    location = SharedPath(spark, path)
    reader = spark.readStream.schema(schema).options(**options)
    # Spark streams only from folders and glob patterns, so read a single file through a glob that matches only it.
    source = (
        location.parent / f"{{{location.name}}}" if location.is_file() else location
    )
    return reader.parquet(str(source)).select(*StructType.fromDDL(schema).names)
