"""Materialize intermediate results so that they survive executor loss.

Lineage is truncated by writing Parquet under the shared folder configured in
`spark.checkpoint.dir`. A materialized table also has a known size, so the planner broadcasts it
only when it is small and shuffles it otherwise.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rillwork.paths import ManagedFolder, PathLike, SharedPath
from rillwork.session import is_local

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local mode may fall back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillwork-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, name: str) -> ManagedFolder:
    """Create a shared folder that is cleaned up with the enclosing `scratch_scope`, or at exit if there is none."""
    folder = (SharedPath(spark, checkpoint_root(spark)) / "rillwork").new_folder(name)
    scope = _scope.get()
    if scope is None:
        folder.discard_at_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the block's scratch folders on exit so that they do not accumulate in a long-running job."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def resolve_output_folder(
    spark: SparkSession, output_path: PathLike | None
) -> SharedPath:
    """Return `output_path` if provided, otherwise a new scratch folder for temporary output."""
    return (
        create_scratch_folder(spark, "output")
        if output_path is None
        else SharedPath(spark, output_path)
    )


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Compute `rows` once, write the result to a scratch folder and read it back."""
    return materialize_with_metrics(rows, name)[0]


def materialize_with_metrics(
    rows: DataFrame, name: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the table-level aggregates in `measures` in the same pass."""
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession, name), measures
    )


class IterationCheckpoint:
    """A checkpoint replaced on each iteration. Storing a version discards the previous one, so do not read it again."""

    def __init__(self, name: str):
        self._name = name
        self._current: ManagedFolder | None = None

    def store(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize `rows` as `materialize_with_metrics` does, then discard the previous version."""
        previous, self._current = self._current, create_scratch_folder(
            rows.sparkSession, self._name
        )
        result = _write_and_reload(rows, self._current, measures)
        if previous:
            previous.discard()
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(
    rows: DataFrame, folder: ManagedFolder, measures: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    path = str(folder / "rows")
    observation = Observation()
    if measures:
        rows = rows.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), (
        observation.get if measures else {}
    )
