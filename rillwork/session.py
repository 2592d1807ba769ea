"""Helpers for creating and configuring a Spark session and determining its parallelism."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_SHUFFLE_PARTITIONS = 200

DEFAULT_SETTINGS = {
    # In ANSI mode, a sum that overflows 64 bits fails the job instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Stream handlers rebuild their plans for every micro-batch, and capturing call sites slows that down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default INT96, this type has statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "rillwork",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the core count.

    On a cluster, the fallback is never below Spark's default, because the cluster may still be scaling up
    and a streaming query keeps its initial partition count permanently.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    if configured and configured.isdigit():
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, SPARK_SHUFFLE_PARTITIONS)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of the block, then restore the original values."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
