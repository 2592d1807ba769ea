"""Persisted sketches that answer approximate queries without rescanning the source data."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import utc_day
from rillwork.operators.sketches import (
    bloom_filter_word_count,
    build_bloom_filter,
    probe_bloom_filter,
)
from rillwork.paths import PathLike
from rillwork.sinks.tables import SnapshotTable

# 2^14 registers: a standard error of 0.8% in about 8 KB, and far less space for small sets.
DISTINCT_SKETCH_BITS = 14


class DistinctUsersSketch:
    """HyperLogLog sketches of distinct users per location and UTC day."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.summaries = SnapshotTable(spark, path)

    def build(self, readings: DataFrame) -> None:
        """Build daily sketches from `readings` and overwrite the stored ones."""
        grouped = readings.groupBy("location", utc_day("arrived_ms").alias("day"))
        sketch = F.hll_sketch_agg("user_id", DISTINCT_SKETCH_BITS)
        self.summaries.replace(
            grouped.agg(F.count("*").alias("reading_count"), sketch.alias("sketch"))
        )

    def by_day(self) -> DataFrame:
        """Return the exact `reading_count` and estimated distinct `users` per location and `day`."""
        return self.summaries.read().select(
            "location",
            "day",
            "reading_count",
            _estimate_distinct_users(F.col("sketch")),
        )

    def between(
        self, first: datetime.date | None = None, last: datetime.date | None = None
    ) -> DataFrame:
        """Return `reading_count` and estimated `users` per location over an inclusive date range; both bounds are optional."""
        daily_sketches = self.summaries.read()
        if first:
            daily_sketches = daily_sketches.where(F.col("day") >= first)
        if last:
            daily_sketches = daily_sketches.where(F.col("day") <= last)
        reading_count = F.sum("reading_count").alias("reading_count")
        return daily_sketches.groupBy("location").agg(
            reading_count, _estimate_distinct_users(F.hll_union_agg("sketch"))
        )


class IndexBloomFilter:
    """A Bloom filter of indexed document IDs, using about three bytes per ID at a 1% false positive rate."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.summary = SnapshotTable(spark, path)

    def build(self, index: DataFrame) -> None:
        """Build a filter sized for `index` and overwrite the stored one."""
        word_count = bloom_filter_word_count(index.count())
        self.summary.replace(
            build_bloom_filter(index, "doc_id", word_count), words=word_count
        )

    def probe(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a `maybe_indexed` flag, which is false only if the text is definitely not in the index."""
        return probe_bloom_filter(
            df,
            text_col,
            self.summary.read(),
            self.summary.note()["words"],
            "maybe_indexed",
        )


def _estimate_distinct_users(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch).alias("users")
