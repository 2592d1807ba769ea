"""Synthetic load generators for testing a deployment.

Rows are a deterministic function of a counter and a seed, so they can be generated in parallel and are
identical when a micro-batch is replayed. A *counter* has the columns of Spark's rate source, `value` and `timestamp`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ticks have the keys K0 to K2 and the values 1 to 10; feed lines have the values 0 to 99.
TICK_KEYS = 3
TICK_VALUES = 10
FEED_VALUES = 100


def streaming_counter(spark: SparkSession, rows_per_second: int) -> DataFrame:
    """Return an unbounded counter stream with wall-clock timestamps."""
    return (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )


def batch_counter(
    spark: SparkSession, num_rows: int, step_ms: int, start_ms: int = 0
) -> DataFrame:
    """Return a static counter of `num_rows` rows with timestamps `step_ms` apart."""
    counter = spark.range(num_rows).withColumnRenamed("id", "value")
    return counter.withColumn(
        "timestamp", F.timestamp_millis(F.col("value") * step_ms + start_ms)
    )


def generate_ticks(
    counter: DataFrame, num_sources: int = 2, seed: int = 0
) -> DataFrame:
    """Generate random ticks in `TICK_SCHEMA`, assigned round-robin to `num_sources` source instances."""
    return counter.select(
        F.col("value").alias("tick_id"),
        F.pmod("value", F.lit(num_sources)).alias("source_id"),
        F.col("timestamp").alias("arrived_at"),
        F.concat(
            F.lit("K"), _seeded_random_int(TICK_KEYS, seed, "key").cast("string")
        ).alias("tick_key"),
        (_seeded_random_int(TICK_VALUES, seed, "value") + 1)
        .cast("int")
        .alias("tick_value"),
    )


def generate_feed(counter: DataFrame, seed: int = 0) -> DataFrame:
    """Generate random `epoch_millis,value` lines in `FEED_SCHEMA` for a single connection."""
    return counter.select(
        F.col("value").alias("line_id"),
        F.lit(0).cast("bigint").alias("conn_id"),
        F.col("timestamp").alias("arrived_at"),
        F.format_string(
            "%d,%d",
            F.unix_millis("timestamp"),
            _seeded_random_int(FEED_VALUES, seed, "value"),
        ).alias("line_text"),
    )


def _seeded_random_int(upper_bound: int, seed: int, salt: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "value"), F.lit(upper_bound))
