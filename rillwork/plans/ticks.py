"""Plans for ticks from parallel sources.

Windows are aligned to the epoch and based on `arrived_at`, so no tick is ever late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import MINUTE_MS
from rillwork.jobs.ticks import KeyedWindowSumJob, SlidingSumJob, SourceStatsJob
from rillwork.operators.windows import reduce_windows
from rillwork.reports.totals import recency_score, tick_median, tick_rollup
from rillwork.schemas import TICK_SCHEMA
from rillwork.scratch import resolve_output_folder
from rillwork.session import parallelism
from rillwork.sinks.tables import publish_snapshot
from rillwork.sources.parallel import ReplaySource, read_parallel_stream
from rillwork.sources.tables import read_table, stream_table
from rillwork.streaming.rules import WindowRuleJob


def keyed_window_sum_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sum tick values by key over five-second tumbling windows of arrival time.

    One row per `tick_key` and `window_start_ms`. When a window closes, its `total` is also printed on its own.
    """
    job = KeyedWindowSumJob(
        stream_table(spark, tables, "keyed_ticks"), resolve_output_folder(spark, output)
    )
    return job.finish(one_delivery=True).windows.read().drop("tick_count")


def live_keyed_window_sum(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the keyed window sum on wall-clock time until the last window closes, then aggregate the output by key.

    One row per `tick_key`. `tick_count` and `total` verify that no data was lost; the number of `windows`
    depends on when the job ran.
    """
    job = KeyedWindowSumJob(
        stream_table(spark, tables, "keyed_ticks"),
        resolve_output_folder(spark, output),
        wall_clock=True,
    )
    window_sums = job.start(poll_ms=0).drain().windows.read()
    return window_sums.groupBy("tick_key").agg(
        F.sum("tick_count").alias("tick_count"),
        F.sum("total").alias("total"),
        F.count("*").alias("windows"),
    )


def tick_sliding_sum(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute the sum and average per key over thirty-second windows that slide every five seconds.

    One row per `tick_key` and `window_start_ms`. Each tick belongs to six windows, which smooths the
    five-second sums.
    """
    job = SlidingSumJob(
        stream_table(spark, tables, "keyed_ticks"), resolve_output_folder(spark, output)
    )
    return job.finish(one_delivery=True).windows.read()


def tick_window_rollup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Roll up the keyed sums at five-second, minute, hour and day granularity into one dashboard table.

    One row per `window_ms`, `tick_key` and `window_start_ms`. `peak_total` is the largest five-second sum
    in the window, so spikes stay visible at coarser granularities.
    """
    return publish_snapshot(
        tick_rollup(read_table(spark, tables, "keyed_ticks")),
        resolve_output_folder(spark, output) / "rollup",
    )


def tick_median_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Emit the median tick value per key as each one-minute window closes.

    One row per `tick_key` and `window_start_ms`. Unlike a sum, `median_value` shows shifts in the values
    independently of volume. It requires every row in the window, so `WindowRuleJob` buffers them until it closes.
    """
    job = WindowRuleJob(
        stream_table(spark, tables, "keyed_ticks").select(
            "tick_key", "arrived_at", "tick_value"
        ),
        resolve_output_folder(spark, output),
        keys=["tick_key"],
        time="arrived_at",
        rule=tick_median,
        result_schema="tick_key string, window_start_ms bigint, tick_count bigint, median_value int",
        window_ms=MINUTE_MS,
    )
    return job.finish(one_delivery=True).windows.read()


def window_custom_reduce(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a recency-weighted score per key and window with a custom reducer.

    One row per `tick_key` and `window_start_ms`. Each value is added to half the accumulated `score`.
    Demonstrates `reduce_windows` with an order-dependent reducer that no built-in aggregate can express.
    """
    ticks = read_table(spark, tables, "keyed_ticks").withColumn(
        "tick_value", F.col("tick_value").cast("bigint")
    )
    scores = reduce_windows(
        ticks, ["tick_key"], "arrived_at", "tick_id", "tick_value", recency_score
    )
    return scores.withColumnsRenamed({"value_count": "tick_count", "result": "score"})


def custom_parallel_source(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Replay the ticks through a custom parallel source and report statistics per source instance.

    One row per `source_id`, with its `tick_count`, `total` and last tick, for detecting stalled
    instances.
    """
    output_folder = resolve_output_folder(spark, output)
    ticks = read_table(spark, tables, "keyed_ticks")
    num_readers = parallelism(spark)
    source = ReplaySource.record(
        ticks,
        "source_id",
        ["arrived_at", "tick_id"],
        output_folder / "recording",
        num_readers,
    )
    job = SourceStatsJob(
        read_parallel_stream(spark, source, TICK_SCHEMA, num_readers), output_folder
    )
    return job.start(poll_ms=0).drain().accounts.read()
