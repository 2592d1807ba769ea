"""Plans for numeric key-value pairs.

Each key's values are ordered by `arrived_at`, then `pair_id`. Pairs with a null key or value are
ignored. Averages are integers, truncated toward zero.
"""

from pyspark.sql import DataFrame, SparkSession

from rillwork.jobs.pairs import CountAverageJob, CountTimeoutJob
from rillwork.reports.totals import rising_runs_state_machine, running_pair_totals
from rillwork.scratch import resolve_output_folder
from rillwork.sources.tables import read_table, stream_table
from rillwork.streaming.rules import KeyedRuleJob


def keyed_running_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the running count and sum for each key.

    One row per `pair_id`. Skewed keys are summed across multiple tasks.
    """
    return running_pair_totals(read_table(spark, tables, "keyed_pairs"))


def count_window_average_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute the integer average per key over tumbling count windows of two values.

    One row per `pair_key` and `window_no`. `printed` is formatted as `(count,average)` and omits the key. A
    key's last value stays in the job's state and produces no row if it is unpaired.
    """
    job = CountAverageJob(
        stream_table(spark, tables, "keyed_pairs"), resolve_output_folder(spark, output)
    )
    return job.flush(one_delivery=True).windows.read()


def count_window_pending_state(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the unpaired values left in the averaging job's state when it stops.

    One row per `pair_key` with an odd number of values. A new deployment takes this table as its
    `initial_state`.
    """
    job = CountAverageJob(
        stream_table(spark, tables, "keyed_pairs"), resolve_output_folder(spark, output)
    )
    return job.flush(one_delivery=True).export_pending()


def count_window_timeout(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute the average per key over count windows of five values, with a one-minute idle timeout.

    One row per window, identified by `first_pair_id`; `closed_by` is `count` or `idle`. Flushing the
    partial windows of idle keys prevents unbounded state growth.
    """
    job = CountTimeoutJob(
        stream_table(spark, tables, "keyed_pairs"), resolve_output_folder(spark, output)
    )
    return job.finish(one_delivery=True).windows.read()


def keyed_state_rule_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Detect runs of three or more strictly increasing values per key with a user-defined stateful rule.

    One row per `pair_key` and `run_no`, emitted when a pair ends the run. A key's last run may still
    grow, so it stays in the job's state.
    """
    job = KeyedRuleJob(
        stream_table(spark, tables, "keyed_pairs").dropna(
            subset=["pair_key", "pair_value"]
        ),
        resolve_output_folder(spark, output),
        keys=["pair_key"],
        order=["arrived_at", "pair_id"],
        machine=rising_runs_state_machine(),
        number_as="run_no",
    )
    return job.flush(one_delivery=True).results.read()
