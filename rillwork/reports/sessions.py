"""Diagnostics for the sensor job: retained readings, open sessions at each stop, and parameter sweeps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.functions.numbers import integer_divide, zero_if_null, sum_where
from rillwork.functions.times import DAY_MS, utc_day, window_start
from rillwork.operators.aggregates import (
    EXACT_SUM_TYPE,
    Aggregate,
    integer_moments,
    alias_columns,
)
from rillwork.operators.ordered import (
    sample_for_skew_detection,
    preceding_max,
    running_count,
    running_max,
    running_sum,
    scan,
    split_by_key_skew,
)
from rillwork.operators.parsing import parse_readings
from rillwork.operators.readings import (
    DEFAULT_SESSION_CONFIG,
    SESSION_KEYS,
    SessionConfig,
    readings,
    sessionize_readings,
    session_summary,
    strong_readings,
)
from rillwork.operators.sketches import quantile_sketch, quantiles
from rillwork.scratch import materialize
from rillwork.session import parallelism

READING_ORDER = ("arrived_ms", "topic_partition", "topic_offset")
# Grouping by the summary's fields instead of its formatted string preserves the sessions' partitioning.
SUMMARY_FIELDS = (*SESSION_KEYS, "average_intensity", "reading_count")
CANDIDATE_THRESHOLDS = (0, 5, 10)
CANDIDATE_GAPS_MS = (1000, 5000, 30_000, 300_000)
INTENSITY_LEVELS = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def intensity_profile() -> Aggregate:
    """Build a session aggregate: reading count, intensity mean and stddev, and the peak with its earliest time."""
    moments = integer_moments(
        "intensity",
        count="reading_count",
        mean="mean_intensity",
        stddev="stddev_intensity",
    )
    peak = F.struct("intensity", (-F.col("arrived_ms")).alias("earliness"))
    return Aggregate(
        summarise={**moments.summarise, "peak": F.max(peak)},
        merge={**moments.merge, "peak": F.max("peak")},
        finish={
            **moments.finish,
            "peak_intensity": F.col("peak.intensity"),
            "peak_ms": -F.col("peak.earliness"),
        },
    )


def intensity_range() -> Aggregate:
    """Build an aggregate for `sessionize_readings`: reading count and min, max, first and last intensity."""
    reading = F.struct(*READING_ORDER, "intensity")
    return Aggregate(
        summarise={
            "reading_count": F.count("*"),
            "min_intensity": F.min("intensity"),
            "max_intensity": F.max("intensity"),
            "first": F.min(reading),
            "last": F.max(reading),
        },
        merge={
            "reading_count": F.sum("reading_count"),
            "min_intensity": F.min("min_intensity"),
            "max_intensity": F.max("max_intensity"),
            "first": F.min("first"),
            "last": F.max("last"),
        },
        finish={
            "first_intensity": F.col("first.intensity"),
            "last_intensity": F.col("last.intensity"),
        },
    )


def intensity_quantiles(
    messages: DataFrame, config: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Compute exact total and strong reading counts and approximate intensity quantiles per location."""
    sketches = (
        readings(messages)
        .groupBy("location")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(config.is_strong()).alias("strong_count"),
            quantile_sketch("intensity").alias("sketch"),
        )
    )
    return sketches.select(
        "location",
        "reading_count",
        "strong_count",
        *quantiles("sketch", INTENSITY_LEVELS),
    )


def label_readings(
    messages: DataFrame, config: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Label each strong reading with its session start, position in the session and running session average.

    Counts and sums accumulate over all readings for a user and location. Subtracting their values at
    the session start gives per-session totals, so even a very long session is spread across many tasks.
    """
    strong_df = strong_readings(messages, config).select(
        *SESSION_KEYS, *READING_ORDER, "intensity"
    )
    # A unique tiebreaker lets even a large number of duplicate deliveries be split into blocks.
    strong_df = materialize(
        strong_df.withColumn("copy_no", F.monotonically_increasing_id()),
        "strong-readings",
    )
    is_session_start = F.coalesce(
        F.col("arrived_ms") - F.col("previous_ms") > config.gap_ms, F.lit(True)
    )
    session_start = F.struct(
        "place",
        "arrived_ms",
        (F.col("total") - F.col("intensity")).alias("total_before"),
    )
    scanned = scan(
        strong_df,
        SESSION_KEYS,
        [*READING_ORDER, "copy_no"],
        {
            "place": running_count(),
            "total": running_sum("intensity", EXACT_SUM_TYPE),
            "previous_ms": preceding_max("arrived_ms"),
        },
        {"opening": running_max(F.when(is_session_start, session_start))},
    )
    reading_no = F.col("place") - F.col("opening.place") + 1
    session_total = (F.col("total") - F.col("opening.total_before")).cast("bigint")
    return scanned.select(
        *SESSION_KEYS,
        F.col("opening.arrived_ms").alias("start_ms"),
        reading_no.alias("reading_no"),
        "topic_partition",
        "topic_offset",
        "intensity",
        integer_divide(session_total, reading_no).alias("running_average"),
    )


def find_open_sessions_at_stops(
    messages: DataFrame,
    config: SessionConfig = DEFAULT_SESSION_CONFIG,
    period_ms: int = DAY_MS,
) -> DataFrame:
    """Return a point-in-time snapshot of the sessions open at each stop. Stops occur every `period_ms`."""
    if config.gap_ms >= period_ms:
        raise ValueError("stops must be further apart than the session gap")
    arrived_ms = F.unix_millis("arrived_at")
    next_stop = window_start(arrived_ms, period_ms) + period_ms
    session_spec = config.sessions()
    partial_sessions = session_spec.pieces(
        strong_readings(messages, config), "arrived_ms", next_stop.alias("stop_ms")
    )
    # Only keys active just before a stop can have an open session. If they are few enough to broadcast,
    # Catalyst pushes the semi join below the partial aggregation, which avoids shuffling most readings.
    recent_readings = strong_readings(
        messages.where(arrived_ms + config.gap_ms >= next_stop), config
    )
    active_keys = materialize(
        recent_readings.select(*SESSION_KEYS).distinct(), "keys-at-stops"
    )
    per_period = (
        session_spec.label(
            partial_sessions.join(active_keys, active_keys.columns, "left_semi")
        )
        .groupBy(*SESSION_KEYS, "session_ms", "stop_ms")
        .agg(
            (F.max("last_ms") + config.gap_ms).alias("closes_ms"),
            *alias_columns(session_spec.aggregate.merge),
        )
    )
    running_window = Window.partitionBy(*SESSION_KEYS, "session_ms").orderBy("stop_ms")
    snapshots = per_period.select(
        "stop_ms",
        *SESSION_KEYS,
        F.col("session_ms").alias("start_ms"),
        "closes_ms",
        F.sum("reading_count").over(running_window).alias("reading_count"),
        F.sum("intensity_sum")
        .over(running_window)
        .cast("bigint")
        .alias("intensity_sum"),
    )
    return snapshots.where(F.col("closes_ms") >= F.col("stop_ms"))


def find_index_collisions(
    messages: DataFrame, config: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Find summaries shared by multiple sessions, which collide on a single document ID in the index."""
    collisions = (
        sessionize_readings(messages, config, having=config.is_reported())
        .groupBy(*SUMMARY_FIELDS)
        .agg(
            F.count("*").alias("sessions"),
            F.min("start_ms").alias("first_start_ms"),
            F.max("start_ms").alias("last_start_ms"),
        )
        .where(F.col("sessions") > 1)
    )
    hidden_readings = ((F.col("sessions") - 1) * F.col("reading_count")).alias(
        "hidden_readings"
    )
    return collisions.select(
        session_summary().alias("doc_id"),
        "sessions",
        "first_start_ms",
        "last_start_ms",
        hidden_readings,
    )


def stage_funnel(
    messages: DataFrame, config: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Count the records at each pipeline stage per UTC day, from received messages to new index documents."""
    message_counts = (
        parse_readings(messages)
        .groupBy(utc_day(F.unix_millis("arrived_at")).alias("arrival_day"))
        .agg(
            F.count("*").alias("received"),
            F.count("user_id").alias("parsed"),
            F.count_if(config.is_strong()).alias("strong"),
        )
    )
    summaries = (
        sessionize_readings(messages, config)
        .groupBy(*SUMMARY_FIELDS, utc_day("start_ms").alias("arrival_day"))
        .agg(F.count("*").alias("sessions"))
        .withColumn(
            "first_day", F.min("arrival_day").over(Window.partitionBy(*SUMMARY_FIELDS))
        )
    )
    session_counts = summaries.groupBy("arrival_day").agg(
        F.sum("sessions").alias("sessions"),
        sum_where(config.is_reported(), "sessions").alias("reported"),
        F.count_if(
            config.is_reported() & (F.col("arrival_day") == F.col("first_day"))
        ).alias("new_documents"),
    )
    return message_counts.join(session_counts, "arrival_day", "left").fillna(0)


def daily_activity(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by UTC start day and location."""
    return sessions.groupBy(utc_day("start_ms").alias("start_day"), "location").agg(
        F.count("*").alias("sessions"),
        F.sum("reading_count").alias("readings"),
        F.max(F.col("last_ms") - F.col("start_ms")).alias("longest_ms"),
    )


def parameter_sweep(
    messages: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
    gaps_ms: Sequence[int] = CANDIDATE_GAPS_MS,
    min_count: int = DEFAULT_SESSION_CONFIG.least_count,
) -> DataFrame:
    """Compute session metrics for every combination of threshold and gap, sorting each key only once."""
    key_window = Window.partitionBy(*SESSION_KEYS).orderBy("slice_ms")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    running_cols, size_cols, metrics = {}, {}, []
    for i, threshold in enumerate(thresholds):
        slice_count = F.col(f"kept_{i}")
        cumulative_count = F.col(f"through_{i}")
        running_cols[f"through_{i}"] = F.sum(slice_count).over(running_window)
        running_cols[f"pause_{i}"] = F.col(f"start_{i}") - F.max(f"last_{i}").over(
            preceding_window
        )
        for gap_ms in gaps_ms:
            is_session_start = F.coalesce(F.col(f"pause_{i}") > gap_ms, slice_count > 0)
            size_cols[f"size_{i}_{gap_ms}"] = cumulative_count - F.max(
                F.when(is_session_start, cumulative_count - slice_count)
            ).over(running_window)
            metrics.append(
                _sweep_metrics(
                    threshold,
                    gap_ms,
                    slice_count,
                    F.col(f"size_{i}_{gap_ms}"),
                    min_count,
                )
            )
    slices = _aggregate_slices_by_threshold(messages, thresholds, min(gaps_ms))
    non_skewed, skewed = (
        df.withColumns(running_cols).withColumns(size_cols) for df in slices
    )
    return (
        non_skewed.unionByName(skewed)
        .agg(F.array(*metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def _aggregate_slices_by_threshold(
    messages: DataFrame, thresholds: Sequence[int], slice_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Compute the count and first and last arrival time of readings above each threshold, per key and time slice.

    The first DataFrame holds the non-skewed keys, with one slice per reading because aggregating them would
    require a second shuffle. The second holds the skewed keys, pre-aggregated so that each fits in one task.
    """
    row_cols, agg_cols = {}, {}
    for i, threshold in enumerate(thresholds):
        qualifying_ms = F.when(F.col("intensity") > threshold, F.col("arrived_ms"))
        row_cols |= {
            f"kept_{i}": F.isnotnull(qualifying_ms).cast("bigint"),
            f"start_{i}": qualifying_ms,
            f"last_{i}": qualifying_ms,
        }
        agg_cols |= {
            f"kept_{i}": F.count(qualifying_ms),
            f"start_{i}": F.min(qualifying_ms),
            f"last_{i}": F.max(qualifying_ms),
        }
    config = SessionConfig(threshold=min(thresholds))
    time_slice = window_start("arrived_ms", slice_ms)
    sample = strong_readings(sample_for_skew_detection(messages), config)
    non_skewed, skewed = split_by_key_skew(
        strong_readings(messages, config), SESSION_KEYS, time_slice, sample
    )
    # Shuffle and sort while the rows are still narrow, before adding the per-threshold columns.
    repartitioned = non_skewed.repartition(
        parallelism(messages.sparkSession), *SESSION_KEYS
    )
    sorted_readings = repartitioned.sortWithinPartitions(*SESSION_KEYS, "arrived_ms")
    return (
        sorted_readings.select(
            *SESSION_KEYS,
            F.col("arrived_ms").alias("slice_ms"),
            *alias_columns(row_cols),
        ),
        skewed.groupBy(*SESSION_KEYS, time_slice.alias("slice_ms")).agg(
            *alias_columns(agg_cols)
        ),
    )


def _sweep_metrics(
    threshold: int,
    gap_ms: int,
    slice_count: Column,
    session_size: Column,
    min_count: int,
) -> Column:
    """Build the aggregate expression for one sweep row from each slice's reading count and running session size."""

    def count_sessions_reaching(min_size: int) -> Column:
        return F.count_if(
            (session_size - slice_count < min_size) & (session_size >= min_size)
        )

    return F.struct(
        F.lit(threshold).cast("bigint").alias("threshold"),
        F.lit(gap_ms).cast("bigint").alias("gap_ms"),
        zero_if_null(F.sum(slice_count)).alias("kept_readings"),
        count_sessions_reaching(1).alias("sessions"),
        count_sessions_reaching(max(min_count, 1)).alias("reported_sessions"),
        zero_if_null(F.max(session_size)).alias("largest_session"),
    )
