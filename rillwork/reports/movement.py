"""Reports on user movement between locations and reachability through contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.operators.graphs import page_rank
from rillwork.operators.medians import lower_medians, value_counts
from rillwork.operators.ordered import preceding_max, scan
from rillwork.operators.overlaps import find_reachable_users
from rillwork.operators.readings import (
    DEFAULT_SESSION_CONFIG,
    SESSION_KEYS,
    SessionConfig,
    sessionize_readings,
)
from rillwork.scratch import materialize

ROUTE_KEYS = ["from_location", "to_location"]


def stays(
    messages: DataFrame, config: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Return each session's time range and reading count, materialized because these reports read it repeatedly."""
    sessions = sessionize_readings(messages, config)
    return materialize(
        sessions.select(*SESSION_KEYS, "start_ms", "end_ms", "reading_count"), "stays"
    )


def moves(stays_df: DataFrame) -> DataFrame:
    """Return location changes between each user's consecutive stays. `pause_ms` is negative if the stays overlap."""
    order_by = ["start_ms", "location"]
    with_previous = scan(
        stays_df,
        ["user_id"],
        order_by,
        {"previous": preceding_max(F.struct(*order_by, "end_ms"))},
    )
    moves_df = with_previous.where(
        F.col("previous.location") != F.col("location")
    ).select(
        "user_id",
        "start_ms",
        F.col("previous.location").alias("from_location"),
        F.col("location").alias("to_location"),
        (F.col("start_ms") - F.col("previous.end_ms")).alias("pause_ms"),
    )
    return materialize(moves_df, "moves")


def aggregate_routes(moves_df: DataFrame) -> DataFrame:
    """Compute the move count, distinct user count and lower median pause for each route."""
    user_counts = moves_df.groupBy(*ROUTE_KEYS).agg(
        F.count_distinct("user_id").alias("users")
    )
    pause_medians = lower_medians(
        value_counts(moves_df, ROUTE_KEYS, "pause_ms"), ROUTE_KEYS, "pause_ms"
    )
    return pause_medians.join(user_counts, ROUTE_KEYS).select(
        *ROUTE_KEYS,
        F.col("row_count").alias("moves"),
        "users",
        F.col("median").alias("median_pause_ms")
    )


def rank_locations(stays_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each location's PageRank, with edges weighted by move count."""
    edges = (
        moves(stays_df).groupBy(*ROUTE_KEYS).count().toDF("source", "target", "weight")
    )
    return page_rank(
        stays_df.select(F.col("location").alias("node")).distinct(), edges, damping
    ).toDF("location", "score")


def find_reachable_from_busiest_user(stays_df: DataFrame) -> DataFrame:
    """Find the users reachable through time-ordered contacts and the earliest time each is reached.

    The search starts from the user with the most strong readings.
    """
    reading_counts = stays_df.groupBy("user_id").agg(
        F.sum("reading_count").alias("readings")
    )
    origin = materialize(
        reading_counts.orderBy(F.desc("readings"), "user_id")
        .limit(1)
        .select("user_id"),
        "origin",
    )
    return find_reachable_users(stays_df, origin).select(
        "user_id", origin.scalar().alias("origin_id"), "reached_ms"
    )
