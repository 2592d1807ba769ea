"""Plans for location occupancy, user movement and contacts between users.

A user is present at a session's location from its first reading until five seconds after its last.
A *move* is a pair of consecutive sessions of one user at different locations. A *contact* is an
overlap between two users' sessions at the same location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.models.destinations import DestinationModel
from rillwork.models.holdout import get_latest_day_start_ms
from rillwork.operators import overlaps
from rillwork.operators.readings import DEFAULT_SESSION_CONFIG
from rillwork.reports.movement import (
    rank_locations,
    moves,
    aggregate_routes,
    find_reachable_from_busiest_user,
    stays,
)
from rillwork.scratch import resolve_output_folder
from rillwork.sources.tables import read_table


def location_peak_occupancy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the peak concurrent users and total occupied time for each location.

    One row per `location`, for capacity planning. `peak_ms` is the first time it reached `peak_users`.
    """
    return overlaps.peak_occupancy(_load_stays(spark, tables))


def location_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate user moves between locations across consecutive sessions.

    One row per `from_location` and `to_location`, with the move count, distinct user count and median
    gap between sessions, which is negative if the sessions overlap.
    """
    return aggregate_routes(moves(_load_stays(spark, tables)))


def location_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Rank locations by their centrality in the graph of user moves.

    One row per `location`. `score` is its PageRank; scores sum to 1.
    """
    return rank_locations(_load_stays(spark, tables))


def next_location_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict the destinations of the latest day's moves with a model trained on earlier days.

    One row per move. `predicted_location` is the user's most frequent destination from that origin,
    falling back to the most frequent across all users. Prediction accuracy is stored in `accuracy`.
    """
    messages_df = read_table(spark, tables, "topic_messages")
    moves_df = moves(stays(messages_df)).select(
        "user_id", "start_ms", "to_location", "from_location"
    )
    is_training = F.col("start_ms") < get_latest_day_start_ms(messages_df)
    model = DestinationModel(spark, resolve_output_folder(spark, output))
    model.train(moves_df.where(is_training))
    return model.evaluate(moves_df.where(~is_training))


def session_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of users whose sessions overlap at a location, with the overlap duration.

    One row per `user_a`, `user_b` and `location`. The result is quadratic in a location's concurrent users;
    `contact_groups` and `contact_spread` avoid materialising these pairs.
    """
    return overlaps.contacts(
        _load_stays(spark, tables), shortest_stay_ms=DEFAULT_SESSION_CONFIG.gap_ms
    )


def contact_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group users into the connected components of the contact graph.

    One row per `user_id`; each group is identified by its smallest user ID. The time order of contacts is
    ignored, so a group is an upper bound on how far anything could spread.
    """
    return overlaps.find_contact_groups(_load_stays(spark, tables))


def contact_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Find the users reachable from the most active user through time-ordered contacts.

    One row per reachable `user_id`. `reached_ms` is the earliest time a chain of contacts reaches it from
    `origin_id`, the user with the most strong readings.
    """
    return find_reachable_from_busiest_user(_load_stays(spark, tables))


def _load_stays(spark: SparkSession, tables: str) -> DataFrame:
    return stays(read_table(spark, tables, "topic_messages"))
