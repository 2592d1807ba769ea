"""Prediction of a user's next location from their current one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.paths import PathLike
from rillwork.sinks.tables import SnapshotTable


class DestinationModel:
    """The most frequent destination from each location: per user in `personal`, across all users in `general`."""

    def __init__(self, spark: SparkSession, model_dir: PathLike):
        self.personal = SnapshotTable(spark, f"{model_dir}/personal")
        self.general = SnapshotTable(spark, f"{model_dir}/general")
        self.predictions = SnapshotTable(spark, f"{model_dir}/predictions")
        self.accuracy = SnapshotTable(spark, f"{model_dir}/accuracy")

    def train(self, moves: DataFrame) -> None:
        """Compute the per-user and global tables from `moves`, overwriting the previous model."""
        self.personal.replace(
            _most_frequent_destination(
                moves, ["user_id", "from_location"], "personal_choice"
            )
        )
        self.general.replace(
            _most_frequent_destination(moves, ["from_location"], "general_choice")
        )

    def predict(self, departures: DataFrame) -> DataFrame:
        """Add `predicted_location`: the user's most frequent destination, falling back to the global one, then null."""
        joined = departures.join(
            self.personal.read(), ["user_id", "from_location"], "left"
        )
        joined = joined.join(self.general.read(), "from_location", "left")
        prediction = F.coalesce("personal_choice", "general_choice")
        return joined.select(
            *departures.columns, prediction.alias("predicted_location")
        )

    def evaluate(self, moves: DataFrame) -> DataFrame:
        """Store and return predictions for held-out `moves`, and write the fraction correct to `accuracy`."""
        predictions = self.predictions.replace(self.predict(moves))
        is_correct = F.col("predicted_location").eqNullSafe(F.col("to_location"))
        self.accuracy.replace(
            predictions.agg(
                F.count("*").alias("moves"),
                F.avg(is_correct.cast("int")).alias("share_right"),
            )
        )
        return predictions


def _most_frequent_destination(
    moves: DataFrame, group_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return the most frequent destination per group. Ties go to the first in code point order."""
    counts = moves.groupBy(*group_keys, "to_location").count()
    most_frequent = F.min(F.struct((-F.col("count")).alias("rank"), "to_location"))
    return counts.groupBy(*group_keys).agg(
        most_frequent["to_location"].alias(output_col)
    )
