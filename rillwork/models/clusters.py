"""K-means clustering of sessions by reading count and mean intensity."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.operators.readings import SESSION_KEYS
from rillwork.paths import PathLike
from rillwork.scratch import cached, materialize
from rillwork.sinks.tables import SnapshotTable

Point = tuple[float, float]

_CENTRES_TYPE = "array<struct<cluster_no: int, centre_x: double, centre_y: double>>"


def session_points(sessions: DataFrame) -> DataFrame:
    """Materialize one point per session, with `x` = ln(reading count) and `y` = ln(mean intensity)."""
    mean_intensity = F.col("intensity_sum").cast("double") / F.col("reading_count")
    points = sessions.select(
        *SESSION_KEYS,
        "start_ms",
        F.log("reading_count").alias("x"),
        F.log(mean_intensity).alias("y")
    )
    return materialize(points, "session-points")


class SessionClusters:
    """A k-means model with up to four centroids in the feature space of `session_points`."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.centres = SnapshotTable(spark, path)

    def train(self, points: DataFrame, tolerance: float = 0.02) -> None:
        """Run Lloyd's algorithm until every centroid is within `tolerance` of the mean of its points.

        Centroids are initialised from the four quadrants around the global mean, which MLlib's k-means does not
        support. This makes the result reproducible and never worse than the quadrant split itself.
        """
        with cached(
            points.groupBy("x", "y").agg(F.count("*").alias("weight"))
        ) as weighted_points:
            centroids = _compute_centroids(weighted_points, F.lit(True))
            if centroids:
                mean_x, mean_y = centroids[0]
                centroids = _compute_centroids(
                    weighted_points, F.struct(F.col("x") > mean_x, F.col("y") > mean_y)
                )
            while centroids:
                new_centroids = _compute_centroids(weighted_points, _nearest(centroids))
                if (
                    len(new_centroids) == len(centroids)
                    and max(map(math.dist, new_centroids, centroids)) <= tolerance
                ):
                    break
                centroids = new_centroids
        self.centres.replace(
            points.sparkSession.range(1, numPartitions=1).select(
                F.inline(_centres_to_column(centroids))
            )
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the `cluster_no`, `centre_x` and `centre_y` of the nearest stored centroid."""
        centroids = [(x, y) for _, x, y in sorted(self.centres.read().collect())]
        nearest = F.get(
            _centres_to_column(centroids), _nearest(centroids) if centroids else 0
        )
        return points.withColumn("_centre", nearest).select(
            *points.columns, "_centre.*"
        )


def _compute_centroids(weighted_points: DataFrame, group_key: Column) -> list[Point]:
    """Collect the weighted mean of each non-empty group. There are at most four groups."""
    means = (
        F.sum(F.col(axis) * F.col("weight")) / F.sum("weight") for axis in ("x", "y")
    )
    return [
        (x, y)
        for _, x, y in sorted(
            weighted_points.groupBy(group_key.alias("group")).agg(*means).collect()
        )
    ]


def _nearest(centroids: Sequence[Point]) -> Column:
    distances = F.array(
        *((F.col("x") - x) ** 2 + (F.col("y") - y) ** 2 for x, y in centroids)
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _centres_to_column(centroids: Sequence[Point]) -> Column:
    rows = (
        F.struct(F.lit(cluster_no), F.lit(x), F.lit(y))
        for cluster_no, (x, y) in enumerate(centroids)
    )
    return F.array(*rows).cast(_CENTRES_TYPE)
