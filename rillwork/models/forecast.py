"""Hourly volume forecasting per topic partition, using a linear trend and daily seasonality."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import HOUR_MS
from rillwork.operators.windows import aggregate_windows
from rillwork.paths import PathLike
from rillwork.scratch import materialize_with_metrics
from rillwork.sinks.tables import SnapshotTable

HOURS_PER_DAY = 24
TERMS = ("level", "trend", "daily_sin", "daily_cos", "half_daily_sin", "half_daily_cos")


class LoadForecast:
    """A per-partition least-squares regression on `TERMS`, with hours indexed from the start of the training data."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.coefficients = SnapshotTable(spark, path)

    def train(self, messages: DataFrame) -> None:
        """Fit all partitions at once. If the data spans less than a day, no partition gets a model.

        All partitions share one design matrix, so each only needs the dot product of its counts with
        each term. Hours without messages implicitly count as zero.
        """
        hourly_volumes = aggregate_windows(
            messages,
            ["topic_partition"],
            "arrived_at",
            {"volume": F.count("*")},
            HOUR_MS,
        )
        hourly_volumes, time_range = materialize_with_metrics(
            hourly_volumes,
            "hourly-volumes",
            first=F.min("window_start_ms"),
            last=F.max("window_start_ms"),
        )
        first_ms = time_range["first"] or 0
        num_hours = ((time_range["last"] or 0) - first_ms) // HOUR_MS + 1

        terms = _build_regression_terms((F.col("window_start_ms") - first_ms) / HOUR_MS)
        moments = hourly_volumes.where(F.lit(num_hours >= HOURS_PER_DAY)).groupBy(
            "topic_partition"
        )
        moments = moments.agg(
            *(
                F.sum(F.col("volume") * term).alias(name)
                for name, term in zip(TERMS, terms)
            )
        )
        gram_inverse = np.linalg.inv(
            _gram_matrix(messages.sparkSession, max(num_hours, HOURS_PER_DAY))
        )
        coefficients = (
            _dot(row.tolist()).alias(name) for name, row in zip(TERMS, gram_inverse)
        )
        self.coefficients.replace(
            moments.select("topic_partition", *coefficients),
            first_hour_ms=first_ms,
            hours=num_hours,
        )

    def predict(self, hours_ahead: int = HOURS_PER_DAY) -> DataFrame:
        """Return a non-negative `forecast` per partition for the `hours_ahead` hours after the training data."""
        metadata = self.coefficients.note()
        future_hours = F.sequence(
            F.lit(metadata["hours"]).cast("bigint"),
            F.lit(metadata["hours"] + hours_ahead - 1),
        )
        partition_hours = self.coefficients.read().withColumn(
            "hour_no", F.explode(future_hours)
        )
        return partition_hours.select(
            "topic_partition",
            (F.col("hour_no") * HOUR_MS + metadata["first_hour_ms"]).alias(
                "hour_start_ms"
            ),
            F.greatest(
                _dot(_build_regression_terms(F.col("hour_no"))), F.lit(0.0)
            ).alias("forecast"),
        )


def _build_regression_terms(hour_no: Column) -> list[Column]:
    angle = hour_no * (2 * math.pi / HOURS_PER_DAY)
    return [
        F.lit(1.0),
        hour_no.cast("double"),
        F.sin(angle),
        F.cos(angle),
        F.sin(2 * angle),
        F.cos(2 * angle),
    ]


def _dot(factors: list[Column] | list[float]) -> Column:
    return sum(F.col(name) * factor for name, factor in zip(TERMS, factors))


def _gram_matrix(spark: SparkSession, num_hours: int) -> np.ndarray:
    design_matrix = (
        spark.range(num_hours)
        .select(*_build_regression_terms(F.col("id")))
        .toDF(*TERMS)
    )
    products = design_matrix.agg(
        *(F.sum(F.col(row) * F.col(column)) for row in TERMS for column in TERMS)
    )
    return np.array(products.first()).reshape(len(TERMS), len(TERMS))
