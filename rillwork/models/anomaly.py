"""Per-location anomaly detection for readings, using the median and median absolute deviation (MAD)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.numbers import widen_to_decimal
from rillwork.operators.basics import join_null_safe
from rillwork.operators.medians import lower_medians, value_counts
from rillwork.paths import PathLike
from rillwork.scratch import materialize
from rillwork.sinks.tables import SnapshotTable

STAT_COLUMNS = ("usual_intensity", "usual_spread")
_GROUP_KEYS = ["location"]


class IntensityModel:
    """Median intensity and MAD per location. The row with a null location holds the global fallback."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.figures = SnapshotTable(spark, path)

    def train(self, readings: DataFrame, min_readings: int = 20) -> None:
        """Compute and store exact lower medians. A location needs `min_readings` to get its own statistics."""
        location_and_global = F.explode(F.array("location", F.lit(None))).alias(
            "location"
        )
        counts = value_counts(
            readings.select(location_and_global, "intensity"), _GROUP_KEYS, "intensity"
        )
        is_eligible = F.isnull("location") | (F.col("row_count") >= min_readings)
        medians = lower_medians(counts, _GROUP_KEYS, "intensity").where(is_eligible)
        medians = materialize(
            medians.select("location", F.col("median").alias("usual_intensity")),
            "usual-intensities",
        )

        deviations = join_null_safe(counts, medians, _GROUP_KEYS).withColumn(
            "deviation", _absolute_deviation()
        )
        mads = lower_medians(
            value_counts(deviations, _GROUP_KEYS, "deviation", "occurrences"),
            _GROUP_KEYS,
            "deviation",
        )
        mads = mads.select(
            "location",
            F.greatest("median", F.lit(1)).cast("bigint").alias("usual_spread"),
        )
        self.figures.replace(join_null_safe(medians, mads, _GROUP_KEYS))

    def anomalies(self, readings: DataFrame, mad_threshold: int = 5) -> DataFrame:
        """Return readings more than `mad_threshold` MADs from the median intensity, with both statistics added."""
        stats = self.figures.read()
        global_stats = stats.where(F.isnull("location"))
        readings_with_stats = readings.join(stats, "location", "left").withColumns(
            {
                name: F.coalesce(name, global_stats.select(name).scalar())
                for name in STAT_COLUMNS
            }
        )
        return readings_with_stats.where(
            _absolute_deviation() > mad_threshold * widen_to_decimal("usual_spread")
        )


def _absolute_deviation() -> Column:
    return F.abs(widen_to_decimal("intensity") - widen_to_decimal("usual_intensity"))
