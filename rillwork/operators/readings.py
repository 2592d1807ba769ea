"""Parsing, filtering and sessionization of sensor readings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.text import format_tuple
from rillwork.operators.aggregates import EXACT_SUM_TYPE, Aggregate, integer_average
from rillwork.operators.folds import ColumnFunction
from rillwork.operators.ordered import sample_for_skew_detection
from rillwork.operators.parsing import accepted, parse_readings
from rillwork.operators.sessions import SessionWindows

MESSAGE_ORDER = ("arrived_at", "topic_partition", "topic_offset")
SESSION_KEYS = ("user_id", "location")
SESSION_SCHEMA = (
    "user_id bigint, location string, start_ms bigint, last_ms bigint, "
    f"reading_count bigint, intensity_sum {EXACT_SUM_TYPE}"
)


@dataclass(frozen=True)
class SessionConfig:
    """Sessionization settings. Only strong readings, with intensity above `threshold`, start or extend a session.

    A session ends after more than `gap_ms` of inactivity, and is reported if it has at least `least_count` readings.
    """

    threshold: int = 5
    gap_ms: int = 5000
    least_count: int = 2

    def is_strong(self) -> Column:
        return F.col("intensity") > self.threshold

    def is_reported(self) -> Column:
        return F.col("reading_count") >= self.least_count

    def sessions(self, aggregate: Aggregate | None = None) -> SessionWindows:
        """Define session windows per user and location. `aggregate` defaults to `intensity_average`."""
        return SessionWindows(
            SESSION_KEYS, self.gap_ms, aggregate or intensity_average()
        )


DEFAULT_SESSION_CONFIG = SessionConfig()


def intensity_average() -> Aggregate:
    """Return the aggregate for a session's `reading_count`, `intensity_sum` and truncated `average_intensity`."""
    return integer_average(
        "intensity",
        count="reading_count",
        total="intensity_sum",
        average="average_intensity",
    )


def session_summary() -> Column:
    """Format a session as `(user,location,average,count)` for indexing."""
    return format_tuple("user_id", "location", "average_intensity", "reading_count")


@ColumnFunction
def stronger_reading(earlier: Column, later: Column) -> Column:
    """Return the reading with the higher intensity, or the earlier one on a tie. This reducer is associative."""
    return F.when(later["intensity"] > earlier["intensity"], later).otherwise(earlier)


def readings(messages: DataFrame) -> DataFrame:
    """Return the well-formed messages with their typed fields and `arrived_ms`."""
    return accepted(parse_readings(messages)).withColumn(
        "arrived_ms", F.unix_millis("arrived_at")
    )


def strong_readings(
    messages: DataFrame, config: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Return the `readings` above the intensity threshold, which can start or extend a session."""
    return readings(messages).where(config.is_strong())


def sessionize_readings(
    messages: DataFrame,
    config: SessionConfig = DEFAULT_SESSION_CONFIG,
    aggregate: Aggregate | None = None,
    having: Column | None = None,
    shuffle_once: bool = False,
) -> DataFrame:
    """Sessionize readings by arrival time, per user and location.

    `aggregate` replaces the default count, sum and average of intensity; `having` filters its result.
    `shuffle_once` shuffles the readings of non-skewed keys once instead of their partial aggregates twice, at the cost
    of up to two extra passes over `messages`. Use it when a partial aggregate is about as large as its input readings.
    """
    sample = (
        strong_readings(sample_for_skew_detection(messages), config)
        if shuffle_once
        else None
    )
    sessions = config.sessions(aggregate).of(
        strong_readings(messages, config), "arrived_ms", sample
    )
    return sessions if having is None else sessions.where(having)
