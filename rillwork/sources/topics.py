"""Read message topics as streams in `MESSAGE_SCHEMA`, from a Kafka broker or a stored copy."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import stamped_as_read
from rillwork.paths import PathLike, SharedPath
from rillwork.schemas import MESSAGE_SCHEMA
from rillwork.sinks.tables import SnapshotTable
from rillwork.sources.replay import ReplaySource
from rillwork.sources.tables import stream_parquet

EARLIEST = "earliest"
LATEST = "latest"
START_SCHEMA = "topic_partition bigint, after_offset bigint"


@dataclass(frozen=True)
class Subscription:
    """A consumer group's subscription to a topic.

    `start` applies only when the group has no saved offsets. It is `earliest`, `latest`, or a
    timestamp in epoch milliseconds, meaning the latest offsets as of that time. Set `servers` for a
    Kafka broker, which requires Spark's Kafka connector, or `tables` for the folder that holds the
    topic as `<topic>.parquet`. `options`, such as a micro-batch size limit or broker security settings,
    are passed to Spark's reader. If `period_ms` is set, a stored topic is read through `replay` instead.
    """

    topic: str
    group: str
    start: str | int = LATEST
    servers: str | None = None
    tables: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    period_ms: int | None = None

    def __post_init__(self) -> None:
        if (self.servers is None) == (self.tables is None):
            raise ValueError("give either servers or tables")
        if not isinstance(self.start, int) and self.start not in (EARLIEST, LATEST):
            raise ValueError(
                f"start must be {EARLIEST}, {LATEST} or a time in epoch milliseconds"
            )

    def folder(self, spark: SparkSession, root: PathLike) -> SharedPath:
        """Return the folder under `root` that holds this group's offsets and job state."""
        return (
            SharedPath(spark, root)
            / quote(self.topic, safe="")
            / quote(self.group, safe="")
        )

    def open(self, spark: SparkSession, root: PathLike) -> DataFrame:
        """Open the group's stream. For a stored topic, the first call saves the starting offsets under `root`."""
        if self.servers is not None:
            return to_broker_messages(
                spark.readStream.format("kafka").options(**self.broker_options()).load()
            )
        start_offsets = SnapshotTable(
            spark, self.folder(spark, root) / "start_positions", START_SCHEMA
        )
        if self.start == EARLIEST:
            start_offsets.clear(0)
        elif not start_offsets.exists():
            start_offsets.replace(
                self._skipped_offsets(self._stored(spark)), 0, start=self.start
            )
        replay = self.replay(spark, root)
        messages = (
            replay.stream
            if replay
            else stream_parquet(spark, self._path(), MESSAGE_SCHEMA, **self.options)
        )
        if start_offsets.note().get("start", EARLIEST) == EARLIEST:
            return messages
        joined_df = messages.join(start_offsets.read(), "topic_partition", "left")
        is_new = F.coalesce(F.col("topic_offset") > F.col("after_offset"), F.lit(True))
        return joined_df.where(is_new).drop("after_offset")

    def replay(self, spark: SparkSession, root: PathLike) -> ReplaySource | None:
        """Return the source that replays the topic by period, or None for a broker or if `period_ms` is unset."""
        if self.tables is None or not self.period_ms:
            return None
        return ReplaySource(
            self._stored(spark), "arrived_at", self.folder(spark, root), self.period_ms
        )

    def broker_options(self) -> dict[str, str]:
        """Build the Kafka connector options.

        The group name is only a prefix of the consumer group ID. A job may read its stream with several
        queries, and if they shared an ID the broker would assign each only some of the partitions.
        """
        topic_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "groupIdPrefix": self.group,
        }
        if isinstance(self.start, str):
            start_options = {"startingOffsets": self.start}
        else:
            start_options = {
                "startingTimestamp": str(self.start + 1),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        return {**topic_options, **start_options, **self.options}

    def _path(self) -> str:
        return f"{self.tables}/{self.topic}.parquet"

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self._path())

    def _skipped_offsets(self, messages: DataFrame) -> DataFrame:
        if isinstance(self.start, int):
            messages = messages.where(
                F.col("arrived_at") < F.timestamp_millis(F.lit(self.start + 1))
            )
        return messages.groupBy("topic_partition").agg(
            F.max("topic_offset").alias("after_offset")
        )


def to_broker_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to `MESSAGE_SCHEMA`, using the micro-batch start time as `arrived_at`."""
    return records.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("sent_at"),
        stamped_as_read("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )
