"""Jobs that consume a message topic: archiving, deduplication and consumer group catch-up."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillwork.functions.numbers import zero_if_null
from rillwork.functions.times import utc_day
from rillwork.operators.basics import join_skew_aware
from rillwork.operators.offsets import (
    BITMAP_SCHEMA,
    BITMAP_KEYS,
    merge_bitmaps,
    encode_offset_bitmap,
    filter_unseen_offsets,
)
from rillwork.operators.readings import (
    DEFAULT_SESSION_CONFIG,
    SessionConfig,
    strong_readings,
)
from rillwork.paths import PathLike, SharedPath
from rillwork.schemas import MESSAGE_SCHEMA
from rillwork.scratch import materialize_with_metrics
from rillwork.sinks.commits import CommitLog
from rillwork.sinks.tables import SnapshotTable
from rillwork.sources.topics import Subscription
from rillwork.streaming.job import StreamJob

POSITION_COLUMNS = ["topic_partition", "topic_offset"]
ASSIGNMENT_COLUMNS = ["group_name", "topic_partition"]
# Maximum number of offset ranges scanned for duplicates. Range filters allow Parquet data skipping.
MAX_OFFSET_RANGES = 64
PARTITIONS_PER_SHARD = 10_000


class ConsumeJob(StreamJob):
    """Appends a consumer group's messages to `messages`, from its start position or from where it last stopped."""

    def __init__(self, spark: SparkSession, subscription: Subscription, root: PathLike):
        super().__init__(spark, subscription.folder(spark, root))
        self.messages = self.append_table("messages", MESSAGE_SCHEMA)
        self.route("messages", subscription.open(spark, root), self.messages.append)


class ArchiveJob(StreamJob):
    """Reads the topic once, writing every message to `archive` and the strong readings to `strong`."""

    def __init__(
        self,
        messages: DataFrame,
        folder: PathLike,
        *,
        rules: SessionConfig = DEFAULT_SESSION_CONFIG,
    ):
        super().__init__(messages.sparkSession, folder)
        self._rules = rules
        self.archive = self.append_table("archive", MESSAGE_SCHEMA)
        self.strong = self.append_table(
            "strong",
            "topic_partition bigint, topic_offset bigint, arrived_at timestamp, "
            "user_id bigint, location string, intensity bigint",
        )
        self.route("tee", messages, self._write_both)

    def daily_totals(self) -> DataFrame:
        """Return row counts and totals for both tables by UTC arrival day."""
        archived = self.archive.read().select(
            "arrived_at", zero_if_null(F.octet_length("payload")).alias("size")
        )
        combined = archived.unionByName(
            self.strong.read().select("arrived_at", "intensity"),
            allowMissingColumns=True,
        )
        return combined.groupBy(
            utc_day(F.unix_millis("arrived_at")).alias("arrival_day")
        ).agg(
            F.count("size").alias("archived_rows"),
            F.sum("size").alias("archived_bytes"),
            F.count("intensity").alias("strong_rows"),
            zero_if_null(F.sum("intensity")).alias("strong_intensity"),
        )

    def _write_both(self, batch_df: DataFrame, batch_id: int) -> None:
        self.strong.append(
            strong_readings(self.archive.append(batch_df, batch_id), self._rules),
            batch_id,
        )


class DedupJob(StreamJob):
    """Deduplicates the stream, appending only the first delivery of each message to `messages`.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the state store. The job instead
    keeps a bitmap table with one bit per offset, and each micro-batch reads only its own offset range.
    """

    def __init__(self, messages: DataFrame, folder: PathLike):
        super().__init__(messages.sparkSession, folder)
        self.messages = self.append_table("messages", MESSAGE_SCHEMA)
        self._seen = self.upsert_table(
            "state/seen", BITMAP_SCHEMA, BITMAP_KEYS, merge={"bits": F.bit_or}
        )
        self.route("messages", messages, self._append_new)

    def _append_new(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped = batch_df.distinct()
        if self._seen.exists(before=batch_id):
            in_range = _build_word_range_filter(encode_offset_bitmap(batch_df))
            deduped = filter_unseen_offsets(
                deduped,
                self._seen.read(before=batch_id, narrow=lambda df: df.where(in_range)),
            )
        self._seen.upsert(
            merge_bitmaps(
                encode_offset_bitmap(self.messages.append(deduped, batch_id))
            ),
            batch_id,
        )


class GroupCatchUp:
    """Lets stopped consumer groups catch up with a stored topic.

    Each run persists its planned offset ranges, writes the messages, and only then commits the
    new offsets. After a failure, the next run completes the same ranges.
    """

    def __init__(self, spark: SparkSession, folder: PathLike):
        folder = SharedPath(spark, folder)
        self._ranges = SnapshotTable(spark, folder / "ranges")
        self._consumed = CommitLog(spark, folder / "consumed")
        self._consumed_schema = StructType.fromDDL(
            f"group_name string, {MESSAGE_SCHEMA}"
        )
        self.positions = SnapshotTable(
            spark,
            folder / "positions",
            "group_name string, topic_partition bigint, next_offset bigint",
        )

    def run(self, messages: DataFrame, commits: DataFrame) -> DataFrame:
        """Consume each offset once per group and return a summary per group and partition.

        A group resumes from the offset saved by a previous run, falling back to its last commit
        and then to the end of the partition.
        """
        run_id = self.positions.commits.next_number()
        ranges = self._ranges.replace(self._plan(messages, commits), run_id)
        in_range = F.col("topic_offset").between(
            F.col("resume_offset"), F.col("new_offset") - 1
        )
        joined = join_skew_aware(messages, ranges, ["topic_partition"])
        pending = joined.where(in_range).select(*self._consumed_schema.names).distinct()
        self._consumed.add(
            run_id,
            pending.withColumn("group", F.url_encode("group_name")),
            partition_by=["group"],
        )
        self.positions.replace(
            ranges.withColumnRenamed("new_offset", "next_offset"), run_id
        )

        counts = (
            self._consumed.read([run_id], self._consumed_schema)
            .groupBy(*ASSIGNMENT_COLUMNS)
            .count()
        )
        return ranges.join(counts, ASSIGNMENT_COLUMNS, "left").select(
            *ASSIGNMENT_COLUMNS,
            "from_commit",
            "resume_offset",
            zero_if_null("count").alias("messages_read"),
            "new_offset",
        )

    def consumed(self) -> DataFrame:
        """Return the messages consumed by all runs. Each run's output is partitioned by group on disk."""
        return self._consumed.read(self._consumed.numbers(), self._consumed_schema)

    def _plan(self, messages: DataFrame, commits: DataFrame) -> DataFrame:
        precedence = F.struct("is_saved", "committed_at", "commit_id")
        committed_offsets = (
            commits.withColumn("is_saved", F.lit(False))
            .unionByName(
                self.positions.read().withColumn("is_saved", F.lit(True)),
                allowMissingColumns=True,
            )
            .groupBy(*ASSIGNMENT_COLUMNS)
            .agg(F.max_by("next_offset", precedence).alias("next_offset"))
        )
        end_offsets = messages.groupBy("topic_partition").agg(
            (F.max("topic_offset") + 1).alias("head")
        )
        assignments = _assign_partitions(
            committed_offsets.select("group_name").distinct(), end_offsets
        )
        return assignments.join(committed_offsets, ASSIGNMENT_COLUMNS, "left").select(
            *ASSIGNMENT_COLUMNS,
            F.col("next_offset").isNotNull().alias("from_commit"),
            F.coalesce("next_offset", "head").alias("resume_offset"),
            F.greatest("next_offset", "head").alias("new_offset"),
        )


def _build_word_range_filter(bitmap_df: DataFrame) -> Column:
    """Build a `word_no` filter that covers every row of `bitmap_df` with at most `MAX_OFFSET_RANGES` ranges."""
    buckets = bitmap_df.groupBy(F.pmod("topic_partition", F.lit(MAX_OFFSET_RANGES)))
    ranges = buckets.agg(F.min("word_no"), F.max("word_no")).collect()
    return reduce(
        or_,
        (F.col("word_no").between(low, high) for _, low, high in ranges),
        F.lit(False),
    )


def _assign_partitions(groups: DataFrame, partitions: DataFrame) -> DataFrame:
    """Cross join groups with partitions. Partitions are hashed into shards, so neither side has to fit in memory."""
    partitions, metrics = materialize_with_metrics(
        partitions, "partitions", partitions=F.count("*")
    )
    num_shards = max(1, math.ceil(metrics["partitions"] / PARTITIONS_PER_SHARD))
    sharded = partitions.withColumn(
        "shard", F.pmod(F.xxhash64("topic_partition"), F.lit(num_shards))
    )
    return groups.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    ).join(sharded, "shard")
