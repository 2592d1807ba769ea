"""Topic and consumer health reports: malformed messages, offset gaps and consumer lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillwork.functions.numbers import zero_if_null
from rillwork.functions.times import MINUTE_MS, window_start
from rillwork.operators.basics import join_skew_aware
from rillwork.operators.ordered import (
    preceding_max,
    running_max,
    scan,
    split_by_key_skew,
)
from rillwork.operators.parsing import parse_readings, rejected
from rillwork.scratch import materialize
from rillwork.session import parallelism


def strict_stops(messages: DataFrame) -> DataFrame:
    """Find each partition's first malformed message, which halts a strict consumer, and count the rows it blocks."""
    first_malformed = F.min(F.struct("topic_offset", "payload"))
    stops = (
        rejected(parse_readings(messages))
        .groupBy("topic_partition")
        .agg(
            first_malformed["topic_offset"].alias("stop_offset"),
            first_malformed["payload"].alias("stop_payload"),
            F.count("*").alias("malformed_rows"),
        )
    )
    stops = materialize(stops, "strict-stops")
    blocked_count = F.count_if(F.col("topic_offset") >= F.col("stop_offset"))
    counts = (
        join_skew_aware(
            messages,
            stops.select("topic_partition", "stop_offset"),
            ["topic_partition"],
            "left",
        )
        .groupBy("topic_partition")
        .agg(
            (F.count("*") - blocked_count).alias("rows_before"),
            blocked_count.alias("rows_blocked"),
        )
    )
    return counts.join(stops, "topic_partition", "left").select(
        "topic_partition",
        "stop_offset",
        "stop_payload",
        "rows_before",
        "rows_blocked",
        zero_if_null("malformed_rows").alias("malformed_rows"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find offset ranges that were never delivered, with the arrival times before and after each gap.

    Each message emits two boundaries, `offset` and `offset + 1`. Consecutive messages share a boundary,
    so an aggregation isolates the endpoints of contiguous ranges, and only those need sorting.
    """
    arrived_ms = F.unix_millis("arrived_at")
    is_lower_bound = F.col("side") == 0
    boundaries = (
        messages.select(
            "topic_partition",
            "arrived_at",
            F.posexplode(
                F.array("topic_offset", F.try_add("topic_offset", F.lit(1)))
            ).alias("side", "edge"),
        )
        .groupBy("topic_partition", "edge")
        .agg(
            F.max(F.when(is_lower_bound, arrived_ms)).alias("after_ms"),
            F.max(F.when(~is_lower_bound, arrived_ms)).alias("before_ms"),
        )
    )
    is_endpoint = F.isnull("after_ms") | F.isnull("before_ms")
    endpoints = materialize(
        boundaries.where(F.isnotnull("edge") & is_endpoint), "run-ends"
    )
    with_previous = scan(
        endpoints,
        ["topic_partition"],
        ["edge"],
        {"gap": preceding_max(F.struct("edge", "before_ms"))},
    )
    return with_previous.where(F.isnotnull("after_ms") & F.isnotnull("gap")).select(
        "topic_partition",
        F.col("gap.edge").alias("first_missing"),
        (F.col("edge") - 1).alias("last_missing"),
        (F.col("edge") - F.col("gap.edge")).alias("missing_count"),
        "gap.before_ms",
        "after_ms",
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the partition's head offset and the consumer lag at each commit, and whether the group rewound."""
    commit_order = ["committed_at", "commit_id"]
    previous_commit = {
        "previous": preceding_max(F.struct(*commit_order, "next_offset"))
    }
    with_previous = scan(
        commits, ["group_name", "topic_partition"], commit_order, previous_commit
    )
    head_offset = F.col("newest") + 1
    committed_offset = F.col("next_offset")
    return join_skew_aware(
        with_previous,
        _get_latest_offsets_at_commit(messages, commits),
        ["topic_partition", "committed_at"],
    ).select(
        "commit_id",
        "group_name",
        "topic_partition",
        head_offset.alias("head_offset"),
        F.when(head_offset <= committed_offset, 0)
        .otherwise(head_offset - committed_offset)
        .alias("offset_lag"),
        F.coalesce(
            committed_offset < F.col("previous.next_offset"), F.lit(False)
        ).alias("rewound"),
    )


def _get_latest_offsets_at_commit(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each partition's highest received offset (`newest`) as of each `committed_at`.

    A range join would pair each commit with all earlier messages. Instead, union commits and messages into
    one timeline and take the running maximum offset, first within each minute and then across minutes, where
    only each minute's last row carries forward. Messages are shuffled once, by minute. A minute is pre-aggregated
    by timestamp, which bounds its row count, only if it would overload a task or many messages share a timestamp.
    """
    arrivals = messages.select(
        "topic_partition", F.col("arrived_at").alias("at"), "topic_offset"
    )
    commit_events = commits.select(
        "topic_partition",
        F.col("committed_at").alias("at"),
        F.lit(True).alias("has_commit"),
    )
    minute_keys = ["minute_ms", "topic_partition"]
    minute_ms = window_start(F.unix_millis("at"), MINUTE_MS)
    timeline = arrivals.unionByName(commit_events, allowMissingColumns=True).withColumn(
        "minute_ms", minute_ms
    )
    # An aggregated row is no wider than a message, so three messages per timestamp justify shuffling it twice.
    non_skewed, skewed = split_by_key_skew(
        timeline, minute_keys, F.col("at"), worth_combining=3
    )
    pre_aggregated = skewed.groupBy(*minute_keys, "at").agg(
        F.max("topic_offset").alias("topic_offset"),
        F.bool_or("has_commit").alias("has_commit"),
    )
    repartitioned = non_skewed.unionByName(pre_aggregated).repartition(
        parallelism(messages.sparkSession), *minute_keys
    )
    # Commits sort after messages with the same timestamp, and only the last commit per timestamp is kept.
    minute_window = Window.partitionBy(*minute_keys).orderBy(
        "at", F.asc_nulls_first("has_commit")
    )
    running_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_last_commit = F.col("has_commit") & (
        F.lead("at").over(minute_window) > F.col("at")
    )
    is_last_in_minute = F.lead(F.lit(False), default=True).over(minute_window)
    with_running_max = repartitioned.withColumns(
        {
            "newest": F.max("topic_offset").over(running_window),
            "is_mark": is_last_commit | is_last_in_minute,
        }
    )
    markers = materialize(
        with_running_max.where("is_mark").select(
            "topic_partition", "at", "newest", "has_commit"
        ),
        "marks",
    )
    latest_offsets = scan(
        markers, ["topic_partition"], ["at"], {"newest": running_max("newest")}
    )
    return latest_offsets.where("has_commit").select(
        "topic_partition", F.col("at").alias("committed_at"), "newest"
    )
