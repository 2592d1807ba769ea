"""Reconcile the index with the topic and parse session summaries from indexed documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import (
    zero_if_null,
    parse_strict_integer,
    widen_to_decimal,
)
from rillwork.operators.basics import with_columns_no_pushdown
from rillwork.operators.readings import (
    DEFAULT_SESSION_CONFIG,
    SESSION_KEYS,
    SessionConfig,
    session_summary,
)


def count_deliveries_per_payload(messages: DataFrame) -> DataFrame:
    """Return the number of `deliveries` for each distinct non-null `payload`."""
    return (
        messages.dropna(subset="payload")
        .groupBy("payload")
        .agg(F.count("*").alias("deliveries"))
    )


def reconcile(index: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the `status` of each payload in the index or the topic: missing, damaged, index_only or ok."""
    is_intact = F.col("doc_source.data").eqNullSafe(F.col("doc_id")).alias("intact")
    delivery_counts = count_deliveries_per_payload(messages).withColumnRenamed(
        "payload", "doc_id"
    )
    status = (
        F.when(F.isnull("intact"), "missing")
        .when(~F.col("intact"), "damaged")
        .when(F.isnull("deliveries"), "index_only")
        .otherwise("ok")
    )
    joined = delivery_counts.join(
        index.select("doc_id", "doc_version", is_intact), "doc_id", "full"
    )
    return joined.select(
        "doc_id",
        zero_if_null("deliveries").alias("deliveries"),
        "doc_version",
        status.alias("status"),
    )


def parse_session_summaries(index: DataFrame) -> DataFrame:
    """Parse `(user,location,average,count)` document IDs into typed columns, dropping documents that do not match."""
    candidates = index.where(
        F.col("doc_id").startswith("(") & F.col("doc_id").endswith(")")
    )
    tokenized = candidates.withColumn(
        "fields", F.split(F.substring("doc_id", 2, F.length("doc_id") - 2), ",", 4)
    )
    fields = {
        "user_id": parse_strict_integer(F.get("fields", 0)),
        "location": F.get("fields", 1),
        "average_intensity": parse_strict_integer(F.get("fields", 2)),
        "reading_count": parse_strict_integer(F.get("fields", 3)),
    }
    return (
        with_columns_no_pushdown(tokenized, **fields)
        .dropna(subset=list(fields))
        .drop("fields")
    )


def activity_by_location(index: DataFrame) -> DataFrame:
    """Aggregate sessions and readings by location. Each summary counts as `doc_version` sessions."""
    summaries = parse_session_summaries(index).withColumn(
        "readings", F.col("doc_version") * F.col("reading_count")
    )
    weighted_sum = F.sum(
        widen_to_decimal("average_intensity") * widen_to_decimal("readings")
    )
    return summaries.groupBy("location").agg(
        F.count("*").alias("documents"),
        F.count_distinct("user_id").alias("users"),
        F.sum("doc_version").alias("sessions"),
        F.sum("readings").alias("readings"),
        F.try_divide(weighted_sum.cast("double"), F.sum("readings")).alias(
            "mean_intensity"
        ),
    )


def reconcile_writes(
    index: DataFrame,
    initial_index: DataFrame,
    session_log: DataFrame,
    config: SessionConfig = DEFAULT_SESSION_CONFIG,
) -> DataFrame:
    """Reconcile a run's final `index` with its `session_log`, returning `kind`, `item` and `amount`.

    For `document` rows, the amount is the version minus the writes from logged sessions. Documents with a
    zero amount are omitted unless they were in `initial_index`. For `sender` rows, the item is
    `user,location` and the amount is the total reading count across its sessions.
    """
    false_lit = F.lit(False)
    entries = (
        index.select(
            F.col("doc_id").alias("item"),
            F.col("doc_version").alias("amount"),
            false_lit.alias("existed"),
        )
        .union(
            session_log.where(config.is_reported()).select(
                session_summary(), F.lit(-1), false_lit
            )
        )
        .union(initial_index.select("doc_id", F.lit(0), F.lit(True)))
    )
    totals = entries.groupBy("item").agg(
        F.sum("amount").alias("amount"), F.bool_or("existed").alias("existed")
    )
    documents = totals.where(F.col("existed") | (F.col("amount") != 0)).drop("existed")
    senders = session_log.groupBy(F.concat_ws(",", *SESSION_KEYS)).agg(
        F.sum("reading_count")
    )
    return documents.select(F.lit("document").alias("kind"), "*").union(
        senders.select(F.lit("sender"), "*")
    )
