"""Plans that populate and validate the search index.

The index stores raw messages and session summaries, `(user,location,average,count)`. A document's text
is also its ID, so writing it again increments `doc_version` instead of creating a duplicate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.index import (
    SessionsToIndexJob,
    SharedIndexJob,
    TopicToIndexJob,
    export_bulk_requests,
    merge_backlog,
)
from rillwork.jobs.repairs import RepairableIndex, normalise_fields
from rillwork.models.summaries import IndexBloomFilter
from rillwork.reports.index import (
    activity_by_location,
    count_deliveries_per_payload,
    reconcile,
    reconcile_writes,
)
from rillwork.scratch import resolve_output_folder
from rillwork.sinks.index import FileBackedIndex
from rillwork.sources.tables import read_table
from rillwork.sources.topics import EARLIEST, Subscription


def topic_to_index_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert each message with its payload as the document ID, and return the index.

    One row per `doc_id`. Messages are not parsed, so malformed ones are searchable too; only null
    payloads are quarantined.
    """
    folder = resolve_output_folder(spark, output)
    index = FileBackedIndex(spark, folder / "index")
    TopicToIndexJob.subscribe(
        spark, _subscribe_from_earliest(tables), folder, index
    ).catch_up()
    return _read_documents(index)


def sensor_sessions_to_index_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert a summary of each session with at least two strong readings, and return the index.

    One row per `doc_id`; `doc_version` counts the sessions with that summary. The job also copies every
    message to `raw` and writes malformed ones to `quarantine`.
    """
    folder = resolve_output_folder(spark, output)
    index = FileBackedIndex(spark, folder / "index")
    SessionsToIndexJob.subscribe(
        spark, _subscribe_from_earliest(tables), folder, index
    ).finish(one_delivery=True)
    return _read_documents(index)


def live_sensor_sessions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Index processing-time sessions, and return the index once all of them have timed out.

    One row per `doc_id`. Recorded arrival times are ignored: a session closes after its sender has been
    inactive for five seconds.
    """
    folder = resolve_output_folder(spark, output)
    index = FileBackedIndex(spark, folder / "index")
    job = SessionsToIndexJob.subscribe(
        spark, _subscribe_from_earliest(tables), folder, index, wall_clock=True
    )
    job.start(poll_ms=0).drain()
    return _read_documents(index)


def shared_index_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the message writer and the session writer on the existing index, and return the result.

    One row per existing or new `doc_id`. `doc_version` is the previous version plus the writes from both
    writers, so no updates are lost.
    """
    folder = resolve_output_folder(spark, output)
    index = FileBackedIndex(spark, folder / "index")
    index.load(read_table(spark, tables, "index_docs"))
    SharedIndexJob.subscribe(
        spark, _subscribe_from_earliest(tables), folder, index
    ).finish(one_delivery=True)
    return _read_documents(index)


def live_shared_index_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run both writers in processing time until the last session times out, then reconcile their writes.

    One row per `kind` and `item`. Session boundaries vary between runs, but these amounts are deterministic.
    A `document` row gives the version excluding logged session writes: the previous version plus deliveries.
    A `sender` row gives the number of strong readings across all of its logged sessions.
    """
    folder = resolve_output_folder(spark, output)
    index = FileBackedIndex(spark, folder / "index")
    existing_df = read_table(spark, tables, "index_docs")
    index.load(existing_df)
    job = SharedIndexJob.subscribe(
        spark, _subscribe_from_earliest(tables), folder, index, wall_clock=True
    )
    job.start(poll_ms=0).drain()
    return reconcile_writes(
        index.read(), existing_df, job.session_writer.sessions.read()
    )


def sensor_quarantine_replay_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Index the topic's sessions, repair and replay quarantined messages, and return the changed summaries.

    One row per `doc_id`, with its session count before and after the replay. The repair normalises
    semicolon delimiters and trims padded fields. A repaired reading may open, extend or merge sessions.
    """
    index = RepairableIndex(spark, resolve_output_folder(spark, output))
    index.load(read_table(spark, tables, "topic_messages"))
    index.replay(normalise_fields)
    return index.changes.read()


def index_merge_changes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the topic's backlog into the existing index, and return the created or updated documents.

    One row per written `doc_id`, with its old and new version. The merged index replaces the old one
    atomically, and no offset is merged twice.
    """
    existing_df = read_table(spark, tables, "index_docs")
    backlog_df = read_table(spark, tables, "topic_messages")
    return merge_backlog(existing_df, backlog_df, resolve_output_folder(spark, output))


def index_bulk_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export a bulk-load request for each distinct message.

    One row per `doc_id`, with its two JSON lines. The requests are also written as text files, which
    populate a new search cluster faster than indexing messages individually.
    """
    return export_bulk_requests(
        read_table(spark, tables, "topic_messages"),
        resolve_output_folder(spark, output),
    )


def index_topic_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the index against the topic to find missing, corrupt and index-only documents.

    One row per `doc_id` in the index or the topic. `status` is `missing`, `damaged`, `index_only` or
    `ok`; the first two require reindexing the document.
    """
    return reconcile(
        read_table(spark, tables, "index_docs"),
        read_table(spark, tables, "topic_messages"),
    )


def index_session_report(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate activity per location from the session summaries in the index.

    One row per `location`, for use after the topic's messages have expired. Each summary counts once per
    version, and `mean_intensity` is weighted by reading count.
    """
    return activity_by_location(read_table(spark, tables, "index_docs"))


def approx_index_membership(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Use a Bloom filter to identify messages that are definitely not in the index.

    One row per distinct `payload`. If `maybe_indexed` is false, no lookup is needed. The false positive
    rate is about 1%.
    """
    bloom_filter = IndexBloomFilter(
        spark, resolve_output_folder(spark, output) / "membership"
    )
    bloom_filter.build(read_table(spark, tables, "index_docs"))
    return bloom_filter.probe(
        count_deliveries_per_payload(read_table(spark, tables, "topic_messages")),
        "payload",
    )


def _subscribe_from_earliest(tables: str) -> Subscription:
    return Subscription(
        "topic_messages", group="indexer", start=EARLIEST, tables=tables
    )


def _read_documents(index: FileBackedIndex) -> DataFrame:
    return index.read().select(
        "doc_id", F.col("doc_source.data").alias("doc_data"), "doc_version"
    )
