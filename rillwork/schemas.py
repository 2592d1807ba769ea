"""Input schemas, always declared explicitly and never inferred.

`arrived_at` and `found_at` are ingestion times; `sent_at` is the event time from the device's clock.
"""

MESSAGE_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, msg_key string, sent_at timestamp, arrived_at timestamp, "
    "payload string"
)
COMMIT_SCHEMA = "commit_id bigint, group_name string, topic_partition bigint, next_offset bigint, committed_at timestamp"
INDEX_SCHEMA = "doc_id string, doc_source struct<data: string>, doc_version bigint, indexed_at timestamp"
FEED_SCHEMA = "line_id bigint, conn_id bigint, arrived_at timestamp, line_text string"
LOG_SCHEMA = "file_path string, found_at timestamp, line_no bigint, line_text string"
TEXT_SCHEMA = "line_id bigint, arrived_at timestamp, line_text string"
PAIR_SCHEMA = "pair_id bigint, arrived_at timestamp, pair_key bigint, pair_value bigint"
TICK_SCHEMA = "tick_id bigint, source_id bigint, arrived_at timestamp, tick_key string, tick_value int"

# Schemas keyed by recorded table name.
SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "topic_commits": COMMIT_SCHEMA,
    "index_docs": INDEX_SCHEMA,
    "feed_lines": FEED_SCHEMA,
    "log_lines": LOG_SCHEMA,
    "text_lines": TEXT_SCHEMA,
    "keyed_pairs": PAIR_SCHEMA,
    "keyed_ticks": TICK_SCHEMA,
    "documents": "doc_id bigint, text string",
}
