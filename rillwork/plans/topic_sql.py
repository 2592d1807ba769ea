"""Expected results of the topic plans, in DuckDB SQL."""

from rillwork.plans.common_sql import READINGS_CTE, day_of

TOPIC_START_FROM_LATEST = """
WITH joined AS (SELECT (min(epoch_ms(arrived_at)) + max(epoch_ms(arrived_at))) >> 1 AS at_ms FROM topic_messages),
skipped AS (
    SELECT topic_partition, max(topic_offset) AS after_offset
    FROM topic_messages WHERE epoch_ms(arrived_at) <= (SELECT at_ms FROM joined) GROUP BY ALL
)
SELECT topic_partition, topic_offset, payload
FROM topic_messages LEFT JOIN skipped USING (topic_partition)
WHERE after_offset IS NULL OR topic_offset > after_offset"""

TOPIC_RESUME_FROM_COMMITS = """
WITH heads AS (SELECT topic_partition, max(topic_offset) + 1 AS head FROM topic_messages GROUP BY ALL),
assigned AS (SELECT *, unnest((SELECT list(DISTINCT group_name) FROM topic_commits)) AS group_name FROM heads),
saved AS (
    SELECT group_name, topic_partition, last(next_offset ORDER BY committed_at, commit_id) AS next_offset
    FROM topic_commits GROUP BY ALL
),
resumed AS (SELECT * FROM assigned LEFT JOIN saved USING (group_name, topic_partition))
SELECT group_name, topic_partition, next_offset IS NOT NULL AS from_commit,
       coalesce(next_offset, head) AS resume_offset,
       (SELECT count(DISTINCT topic_offset) FROM topic_messages m
        WHERE m.topic_partition = resumed.topic_partition AND m.topic_offset >= resumed.next_offset) AS messages_read,
       greatest(coalesce(next_offset, head), head) AS new_offset
FROM resumed"""

TOPIC_ARCHIVE_TEE = f"""
WITH {READINGS_CTE}
SELECT {day_of("arrived_ms")} AS arrival_day, count(*) AS archived_rows,
       coalesce(sum(strlen(payload)), 0)::bigint AS archived_bytes,
       count(*) FILTER (user_id IS NOT NULL AND intensity > 5) AS strong_rows,
       coalesce(sum(intensity) FILTER (user_id IS NOT NULL AND intensity > 5), 0)::bigint AS strong_intensity
FROM fields GROUP BY ALL"""

TOPIC_DEDUP_STREAM = """
SELECT DISTINCT topic_partition, topic_offset, epoch_ms(arrived_at) AS arrived_ms, payload FROM topic_messages"""

TOPIC_CONSUMER_LAG = """
WITH heads AS (
    SELECT DISTINCT topic_partition, arrived_at,
           max(topic_offset) OVER (PARTITION BY topic_partition ORDER BY arrived_at) + 1 AS head_offset
    FROM topic_messages
),
headed AS (
    SELECT c.*, head_offset FROM topic_commits c
    ASOF LEFT JOIN heads h ON h.topic_partition = c.topic_partition AND h.arrived_at <= c.committed_at
)
SELECT commit_id, group_name, topic_partition, head_offset,
       CASE WHEN head_offset IS NOT NULL THEN greatest(head_offset - next_offset, 0) END AS offset_lag,
       coalesce(next_offset < lag(next_offset) OVER in_order, false) AS rewound
FROM headed WINDOW in_order AS (PARTITION BY group_name, topic_partition ORDER BY committed_at, commit_id)"""

TOPIC_OFFSET_GAPS = f"""
SELECT topic_partition, lag(topic_offset) OVER in_order + 1 AS first_missing, topic_offset - 1 AS last_missing,
       topic_offset - lag(topic_offset) OVER in_order - 1 AS missing_count,
       lag(arrived_ms) OVER in_order AS before_ms, arrived_ms AS after_ms
FROM ({TOPIC_DEDUP_STREAM})
WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset) QUALIFY missing_count > 0"""
