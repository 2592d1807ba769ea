"""Expected results of the index plans, in DuckDB SQL."""

from rillwork.plans.common_sql import READINGS_CTE, SUMMARIES_CTE, number

_DELIVERED_CTE = """
delivered AS (
    SELECT payload AS doc_id, count(*) AS deliveries, epoch_ms(max(arrived_at)) AS last_ms
    FROM topic_messages WHERE payload IS NOT NULL GROUP BY payload
)"""

TOPIC_TO_INDEX_JOB = f"WITH {_DELIVERED_CTE} SELECT doc_id, doc_id AS doc_data, deliveries AS doc_version FROM delivered"

SENSOR_SESSIONS_TO_INDEX_JOB = f"""
WITH {SUMMARIES_CTE}
SELECT doc_id, doc_id AS doc_data, count(*) AS doc_version FROM summaries GROUP BY doc_id"""

SHARED_INDEX_JOB = f"""
WITH {SUMMARIES_CTE},
written AS (
    SELECT doc_id, count(*) AS writes
    FROM (SELECT doc_id FROM summaries UNION ALL SELECT payload FROM topic_messages WHERE payload IS NOT NULL)
    GROUP BY doc_id
)
SELECT doc_id, if(writes IS NULL, doc_source.data, doc_id) AS doc_data,
       coalesce(doc_version, 0) + coalesce(writes, 0) AS doc_version
FROM index_docs FULL JOIN written USING (doc_id)"""

INDEX_MERGE_CHANGES = f"""
WITH {_DELIVERED_CTE}
SELECT doc_id, if(doc_version IS NULL, 'created', 'updated') AS outcome, doc_source.data AS old_data,
       doc_version AS old_version, coalesce(doc_version, 0) + deliveries AS new_version, last_ms AS indexed_ms
FROM delivered LEFT JOIN index_docs USING (doc_id)"""

INDEX_TOPIC_RECONCILE = f"""
WITH {_DELIVERED_CTE}
SELECT doc_id, coalesce(delivered.deliveries, 0) AS deliveries, doc_version,
       CASE WHEN doc_version IS NULL THEN 'missing' WHEN doc_source.data IS DISTINCT FROM doc_id THEN 'damaged'
            WHEN delivered.deliveries IS NULL THEN 'index_only' ELSE 'ok' END AS status
FROM delivered FULL JOIN index_docs USING (doc_id)"""

INDEX_SESSION_REPORT = rf"""
WITH matched AS (
    SELECT doc_version, regexp_extract(doc_id, '^\(([^,]*),([^,]*),([^,]*),([^,]*)\)$', ['u', 'l', 'a', 'n']) AS part
    FROM index_docs
),
typed AS (
    SELECT doc_version, {number("part.u")} AS user_id, part.l AS location, {number("part.a")} AS average,
           {number("part.n")}::hugeint * doc_version AS weight
    FROM matched
)
SELECT location, count(*) AS documents, count(DISTINCT user_id) AS users, sum(doc_version)::bigint AS sessions,
       sum(weight)::bigint AS readings, sum(weight * average) / nullif(sum(weight), 0) AS mean_intensity
FROM typed WHERE user_id IS NOT NULL AND average IS NOT NULL AND weight IS NOT NULL GROUP BY location"""

SENSOR_QUARANTINE_REPLAY_JOB = f"""
WITH repaired AS (
    WITH {READINGS_CTE}
    SELECT sent_at, arrived_at, CASE WHEN user_id NOT NULL AND intensity NOT NULL THEN payload ELSE array_to_string(
        [trim(field, ' ' || chr(13) || chr(65279)) FOR field IN string_split(replace(payload, ';', ','), ',')], ','
    ) END AS payload
    FROM fields
),
without_repairs AS (WITH {SUMMARIES_CTE} SELECT doc_id, count(*) AS version FROM summaries GROUP BY doc_id),
with_repairs AS (
    WITH {SUMMARIES_CTE.replace("topic_messages", "repaired")}
    SELECT doc_id, count(*) AS version FROM summaries GROUP BY doc_id
)
SELECT doc_id, coalesce(without_repairs.version, 0) AS old_version, coalesce(with_repairs.version, 0) AS new_version
FROM without_repairs FULL JOIN with_repairs USING (doc_id) WHERE old_version <> new_version"""
