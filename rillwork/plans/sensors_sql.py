"""Expected results of the sensor reading plans, in DuckDB SQL."""

from rillwork.plans.common_sql import (
    LATEST_DAY_START_MS_SQL,
    READINGS_CTE,
    floor_to,
    lower_median,
)
from rillwork.plans.feed_sql import VALID_LINES_CTE

SENSOR_PARSE_QUARANTINE = f"""
WITH {READINGS_CTE}
SELECT topic_partition, topic_offset,
       CASE WHEN payload IS NULL THEN 'null_payload'
            WHEN len(string_split(rtrim(payload, ','), ',')) < 3 THEN 'too_few_fields'
            WHEN user_id IS NULL THEN 'bad_user' WHEN intensity IS NULL THEN 'bad_intensity' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN user_id END AS user_id, CASE WHEN status = 'ok' THEN location END AS location,
       CASE WHEN status = 'ok' THEN intensity END AS intensity
FROM fields"""

SENSOR_STRICT_VALIDATION = f"""
WITH {READINGS_CTE},
stopped AS (
    SELECT *, user_id IS NULL OR intensity IS NULL AS malformed,
           min(topic_offset) FILTER (user_id IS NULL OR intensity IS NULL) OVER (PARTITION BY topic_partition)
           AS stop_offset
    FROM fields
)
SELECT topic_partition, stop_offset, min(payload) FILTER (topic_offset = stop_offset) AS stop_payload,
       count(*) FILTER (stop_offset IS NULL OR topic_offset < stop_offset) AS rows_before,
       count(*) FILTER (topic_offset >= stop_offset) AS rows_blocked, count(*) FILTER (malformed) AS malformed_rows
FROM stopped GROUP BY topic_partition, stop_offset"""

SENSOR_LATEST_STATE = f"""
WITH {READINGS_CTE}
SELECT user_id, location, intensity, coalesce(sent_ms, arrived_ms) AS reading_ms,
       count(*) OVER (PARTITION BY user_id) AS reading_count
FROM readings
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reading_ms DESC, topic_partition DESC, topic_offset DESC) = 1
"""

SENSOR_SILENCE_ALERTS = f"""
WITH {READINGS_CTE}
SELECT user_id, arrived_ms AS last_seen_ms, arrived_ms + 21600000 AS alert_ms
FROM (SELECT DISTINCT user_id, arrived_ms FROM readings)
QUALIFY alert_ms < coalesce(lead(arrived_ms) OVER (PARTITION BY user_id ORDER BY arrived_ms),
                            (SELECT max(arrived_ms) FROM fields))"""

SENSOR_FEED_WINDOW_JOIN = f"""
WITH strong AS (
    WITH {READINGS_CTE}
    SELECT location, {floor_to("arrived_ms", 600_000)} AS window_start_ms, count(*) AS reading_count,
           (sum(intensity) // count(*))::bigint AS average_intensity
    FROM readings WHERE intensity > 5 GROUP BY 1, 2
),
levels AS (
    WITH {VALID_LINES_CTE}
    SELECT {floor_to("arrived_ms", 600_000)} AS level_ms, count(*) AS lines, sum(value_number)::bigint AS total
    FROM valid GROUP BY 1
)
SELECT strong.*, coalesce(lines, 0) AS feed_count, coalesce(total, 0) AS feed_total
FROM strong LEFT JOIN levels ON level_ms = window_start_ms"""

INTENSITY_ANOMALY_MODEL = f"""
WITH {READINGS_CTE},
training AS (
    SELECT unnest(['at ' || location, 'anywhere']) AS scope, intensity FROM readings WHERE arrived_ms < {LATEST_DAY_START_MS_SQL}
),
centres AS (
    SELECT scope, {lower_median("intensity")} AS centre
    FROM training GROUP BY scope HAVING count(*) >= 20 OR scope = 'anywhere'
),
figures AS (
    SELECT scope, centre, greatest({lower_median("abs(intensity::hugeint - centre)")}, 1) AS spread
    FROM training JOIN centres USING (scope) GROUP BY scope, centre
),
newest AS (
    SELECT *, if('at ' || location IN (SELECT scope FROM centres), 'at ' || location, 'anywhere') AS scope
    FROM readings WHERE arrived_ms >= {LATEST_DAY_START_MS_SQL}
)
SELECT topic_partition, topic_offset, location, intensity, centre AS usual_intensity, spread::bigint AS usual_spread
FROM newest JOIN figures USING (scope) WHERE abs(intensity::hugeint - centre) > 5 * spread"""

_STREAM_ORDER = "arrived_at, topic_partition, topic_offset"
_PRECEDING_ROWS_WINDOW = (
    "ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

TOPIC_PARTITION_WATERMARK_JOB = f"""
WITH {READINGS_CTE},
placed AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY {_STREAM_ORDER}) AS place FROM fields),
progress AS (
    SELECT place, max(CASE WHEN topic_partition = watched THEN sent_ms END)
                  OVER (PARTITION BY watched {_PRECEDING_ROWS_WINDOW}) AS progress_ms
    FROM (SELECT *, unnest((SELECT list(DISTINCT topic_partition) FROM fields)) AS watched FROM placed)
),
watermarks AS (
    SELECT place, CASE WHEN count(progress_ms) = count(*) THEN min(progress_ms) - 1000 END AS watermark_ms
    FROM progress GROUP BY place
)
SELECT location, {floor_to("sent_ms", 5000)} AS window_start_ms,
       count(*) AS reading_count, sum(intensity)::bigint AS intensity_sum
FROM placed JOIN watermarks USING (place)
WHERE user_id NOT NULL AND intensity NOT NULL AND sent_ms NOT NULL
  AND coalesce(window_start_ms + 5000 > watermark_ms, true)
GROUP BY ALL"""

EVENT_TIME_REDUCE_STREAM = f"""
WITH {READINGS_CTE},
placed AS (SELECT *, row_number() OVER (ORDER BY {_STREAM_ORDER}) AS place FROM readings WHERE sent_ms NOT NULL),
kept AS (
    SELECT *, {floor_to("sent_ms", 5000)} AS window_start_ms FROM placed
    QUALIFY coalesce(window_start_ms + 5000 > max(sent_ms) OVER ({_PRECEDING_ROWS_WINDOW}) - 1000, true)
)
SELECT window_start_ms, count(*) OVER (PARTITION BY window_start_ms) AS reading_count,
       user_id, location, intensity, sent_ms
FROM kept QUALIFY row_number() OVER (PARTITION BY window_start_ms ORDER BY intensity DESC, place) = 1"""
