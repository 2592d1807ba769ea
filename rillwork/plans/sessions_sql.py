"""Expected results of the session plans, in DuckDB SQL."""

from rillwork.plans.common_sql import (
    READINGS_CTE,
    SESSIONS_CTE,
    SUMMARIES_CTE,
    day_of,
    floor_to,
    build_session_ctes,
)

SENSOR_SESSION_BACKFILL = (
    f"WITH {SESSIONS_CTE} SELECT *, reading_count > 1 AS reported FROM sessions"
)

SENSOR_EVENT_TIME_SESSIONS = f"WITH {READINGS_CTE},{build_session_ctes('sent_ms')} SELECT * FROM sessions WHERE reading_count > 1"

SESSION_DAILY_MERGE = f"""
WITH {SESSIONS_CTE}
SELECT {day_of("start_ms")} AS start_day, location, count(*) AS sessions, sum(reading_count)::bigint AS readings,
       max(end_ms - 5000 - start_ms) AS longest_ms
FROM sessions WHERE reading_count > 1 GROUP BY ALL"""

SESSIONS_OPEN_AT_STOP = f"""
WITH {SESSIONS_CTE},
stops AS (SELECT DISTINCT {floor_to("arrived_ms", 86_400_000)} + 86400000 AS stop_ms FROM labelled)
SELECT stop_ms, user_id, location, start_ms, max(arrived_ms) + 5000 AS closes_ms, count(*) AS reading_count,
       sum(intensity)::bigint AS intensity_sum
FROM labelled JOIN stops ON arrived_ms < stop_ms GROUP BY 1, 2, 3, 4 HAVING closes_ms >= stop_ms"""

SESSION_CUSTOM_AGGREGATE = f"""
WITH {SESSIONS_CTE}
SELECT user_id, location, start_ms, count(*) AS reading_count,
       min(intensity) AS min_intensity, max(intensity) AS max_intensity,
       first(intensity ORDER BY arrived_ms, topic_partition, topic_offset) AS first_intensity,
       last(intensity ORDER BY arrived_ms, topic_partition, topic_offset) AS last_intensity
FROM labelled GROUP BY 1, 2, 3 HAVING count(*) > 1"""

SENSOR_SESSION_LABELS = f"""
WITH {SESSIONS_CTE}
SELECT user_id, location, start_ms, count(*) OVER so_far AS reading_no, topic_partition, topic_offset, intensity,
       (sum(intensity) OVER so_far // count(*) OVER so_far)::bigint AS running_average
FROM labelled
WINDOW so_far AS (
    PARTITION BY user_id, location, start_ms ORDER BY arrived_ms, topic_partition, topic_offset ROWS UNBOUNDED PRECEDING
)"""

SESSION_PARAMETER_SWEEP = f"""
WITH {READINGS_CTE},
settings AS (
    SELECT threshold, unnest([1000, 5000, 30000, 300000])::bigint AS gap_ms
    FROM (SELECT unnest([0, 5, 10])::bigint AS threshold)
),
stepped AS (
    SELECT threshold, gap_ms, user_id, location, arrived_ms,
           arrived_ms - lag(arrived_ms) OVER (PARTITION BY threshold, gap_ms, user_id, location ORDER BY arrived_ms)
           AS step_ms
    FROM settings JOIN readings ON intensity > threshold
),
numbered AS (
    SELECT *, count(*) FILTER (step_ms > gap_ms)
              OVER (PARTITION BY threshold, gap_ms, user_id, location ORDER BY arrived_ms) AS session_no
    FROM stepped
),
sized AS (SELECT threshold, gap_ms, count(*) AS size FROM numbered GROUP BY 1, 2, user_id, location, session_no)
SELECT threshold, gap_ms, coalesce(sum(size), 0)::bigint AS kept_readings, count(size) AS sessions,
       count(*) FILTER (size > 1) AS reported_sessions, coalesce(max(size), 0) AS largest_session
FROM settings LEFT JOIN sized USING (threshold, gap_ms) GROUP BY 1, 2"""

SENSOR_STAGE_FUNNEL = f"""
WITH {SUMMARIES_CTE},
staged AS (
    SELECT arrived_ms AS at_ms, 'received' AS stage FROM fields
    UNION ALL SELECT arrived_ms, 'parsed' FROM readings
    UNION ALL SELECT arrived_ms, 'strong' FROM labelled
    UNION ALL SELECT start_ms, 'sessions' FROM sessions
    UNION ALL SELECT start_ms, 'reported' FROM summaries
    UNION ALL SELECT min(start_ms), 'new' FROM summaries GROUP BY doc_id
)
SELECT {day_of("at_ms")} AS arrival_day,
       count(*) FILTER (stage = 'received') AS received, count(*) FILTER (stage = 'parsed') AS parsed,
       count(*) FILTER (stage = 'strong') AS strong, count(*) FILTER (stage = 'sessions') AS sessions,
       count(*) FILTER (stage = 'reported') AS reported, count(*) FILTER (stage = 'new') AS new_documents
FROM staged GROUP BY ALL"""

SESSION_INDEX_COLLISIONS = f"""
WITH {SUMMARIES_CTE}
SELECT doc_id, count(*) AS sessions, min(start_ms) AS first_start_ms, max(start_ms) AS last_start_ms,
       (sum(reading_count) - max(reading_count))::bigint AS hidden_readings
FROM summaries GROUP BY doc_id HAVING count(*) > 1"""

SESSION_AGGREGATE_STREAM = f"""
WITH {SESSIONS_CTE},
peaked AS (SELECT *, max(intensity) OVER (PARTITION BY user_id, location, start_ms) AS peak FROM labelled)
SELECT user_id, location, start_ms, count(*) AS reading_count, avg(intensity) AS mean_intensity,
       stddev_pop(peak - intensity) AS stddev_intensity, max(intensity) AS peak_intensity,
       min(arrived_ms) FILTER (intensity = peak) AS peak_ms
FROM peaked GROUP BY user_id, location, start_ms HAVING count(*) > 1"""
