"""Expected results of the movement plans, in DuckDB SQL."""

from rillwork.plans.common_sql import (
    LATEST_DAY_START_MS_SQL,
    SESSIONS_CTE,
    lower_median,
)

MOVES_CTE = f"""{SESSIONS_CTE},
moves AS (
    SELECT user_id, start_ms, location AS to_location, lag(location) OVER in_order AS from_location,
           start_ms - lag(end_ms) OVER in_order AS pause_ms
    FROM sessions WINDOW in_order AS (PARTITION BY user_id ORDER BY start_ms, location)
    QUALIFY from_location <> to_location
)"""

CONTACTS_CTE = f"""{SESSIONS_CTE},
met AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, a.location,
           greatest(a.start_ms, b.start_ms) AS from_ms, least(a.end_ms, b.end_ms) AS until_ms
    FROM sessions a JOIN sessions b
    ON a.location = b.location AND a.user_id < b.user_id AND a.start_ms < b.end_ms AND b.start_ms < a.end_ms
)"""

LOCATION_PEAK_OCCUPANCY = f"""
WITH {SESSIONS_CTE},
changes AS (SELECT location, unnest([start_ms, end_ms]) AS at_ms, unnest([1, -1]) AS change FROM sessions),
levels AS (
    SELECT *, (sum(change) OVER in_order)::bigint AS present, lead(at_ms) OVER in_order - at_ms AS lasts_ms
    FROM changes WINDOW in_order AS (PARTITION BY location ORDER BY at_ms)
)
SELECT location, count(*) // 2 AS sessions, max(present) AS peak_users,
       first(at_ms ORDER BY present DESC, at_ms) AS peak_ms,
       (sum(lasts_ms) FILTER (present > 0))::bigint AS occupied_ms
FROM levels GROUP BY location"""

LOCATION_MOVES = f"""
WITH {MOVES_CTE}
SELECT from_location, to_location, count(*) AS moves, count(DISTINCT user_id) AS users,
       {lower_median("pause_ms")} AS median_pause_ms
FROM moves GROUP BY from_location, to_location"""

NEXT_LOCATION_MODEL = f"""
WITH {MOVES_CTE},
training AS (SELECT * FROM moves WHERE start_ms < {LATEST_DAY_START_MS_SQL}),
habits AS (
    SELECT user_id, from_location, to_location AS habit FROM training GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY user_id, from_location ORDER BY count(*) DESC, to_location) = 1
),
customs AS (
    SELECT from_location, to_location AS custom FROM training GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY from_location ORDER BY count(*) DESC, to_location) = 1
)
SELECT user_id, start_ms, to_location, from_location, coalesce(habit, custom) AS predicted_location
FROM moves LEFT JOIN habits USING (user_id, from_location) LEFT JOIN customs USING (from_location)
WHERE start_ms >= {LATEST_DAY_START_MS_SQL}"""

SESSION_CONTACTS = f"""
WITH {CONTACTS_CTE}
SELECT user_a, user_b, location, count(*) AS contacts, sum(until_ms - from_ms)::bigint AS overlap_ms,
       min(from_ms) AS first_contact_ms
FROM met GROUP BY ALL"""
