"""DuckDB SQL fragments shared by the expected-result queries, written for readability rather than speed."""


def number(expr: str, data_type: str = "bigint") -> str:
    """Return SQL that strictly parses `expr` as an integer, or gives null if it is malformed or out of range."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def floor_to(time_ms: str, interval_ms: int | str) -> str:
    """Return SQL that floors `time_ms` to the interval, even before 1970, where DuckDB's integer division rounds up."""
    return f"({time_ms} - ({time_ms} % {interval_ms} + {interval_ms}) % {interval_ms})"


def day_of(time_ms: str) -> str:
    return f"epoch_ms({time_ms})::date"


def lower_median(expr: str) -> str:
    return f"list_sort(list({expr}))[(count(*) + 1) // 2]"


def build_session_ctes(time_ms: str) -> str:
    """Build the CTEs `labelled` (strong readings with session start) and `sessions`. Must follow `READINGS_CTE`."""
    return f"""
stepped AS (
    SELECT *, {time_ms} - lag({time_ms}) OVER (PARTITION BY user_id, location ORDER BY {time_ms}) AS step_ms
    FROM readings WHERE intensity > 5 AND {time_ms} IS NOT NULL
),
labelled AS (
    SELECT *, max(CASE WHEN step_ms IS NULL OR step_ms > 5000 THEN {time_ms} END)
              OVER (PARTITION BY user_id, location ORDER BY {time_ms}) AS start_ms
    FROM stepped
),
sessions AS (
    SELECT user_id, location, start_ms, max({time_ms}) + 5000 AS end_ms, count(*) AS reading_count,
           (sum(intensity) // count(*))::bigint AS average_intensity
    FROM labelled GROUP BY ALL
)"""


READINGS_CTE = f"""
fields AS (
    SELECT *, epoch_ms(arrived_at) AS arrived_ms, epoch_ms(sent_at) AS sent_ms,
           {number("split_part(payload, ',', 1)")} AS user_id,
           split_part(payload, ',', 2) AS location,
           {number("split_part(payload, ',', 3)")} AS intensity
    FROM topic_messages
),
readings AS (SELECT * FROM fields WHERE user_id IS NOT NULL AND intensity IS NOT NULL)"""

SESSIONS_CTE = f"{READINGS_CTE},{build_session_ctes('arrived_ms')}"

SUMMARIES_CTE = f"""{SESSIONS_CTE},
summaries AS (
    SELECT *, '(' || user_id || ',' || location || ',' || average_intensity || ',' || reading_count || ')' AS doc_id
    FROM sessions WHERE reading_count > 1
)"""

LATEST_DAY_START_MS_SQL = (
    f"(SELECT max({floor_to('arrived_ms', 86_400_000)}) FROM fields)"
)
