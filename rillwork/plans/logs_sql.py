"""Expected results of the log plans, in DuckDB SQL."""

from rillwork.plans.common_sql import floor_to, lower_median, number

LOG_ENTRIES_CTE = f"""
seen AS (
    SELECT *, epoch_ms(found_at) AS found_ms,
           contains('/' || file_path, '/.') OR contains('/' || file_path, '/_') AS hidden,
           found_at = min(found_at) OVER (PARTITION BY file_path) AS is_first
    FROM log_lines
),
fields AS (
    SELECT *, string_split(rtrim(line_text, ' '), ' ') AS parts, {number("parts[1]")} AS log_number, parts[2] AS word
    FROM seen WHERE is_first AND NOT hidden
),
entries AS (
    SELECT *, {floor_to("found_ms", 5000)} AS window_start_ms
    FROM fields WHERE log_number IS NOT NULL AND word IS NOT NULL
)"""

LOG_FOLDER_INGEST = f"""
WITH {LOG_ENTRIES_CTE}
SELECT file_path, hidden, min(found_ms) AS first_found_ms, count(DISTINCT found_ms) AS sightings,
       count(*) FILTER (is_first AND NOT hidden) AS lines_loaded,
       sum(if(is_first AND NOT hidden, strlen(line_text), 0))::bigint AS bytes_loaded,
       count(*) FILTER (hidden OR NOT is_first) AS lines_ignored
FROM seen GROUP BY file_path, hidden"""

LOG_PARSE_QUARANTINE = f"""
WITH {LOG_ENTRIES_CTE}
SELECT file_path, line_no,
       CASE WHEN word IS NULL THEN 'too_few_fields' WHEN log_number IS NULL THEN 'bad_number' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN log_number END AS log_number, CASE WHEN status = 'ok' THEN word END AS word
FROM fields"""

LOG_WINDOW_COUNT_JOB = f"""
WITH {LOG_ENTRIES_CTE}
SELECT word, window_start_ms, count(*) AS line_count,
       printf('Window: TimeWindow{{start=%d, end=%d}}count: %d', window_start_ms, window_start_ms + 5000, count(*))
       AS printed
FROM entries GROUP BY word, window_start_ms"""

LOG_TOP_WORDS_PER_WINDOW = f"""
WITH {LOG_ENTRIES_CTE}
SELECT window_start_ms, (row_number() OVER (PARTITION BY window_start_ms ORDER BY count(*) DESC, word))::int AS place,
       word, count(*) AS line_count, (sum(count(*)) OVER (PARTITION BY window_start_ms))::bigint AS window_lines
FROM entries GROUP BY window_start_ms, word QUALIFY place <= 3"""

LOG_WORD_BURSTS = f"""
WITH {LOG_ENTRIES_CTE},
minutes AS (SELECT word, {floor_to("found_ms", 60000)} AS minute_ms, count(*) AS lines FROM entries GROUP BY ALL)
SELECT this.word, this.minute_ms AS minute_start_ms, this.lines AS line_count,
       coalesce(sum(past.lines), 0)::bigint AS previous_hour_count
FROM minutes this
LEFT JOIN minutes past ON past.word = this.word AND this.minute_ms - past.minute_ms BETWEEN 60000 AND 3600000
GROUP BY 1, 2, 3 HAVING this.lines >= 10 AND 12 * this.lines > previous_hour_count"""

WINDOW_CUSTOM_PROCESS = f"""
WITH {LOG_ENTRIES_CTE}
SELECT word, window_start_ms, count(*) AS line_count, count(DISTINCT log_number) AS distinct_numbers,
       {lower_median("log_number")} AS median_number
FROM entries GROUP BY word, window_start_ms"""
