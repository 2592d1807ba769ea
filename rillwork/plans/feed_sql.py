"""Expected results of the feed plans, in DuckDB SQL."""

from rillwork.plans.common_sql import day_of, floor_to, number

VALID_LINES_CTE = f"""
fields AS (
    SELECT *, epoch_ms(arrived_at) AS arrived_ms,
           {number("split_part(line_text, ',', 1)")} AS event_ms,
           split_part(line_text, ',', 2) AS value_text,
           {number("split_part(line_text, ',', 2)", "int")} AS value_number
    FROM feed_lines
),
valid AS (
    SELECT *, {floor_to("event_ms", 5000)} AS window_start_ms, window_start_ms::hugeint + 5000 AS window_end_ms
    FROM fields WHERE event_ms IS NOT NULL AND value_number IS NOT NULL
)"""

_AUDITED_CTE = f"""{VALID_LINES_CTE},
marked AS (
    SELECT *, max(event_ms) OVER (ORDER BY arrived_ms, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000
              AS watermark_ms
    FROM valid
),
audited AS (SELECT *, coalesce(window_end_ms <= watermark_ms, false) AS late FROM marked)"""

FEED_PARSE_QUARANTINE = f"""
WITH {VALID_LINES_CTE}
SELECT line_id,
       CASE WHEN NOT contains(rtrim(line_text, ','), ',') THEN 'too_few_fields'
            WHEN event_ms IS NULL THEN 'bad_time' WHEN value_number IS NULL THEN 'bad_value' ELSE 'ok' END AS status,
       CASE WHEN status IN ('ok', 'bad_value') THEN event_ms END AS event_ms,
       CASE WHEN status IN ('ok', 'bad_value') THEN value_text END AS value_text,
       CASE WHEN status = 'ok' THEN value_number END AS value_number
FROM fields"""

EVENT_TIME_SUM_JOB = f"""
WITH {_AUDITED_CTE}
SELECT window_start_ms, count(*) AS line_count, sum(value_number)::bigint AS total,
       if(count(*) = 1, min(value_text), sum(value_number)::varchar) AS printed_value
FROM audited WHERE NOT late GROUP BY window_start_ms"""

FEED_ALLOWED_LATENESS = f"""
WITH {_AUDITED_CTE}
SELECT window_start_ms, count(*) FILTER (NOT late) AS on_time_lines, count(*) FILTER (late) AS correction_lines,
       sum(value_number)::bigint AS total
FROM audited WHERE NOT late OR window_end_ms + 60000 > watermark_ms GROUP BY window_start_ms"""

FEED_MICRO_BATCH_SUM = f"""
WITH {VALID_LINES_CTE},
delivered AS (
    SELECT *, max(event_ms) OVER () - 1000 AS last_watermark_ms,
           max(event_ms) OVER (ORDER BY {day_of("arrived_ms")} RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - 1000
           AS watermark_ms
    FROM valid
)
SELECT window_start_ms, count(*) AS line_count, sum(value_number)::bigint AS total
FROM delivered WHERE coalesce(window_end_ms > watermark_ms, true) AND window_end_ms <= last_watermark_ms
GROUP BY window_start_ms"""

FEED_LATE_LINE_AUDIT = f"WITH {_AUDITED_CTE} SELECT line_id, event_ms, window_start_ms, watermark_ms, late FROM audited"

FEED_BACKFILL_RECONCILE = f"""
WITH {_AUDITED_CTE}
SELECT window_start_ms, count(*) FILTER (NOT late) AS streamed_count,
       sum(if(late, 0, value_number))::bigint AS streamed_total,
       count(*) AS full_count, sum(value_number)::bigint AS full_total,
       CASE WHEN bool_and(late) THEN 'missing' WHEN bool_or(late) THEN 'short' ELSE 'complete' END AS status
FROM audited GROUP BY window_start_ms"""

FEED_WINDOW_FIRING = f"""
WITH {_AUDITED_CTE},
records AS (SELECT line_id, arrived_ms, event_ms FROM audited WHERE coalesce(event_ms > watermark_ms + 1000, true))
SELECT window_start_ms, line_id AS closing_line_id, arrived_ms AS closed_ms,
       (arrived_ms - window_end_ms)::bigint AS wait_ms
FROM (SELECT DISTINCT window_start_ms, window_end_ms FROM valid) windows
ASOF LEFT JOIN records ON windows.window_end_ms + 1000 <= records.event_ms"""

FEED_DELAY_SWEEP = f"""
WITH {_AUDITED_CTE}
SELECT delay_ms, (SELECT count(*) FROM valid) AS valid_lines, count(line_id) AS late_lines,
       coalesce(sum(value_number), 0)::bigint AS late_total, count(DISTINCT window_start_ms) AS windows_hit
FROM (SELECT unnest([0, 1000, 5000, 30000, 600000, 3600000])::bigint AS delay_ms)
LEFT JOIN audited ON window_end_ms + delay_ms <= watermark_ms + 1000
GROUP BY delay_ms"""

FEED_DISORDER_PROFILE = f"""
WITH {VALID_LINES_CTE},
stepped AS (
    SELECT *, max(event_ms) OVER in_order - event_ms AS disorder_ms,
           arrived_ms - lag(arrived_ms) OVER in_order AS silence_ms
    FROM valid WINDOW in_order AS (PARTITION BY conn_id ORDER BY arrived_ms, line_id)
)
SELECT conn_id, count(*) AS valid_lines, count(*) FILTER (disorder_ms > 0) AS disordered_lines,
       max(disorder_ms) AS max_disorder_ms, max(silence_ms) AS longest_silence_ms,
       min(arrived_ms - event_ms) AS min_delay_ms
FROM stepped GROUP BY conn_id"""
