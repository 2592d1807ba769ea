"""Expected results of the key-value pair plans, in DuckDB SQL."""

_NUMBERED_PAIRS_CTE = """
placed AS (
    SELECT *, row_number() OVER in_order AS place, epoch_ms(arrived_at) AS arrived_ms,
           epoch_ms(arrived_at) - epoch_ms(lag(arrived_at) OVER in_order) AS step_ms
    FROM keyed_pairs WHERE pair_key IS NOT NULL AND pair_value IS NOT NULL
    WINDOW in_order AS (PARTITION BY pair_key ORDER BY arrived_at, pair_id)
)"""

KEYED_RUNNING_SUM = f"""
WITH {_NUMBERED_PAIRS_CTE}
SELECT pair_id, pair_key, place AS running_count,
       (sum(pair_value) OVER (PARTITION BY pair_key ORDER BY place))::bigint AS running_sum
FROM placed"""

COUNT_WINDOW_AVERAGE_JOB = f"""
WITH {_NUMBERED_PAIRS_CTE}
SELECT pair_key, (place + 1) // 2 AS window_no, (sum(pair_value) // 2)::bigint AS average,
       '(2,' || sum(pair_value) // 2 || ')' AS printed
FROM placed GROUP BY 1, 2 HAVING count(*) = 2"""

COUNT_WINDOW_PENDING_STATE = f"""
WITH {_NUMBERED_PAIRS_CTE}
SELECT pair_key, 1::bigint AS pending_count, arg_max(pair_value, place) AS pending_sum,
       max(arrived_ms) AS pending_since_ms
FROM placed GROUP BY pair_key HAVING count(*) % 2 = 1"""

COUNT_WINDOW_TIMEOUT = f"""
WITH {_NUMBERED_PAIRS_CTE},
bursts AS (
    SELECT *, max(CASE WHEN step_ms IS NULL OR step_ms > 60000 THEN place END)
              OVER (PARTITION BY pair_key ORDER BY place) AS opening
    FROM placed
)
SELECT pair_key, arg_min(pair_id, place) AS first_pair_id, count(*) AS value_count,
       (sum(pair_value) // count(*))::bigint AS average, if(count(*) = 5, 'count', 'idle') AS closed_by
FROM bursts GROUP BY pair_key, opening, (place - opening) // 5"""

KEYED_STATE_RULE_STREAM = """
WITH stepped AS (
    SELECT *, coalesce(pair_value <= lag(pair_value) OVER in_order, true) AS starts_run
    FROM keyed_pairs WHERE pair_key NOT NULL AND pair_value NOT NULL
    WINDOW in_order AS (PARTITION BY pair_key ORDER BY arrived_at, pair_id)
),
numbered AS (
    SELECT *, sum(starts_run::int) OVER (PARTITION BY pair_key ORDER BY arrived_at, pair_id) AS run FROM stepped
),
runs AS (
    SELECT pair_key, run, count(*) AS run_length, min(pair_value) AS first_value, max(pair_value) AS last_value,
           lead(min(pair_id) FILTER (starts_run)) OVER (PARTITION BY pair_key ORDER BY run) AS ending_pair_id
    FROM numbered GROUP BY pair_key, run
)
SELECT pair_key, row_number() OVER (PARTITION BY pair_key ORDER BY run) AS run_no, * EXCLUDE (pair_key, run)
FROM runs WHERE run_length >= 3 AND ending_pair_id NOT NULL"""
