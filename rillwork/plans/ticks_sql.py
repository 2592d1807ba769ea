"""Expected results of the tick plans, in DuckDB SQL."""

from rillwork.plans.common_sql import floor_to, lower_median

_TICKS_CTE = f"ticks AS (SELECT *, {floor_to('epoch_ms(arrived_at)', 5000)} AS pane_ms FROM keyed_ticks)"

KEYED_WINDOW_SUM_JOB = f"""
WITH {_TICKS_CTE}
SELECT tick_key, pane_ms AS window_start_ms, sum(tick_value)::bigint AS total FROM ticks GROUP BY ALL"""

TICK_SLIDING_SUM = f"""
WITH {_TICKS_CTE}
SELECT tick_key, pane_ms - back_ms AS window_start_ms, count(*) AS tick_count, sum(tick_value)::bigint AS total,
       (sum(tick_value) // count(*))::bigint AS average
FROM (SELECT *, unnest(range(0, 30000, 5000)) AS back_ms FROM ticks) GROUP BY ALL"""

TICK_WINDOW_ROLLUP = f"""
WITH {_TICKS_CTE},
panes AS (SELECT tick_key, pane_ms, count(*) AS ticks, sum(tick_value)::bigint AS pane_total FROM ticks GROUP BY ALL)
SELECT window_ms, tick_key, {floor_to("pane_ms", "window_ms")} AS window_start_ms, sum(ticks)::bigint AS tick_count,
       sum(pane_total)::bigint AS total, max(pane_total) AS peak_total
FROM (SELECT *, unnest([5000, 60000, 3600000, 86400000])::bigint AS window_ms FROM panes) GROUP BY ALL"""

TICK_MEDIAN_STREAM = f"""
SELECT tick_key, {floor_to("epoch_ms(arrived_at)", 60000)} AS window_start_ms, count(*) AS tick_count,
       {lower_median("tick_value")} AS median_value
FROM keyed_ticks GROUP BY 1, 2"""

WINDOW_CUSTOM_REDUCE = f"""
WITH {_TICKS_CTE}
SELECT tick_key, pane_ms AS window_start_ms, count(*) AS tick_count,
       list_reduce(list(tick_value::bigint ORDER BY arrived_at, tick_id), lambda a, b: a // 2 + b) AS score
FROM ticks GROUP BY 1, 2"""

CUSTOM_PARALLEL_SOURCE = """
SELECT source_id, count(*) AS tick_count, sum(tick_value)::bigint AS total,
       last(tick_id ORDER BY arrived_at, tick_id) AS last_tick_id, epoch_ms(max(arrived_at)) AS last_seen_ms
FROM keyed_ticks GROUP BY source_id"""
