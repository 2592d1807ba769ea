"""Validate plans that have no SQL equivalent: graph algorithms, ML models, approximations and processing-time jobs."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from rillwork.functions.times import DAY_MS, HOUR_MS
from rillwork.plans import feed_sql, logs_sql, text_sql
from rillwork.plans.catalog import get_all_plans
from rillwork.plans.common_sql import READINGS_CTE, SESSIONS_CTE, day_of, floor_to
from tests import brute
from tests.hostile import generate_adversarial_tables, write_adversarial_tables
from tests.support import expected_sql, query, write_tables

ARRIVAL_HOUR_MS = floor_to("epoch_ms(arrived_at)", HOUR_MS)


def stays(tables):
    return query(
        tables,
        f"WITH {SESSIONS_CTE} SELECT user_id, location, start_ms, end_ms FROM sessions",
    ).fetchall()


def assert_quantiles(values, estimates, probabilities):
    values = sorted(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (probability + 0.005) * len(values) and upper_rank >= (
            probability - 0.005
        ) * len(values)
    assert list(estimates) == sorted(estimates)


def contact_groups(rows, tables):
    sessions = stays(tables)
    groups = brute.groups({user for user, *_ in sessions}, brute.contacts(sessions))
    assert sorted(rows) == sorted(
        (user, min(group), len(group)) for group in groups for user in group
    )


def contact_spread(rows, tables):
    counts_sql = f"WITH {READINGS_CTE} SELECT -count(*), user_id FROM readings WHERE intensity > 5 GROUP BY user_id"
    _, origin = min(query(tables, counts_sql).fetchall())
    reached = brute.earliest_reach(stays(tables), origin)
    assert reached
    assert sorted(rows) == sorted(
        (user, origin, reached_ms) for user, reached_ms in reached.items()
    )


def location_rank(rows, tables):
    visits = sorted(
        (user, start, location) for user, location, start, _ in stays(tables)
    )
    edges = [
        (prev[2], curr[2])
        for prev, curr in pairwise(visits)
        if prev[0] == curr[0] and prev[2] != curr[2]
    ]
    expected = brute.page_rank(sorted({location for *_, location in visits}), edges)
    assert len(rows) == len(expected)
    assert dict(rows) == pytest.approx(expected, rel=1e-6)


def topic_load_forecast(rows, tables):
    arrivals = query(
        tables,
        f"SELECT topic_partition, {ARRIVAL_HOUR_MS} // {HOUR_MS} FROM topic_messages",
    )
    hourly_counts = Counter(arrivals.fetchall())
    hours = range(
        min(hour for _, hour in hourly_counts),
        max(hour for _, hour in hourly_counts) + 1,
    )
    t = np.arange(len(hours) + 24)
    fourier_terms = [
        func(harmonic * 2 * np.pi * t / 24)
        for harmonic in (1, 2)
        for func in (np.sin, np.cos)
    ]
    design_matrix = np.column_stack([np.ones_like(t), t, *fourier_terms])
    expected = {}
    for partition in {partition for partition, _ in hourly_counts}:
        coefficients, *_ = np.linalg.lstsq(
            design_matrix[:-24], [hourly_counts[partition, hour] for hour in hours]
        )
        for hour, value in enumerate(design_matrix[-24:] @ coefficients, hours.stop):
            expected[partition, hour * HOUR_MS] = max(value, 0)
    assert len(rows) == len(expected)
    assert {
        (partition, hour): value for partition, hour, value in rows
    } == pytest.approx(expected, abs=1e-7)


def session_clusters(rows, tables):
    features = query(
        tables,
        f"""WITH {SESSIONS_CTE} SELECT user_id, location, start_ms, ln(count(*)), ln(avg(intensity))
        FROM labelled GROUP BY ALL HAVING count(*) > 1""",
    ).fetchall()
    rows, features = sorted(rows), sorted(features)
    assert [row[:3] for row in rows] == [row[:3] for row in features]
    points = np.array([row[3:] for row in features])
    labels = np.array([row[3] for row in rows])
    centroids = {row[3]: row[4:] for row in rows}
    assert set(centroids) <= {0, 1, 2, 3} and len({row[3:] for row in rows}) == len(
        centroids
    )

    squared_errors = ((points - [row[4:] for row in rows]) ** 2).sum(axis=1)
    for label, centroid in centroids.items():
        assert (squared_errors <= ((points - centroid) ** 2).sum(axis=1) + 1e-9).all()
        assert math.dist(points[labels == label].mean(axis=0), centroid) <= 0.05
    quadrant = (points > points.mean(axis=0)) @ [1, 2]
    baseline_sse = sum(
        ((points[quadrant == q] - points[quadrant == q].mean(axis=0)) ** 2).sum()
        for q in set(quadrant)
    )
    assert squared_errors.sum() <= baseline_sse + 1e-9


def session_repeat_classifier(rows, tables):
    examples = query(
        tables,
        f"""WITH {SESSIONS_CTE}
        SELECT user_id, location, start_ms, count(*) > 1, ln(min(intensity) FILTER (arrived_ms = start_ms)),
               ln(1 + lag(count(*), 1, 0) OVER (PARTITION BY user_id, location ORDER BY start_ms))
        FROM labelled GROUP BY user_id, location, start_ms""",
    ).fetchall()
    [(latest_day,)] = query(
        tables, f"SELECT epoch_ms(max(arrived_at)) // {DAY_MS} FROM topic_messages"
    ).fetchall()
    training = [example for example in examples if example[2] // DAY_MS < latest_day]
    x = np.array([(1, *example[4:]) for example in training])
    y = np.array([example[3] for example in training])
    weights, l2_penalty = np.zeros(3), np.diag([0, 0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (p * (1 - p)) @ x / len(y) + l2_penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + l2_penalty @ weights
        )
    expected = {
        e[:4]: 1 / (1 + np.exp(-weights @ (1, *e[4:])))
        for e in examples
        if e[2] // DAY_MS == latest_day
    }
    assert len(rows) == len(expected)
    assert {row[:4]: row[4] for row in rows} == pytest.approx(expected, abs=1e-6)


def approx_distinct_users(rows, tables):
    exact_counts = query(
        tables,
        f"""WITH {READINGS_CTE}, days AS (SELECT *, {day_of("arrived_ms")}::varchar AS day FROM readings)
        SELECT location, coalesce(day, 'all'), count(*), count(DISTINCT user_id)
        FROM days GROUP BY location, ROLLUP (day)""",
    ).fetchall()
    for (*actual, estimate), (*expected, user_count) in zip(
        sorted(rows), sorted(exact_counts), strict=True
    ):
        assert actual == expected
        assert estimate >= 1 and abs(estimate - user_count) <= max(0.05 * user_count, 2)


def approx_intensity_quantiles(rows, tables):
    intensities = dict(
        query(
            tables,
            f"WITH {READINGS_CTE} SELECT location, list(intensity) FROM readings GROUP BY 1",
        ).fetchall()
    )
    assert len(rows) == len(intensities)
    for location, count, strong_count, *estimates in rows:
        assert (count, strong_count) == (
            len(intensities[location]),
            sum(value > 5 for value in intensities[location]),
        )
        assert_quantiles(intensities[location], estimates, [0.25, 0.5, 0.9, 0.99])


def approx_feed_delay_quantiles(rows, tables):
    delays_sql = f"""
        SELECT {ARRIVAL_HOUR_MS}, list(epoch_ms(arrived_at) - event_ms)
        FROM ({feed_sql.FEED_LATE_LINE_AUDIT}) JOIN feed_lines USING (line_id) GROUP BY 1"""
    delays_by_hour = dict(query(tables, delays_sql).fetchall())
    assert len(rows) == len(delays_by_hour)
    for hour, count, *estimates in rows:
        assert count == len(delays_by_hour[hour])
        assert_quantiles(delays_by_hour[hour], estimates, [0.5, 0.95, 0.99])


def approx_heavy_words(rows, tables):
    occurrences_sql = f"""
        SELECT {day_of("epoch_ms(arrived_at)")}, word
        FROM ({text_sql.WORD_COUNT_JOB}) JOIN text_lines USING (line_id)"""
    exact = defaultdict(Counter)
    for day, word in query(tables, occurrences_sql).fetchall():
        exact[day][word] += 1
    totals = {day: counts.total() for day, counts in exact.items()}
    for day, word, estimate, total in rows:
        assert total == totals[day]
        assert (
            exact[day][word] >= 0.001 * total
            and abs(estimate - exact[day][word]) <= 0.001 * total
        )
    heavy_hitters = {
        (day, word)
        for day in exact
        for word, count in exact[day].items()
        if count >= 0.002 * totals[day]
    }
    reported = {row[:2] for row in rows}
    assert heavy_hitters <= reported and len(reported) == len(rows)


def approx_index_membership(rows, tables):
    payload_counts = query(
        tables,
        "SELECT payload, count(*) FROM topic_messages WHERE payload NOT NULL GROUP BY 1",
    )
    indexed_ids = {
        doc_id
        for (doc_id,) in query(tables, "SELECT doc_id FROM index_docs").fetchall()
    }
    assert sorted(row[:2] for row in rows) == sorted(payload_counts.fetchall())
    assert all(
        maybe_indexed for payload, _, maybe_indexed in rows if payload in indexed_ids
    )
    false_positive_flags = [
        maybe_indexed
        for payload, _, maybe_indexed in rows
        if payload not in indexed_ids
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 10


def index_bulk_export(rows, tables):
    payloads = query(
        tables, "SELECT DISTINCT payload FROM topic_messages WHERE payload NOT NULL"
    ).fetchall()
    assert sorted(row[:1] for row in rows) == sorted(payloads)
    for doc_id, index_name, action, source in rows:
        assert index_name == "messages"
        assert json.loads(action) == {"index": {"_index": index_name, "_id": doc_id}}
        assert json.loads(source) == {"data": doc_id}
        assert not {"\n", "\r"} & set(action + source)


def live_keyed_window_sum(rows, tables):
    totals = query(
        tables, "SELECT tick_key, count(*), sum(tick_value) FROM keyed_ticks GROUP BY 1"
    )
    assert sorted(row[:3] for row in rows) == sorted(totals.fetchall())
    assert all(1 <= window_count <= count for _, count, _, window_count in rows)


def live_log_window_count(rows, tables):
    totals = query(
        tables,
        f"SELECT word, sum(line_count) FROM ({logs_sql.LOG_WINDOW_COUNT_JOB}) GROUP BY 1",
    )
    assert sorted(row[:2] for row in rows) == sorted(totals.fetchall())
    assert all(1 <= window_count <= count for _, count, window_count in rows)


def live_sensor_sessions(rows, tables):
    """Check for one session per user and location, since the whole backlog shares one processing time."""
    summaries_sql = f"""WITH {READINGS_CTE}
        SELECT format('({{}},{{}},{{}},{{}})', user_id, location, (sum(intensity) // count(*))::bigint, count(*))
        FROM readings WHERE intensity > 5 GROUP BY user_id, location HAVING count(*) > 1"""
    assert sorted(rows) == sorted(
        (text, text, 1) for (text,) in query(tables, summaries_sql).fetchall()
    )


def live_shared_index_job(rows, tables):
    reconciliation_sql = f"""WITH {READINGS_CTE},
        writes AS (SELECT doc_id, doc_version FROM index_docs UNION ALL SELECT payload, 1 FROM topic_messages)
        SELECT 'document', doc_id, sum(doc_version) FROM writes WHERE doc_id NOT NULL GROUP BY 2
        UNION ALL SELECT 'sender', user_id || ',' || location, count(*) FROM readings WHERE intensity > 5 GROUP BY 2"""
    assert sorted(rows) == sorted(query(tables, reconciliation_sql).fetchall())


def live_window_rule_stream(rows, tables):
    entries = query(
        tables,
        f"WITH {logs_sql.LOG_ENTRIES_CTE} SELECT file_path, line_no, word, log_number FROM entries",
    )
    assert sorted(row[:4] for row in rows) == sorted(entries.fetchall())
    numbers = defaultdict(list)
    for _, _, word, number, start_ms, _, _ in sorted(rows, key=lambda row: row[3]):
        numbers[word, start_ms].append(number)
    for _, _, word, _, start_ms, count, median in rows:
        assert (start_ms % 5000, count, median) == (
            0,
            len(vals := numbers[word, start_ms]),
            vals[(len(vals) - 1) // 2],
        )


# Each check function must have the same name as its plan. Ordered slowest first.
CHECKS = [
    location_rank,
    contact_spread,
    live_shared_index_job,
    live_window_rule_stream,
    live_sensor_sessions,
    live_log_window_count,
    live_keyed_window_sum,
    contact_groups,
    session_clusters,
    session_repeat_classifier,
    topic_load_forecast,
    approx_distinct_users,
    approx_intensity_quantiles,
    approx_feed_delay_quantiles,
    approx_heavy_words,
    approx_index_membership,
    index_bulk_export,
]


@pytest.mark.side_by_side
@pytest.mark.parametrize("check", CHECKS)
def test_on_recorded_tables(spark, recorded, check):
    check(
        [
            tuple(row)
            for row in get_all_plans()[check.__name__](spark, recorded).collect()
        ],
        recorded,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("check", CHECKS)
def test_on_adversarial_tables_in_non_utc_time_zone(
    spark, tmp_path, tiny_blocks, check
):
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    tables = write_adversarial_tables(tmp_path, seed=2)
    check(
        [
            tuple(row)
            for row in get_all_plans()[check.__name__](spark, tables).collect()
        ],
        tables,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "check", [topic_load_forecast, approx_feed_delay_quantiles, approx_distinct_users]
)
def test_on_timestamps_spanning_unix_epoch(spark, tmp_path, tiny_blocks, check):
    tables = write_tables(
        tmp_path, generate_adversarial_tables(seed=2, start_ms=-2 * DAY_MS)
    )
    check(
        [
            tuple(row)
            for row in get_all_plans()[check.__name__](spark, tables).collect()
        ],
        tables,
    )


def test_every_plan_has_either_sql_or_a_check():
    assert {check.__name__ for check in CHECKS} == {
        name for name in get_all_plans() if not expected_sql(name)
    }
