"""Compare operators with brute-force implementations on random rows, with skewed keys split into many blocks."""

import random
import statistics
from collections import Counter, defaultdict
from functools import reduce
from itertools import accumulate, pairwise

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from rillwork.operators import overlaps
from rillwork.operators.aggregates import integer_moments, alias_columns
from rillwork.operators.folds import (
    ColumnFunction,
    StateMachine,
    map_in_order,
    reduce_in_order,
    run_state_machine,
)
from rillwork.operators.graphs import connected_components, page_rank
from rillwork.operators.ordered import (
    BLOCK,
    split_into_blocks,
    key_count,
    preceding_max,
    running_min,
    running_sum,
    scan,
)
from rillwork.operators.readings import sessionize_readings
from rillwork.operators.sketches import frequent_items, quantile_sketch, quantiles
from rillwork.operators.windows import process_windows
from rillwork.reports.totals import recency_score
from rillwork.schemas import MESSAGE_SCHEMA
from tests import brute
from tests.support import frame, messages, to_sorted_rows

SCHEMA = "key string, place bigint, value bigint"
STAY_SCHEMA = "user_id bigint, location string, start_ms bigint, end_ms bigint"


def generate_skewed_rows(seed, count=600):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [None] * 3 + [""]
    return [
        (rng.choice([*keys, str(position)]), position, rng.randint(-50, 50))
        for position in range(count)
    ]


def values_by_key(rows):
    grouped = defaultdict(list)
    for key, _, value in rows:
        grouped[key].append(value)
    return grouped


def generate_random_stays(seed):
    """Generate stays on a coarse time grid so that many share a start time or are exactly adjacent."""
    rng, stays = random.Random(seed), []
    for user in range(40):
        for location in rng.sample("abcdef", 2):
            start_ms = 5 * rng.randrange(40)
            for _ in range(rng.randint(1, 2)):
                stays.append(
                    (user, location, start_ms, start_ms + rng.choice([10, 10, 15, 45]))
                )
                start_ms = stays[-1][3] + 5 * rng.randint(1, 20)
    return stays


def test_running_aggregates_are_independent_of_block_boundaries(spark, tiny_blocks):
    rows = generate_skewed_rows(1)
    aggregates = {
        "sum": running_sum("value"),
        "least": running_min("value"),
        "greatest_before": preceding_max("value"),
        "whole": key_count("value"),
    }
    actual = defaultdict(list)
    for row in (
        scan(frame(spark, SCHEMA, rows[::-1]), ["key"], ["place"], aggregates)
        .orderBy("place")
        .collect()
    ):
        actual[row.key].append(row[3:])
    for key, values in values_by_key(rows).items():
        expected_columns = (
            accumulate(values),
            accumulate(values, min),
            [None, *accumulate(values, max)],
        )
        assert actual[key] == [
            (*running_values, sum(values)) for running_values in zip(*expected_columns)
        ]


def test_skewed_key_is_split_across_blocks(spark):
    count = 1_500_000
    df = spark.range(count).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    )
    blocks_df, was_split = split_into_blocks(df, ["key"], ["id"])
    (max_block_size,) = (
        blocks_df.groupBy("key", BLOCK).count().agg(F.max("count")).first()
    )
    assert was_split and max_block_size < count / 10


def test_block_boundaries_are_deterministic(spark):
    df = spark.range(1_500_000)
    first, second = (
        to_sorted_rows(split_into_blocks(df, [], ["id"])[0].groupBy(BLOCK).count())
        for _ in range(2)
    )
    assert first == second and len(first) > 1


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(1_500_000).withColumn("key", F.col("id") % 5000)
    assert not split_into_blocks(df, ["key"], ["id"])[1]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_scan_handles_empty_input_with_large_size_estimate(spark, tiny_blocks, keys):
    empty_df = (
        frame(spark, SCHEMA, generate_skewed_rows(1))
        .repartition(2)
        .where(F.rand(1) + F.col("value") > 99)
    )
    assert (
        scan(empty_df, keys, ["place"], {"sum": running_sum("value")}).collect() == []
    )


def test_running_sum_raises_on_int64_overflow(spark):
    df = frame(spark, SCHEMA, [("a", 1, 2**63 - 1), ("a", 2, 1)])
    with pytest.raises(ArithmeticException):
        scan(df, ["key"], ["place"], {"sum": running_sum("value")}).collect()


def test_running_sum_succeeds_when_only_block_subtotal_would_overflow(
    spark, tiny_blocks
):
    values = [sign * 5 * 10**18 for sign in (-1, 1, 1, -1)] * 100
    df = frame(
        spark, SCHEMA, [("a", position, value) for position, value in enumerate(values)]
    )
    sums_df = scan(df, ["key"], ["place"], {"sum": running_sum("value")})
    assert to_sorted_rows(sums_df, "place", "sum") == list(
        enumerate(accumulate(values))
    )


def fading(score, value):
    return int(score / 2) + value


def never_settling(result, value):
    return (31 * result + value + 2000) % 1_000_003


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("rule", "in_python", "associative"),
    [
        pytest.param(fading, None, False, id="fading"),
        pytest.param(recency_score, fading, False, id="fading-columns"),
        pytest.param(never_settling, None, False, id="never-settling"),
        pytest.param(
            ColumnFunction(never_settling),
            never_settling,
            False,
            id="never-settling-columns",
        ),
        pytest.param(
            lambda result, value: max(result, value, key=abs),
            None,
            True,
            id="associative",
        ),
    ],
)
def test_reduce_in_order_matches_sequential_reduce(
    spark, tiny_blocks, rule, in_python, associative
):
    rows = generate_skewed_rows(2)
    with_null_df = frame(spark, SCHEMA, [*rows[::-1], ("hot", -1, None)])
    reduced_df = reduce_in_order(
        with_null_df, ["key"], ["place"], "value", rule, associative
    )
    expected = {
        (key, len(values), reduce(in_python or rule, values))
        for key, values in values_by_key(rows).items()
    }
    assert Counter(to_sorted_rows(reduced_df)) == Counter(expected)


def every_second(held, row):
    return (
        (None, [{"sum": held["first"] + row["value"]}])
        if held
        else ({"first": row["value"]}, [])
    )


@ColumnFunction
def every_second_on_columns(held, row):
    pair_sum = F.array(F.struct(held["first"] + row["value"]))
    return F.when(held.isNull(), F.struct(row["value"])), F.when(
        held.isNotNull(), pair_sum
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "rule", [every_second, every_second_on_columns], ids=["python", "columns"]
)
def test_non_converging_state_machine_matches_sequential_result(
    spark, tiny_blocks, rule
):
    rows = generate_skewed_rows(3)
    machine = StateMachine(rule, "first bigint", "sum bigint")
    state_df = frame(
        spark, "key string, state struct<first: bigint>", [("hot", {"first": 1000})]
    )
    actual = defaultdict(list)
    for block in (
        run_state_machine(
            frame(spark, SCHEMA, rows), ["key"], ["place"], machine, state_df
        )
        .orderBy(BLOCK)
        .collect()
    ):
        actual[block.key] += [result.sum for result in block.results]
    for key, values in values_by_key([("hot", -1, 1000), *rows]).items():
        assert actual[key] == [
            first + second for first, second in zip(values[::2], values[1::2])
        ]


def test_column_state_machine_processes_large_block_without_python_udf(spark, capsys):
    df = spark.range(3001).selectExpr("'a' AS key", "id AS value")
    state_df = frame(spark, "key string, state struct<first: bigint>", [])
    machine = StateMachine(every_second_on_columns, "first bigint", "sum bigint")
    result_df = run_state_machine(df, ["key"], ["value"], machine, state_df)
    (block,) = result_df.collect()
    assert ([result.sum for result in block.results], block.state.first) == (
        list(range(1, 6000, 4)),
        3000,
    )
    result_df.explain()
    assert "Arrow" not in capsys.readouterr().out


def test_integer_moments_are_numerically_stable_for_large_values(spark):
    groups = {
        "close": [2**53 - 1, 2**53 + 1, 2**53],
        "equal": [2**63 - 1] * 3,
        "wide": [-(2**63), 2**63 - 1, 7],
    }
    df = frame(
        spark,
        SCHEMA,
        [(key, 0, value) for key, values in groups.items() for value in values],
    )
    moments = integer_moments("value", count="count", mean="mean", stddev="stddev")
    for row in (
        df.groupBy("key")
        .agg(*alias_columns(moments.summarise))
        .withColumns(moments.finish)
        .collect()
    ):
        expected = statistics.mean(groups[row.key]), statistics.pstdev(groups[row.key])
        assert (row.mean, row.stddev) == pytest.approx(expected, rel=1e-14, abs=0)


def test_python_callback_receives_key_window_bounds_and_rows_across_arrow_batches(
    spark,
):
    def describe_window(key, values):
        yield {
            "text": f"{key['key']} {key['window_start_ms']}..{key['window_end_ms']} {list(values)}"
        }

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rows = [("a", 4999, 3), ("a", 0, 1), ("a", 7, 2), ("a", 5000, 4), ("b", -1, 5)]
    result_df = process_windows(
        frame(session, "key string, at timestamp, value int", rows),
        ["key"],
        "at",
        lambda windowed_df, group_cols: map_in_order(
            windowed_df, group_cols, ["at"], "value", describe_window, "text string"
        ),
    )
    assert to_sorted_rows(result_df, "text") == [
        ("a 0..5000 [1, 2, 3]",),
        ("a 5000..10000 [4]",),
        ("b -5000..0 [5]",),
    ]


def test_session_gap_is_inclusive_and_low_intensity_readings_do_not_merge_sessions(
    spark,
):
    rows = messages(
        (0, "1,a,6"),
        (5000, "1,a,9"),
        (7000, "1,a,5"),
        (10_001, "1,a,8"),
        (10_002, "1,A,8"),
    )
    sessions_df = sessionize_readings(frame(spark, MESSAGE_SCHEMA, rows))
    assert to_sorted_rows(
        sessions_df,
        "location",
        "start_ms",
        "end_ms",
        "reading_count",
        "average_intensity",
    ) == [
        ("A", 10_002, 15_002, 1, 8),
        ("a", 0, 10_000, 2, 7),
        ("a", 10_001, 15_001, 1, 8),
    ]


def test_session_average_is_exact_when_sum_exceeds_int64(spark):
    rows = messages((0, f"1,a,{2**63 - 1}"), (1, f"1,a,{2**63 - 4}"))
    assert to_sorted_rows(
        sessionize_readings(frame(spark, MESSAGE_SCHEMA, rows)), "average_intensity"
    ) == [(2**63 - 3,)]


@pytest.mark.side_by_side
@pytest.mark.parametrize("remainder_edges", [0, 20, 10_000])
def test_connected_components_of_chain_star_and_random_edges(spark, remainder_edges):
    rng = random.Random(3)
    edges = [*pairwise(range(150)), *((-1, -leaf) for leaf in range(2, 60))]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(100)]
    actual = defaultdict(set)
    for node, component in connected_components(
        frame(spark, "a bigint, b bigint", edges), remainder_edges
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == brute.groups(
        {node for edge in edges for node in edge}, edges
    )


def test_page_rank_with_closed_cycle_dangling_node_and_isolated_node(spark):
    edges = [("a", "b"), ("b", "a"), ("c", "a"), ("c", "d"), ("c", "d"), ("c", "d")]
    edges_df = frame(
        spark,
        "source string, target string, weight int",
        [(*k, n) for k, n in Counter(edges).items()],
    )
    scores_df = page_rank(frame(spark, "node string", "abcde"), edges_df)
    assert dict(scores_df.collect()) == pytest.approx(
        brute.page_rank("abcde", edges), rel=1e-7
    )


@pytest.mark.parametrize(
    ("extrapolated_passes", "damping"),
    [(25, 0.85), (0, 0.3)],
    ids=["extrapolated", "plain"],
)
def test_page_rank_scores_are_within_tolerance(
    spark, monkeypatch, extrapolated_passes, damping
):
    monkeypatch.setattr(
        "rillwork.operators.graphs.EXTRAPOLATED_PASSES", extrapolated_passes
    )
    rng, nodes = random.Random(5), range(400)
    edges = [
        (node, rng.choice([0, rng.randrange(390)]))
        for node in range(380)
        for _ in range(3)
    ]
    edges += [(7, 395), (395, 396), (396, 397), (397, 395)]
    edges_df = frame(
        spark,
        "source bigint, target bigint, weight int",
        [(*k, n) for k, n in Counter(edges).items()],
    )
    scores_df = page_rank(
        spark.range(len(nodes)).toDF("node"), edges_df, damping, tolerance=1e-9
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute.page_rank(nodes, edges, damping), rel=1e-9, abs=0
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("seed", range(3))
def test_contacts_match_brute_force_in_skewed_buckets(spark, monkeypatch, seed):
    monkeypatch.setattr(overlaps, "STAYS_PER_SHARE", 2)
    stays = generate_random_stays(seed)
    expected = defaultdict(list)
    for *pair, start_ms, duration_ms in brute.contacts(stays):
        expected[tuple(pair)].append((start_ms, duration_ms))
    assert to_sorted_rows(
        overlaps.contacts(frame(spark, STAY_SCHEMA, stays), shortest_stay_ms=10)
    ) == sorted(
        (
            *pair,
            len(contacts),
            sum(duration_ms for _, duration_ms in contacts),
            min(contacts)[0],
        )
        for pair, contacts in expected.items()
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("seed", range(6))
def test_reachability_follows_contacts_in_time_order(spark, tiny_blocks, seed):
    stays = generate_random_stays(seed)
    _, source_user = sorted(
        (start_ms, user) for user, _, _, start_ms, _ in brute.contacts(stays)
    )[0]
    reachable_df = overlaps.find_reachable_users(
        frame(spark, STAY_SCHEMA, stays),
        frame(spark, "user_id bigint", [(source_user,)]),
    )
    assert dict(reachable_df.collect()) == brute.earliest_reach(stays, source_user)


def test_user_reached_mid_stay_propagates_only_on_next_arrival(spark):
    stays = [
        (0, "a", 50, 60),
        (1, "a", 40, 55),
        (1, "b", 10, 90),
        (2, "b", 0, 90),
        (3, "b", 0, 65),
        (4, "b", 70, 80),
    ]
    reachable_df = overlaps.find_reachable_users(
        frame(spark, STAY_SCHEMA, stays), frame(spark, "user_id bigint", [(0,)])
    )
    assert (
        dict(reachable_df.collect())
        == brute.earliest_reach(stays, 0)
        == {1: 50, 2: 70, 4: 70}
    )


def test_reachability_traverses_long_contact_chain(spark):
    stays = [(user, "hall", 10 * user, 10 * user + 11) for user in range(3000)]
    reachable_df = overlaps.find_reachable_users(
        frame(spark, STAY_SCHEMA, stays), frame(spark, "user_id bigint", [(5,)])
    )
    assert dict(reachable_df.collect()) == {4: 50} | {
        user: 10 * user for user in range(6, 3000)
    }


def test_sketches_stay_within_error_bounds_on_large_input(spark):
    count = 300_000
    word = F.when(F.col("id") % 400 == 0, "heavy").when(
        F.col("id") % 1201 == 0, "light"
    )
    df = spark.range(count).withColumn(
        "word", word.otherwise(F.col("id").cast("string"))
    )
    [(item, estimate, total)] = frequent_items(
        df, [], "word", share=0.002, error=0.001
    ).collect()
    assert (item, total) == ("heavy", count) and abs(
        estimate - count / 400
    ) <= 0.001 * count

    probabilities = {"middle": 0.5, "top": 0.99}
    estimates_df = df.agg(
        quantile_sketch(F.col("id") + 2**60).alias("sketch")
    ).select(*quantiles("sketch", probabilities))
    ranks = {
        name: (value - 2**60) / count
        for name, value in estimates_df.first().asDict().items()
    }
    assert ranks == pytest.approx(probabilities, abs=0.005)
