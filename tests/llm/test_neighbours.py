import math

import numpy as np
import pytest

from rillwork.llm.hnsw import Graph
from rillwork.llm.neighbours import NeighbourIndex
from rillwork.llm.plans import nearest_neighbours
from tests.llm import corpus

side_by_side = pytest.mark.side_by_side
SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=10):
    def find_nearest(query_id):
        query = vectors[query_id]
        candidates = (
            (vec_id, v)
            for vec_id, v in vectors.items()
            if vec_id != query_id and len(v) == len(query)
        )
        return sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]

    return [
        (q, rank, vec_id, distance)
        for q in query_ids
        for rank, (distance, vec_id) in enumerate(find_nearest(q), 1)
    ]


def round_scores(rows):
    return [(*row[:3], f"{row[3]:.9e}") for row in rows]


def test_hnsw_search_has_high_recall_and_reaches_every_node():
    vectors, queries = np.split(
        np.random.default_rng(1).normal(size=(3100, 24)).astype(np.float32), [3000]
    )
    graph = Graph.build(vectors, degree=12, beam=48)
    ground_truth = [
        np.argsort(np.square(vectors - query).sum(axis=1))[:10] for query in queries
    ]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:10])
                for expected, actual in zip(ground_truth, graph.search(queries, 48))
            ]
        )
        > 0.95
    )
    assert graph.layer_sizes.tolist() == [3000, 250, 20, 1]
    assert sorted(graph.search(queries[:1], 3000)[0]) == list(range(3000))


@side_by_side
def test_recall_with_many_duplicate_and_near_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(9000, 16))
    matrix[::3], matrix[1::6] = matrix[0], matrix[1] + 1e-3 * rng.normal(
        size=(1500, 16)
    )
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    NeighbourIndex.build(vectors_df, shard_rows=1000).save(tmp_path / "index")
    index = NeighbourIndex.load(spark, tmp_path / "index")
    queries_df = vectors_df.where("vec_id % 175 = 0")
    assert sorted(
        vec_id for row in index.graphs.select("ids").collect() for vec_id in row.ids
    ) == list(vectors)

    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, range(0, 9000, 175))
    }
    recall = len(
        ground_truth
        & {
            (row.query_id, row.vec_id)
            for row in index.search(queries_df, beam=16).collect()
        }
    ) / len(ground_truth)
    assert index.recall(queries_df, beam=16) == pytest.approx(recall) and recall > 0.95


@side_by_side
def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1.0, 0.0],
        5: [1e30, 1.0],
        6: [1.0],
        7: [3.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    ignored_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [1.0, 0.0]),
        (2, [9.0, 9.0]),
    ]
    vectors_df = corpus.with_clashing_columns(
        spark.createDataFrame([*valid_vectors.items(), *ignored_rows], SCHEMA)
    )
    actual = NeighbourIndex.build(vectors_df).search(vectors_df).collect()
    corpus.assert_same_rows(
        round_scores(actual),
        round_scores(brute_force_knn(valid_vectors, valid_vectors)),
    )


@side_by_side
def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert (
        NeighbourIndex.build(empty_df).search(single_row_df).collect()
        == NeighbourIndex.build(single_row_df).search(empty_df).collect()
        == []
    )


@side_by_side
def test_nearest_neighbours_plan_matches_brute_force(spark, recorded):
    vectors = dict(corpus.read_rows(recorded, "embeddings", "vec_id", "embedding"))
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    corpus.assert_same_rows(
        round_scores(nearest_neighbours(spark, recorded).collect()),
        round_scores(expected),
    )
