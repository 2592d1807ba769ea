"""Approximate nearest neighbour search by Euclidean distance, merging results from one HNSW graph per shard.

Vectors are hash-partitioned by id, so duplicate vectors do not skew the shards, and each shard is built
in one task of bounded size. Queries are replicated to every shard in blocks. Each task keeps only its
top k results per query before the merge.

Input tables need `vec_id` and `embedding`; other columns are ignored. Rows with a null id are excluded,
as are vectors that are null, all zero or contain a null or non-finite component. Duplicate ids are
resolved by keeping the lexicographically smallest vector. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rillwork.functions.numbers import zero_if_null
from rillwork.llm.hnsw import MAX_NODES, NO_NODE, Graph
from rillwork.llm.words import counts_to_offsets, explode_indices
from rillwork.paths import PathLike
from rillwork.scratch import materialize
from rillwork.session import parallelism

DEFAULT_SHARD_ROWS = 2**15
MIN_SHARDS = 8
# Limit on vector components per shard or block, so higher dimensions mean fewer rows in each.
MAX_COMPONENTS = 2**23
# Each graph is shuffled once per block. Blocks about as large as a graph keep that cheap relative to the search.
QUERIES_PER_BLOCK = 2**15
QUERY_BATCH_SIZE = 2048
# Gives about 95% recall on a full shard of largely unstructured 64-dimensional vectors.
DEFAULT_BEAM_WIDTH = 256

# One row per shard and dimension. The `ids` that share the vector of node `n` start at `id_offsets[n]`.
GRAPH_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "degree": pa.int32(),
        "ids": pa.list_(pa.int64()),
        "id_offsets": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.float64()),
        "layer_sizes": pa.list_(pa.int64()),
        "neighbours": pa.list_(pa.int32()),
    }
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Returns the candidate nodes in a graph for each query.
CandidateFinder = Callable[[Graph, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded HNSW index, backed by a materialized table with schema `GRAPH_SCHEMA`."""

    graphs: DataFrame

    @staticmethod
    def build(
        vectors: DataFrame,
        shard_rows: int = DEFAULT_SHARD_ROWS,
        degree: int = 16,
        beam: int = 64,
    ) -> NeighbourIndex:
        """Index all valid vectors, up to about `shard_rows` per shard. A higher `degree` or `beam` improves recall."""
        if not (2 <= degree <= beam and 1 <= shard_rows <= MAX_NODES // 2):
            raise ValueError(
                f"the degree must lie between 2 and the beam, and a shard's rows below {MAX_NODES // 2}"
            )
        valid_vectors = filter_valid_vectors(vectors)
        num_shards = max(MIN_SHARDS, _required_partitions(vectors, shard_rows))
        sharded = valid_vectors.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
        )

        def build_shard(shard: pa.Table) -> pa.Table:
            graphs = [
                _build_graph_row(ids, matrix, degree, beam)
                for ids, matrix in _group_by_dimension(shard)
            ]
            return pa.Table.from_pylist(
                [{"shard": shard["shard"][0], **graph} for graph in graphs],
                GRAPH_SCHEMA,
            )

        grouped = sharded.repartitionById(num_shards, "shard").groupBy("shard")
        return NeighbourIndex(
            materialize(
                grouped.applyInArrow(build_shard, from_arrow_schema(GRAPH_SCHEMA)),
                "graphs",
            )
        )

    @staticmethod
    def load(spark: SparkSession, path: PathLike) -> NeighbourIndex:
        return NeighbourIndex(
            spark.read.schema(from_arrow_schema(GRAPH_SCHEMA)).parquet(str(path))
        )

    def save(self, path: PathLike) -> None:
        self.graphs.write.parquet(str(path))

    def search(
        self, queries: DataFrame, k: int = 10, beam: int = DEFAULT_BEAM_WIDTH
    ) -> DataFrame:
        """Return up to `k` approximate nearest neighbours per valid query: `query_id`, `rank`, `vec_id` and `score`.

        The query's own id is excluded. The score is the exact distance in double precision, with ties
        broken by the smaller id. A wider `beam` improves recall but takes longer.
        """
        return self._nearest(queries, k, partial(Graph.search, beam=max(beam, k + 1)))

    def recall(
        self, queries: DataFrame, k: int = 10, beam: int = DEFAULT_BEAM_WIDTH
    ) -> float:
        """Return the recall@k of `search` against brute-force search, or 1 if there are no true neighbours."""
        exact = self._nearest(
            queries, k, partial(_brute_force_search, count=max(beam, k + 1))
        )
        approx = self.search(queries, k, beam).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        (recall,) = (
            exact.join(approx, ["query_id", "vec_id"], "left")
            .agg(F.avg(F.coalesce("found", F.lit(0))))
            .first()
        )
        return 1.0 if recall is None else recall

    def _nearest(
        self, queries: DataFrame, k: int, find_candidates: CandidateFinder
    ) -> DataFrame:
        (num_shards,) = self.graphs.agg(
            F.coalesce(F.max("shard"), F.lit(0)) + 1
        ).first()
        num_blocks = _required_partitions(queries, QUERIES_PER_BLOCK)
        num_partitions = min(
            num_shards * num_blocks, max(num_shards, parallelism(queries.sparkSession))
        )

        def replicate_and_group(
            df: DataFrame, column_name: str, count: int
        ) -> GroupedData:
            replicated = df.withColumn(
                column_name, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
            )
            return replicated.repartition(num_partitions, "shard", "block").groupBy(
                "shard", "block"
            )

        def search_block(graphs: pa.Table, block: pa.Table) -> pa.Table:
            result_batches = [
                _search_graph(graph, ids, matrix, k, find_candidates)
                for graph in graphs.to_struct_array()
                for offset in range(0, len(block), QUERY_BATCH_SIZE)
                for ids, matrix in _group_by_dimension(
                    block.slice(offset, QUERY_BATCH_SIZE)
                )
                if len(graph["vectors"])
                == matrix.shape[1] * (len(graph["id_offsets"]) - 1)
            ]
            return pa.Table.from_batches(result_batches, _SEARCH_RESULT_SCHEMA)

        block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        query_groups = replicate_and_group(
            filter_valid_vectors(queries).withColumn("block", block_id),
            "shard",
            num_shards,
        )
        cogrouped = replicate_and_group(self.graphs, "block", num_blocks).cogroup(
            query_groups
        )
        candidates = cogrouped.applyInArrow(
            search_block, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
        )
        rank = (
            F.row_number()
            .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
            .alias("rank")
        )
        return candidates.select("query_id", rank, "vec_id", "score").where(
            F.col("rank") <= k
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for finite, non-zero vectors with a non-null id, deduplicated by id."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = vectors.where(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _required_partitions(vectors: DataFrame, rows_per_partition: int) -> int:
    num_rows, num_components = vectors.agg(
        F.count("*"), zero_if_null(F.sum(F.array_size("embedding")))
    ).first()
    return max(
        1,
        math.ceil(num_rows / rows_per_partition),
        math.ceil(num_components / MAX_COMPONENTS),
    )


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted ids and their embedding matrix for each distinct dimension."""
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = table["embedding"].combine_chunks()
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        yield ids[dims == dim], vectors.filter(
            dims == dim
        ).flatten().to_numpy().reshape(-1, dim)


def _build_graph_row(
    ids: np.ndarray, matrix: np.ndarray, degree: int, beam: int
) -> dict:
    """Build a graph with one node per distinct vector and return it as a row.

    As separate nodes, duplicates would link only to one another and trap the search.
    """
    unique_vectors, nodes = np.unique(matrix, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    nodes = np.argsort(permutation)[nodes]
    graph = Graph.build(_downcast_if_safe(vectors), degree, beam)
    return {
        "degree": degree,
        "ids": ids[np.argsort(nodes, kind="stable")],
        "id_offsets": counts_to_offsets(np.bincount(nodes)),
        "vectors": vectors.astype(np.float64).ravel(),
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
    }


def _downcast_if_safe(vectors: np.ndarray) -> np.ndarray:
    """Cast to float32, which is faster and precise enough for traversal, unless squares could overflow or underflow."""
    magnitudes = np.abs(vectors).max(axis=1)
    return vectors.astype(
        np.float32
        if 1e-12 < magnitudes.min() and magnitudes.max() < 1e12
        else np.float64
    )


def _brute_force_search(graph: Graph, queries: np.ndarray, count: int) -> np.ndarray:
    return np.stack(
        [
            np.argsort(np.square(graph.vectors - query).sum(axis=1))[:count]
            for query in queries
        ]
    )


def _search_graph(
    graph_row: pa.StructScalar,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    find_candidates: CandidateFinder,
) -> pa.RecordBatch:
    """Rerank the nodes from `find_candidates` by exact distance and return the top `k` results per query."""
    ids, offsets, vectors, layer_sizes, neighbours = (
        graph_row[name].values.to_numpy()
        for name in ("ids", "id_offsets", "vectors", "layer_sizes", "neighbours")
    )
    vectors = vectors.reshape(-1, queries.shape[1])
    graph = Graph(
        _downcast_if_safe(vectors), layer_sizes, graph_row["degree"].as_py(), neighbours
    )
    nodes = find_candidates(graph, _downcast_if_safe(queries))
    distances = np.sqrt(
        [
            np.square(vectors[idx] - query).cumsum(axis=1)[:, -1]
            for idx, query in zip(nodes, queries)
        ]
    )

    # Ties are broken by smaller id, so only a node's first k ids matter, plus one in case the query's id is among them.
    rows, cols = np.nonzero(nodes != NO_NODE)
    pair_indices, id_positions = explode_indices(
        np.minimum(np.diff(offsets)[nodes[rows, cols]], k + 1)
    )
    rows = rows[pair_indices]
    cols = cols[pair_indices]
    candidate_ids = ids[offsets[nodes[rows, cols]] + id_positions]
    scores = distances[rows, cols]
    order = np.lexsort((candidate_ids, scores, rows))
    order = order[candidate_ids[order] != query_ids[rows[order]]]
    top_k = order[explode_indices(np.bincount(rows[order]))[1] < k]
    return pa.record_batch(
        [query_ids[rows[top_k]], candidate_ids[top_k], scores[top_k]],
        schema=_SEARCH_RESULT_SCHEMA,
    )
