"""Connected components and PageRank over edge tables. Each iteration is materialized to truncate its lineage."""

import math
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import zero_if_null
from rillwork.operators.basics import join_skew_aware
from rillwork.scratch import materialize, materialize_with_metrics

# Once the graph has contracted to at most this many edges, finishing in one task is faster than further shuffles.
LOCAL_EDGE_THRESHOLD = 100_000

RANK_STEPS_PER_PASS = 8
# Extrapolation may not converge. After this many passes, fall back to summing the flows, which is guaranteed to.
EXTRAPOLATED_PASSES = 25
_FLOWS = [f"flow_{step}" for step in range(RANK_STEPS_PER_PASS + 1)]


def connected_components(
    edges: DataFrame, local_edge_threshold: int = LOCAL_EDGE_THRESHOLD
) -> DataFrame:
    """Label each `node` of the undirected bigint edges (`a`, `b`) with its `component`, the ID of an arbitrary member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into its neighbour
    with the lowest hash. The graph shrinks geometrically regardless of topology, even for long chains.
    """
    remaining_edges, edge_count = _deduplicate_edges(edges)
    levels = []
    while not levels or edge_count > local_edge_threshold:
        representatives = materialize(
            _choose_representatives(remaining_edges, len(levels)), "leaders"
        )
        levels.append(representatives)
        for endpoint in ("a", "b"):
            remaining_edges = (
                remaining_edges.join(
                    representatives.toDF(endpoint, "_leader"), endpoint
                )
                .drop(endpoint)
                .withColumnRenamed("_leader", endpoint)
            )
        remaining_edges, edge_count = _deduplicate_edges(remaining_edges)

    components = remaining_edges.coalesce(1).mapInArrow(
        _label_components_locally, "node bigint, component bigint"
    )
    for representatives in reversed(levels):
        labelled = representatives.join(
            components.toDF("leader", "component"), "leader", "left"
        )
        components = labelled.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each `node` with its PageRank `score`, the stationary probability of a random walk.

    `edges` has one row per `source` and `target`, with a `weight`. The walk follows an edge with
    probability `damping`; otherwise, and always from a dangling node, it teleports to a random node.

    The unnormalised scores solve `score = 1 + inflow(score)`. Once every node's absolute residual is at
    most half the `tolerance`, each score's relative error is within `tolerance`, regardless of graph size.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"the damping must lie in [0, 1), not at {damping}")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transition_prob = (damping * F.col("weight") / F.col("outflow")).alias("share")
    transitions = _join_on_source(edges, out_weights).select(
        "source", "target", transition_prob
    )
    # A self-loop with a null `share` preserves a node's own columns across each propagation step.
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target")
    )
    transitions = materialize(
        transitions.unionByName(self_loops, allowMissingColumns=True), "link-shares"
    )

    ranks = transitions.where(F.isnull("share")).selectExpr(
        "source AS node", "0.0D AS score", "1.0D AS residual"
    )
    for pass_no in count():
        ranks = _reduce_residual(
            ranks, transitions, extrapolate=pass_no < EXTRAPOLATED_PASSES
        )
        max_residual, total_score = ranks.agg(
            F.max(F.abs("residual")), F.sum("score")
        ).first()
        if max_residual is None or max_residual <= tolerance / 2:
            return ranks.select(
                "node", (F.col("score") / F.lit(total_score)).alias("score")
            )
        if not math.isfinite(max_residual):
            raise ArithmeticError(
                "the scores diverge; link weights must be positive and finite"
            )


def _reduce_residual(
    ranks: DataFrame, transitions: DataFrame, extrapolate: bool
) -> DataFrame:
    """Propagate the residual along the edges for several steps, then add a weighted sum of the flows to the scores."""
    flows = ranks.withColumnRenamed("residual", _FLOWS[0])
    for prev_col, next_col in pairwise(_FLOWS):
        passthrough_exprs = (
            F.expr(f"sum(if(share IS NULL, {name}, 0)) AS {name}")
            for name in flows.columns[1:]
        )
        inflow = zero_if_null(F.sum(F.col(prev_col) * F.col("share"))).alias(next_col)
        joined = _join_on_source(transitions, flows.withColumnRenamed("node", "source"))
        flows = joined.groupBy(F.col("target").alias("node")).agg(
            *passthrough_exprs, inflow
        )
    flows = materialize(flows, "rank-flows")

    weights = (
        _compute_extrapolation_weights(flows)
        if extrapolate
        else np.ones(RANK_STEPS_PER_PASS)
    )
    # Adding a flow to the scores replaces it in the residual with the next step's flow.
    residual_weights = np.append(1, weights) - np.append(weights, 0)
    score = F.col("score") + _sum_weighted_flows(weights)
    return flows.select(
        "node",
        score.alias("score"),
        _sum_weighted_flows(residual_weights).alias("residual"),
    )


def _join_on_source(edges: DataFrame, source_attrs: DataFrame) -> DataFrame:
    """Join each edge to the attributes of its `source` node, forcing a sort-merge join.

    Spark applies the broadcast threshold per join. Without the hint, it would collect all nodes or all
    edges on the driver again at every step, adding up to many times that threshold.
    """
    return join_skew_aware(edges, source_attrs.hint("merge"), ["source"])


def _compute_extrapolation_weights(flows: DataFrame) -> np.ndarray:
    """Return the weights that minimise the squared residual, using reduced rank extrapolation (Eddy, 1979)."""
    upper_indices = np.triu_indices(len(_FLOWS))
    gram_matrix = np.zeros((len(_FLOWS), len(_FLOWS)))
    dot_products = flows.selectExpr(
        *(
            f"coalesce(sum({_FLOWS[a]} * {_FLOWS[b]}), 0)"
            for a, b in zip(*upper_indices)
        )
    ).first()
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = dot_products
    diff_matrix = np.diff(np.eye(len(_FLOWS)), axis=0)
    return np.linalg.lstsq(
        diff_matrix @ gram_matrix @ diff_matrix.T, -diff_matrix @ gram_matrix[0]
    )[0]


def _sum_weighted_flows(weights: Sequence[float]) -> Column:
    return sum(F.col(name) * float(weight) for name, weight in zip(_FLOWS, weights))


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    distinct_edges, metrics = materialize_with_metrics(
        canonical_edges.distinct(), "links", links=F.count("*")
    )
    return distinct_edges, metrics["links"]


def _choose_representatives(edges: DataFrame, level: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(level), node_col)

    min_hash_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader")
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label components by union-find: attach each edge's larger root to the smaller and compress paths until stable."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
