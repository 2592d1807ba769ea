"""A per-shard hierarchical navigable small world (HNSW) graph (Malkov and Yashunin, 2018), stored in flat arrays.

Nodes are numbered from the top layer down, so each layer holds a prefix of the node ids and node 0 is the
entry point. Searches run in vectorised batches, so graph traversal takes only a few array operations per hop.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rillwork.llm.words import explode_indices

NO_NODE = -1
MAX_NODES = 2**23 - 1
# Target number of vector components (vectors times dimensions) per insert or search batch.
BATCH_COMPONENTS = 2**14
HOPS_PER_STEP = 4

# Beam entries sort by distance. The low bits hold the node id and a flag set once its neighbours have been visited.
_LOW_BITS_MASK = np.uint64(2 * MAX_NODES + 1)
_EMPTY_ENTRY = ~np.uint64(0)


@dataclass(frozen=True)
class Graph:
    """An HNSW graph. `neighbours` holds the adjacency lists, bottom layer first, one `NO_NODE`-padded row per node.

    Upper-layer rows have `degree` slots. Bottom-layer rows have twice as many, plus one that links all nodes
    in a ring so that pruning can never disconnect a node.
    """

    vectors: np.ndarray
    layer_sizes: np.ndarray
    degree: int
    neighbours: np.ndarray

    @staticmethod
    def build(vectors: np.ndarray, degree: int, beam: int) -> Graph:
        """Build a graph from `vectors`, which must be in random order. One in `degree` nodes is promoted to the next layer."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        num_slots = layer_sizes[0] * (degree + 1) + sum(layer_sizes) * degree
        graph = Graph(
            vectors,
            np.array(layer_sizes),
            degree,
            np.full(num_slots, NO_NODE, np.int32),
        )
        num_inserted = 1
        for size in reversed(layer_sizes):
            while num_inserted < size:
                nodes = np.arange(
                    num_inserted, min(size, num_inserted + graph._batch_size())
                )
                graph._insert(nodes, beam)
                num_inserted += len(nodes)
        graph._layers()[0][:, -1] = np.roll(np.arange(len(vectors)), -1)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` approximate nearest neighbours of each query, nearest first and padded with `NO_NODE`."""
        bottom_layer, *upper_layers = self._layers()
        results = []
        for start in range(0, len(queries), self._batch_size()):
            batch = queries[start : start + self._batch_size()]
            entry_points = np.zeros((len(batch), 1), np.intp)
            for layer in reversed(upper_layers):
                entry_points = self._search_layer(layer, batch, entry_points, 1)
            results.append(self._search_layer(bottom_layer, batch, entry_points, beam))
        return np.vstack(results)

    def _layers(self) -> list[np.ndarray]:
        widths = np.where(
            np.arange(len(self.layer_sizes)) == 0, 2 * self.degree + 1, self.degree
        )
        flat_layers = np.split(
            self.neighbours, np.cumsum(widths * self.layer_sizes)[:-1]
        )
        return [layer.reshape(-1, width) for layer, width in zip(flat_layers, widths)]

    def _batch_size(self) -> int:
        return int(np.clip(BATCH_COMPONENTS // self.vectors.shape[1], 8, 256))

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        """Insert `nodes`, which must share the same top layer, linking them to nearby existing nodes and to each other."""
        queries = self.vectors[nodes]
        pairwise_distances = np.stack(
            [_squared_norms(queries - query) for query in queries]
        )
        batch_neighbours = nodes[
            np.argsort(
                np.where(nodes < nodes[:, None], pairwise_distances, np.inf), axis=1
            )[:, : self.degree]
        ]
        batch_neighbours[batch_neighbours >= nodes[:, None]] = NO_NODE

        nearest = np.zeros((len(nodes), 1), np.intp)
        for layer in reversed(self._layers()):
            in_layer = nodes[0] < len(layer)
            nearest = self._search_layer(
                layer, queries, nearest, beam if in_layer else 1
            )
            if in_layer:
                layer[nodes, : self.degree] = self._select(
                    nodes, np.hstack([nearest, batch_neighbours]), self.degree
                )
                self._link_back(layer[:, : 2 * self.degree], nodes)

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add a reverse edge for each edge from `nodes`, and prune any adjacency lists that overflow."""
        rows, slots = np.nonzero(layer[nodes] != NO_NODE)
        edges = np.stack([layer[nodes[rows], slots], nodes[rows]])
        targets, sources = edges[:, np.argsort(edges[0], kind="stable")]
        targets, counts = np.unique(targets, return_counts=True)
        # Bucket rows by their number of new edges, so that one hub node does not inflate the padding for all of them.
        target_rows, slots = explode_indices(counts)
        widths = 4 ** np.ceil(np.log2(counts) / 2).astype(int)
        for width in np.unique(widths):
            in_bucket = widths == width
            new_neighbours = np.full((len(targets), width), NO_NODE)
            new_neighbours[
                target_rows[in_bucket[target_rows]], slots[in_bucket[target_rows]]
            ] = sources[in_bucket[target_rows]]
            bucket_nodes = targets[in_bucket]
            max_degree = layer.shape[1]
            candidates = -np.sort(
                -np.hstack([layer[bucket_nodes], new_neighbours[in_bucket]]), axis=1
            )
            overflows = candidates[:, max_degree] != NO_NODE
            candidates[overflows, :max_degree] = self._select(
                bucket_nodes[overflows], candidates[overflows], max_degree
            )
            layer[bucket_nodes] = candidates[:, :max_degree]

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select `count` neighbours per node using the HNSW neighbour selection heuristic.

        Candidates closer to the node than to any already selected neighbour come first. The nearest pruned
        candidates fill the remaining slots.
        """
        offsets = self.vectors[candidates] - self.vectors[nodes, None]
        distances = np.where(candidates == NO_NODE, np.inf, _squared_norms(offsets))
        occludes = 2 * (offsets @ offsets.transpose(0, 2, 1)) > distances[:, :, None]
        rows = np.arange(len(nodes))
        is_occluded = candidates == NO_NODE
        is_selected = np.zeros(candidates.shape, bool)
        for nearest in np.argsort(distances, axis=1).T:
            is_selected[rows, nearest] = is_eligible = ~is_occluded[rows, nearest]
            is_occluded |= occludes[rows, nearest] & is_eligible[:, None]
        return np.take_along_axis(
            candidates, np.lexsort((distances, ~is_selected), axis=1)[:, :count], axis=1
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a beam search on one layer until the `beam_width` nearest known nodes have all been expanded."""
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        # One visited flag per (query, node) pair. `NO_NODE` maps to the extra column, which is pre-marked as visited.
        stride = len(layer) + 1
        visited = np.zeros(len(queries) * stride, bool)
        visited[len(layer) :: stride] = True
        rows = np.arange(len(queries))
        frontier = entry_points
        while len(rows):
            flat_indices = (rows[:, None] * stride + frontier).ravel()
            flat_indices = np.sort(flat_indices[~visited[flat_indices]])
            flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
            visited[flat_indices] = True
            rows, nodes = np.divmod(flat_indices, stride)
            distances = _squared_norms(
                self.vectors.take(nodes, 0) - queries.take(rows, 0)
            ).astype(np.float64)
            beams = _merge(
                beams,
                rows,
                distances.view(np.uint64) & ~_LOW_BITS_MASK
                | nodes.astype(np.uint64) << 1,
            )

            is_unexpanded = beams & 1 == 0
            rows, slots = np.nonzero(
                is_unexpanded & (np.cumsum(is_unexpanded, axis=1) <= HOPS_PER_STEP)
            )
            frontier = layer[_decode_node_ids(beams[rows, slots])]
            beams[rows, slots] |= 1
        return np.where(beams == _EMPTY_ENTRY, NO_NODE, _decode_node_ids(beams))


def _merge(beams: np.ndarray, rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Merge new `entries` into their beams, keeping the nearest in each. `rows` must be sorted in ascending order."""
    is_closer = entries < beams[rows, -1]
    counts = np.bincount(rows[is_closer], minlength=len(beams))
    new_entries = np.full((len(beams), counts.max()), _EMPTY_ENTRY)
    new_entries[explode_indices(counts)] = entries[is_closer]
    return np.sort(np.hstack([beams, new_entries]), axis=1)[:, : beams.shape[1]]


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return ((entries & _LOW_BITS_MASK) >> 1).astype(np.intp)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)
