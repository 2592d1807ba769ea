"""Brute-force Python reference implementations of the graph algorithms: slow, but easy to verify."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np

Stay = tuple[int, str, int, int]


def contacts(stays: Iterable[Stay]) -> list[tuple[int, int, str, int, int]]:
    """Return both users, the location, start and duration for each overlap of (user, location, start, end) stays."""
    by_location = defaultdict(list)
    for stay in sorted(stays):
        by_location[stay[1]].append(stay)
    return [
        (
            a,
            b,
            location,
            max(a_start, b_start),
            min(a_end, b_end) - max(a_start, b_start),
        )
        for location, location_stays in by_location.items()
        for (a, _, a_start, a_end), (b, _, b_start, b_end) in combinations(
            location_stays, 2
        )
        if a_start < b_end and b_start < a_end
    ]


def groups(nodes: Iterable[int], edges: Iterable[Sequence]) -> set[frozenset[int]]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b, *_ in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def earliest_reach(stays: Iterable[Stay], origin: int) -> dict[int, int]:
    sorted_contacts = sorted(
        (contact_time, a, b) for a, b, _, contact_time, _ in contacts(stays)
    )
    reached_at, previous = {origin: -np.inf}, None
    while reached_at != previous:
        previous = dict(reached_at)
        for contact_time, *users in sorted_contacts:
            if any(reached_at.get(user, np.inf) <= contact_time for user in users):
                reached_at.update(
                    {
                        user: min(reached_at.get(user, contact_time), contact_time)
                        for user in users
                    }
                )
    return {
        user: contact_time
        for user, contact_time in reached_at.items()
        if user != origin
    }


def page_rank(nodes: Sequence, edges: Iterable[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank by solving directly for the stationary distribution. Duplicate edges add weight."""
    node_index = {node: index for index, node in enumerate(nodes)}
    counts = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        counts[node_index[source], node_index[target]] += 1
    counts[counts.sum(axis=1) == 0] = 1
    transition = counts / counts.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))
