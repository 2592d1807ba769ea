"""A double-array trie (Aoe, 1989) with prefix search vectorised over the start positions of a buffer."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np

ROOT = 0
NO_ENTRY = -1
ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie over byte strings, stored as flat arrays.

    Node `n` has a transition on byte `b` to `base[n] + b` if `check[base[n] + b] == n`. `value` holds each
    key's value at its terminal node.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @staticmethod
    def build(values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie, giving each node the lowest base with free slots for all its children. Keys must be non-empty."""
        bases, parents, terminal_values = {}, {}, {}
        occupied_mask = 1 << ROOT
        stack = [(ROOT, 0, sorted(values))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                terminal_values[node] = values[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            conflict_mask = 0
            for byte in children:
                conflict_mask |= occupied_mask >> byte
            bases[node] = base = (conflict_mask ^ conflict_mask + 1).bit_length() - 1
            occupied_mask |= sum(1 << byte for byte in children) << base
            for byte, child_keys in children.items():
                parents[base + byte] = node
                stack.append((base + byte, depth + 1, child_keys))

        def to_dense_array(entries: Mapping[int, int], default: int) -> np.ndarray:
            array = np.full(
                occupied_mask.bit_length() + ALPHABET_SIZE, default, np.intp
            )
            array[list(entries)] = list(entries.values())
            return array

        return DoubleArrayTrie(
            to_dense_array(bases, 0),
            to_dense_array(parents, NO_ENTRY),
            to_dense_array(terminal_values, NO_ENTRY),
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and values of all keys found in `data`, shortest first.

        A match starting at position `p` must end at or before `limits[p]`.
        """
        starts = np.arange(len(data))
        nodes = np.full(len(data), ROOT)
        for length in count(1):
            children = self.base[nodes] + data[starts + (length - 1)]
            has_transition = self.check[children] == nodes
            values = self.value[children]
            matched = np.flatnonzero(has_transition & (values != NO_ENTRY))
            yield starts[matched], values[matched]
            active = np.flatnonzero(has_transition & (starts + length < limits))
            if not len(active):
                return
            starts = starts[active]
            limits = limits[active]
            nodes = children[active]
