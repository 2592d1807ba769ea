"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

Arrange the bits in a ring of `m` segments. If two fingerprints differ in at most `d` bits, there is a segment
from which every chain of `l` consecutive segments differs in at most `l * d / m` bits. With `m = d + 1`, that
first segment matches exactly, so it serves as a bucket key. Within a bucket, the longer chains prune
candidate pairs before the full distance is computed.

Oversized buckets are split on the same principle: a close pair must match on one of `d + 1` parts of the
bits outside the bucket's mask. This bounds the size of every compared group without losing any links.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.llm.words import counts_to_offsets
from rillwork.operators.basics import compact_for_write, join_skew_aware
from rillwork.scratch import materialize_with_metrics

FINGERPRINT_BITS = 64
ALL_BITS_MASK = 2**FINGERPRINT_BITS - 1
MAX_BUCKET_SIZE = 2048

_BUCKET_KEYS = ["start", "mask", "agreed"]

# A chain's bitmask and the maximum number of those bits that may differ.
Chain = tuple[int, int]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) linking the distinct `fingerprint` values within `max_distance` of each other.

    The edges form the same connected components as the full set of close pairs. Each bucket emits at most
    one edge per member, so an edge's endpoints may be connected only transitively.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or max_bucket_size < 2 ** (
        max_distance + 1
    ):
        raise ValueError(
            "the distance must be 0 to 63, and a bucket must hold 2 ** (distance + 1) fingerprints"
        )
    segments = split_bits(ALL_BITS_MASK, max_distance + 1)
    masks = F.array(*(F.lit(mask).cast("bigint") for mask in _to_signed(segments)))
    entries = _with_masked_bits(
        fingerprints.select("fingerprint", F.posexplode(masks).alias("start", "mask"))
    )

    buckets = _split_oversized_buckets(entries, len(segments), max_bucket_size).groupBy(
        *_BUCKET_KEYS
    )
    members = buckets.agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    ).where(F.size("members") > 1)
    chains = [
        build_chains(start, segments, max_distance) for start in range(len(segments))
    ]
    build_edges = partial(_link_buckets, chains, max_distance)
    return members.select("start", "members").mapInArrow(
        build_edges, "a bigint, b bigint"
    )


def split_bits(mask: int, num_parts: int) -> list[int]:
    """Split the set bits of `mask` into `num_parts` consecutive masks of nearly equal size."""
    bits = [1 << bit for bit in range(FINGERPRINT_BITS) if mask >> bit & 1]
    return [
        sum(bits[len(bits) * part // num_parts : len(bits) * (part + 1) // num_parts])
        for part in range(num_parts)
    ]


def build_chains(start: int, segments: Sequence[int], max_distance: int) -> list[Chain]:
    """Return the mask and threshold of each chain from `start`, excluding the single segment and the full ring."""
    chain_masks = accumulate([*segments[start:], *segments[:start]])
    return [
        (mask, length * max_distance // len(segments))
        for length, mask in enumerate(chain_masks, 1)
    ][1:-1]


def find_close_pairs(
    members: np.ndarray, chains: Sequence[Chain], max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs in a bucket that are within every chain's threshold and `max_distance`."""
    differences = (members[:, None] ^ members).ravel()
    (mask, threshold), *longer_chains = [*chains, (ALL_BITS_MASK, max_distance)]
    candidates = np.flatnonzero(
        np.bitwise_count(differences & np.uint64(mask)) <= threshold
    )
    for mask, threshold in longer_chains:
        candidates = candidates[
            np.bitwise_count(differences[candidates] & np.uint64(mask)) <= threshold
        ]
    left, right = np.divmod(candidates, len(members))
    return left[left < right], right[left < right]


def _split_oversized_buckets(
    entries: DataFrame, num_parts: int, max_bucket_size: int
) -> DataFrame:
    """Split buckets repeatedly until none has more than `max_bucket_size` entries.

    An oversized bucket has more than `num_parts` bits outside its mask, so every split adds bits to the
    mask and the loop terminates.
    """
    while True:
        oversized = (
            entries.groupBy(*_BUCKET_KEYS)
            .count()
            .where(F.col("count") > max_bucket_size)
            .drop("count")
        )
        oversized, metrics = materialize_with_metrics(
            compact_for_write(oversized), "crowded", buckets=F.count("*")
        )
        if not metrics["buckets"]:
            return entries
        splits = oversized.withColumn("narrower", _narrower_masks("mask", num_parts))
        masks = F.explode(F.coalesce("narrower", F.array("mask"))).alias("mask")
        joined = join_skew_aware(entries, splits, _BUCKET_KEYS, "left")
        entries = _with_masked_bits(joined.select("fingerprint", "start", masks))


def _narrower_masks(mask_column: str, num_parts: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def narrower_masks(masks: pa.Array) -> pa.Array:
        distinct, inverse = np.unique(
            masks.to_numpy().view(np.uint64), return_inverse=True
        )
        extended = [
            _to_signed(
                [mask | part for part in split_bits(ALL_BITS_MASK ^ mask, num_parts)]
            )
            for mask in distinct.tolist()
        ]
        return pa.array(extended, pa.list_(pa.int64())).take(inverse)

    return narrower_masks(mask_column)


def _with_masked_bits(entries: DataFrame) -> DataFrame:
    return entries.withColumn("agreed", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _to_signed(masks: Sequence[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _link_buckets(
    chains: Sequence[Sequence[Chain]],
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bounds = pairwise(
            counts_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
        )
        roots = members.copy()
        for start_segment, (begin, end) in zip(batch["start"].to_pylist(), bounds):
            left, right = find_close_pairs(
                members[begin:end].view(np.uint64), chains[start_segment], max_distance
            )
            if len(left):
                roots[begin:end] = members[begin:end][
                    _find_component_roots(end - begin, left, right)
                ]
        is_linked = members != roots
        yield pa.record_batch({"a": members[is_linked], "b": roots[is_linked]})


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given the edges (`left`, `right`)."""
    roots = np.arange(num_nodes)
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
