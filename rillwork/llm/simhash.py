"""Detect near-duplicate documents using SimHash (Charikar, 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the
similarity search, so a group of exact duplicates costs one row regardless of its size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.llm.documents import document_key, unique_column_name
from rillwork.llm.pigeonring import (
    FINGERPRINT_BITS,
    MAX_BUCKET_SIZE,
    find_hamming_edges,
)
from rillwork.llm.words import (
    NON_SPACE,
    PackedTexts,
    counts_to_offsets,
    explode_indices,
    iter_text_chunks,
)
from rillwork.operators.basics import join_skew_aware
from rillwork.operators.graphs import connected_components
from rillwork.scratch import materialize

HASH_SEED = 42
# The largest batch that cannot overflow a 16-bit counter.
SHINGLE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of `shingle_words` words, linking fingerprints within Hamming distance `max_distance`.

    `max_bucket` limits the number of fingerprints compared in one bucket. It does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    max_bucket: int = MAX_BUCKET_SIZE

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError(f"a shingle needs at least one word, unlike in {self}")

    def fingerprint(self, text: Column | str) -> Column:
        """Return a bigint of the bits set in more than half of the text's XXH64 shingle hashes, counting duplicates.

        Words are split on ASCII whitespace, lowercased (A to Z only) and joined with single spaces. Text
        shorter than `shingle_words` forms a single shingle. Null text or text with no words has fingerprint zero.
        """
        shingle_words = self.shingle_words

        @F.arrow_udf("bigint")
        def simhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        _compute_fingerprints(chunk, shingle_words)
                        for chunk in iter_text_chunks(texts)
                    ]
                )
            )

        return simhash(text)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

        An unmatched document is its own component. `component_id` is null only if every id in the group is null.
        """
        grouped = self._with_leaders(docs)
        return grouped.select(
            F.col("key.id").alias("doc_id"),
            "fingerprint",
            F.col("leader.id").alias("component_id"),
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per near-duplicate group: that of its first document, unchanged.

        If that document has several rows, keep the one that sorts first when cast to a string.
        """
        key_col = unique_column_name(docs, "_key")
        rank_col = unique_column_name(docs, "_place")
        canonical_keys = (
            self._with_leaders(docs).select(F.col("leader").alias(key_col)).distinct()
        )
        # Materialized keys have nullable fields. An implicit cast in the join would shuffle the texts a second time.
        join_key = document_key().cast(canonical_keys.schema[key_col].dataType)
        dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
        deduplicated = (
            docs.withColumns(
                {
                    key_col: join_key,
                    rank_col: F.struct("*").dropFields("text").cast("string"),
                }
            )
            .withColumn(rank_col, F.row_number().over(dedup_window))
            .where(F.col(rank_col) == 1)
        )
        return deduplicated.join(canonical_keys, key_col, "left_semi").drop(
            key_col, rank_col
        )

    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's `key`, `fingerprint` and `leader`, the canonical (smallest) key of its group."""
        fingerprints = docs.select(
            document_key().alias("key"), self.fingerprint("text").alias("fingerprint")
        )
        fingerprints = materialize(fingerprints, "fingerprints")
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first")),
            "distinct",
        )

        edges = find_hamming_edges(
            distinct.select("fingerprint"), self.max_distance, self.max_bucket
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        linked = materialize(distinct.join(components, "fingerprint"), "linked")
        canonical_keys = linked.groupBy("component").agg(F.min("first").alias("leader"))
        linked_mapping = join_skew_aware(linked, canonical_keys, ["component"]).select(
            "fingerprint", "leader"
        )
        canonical_key = F.coalesce("leader", "first").alias("leader")
        full_mapping = distinct.join(linked_mapping, "fingerprint", "left").select(
            "fingerprint", canonical_key
        )
        return join_skew_aware(fingerprints, full_mapping, ["fingerprint"])


def _compute_fingerprints(texts: PackedTexts, shingle_words: int) -> np.ndarray:
    words = texts.words(NON_SPACE).single_spaced()
    shingle_lengths = np.minimum(words.counts(), shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts() - shingle_lengths + 1, 0
    )
    text_indices, positions = explode_indices(shingle_counts)
    first_word_indices = words.offsets[text_indices] + positions
    starts = words.starts[first_word_indices]
    ends = words.ends[first_word_indices + shingle_lengths[text_indices] - 1]

    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for offset in range(0, len(text_indices), SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + SHINGLE_BATCH_SIZE)
        rows, counts = np.unique(text_indices[batch], return_counts=True)
        bit_counts[rows] += _count_bits(
            _xxh64(words.data, starts[batch], ends[batch]),
            counts_to_offsets(counts)[:-1],
        )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    return np.array(
        [
            digest(data[start:end], seed)
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        "<u8",
    )


def _count_bits(hashes: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Count how many hashes in each group have each bit set.

    Four 16-bit counters are packed into each 64-bit word, so one addition updates all four.
    """
    lane_mask = np.uint64(0x0001_0001_0001_0001)
    packed = np.stack(
        [np.add.reduceat(hashes >> bit & lane_mask, group_starts) for bit in range(16)],
        axis=1,
    )
    return (
        packed.view("<u2")
        .reshape(-1, 16, 4)
        .transpose(0, 2, 1)
        .reshape(-1, FINGERPRINT_BITS)
    )
