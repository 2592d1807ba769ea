"""Sparse matrices of hashed features, and their dot products with linear model weights."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from rillwork.llm.words import counts_to_offsets
from rillwork.paths import PathLike

HASH_BITS = 20
NUM_HASHED_FEATURES = 2**HASH_BITS
# 32-bit values are packed as binary, which Spark copies in bulk; arrays are copied element by element.
SPARSE_SCHEMA = "struct<indices: binary, values: binary>"


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row `i` is the slice `offsets[i]:offsets[i + 1]` of `indices` (unique per row) and `values`."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @staticmethod
    def count(num_rows: int, row_indices: np.ndarray, hashes: np.ndarray) -> SparseRows:
        """Count the occurrences of each hashed feature in each of `num_rows` rows."""
        keys, counts = np.unique(
            row_indices << HASH_BITS | (hashes >> 64 - HASH_BITS).view(np.int64),
            return_counts=True,
        )
        offsets = np.searchsorted(keys, np.arange(num_rows + 1) << HASH_BITS)
        return SparseRows(offsets, keys & NUM_HASHED_FEATURES - 1, counts)

    @staticmethod
    def from_arrow(rows: pa.StructArray) -> SparseRows:
        indices, values = (field.to_pylist() for field in rows.flatten())
        offsets = counts_to_offsets([len(packed) // 4 for packed in indices])
        return SparseRows(
            offsets,
            np.frombuffer(b"".join(indices), "<i4"),
            np.frombuffer(b"".join(values), "<f4"),
        )

    def to_arrow(self) -> pa.StructArray:
        packed = [
            (indices.astype("<i4").tobytes(), values.astype("<f4").tobytes())
            for indices, values in self
        ]
        return pa.array(
            packed, pa.struct({"indices": pa.binary(), "values": pa.binary()})
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (self.indices[start:end], self.values[start:end])
            for start, end in pairwise(self.offsets.tolist())
        )

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def where(self, row_mask: np.ndarray) -> SparseRows:
        lengths = np.diff(self.offsets)
        entry_mask = np.repeat(row_mask, lengths)
        return SparseRows(
            counts_to_offsets(lengths[row_mask]),
            self.indices[entry_mask],
            self.values[entry_mask],
        )

    def with_dense(self, dense_features: np.ndarray) -> SparseRows:
        """Append a dense feature matrix, indexed after the hashed features."""
        width = dense_features.shape[1]
        insert_positions = np.repeat(self.offsets[1:], width)
        return SparseRows(
            self.offsets + width * np.arange(len(self) + 1),
            np.insert(
                self.indices,
                insert_positions,
                np.tile(NUM_HASHED_FEATURES + np.arange(width), len(self)),
            ),
            np.insert(self.values, insert_positions, dense_features.ravel()),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a weight vector."""
        return np.bincount(
            self.owners(), weights[self.indices] * self.values, len(self)
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def write_weights(
    spark: SparkSession, models: Mapping[str, np.ndarray], path: PathLike
) -> None:
    """Write named weight vectors to a new Parquet table, one row per model."""
    weights = pa.array(list(models.values()), pa.list_(pa.float32()))
    table = pa.table(
        {"place": np.arange(len(models)), "name": list(models), "weights": weights}
    )
    spark.createDataFrame(table).write.parquet(str(path))


def read_weights(spark: SparkSession, path: PathLike) -> dict[str, np.ndarray]:
    """Read the weight vectors saved by `write_weights`, in their original order."""
    table = spark.read.parquet(str(path)).toArrow().sort_by("place")
    return {
        name.as_py(): weights.values.to_numpy()
        for name, weights in zip(table["name"], table["weights"])
    }
