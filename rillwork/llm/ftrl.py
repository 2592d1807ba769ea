"""Train logistic regression models on hashed text features with FTRL-Proximal (McMahan et al., 2013).

Training uses iterative parameter mixing (McDonald et al., 2010). Examples are hash-partitioned into shards.
In each pass, every shard trains online from the broadcast state, and Spark averages the per-shard deltas.
Only the state, whose size is fixed by feature hashing, is ever broadcast or collected.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.llm.sparse import SPARSE_SCHEMA, SparseRows, sigmoid
from rillwork.llm.words import PackedTexts, iter_text_chunks
from rillwork.scratch import materialize, materialize_with_metrics

DEFAULT_MAX_EXAMPLES = 20_000
EXAMPLES_PER_SHARD = 2048
# Sampled labels are broadcast up to this many rows (a few tens of MB). Larger samples use a shuffle join.
MAX_BROADCAST_LABELS = 500_000
FEATURES_PER_BLOCK = 2**14
# Most features are rare and barely change, so each shard drops deltas below this fraction of the L1 penalty.
NEGLIGIBLE_FRACTION = 0.01

_PACKED_SCHEMA = "block int, features binary, amounts binary"

# Converts a batch of examples to features and one target column per model. Each model skips its NaN targets.
TrainingBatchBuilder = Callable[[pa.RecordBatch], tuple[SparseRows, np.ndarray]]


@dataclass(frozen=True)
class TrainingExamples:
    """Materialized training rows grouped by shard, with columns `shard`, `digest` (text hash), `targets` and `features`."""

    rows: DataFrame
    shards: int


def sample_labels(
    labels: DataFrame, targets: Sequence[str], max_examples: int | None
) -> DataFrame:
    """Return one row per id for up to `max_examples` ids with the lowest hashes, or for all ids if it is None.

    `labels` has `doc_id` and the `targets` columns, each 0, 1 or null for unknown. Labels with the same id
    are averaged, and rows with a null id are dropped.
    """
    valid_labels = labels.dropna(subset="doc_id").dropna(
        how="all", subset=list(targets)
    )
    means = [F.avg(F.col(target).cast("double")).alias(target) for target in targets]
    if max_examples is None:
        return valid_labels.groupBy("doc_id").agg(*means)
    # Prefilter with a loose hash threshold before the shuffle, so only a bounded number of rows is sorted.
    id_hash, (num_ids,) = (
        F.xxhash64("doc_id"),
        valid_labels.agg(F.approx_count_distinct("doc_id")).first(),
    )
    candidates = valid_labels.where(
        id_hash / 2.0**64 + 0.5 <= (2 * max_examples + 100) / max(num_ids, 1)
    )
    return (
        candidates.groupBy("doc_id")
        .agg(*means)
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    featurise: Callable[[PackedTexts], SparseRows],
    max_examples: int | None,
) -> TrainingExamples:
    """Build one training example for each id from `sample_labels` that has a document, up to `max_examples`.

    If several documents share an id, the label is assigned to the one with the lowest text hash.
    """
    target_array = F.array(
        *(F.coalesce(target, F.lit(np.nan)) for target in targets)
    ).alias("targets")
    sampled_labels = sample_labels(labels, targets, max_examples).select(
        "doc_id", target_array
    )
    sampled_labels, metrics = materialize_with_metrics(
        sampled_labels, "labels", ids=F.count("*")
    )
    num_shards = max(1, -(-metrics["ids"] // EXAMPLES_PER_SHARD))

    @F.arrow_udf(SPARSE_SCHEMA)
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [featurise(chunk).to_arrow() for chunk in iter_text_chunks(texts)]
        )

    examples = (
        docs.select("doc_id", "text")
        .join(
            (
                F.broadcast(sampled_labels)
                if metrics["ids"] <= MAX_BROADCAST_LABELS
                else sampled_labels
            ),
            "doc_id",
        )
        .groupBy("doc_id")
        .agg(
            F.min_by("text", F.xxhash64("text")).alias("text"),
            F.any_value("targets").alias("targets"),
        )
        .withColumn("lot", F.xxhash64("text", "doc_id"))
        .withColumn("shard", F.pmod("lot", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("lot")
        .select(
            "shard",
            F.xxhash64("text").alias("digest"),
            "targets",
            extract_features("text").alias("features"),
        )
    )
    return TrainingExamples(materialize(examples, "examples"), num_shards)


def extract_targets(examples: pa.RecordBatch) -> np.ndarray:
    """Return the labels of a batch of examples as a matrix with one column per target."""
    return examples["targets"].flatten().to_numpy().reshape(len(examples), -1)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser. The per-feature learning rate is `rate / (smoothing + sqrt(sum of squared gradients))`."""

    rate: float
    l1: float
    smoothing: float = 1.0
    passes: int = 3

    def fit(
        self,
        examples: TrainingExamples,
        build_batch: TrainingBatchBuilder,
        num_features: int,
        num_models: int = 1,
    ) -> np.ndarray:
        """Train `num_models` logistic regressions simultaneously and return their weights, one row per model."""
        shape = (2, num_features, num_models)
        num_shards = examples.shards

        def average_deltas(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _pack_state(
                _apply_packed_updates(np.zeros(shape), batches, 1 / num_shards)
            )

        state = np.zeros(shape, np.float32)
        num_partitions = min(num_shards, -(-num_features // FEATURES_PER_BLOCK))
        for _ in range(self.passes):
            broadcast_state = examples.rows.sparkSession.sparkContext.broadcast(
                _pack_state(state)
            )
            deltas = examples.rows.mapInArrow(
                partial(self._learn_shards, broadcast_state, shape, build_batch),
                _PACKED_SCHEMA,
            )
            mean_deltas = deltas.repartitionById(num_partitions, "block").mapInArrow(
                average_deltas, _PACKED_SCHEMA
            )
            _apply_packed_updates(state, mean_deltas.toArrow().to_batches())
            broadcast_state.destroy()
        grad_sums, squared_sums = state
        return np.ascontiguousarray(self.weights(grad_sums, np.sqrt(squared_sums)).T)

    def weights(self, grad_sums: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        """Compute the L1-regularised weights. A weight is zero unless its adjusted gradient sum exceeds `l1` in magnitude."""
        return (
            (np.clip(grad_sums, -self.l1, self.l1) - grad_sums)
            * self.rate
            / (self.smoothing + grad_norms)
        )

    def learn(
        self, state: np.ndarray, features: SparseRows, targets: np.ndarray
    ) -> None:
        """Update `state` (the sums of adjusted gradients and of squared gradients) in place, one example at a time."""
        all_grad_sums, all_squared_sums = state
        label_masks = ~np.isnan(targets)
        labels = np.nan_to_num(targets).astype(np.float32)
        for (indices, values), label_mask, label in zip(features, label_masks, labels):
            grad_sums = all_grad_sums.take(indices, 0)
            squared_sums = all_squared_sums.take(indices, 0)
            grad_norms = np.sqrt(squared_sums)
            weights = self.weights(grad_sums, grad_norms)
            gradients = values[:, None] * (
                (sigmoid(values @ weights) - label) * label_mask
            )
            squared_sums += gradients * gradients
            all_grad_sums[indices] = (
                grad_sums
                + gradients
                - (np.sqrt(squared_sums) - grad_norms) / self.rate * weights
            )
            all_squared_sums[indices] = squared_sums

    def _learn_shards(
        self,
        broadcast_state: Broadcast,
        shape: tuple[int, ...],
        build_batch: TrainingBatchBuilder,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            state = _apply_packed_updates(
                np.zeros(shape, np.float32), [broadcast_state.value]
            )
            for batch in shard_batches:
                self.learn(state, *build_batch(batch))
            yield _pack_state(
                _apply_packed_updates(state, [broadcast_state.value], -1),
                NEGLIGIBLE_FRACTION * self.l1,
            )


def _pack_state(state: np.ndarray, threshold: float = 0) -> pa.RecordBatch:
    """Serialise a state or delta as one row per feature block, keeping only features whose magnitude exceeds `threshold`."""
    is_active = np.zeros(state.shape[1], bool)
    is_active[
        np.flatnonzero(np.abs(state) > threshold) // state.shape[2] % state.shape[1]
    ] = True
    indices = np.flatnonzero(is_active).astype("<i4")
    blocks = np.split(
        indices,
        np.searchsorted(
            indices, range(FEATURES_PER_BLOCK, len(is_active), FEATURES_PER_BLOCK)
        ),
    )
    return pa.record_batch(
        {
            "block": np.arange(len(blocks), dtype=np.int32),
            "features": [block.tobytes() for block in blocks],
            "amounts": [
                state.take(block, 1).astype("<f4").tobytes() for block in blocks
            ],
        }
    )


def _apply_packed_updates(
    state: np.ndarray, updates: Iterable[pa.RecordBatch], scale: float = 1
) -> np.ndarray:
    """Add the `updates` produced by `_pack_state`, multiplied by `scale`, to `state` in place."""
    for row in (row for batch in updates for row in batch.to_pylist()):
        indices = np.frombuffer(row["features"], "<i4")
        state[:, indices] += scale * np.frombuffer(row["amounts"], "<f4").reshape(
            2, len(indices), state.shape[2]
        )
    return state


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(np.diff(batch["shard"].to_numpy())) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
        )
