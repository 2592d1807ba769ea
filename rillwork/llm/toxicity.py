"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each link is a logistic regression on a text's words and the predicted probabilities of earlier categories.
In-sample predictions would leak labels and make the link rely on those probabilities too heavily.
To avoid this, each link is also trained once per fold with that fold held out, and later links are
trained on the resulting out-of-fold predictions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rillwork.llm.ftrl import (
    DEFAULT_MAX_EXAMPLES,
    Ftrl,
    sample_examples,
    extract_targets,
)
from rillwork.llm.sparse import (
    NUM_HASHED_FEATURES,
    SparseRows,
    read_weights,
    sigmoid,
    write_weights,
)
from rillwork.llm.words import LETTERS, PackedTexts, mix64, hash_spans, iter_text_chunks
from rillwork.paths import PathLike

# Only a few words signal toxicity, so the L1 penalty is high enough to zero out nearly all other weights.
DEFAULT_LEARNER = Ftrl(rate=1.0, l1=4.0)
DEFAULT_FOLDS = 3
STEM_BYTES = (4, 6)


@dataclass(frozen=True)
class ToxicityChain:
    """One weight vector per category, in chain order, laid out as hashed features, intercept, earlier categories."""

    links: Mapping[str, np.ndarray]

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_examples: int | None = DEFAULT_MAX_EXAMPLES,
        folds: int = DEFAULT_FOLDS,
        learner: Ftrl = DEFAULT_LEARNER,
    ) -> ToxicityChain:
        """Fit the chain on `labels`, which has `doc_id` and a 0/1 column per category. List general categories last.

        Uses at most `max_examples` labelled ids, or all if None. A null label is skipped for that category only,
        and a link without examples predicts 0.5. Duplicate texts share a fold to prevent label leakage.
        """
        if folds < 2 or not categories:
            raise ValueError("a chain needs a category and at least two folds")
        examples = sample_examples(
            docs, labels, categories, word_features, max_examples
        )
        links, fold_links = {}, []
        for link_index, category in enumerate(categories):
            earlier = docs.sparkSession.sparkContext.broadcast(fold_links)
            weights = learner.fit(
                examples,
                partial(_build_training_batch, earlier, folds),
                NUM_HASHED_FEATURES + 1 + link_index,
                folds + 1,
            )
            earlier.destroy()
            fold_links.append(weights[:folds])
            links[category] = weights[folds]
        return ToxicityChain(links)

    @staticmethod
    def load(spark: SparkSession, path: PathLike) -> ToxicityChain:
        return ToxicityChain(read_weights(spark, path))

    def save(self, spark: SparkSession, path: PathLike) -> None:
        write_weights(spark, self.links, path)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `toxicity`, a struct of per-category probabilities. Uses only `text` and requires no shuffle.

        A text without words gets the baseline implied by the intercepts. The broadcast is 4 MB per category.
        """
        broadcast_links = docs.sparkSession.sparkContext.broadcast(self.links)

        @F.arrow_udf(
            StructType([StructField(category, DoubleType()) for category in self.links])
        )
        def toxicity(texts: pa.Array) -> pa.Array:
            chunk_scores = [
                predict_chain(word_features(chunk), broadcast_links.value.values())
                for chunk in iter_text_chunks(texts)
            ]
            return pa.StructArray.from_arrays(
                list(np.vstack(chunk_scores).T), list(broadcast_links.value)
            )

        return docs.withColumn("toxicity", toxicity("text"))


def word_features(texts: PackedTexts) -> SparseRows:
    """Build hashed word and prefix features. Values are binary so that long texts do not dilute toxic words."""
    words = texts.words(LETTERS)
    text_indices = [words.owners()]
    hashes = [words.hashes()]
    for prefix_length in STEM_BYTES:
        eligible_words = np.flatnonzero(words.ends - words.starts >= prefix_length)
        starts = words.starts[eligible_words]
        text_indices.append(text_indices[0][eligible_words])
        hashes.append(mix64(hash_spans(words.data, starts, starts + prefix_length)))
    counts = SparseRows.count(
        len(texts), np.concatenate(text_indices), np.concatenate(hashes)
    )
    return replace(counts, values=np.ones(len(counts.values), np.float32))


def predict_chain(features: SparseRows, links: Iterable[np.ndarray]) -> np.ndarray:
    """Predict one probability column per link from the word features and the preceding links' predictions."""
    probabilities = np.empty((len(features), 0))
    for weights in links:
        margins = features.dot(weights) + (
            _chain_features(probabilities) * weights[NUM_HASHED_FEATURES:]
        ).sum(axis=1)
        probabilities = np.column_stack([probabilities, sigmoid(margins)])
    return probabilities


def predict_out_of_fold(
    features: SparseRows, fold_ids: np.ndarray, fold_links: Sequence[np.ndarray]
) -> np.ndarray:
    """Run `predict_chain` on each row using the models trained with that row's fold held out."""
    probabilities = np.empty((len(features), len(fold_links)))
    for fold in np.unique(fold_ids):
        is_held_out = fold_ids == fold
        probabilities[is_held_out] = predict_chain(
            features.where(is_held_out), (link[fold] for link in fold_links)
        )
    return probabilities


def _chain_features(probabilities: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(probabilities)), probabilities])


def _build_training_batch(
    earlier: Broadcast, folds: int, examples: pa.RecordBatch
) -> tuple[SparseRows, np.ndarray]:
    """Build features and targets for the link after `earlier`. Model `f` holds out fold `f`; the last uses all."""
    features = SparseRows.from_arrow(examples["features"])
    fold_ids = examples["digest"].to_numpy() % folds
    labels = extract_targets(examples)[:, [len(earlier.value)]]
    targets = np.where(fold_ids[:, None] == np.arange(folds + 1), np.nan, labels)
    return (
        features.with_dense(
            _chain_features(predict_out_of_fold(features, fold_ids, earlier.value))
        ),
        targets,
    )
