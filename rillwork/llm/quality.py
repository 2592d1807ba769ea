"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Scoring is one sparse dot product per text, computed in the task that reads it, so it needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
from rillwork.llm.words import (
    LETTERS_AND_SYMBOLS,
    PackedTexts,
    hash_ngrams,
    iter_text_chunks,
)
from rillwork.paths import PathLike

DEFAULT_THRESHOLD = 0.3
DEFAULT_LEARNER = Ftrl(rate=3.0, l1=0.05, smoothing=0.1)
NGRAM_LENGTHS = (1, 2)

_DITTO = 1


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hashed feature, then the intercept: 4 MB regardless of training set size."""

    weights: np.ndarray

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int | None = DEFAULT_MAX_EXAMPLES,
        learner: Ftrl = DEFAULT_LEARNER,
    ) -> QualityModel:
        """Train on up to `max_examples` rows of `labels` (`doc_id`, `quality` 0 or 1), or on all rows if None.

        Null labels are skipped. With no training examples, the model scores every text 0.5.
        """
        examples = sample_examples(
            docs, labels, ["quality"], gram_features, max_examples
        )
        return QualityModel(
            learner.fit(examples, _build_training_batch, NUM_HASHED_FEATURES + 1)[0]
        )

    @staticmethod
    def load(spark: SparkSession, path: PathLike) -> QualityModel:
        return QualityModel(read_weights(spark, path)["quality"])

    def save(self, spark: SparkSession, path: PathLike) -> None:
        write_weights(spark, {"quality": self.weights}, path)

    def score(self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Add `score`, the probability of label 1, and `predicted`, which is 1 if `score >= threshold` and 0 otherwise.

        The score depends only on the text. A text with no words is scored from the intercept alone.
        """
        scored = docs.withColumn("score", self._probability(docs.sparkSession))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_accepted(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least `threshold`, unchanged."""
        return docs.where(self._probability(docs.sparkSession) >= threshold)

    def _probability(self, spark: SparkSession) -> Column:
        weights = spark.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            margins = [
                _with_intercept(gram_features(chunk)).dot(weights.value)
                for chunk in iter_text_chunks(texts)
            ]
            return pa.array(sigmoid(np.concatenate(margins)))

        return quality("text")


def gram_features(texts: PackedTexts) -> SparseRows:
    """Return the square root of each n-gram's relative frequency, giving unit L2 norm regardless of text length.

    Sequences of symbols count as words. A word that repeats the previous one is replaced with the `_DITTO`
    sentinel, which lets the model detect repetition even for words not seen in training.
    """
    words = texts.words(LETTERS_AND_SYMBOLS)
    hashes = words.hashes()
    _, bigram_starts = words.runs(2)
    hashes[bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]] + 1] = (
        _DITTO
    )

    ngrams = {length: words.runs(length) for length in NGRAM_LENGTHS}
    text_indices = np.concatenate([indices for indices, _ in ngrams.values()])
    ngram_hashes = np.concatenate(
        [hash_ngrams(hashes, length)[starts] for length, (_, starts) in ngrams.items()]
    )
    counts = SparseRows.count(len(texts), text_indices, ngram_hashes)
    frequencies = (
        counts.values / np.bincount(text_indices, minlength=len(texts))[counts.owners()]
    )
    return replace(counts, values=np.sqrt(frequencies, dtype=np.float32))


def _with_intercept(features: SparseRows) -> SparseRows:
    return features.with_dense(np.ones((len(features), 1)))


def _build_training_batch(examples: pa.RecordBatch) -> tuple[SparseRows, np.ndarray]:
    return _with_intercept(
        SparseRows.from_arrow(examples["features"])
    ), extract_targets(examples)
