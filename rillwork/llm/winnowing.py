"""Word window fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003). Runs on executors.

A window's fingerprint is the minimum hash of its k-grams. Identical windows have the same fingerprint, so no
shared span of window length is missed. Overlapping windows usually share one, so each text has few fingerprints.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rillwork.llm.words import (
    LETTERS,
    PackedTexts,
    WordSpans,
    hash_ngrams,
    explode_indices,
)

# The k-gram that hashes to `fingerprint` starts at word `position` of its text and word `before` of the excerpt `words`.
EXCERPTS_SCHEMA = "array<struct<fingerprint: bigint, position: bigint, before: bigint, words: string>>"


@dataclass(frozen=True)
class Winnower:
    """Fingerprints windows of `window_words` words. `gram_words` affects the fingerprint count, not the matches."""

    window_words: int = 10
    gram_words: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError(
                f"a gram must have from one word to a window's, unlike in {self}"
            )

    def windows(self, texts: PackedTexts) -> pa.ListArray:
        """Return an excerpt per window of each text. A text shorter than a window yields one, unless it has no words."""
        words = texts.words(LETTERS)
        hashes = words.hashes()
        length_by_text = np.minimum(words.counts(), self.window_words)
        text_indices, positions = explode_indices(
            np.where(length_by_text > 0, words.counts() - length_by_text + 1, 0)
        )
        first_words = words.offsets[text_indices] + positions
        window_lengths = length_by_text[text_indices]
        gram_starts = np.empty_like(first_words)
        fingerprints = np.empty(len(first_words), np.uint64)
        for length in np.unique(window_lengths).tolist():
            gram_hashes, min_indices = self._minima(hashes, length)
            mask = window_lengths == length
            gram_starts[mask] = min_indices[first_words[mask]]
            fingerprints[mask] = gram_hashes[gram_starts[mask]]
        return _extract_excerpts(
            words,
            fingerprints,
            gram_starts,
            first_words,
            first_words + window_lengths - 1,
        )

    def fingerprints(
        self,
        texts: PackedTexts,
        window_lengths: Sequence[int],
        predicate: Callable[[np.ndarray], np.ndarray],
    ) -> pa.StructArray:
        """Return each text's `n_words`, and `excerpts` for the fingerprints that satisfy `predicate`.

        Windows of each of the `window_lengths` are fingerprinted. An excerpt includes every word that a
        window containing its k-gram can cover.
        """
        words = texts.words(LETTERS)
        hashes = words.hashes()
        matches = [np.empty((2, 0), np.int64)]
        for length in (length for length in window_lengths if length <= len(hashes)):
            gram_hashes, min_indices = self._minima(hashes, length)
            gram_starts = min_indices[words.runs(length)[1]]
            gram_starts = gram_starts[np.diff(gram_starts, prepend=-1) > 0]
            gram_starts = gram_starts[predicate(gram_hashes[gram_starts])]
            matches.append(
                np.stack([gram_starts, gram_hashes[gram_starts].view(np.int64)])
            )

        gram_starts, fingerprints = np.unique(np.hstack(matches), axis=1)
        text_indices = np.searchsorted(words.offsets, gram_starts, "right") - 1
        first_words = np.maximum(
            gram_starts - (self.window_words - self.gram_words),
            words.offsets[text_indices],
        )
        last_words = (
            np.minimum(gram_starts + self.window_words, words.offsets[text_indices + 1])
            - 1
        )
        excerpts = _extract_excerpts(
            words, fingerprints, gram_starts, first_words, last_words
        )
        return pa.StructArray.from_arrays(
            [pa.array(words.counts()), excerpts], ["n_words", "excerpts"]
        )

    def _minima(
        self, hashes: np.ndarray, window_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the k-gram hashes and the index of the leftmost minimum hash for each sliding window."""
        gram_words = min(self.gram_words, window_length)
        gram_hashes = hash_ngrams(hashes, gram_words)
        min_offsets = sliding_window_view(
            gram_hashes, window_length - gram_words + 1
        ).argmin(axis=1)
        return gram_hashes, min_offsets + np.arange(len(min_offsets))


def _extract_excerpts(
    words: WordSpans,
    fingerprints: np.ndarray,
    gram_starts: np.ndarray,
    first_words: np.ndarray,
    last_words: np.ndarray,
) -> pa.ListArray:
    """Return each text's excerpts, from `first_words` through `last_words`. `gram_starts` must be ordered by text."""
    text_indices = np.searchsorted(words.offsets, gram_starts, "right") - 1
    spans = zip(words.starts[first_words].tolist(), words.ends[last_words].tolist())
    fields = {
        "fingerprint": fingerprints.astype(np.int64),
        "position": gram_starts - words.offsets[text_indices],
        "before": gram_starts - first_words,
        "words": pa.array(
            [words.data[start:end].decode(errors="replace") for start, end in spans],
            pa.string(),
        ),
    }
    offsets = np.searchsorted(text_indices, np.arange(len(words.offsets)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
