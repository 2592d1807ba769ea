"""Vectorised word splitting and hashing over batches of UTF-8 encoded texts. Runs on executors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Texts are processed in chunks of about this size to keep intermediate arrays small regardless of batch size.
CHUNK_BYTES = 2**18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 for separators."""
    combined_pattern = re.compile(b"|".join(b"(%s)" % pattern for pattern in patterns))
    matches = (combined_pattern.fullmatch(bytes([value])) for value in range(256))
    return bytes(match.lastindex if match else 0 for match in matches)


NON_SPACE = build_byte_classes(rb"[^\x20\x09-\x0D]")
LETTERS = build_byte_classes(rb"[0-9A-Za-z\x80-\xFF]")
LETTERS_AND_SYMBOLS = build_byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class PackedTexts:
    """Texts concatenated into one buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, byte_classes: bytes) -> WordSpans:
        """Split the texts into maximal runs of one byte class, dropping separators and lowercasing ASCII letters."""
        class_ids = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        is_split_point = np.ones(len(class_ids) + 1, bool)
        is_split_point[1:-1] = class_ids[1:] != class_ids[:-1]
        is_split_point[self.offsets] = True
        split_points = np.flatnonzero(is_split_point)
        word_runs = np.flatnonzero(class_ids[split_points[:-1]] != 0)
        starts = split_points[word_runs]
        return WordSpans(
            self.data.lower(),
            starts,
            split_points[word_runs + 1],
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words. Word `j` is `data[starts[j]:ends[j]]`; text `i` has words `offsets[i]:offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of `length` words within a single text."""
        text_indices, positions = explode_indices(
            np.maximum(self.counts() - length + 1, 0)
        )
        return text_indices, self.offsets[text_indices] + positions

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def single_spaced(self) -> WordSpans:
        """Copy the words into a new buffer with exactly one space after each."""
        lengths = self.ends - self.starts + 1
        bounds = counts_to_offsets(lengths)
        source_indices = np.arange(bounds[-1]) + np.repeat(
            self.starts - bounds[:-1], lengths
        )
        spaced = np.frombuffer(self.data + b" ", np.uint8)[source_indices]
        spaced[bounds[1:] - 1] = ord(" ")
        return WordSpans(spaced.tobytes(), bounds[:-1], bounds[1:] - 1, self.offsets)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[PackedTexts]:
    """Yield whole texts in one or more chunks of about `chunk_bytes`. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    for start_row, end_row in iter_chunk_bounds(offsets, chunk_bytes):
        start, end = offsets[start_row], offsets[end_row]
        yield PackedTexts(
            data[start:end].to_pybytes() if end > start else b"",
            offsets[start_row : end_row + 1] - start,
        )


def iter_chunk_bounds(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Split rows with the given offsets into half-open row ranges of about `chunk_size` elements."""
    split_points = np.flatnonzero(np.diff(offsets[:-1] // chunk_size)) + 1
    return pairwise([0, *split_points.tolist(), len(offsets) - 1])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def explode_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent list index and its position in that list."""
    offsets = counts_to_offsets(counts)
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return parent_indices, np.arange(offsets[-1]) - offsets[parent_indices]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of `data`, reading it in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)])
            + remaining_bytes.astype(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_blocks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    parent_indices, positions = explode_indices(
        (ends[long_spans] - starts[long_spans] - 1) // 8
    )
    span_indices = long_spans[parent_indices]
    block_starts = starts[span_indices] + 8 * (positions + 1)
    np.add.at(
        hashes,
        span_indices,
        hash_blocks(block_starts, ends[span_indices] - block_starts),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` words starting at each position. N-grams that cross a text's end are invalid."""
    gram_hashes = hashes.copy()
    for step in range(1, length):
        gram_hashes *= _HASH_MULTIPLIER
        gram_hashes[:-step] += hashes[step:]
    return mix64(gram_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele, Lea and Flood, 2014) with its standard constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
