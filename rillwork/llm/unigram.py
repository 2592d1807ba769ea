"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Encoding runs Viterbi over a double-array trie to find the pieces with the highest total log score. Texts are
first split between byte pairs that no piece can span, which does not affect the result, and each distinct
segment is encoded once. All work happens in the task that reads the text; only the vocabulary is broadcast.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rillwork.llm.documents import with_struct_fields
from rillwork.llm.double_array import ALPHABET_SIZE, DoubleArrayTrie
from rillwork.llm.shared import SharedValue
from rillwork.llm.words import (
    PackedTexts,
    iter_chunk_bounds,
    counts_to_offsets,
    explode_indices,
    iter_text_chunks,
)

SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
# A character encoded with byte fallback scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Larger chunks benefit more from segment deduplication.
ENCODE_CHUNK_BYTES = 2**20
DECODE_CHUNK_IDS = 2**18


class PieceType(Enum):
    TEXT = auto()
    BYTE = auto()
    UNKNOWN = auto()
    CONTROL = auto()


class Piece(NamedTuple):
    """A vocabulary entry, whose id is its index in the vocabulary. Byte pieces have the form `<0x0A>`."""

    spelling: str
    score: float = 0.0
    kind: PieceType = PieceType.TEXT

    def surface(self) -> bytes:
        """Return the bytes this piece decodes to."""
        if self.kind is PieceType.BYTE:
            return bytes([int(self.spelling[1:-1], 16)])
        surface_by_type = {
            PieceType.TEXT: self.spelling.replace(SPACE_MARKER, " "),
            PieceType.UNKNOWN: UNKNOWN_SURFACE,
            PieceType.CONTROL: "",
        }
        return surface_by_type[self.kind].encode()


def read_pieces(model_file: str | None = None) -> list[Piece]:
    """Read a SentencePiece model's vocabulary, by default from `DEFAULT_MODEL_FILE` in `$TOKENIZER_DIR`.

    Unigram scores are preserved. A BPE model stores integer merge ranks instead, so its pieces are
    assigned Zipf log probabilities based on their order. Its ids keep their meaning, but the
    segmentation may differ from the one its merges would produce.
    """
    if not model_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL_FILE}"
        )
    model = SentencePieceProcessor(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    type_checks = [
        (model.is_byte, PieceType.BYTE),
        (model.is_unknown, PieceType.UNKNOWN),
    ]
    type_checks += [
        (model.is_control, PieceType.CONTROL),
        (model.is_unused, PieceType.CONTROL),
    ]
    ids = range(model.get_piece_size())
    kinds = [
        next((kind for check, kind in type_checks if check(piece_id)), PieceType.TEXT)
        for piece_id in ids
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids], np.float32)
    if (scores == scores.round()).all():
        is_text = np.array([kind is PieceType.TEXT for kind in kinds])
        zipf_weights = 1 / np.arange(1, is_text.sum() + 1)
        scores[is_text] = np.log(zipf_weights / zipf_weights.sum())
    return [
        Piece(*fields)
        for fields in zip(map(model.id_to_piece, ids), scores.tolist(), kinds)
    ]


@dataclass(frozen=True)
class UnigramTokenizer:
    """A lossless tokenizer that converts between texts and piece ids.

    Texts are not normalised. Non-empty texts are prefixed with a space, and spaces match `SPACE_MARKER` in pieces.
    Out-of-vocabulary characters use byte fallback, as does a literal `SPACE_MARKER`, which therefore
    survives a round trip. Control piece strings in the input, such as `<s>`, are treated as ordinary text.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.LargeBinaryArray
    is_boundary: np.ndarray

    @staticmethod
    def from_pieces(pieces: Sequence[Piece]) -> UnigramTokenizer:
        surfaces = [piece.surface() for piece in pieces]
        text_vocab, byte_vocab = (
            {
                surfaces[piece_id]: piece_id
                for piece_id, piece in enumerate(pieces)
                if piece.kind is kind
            }
            for kind in (PieceType.TEXT, PieceType.BYTE)
        )
        if len(byte_vocab) != ALPHABET_SIZE:
            raise ValueError("the vocabulary needs a piece for every byte")

        # Apply the full fallback penalty to a character's first byte; UTF-8 continuation bytes score 0.
        scores = np.array([piece.score for piece in pieces])
        fallback_score = (
            scores[list(text_vocab.values())].min(initial=0) - FALLBACK_PENALTY
        )
        scores[list(byte_vocab.values())] = [
            0 if 0x80 <= byte < 0xC0 else fallback_score for (byte,) in byte_vocab
        ]
        is_boundary = np.ones(ALPHABET_SIZE**2, bool)
        is_boundary[
            [
                first * ALPHABET_SIZE + second
                for text in text_vocab
                for first, second in pairwise(text)
            ]
        ] = False
        trie = DoubleArrayTrie.build(byte_vocab | text_vocab)
        return UnigramTokenizer(
            trie, scores, pa.array(surfaces, pa.large_binary()), is_boundary
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add `ids`, `n_tokens` and `round_trip` (whether the ids decode to the input). Null text yields no ids."""
        tokenizer = SharedValue(docs.sparkSession, self)

        @F.arrow_udf("ids array<int>, n_tokens bigint, round_trip boolean")
        def unigram_encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                map(
                    tokenizer.value._encode_and_check,
                    iter_text_chunks(texts, ENCODE_CHUNK_BYTES),
                )
            )

        return with_struct_fields(docs, unigram_encode("text"))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add `text`, decoded from `ids`.

        A null array decodes to an empty string, a null or out-of-range id to `UNKNOWN_SURFACE`,
        and invalid UTF-8 to replacement characters.
        """
        tokenizer = SharedValue(encoded.sparkSession, self)

        @F.arrow_udf("binary")
        def unigram_decode(ids: pa.Array) -> pa.Array:
            bounds = iter_chunk_bounds(_list_offsets(ids), DECODE_CHUNK_IDS)
            texts = [tokenizer.value._decode(ids[start:end]) for start, end in bounds]
            return pa.concat_arrays(texts).cast(pa.binary())

        return encoded.withColumn(
            "text", F.make_valid_utf8(unigram_decode("ids").cast("string"))
        )

    def _encode_and_check(self, texts: PackedTexts) -> pa.StructArray:
        ids = self._encode(texts)
        round_trip_ok = pc.equal(
            self._decode(ids), _to_binary_array(texts.data, texts.offsets)
        )
        fields = {
            "ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "round_trip": round_trip_ok,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _encode(self, texts: PackedTexts) -> pa.ListArray:
        has_text = np.diff(texts.offsets) > 0
        data = np.insert(
            np.frombuffer(texts.data, np.uint8), texts.offsets[:-1][has_text], ord(" ")
        )
        offsets = texts.offsets + counts_to_offsets(has_text)

        is_split_point = np.ones(len(data) + 1, bool)
        is_split_point[1:-1] = self.is_boundary[
            data[:-1].astype(np.intp) * ALPHABET_SIZE + data[1:]
        ]
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        segments = _to_binary_array(data, split_points).dictionary_encode()
        encoded_segments = pa.concat_arrays(
            map(self._viterbi, iter_text_chunks(segments.dictionary))
        ).take(segments.indices)
        return pa.ListArray.from_arrays(
            _list_offsets(encoded_segments)[np.searchsorted(split_points, offsets)],
            encoded_segments.flatten(),
        )

    def _viterbi(self, segments: PackedTexts) -> pa.ListArray:
        """Return each segment's best-scoring piece ids, vectorised over segments. Ties go to the longer last piece."""
        segment_indices, positions = explode_indices(np.diff(segments.offsets))
        matches = self.trie.matches(
            np.frombuffer(segments.data, np.uint8),
            segments.offsets[1:][segment_indices],
        )
        starts, piece_ids = map(np.concatenate, zip(*matches))
        steps = positions.astype(np.min_scalar_type(positions.max(initial=0)))[starts]
        step_order = np.argsort(steps, kind="stable")
        starts = starts[step_order]
        piece_ids = piece_ids[step_order]

        # Each segment's lattice has a node before every byte and one at the end.
        node_offsets = segments.offsets + np.arange(len(segments) + 1)
        piece_lengths = pc.binary_length(self.surfaces).to_numpy()
        sources = starts + segment_indices[starts]
        targets = sources + piece_lengths[piece_ids]
        edge_scores = self.scores[piece_ids]
        best_scores = np.full(node_offsets[-1], -np.inf)
        last_piece = np.full(node_offsets[-1], -1, np.int32)
        best_scores[node_offsets[:-1]] = 0
        for begin, end in pairwise(counts_to_offsets(np.bincount(steps)).tolist()):
            step_targets = targets[begin:end]
            path_scores = best_scores[sources[begin:end]] + edge_scores[begin:end]
            (better_edges,) = (path_scores > best_scores[step_targets]).nonzero()
            improved_nodes = step_targets[better_edges]
            best_scores[improved_nodes], last_piece[improved_nodes] = (
                path_scores[better_edges],
                piece_ids[begin:end][better_edges],
            )

        is_piece_end = np.zeros(node_offsets[-1], bool)
        nodes = node_offsets[1:] - 1
        while len(nodes := nodes[last_piece[nodes] >= 0]):
            is_piece_end[nodes] = True
            nodes -= piece_lengths[last_piece[nodes]]
        path = np.flatnonzero(is_piece_end)
        return pa.ListArray.from_arrays(
            np.searchsorted(path, node_offsets), last_piece[path]
        )

    def _decode(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.surfaces))
        )
        surfaces = self.surfaces.take(masked_ids).fill_null(UNKNOWN_SURFACE.encode())
        separator = pa.scalar(b"", surfaces.type)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(_list_offsets(ids), surfaces), separator
        )
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, ""),
            joined,
        )


def _to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
