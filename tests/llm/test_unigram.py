import os
import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rillwork.llm.double_array import DoubleArrayTrie
from rillwork.llm.plans import piece_ids
from rillwork.llm.unigram import (
    DEFAULT_MODEL_FILE,
    PieceType,
    Piece,
    UnigramTokenizer,
    read_pieces,
)
from tests.llm import corpus

side_by_side = pytest.mark.side_by_side
BYTE_PIECES = [Piece(f"<0x{byte:02X}>", kind=PieceType.BYTE) for byte in range(256)]


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("ab\x00é", min_size=1, max_size=4), max_size=20),
    st.text("ab\x00é", max_size=20),
)
def test_trie_finds_every_key_at_every_position(keys, text):
    values = {key.encode(): value for value, key in enumerate(keys)}
    data = text.encode()
    matches = DoubleArrayTrie.build(values).matches(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    expected = [
        (pos, value)
        for pos in range(len(data))
        for key, value in values.items()
        if data.startswith(key, pos)
    ]
    assert sorted(
        pair for starts, matched in matches for pair in zip(starts, matched)
    ) == sorted(expected)


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="every byte"):
        UnigramTokenizer.from_pieces([Piece("a", -1)])


@side_by_side
def test_encode_selects_highest_scoring_segmentation(spark):
    rng = random.Random(1)
    vocab = {
        *"▁abé",
        *("".join(rng.choices("▁abé", k=rng.randrange(2, 6))) for _ in range(40)),
    }
    scores = {token: -rng.randrange(1, 40) / 4 for token in sorted(vocab)}
    pieces = [*BYTE_PIECES, *(Piece(*entry) for entry in scores.items())]

    @cache
    def max_score(text):
        return max(
            (
                score + max_score(text[len(key) :])
                for key, score in scores.items()
                if text.startswith(key)
            ),
            default=0,
        )

    docs = [(n, "".join(rng.choices(" abé", k=1 + n % 40))) for n in range(400)]
    for row in (
        UnigramTokenizer.from_pieces(pieces).encode(corpus.frame(spark, docs)).collect()
    ):
        normalized_text = "▁" + row.text.replace(" ", "▁")
        assert (
            "".join(pieces[piece_id].spelling for piece_id in row.ids)
            == normalized_text
        )
        assert sum(pieces[piece_id].score for piece_id in row.ids) == max_score(
            normalized_text
        )


@side_by_side
def test_unknown_characters_use_byte_fallback_and_invalid_ids_decode_to_placeholder(
    spark,
):
    tokenizer = UnigramTokenizer.from_pieces(
        [*BYTE_PIECES, Piece("▁a", -1), Piece("<s>", kind=PieceType.CONTROL)]
    )
    assert tokenizer.encode(corpus.frame(spark, [(1, "aé a")])).first().ids == [
        256,
        0xC3,
        0xA9,
        256,
    ]
    ids_df = spark.createDataFrame(
        [([257, 256, 256],), ([256, 999, None],), ([0xC3],), ([],), (None,)],
        "ids array<int>",
    )
    assert [row.text for row in tokenizer.decode(ids_df.coalesce(1)).collect()] == [
        "a a",
        "a ⁇  ⁇ ",
        "�",
        "",
        "",
    ]


@side_by_side
@pytest.mark.parametrize(
    "docs",
    [[*corpus.edge_case_docs(), (1, "  two <s> ▁ spaces  ")], []],
    ids=["odd", "empty"],
)
def test_round_trip_preserves_edge_case_rows(spark, docs):
    tokenizer = UnigramTokenizer.from_pieces(read_pieces())
    encoded_df = tokenizer.encode(
        corpus.with_clashing_columns(corpus.frame(spark, docs))
    )
    rows = tokenizer.decode(encoded_df.drop("text")).collect()
    corpus.assert_same_rows(
        [(row.doc_id, row.text) for row in rows],
        [(doc_id, text or "") for doc_id, text in docs],
    )
    corpus.assert_clashing_columns_preserved(rows)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


@side_by_side
def test_piece_ids_plan_matches_sentencepiece_in_unigram_mode(spark, recorded):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    proto.ParseFromString(SentencePieceProcessor(model_file).serialized_model_proto())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    scores = np.array([piece.score for piece in read_pieces(model_file)])
    for piece, score in zip(proto.pieces, scores):
        piece.score = score
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())

    texts = dict(corpus.read_rows(recorded, "documents", "doc_id", "text"))
    rows = piece_ids(spark, recorded).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.round_trip and reference.decode(row.ids) == texts[row.doc_id]
        # SentencePiece sums scores in single precision, so it may break near ties differently.
        assert (
            0
            <= scores[row.ids].sum() - scores[reference.encode(texts[row.doc_id])].sum()
            < 0.05
        )
