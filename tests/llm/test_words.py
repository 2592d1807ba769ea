import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rillwork.llm.words import (
    LETTERS_AND_SYMBOLS,
    NON_SPACE,
    hash_ngrams,
    iter_text_chunks,
)

TEXTS = st.lists(st.none() | st.text("aB é!\t\n\x00", max_size=40), max_size=8)


def unpack_words(words):
    flat_words = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 100))
def test_tokenization_matches_regex_regardless_of_slicing_and_chunk_size(
    texts, chunk_bytes
):
    chunks = iter_text_chunks(
        pa.array(["cut off", *texts], pa.string())[1:], chunk_bytes
    )
    actual = [
        words
        for chunk in chunks
        for words in unpack_words(chunk.words(NON_SPACE).single_spaced())
    ]
    assert actual == [
        re.findall(rb"\S+", (text or "").encode().lower()) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00", min_size=1, max_size=30), max_size=30))
def test_word_hashes_are_consistent_and_do_not_collide(words):
    (chunk,) = iter_text_chunks(pa.array([" ".join(words)]))
    hashes = chunk.words(NON_SPACE).hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


def test_symbols_can_be_tokenized_separately():
    (chunk,) = iter_text_chunks(pa.array(["Buy NOW!! é|x"]))
    assert unpack_words(chunk.words(LETTERS_AND_SYMBOLS)) == [
        [b"buy", b"now", b"!!", "é".encode(), b"|", b"x"]
    ]


def test_ngram_hash_depends_on_word_order():
    first_hash, reversed_hash, repeated_hash, _ = hash_ngrams(
        np.array([5, 9, 5, 9], np.uint64), 2
    )
    assert first_hash == repeated_hash != reversed_hash
