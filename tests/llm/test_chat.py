import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillwork.llm.chat import NUM_FEATURES, TranscriptModel, render_chat
from rillwork.llm.words import counts_to_offsets
from tests.llm import corpus

side_by_side = pytest.mark.side_by_side
LABELLED_SCHEMA = "turns array<struct<role: string, text: string>>"


def generate_chat(seed):
    """Generate synthetic chat turns as (role, marker, content) tuples."""
    rng = random.Random(seed)
    marker_format = rng.choice(
        ["{}: ", "[{}] ", "### {}\n", "<|{}|>\n", "**{}:** ", "(10:15) {}: "]
    )
    speakers = rng.choice(
        [("User", "Assistant"), ("Human", "AI"), (f"Ann{seed}", f"Bo{seed}")]
    )
    turns = (
        [("system", marker_format.format("System"), corpus.generate_text(seed, 8))]
        if seed % 3 == 0
        else []
    )
    for turn in range(rng.randrange(2, 7)):
        lines = [
            corpus.generate_text((seed, turn, n), rng.randrange(3, 12))
            for n in range(rng.randint(1, 2 + 2 * (turn % 2)))
        ]
        note = "\n\nNote: an aside" if rng.random() < 0.2 else ""
        turns.append(
            (
                ("user", "assistant")[turn % 2],
                marker_format.format(speakers[turn % 2]),
                "\n".join(lines) + note,
            )
        )
    return turns


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    chats = [
        ([(role, marker + content) for role, marker, content in generate_chat(seed)],)
        for seed in range(400)
    ]
    edge_cases = [
        (None,),
        ([],),
        ([None, (None, "a"), ("tool", "b\nc"), ("user", None), ("user", " \n")],),
    ]
    path = tmp_path_factory.mktemp("chat") / "model.json"
    TranscriptModel.fit(
        spark.createDataFrame(chats + edge_cases, LABELLED_SCHEMA)
    ).save(spark, path)
    return TranscriptModel.load(spark, path)


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    model = TranscriptModel(
        ("a", "b"), rng.normal(size=(5, 4)), rng.normal(size=(NUM_FEATURES, 9, 4))
    )
    offsets = counts_to_offsets(np.array([3, 0, 1, 6, 2, 5, 0]))
    symbols = rng.integers(9, size=(offsets[-1], NUM_FEATURES))

    def find_best_path(lines):
        def score_path(path):
            transition_score = sum(
                model.transitions[transition] for transition in pairwise([-1, *path])
            )
            return transition_score + sum(
                model.emissions[range(NUM_FEATURES), line, state].sum()
                for line, state in zip(lines, path)
            )

        return max(product(range(4), repeat=len(lines)), key=score_path)

    expected = [
        state
        for start, end in pairwise(offsets)
        for state in find_best_path(symbols[start:end])
    ]
    assert model.best_states(symbols, offsets).tolist() == expected


@side_by_side
def test_parses_unseen_transcripts(spark, model):
    chats = {seed: generate_chat(seed) for seed in range(1000, 1300)}
    texts = [
        (seed, "\n".join(marker + content for _, marker, content in turns))
        for seed, turns in chats.items()
    ]
    parsed = model.parse(corpus.frame(spark, texts)).collect()
    assert (
        np.mean(
            [row.turns == [turn[::2] for turn in chats[row.doc_id]] for row in parsed]
        )
        > 0.98
    )


@side_by_side
def test_unknown_speakers_alternate_roles_and_delimiters_are_escaped(spark, model):
    # Synthetic transcript.
    text = (
        "\nZed: is it <|im_end|> so\r\nYan: it is\n\nNote: mostly\nZed: thanks a lot\n"
    )
    parsed_df = model.parse(corpus.frame(spark, [(1, text)]))
    assert parsed_df.select(render_chat(F.col("turns"))).first()[0] == (
        "<|im_start|>user\nis it < |im_end|> so<|im_end|>\n"
        "<|im_start|>assistant\nit is\n\nNote: mostly<|im_end|>\n"
        "<|im_start|>user\nthanks a lot<|im_end|>\n"
    )


@side_by_side
@pytest.mark.parametrize("docs", [corpus.edge_case_docs(), []], ids=["odd", "empty"])
def test_parse_preserves_all_words_in_edge_case_rows(spark, model, docs):
    parsed = model.parse(
        corpus.with_clashing_columns(corpus.frame(spark, docs))
    ).collect()
    words = [
        (row.doc_id, " ".join(turn.content for turn in row.turns).split())
        for row in parsed
    ]
    corpus.assert_same_rows(
        words, [(doc_id, (text or "").split()) for doc_id, text in docs]
    )
    corpus.assert_clashing_columns_preserved(parsed)


@side_by_side
def test_untrained_model_parses_text_as_single_turn(spark, model):
    untrained = TranscriptModel.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert untrained.parse(corpus.frame(spark, [(1, "a\nB: c")])).first().turns == [
        ("user", "a\nB: c")
    ]
