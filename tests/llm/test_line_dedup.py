import random

import pytest
import xxhash

from rillwork.llm.line_dedup import RunRule, remove_repeated_lines
from rillwork.llm.plans import deduplicated_lines
from tests.llm import corpus

pytestmark = pytest.mark.side_by_side


def brute_force_line_dedup(docs, rule, max_run_lines=8):
    """Deduplicate by comparing every run of up to `max_run_lines` lines directly, without fingerprints."""

    def sort_key(doc):
        digest = int.from_bytes(xxhash.xxh64_digest(doc[1] or "", 42), signed=True)
        return doc[0] is None, doc[0] or 0, digest

    seen, cleaned = set(), {}
    for doc in sorted(set(docs), key=sort_key):
        lines = (doc[1] or "").split("\n")
        non_blank_lines = [
            (line_number, line.encode().strip())
            for line_number, line in enumerate(lines)
            if line.encode().strip()
        ]
        deleted = set()
        for start in range(len(non_blank_lines)):
            for end in range(
                start + 1, min(start + max_run_lines, len(non_blank_lines)) + 1
            ):
                line_numbers, run = zip(*non_blank_lines[start:end])
                if (
                    len(run) >= rule.min_lines
                    or sum(len(line.split()) for line in run) >= rule.min_words
                ):
                    deleted.update(
                        range(line_numbers[0], line_numbers[-1] + 1)
                        if run in seen
                        else ()
                    )
                    seen.add(run)
        cleaned[doc] = doc[1] and "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in deleted
        )
    return [(doc[0], cleaned[doc]) for doc in docs]


@pytest.mark.parametrize("rule", [RunRule(3, 7), RunRule(1, 50), RunRule(5, 9)])
def test_matches_brute_force_on_texts_with_few_distinct_lines(spark, rule):
    rng = random.Random(1)
    lines = [
        "",
        " ",
        *"abcdefghij",
        " a\r",
        "b c",
        "d e f",
        "one two three four five six seven",
    ]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in range(300)
    ]
    cleaned_df = remove_repeated_lines(
        corpus.frame(spark, docs), rule, runs_column=None
    )
    corpus.assert_same_rows(cleaned_df.collect(), brute_force_line_dedup(docs, rule))


def test_detects_duplicate_run_whose_lines_first_occur_separately(spark):
    docs = [
        (1, "a\nx\nb\ny\nc\nz\nd"),
        (2, "own\na\nb\nc\nd"),
        (3, "head\na\nb\n\nc\nd\ntail"),
        (4, "a\nb\nshort"),
    ]
    cleaned = remove_repeated_lines(corpus.frame(spark, docs)).collect()
    corpus.assert_same_rows(
        cleaned,
        [(*docs[0], []), (*docs[1], []), (3, "head\ntail", [(1, 5)]), (*docs[3], [])],
    )


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    passage = corpus.generate_text("passage", 51)
    docs = [(doc_id, f"own {doc_id}\n{passage}") for doc_id in range(2000)] + [
        (2000, "again\n" * 20_000)
    ]
    cleaned = remove_repeated_lines(
        corpus.frame(spark, docs), runs_column=None
    ).collect()
    corpus.assert_same_rows(
        cleaned,
        [docs[0], *((n, f"own {n}") for n in range(1, 2000)), (2000, "again\n")],
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    cleaned = remove_repeated_lines(
        corpus.with_clashing_columns(corpus.frame(spark, corpus.edge_case_docs()))
    ).collect()
    corpus.assert_same_rows(
        [row[:2] for row in cleaned],
        brute_force_line_dedup(corpus.edge_case_docs(), RunRule()),
    )
    corpus.assert_clashing_columns_preserved(cleaned)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(corpus.frame(spark, [])).collect() == []


def test_line_dedup_plan_matches_brute_force(spark, recorded):
    cleaned_df = deduplicated_lines(spark, recorded)
    expected = brute_force_line_dedup(
        corpus.read_rows(recorded, "documents", "doc_id", "text"), RunRule()
    )
    corpus.assert_same_rows([row[:2] for row in cleaned_df.collect()], expected)
    corpus.assert_runs_in_the_jvm(cleaned_df)
