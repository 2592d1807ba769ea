import hashlib
import random
import re
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from rillwork.llm.decontamination import benchmark_overlaps, keep_uncontaminated
from rillwork.llm.plans import contamination_report
from rillwork.llm.plans_sql import CONTAMINATION_REPORT
from rillwork.llm.winnowing import Winnower
from rillwork.llm.words import iter_text_chunks
from tests.llm import corpus

side_by_side = pytest.mark.side_by_side
ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(docs, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(len(words) - window + 1, 1)):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        ngrams = (
            (start, words[start : start + n])
            for n in lengths
            for start in range(len(words) - n + 1)
        )
        matches = [
            (start, ngram) for start, ngram in ngrams if ngram in item_ids_by_ngram
        ]
        hit_positions = {
            position
            for start, ngram in matches
            for position in range(start, start + len(ngram))
        }
        yield doc_id, len(words), sorted(hit_positions), sorted(
            {item_id for _, ngram in matches for item_id in item_ids_by_ngram[ngram]}
            - {None}
        )


def random_texts(seed, lengths):
    rng = random.Random(seed)
    return [
        "".join(rng.choice("aAé") + rng.choice([" ", ",\n", "_"]) for _ in range(n))
        for n in lengths
    ]


def test_winnowing_covers_every_window_with_sparse_fingerprints():
    (chunk,) = iter_text_chunks(pa.array([corpus.generate_text(1, 3000)]))
    (result,) = (
        Winnower()
        .fingerprints(chunk, [10], lambda hashes: np.ones(len(hashes), bool))
        .to_pylist()
    )
    positions = [excerpt["position"] for excerpt in result["excerpts"]]
    assert max(np.diff(positions)) <= 5 and len(positions) < 1200


@side_by_side
@pytest.mark.parametrize("winnower", [Winnower(), Winnower(10, 1), Winnower(7, 7)])
def test_matches_brute_force_on_two_word_vocabulary(spark, winnower):
    docs = list(enumerate(random_texts(1, list(range(40)) * 8)))
    items = list(enumerate(random_texts(2, [5, 7, 8, 9, 10, 11, 20, 30])))
    overlaps_df = benchmark_overlaps(
        corpus.frame(spark, docs), spark.createDataFrame(items, ITEM_SCHEMA), winnower
    )
    corpus.assert_same_rows(
        overlaps_df.collect(),
        brute_force_contamination(docs, items, winnower.window_words),
    )


def test_matches_brute_force_when_prefilter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr("rillwork.llm.decontamination.MAX_FILTER_CELLS", 1)
    docs = [(n, corpus.generate_text(n, 5 + n % 20)) for n in range(200)]
    items = [(n, corpus.generate_text(n, 30)) for n in range(150, 400)]
    overlaps_df = benchmark_overlaps(
        corpus.frame(spark, docs), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    corpus.assert_same_rows(
        overlaps_df.collect(), brute_force_contamination(docs, items)
    )


def generate_shared_prompt_data(count):
    """Return `count` documents, every third containing a prompt, and `count` benchmark items that start with it."""
    prompt = corpus.generate_text("prompt", 20)
    docs = [
        (n, f"own{n} {prompt} item{n}" if n % 3 == 0 else f"own{n}")
        for n in range(count)
    ]
    return docs, [(n, f"{prompt} item{n}") for n in range(count)]


@side_by_side
def test_reports_all_items_with_shared_prompt(spark):
    docs, items = generate_shared_prompt_data(200)
    overlaps_df = benchmark_overlaps(
        corpus.frame(spark, docs), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    corpus.assert_same_rows(
        overlaps_df.collect(), brute_force_contamination(docs, items)
    )


@side_by_side
def test_filter_avoids_join_explosion_on_shared_prompt(spark):
    docs, items = generate_shared_prompt_data(30_000)
    uncontaminated_df = keep_uncontaminated(
        corpus.frame(spark, docs), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    corpus.assert_same_rows(
        uncontaminated_df.collect(), [doc for doc in docs if doc[0] % 3]
    )


@side_by_side
def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "..."),
        (3, "ONE!"),
        (3, "ONE!"),
        (3, corpus.generate_text("twice", 12)),
        (None, "çödé 😀"),
    ]
    docs_df = corpus.with_clashing_columns(corpus.frame(spark, corpus.edge_case_docs()))
    benchmark_df = corpus.with_clashing_columns(
        spark.createDataFrame(items, ITEM_SCHEMA)
    )
    expected = list(brute_force_contamination(corpus.edge_case_docs(), items))
    corpus.assert_same_rows(
        benchmark_overlaps(docs_df, benchmark_df).collect(), expected
    )

    uncontaminated = keep_uncontaminated(docs_df, benchmark_df).collect()
    expected_docs = [
        doc
        for doc, (_, _, hit_positions, _) in zip(corpus.edge_case_docs(), expected)
        if not hit_positions
    ]
    corpus.assert_same_rows([row[:2] for row in uncontaminated], expected_docs)
    corpus.assert_clashing_columns_preserved(uncontaminated)


@side_by_side
@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_corpus_or_benchmark(spark, docs, items):
    overlaps_df = benchmark_overlaps(
        corpus.frame(spark, docs), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    corpus.assert_same_rows(
        overlaps_df.collect(), brute_force_contamination(docs, items)
    )


@side_by_side
def test_contamination_report_matches_brute_force_and_reference_sql(spark, recorded):
    def build_report_row(doc_id, n_words, hit_positions, item_ids):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        return (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )

    docs = corpus.read_rows(recorded, "documents", "doc_id", "text")
    expected = brute_force_contamination(
        docs, corpus.read_rows(recorded, "benchmark", "item_id", "text")
    )
    report = contamination_report(spark, recorded).collect()
    corpus.assert_same_rows(report, [build_report_row(*row) for row in expected])

    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{recorded}/{name}.parquet").create_view(name)
    corpus.assert_same_rows(report, connection.sql(CONTAMINATION_REPORT).fetchall())
