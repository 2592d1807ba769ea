import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillwork.llm.ftrl import Ftrl, sample_examples
from rillwork.llm.plans import is_held_out, quality_scores, read_corpus_table
from rillwork.llm.quality import QualityModel, gram_features
from rillwork.llm.sparse import NUM_HASHED_FEATURES, SparseRows, sigmoid
from rillwork.llm.toxicity import ToxicityChain, predict_out_of_fold, word_features
from rillwork.llm.words import iter_text_chunks
from tests.llm import corpus

side_by_side = pytest.mark.side_by_side


def generate_low_quality_text(doc_id):
    """Generate synthetic low-quality text with repeated words or excessive punctuation."""
    words = corpus.generate_text(doc_id, 40).split()
    return (
        " ".join(f"{word} " * 8 for word in words[:5])
        if doc_id % 2
        else "!! ".join(words)
    )


def generate_toxic_example(doc_id):
    """Return a text that may contain synthetic toxic words, and its labels: insult, threat and toxic (either one)."""
    rng = random.Random(doc_id)
    insult = rng.random() < 0.2
    threat = rng.random() < 0.15
    words = corpus.generate_text(doc_id, rng.randrange(20, 200)).split()
    words += [f"grobnik{rng.randrange(1000)}"] * insult + [
        f"smitor{rng.randrange(1000)}"
    ] * threat
    return (
        " ".join(rng.sample(words, len(words))),
        int(insult),
        int(threat),
        int(insult or threat),
    )


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(1)
    learner = Ftrl(rate=0.7, l1=0.3, smoothing=0.5)
    examples = rng.random((40, 4), np.float32)
    targets = rng.choice([0, 1, np.nan], 40)
    z, n = [0.0] * 4, [0.0] * 4
    for x, y in zip(examples[~np.isnan(targets)], targets[~np.isnan(targets)]):
        w = [
            (
                0
                if abs(z_i) <= 0.3
                else (math.copysign(0.3, z_i) - z_i) * 0.7 / (0.5 + n_i**0.5)
            )
            for z_i, n_i in zip(z, n)
        ]
        for i, g in enumerate((1 / (1 + math.exp(-np.dot(w, x))) - y) * x):
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / 0.7 * w[i]
            n[i] += g * g
    state = np.zeros((2, 4, 1), np.float32)
    learner.learn(
        state,
        SparseRows(4 * np.arange(41), np.tile(np.arange(4), 40), examples.ravel()),
        targets[:, None],
    )
    np.testing.assert_allclose(state[:, :, 0], [z, n], atol=1e-4)


def test_each_row_is_predicted_by_its_out_of_fold_models():
    (chunk,) = iter_text_chunks(pa.array(["a", "b", ""]))
    first_weights = np.zeros((2, NUM_HASHED_FEATURES + 1))
    second_weights = np.zeros((2, NUM_HASHED_FEATURES + 2))
    first_weights[:, -1], second_weights[:, -1] = [-1, 1], [2, 3]
    folds = np.array([1, 0, 1])
    first_probs = sigmoid(first_weights[folds, -1])
    expected = np.column_stack(
        [first_probs, sigmoid(first_probs * second_weights[folds, -1])]
    )
    np.testing.assert_allclose(
        predict_out_of_fold(
            word_features(chunk), folds, [first_weights, second_weights]
        ),
        expected,
    )


@side_by_side
def test_quality_model_trains_across_shards_regardless_of_partitioning(spark, tmp_path):
    docs_df = corpus.frame(
        spark,
        [
            (n, corpus.generate_text(n, 40) if n % 5 else generate_low_quality_text(n))
            for n in range(5500)
        ],
    )
    labels_df = spark.range(5000).selectExpr(
        "id AS doc_id", "int(id % 5 > 0) AS quality"
    )
    model = QualityModel.fit(docs_df, labels_df)
    np.testing.assert_allclose(
        model.weights,
        QualityModel.fit(docs_df.repartition(5), labels_df).weights,
        atol=1e-4,
    )

    model.save(spark, tmp_path / "model")
    accepted = (
        QualityModel.load(spark, tmp_path / "model")
        .keep_accepted(docs_df.where("doc_id >= 5000"))
        .collect()
    )
    assert sorted(row.doc_id for row in accepted) == [
        n for n in range(5000, 5500) if n % 5
    ]


@side_by_side
def test_toxicity_chain_is_accurate_on_unseen_texts_and_uses_earlier_categories(
    spark, tmp_path
):
    rows = [(doc_id, *generate_toxic_example(doc_id)) for doc_id in range(3000)]
    labelled_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, insult int, threat int, toxic int"
    )
    trained = ToxicityChain.fit(
        labelled_df, labelled_df.where("doc_id < 2500"), ["insult", "threat", "toxic"]
    )
    trained.save(spark, tmp_path / "chain")
    chain = ToxicityChain.load(spark, tmp_path / "chain")
    scored = chain.score(labelled_df.where("doc_id >= 2500")).collect()
    assert (
        np.mean([tuple(map(round, row.toxicity)) == row[2:5] for row in scored]) > 0.98
    )
    assert (chain.links["toxic"][-2:] > 0.2).all()


@side_by_side
def test_toxicity_chain_gives_low_weight_to_overfitted_category(spark):
    rng = random.Random(3)
    rows = [
        (n, " ".join(f"{rng.getrandbits(40):x}" for _ in range(5)), rng.randrange(2))
        for n in range(1500)
    ]
    labelled_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, noise int"
    ).withColumn("same", F.col("noise"))
    chain = ToxicityChain.fit(
        labelled_df,
        labelled_df,
        ["noise", "same"],
        learner=Ftrl(rate=1, l1=0, passes=1),
    )
    assert (
        np.mean(
            [
                round(row.toxicity.noise) == row.noise
                for row in chain.score(labelled_df).collect()
            ]
        )
        > 0.99
    )
    assert abs(chain.links["same"][-1]) < 1


@side_by_side
def test_sampling_respects_max_examples_and_deduplicates_documents(spark):
    docs_df = corpus.frame(spark, [(n % 50, "text") for n in range(100)])
    labels_df = spark.range(200).selectExpr(
        "id % 50 AS doc_id", "int(id < 50) AS quality"
    )
    for max_examples, expected_count in ((20, 20), (None, 50)):
        examples = sample_examples(
            docs_df, labels_df, ["quality"], gram_features, max_examples
        )
        assert [row.targets for row in examples.rows.collect()] == [
            [0.25]
        ] * expected_count


@side_by_side
def test_sampling_selects_one_example_per_doc_id_regardless_of_partitioning(spark):
    docs_df = corpus.frame(
        spark, [(n if n < 9 else 9, corpus.generate_text(n, 5)) for n in range(500)]
    )
    labels_df = spark.range(10).selectExpr("id AS doc_id", "1 AS quality")
    min_digests = (
        docs_df.groupBy("doc_id")
        .agg(F.min(F.xxhash64("text")))
        .drop("doc_id")
        .collect()
    )
    for input_df in (docs_df, docs_df.repartition(7)):
        examples = sample_examples(
            input_df, labels_df, ["quality"], gram_features, max_examples=10
        )
        corpus.assert_same_rows(examples.rows.select("digest").collect(), min_digests)


@side_by_side
@pytest.mark.parametrize("docs", [corpus.edge_case_docs(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_labels_with_clashing_columns(spark, docs):
    docs_df = corpus.with_clashing_columns(corpus.frame(spark, docs)).withColumn(
        "score", F.lit("replaced")
    )
    label_rows = [(-1, 0), (-4, 1), (-7, 1), (-7, 0), (-8, None), (None, 1), (404, 0)]
    labels_df = spark.createDataFrame(
        label_rows, "doc_id bigint, quality int"
    ).withColumn("text", F.lit("ignored"))
    chain = ToxicityChain.fit(
        docs_df, labels_df, ["quality"], learner=Ftrl(rate=1, l1=0, passes=1)
    )
    scored = chain.score(QualityModel.fit(docs_df, labels_df).score(docs_df)).collect()
    corpus.assert_same_rows([row[:2] for row in scored], docs)
    corpus.assert_clashing_columns_preserved(scored)
    assert all(0 <= row.score <= 1 and 0 <= row.toxicity.quality <= 1 for row in scored)
    results = {((row.text or "").strip(), row.score, row.toxicity) for row in scored}
    assert len(results) == len({text for text, _, _ in results})


@side_by_side
def test_quality_score_defaults_to_one_half_without_labels(spark):
    docs_df = corpus.frame(spark, [(1, "a b"), (2, None)])
    labels_df = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [
        row[2:] for row in QualityModel.fit(docs_df, labels_df).score(docs_df).collect()
    ] == [(0.5, 1)] * 2


@side_by_side
def test_quality_plan_is_accurate_on_held_out_documents_without_label_leakage(
    spark, recorded, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(f"{recorded}/documents.parquet")
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_corpus_table(spark, recorded, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    scored = quality_scores(spark, recorded).collect()
    corpus.assert_same_rows(quality_scores(spark, str(tmp_path)).collect(), scored)
    true_labels = dict(corpus.read_rows(recorded, "labels", "doc_id", "quality"))
    eval_rows = [row for row in scored if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in eval_rows]) > 0.97
    )
