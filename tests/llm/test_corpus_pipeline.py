import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rillwork.llm.unigram import UnigramTokenizer, read_pieces
from tests.llm import corpus

pytestmark = pytest.mark.side_by_side

PASSAGE = corpus.generate_text("passage", 60)
ITEM = corpus.generate_text("item", 20)
CLEAN_DOCS = {doc_id: corpus.generate_text(doc_id, 100) for doc_id in range(200)} | {
    200: corpus.generate_text("original", 3000)
}
# Synthetic texts, deliberately corrupted.
LOW_QUALITY_DOCS = {
    doc_id: corpus.generate_text(doc_id, 50).replace(" ", "$$$ ")
    for doc_id in range(300, 360)
}
INJECTED_DOCS = {
    400: f"{corpus.generate_text(400, 30)}\n{PASSAGE}",
    401: f"{PASSAGE}\n{corpus.generate_text(401, 30)}",
    402: f"{CLEAN_DOCS[200]} w1",
    403: f"{corpus.generate_text(403, 30)} {ITEM} {corpus.generate_text('rest', 30)}",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = corpus.frame(
        spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ).withColumn("n_chars", F.length("text").cast("bigint"))
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = docs_df.where("doc_id < 350").selectExpr(
        "doc_id", "int(doc_id < 300) AS quality"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_applies_all_stages_and_reuses_output_only_for_unchanged_input(
    spark, tables, tmp_path
):
    input_dir = str(shutil.copytree(tables, tmp_path / "tables"))
    output_dir = tmp_path / "output"
    encoded_df = corpus_pipeline.run(spark, input_dir, output_dir)
    decoded_df = (
        UnigramTokenizer.from_pieces(read_pieces())
        .decode(encoded_df)
        .select("doc_id", "text", "n_chars")
    )
    expected = CLEAN_DOCS | {
        400: INJECTED_DOCS[400],
        401: corpus.generate_text(401, 30),
    }
    corpus.assert_same_rows(
        decoded_df.collect(),
        [(doc_id, text, len(text)) for doc_id, text in expected.items()],
    )
    assert (
        corpus_pipeline.run(spark, input_dir, output_dir).inputFiles()
        == encoded_df.inputFiles()
    )

    new_item_df = spark.createDataFrame(
        [(2, CLEAN_DOCS[0])], "item_id bigint, text string"
    )
    new_item_df.write.mode("append").parquet(f"{input_dir}/benchmark.parquet")
    with pytest.raises(ValueError, match="needs a new folder"):
        corpus_pipeline.run(spark, input_dir, output_dir)


def test_missing_vocabulary_fails_before_any_stage_runs(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        corpus_pipeline.run(spark, tables, tmp_path)
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("docs", [corpus.edge_case_docs(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_columns_of_edge_case_rows(spark, tables, name, docs):
    clashing_result_columns = {
        column: F.lit(column)
        for column in ("score", "predicted", "runs", "fingerprint")
    }
    input_df = corpus.with_clashing_columns(corpus.frame(spark, docs)).withColumns(
        clashing_result_columns
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, tables)
    rows = result_df.collect()
    assert len(rows) == len(docs) - (5 if docs and name == "simhash_near_dedup" else 0)
    assert result_df.dtypes == input_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
    corpus.assert_clashing_columns_preserved(rows)
