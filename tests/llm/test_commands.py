import pytest
from pyspark.errors import AnalysisException

from rillwork.llm.cli import PROGRAM
from tests.llm import corpus

pytestmark = pytest.mark.side_by_side

CLEAN_DOCS = {doc_id: corpus.generate_text(doc_id, 60) for doc_id in range(60)}
# Synthetic texts, deliberately corrupted.
CORRUPTED_DOCS = {
    doc_id: corpus.generate_text(doc_id, 30).replace(" ", " grr ")
    for doc_id in range(100, 160)
}


class Workspace:
    """Runs CLI commands against tables in one directory. `@` in a command expands to that directory."""

    def __init__(self, spark, base_dir, **tables):
        self._spark, self._folder = spark, base_dir
        for name, df in tables.items():
            df.write.parquet(f"{base_dir}/{name}")

    def run(self, command):
        PROGRAM.run(
            [arg.replace("@", f"{self._folder}/") for arg in command.split()],
            self._spark,
        )

    def rows(self, name, *columns):
        return (
            self._spark.read.parquet(f"{self._folder}/{name}")
            .selectExpr(*columns)
            .collect()
        )


def labelled_workspace(spark, base_dir):
    docs_df = corpus.frame(spark, (CLEAN_DOCS | CORRUPTED_DOCS).items())
    labels_df = docs_df.selectExpr(
        "doc_id", "int(doc_id < 100) AS quality", "int(doc_id >= 100) AS rude"
    )
    return Workspace(spark, base_dir, docs=docs_df, labels=labels_df)


def test_filter_quality_filters_and_reports_with_saved_model(spark, tmp_path):
    workspace = labelled_workspace(spark, tmp_path)
    workspace.run("train-quality --input @docs --labels @labels --model @model")
    workspace.run("filter-quality --input @docs --model @model --output @kept")
    workspace.run(
        "filter-quality --input @docs --model @model --output @scores --report"
    )
    corpus.assert_same_rows(workspace.rows("kept", "*"), CLEAN_DOCS.items())
    corpus.assert_same_rows(
        workspace.rows("scores", "doc_id", "predicted"),
        [(n, int(n < 100)) for n in CLEAN_DOCS | CORRUPTED_DOCS],
    )


def test_score_toxicity_uses_saved_chain(spark, tmp_path):
    workspace = labelled_workspace(spark, tmp_path)
    workspace.run(
        "train-toxicity --input @docs --labels @labels --model @model --categories rude"
    )
    workspace.run("score-toxicity --input @docs --model @model --output @scores")
    predictions = workspace.rows("scores", "doc_id", "toxicity.rude >= 0.5")
    corpus.assert_same_rows(
        predictions, [(n, n in CORRUPTED_DOCS) for n in CLEAN_DOCS | CORRUPTED_DOCS]
    )


@pytest.mark.parametrize(
    ("command", "kept", "finding", "found"),
    [
        (
            "dedup-lines --min-lines 1",
            [(1, "a b c\nd"), (2, "A B C D"), (3, "e")],
            "size(runs)",
            [0, 0, 1],
        ),
        (
            "dedup-near --max-distance 0",
            [(1, "a b c\nd"), (3, "d\ne")],
            "component_id",
            [1, 1, 3],
        ),
        (
            "decontaminate --benchmark @items --window-words 2",
            [(3, "d\ne")],
            "hit_words",
            [[1, 2], [1, 2], []],
        ),
    ],
    ids=["lines", "near", "benchmark"],
)
def test_filter_commands_respect_options_and_support_report_mode(
    spark, tmp_path, command, kept, finding, found
):
    docs_df = corpus.frame(spark, [(1, "a b c\nd"), (2, "A B C D"), (3, "d\ne")])
    workspace = Workspace(
        spark,
        tmp_path,
        docs=docs_df,
        items=corpus.frame(spark, [(7, "x b c y")]).toDF("item_id", "text"),
    )
    workspace.run(f"{command} --input @docs --output @kept")
    workspace.run(f"{command} --input @docs --output @found --report")
    corpus.assert_same_rows(workspace.rows("kept", "*"), kept)
    corpus.assert_same_rows(
        workspace.rows("found", "doc_id", finding), enumerate(found, 1)
    )


def test_scan_secrets_reports_detected_spans(spark, tmp_path):
    # The password is a dummy value.
    workspace = Workspace(
        spark,
        tmp_path,
        docs=corpus.frame(spark, [(1, "password=abcdefgh"), (2, "plain")]),
    )
    workspace.run("scan-secrets --input @docs --output @found")
    corpus.assert_same_rows(
        workspace.rows("found", "doc_id", "spans.kind"), [(1, ["assign"]), (2, [])]
    )


def test_edge_case_texts_round_trip_through_encode_shard_decode(spark, tmp_path):
    workspace = Workspace(
        spark, tmp_path, docs=corpus.frame(spark, corpus.edge_case_docs())
    )
    workspace.run("encode --input @docs --output @ids")
    workspace.run("shard --input @ids --output @shards --shards 2 --seed 3")
    workspace.run("decode --input @shards --output @texts")
    corpus.assert_same_rows(
        workspace.rows("texts", "doc_id", "text"),
        [(n, text or "") for n, text in corpus.edge_case_docs()],
    )
    corpus.assert_same_rows(
        workspace.rows("texts", "slot", "shard"),
        [divmod(n, 2) for n in range(len(corpus.edge_case_docs()))],
    )


def test_search_vectors_uses_saved_index(spark, tmp_path):
    vectors_df = spark.range(1, 5).selectExpr(
        "id AS vec_id", "array(double(id * id), 1D) AS embedding"
    )
    workspace = Workspace(spark, tmp_path, vectors=vectors_df)
    workspace.run("index-vectors --input @vectors --index @index")
    workspace.run(
        "search-vectors --input @vectors --index @index --output @found --nearest 1"
    )
    corpus.assert_same_rows(
        workspace.rows("found", "query_id", "vec_id"), [(1, 2), (2, 1), (3, 2), (4, 3)]
    )


def test_format_chat_uses_saved_transcript_model(spark, tmp_path):
    # Synthetic chat turns.
    turns = [("user", "Q: Why?"), ("assistant", "A: Because.")]
    examples_df = spark.createDataFrame(
        [(turns,)] * 9, "turns array<struct<role: string, text: string>>"
    )
    workspace = Workspace(
        spark,
        tmp_path,
        examples=examples_df,
        docs=corpus.frame(spark, [(1, "Q: How?\nA: Like so.")]),
    )
    workspace.run("train-chat --input @examples --model @model")
    workspace.run("format-chat --input @docs --model @model --output @chats")
    expected = (
        "<|im_start|>user\nHow?<|im_end|>\n<|im_start|>assistant\nLike so.<|im_end|>\n"
    )
    corpus.assert_same_rows(workspace.rows("chats", "chat"), [(expected,)])


def test_existing_output_is_not_overwritten(spark, tmp_path):
    workspace = Workspace(spark, tmp_path, docs=corpus.frame(spark, CLEAN_DOCS.items()))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        workspace.run("encode --input @docs --output @docs")
    corpus.assert_same_rows(workspace.rows("docs", "*"), CLEAN_DOCS.items())
