"""Convert raw documents to token ids: quality filter, line dedup, near dedup, decontamination, tokenisation.

Each stage takes the session, the output of the previous stage, and the directory containing the `labels`
and `benchmark` tables. Its output is materialised as Parquet on shared storage before the next stage
reads it, so losing an executor only reruns that executor's tasks in the current stage.

Every stage except the last preserves its input columns, regardless of their names, and empty input
produces empty output. Null text is treated as empty and long text is not truncated; see `rillwork.llm`
for how null and duplicate ids are handled.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.llm.decontamination import keep_uncontaminated
from rillwork.llm.line_dedup import remove_repeated_lines
from rillwork.llm.plans import read_corpus_table, read_training_labels
from rillwork.llm.quality import QualityModel
from rillwork.llm.simhash import SimHash
from rillwork.llm.unigram import UnigramTokenizer, read_pieces
from rillwork.operators.basics import fingerprint
from rillwork.scratch import resolve_output_folder, scratch_scope
from rillwork.session import build_session
from rillwork.sinks.commits import record_or_validate_settings
from rillwork.sinks.tables import SnapshotTable

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects. Keep all if there are no labels."""
    return QualityModel.fit(docs, read_training_labels(spark, sf_dir)).keep_accepted(
        docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and recompute `n_chars`. No rows are dropped."""
    deduped_df = remove_repeated_lines(docs, runs_column=None)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Documents with no words form one group, so one is kept."""
    return SimHash().keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return keep_uncontaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text)."""
    return UnigramTokenizer.from_pieces(read_pieces()).encode(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`.

    If `output` is set, each stage's result is saved there under the stage name, and a rerun skips completed stages.
    A rerun raises `ValueError` if an input file was added, removed or modified, as the saved results would be stale.
    """
    # Fail fast if the vocabulary is missing, even though only the last stage uses it.
    read_pieces()
    output_dir = resolve_output_folder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    record_or_validate_settings(
        output_dir, input_files=_input_fingerprint(spark, sf_dir)
    )
    for name, stage in STAGES:
        stage_table = SnapshotTable(spark, output_dir / name)
        if not stage_table.exists():
            with scratch_scope():
                stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Fingerprint the input files by path, size and modification time, without reading their contents."""
    paths = [f"{sf_dir}/{table}.parquet" for table in INPUT_TABLES]
    return fingerprint(
        spark.read.load(paths, "binaryFile", recursiveFileLookup=True).drop("content")
    )


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="shared folder for the result of each stage"
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.tables, options.output)
