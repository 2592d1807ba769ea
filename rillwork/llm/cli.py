"""CLI commands that run the corpus operators on Parquet tables.

Commands can be chained by passing one's `--output` as the next one's `--input`. Outputs and models are never
overwritten: a command fails if the target path already exists.
"""

from argparse import Namespace
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork import llm
from rillwork.cli.options import Command, Option, option
from rillwork.cli.program import Program
from rillwork.llm.chat import TranscriptModel, render_chat
from rillwork.llm.credentials import DEFAULT_LINK_DISTANCE, find_secrets
from rillwork.llm.decontamination import benchmark_overlaps, keep_uncontaminated
from rillwork.llm.ftrl import DEFAULT_MAX_EXAMPLES
from rillwork.llm.line_dedup import RunRule, remove_repeated_lines
from rillwork.llm.neighbours import (
    DEFAULT_BEAM_WIDTH,
    DEFAULT_SHARD_ROWS,
    NeighbourIndex,
)
from rillwork.llm.quality import DEFAULT_THRESHOLD, QualityModel
from rillwork.llm.sharding import assign_shards, write_shards
from rillwork.llm.simhash import SimHash
from rillwork.llm.toxicity import ToxicityChain
from rillwork.llm.unigram import UnigramTokenizer, read_pieces
from rillwork.llm.winnowing import Winnower

# Processes a command's input DataFrame. The result, if any, is written to the command's output path.
Step = Callable[[DataFrame, Namespace], DataFrame | None]


def train_quality(docs: DataFrame, options: Namespace) -> None:
    """Train the quality classifier on the `quality` label column and save it."""
    spark = docs.sparkSession
    QualityModel.fit(
        docs, spark.read.parquet(options.labels), options.max_examples
    ).save(spark, options.model)


def filter_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents whose quality score meets the threshold."""
    model = QualityModel.load(docs.sparkSession, options.model)
    if options.report:
        return model.score(docs, options.threshold).select(
            "doc_id", "score", "predicted"
        )
    return model.keep_accepted(docs, options.threshold)


def train_toxicity(docs: DataFrame, options: Namespace) -> None:
    """Train a classifier chain with one model per toxicity category and save it."""
    spark = docs.sparkSession
    chain = ToxicityChain.fit(
        docs,
        spark.read.parquet(options.labels),
        options.categories,
        options.max_examples,
    )
    chain.save(spark, options.model)


def score_toxicity(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add each document's predicted probability for each toxicity category."""
    return ToxicityChain.load(docs.sparkSession, options.model).score(docs)


def dedup_lines(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence."""
    rule = RunRule(options.min_lines, options.min_words)
    if options.report:
        return remove_repeated_lines(docs, rule).select("doc_id", "runs")
    return remove_repeated_lines(docs, rule, runs_column=None)


def dedup_near(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    simhash = SimHash(options.shingle_words, options.max_distance)
    return simhash.groups(docs) if options.report else simhash.keep_first(docs)


def decontaminate(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop the documents that have an n-gram overlap with a benchmark."""
    winnower = Winnower(
        options.window_words, min(Winnower.gram_words, options.window_words)
    )
    transform = benchmark_overlaps if options.report else keep_uncontaminated
    return transform(docs, docs.sparkSession.read.parquet(options.benchmark), winnower)


def scan_secrets(docs: DataFrame, options: Namespace) -> DataFrame:
    """Report the spans of secrets and linked credential components in each document."""
    return find_secrets(docs, reach=options.reach)


def encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Replace each text with its SentencePiece token ids."""
    return (
        UnigramTokenizer.from_pieces(read_pieces(options.vocabulary))
        .encode(docs)
        .drop("text")
    )


def decode(encoded: DataFrame, options: Namespace) -> DataFrame:
    """Replace SentencePiece token ids with the decoded text."""
    return (
        UnigramTokenizer.from_pieces(read_pieces(options.vocabulary))
        .decode(encoded)
        .drop("ids")
    )


def shard(rows: DataFrame, options: Namespace) -> None:
    """Shuffle rows deterministically into equal-sized shards, one directory per shard."""
    write_shards(assign_shards(rows, options.shards, options.seed), options.output)


def index_vectors(vectors: DataFrame, options: Namespace) -> None:
    """Build a nearest-neighbour index from `vec_id` and `embedding` and save it."""
    NeighbourIndex.build(vectors, options.shard_rows).save(options.index)


def search_vectors(queries: DataFrame, options: Namespace) -> DataFrame:
    """Search the index for the nearest neighbours of each input vector."""
    return NeighbourIndex.load(queries.sparkSession, options.index).search(
        queries, options.nearest, options.beam
    )


def train_chat(labelled: DataFrame, options: Namespace) -> None:
    """Train the transcript model on arrays of labelled `turns` and save it."""
    TranscriptModel.fit(labelled).save(labelled.sparkSession, options.model)


def format_chat(transcripts: DataFrame, options: Namespace) -> DataFrame:
    """Parse each raw transcript into `turns` and add their canonical rendering as `chat`."""
    parsed = TranscriptModel.load(transcripts.sparkSession, options.model).parse(
        transcripts
    )
    return parsed.withColumn("chat", render_chat(F.col("turns")))


def _build_command(name: str, step: Step, *extra_options: Option) -> Command:
    @wraps(step)
    def run(spark: SparkSession, options: Namespace) -> None:
        result = step(spark.read.parquet(options.input), options)
        if result is not None:
            result.write.parquet(options.output)

    return Command(
        name,
        run,
        [option("--input", "Parquet table to read", required=True), *extra_options],
    )


OUTPUT_OPTION = option("--output", "new folder for the result", required=True)
REPORT_OPTION = option(
    "--report",
    "write what was found per document instead of the documents",
    action="store_true",
)
MODEL_OPTION = option("--model", "where the model is stored", required=True)
INDEX_OPTION = option("--index", "where the index is stored", required=True)
TRAINING_OPTIONS = (
    MODEL_OPTION,
    option("--labels", "Parquet table of doc_id and labels of 0 or 1", required=True),
    option(
        "--max-examples",
        "bound on the labelled sample",
        type=int,
        default=DEFAULT_MAX_EXAMPLES,
    ),
)
THRESHOLD_OPTION = option(
    "--threshold", "least score that is accepted", type=float, default=DEFAULT_THRESHOLD
)
CATEGORIES_OPTION = option(
    "--categories",
    "label columns in the chain's order, general ones last",
    nargs="+",
    required=True,
)
LINE_DEDUP_OPTIONS = (
    option(
        "--min-lines",
        "a repeated run of this many lines goes",
        type=int,
        default=RunRule.min_lines,
    ),
    option(
        "--min-words",
        "so does one of this many words",
        type=int,
        default=RunRule.min_words,
    ),
)
SIMHASH_OPTIONS = (
    option(
        "--shingle-words",
        "length of a shingle",
        type=int,
        default=SimHash.shingle_words,
    ),
    option(
        "--max-distance",
        "fingerprints link at this many differing bits",
        type=int,
        default=SimHash.max_distance,
    ),
)
DECONTAMINATION_OPTIONS = (
    option("--benchmark", "Parquet table of item_id and text", required=True),
    option(
        "--window-words",
        "length of a shared passage",
        type=int,
        default=Winnower.window_words,
    ),
)
LINK_DISTANCE_OPTION = option(
    "--reach",
    "characters that may lie between linked parts",
    type=int,
    default=DEFAULT_LINK_DISTANCE,
)
VOCABULARY_OPTION = option(
    "--vocabulary", "SentencePiece model file; by default the one in TOKENIZER_DIR"
)
SHUFFLE_OPTIONS = (
    option("--shards", "number of shards", type=int, required=True),
    option("--seed", "chooses the permutation", type=int, default=0),
)
SHARD_ROWS_OPTION = option(
    "--shard-rows", "vectors per graph", type=int, default=DEFAULT_SHARD_ROWS
)
SEARCH_OPTIONS = (
    option("--nearest", "neighbours per query", type=int, default=10),
    option(
        "--beam",
        "a wider beam finds more and takes longer",
        type=int,
        default=DEFAULT_BEAM_WIDTH,
    ),
)

COMMANDS = (
    _build_command("train-quality", train_quality, *TRAINING_OPTIONS),
    _build_command(
        "filter-quality",
        filter_quality,
        OUTPUT_OPTION,
        REPORT_OPTION,
        MODEL_OPTION,
        THRESHOLD_OPTION,
    ),
    _build_command(
        "train-toxicity", train_toxicity, *TRAINING_OPTIONS, CATEGORIES_OPTION
    ),
    _build_command("score-toxicity", score_toxicity, OUTPUT_OPTION, MODEL_OPTION),
    _build_command(
        "dedup-lines", dedup_lines, OUTPUT_OPTION, REPORT_OPTION, *LINE_DEDUP_OPTIONS
    ),
    _build_command(
        "dedup-near", dedup_near, OUTPUT_OPTION, REPORT_OPTION, *SIMHASH_OPTIONS
    ),
    _build_command(
        "decontaminate",
        decontaminate,
        OUTPUT_OPTION,
        REPORT_OPTION,
        *DECONTAMINATION_OPTIONS
    ),
    _build_command("scan-secrets", scan_secrets, OUTPUT_OPTION, LINK_DISTANCE_OPTION),
    _build_command("encode", encode, OUTPUT_OPTION, VOCABULARY_OPTION),
    _build_command("decode", decode, OUTPUT_OPTION, VOCABULARY_OPTION),
    _build_command("shard", shard, OUTPUT_OPTION, *SHUFFLE_OPTIONS),
    _build_command("index-vectors", index_vectors, INDEX_OPTION, SHARD_ROWS_OPTION),
    _build_command(
        "search-vectors", search_vectors, OUTPUT_OPTION, INDEX_OPTION, *SEARCH_OPTIONS
    ),
    _build_command("train-chat", train_chat, MODEL_OPTION),
    _build_command("format-chat", format_chat, OUTPUT_OPTION, MODEL_OPTION),
)
PROGRAM = Program("python -m rillwork.llm", llm.__doc__.splitlines()[0], COMMANDS)
