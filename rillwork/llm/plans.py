"""Predefined pipelines that run the operators on a directory of Parquet tables, each stored as `<name>.parquet`.

The tables are `documents` (doc_id, text, ...), `labels` (doc_id, quality, ...) for a subset of the documents,
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.llm.credentials import DEFAULT_DETECTION_RULES, find_secrets, format_spans
from rillwork.llm.decontamination import benchmark_overlaps
from rillwork.llm.line_dedup import remove_repeated_lines
from rillwork.llm.neighbours import NeighbourIndex
from rillwork.llm.quality import QualityModel
from rillwork.llm.sharding import assign_shards
from rillwork.llm.simhash import SimHash
from rillwork.llm.unigram import UnigramTokenizer, read_pieces

HOLDOUT_MODULUS = 5
QUERY_MODULUS = 100
NUM_SHARDS = 16


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` with all its columns."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a row is in the 20% holdout set reserved for evaluation. Rows with a null id are held out."""
    return F.coalesce(
        F.crc32(F.col(id_column).cast("string")) % HOLDOUT_MODULUS == 0, F.lit(True)
    )


def read_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "labels").where(~is_held_out())


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's deduplicated `text`, the removed `runs` and their total line count, `n_removed`."""
    deduplicated = remove_repeated_lines(_read_texts(spark, tables_dir))
    num_removed = F.aggregate(
        "runs",
        F.lit(0).cast("bigint"),
        lambda acc, run: acc + run["last"] - run["first"] + 1,
    )
    return deduplicated.withColumn("n_removed", num_removed)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash `fingerprint` and the smallest id in its group as `component_id`."""
    groups = SimHash().groups(_read_texts(spark, tables_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def piece_ids(
    spark: SparkSession, tables_dir: str, model_file: str | None = None
) -> DataFrame:
    """Tokenize each document, returning its piece `ids`, their count and whether they decode to the original text."""
    return (
        UnigramTokenizer.from_pieces(read_pieces(model_file))
        .encode(_read_texts(spark, tables_dir))
        .drop("text")
    )


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's strong finding counts by kind, a digest of those findings and all `spans`.

    The spans also include linked weak findings.
    """
    strong_spans = F.filter("spans", lambda span: span["strong"])

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(_read_texts(spark, tables_dir)).select(
        "doc_id",
        *(
            count_findings(rule.strong)
            for rule in DEFAULT_DETECTION_RULES
            if rule.strong
        ),
        F.sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality `score` and predicted label, from a model trained without `held_out` labels."""
    docs = _read_texts(spark, tables_dir)
    scored = QualityModel.fit(docs, read_training_labels(spark, tables_dir)).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding the vector itself."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % QUERY_MODULUS == 0)
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words of each document overlap a benchmark passage, and the count and digest of matched items."""
    overlaps = benchmark_overlaps(
        _read_texts(spark, tables_dir),
        read_corpus_table(spark, tables_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def shard_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's `shard` (of 16) and `slot` after shuffling, with a size and checksum for verification.

    The size includes a trailing separator. The `law` column names the sharding strategy: equal row counts
    per shard. A row's assignment after adding shards is therefore not predictable, and `grown_shard` is null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(text_bytes).cast("bigint") + 1).alias("size")
    manifest = _read_texts(spark, tables_dir).select(
        "doc_id", size, F.crc32(text_bytes).alias("text_crc32")
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(manifest, NUM_SHARDS).select(
        *manifest.columns, strategy, "shard", "slot", grown_shard, "row_number"
    )


def _read_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
