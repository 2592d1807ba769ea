"""Search index sinks. Each document uses its text as its ID, so reindexing the same text only increments its version."""

from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.numbers import as_column, zero_if_null
from rillwork.paths import PathLike, SharedPath
from rillwork.schemas import INDEX_SCHEMA
from rillwork.sinks.callbacks import BatchSink
from rillwork.sinks.tables import SnapshotTable, UpsertTable

DEFAULT_INDEX_NAME = "messages"


def document_source(text: Column | str) -> Column:
    """Build the document body, a struct with the single field `data`."""
    return F.struct(as_column(text).alias("data"))


def documents(df: DataFrame, text: Column | str, written_at: Column | str) -> DataFrame:
    """Return one document per distinct non-null `text` in `INDEX_SCHEMA`, using its row count as the version."""
    writes = df.select(
        as_column(text).alias("doc_id"), as_column(written_at).alias("indexed_at")
    )
    return _aggregate_writes(
        writes.where(F.col("doc_id").isNotNull()).withColumn("doc_version", F.lit(1))
    )


def upsert_documents(index: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert `writes` into `index`, both in `INDEX_SCHEMA`. Documents with no matching write are unchanged."""
    existing = index.select(
        "doc_id", F.struct("doc_source", "doc_version", "indexed_at").alias("old")
    )
    has_write = F.col("doc_version").isNotNull()
    return existing.join(writes.drop("doc_source"), "doc_id", "full").select(
        "doc_id",
        F.when(has_write, document_source("doc_id"))
        .otherwise(F.col("old.doc_source"))
        .alias("doc_source"),
        (zero_if_null("old.doc_version") + zero_if_null("doc_version")).alias(
            "doc_version"
        ),
        F.when(has_write, F.col("indexed_at"))
        .otherwise(F.col("old.indexed_at"))
        .alias("indexed_at"),
    )


def build_bulk_requests(
    df: DataFrame, text_col: str, index_name: str = DEFAULT_INDEX_NAME
) -> DataFrame:
    """Build the bulk API action and source JSON lines that index `text_col` for each row."""
    ids = df.select(
        F.col(text_col).alias("doc_id"), F.lit(index_name).alias("index_name")
    )
    target = F.struct(F.col("index_name").alias("_index"), F.col("doc_id").alias("_id"))
    return ids.withColumns(
        {
            "action_line": F.to_json(F.struct(target.alias("index"))),
            "source_line": F.to_json(document_source("doc_id")),
        }
    )


class FileBackedIndex:
    """An index stored under `path`/`name`, so that jobs can run without a search cluster.

    Each writer upserts into its own table. Versions are summed, which is order-independent, so
    concurrent writers need no lock and cannot overwrite each other's updates.
    """

    def __init__(
        self, spark: SparkSession, path: PathLike, name: str = DEFAULT_INDEX_NAME
    ):
        self.spark = spark
        self._writers = SharedPath(spark, path) / name / "writers"
        self._initial = SnapshotTable(
            spark, SharedPath(spark, path) / name / "initial", INDEX_SCHEMA
        )

    def load(self, existing: DataFrame) -> None:
        """Seed the index with existing documents. Only the first call has an effect."""
        self._initial.replace(existing, 0)

    def writer(self, name: str) -> BatchSink:
        """Return a sink for the output of `documents`. Each sequence of batch IDs needs a unique `name`."""
        return self._part(quote(name, safe="")).upsert

    def read(self) -> DataFrame:
        """Return all documents in `INDEX_SCHEMA`."""
        tables = [self._part(name) for name in self._writers.names()]
        if not tables:
            return self._initial.read()
        if len(tables) == 1:
            writes = _with_doc_source(tables[0].read())
        else:
            writes = _aggregate_writes(
                reduce(DataFrame.unionByName, (table.changes() for table in tables))
            )
        return (
            upsert_documents(self._initial.read(), writes)
            if self._initial.exists()
            else writes
        )

    def _part(self, name: str) -> UpsertTable:
        """Return one writer's table. Document bodies are derived from their IDs, so they are not stored."""
        schema = "doc_id string, doc_version bigint, indexed_at timestamp"
        aggregates = {"doc_version": F.sum, "indexed_at": F.max}
        return UpsertTable(
            self.spark, self._writers / name, schema, ["doc_id"], aggregates
        )


class ElasticsearchIndex:
    """An index on an Elasticsearch cluster. Requires the Elasticsearch Spark connector on the classpath.

    The cluster manages versions, incrementing them once per micro-batch that writes a given ID.
    """

    def __init__(
        self,
        nodes: str,
        name: str = DEFAULT_INDEX_NAME,
        connector: str = "org.elasticsearch.spark.sql",
    ):
        self.connector = connector
        self.options = {
            "es.nodes": nodes,
            "es.resource": name,
            "es.write.operation": "index",
            "es.mapping.id": "doc_id",
            "es.mapping.exclude": "doc_id",
        }

    def writer(self, name: str) -> BatchSink:
        """Return a sink for the output of `documents`. Writes by ID are idempotent, so `name` is ignored."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            docs = batch_df.select("doc_id", "doc_source.*")
            docs.write.format(self.connector).options(**self.options).mode(
                "append"
            ).save()

        return write_batch


Index = FileBackedIndex | ElasticsearchIndex


def _aggregate_writes(writes: DataFrame) -> DataFrame:
    aggregates = (
        F.sum("doc_version").alias("doc_version"),
        F.max("indexed_at").alias("indexed_at"),
    )
    return _with_doc_source(writes.groupBy("doc_id").agg(*aggregates))


def _with_doc_source(writes: DataFrame) -> DataFrame:
    return writes.select(
        "doc_id",
        document_source("doc_id").alias("doc_source"),
        "doc_version",
        "indexed_at",
    )
