import zlib
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.llm.plans import shard_manifest
from rillwork.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm import corpus

pytestmark = pytest.mark.side_by_side


def assert_balanced_and_contiguous(rows, num_shards):
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(position, num_shards) for position in range(len(rows))
    ]


def test_permutation_is_bijective_and_round_trips_at_any_size(spark):
    def round_trip(size):
        permutation = FeistelPermutation(size, seed=size)
        permuted_df = spark.range(size, numPartitions=1).withColumn(
            "there", permutation.forward(F.col("id"))
        )
        return permuted_df.select(
            F.lit(size).alias("size"),
            "*",
            permutation.backward(F.col("there")).alias("back"),
        )

    sizes = [1, 2, 3, 5, 7, 16, 17, 31, 1025]
    rows = reduce(DataFrame.union, map(round_trip, sizes)).collect()
    assert sorted((row.size, row.there) for row in rows) == [
        (size, n) for size in sizes for n in range(size)
    ]
    assert all(row.back == row.id for row in rows)


def test_permutation_scales_to_a_trillion_rows_without_lookup_table(spark):
    permutation = FeistelPermutation(10**12 + 1)
    permuted_df = spark.range(10**12 - 99, 10**12 + 1).withColumn(
        "there", permutation.forward(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.backward(F.col("there"))
    ).collect()
    assert all(0 <= row.there <= 10**12 and row.back == row.id for row in rows)


def test_shard_assignment_depends_on_seed_but_not_partitioning_or_task_retries(spark):
    docs_df = corpus.frame(spark, [(3 * n, "same") for n in range(2000)])
    runs = [
        (docs_df, 1),
        (corpus.fail_first_attempt(docs_df.repartition(5)), 1),
        (docs_df, 2),
    ]
    baseline, retried, reseeded = (
        sorted(assign_shards(df, 7, seed).collect()) for df, seed in runs
    )
    assert baseline == retried and [row.row_number for row in baseline] == list(
        range(2000)
    )
    correlations = np.corrcoef(
        [range(2000), [row.slot for row in baseline], [row.slot for row in reseeded]]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.1


@pytest.mark.parametrize(
    "docs", [corpus.edge_case_docs() + [(1, "heap")] * 500, []], ids=["odd", "empty"]
)
def test_assigns_unique_shard_slot_to_every_row(spark, docs):
    docs_df = corpus.with_clashing_columns(corpus.frame(spark, docs)).withColumn(
        "shard", F.lit("replaced")
    )
    sharded = assign_shards(docs_df, 4).collect()
    corpus.assert_same_rows([row[:2] for row in sharded], docs)
    corpus.assert_clashing_columns_preserved(sharded)
    assert_balanced_and_contiguous(sharded, 4)


def test_shard_manifest_lists_every_document_and_is_written_in_slot_order(
    spark, recorded, tmp_path
):
    manifest_df = shard_manifest(spark, recorded)
    docs = corpus.read_rows(recorded, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in docs
    ]
    corpus.assert_same_rows([row[:4] for row in manifest_df.collect()], expected)
    corpus.assert_runs_in_the_jvm(manifest_df)
    assert_balanced_and_contiguous(manifest_df.collect(), 16)

    write_shards(manifest_df, tmp_path / "shards")
    for shard in range(16):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(docs[shard::16])))
