"""Detect benchmark contamination in training documents.

Documents and benchmark items are fingerprinted by winnowing and joined on fingerprint. Each hit is then
expanded to its candidate windows, which are verified word for word against the benchmark windows.

The benchmark can be any size. Only a size-capped Bloom filter of its fingerprints is broadcast, which keeps
uncontaminated text out of the shuffle. The join removes the filter's false positives. A window shared by many
items, such as part of a prompt template, is deduplicated to a single row before the join.

A word is a run of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. The benchmark
has `item_id` and `text` columns. An item shorter than the window size forms a single window, and an item with
no words matches nothing. Rows with the same id are treated as one item. Rows with a null id contribute to
`hit_words` but not to `item_ids`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.llm.documents import document_key, unique_column_name
from rillwork.llm.shared import SharedValue
from rillwork.llm.winnowing import EXCERPTS_SCHEMA, Winnower
from rillwork.llm.words import iter_text_chunks
from rillwork.operators.basics import compact_for_write, join_skew_aware
from rillwork.scratch import materialize, materialize_with_metrics

DEFAULT_WINNOWER = Winnower()
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Caps the filter at 32 MB of 64-bit cells, enough for about 20 million fingerprints. More only add false positives.
MAX_FILTER_CELLS = 2**22

_PROBE_SHIFTS = (46, 52, 58)
_WINDOW_KEYS = ["window", "length"]


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, winnower: Winnower = DEFAULT_WINNOWER
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` and `item_ids` for each input row.

    `hit_words` holds the zero-based positions of the words covered by any matching benchmark window.
    Both arrays are sorted and may be empty.
    """
    scanned, candidates, windows = _find_candidates(docs, benchmark, winnower)
    joined = join_skew_aware(
        scanned.select("key", "n_words"),
        _compute_overlaps(candidates, windows),
        ["key"],
        "left",
    )
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return joined.select(F.col("key.id").alias("doc_id"), "n_words", *array_cols)


def keep_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, winnower: Winnower = DEFAULT_WINNOWER
) -> DataFrame:
    """Drop the rows that contain any benchmark window and return the rest unchanged."""
    key_col = unique_column_name(docs, "_key")
    _, candidates, windows = _find_candidates(docs, benchmark, winnower)
    matches = join_skew_aware(
        candidates, windows.select(_WINDOW_KEYS).distinct(), _WINDOW_KEYS, "left_semi"
    )
    # Materialize the keys so the planner knows their size and can broadcast a small set instead of shuffling the text.
    contaminated_keys = materialize(
        compact_for_write(matches.select(F.col("key").alias(key_col)).distinct()),
        "contaminated",
    )
    return join_skew_aware(
        docs.withColumn(key_col, document_key()),
        contaminated_keys,
        [key_col],
        "left_anti",
    ).drop(key_col)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. The low bits of a hash select a cell, and the high bits select three bits within it."""

    cells: np.ndarray

    @staticmethod
    def of(df: DataFrame, count: int) -> BloomFilter:
        """Build a filter from the `fingerprint` column, sized for up to `count` values. Only non-zero cells are collected."""
        cells = np.zeros(
            min(2 ** (16 * count).bit_length(), MAX_FILTER_CELLS), np.int64
        )
        probes = (
            f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
            for shift in _PROBE_SHIFTS
        )
        cell_index = F.col("fingerprint").bitwiseAND(len(cells) - 1).alias("cell")
        nonzero_cells = (
            df.groupBy(cell_index)
            .agg(F.bit_or(F.expr(" | ".join(probes))).alias("bits"))
            .toArrow()
        )
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return BloomFilter(cells.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.cells[(hashes & len(self.cells) - 1).view(np.int64)]
        return np.logical_and.reduce(
            [cells >> (hashes >> shift & 63) & 1 == 1 for shift in _PROBE_SHIFTS]
        )


def _find_candidates(
    docs: DataFrame, benchmark: DataFrame, winnower: Winnower
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the scanned documents (with `key` and `n_words`), their candidate windows, and the benchmark windows."""
    metric_exprs = {"windows": F.count("*"), "lengths": F.collect_set("length")}
    windows, metrics = materialize_with_metrics(
        _build_item_windows(benchmark, winnower), "benchmark-windows", **metric_exprs
    )
    bloom_filter = BloomFilter.of(windows, metrics["windows"])
    scanned = materialize(
        _scan_documents(docs, winnower, bloom_filter, sorted(metrics["lengths"])),
        "document-fingerprints",
    )

    # A fingerprint has few distinct offsets within a window, however many items share it, so join fan-out is bounded.
    window_offsets = windows.select(
        "fingerprint", F.col("before").alias("back"), "length"
    ).distinct()
    hits = join_skew_aware(
        scanned.select("key", F.inline("excerpts")), window_offsets, ["fingerprint"]
    )
    return scanned, _expand_hits_to_windows(hits), windows


def _compute_overlaps(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return `hit_words` and `item_ids` for each `key` with a candidate that matches a benchmark window."""
    window_sets, set_members = _build_item_sets(windows)
    matches = join_skew_aware(candidates, window_sets, _WINDOW_KEYS)
    word_positions = F.flatten(
        F.transform(
            "starts", lambda start: F.sequence(start, start + F.col("length") - 1)
        )
    )
    overlaps = matches.groupBy("key").agg(
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_set(F.array_distinct(word_positions))))
        ).alias("hit_words"),
        F.collect_set("item_set").alias("item_sets"),
    )
    overlaps = materialize(overlaps, "overlaps")
    matched_items = join_skew_aware(
        overlaps.select("key", F.explode("item_sets").alias("item_set")),
        set_members,
        ["item_set"],
    )
    item_ids = matched_items.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return overlaps.select("key", "hit_words").join(item_ids, "key")


def _build_item_sets(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build two lookup tables: distinct window to `item_set`, and `item_set` to `item_id`.

    `item_set` is a 128-bit digest of the items that contain the window. All windows of a shared passage have
    the same set, so a document is joined to those items once rather than once per window.
    """
    window_items = windows.select(*_WINDOW_KEYS, "item_id").distinct()
    digest_halves = (
        F.bit_xor(F.xxhash64(F.lit(half), "item_id")).alias(half)
        for half in ("high", "low")
    )
    window_sets = materialize(
        window_items.groupBy(_WINDOW_KEYS).agg(
            F.struct(*digest_halves).alias("item_set")
        ),
        "item-sets",
    )
    return (
        window_sets,
        join_skew_aware(window_items, window_sets, _WINDOW_KEYS)
        .select("item_set", "item_id")
        .distinct(),
    )


def _build_item_windows(benchmark: DataFrame, winnower: Winnower) -> DataFrame:
    """Return one row per item window: `window` text, `length`, `fingerprint` and the fingerprint's word offset (`before`)."""

    @F.arrow_udf(EXCERPTS_SCHEMA)
    def extract_windows(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(map(winnower.windows, iter_text_chunks(texts)))

    words = F.split("words", SEPARATOR_PATTERN)
    windows = benchmark.select("item_id", F.inline(extract_windows("text")))
    return windows.withColumns(
        {"window": F.array_join(words, " "), "length": F.size(words)}
    ).drop("position", "words")


def _scan_documents(
    docs: DataFrame,
    winnower: Winnower,
    bloom_filter: BloomFilter,
    window_lengths: Sequence[int],
) -> DataFrame:
    shared_filter = SharedValue(docs.sparkSession, bloom_filter)

    @F.arrow_udf(f"n_words bigint, excerpts {EXCERPTS_SCHEMA}")
    def winnow(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts)
        return pa.concat_arrays(
            winnower.fingerprints(chunk, window_lengths, shared_filter.value.may_hold)
            for chunk in chunks
        )

    return docs.select(
        document_key().alias("key"), winnow("text").alias("scan")
    ).select("key", "scan.*")


def _expand_hits_to_windows(hits: DataFrame) -> DataFrame:
    """Expand each hit to the `window` of `length` words starting `back` words earlier, and collect its `starts` per document."""
    window_words = F.slice(
        F.split("words", SEPARATOR_PATTERN),
        F.col("before") - F.col("back") + 1,
        F.col("length"),
    )
    return (
        hits.where(F.col("back") <= F.col("before"))
        .groupBy("key", F.array_join(window_words, " ").alias("window"), "length")
        .agg(F.collect_set(F.col("position") - F.col("back")).alias("starts"))
    )
