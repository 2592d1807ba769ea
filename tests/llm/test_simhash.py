import random

import numpy as np
import pytest
import xxhash

from rillwork.llm.pigeonring import (
    ALL_BITS_MASK,
    build_chains,
    find_close_pairs,
    find_hamming_edges,
    split_bits,
)
from rillwork.llm.plans import near_duplicate_groups
from rillwork.llm.simhash import SimHash
from tests.llm import corpus

side_by_side = pytest.mark.side_by_side


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def all_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def brute_force_simhash_clusters(docs):
    rows = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    fingerprints = {value for _, value in rows}
    components = connected_components(fingerprints, all_close_pairs(fingerprints, 4))

    def get_min_doc_id(component):
        return min(
            (
                doc_id
                for doc_id, value in rows
                if doc_id is not None and value in component
            ),
            default=None,
        )

    return [
        (doc_id, value, get_min_doc_id(components[value])) for doc_id, value in rows
    ]


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_every_close_pair_passes_chain_filter_from_some_matching_segment():
    rng = random.Random(1)
    segments = split_bits(ALL_BITS_MASK, 5)
    for distance in rng.choices(range(8), k=3000):
        pair = np.array([0, flip_random_bits(rng, 0, distance)], np.uint64)
        matching_segments = (
            start
            for start, segment in enumerate(segments)
            if not int(pair[1]) & segment
        )
        assert any(
            len(find_close_pairs(pair, build_chains(start, segments, 4), 4)[0])
            for start in matching_segments
        ) == (distance <= 4)


def test_pair_pruned_by_chain_threshold_is_found_in_another_bucket():
    segments = split_bits(ALL_BITS_MASK, 5)
    pair = np.array([0, 0b11 << 13], np.uint64)
    assert [
        len(find_close_pairs(pair, build_chains(start, segments, 4), 4)[0])
        for start in (0, 2)
    ] == [0, 1]


@side_by_side
@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(4, 2048), (4, 60), (0, 2), (2, 100), (7, 2048)]
)
def test_hamming_edge_components_match_brute_force_even_with_split_buckets(
    spark, max_distance, max_bucket
):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(
            flip_random_bits(
                rng, chain[-1], rng.choice([max_distance] * 9 + [max_distance + 1])
            )
        )
    fingerprints = {
        *chain,
        *(flip_random_bits(rng, centre, rng.randrange(2, 8)) for _ in range(300)),
    }
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    signed_edges = find_hamming_edges(
        spark.createDataFrame(signed_rows, "fingerprint bigint"),
        max_distance,
        max_bucket,
    ).collect()
    edges = [(a & ALL_BITS_MASK, b & ALL_BITS_MASK) for a, b in signed_edges]
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, all_close_pairs(fingerprints, max_distance)
    )


@side_by_side
def test_matches_brute_force_on_near_duplicates_and_edge_cases_with_task_retries(spark):
    near_duplicates = [
        (
            n,
            f"{corpus.generate_text(n % 3, 400).upper()}\t{corpus.generate_text(('tail', n), n // 4)}",
        )
        for n in range(90)
    ]
    docs = [
        *corpus.edge_case_docs(),
        *near_duplicates,
        (100, "a " * 70_000),
        (101, "a a a a"),
    ]
    clusters = (
        SimHash()
        .groups(
            corpus.with_clashing_columns(
                corpus.fail_first_attempt(corpus.frame(spark, docs))
            )
        )
        .collect()
    )
    corpus.assert_same_rows(
        [
            (doc_id, value & ALL_BITS_MASK, component_id)
            for doc_id, value, component_id in clusters
        ],
        brute_force_simhash_clusters(docs),
    )


@side_by_side
def test_keeps_exactly_one_row_per_cluster(spark):
    docs_df = corpus.with_clashing_columns(corpus.frame(spark, corpus.edge_case_docs()))
    deduplicated_df = SimHash().keep_first(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    corpus.assert_same_rows(
        [row.doc_id for row in rows], [-3, -4, -5, -6, -7, -8, -8, None, 2**63 - 1]
    )
    corpus.assert_clashing_columns_preserved(rows)


@side_by_side
def test_text_column_is_shuffled_once_without_broadcast_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        corpus.count_shuffles_with_column(
            SimHash().keep_first(corpus.frame(spark, corpus.edge_case_docs())), "text"
        )
        == 1
    )


def test_rejects_empty_shingles_to_avoid_matching_all_documents():
    with pytest.raises(ValueError, match="at least one word"):
        SimHash(shingle_words=0)


@side_by_side
def test_handles_empty_input(spark):
    assert SimHash().groups(corpus.frame(spark, [])).collect() == []


@side_by_side
def test_near_duplicate_plan_matches_brute_force(spark, recorded):
    expected = brute_force_simhash_clusters(
        corpus.read_rows(recorded, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    corpus.assert_same_rows(
        near_duplicate_groups(spark, recorded).collect(), expected_hex
    )
