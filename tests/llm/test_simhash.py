"""Test SimHash fingerprints, the trie join and connected components against brute-force references."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from legwork.llm.hamming_trie import find_pairs_within_distance
from legwork.llm.queries import near_copies
from legwork.llm.simhash import drop_near_duplicates, fingerprint, cluster_fingerprints
from tests.llm.support import (
    create_documents_df,
    ascii_lower,
    random_prose,
    sample_and_edge_case_rows,
    tokenize_words,
    write_corpus,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

pytestmark = pytest.mark.side_by_side


def compute_reference_fingerprint(text):
    words = tokenize_words(ascii_lower(text))
    shingles = (
        [" ".join(words[pos : pos + 3]) for pos in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def cluster_by_brute_force(fingerprints, max_distance):
    clusters = []
    for value in set(fingerprints):
        connected = [
            cluster
            for cluster in clusters
            if any((value ^ other).bit_count() <= max_distance for other in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in connected] + [
            frozenset([value]).union(*connected)
        ]
    return set(clusters)


def generate_fingerprint_chains(seed, n_walks, n_steps):
    """Generate fingerprints from random walks that flip one to five bits per step."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1, 2**63, 2**63 - 1}
    for _ in range(n_walks):
        value = rng.getrandbits(64)
        for _ in range(n_steps):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value)
    return sorted(fingerprints)


def test_matches_reference_on_sample_and_edge_case_rows(spark, small_tables, tmp_path):
    long_text = random_prose("copied", 3000)
    rows = sample_and_edge_case_rows(small_tables) + [
        (50, long_text),
        (51, long_text.upper() + " One more."),
    ]
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    expected = []
    for cluster in cluster_by_brute_force([value for _, value in fingerprints], 3):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in cluster
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members]
    assert collect_sorted_rows(
        near_copies(spark, write_corpus(tmp_path, rows))
    ) == sort_rows(expected)
    assert [component for doc_id, _, component in expected if doc_id == 51] == [50]


def test_bit_counts_do_not_overflow_on_long_text():
    text = "a b c " * 70_000
    assert int.from_bytes(
        fingerprint(text.encode(), 3), "little"
    ) == compute_reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_trie_yields_each_matching_pair_within_subtrie_once(max_distance):
    fingerprints = np.array(
        generate_fingerprint_chains(max_distance, 60, 40), np.uint64
    )
    pairs = np.hstack(
        list(
            find_pairs_within_distance(
                fingerprints, np.array([0, 1, 500, len(fingerprints)]), max_distance
            )
        )
    )
    subtrie_ids = np.searchsorted([1, 500], np.arange(len(fingerprints)), "right")
    is_match = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ) & (subtrie_ids[:, None] == subtrie_ids)
    assert sorted(pairs.T.tolist()) == np.argwhere(np.triu(is_match, 1)).tolist()


@pytest.mark.parametrize(("max_distance", "subtrie_leaves"), [(3, 6), (2, 100)])
def test_partitioning_into_subtries_preserves_clusters(
    spark, max_distance, subtrie_leaves
):
    fingerprints = generate_fingerprint_chains(0, 20, 25)
    fingerprints_df = create_df(
        spark,
        "fingerprint bigint",
        zip(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
    )
    clusters_df = cluster_fingerprints(fingerprints_df, max_distance, subtrie_leaves)
    clusters_df = clusters_df.groupBy("label").agg(F.collect_list("fingerprint"))
    actual = {
        frozenset(value % 2**64 for value in members)
        for _, members in clusters_df.collect()
    }
    assert actual == {
        cluster
        for cluster in cluster_by_brute_force(fingerprints, max_distance)
        if len(cluster) > 1
    }


def test_densely_connected_fingerprints_form_one_cluster(spark):
    """Cluster 16,384 fingerprints whose similarity graph has about four million edges."""
    clusters_df = cluster_fingerprints(spark.range(1 << 14).toDF("fingerprint"))
    assert collect_sorted_rows(clusters_df.groupBy("label").count()) == [(0, 1 << 14)]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = random_prose(1, 3000)
    other_text = random_prose(2, 100)
    rows = [
        (2, text),
        (2, text),
        (3, text + " More."),
        (None, text),
        (None, other_text),
        (5, None),
        (6, " "),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, other_text),
        (2, text),
        (5, None),
    ]
