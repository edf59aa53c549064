"""Tests for SimHash fingerprints, bit-sliced search and connected components against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hourvane.llm.bit_slices import find_pairs_within_radius
from hourvane.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicates,
)
from tests.llm.corpora import (
    make_corpus,
    id_order,
    make_edge_case_rows,
    generate_prose,
    words_of,
)
from tests.tables import row_multiset

ROWS = (
    make_edge_case_rows()
    + [(100 + n, generate_prose(1, 900 + 4 * n)) for n in range(30)]
    + [(99, "TWO\tWords")]
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.lower() for word in words_of(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close(fingerprints: list[int], radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def generate_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(set(fingerprints)) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return list(dict.fromkeys(fingerprints))


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in ROWS]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = reference_components(fingerprints, close(fingerprints, 3))
    assert max(map(len, components.values())) > 5
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (i for i, v in doc_fingerprints if v in components[fingerprint]),
                key=id_order,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_search_matches_brute_force_per_bucket(radius):
    fingerprints = generate_clustered_fingerprints(330)
    bucket_sizes = np.array([1, 63, 64, 2, 130, 70])
    buckets = np.split(np.array(fingerprints, np.uint64), np.cumsum(bucket_sizes))
    batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), bucket_sizes, radius
    )
    actual_pairs = [
        (fingerprints[i], fingerprints[j]) for batch in batches for i, j in zip(*batch)
    ]
    assert sorted(actual_pairs) == sorted(
        p for bucket in buckets for p in close(bucket.tolist(), radius)
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = [
        fingerprint - 2**63 for fingerprint in generate_clustered_fingerprints(300)
    ]
    nodes_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "node long"
    )
    edges = find_hamming_edges(nodes_df, 3, bucket_size=24).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close(fingerprints, 3)
    )


def test_fingerprints_and_components_match_brute_force(spark, expected):
    assert row_multiset(near_duplicates(make_corpus(spark, ROWS))) == Counter(expected)


@pytest.mark.parametrize("max_filter_words", [1, 1000])
def test_deduplication_keeps_one_full_row_per_component(
    spark, expected, max_filter_words
):
    docs = make_corpus(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs, max_filter_words=max_filter_words)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        row[:1] for row in set(expected) if row[0] == row[2]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_corpus(spark, [])).collect() == []
