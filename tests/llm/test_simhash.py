"""Tests for SimHash fingerprints and connected components, compared with an all-pairs reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from rulefold.llm import simhash
from rulefold.session import materialize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    split_lowercase_words,
    generate_text,
)
from tests.support import collect_row_counts

ALL_BITS = (1 << 64) - 1
ROWS = [
    (n, generate_text(n % 5, 1500) + f" edit {n // 10}") for n in range(40)
] + EDGE_CASE_ROWS


def reference_simhash(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    components = []
    for fp in set(fingerprints):
        adjacent = [
            c
            for c in components
            if any((fp ^ member).bit_count() <= max_distance for member in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            frozenset([fp]).union(*adjacent)
        ]
    return components


@pytest.fixture(scope="module")
def expected():
    """Return (doc_id, fingerprint, minimum doc_id in the connected component) for each row."""
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    min_id_by_fingerprint = {}
    for component in reference_components([fp for _, fp in fingerprints], 4):
        ids = [
            doc_id
            for doc_id, fp in fingerprints
            if fp in component and doc_id is not None
        ]
        min_id_by_fingerprint |= dict.fromkeys(component, min(ids, default=None))
    return [(doc_id, fp, min_id_by_fingerprint[fp]) for doc_id, fp in fingerprints]


def test_near_duplicate_groups_match_reference(spark, expected):
    actual = simhash.find_near_duplicate_groups(documents(spark, ROWS)).collect()
    assert Counter(
        (doc_id, fp & ALL_BITS, min_id) for doc_id, fp, min_id in actual
    ) == Counter(expected)
    assert (
        len({fp for _, fp, _ in expected})
        > len({min_id for *_, min_id in expected}) + 1
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_deduplication_keeps_one_row_per_group(request, session, expected):
    docs_df = documents(request.getfixturevalue(session), ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, min_id in set(expected) if doc_id == min_id
    )


@pytest.mark.parametrize(
    "distance, bucket_variants", [(4, 10**6), (4, 30_000), (3, 10**6)]
)
def test_components_match_reference_for_chains_and_dense_clusters(
    strained_spark, distance, bucket_variants
):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [
        flip_random_bits(ALL_BITS, rng.randint(1, 6)) for _ in range(250)
    ] + [0]
    for _ in range(120):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], distance + (rng.random() < 0.05))
        )
    table = pa.table(
        {"fingerprint": pa.array(set(fingerprints), pa.uint64()).view(pa.int64())}
    )
    fingerprints_df = materialize(strained_spark.createDataFrame(table))
    actual_components = {}
    components_df = simhash.find_fingerprint_components(
        fingerprints_df, distance, bucket_variants
    )
    for fp, component_id in components_df.collect():
        actual_components.setdefault(component_id, []).append(fp & ALL_BITS)
    expected_components = [
        c for c in reference_components(fingerprints, distance) if len(c) > 1
    ]
    assert sorted(map(sorted, actual_components.values())) == sorted(
        map(sorted, expected_components)
    )


def test_empty_table(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
