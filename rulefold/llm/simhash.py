"""Near-duplicate detection with SimHash and a meet-in-the-middle Hamming distance search.

Two fingerprints differ in at most d bits only if some variant lies within d/2 bits (rounded up) of
both. Each distinct fingerprint therefore emits all variants within that radius, and variants that
collide after the shuffle give the edges of a similarity graph. This finds every connection without
enumerating all pairs in a group.

At a distance of 4, a fingerprint has 2,081 variants. They are bucketed by their low bits, and a
fingerprint's variants in one bucket are shuffled as a single row that the receiving task expands.
Oversized buckets are repeatedly split on eight more bits, which also handles the skew caused by
dense clusters of near-duplicates.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, count
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.functions.text import quoted
from rulefold.llm.batches import (
    HASH_SEED,
    hash_columns,
    release_unused_memory,
    split_words,
    is_run_start,
    iter_text_chunks,
)
from rulefold.llm.bloom import anti_join_keys
from rulefold.llm.corpus import (
    select_id_and_text,
    materialize_step,
    clean_text_column,
    get_unique_column_name,
)
from rulefold.llm.crowds import join_skewed
from rulefold.operators.relational import broadcast_if_small, union_all
from rulefold.session import release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET_VARIANTS = 4_000_000

_BITS = 64
_BITS_PER_SPLIT = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Each connected component is identified by its smallest id. Text is split on ASCII whitespace,
    and only A to Z are lowercased. A text shorter than a shingle counts as one shingle; null or
    empty text has fingerprint 0 and is matched like any other. A bit that is set in exactly half
    of the shingle hashes is 0. Duplicate rows are kept, null ids are skipped when choosing the
    component id, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize_step(
        _add_fingerprints(select_id_and_text(docs), shingle_words)
    )
    component_ranks = _rank_components(fingerprints, F.col("doc_id"), max_distance)
    return join_skewed(
        fingerprints,
        component_ranks,
        component_ranks.select("fingerprint", "rows"),
        "inner",
    ).select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, nulls last, with a row hash as the tie-breaker.
    If the keys to drop are too large to broadcast, only rows that pass their Bloom filter are
    shuffled.
    """
    string_columns = [F.col(quoted(column)).cast("string") for column in docs.columns]
    rank = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc_id"),
        F.xxhash64(*string_columns, *map(F.isnull, string_columns)).alias("content"),
    )
    ranked = docs.select(rank.alias("rank"), clean_text_column().alias("text"))
    fingerprints = materialize_step(_add_fingerprints(ranked, shingle_words))
    component_ranks = _rank_components(fingerprints, F.col("rank"), max_distance)
    canonical_ranks = component_ranks.where("own = first").selectExpr(
        "first AS rank", "true AS kept"
    )
    rank_counts = (
        fingerprints.groupBy("rank").count().join(canonical_ranks, "rank", "left")
    )
    duplicate_ranks = materialize_step(rank_counts.where("kept IS NULL OR count > 1"))
    release(fingerprints, component_ranks)

    join_key = get_unique_column_name(docs, "rank")
    keyed_docs = docs.withColumn(join_key, rank)
    duplicate_ranks = duplicate_ranks.withColumnRenamed("rank", join_key)
    unique_docs = anti_join_keys(
        keyed_docs, duplicate_ranks.select(join_key, "count")
    ).drop(join_key)
    if (tied_ranks := duplicate_ranks.where("kept").select(join_key)).isEmpty():
        return unique_docs
    exact_duplicates = keyed_docs.join(
        broadcast_if_small(tied_ranks), join_key, "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates([join_key]).drop(join_key))


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_variants: int = MAX_BUCKET_VARIANTS,
) -> DataFrame:
    """Return the connected component ``label`` of each fingerprint that has a near-duplicate.

    ``fingerprints`` must be distinct and materialized. ``max_bucket_variants`` limits how many
    variants a task holds in memory at once and does not affect the result.
    """

    def find_edges(key: tuple, bucket: pa.Table) -> pa.Table:
        edges = _find_bucket_edges(bucket, key[0].as_py(), max_distance)
        release_unused_memory()
        return edges

    buckets = union_all(
        _generate_variant_buckets(
            fingerprints, _search_radius(max_distance), max_bucket_variants
        )
    )
    edges = buckets.groupBy("bits", "bucket").applyInArrow(
        find_edges, "source bigint, target bigint"
    )
    return _contract_components(materialize_step(edges.distinct()))


def _rank_components(
    fingerprints: DataFrame, rank: Column, max_distance: int
) -> DataFrame:
    """Compute the minimum rank of each ``fingerprint`` (``own``) and of its component (``first``).

    ``rows`` is the number of rows with that fingerprint.
    """
    min_rank = F.min(rank).alias("own")
    row_count = F.count("*").alias("rows")
    stats = materialize_step(
        fingerprints.groupBy("fingerprint").agg(min_rank, row_count)
    )
    labels = find_fingerprint_components(stats.select("fingerprint"), max_distance)
    label_ranks = materialize_step(
        stats.join(labels, "fingerprint").groupBy("label").agg(F.min("own"))
    )
    component_ranks = labels.join(label_ranks.toDF("label", "first"), "label")
    return materialize_step(
        stats.join(component_ranks, "fingerprint", "left").select(
            "fingerprint", "rows", "own", F.coalesce("first", "own").alias("first")
        )
    )


def _add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with its SimHash ``fingerprint``."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            fingerprints = pa.array(_simhash(chunk["text"], shingle_words))
            yield chunk.drop_columns("text").append_column("fingerprint", fingerprints)

    output_template = docs.drop("text").withColumn(
        "fingerprint", F.lit(None).cast("bigint")
    )
    return docs.mapInArrow(fingerprint_batches, output_template.schema)


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = split_words(pc.ascii_lower(texts))
    word_list = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary()))
    joined = pc.binary_join(word_list, b" ")[0].as_py()
    offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy() + 1))

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    skipped_words = np.cumsum(word_counts - shingle_counts) - (
        word_counts - shingle_counts
    )
    shingle_starts = np.arange(len(text_indices)) + skipped_words[text_indices]
    shingle_ends = shingle_starts + np.minimum(word_counts, shingle_words)[text_indices]
    spans = zip(offsets[shingle_starts].tolist(), (offsets[shingle_ends] - 1).tolist())
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[start:end], HASH_SEED) for start, end in spans),
        np.uint64,
    )

    # A histogram of each byte's values gives the counts for all eight of its bits at once.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()


def _generate_variant_buckets(
    fingerprints: DataFrame, radius: int, max_variants: int
) -> Iterator[DataFrame]:
    """Yield a DataFrame of bucketed variants for each split level.

    Each row represents all variants of a fingerprint whose low ``bits`` match ``bucket``.
    ``variant`` is the one with no higher bits flipped.
    """
    remaining_flips = f"{radius} - bit_count(fingerprint ^ variant)"
    pending = fingerprints.selectExpr("fingerprint", "fingerprint AS variant")
    for bits in range(_BITS_PER_SPLIT, _BITS + 1, _BITS_PER_SPLIT):
        flip_masks = [
            _generate_flip_masks(bits - _BITS_PER_SPLIT, bits, max_flips).tolist()
            for max_flips in range(radius + 1)
        ]
        bucketed = pending.withColumn(
            "flip", F.explode(F.lit(flip_masks)[F.expr(remaining_flips)])
        ).selectExpr(
            "fingerprint",
            "variant ^ flip AS variant",
            f"{bits} AS bits",
            f"shiftleft(variant ^ flip, {_BITS - bits}) AS bucket",
        )
        variant_counts = [
            sum(comb(_BITS - bits, n) for n in range(max_flips + 1))
            for max_flips in range(radius + 1)
        ]
        bucket_sizes = bucketed.groupBy("bucket").agg(
            F.sum(F.lit(variant_counts)[F.expr(remaining_flips)]).alias("variants")
        )
        oversized = materialize_step(
            bucket_sizes.where(F.col("variants") > max_variants).select("bucket")
        )
        if bits == _BITS or oversized.isEmpty():
            yield bucketed
            return
        oversized = broadcast_if_small(oversized)
        yield bucketed.join(oversized, "bucket", "left_anti")
        pending = materialize_step(
            bucketed.join(oversized, "bucket", "left_semi").select(
                "fingerprint", "variant"
            )
        )


def _find_bucket_edges(bucket: pa.Table, bits: int, max_distance: int) -> pa.Table:
    """Expand a bucket's variants and return edges that connect fingerprints sharing a variant.

    Colliding fingerprints are compared only with the one nearest to the variant. This preserves
    connectivity: any two within ``max_distance`` share a variant whose nearest fingerprint is
    within ``max_distance`` of both.
    """
    fingerprints = bucket["fingerprint"].to_numpy()
    base_variants = bucket["variant"].to_numpy()
    remaining_flips = _search_radius(max_distance) - _hamming_distance(
        fingerprints, base_variants
    )
    flip_masks = [
        _generate_flip_masks(bits, _BITS, max_flips)
        for max_flips in range(remaining_flips.max() + 1)
    ]
    ends = np.cumsum(np.take([len(masks) for masks in flip_masks], remaining_flips))
    variants = np.repeat(base_variants, np.diff(ends, prepend=0))
    for row in np.flatnonzero(remaining_flips).tolist():
        variants[
            ends[row] - len(flip_masks[remaining_flips[row]]) : ends[row]
        ] ^= flip_masks[remaining_flips[row]]

    sorted_variants = np.sort(variants)
    collisions = np.flatnonzero(
        pd.Series(variants).isin(sorted_variants[~is_run_start(sorted_variants)])
    )
    candidates = fingerprints[np.searchsorted(ends, collisions, "right")]
    variants = variants[collisions]
    order = np.lexsort((candidates, _hamming_distance(candidates, variants), variants))
    candidates = candidates[order]
    is_nearest = is_run_start(variants[order])
    nearest = candidates[is_nearest][np.cumsum(is_nearest) - 1]
    is_match = ~is_nearest & (_hamming_distance(candidates, nearest) <= max_distance)
    nodes, roots = _find_local_roots(candidates[is_match], nearest[is_match], seed=0)
    return pa.table({"source": nodes[nodes != roots], "target": roots[nodes != roots]})


def _contract_components(edges: DataFrame) -> DataFrame:
    """Label connected components by repeatedly contracting the edges within each batch.

    Each iteration ranks the nodes by a new hash, so even a long chain shrinks by a constant factor.
    """
    labels = edges.selectExpr("source AS fingerprint", "target AS label").limit(0)
    for seed in count(1):
        if edges.isEmpty():
            return labels

        def find_candidate_roots(batches: Iterable[pa.RecordBatch], seed: int = seed):
            for batch in batches:
                nodes, roots = _find_local_roots(
                    *(column.to_numpy() for column in batch.columns), seed
                )
                ranks = hash_columns([roots], seed)
                yield pa.record_batch({"node": nodes, "root": roots, "rank": ranks})

        node_roots = materialize_step(
            edges.hint("rebalance")
            .mapInArrow(find_candidate_roots, "node bigint, root bigint, rank bigint")
            .groupBy("node")
            .agg(F.min_by("root", "rank").alias("root"))
        )
        updated_labels = labels.join(node_roots.toDF("label", "root"), "label", "left")
        updated_labels = updated_labels.select(
            "fingerprint", F.coalesce("root", "label").alias("label")
        )
        remaining_edges = (
            edges.join(node_roots.toDF("source", "a"), "source")
            .join(node_roots.toDF("target", "b"), "target")
            .where("a != b")
            .selectExpr("least(a, b) AS source", "greatest(a, b) AS target")
        )
        stale_dfs = (labels, edges, node_roots)
        labels = materialize_step(updated_labels.union(node_roots).distinct())
        edges = materialize_step(remaining_edges.distinct())
        release(*stale_dfs)


def _find_local_roots(
    sources: np.ndarray, targets: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the lowest-ranked node in each one's component."""
    nodes = pd.unique(np.concatenate([sources, targets]))
    nodes = nodes[np.argsort(hash_columns([nodes], seed))]
    endpoints = np.array(
        [pd.Index(nodes).get_indexer(side) for side in (sources, targets)]
    )
    parents = np.arange(len(nodes))
    while (endpoints := parents[endpoints[:, endpoints[0] != endpoints[1]]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
    return nodes, nodes[parents]


def _generate_flip_masks(low: int, high: int, max_flips: int) -> np.ndarray:
    """Return all bitmasks with at most ``max_flips`` bits set in positions ``[low, high)``."""
    bits = [1 << position for position in range(low, high)]
    masks = [
        sum(subset)
        for size in range(max_flips + 1)
        for subset in combinations(bits, size)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _search_radius(distance: int) -> int:
    return (distance + 1) // 2
