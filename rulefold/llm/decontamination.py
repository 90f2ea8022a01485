"""Detect benchmark contamination in training documents, including edited or reworded items.

1. Count the benchmark's words across the corpus. An item's *seeds* are its n-grams that are too
   rare to occur by chance. Rarity is estimated from word frequencies rather than the n-gram's own
   count, so an item that has leaked many times keeps its seeds.
2. Join the n-grams of all documents to the seeds. A size-bounded Bloom filter prunes nearly all
   other n-grams before the join, so the benchmark is never assumed to be small.
3. Align the passage around each hit with its item using Smith-Waterman, once per distinct text.

Words are case-insensitive runs of letters and digits. A copy with no intact seed is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefold.llm.batches import (
    hash_columns,
    hash_distinct,
    normalize_texts,
    hash_normalized_words,
    split_words,
    iter_text_chunks,
)
from rulefold.llm.bloom import (
    build_bloom_filter,
    build_bloom_predicate,
    might_contain,
    anti_join_keys,
)
from rulefold.llm.corpus import (
    select_id_and_text,
    materialize_step,
    text_key,
    clean_text_column,
    get_unique_column_name,
)
from rulefold.operators.relational import (
    broadcast_if_small,
    fits_broadcast,
    with_group_aggregates,
)

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

_START_BITS = 32


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for selecting seeds and accepting matches.

    Attributes:
        seed_words: Seed length in words. Shorter items could occur by chance and never match.
        seed_bits: An n-gram is rare if its probability by chance is at most ``2 ** -seed_bits``.
        seed_items: An n-gram shared by more items than this is boilerplate, not rare. Regardless of
            both thresholds, the rarer half of an item's n-grams are seeds, so it always has some.
        similarity: The fraction of the item's perfect score that a passage needs to match.
        min_words, sure_words: Lower and upper bounds on the required score, measured in matching
            words. A perfect alignment is accepted even if it is shorter than ``min_words``.
    """

    seed_words: int = 3
    seed_bits: float = 24.0
    seed_items: int = 10
    similarity: float = 0.5
    min_words: int = 7
    sure_words: int = 13


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return the best alignment for each matching pair of ``doc_id`` and ``item_id``.

    ``score`` is the alignment score and ``similarity`` its fraction of a perfect score. The match
    spans the document's words from ``start_word`` up to ``end_word``; ties go to the earliest.

    Null and empty texts never match, duplicate rows count once, null ids are reported as null,
    other columns are ignored, and the result is empty if either input is empty.
    """
    return _find_matches(select_id_and_text(docs), benchmark, criteria).drop("text_key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged and including duplicates.

    If the contaminated keys are too large to broadcast, only Bloom filter hits are shuffled.
    """
    key_col = get_unique_column_name(docs, "text_key")
    matches = _find_matches(select_id_and_text(docs), benchmark, criteria)
    match_counts = materialize_step(
        matches.groupBy(F.col("text_key").alias(key_col)).count()
    )
    return anti_join_keys(docs.withColumn(key_col, text_key()), match_counts).drop(
        key_col
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end in ``passage``."""
    # Each cell packs its score into the high bits and its alignment start into the low bits.
    score_unit = 1 << _START_BITS
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * GAP * score_unit
    row, best = initial_row, initial_row
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_unit, MISMATCH * score_unit
        )
        row = np.maximum(row + GAP * score_unit, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int(np.argmax(best >> _START_BITS))
    return *divmod(int(best[end]), score_unit), end


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    texts = texts.select("doc_id", text_key(), "text")
    item_ids = benchmark.select(
        "item_id", text_key().alias("item"), clean_text_column().alias("text")
    )
    items = _add_word_hashes(
        item_ids.drop("item_id").dropDuplicates(["item"]), criteria.seed_words
    )
    items = materialize_step(items.withColumnRenamed("words", "item_words"))

    seeds = materialize_step(_select_rare_seeds(items, texts, criteria))
    search_radius = F.col("reach")
    passages = materialize_step(
        _find_candidate_hits(
            texts, build_bloom_filter(seeds.select("seed")), criteria.seed_words
        )
        .join(broadcast_if_small(seeds), "seed")
        .groupBy(
            "doc_id", "text_key", "item", F.expr("position div reach").alias("stretch")
        )
        .agg(
            F.greatest(F.min(F.col("position") - search_radius), F.lit(0)).alias(
                "first"
            ),
            F.max(F.col("position") + search_radius).alias("after"),
        )
    )
    candidate_texts = _get_candidate_texts(
        texts, materialize_step(passages.select("text_key").distinct())
    )
    pairs = (
        passages.select("text_key", "item", "first", "after")
        .distinct()
        .join(_add_word_hashes(candidate_texts, criteria.seed_words), "text_key")
        .selectExpr(
            "text_key",
            "item",
            "first",
            "slice(words, first + 1, after - first) AS words",
        )
        .join(items.drop("ngrams"), "item")
    )
    best_alignments = (
        _align_pairs(pairs.hint("rebalance"))
        .where(F.col("score") >= _required_score(criteria))
        .groupBy("text_key", "item")
        .agg(
            F.expr("min(struct(-score, end_word, start_word, score, perfect)) AS best")
        )
    )
    return (
        passages.select("doc_id", "text_key", "item")
        .distinct()
        .join(materialize_step(best_alignments), ["text_key", "item"])
        .join(item_ids.drop("text").distinct(), "item")
        .selectExpr(
            "doc_id",
            "item_id",
            "best.score",
            "best.score / best.perfect AS similarity",
            "best.start_word",
            "best.end_word",
            "text_key",
        )
    )


def _get_candidate_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Return distinct texts matching ``keys``; large key sets may add Bloom false positives."""
    if fits_broadcast(keys):
        candidates = texts.join(F.broadcast(keys), "text_key", "left_semi")
    else:
        candidates = texts.where(build_bloom_predicate(keys))
    return candidates.drop("doc_id").dropDuplicates(["text_key"])


def _required_score(criteria: ContaminationCriteria) -> Column:
    threshold = F.greatest(
        F.col("perfect") * criteria.similarity, F.lit(MATCH * criteria.min_words)
    )
    return F.least("perfect", threshold, F.lit(MATCH * criteria.sure_words))


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Return each ``item`` and ``seed`` with its alignment search radius in words (``reach``)."""
    vocabulary_filter = build_bloom_filter(
        items.select(F.explode("item_words")).distinct()
    )
    word_counts = materialize_step(_count_words(texts, vocabulary_filter))
    total_words = word_counts.agg(F.sum("count")).first()[0] or 0
    ngrams = (
        items.select(
            "item", "item_words", F.posexplode("ngrams").alias("position", "seed")
        )
        .select(
            "item",
            "position",
            "seed",
            (F.size("item_words") * (1 - MATCH // GAP)).alias("reach"),
            F.expr(
                f"explode(slice(item_words, position + 1, {criteria.seed_words})) AS word"
            ),
        )
        .join(word_counts, "word", "left")
        .groupBy("item", "position", "seed", "reach")
        .agg(F.expr(f"sum(log2({total_words + 1} / coalesce(count, 1))) AS bits"))
        .groupBy("item", "seed", "reach")
        .agg(F.round(F.max("bits"), 6).alias("bits"))
    )
    ngrams = with_group_aggregates(ngrams, ["seed"], F.count("*").alias("items"))
    rarity_window = Window.partitionBy("item").orderBy("items", F.desc("bits"), "seed")
    is_rare = (F.col("bits") >= criteria.seed_bits) & (
        F.col("items") <= criteria.seed_items
    )
    flagged = ngrams.withColumn(
        "chosen", is_rare | (F.percent_rank().over(rarity_window) <= 0.5)
    )
    return flagged.where("chosen").select("item", "seed", "reach")


def _count_words(texts: DataFrame, vocabulary_filter: Broadcast) -> DataFrame:
    """Count each ``word`` that passes the Bloom filter, grouping all other words under null."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            word_hashes, indices = hash_distinct(
                split_words(normalize_texts(chunk["text"]))[0]
            )
            counts = np.bincount(indices)
            mask = might_contain(vocabulary_filter.value, word_hashes)
            yield pa.record_batch({"word": word_hashes[mask], "count": counts[mask]})
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "count": [counts[~mask].sum()]}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word bigint, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _find_candidate_hits(
    texts: DataFrame, seed_filter: Broadcast, ngram_size: int
) -> DataFrame:
    """Replace ``text`` with a ``position`` and ``seed`` row per n-gram passing the Bloom filter."""

    def find_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            word_hashes, lengths = hash_normalized_words(chunk["text"])
            ngrams = _hash_ngrams(word_hashes, ngram_size)
            end_offsets = np.cumsum(lengths)
            hit_offsets = np.flatnonzero(might_contain(seed_filter.value, ngrams))
            row_indices = np.searchsorted(end_offsets, hit_offsets, "right")
            yield (
                chunk.drop_columns("text")
                .take(row_indices)
                .append_column(
                    "position",
                    pa.array(hit_offsets - (end_offsets - lengths)[row_indices]),
                )
                .append_column("seed", pa.array(ngrams[hit_offsets]))
                .filter(hit_offsets + ngram_size <= end_offsets[row_indices])
            )

    return texts.mapInArrow(
        find_hits, "doc_id bigint, text_key binary, position bigint, seed bigint"
    )


def _add_word_hashes(df: DataFrame, ngram_size: int) -> DataFrame:
    """Replace ``text`` with the hashes of its ``words`` and ``ngrams``."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            word_hashes, lengths = hash_normalized_words(chunk["text"])
            word_hashes = np.split(word_hashes, np.cumsum(lengths)[:-1])
            ngrams = [
                _hash_ngrams(row_hashes, ngram_size) for row_hashes in word_hashes
            ]
            yield (
                chunk.drop_columns("text")
                .append_column("words", pa.array(word_hashes, pa.list_(pa.int64())))
                .append_column("ngrams", pa.array(ngrams, pa.list_(pa.int64())))
            )

    passthrough_ddl = df.drop("text").schema.toDDL().replace(" NOT NULL", "")
    return df.mapInArrow(
        hash_batches, f"{passthrough_ddl}, words array<bigint>, ngrams array<bigint>"
    )


def _align_pairs(pairs: DataFrame) -> DataFrame:
    @F.arrow_udf("score bigint, start bigint, end bigint")
    def align_batch(items: pa.Array, passages: pa.Array) -> pa.Array:
        alignments = [
            align(a.values.to_numpy(), b.values.to_numpy())
            for a, b in zip(items, passages)
        ]
        columns = np.array(alignments, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays(list(columns), ["score", "start", "end"])

    # Prevent pushdown of a score filter from duplicating the UDF and starting a second worker.
    align_udf = align_batch.asNondeterministic()
    return pairs.withColumn("found", align_udf("item_words", "words")).selectExpr(
        "text_key",
        "item",
        "found.score",
        f"{MATCH} * size(item_words) AS perfect",
        "first + found.start AS start_word",
        "first + found.end AS end_word",
    )


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    return hash_columns(
        word_hashes[offset : offset + num_ngrams] for offset in range(ngram_size)
    )
