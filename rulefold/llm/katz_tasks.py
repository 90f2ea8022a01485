"""Executor-side steps of the Katz model, orchestrated by ``katz``.

A word's *key* is its hash with the sign bit set. Its *code* is its rank if it is one of the
frequent words, whose counts are broadcast, and its key otherwise, so rare words have negative codes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rulefold.llm.batches import (
    hash_columns,
    hash_distinct,
    lookup_values,
    split_words,
    iter_text_chunks,
)
from rulefold.llm.tally import (
    PartitionedTallies,
    Tally,
    deserialize_tallies,
    read_cell,
    sum_tallies,
)

# Keys of the start-of-text and end-of-text tokens.
START, END = -1, -2
_SIGN_BIT = np.int64(-(1 << 63))
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions, corpus statistics and smoothing parameters.

    Attributes:
        order: Maximum n-gram length.
        shards: Number of shards that the n-grams are hash-partitioned into.
        part_tokens: A word's successors get one salt bucket per this many occurrences of the word.
        frequent_count: Minimum count for a word to be considered frequent.
        texts, tokens, distinct_tokens: The size of the training data.
        discounts: Discount factors by order (from 1) and count (from 0). The last factor also
            applies to all higher counts.
        unigram_total: Denominator that normalizes discounted word counts.
        unknown_probability: Probability of an out-of-vocabulary word.
    """

    order: int
    shards: int
    part_tokens: int
    frequent_count: int
    texts: int
    tokens: int
    distinct_tokens: int
    discounts: list[list[float]]
    unigram_total: float
    unknown_probability: float

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(
            self.discounts[order - 1], counts.astype(np.int64), mode="clip"
        )

    @property
    def smoothed_total(self) -> float:
        """The token count plus 0.5 for each vocabulary word and for the unknown token."""
        return self.tokens + 0.5 * (self.distinct_tokens + 1)


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (``word``, ``count``) rows for each chunk of texts, including end-of-text tokens."""
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        hashes, positions = hash_distinct(split_words(pc.ascii_lower(chunk["text"]))[0])
        counts = np.bincount(positions, minlength=len(hashes))
        yield pa.record_batch(
            {
                "word": np.append(hashes | _SIGN_BIT, END),
                "count": np.append(counts, len(chunk)),
            }
        )


def count_ngrams(
    batches: Iterable[pa.RecordBatch], shape: ModelShape, frequent_words: pd.Series
) -> PartitionedTallies:
    """Count the highest-order n-grams in each chunk of texts and route them to their shards."""
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        ngrams, _ = _extract_ngrams(chunk["text"], shape.order, frequent_words)
        ngram_counts = Tally(ngrams, np.ones((1, ngrams.shape[1]))).summed()
        yield ngram_counts, _assign_shards(ngram_counts.keys, shape, frequent_words)


def merge_ngrams(
    shard_id: int, batches: Iterable[pa.RecordBatch], max_count: int
) -> pa.RecordBatch:
    """Build a shard's row: token total, n-gram counts by order from 2, and counts of counts."""
    tallies = [sum_tallies(batches)]
    while len(tallies[0].keys) > 2:
        tallies.insert(0, Tally(tallies[0].keys[1:], tallies[0].amounts).summed())
    counts = [tally.amounts[0].astype(np.int64) for tally in tallies]
    counts_of_counts = [
        np.bincount(c[c <= max_count], minlength=max_count + 1).tolist() for c in counts
    ]
    # Sorting groups n-grams by context; their shared leading bytes compress much better.
    serialized = [tally.take(np.lexsort(tally.keys[::-1])).cell() for tally in tallies]
    return pa.record_batch(
        {
            "shard": [shard_id],
            "tokens": [counts[0].sum()],
            "ngrams": [serialized],
            "low_counts": [counts_of_counts],
        }
    )


def sum_contexts(
    batches: Iterable[pa.RecordBatch], shape: ModelShape, frequent_words: pd.Series
) -> Iterator[pa.RecordBatch]:
    """Aggregate the successor counts needed for backoff weights, by shard and context.

    ``seen`` is the total successor count and ``freed`` is the amount removed by discounting.
    ``lower`` is the successors' discounted count at the next lower order, excluding ``rare_words``,
    whose counts are not broadcast. The shard's lower-order n-grams are also emitted as contexts,
    because the shard needs their backoff weights.
    """
    word_counts = np.append(frequent_words.to_numpy(), 0)
    for row in _rows(batches):
        lower_lookup = None
        for order, tally in enumerate(map(read_cell, row["ngrams"].as_py()), 2):
            counts, words = tally.amounts[0], tally.keys[-1]
            if lower_lookup is None:
                lower_counts = word_counts[np.maximum(words, -1)]
                rare_indices = np.flatnonzero(words < 0)
            else:
                lower_counts = lookup_values(
                    *lower_lookup, hash_columns(tally.keys[1:]), 0
                )
                rare_indices = np.arange(0)
            lower_hashes = np.arange(0) if lower_lookup is None else lower_lookup[0]
            lower_lookup = pd.Index(hash_columns(tally.keys)), counts

            group_ids, contexts = pd.factorize(
                np.append(hash_columns(tally.keys[:-1]), lower_hashes)
            )
            group_ids = group_ids[: len(tally)]
            sum_by_context = partial(np.bincount, group_ids, minlength=len(contexts))
            parents = np.zeros(len(contexts), np.int64)
            if order > 2:
                parents[group_ids] = hash_columns(tally.keys[1:-1])
            rare_end_offsets = np.cumsum(
                np.bincount(group_ids[rare_indices], minlength=len(contexts))
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(contexts), row["shard"].as_py()),
                    "context": contexts,
                    "parent": pa.array(parents, mask=parents == 0),
                    "seen": sum_by_context(counts),
                    "freed": sum_by_context(counts - shape.discounted(order, counts)),
                    "lower": sum_by_context(shape.discounted(order - 1, lower_counts)),
                    "rare_words": pa.ListArray.from_arrays(
                        np.append(0, rare_end_offsets),
                        words[rare_indices[np.argsort(group_ids[rare_indices])]],
                    ),
                }
            )


def route_tokens_to_shards(
    batches: Iterable[pa.RecordBatch],
    shape: ModelShape,
    frequent_words: pd.Series,
    replica_counts: pd.Series,
) -> PartitionedTallies:
    """Route each document's tokens, with their contexts, to a replica of their shard."""
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        ngrams, lengths = _extract_ngrams(chunk["text"], shape.order, frequent_words)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), lengths)
        tokens = Tally(
            np.vstack([doc_ids, ngrams]), np.ones((1, len(doc_ids)))
        ).summed()
        shard_ids = _assign_shards(tokens.keys, shape, frequent_words)
        replica_ids = hash_columns(tokens.keys) % lookup_values(
            replica_counts.index, replica_counts.to_numpy(), shard_ids, 1
        )
        yield tokens, shard_ids + shape.shards * replica_ids


def score_tokens(
    batches: Iterable[pa.RecordBatch],
    shape: ModelShape,
    frequent_words: pd.Series,
    shared_backoffs: pd.Series,
    num_doc_partitions: int,
) -> PartitionedTallies:
    """Score the tokens that follow each shard's row and route the sums to document partitions.

    The sums are keyed by document and rare word (0 for none). Their values are the token count,
    the number of tokens still missing their rare word's unigram probability, the log10
    probability, and the baseline log10 probability.
    """
    baseline = np.append(
        np.log10((frequent_words.to_numpy() + 0.5) / shape.smoothed_total), 0
    )
    for _, rows in groupby(_rows(batches), lambda row: row["part"].as_py()):
        first_row = next(rows)
        shard = _Shard(first_row, shape, frequent_words, shared_backoffs)
        serialized = (
            row["cell"].as_py()
            for row in chain([first_row], rows)
            if row["cell"].is_valid
        )
        for tokens in deserialize_tallies(serialized):
            doc_ids = tokens.keys[0]
            words = tokens.keys[-1]
            counts = tokens.amounts[0]
            score, needs_unigram = shard.log_probability(tokens.keys[1:])
            score += shard.advances(tokens.keys[1:])
            metrics = [
                np.ones(len(doc_ids)),
                needs_unigram,
                score,
                baseline[np.maximum(words, -1)],
            ]
            sums = Tally(
                np.array([doc_ids, np.minimum(words, 0)]), counts * metrics
            ).summed()
            yield sums, hash_columns(sums.keys) % num_doc_partitions


def sum_scores(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial scores from all shards for one document partition."""
    sums = sum_tallies(batches)
    column_names = ["doc_id", "word", "tokens", "lacking", "score", "base_score"]
    yield pa.record_batch([*sums.keys, *sums.amounts], column_names)


def get_initial_contexts(order: int, frequent_words: pd.Series) -> list[int]:
    """Return the hashed contexts of a text's first token, which contain only start tokens."""
    start_codes = np.full((order - 1, 1), frequent_words.index.get_loc(START))
    return [hash_columns(start_codes[offset:]).item() for offset in range(order - 1)]


class _Shard:
    """Lookup tables for the n-grams and contexts, of all orders, needed to score one shard."""

    def __init__(
        self,
        row: pa.StructScalar,
        shape: ModelShape,
        frequent_words: pd.Series,
        shared: pd.Series,
    ):
        self.shape = shape
        self.shared = (shared.index, shared.to_numpy())
        unigram_probs = (
            shape.discounted(1, np.maximum(frequent_words.to_numpy(), 1))
            / shape.unigram_total
        )
        self.unigrams = np.append(np.log10(unigram_probs), 0)
        self.counts = {
            len(tally.keys): (
                pd.Index(hash_columns(tally.keys)),
                tally.amounts[0].copy(),
            )
            for tally in map(read_cell, row["ngrams"].as_py() or [])
        }
        fields = row["contexts"].values.flatten() if self.counts else [np.arange(0)] * 3
        contexts, totals, backoffs = pd.Index(np.asarray(fields[0])), *map(
            np.asarray, fields[1:]
        )
        self.totals = (contexts, totals)
        self.backoffs = (contexts, backoffs)

    def log_probability(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return log10 scores from the Katz recursion and a mask of missing unigram terms.

        The mask flags n-grams that back off to a rare word's unigram, which contributes 0 here.
        """
        if len(ngrams) == 1:
            return self.unigrams[np.maximum(ngrams[0], -1)], ngrams[0] < 0
        score, needs_unigram = self.log_probability(ngrams[1:])
        counts = self._count(ngrams)
        contexts = hash_columns(ngrams[:-1])
        score += lookup_values(*self.shared, contexts, 0)
        if len(ngrams) == 2:
            score += lookup_values(*self.backoffs, contexts, 0)
        is_seen = counts > 0
        discounted_counts = self.shape.discounted(len(ngrams), counts[is_seen])
        score[is_seen] = np.log10(
            discounted_counts / lookup_values(*self.totals, contexts[is_seen], np.nan)
        )
        return score, needs_unigram & ~is_seen

    def advances(self, ngrams: np.ndarray) -> np.ndarray | float:
        """Return the backoff adjustment for multi-word contexts, which ``log_probability`` omits.

        Such a context is only guaranteed to be in the shard of its last token. Its weight is added
        to that token's score up front, then subtracted if the next token does not back off.
        """
        if len(ngrams) == 2:
            return 0
        applied_backoff, next_backoff = (
            lookup_values(*self.backoffs, hash_columns(c), 0)
            for c in (ngrams[:-1], ngrams[1:])
        )
        return (
            next_backoff
            - applied_backoff * (self._count(ngrams) > 0)
            + self.advances(ngrams[1:])
        )

    def _count(self, ngrams: np.ndarray) -> np.ndarray:
        if not self.counts:
            return np.zeros(ngrams.shape[1])
        return lookup_values(*self.counts[len(ngrams)], hash_columns(ngrams), 0)


def _extract_ngrams(
    texts: pa.Array, order: int, frequent_words: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded n-gram ending at each token, and the number of tokens per text."""
    words, counts = split_words(pc.ascii_lower(texts))
    hashes, positions = hash_distinct(words)
    keys = np.append(hashes | _SIGN_BIT, [START, END])
    ranks = frequent_words.index.get_indexer(keys)
    codes = np.where(ranks < 0, keys, ranks)
    lengths = counts + 1
    columns = [np.insert(codes[positions], np.cumsum(counts), codes[-1])]
    while len(columns) < order:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][np.cumsum(lengths) - lengths] = codes[-2]
    return np.array(columns), lengths


def _assign_shards(
    ngrams: np.ndarray, shape: ModelShape, frequent_words: pd.Series
) -> np.ndarray:
    """Hash-partition n-grams by their last two words, so all orders of a token share a shard."""
    previous_word, word = ngrams[-2:]
    num_salt_buckets = np.append(frequent_words.to_numpy() // shape.part_tokens + 1, 1)[
        np.maximum(previous_word, -1)
    ]
    return (
        hash_columns([previous_word, hash_columns([word]) % num_salt_buckets])
        % shape.shards
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())
