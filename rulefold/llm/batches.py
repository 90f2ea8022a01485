"""Tokenization and hashing utilities for the Arrow batches that Spark passes to a task."""

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20
# Matches the seed of Spark's xxhash64, so Python and Spark hash a text identically.
HASH_SEED = 42

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``chunk_bytes`` bytes of ``text``."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in iter_run_bounds(cumulative_bytes // chunk_bytes):
            yield batch.slice(start, end - start)
        release_unused_memory()


def release_unused_memory() -> None:
    """Release unused Arrow memory so a reused worker doesn't hold on to its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and end index of each run of equal values."""
    return pairwise([*np.flatnonzero(is_run_start(values)).tolist(), len(values)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(
        np.int64
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace everything but letters, marks and digits with spaces."""
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    code_point_counts = np.bincount(code_points)
    translation_table = np.full(len(code_point_counts), ord(" "), np.uint32)
    for character in map(chr, np.flatnonzero(code_point_counts)):
        if unicodedata.category(character)[0] in "LMN":
            translation_table[ord(character)] = ord(character.lower()[0])
    normalized = translation_table[code_points].tobytes().decode("utf-32-le")
    bounds = pairwise(accumulate(map(len, strings), initial=0))
    return pa.array([normalized[start:end] for start, end in bounds], pa.string())


def hash_distinct(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words and each input word's index into them."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = (xxhash.xxh64_intdigest(word, HASH_SEED) for word in distinct_words)
    return (
        np.fromiter(hashes, np.uint64, len(distinct_words)).view(np.int64),
        encoded.indices.to_numpy(),
    )


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes, ignoring case and punctuation, and the word count per text."""
    words, counts = split_words(normalize_texts(texts))
    hashes, indices = hash_distinct(words)
    return hashes[indices], counts


def hash_columns(columns: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Compute a row-wise 64-bit hash of equal-length int64 arrays. Column order matters."""
    hashes = np.uint64(seed)
    for column in columns:
        hashes = (column.view(np.uint64) ^ hashes) + np.uint64(_SPLITMIX_INCREMENT)
        for multiplier in _SPLITMIX_MULTIPLIERS:
            hashes ^= hashes >> np.uint64(30)
            hashes *= np.uint64(multiplier)
        hashes ^= hashes >> np.uint64(31)
    return hashes.view(np.int64)


def lookup_values(
    index: pd.Index, values: np.ndarray, keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up each key in ``values``, aligned with ``index``; missing keys get ``default``."""
    return np.append(values, default)[index.get_indexer(keys)]
