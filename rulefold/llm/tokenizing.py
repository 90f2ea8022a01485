"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

import os
import struct
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rulefold.llm.batches import split_words, iter_text_chunks
from rulefold.llm.corpus import select_id_and_text

ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CHUNK_BYTES = 2 << 20
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 100
_SEPARATOR = " ~ "
# Word-by-word encoding is used only if it matches full-text encoding on this text.
_PROBE_TEXT = (
    "It's A  Probe,\n\tof 12 Caf\u00e9s \u0301 -- in (two)\r\nUNHEARDOF lines. "
)


def tokenize_to_pieces(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, max_tokens: int = 4096
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id`` and split the result if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (packed little-endian uint32). Null or empty text gives only the EOS token. Duplicate rows and
    null ids are processed normally, other columns are ignored, and empty input gives empty output.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to exist on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = pa.array([_PROBE_TEXT])
    can_encode_by_word = _encode_texts(probe, tokenizer) == _encode_by_word(
        probe, tokenizer, {}
    )
    # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, cache = broadcast_state.value
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            if can_encode_by_word:
                encoded = _encode_by_word(chunk["text"], tokenizer, cache)
            else:
                encoded = _encode_texts(chunk["text"], tokenizer)
            yield _split_into_pieces(
                chunk["doc_id"], [ids + eos_bytes for ids in encoded], max_tokens
            )

    return select_id_and_text(docs).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> list[bytes]:
    return [_encode(text, tokenizer).tobytes() for text in texts.to_pylist()]


def _encode_by_word(texts: pa.Array, tokenizer: Tokenizer, cache: dict) -> list[bytes]:
    """Encode texts by tokenizing each distinct word once and caching its ids.

    This is several times faster than ``_encode_texts``, and equivalent for a tokenizer that drops
    whitespace, ignores case and splits off punctuation.
    """
    words, word_counts = split_words(texts)
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ids = np.fromiter(map(cache.get, unique_words), object, len(unique_words))
    misses = np.flatnonzero(np.equal(ids, None))
    ids[misses] = np.fromiter(
        _encode_simple_words(unique_words[misses], tokenizer, cache),
        object,
        len(misses),
    )
    fallback_indices = np.flatnonzero(np.equal(ids, None))
    for start in range(0, len(fallback_indices), _WORDS_PER_CALL):
        batch = fallback_indices[start : start + _WORDS_PER_CALL]
        ids[batch] = np.fromiter(
            _encode_words(unique_words[batch], tokenizer), object, len(batch)
        )
    # Reserve the second half of the cache for words that occur more than once in a chunk.
    if len(cache) > _MAX_CACHED_WORDS // 2:
        misses = misses[np.bincount(encoded.indices)[misses] > 1]
    for word, word_ids in islice(
        zip(unique_words[misses], ids[misses]), _MAX_CACHED_WORDS - len(cache)
    ):
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            cache[word] = word_ids
    ids_per_word = pa.array(ids, pa.binary()).take(encoded.indices)
    ids_per_text = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(word_counts)), ids_per_word
    )
    return pc.binary_join(ids_per_text, b"").to_pylist()


def _encode_simple_words(
    words: np.ndarray, tokenizer: Tokenizer, cache: dict
) -> Iterator:
    """Yield ids for words of ASCII letters, with an optional trailing period or comma; else None.

    These words only need lowercasing, so they skip the normalizer and go straight to the model.
    """
    suffix_ids = {
        suffix.encode(): _encode(suffix, tokenizer).tobytes()
        for suffix in ("", ".", ",")
    }
    tokenize = tokenizer.model.tokenize
    for word in words:
        suffix = word[-1:] if word[-1:] in suffix_ids else b""
        base_word = word.removesuffix(suffix).lower()
        if not base_word.isalpha():
            yield None
        elif base_word in cache:
            yield cache[base_word] + suffix_ids[suffix]
        else:
            ids = [token.id for token in tokenize(base_word.decode())]
            yield struct.pack(f"<{len(ids)}I", *ids) + suffix_ids[suffix]


def _encode_words(words: np.ndarray, tokenizer: Tokenizer) -> list[bytes]:
    """Encode separator-joined words in one call, or one at a time if the separator is ambiguous."""
    separator_ids = _encode(_SEPARATOR, tokenizer)
    ids = _encode(_SEPARATOR.encode().join(words).decode(), tokenizer)
    boundaries = (
        np.flatnonzero(ids == separator_ids[0]).tolist()
        if len(separator_ids) == 1
        else []
    )
    if len(boundaries) != len(words) - 1:
        return [_encode(word.decode(), tokenizer).tobytes() for word in words]
    return [
        ids[start + 1 : end].tobytes()
        for start, end in pairwise([-1, *boundaries, len(ids)])
    ]


def _encode(text: str, tokenizer: Tokenizer) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: list[bytes], max_tokens: int
) -> pa.RecordBatch:
    max_bytes = max_tokens * ID_TYPE.itemsize
    row_indices, piece_indices, pieces = zip(
        *(
            (row, start // max_bytes, ids[start : start + max_bytes])
            for row, ids in enumerate(encoded)
            for start in range(0, len(ids), max_bytes)
        )
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(pa.array(row_indices)),
            "piece": np.array(piece_indices, np.int32),
            "start": np.array(piece_indices) * max_tokens,
            "length": [len(piece) // ID_TYPE.itemsize for piece in pieces],
            "ids": pa.array(pieces, pa.binary()),
        }
    )
