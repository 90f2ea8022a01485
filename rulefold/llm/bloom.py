"""Size-bounded Bloom filters that prune non-matching rows before a shuffle.

A filter takes at most 32 MB. Its false positive rate is about 0.5% with ten million keys and 25%
with a hundred million; the subsequent exact join resolves the false positives.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.llm.crowds import join_skewed
from rulefold.operators.relational import fits_broadcast

_MIN_WORDS, _MAX_WORDS = 1 << 17, 1 << 22


def build_bloom_filter(keys: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of 64-bit hashes, each setting two bits in one word."""
    num_words = int(np.clip(1 << keys.count().bit_length(), _MIN_WORDS, _MAX_WORDS))
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (52, 58)
    )
    word_masks = (
        keys.toDF("key")
        .groupBy(F.expr(f"key & {num_words - 1}"))
        .agg(F.bit_or(F.expr(bitmask_sql)))
    )
    indices, values = (column.to_numpy() for column in word_masks.toArrow().columns)
    filter_words = np.zeros(num_words, np.int64)
    filter_words[indices] = values
    return keys.sparkSession.sparkContext.broadcast(filter_words)


def might_contain(filter_words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = filter_words[keys & (len(filter_words) - 1)]
    return (words >> (keys >> 52 & 63) & words >> (keys >> 58 & 63) & 1).astype(bool)


def build_bloom_predicate(keys: DataFrame) -> Column:
    """Build a membership predicate on the materialized ``keys``, with no false negatives."""
    key_hash = F.xxhash64(*keys.columns)
    bloom_filter = build_bloom_filter(keys.select(key_hash))

    @F.arrow_udf("boolean")
    def might_contain_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(bloom_filter.value, hashes.to_numpy()))

    return might_contain_udf(key_hash)


def anti_join_keys(df: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Return rows whose key is not in ``key_counts``, a materialized table of row counts per key.

    If there are too many keys to broadcast, only rows that pass their Bloom filter are shuffled.
    """
    keys = key_counts.select(key_counts.columns[0])
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_anti")
    might_match = build_bloom_predicate(keys)
    false_positives = join_skewed(df.where(might_match), keys, key_counts, "left_anti")
    return df.where(~might_match).unionByName(false_positives)
