"""Skew-tolerant lookup joins for heavily duplicated texts, fingerprints and payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.functions.text import quoted
from rulefold.llm.corpus import get_unique_column_name
from rulefold.operators.relational import never_broadcast
from rulefold.operators.skew import find_skewed_keys_from_counts

# A document or page counts as this many rows against ``spark.rulefold.heavyKeyRows``.
_ROW_WEIGHT = 20


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, key_counts: DataFrame, how: str
) -> DataFrame:
    """Join ``df`` to a lookup table, salting skewed keys to spread them across tasks.

    Adaptive query execution only splits a key based on input size, not join output size, and by
    default does not split at all when the next step could reuse the partitioning.

    Args:
        df: The join key and any other columns.
        lookup_df: The join key and the columns to add, with one row per key.
        key_counts: Two columns: the key and its estimated row count in ``df``. Only affects salting.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    join_key, count_col = key_counts.columns
    skewed_keys = find_skewed_keys_from_counts(
        key_counts, [join_key], [F.col(count_col)], _ROW_WEIGHT
    )
    if skewed_keys is None:
        return df.join(lookup_df, join_key, how)
    salt_col = get_unique_column_name(df.join(lookup_df, join_key), "part")
    skewed_keys = skewed_keys.select(join_key, F.col("_parts")[0].alias(salt_col))
    num_salts = F.coalesce(salt_col, F.lit(1))
    # The partition id distinguishes identical rows and is stable across task retries.
    string_cols = [F.col(quoted(column)).cast("string") for column in df.columns]
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *string_cols), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = df.join(skewed_keys, join_key, "left").withColumn(
        salt_col, F.when(num_salts > 1, row_salt).otherwise(0)
    )
    replicated_df = lookup_df.join(skewed_keys, join_key, "left").withColumn(
        salt_col, all_salts
    )
    return salted_df.join(
        never_broadcast(replicated_df), [join_key, salt_col], how
    ).drop(salt_col)
