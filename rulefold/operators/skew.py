"""Detect skewed keys and use salting to distribute their joins across tasks.

Adaptive query execution (AQE) splits skewed inner and left joins automatically. This module covers
full joins and windows, which AQE cannot split.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.functions.fingerprint import digest
from rulefold.operators.relational import join_null_safe, union_all
from rulefold.session import materialize

HEAVY_KEY_ROWS_SETTING = "spark.rulefold.heavyKeyRows"
DEFAULT_HEAVY_KEY_ROWS = 1_000_000

# Keep salt buckets well below the threshold, since several may hash to the same partition.
_PARTS_PER_LIMIT = 8
_MAX_BROADCAST_KEYS = 10_000


def find_skewed_keys(
    sides: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame | None:
    """Return keys whose join output exceeds ``spark.rulefold.heavyKeyRows``, or None if none do.

    The ``_parts`` column holds each side's number of salt buckets for that key. It affects only
    the execution plan, never the result.
    """
    key_counts, count_columns = _count_rows_per_key(sides, keys)
    return find_skewed_keys_from_counts(key_counts, keys, count_columns)


def find_skewed_groups(
    sides: Sequence[DataFrame], keys: Sequence[str], group_keys: Sequence[str]
) -> DataFrame | None:
    """Return groups whose total join output exceeds the skew threshold, or None if none do.

    ``group_keys`` must be a subset of ``keys``.
    """
    key_counts, count_columns = _count_rows_per_key(sides, keys)
    totals = key_counts.groupBy(*group_keys).agg(
        F.sum(reduce(mul, _outer_join_multipliers(count_columns))).alias("_rows")
    )
    return _materialize_skewed_keys(
        totals.where(F.col("_rows") > _get_skew_threshold(key_counts)).drop("_rows")
    )


def find_skewed_keys_from_counts(
    key_counts: DataFrame,
    keys: Sequence[str],
    count_columns: Sequence[Column],
    fan_out: int = 1,
) -> DataFrame | None:
    """Like ``find_skewed_keys``, but use each side's precomputed row counts per key.

    ``fan_out`` is the number of downstream rows produced by each joined row.
    """
    threshold = max(1, _get_skew_threshold(key_counts) // fan_out)
    sizes = _outer_join_multipliers(count_columns)
    joined_row_count = reduce(mul, sizes)
    # Using the same exponent for every side gives each bucket combination an equal row count.
    exponent = 1 - math.log(max(1, threshold / _PARTS_PER_LIMIT)) / F.log(
        joined_row_count
    )
    bucket_counts = F.array(*[F.ceil(F.pow(size, exponent)) for size in sizes])
    return _materialize_skewed_keys(
        key_counts.where(joined_row_count > threshold).select(
            *keys, bucket_counts.alias("_parts")
        )
    )


def can_be_skewed(side: DataFrame, key_row_count: int) -> bool:
    """Return whether a key with this many rows across ``side`` and one other table can be skewed."""
    return max(key_row_count, (key_row_count / 2) ** 2) > _get_skew_threshold(side)


def salted_join(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    skewed_keys: DataFrame | None,
    how: str = "full",
) -> DataFrame:
    """Join multiple tables on ``keys`` with null-safe equality, salting the ``skewed_keys``.

    Each skewed key has one salt per side. A row gets a single value for its own side's salt and is
    replicated across all values of the others, so every combination of rows is joined exactly once.
    """
    if skewed_keys is None:
        return reduce(lambda left, right: join_null_safe(left, right, keys, how), sides)

    side_indices = range(len(sides))
    salt_columns = [f"_salt_{i}" for i in side_indices]
    marker_columns = [f"_present_{i}" for i in side_indices]
    # The join output can be far larger than its inputs, so AQE must not coalesce by input size.
    num_partitions = int(
        skewed_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = [
        _add_salt_columns(side, keys, skewed_keys, i, salt_columns)
        .withColumns(
            {
                "_cell": digest(*keys, *salt_columns),
                marker_columns[i]: F.struct(*keys, *salt_columns),
            }
        )
        .drop(*keys, *salt_columns)
        .repartition(num_partitions, "_cell")
        for i, side in enumerate(sides)
    ]
    joined = reduce(lambda left, right: left.join(right, "_cell", how), salted)
    joined = joined.withColumn("_cell", F.coalesce(*marker_columns)).select(
        "_cell.*", "*"
    )
    # A salted side always has rows for the key, so drop unmatched rows caused by empty buckets.
    for salt_column, marker_column in zip(salt_columns, marker_columns):
        joined = joined.where(
            (F.col(salt_column) == 0) | F.col(marker_column).isNotNull()
        )
    return joined.drop("_cell", *salt_columns, *marker_columns)


def _count_rows_per_key(
    sides: Sequence[DataFrame], keys: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    tagged = union_all(
        side.select(*keys, F.lit(i).alias("_side")) for i, side in enumerate(sides)
    )
    count_exprs = [
        F.expr(f"count_if(_side = {i}) AS _rows_{i}") for i in range(len(sides))
    ]
    return tagged.groupBy(*keys).agg(*count_exprs), [
        F.col(f"_rows_{i}") for i in range(len(sides))
    ]


def _outer_join_multipliers(count_columns: Sequence[Column]) -> list[Column]:
    """Return the factor by which each side multiplies a key's row count in an outer join."""
    return [F.greatest(count, F.lit(1)).cast("double") for count in count_columns]


def _get_skew_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HEAVY_KEY_ROWS_SETTING, str(DEFAULT_HEAVY_KEY_ROWS))
    )


def _materialize_skewed_keys(skewed_keys: DataFrame) -> DataFrame | None:
    """Materialize the skewed keys so all sides see the same set, broadcasting it if small."""
    collected_keys = skewed_keys.limit(_MAX_BROADCAST_KEYS + 1).toArrow()
    if len(collected_keys) > _MAX_BROADCAST_KEYS:
        return materialize(skewed_keys)
    return (
        F.broadcast(skewed_keys.sparkSession.createDataFrame(collected_keys))
        if len(collected_keys)
        else None
    )


def _add_salt_columns(
    side: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame,
    side_index: int,
    salt_columns: list[str],
) -> DataFrame:
    """Add one salt column per side: 0 if that side is not salted, else a 1-based bucket number."""
    row_hash = F.xxhash64(*side.columns)
    rows = join_null_safe(side, skewed_keys, keys, "left")
    for i, salt_column in enumerate(salt_columns):
        num_buckets = F.col("_parts")[i]
        if i == side_index:
            salt_values = F.array(F.pmod(row_hash, num_buckets) + 1)
        else:
            salt_values = F.sequence(F.lit(1), num_buckets)
        rows = rows.withColumn(
            salt_column,
            F.explode(F.when(num_buckets > 1, salt_values).otherwise(F.lit([0]))),
        )
    return rows.drop("_parts")
