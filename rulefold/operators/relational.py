"""Helpers for common relational operations that are not built into the DataFrame API."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.functions.text import quoted

MAX_BROADCAST_BYTES_SETTING = "spark.rulefold.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20
_OVERHEAD_BYTES_PER_CELL = 32

TASK_ROWS_SETTING = "spark.rulefold.taskRows"
DEFAULT_TASK_ROWS = 250_000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def union_tagged(tag_column: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Union named tables, prepending a ``tag_column`` with each row's source table name."""
    return union_all(
        rows.select(F.lit(name).alias(tag_column), "*") for name, rows in tables.items()
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized key table if it is within the configured size limit."""
    return F.broadcast(keys) if fits_broadcast(keys) else keys


def fits_broadcast(keys: DataFrame) -> bool:
    """Scan a materialized table to check that it fits in ``spark.rulefold.maxBroadcastBytes``."""
    size_exprs = [
        f"coalesce(octet_length(string({quoted(c)})), 0)" for c in keys.columns
    ]
    row_bytes = F.expr(" + ".join(size_exprs)) + _OVERHEAD_BYTES_PER_CELL * len(
        size_exprs
    )
    return (keys.agg(F.sum(row_bytes)).first()[0] or 0) <= get_max_broadcast_bytes(keys)


def get_max_broadcast_bytes(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    return int(conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)))


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps exactly the rows whose key is in the materialized ``keys`` table.

    If the table is too large to broadcast, a bitmap of its key hashes is broadcast instead to drop
    most non-matching rows before the shuffle.
    """
    if fits_broadcast(keys):
        return lambda rows: rows.join(F.broadcast(keys), keys.columns, "left_semi")
    # Cast to string so that keys hash identically across numeric types of different widths.
    key_hash = F.xxhash64(*[F.col(quoted(c)).cast("string") for c in keys.columns])
    num_words = max(1, get_max_broadcast_bytes(keys) // (2 * _OVERHEAD_BYTES_PER_CELL))
    index_columns = {
        "_word": F.pmod(F.shiftright(key_hash, 6), F.lit(num_words)),
        "_bit": key_hash.bitwiseAND(63).cast("int"),
    }
    word_mask = F.expr("bit_or(shiftleft(1L, _bit)) AS _bits")
    bitmap = F.broadcast(
        keys.withColumns(index_columns).groupBy("_word").agg(word_mask)
    )

    def filter_by_keys(rows: DataFrame) -> DataFrame:
        candidates = (
            rows.withColumns(index_columns)
            .join(bitmap, "_word")
            .where("getbit(_bits, _bit) = 1")
        )
        # Use an inner join because the optimizer would push a semi join below the bitmap filter.
        return candidates.drop(*index_columns, "_bits").join(
            never_broadcast(keys.distinct()), keys.columns
        )

    return filter_by_keys


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side as large as the input, whatever Spark's size estimate."""
    return rows.hint("merge")


def get_max_task_rows(rows: DataFrame) -> int:
    """Return the target maximum rows per task, configured by ``spark.rulefold.taskRows``."""
    return int(rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for a stage that processes ``row_count`` rows.

    AQE sizes partitions by compressed bytes and never adds tasks, so it cannot bound a sort's size.
    """
    num_partitions = math.ceil(row_count / get_max_task_rows(rows))
    if num_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, but compare the join keys with null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_keys[key])}" for key in keys
    )
    joined = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, right_keys[key]) for key in keys}
        )
    return joined.drop(*right_keys.values())


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_column: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_column`` for each key, plus any ``extra_aggs``.

    Unlike a window function, this aggregates hot keys map-side and also supports streaming.
    """
    record = F.struct(*[quoted(c) for c in rows.columns if c not in keys])
    latest = rows.groupBy(*keys).agg(
        F.max_by(record, order_column).alias("_latest"), *extra_aggs
    )
    return latest.select(
        *["_latest.*" if c == "_latest" else c for c in latest.columns]
    )


def filter_to_time_range(
    rows: DataFrame, reference: DataFrame, time_column: str
) -> DataFrame:
    """Filter rows to the min/max range of the ``time_column`` timestamps in ``reference``.

    Unlike a join, this predicate is pushed down to the scan, which enables file skipping.
    """
    bounds = reference.agg(
        F.unix_micros(F.min(time_column)), F.unix_micros(F.max(time_column))
    ).first()
    return rows.where(
        F.col(time_column).between(
            *[F.timestamp_micros(F.lit(bound)) for bound in bounds]
        )
    )


def join_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to ``totals``, an aggregate by ``keys``, so that AQE can split skewed partitions.

    A plain join would reuse the aggregate's partitioning, and AQE only splits a skewed join when
    both sides come directly from a shuffle. Null-safe keys hash differently, which forces the small
    side to be reshuffled. They also preserve the null group, as ``groupBy`` does.
    """
    return join_null_safe(rows, totals, keys, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a skewed group into one task."""
    return join_totals(rows, rows.groupBy(*keys).agg(*aggs), keys)
