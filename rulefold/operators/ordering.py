"""Row numbers, running totals and ordered lists that avoid sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefold.session import materialize

SortOrder = Sequence[str | Column]

# Number of entries collected per block when aggregating a long list.
LIST_BLOCK_ROWS = 50_000


def with_ordinal(
    rows: DataFrame, name: str, order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number, sorted by ``order``, for each ``within`` group of any size.

    Rows are range-partitioned and numbered per partition; only the partition sizes are combined.
    """
    partitioned = _range_partition_and_sort(rows, [*within, *order])
    if within:
        running_window = Window.partitionBy(*within).orderBy("_slice")
        offsets = (
            partitioned.groupBy(*within, "_slice")
            .agg(F.count("*").alias("_size"), F.max("_row").alias("_last"))
            .withColumn(
                "_shift", F.sum("_size").over(running_window) - 1 - F.col("_last")
            )
        )
        # Materialize for accurate size statistics, so a small offsets table can be broadcast.
        partitioned = partitioned.join(materialize(offsets), [*within, "_slice"])
    else:
        partitioned = partitioned.withColumn(
            "_shift", _compute_partition_offsets(partitioned, [F.lit(1)])[0]
        )
    return partitioned.select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias(name)
    )


def with_window_ordinal(
    rows: DataFrame, name: str, order: SortOrder, within: Sequence[str]
) -> DataFrame:
    """Number rows like ``with_ordinal``, but more cheaply. Each group must fit in one task."""
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn(name, row_number.cast("bigint") - 1)


def with_running_totals(
    rows: DataFrame, amounts: dict[str, Column], order: SortOrder
) -> DataFrame:
    """Add a global running total, including the current row, for each integer amount."""
    partitioned = _range_partition_and_sort(rows, order)
    running_window = Window.partitionBy("_slice").orderBy("_row")
    offsets = _compute_partition_offsets(partitioned, list(amounts.values()))
    totals = [
        (offset + F.sum(amount).over(running_window)).alias(name)
        for (name, amount), offset in zip(amounts.items(), offsets)
    ]
    return partitioned.select(*rows.columns, *totals)


def collect_in_order(value: str | Column, order: str | Column) -> Column:
    """Aggregate a group of bounded size into an array sorted by ``order``."""
    entry = F.named_struct(F.lit("order"), order, F.lit("value"), value)
    return F.sort_array(F.collect_list(entry))["value"]


def list_block_index(position: str) -> Column:
    """Return the index of the list block that contains the entry at ``position``."""
    return F.expr(f"{position} div {LIST_BLOCK_ROWS}").alias("_block")


def concat_in_order(
    rows: DataFrame, group_keys: Sequence[str], position: str, text: str, separator: str
) -> DataFrame:
    """Concatenate each group's ``text`` values in ``position`` order and count them as ``entries``.

    Blocks are sorted and concatenated in parallel; the final aggregation only combines the blocks.
    """
    blocks = rows.groupBy(*group_keys, list_block_index(position)).agg(
        F.array_join(collect_in_order(text, position), separator).alias(text),
        F.count("*").alias("entries"),
    )
    return blocks.groupBy(*group_keys).agg(
        F.array_join(collect_in_order(text, "_block"), separator).alias(text),
        F.sum("entries").alias("entries"),
    )


def _range_partition_and_sort(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add each row's range partition ID (``_slice``) and index within that partition (``_row``).

    Range bounds are sampled, so the result is materialized to give all readers the same partitions.
    """
    # The low 33 bits of this ID are the row index within the partition.
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_rows.withColumns({"_slice": F.spark_partition_id(), "_row": row_index})
    )


def _compute_partition_offsets(
    partitioned: DataFrame, amounts: list[Column]
) -> list[Column]:
    """Sum each amount over preceding partitions. Collects one row per partition to the driver."""
    partition_totals = partitioned.groupBy("_slice").agg(
        F.array(*[F.sum(amount) for amount in amounts])
    )
    sums = dict(partition_totals.collect())
    offset_columns = []
    for i in range(len(amounts)):
        subtotals = (
            sums[p][i] if p in sums else 0 for p in range(max(sums, default=0))
        )
        offsets_sql = ", ".join(
            f"{offset}L" for offset in accumulate(subtotals, initial=0)
        )
        offset_columns.append(F.expr(f"array({offsets_sql})[_slice]"))
    return offset_columns
