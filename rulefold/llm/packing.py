"""Bin-pack document pieces into as few training sequences as possible, without splitting any.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are finalized. Underfilled bins are merged hierarchically: each becomes
one item at the next level, which repacks the bins of several groups, until one group remains or no
two bins fit together. Packing uses only ids and lengths; token data moves once, at the end.
"""

from bisect import bisect_left, insort
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.functions.text import quoted
from rulefold.llm.corpus import materialize_step, get_unique_column_name
from rulefold.operators.ordering import collect_in_order
from rulefold.operators.relational import broadcast_if_small

SEQUENCE_TOKENS = 4096

_PLACEMENT_SCHEMA = "item bigint, bin bigint, offset bigint, fill bigint, tie bigint"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_items: int = 50_000,
    fan_in: int = 16,
    nearly_full: float = 0.99,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, placing pieces contiguously from 0.

    All rows and columns are preserved, including duplicate rows; existing ``sequence_id`` and
    ``offset`` columns are overwritten. Ties in ``length`` are broken by a row hash, and a null
    length is treated as 0. The result is deterministic for the same input and partitioning.

    Args:
        pieces: Rows with a ``length`` from 0 to ``capacity``; other lengths raise ``ValueError``.
        capacity: Maximum number of tokens per sequence.
        group_items: Approximate number of items that a task packs at a time.
        fan_in: Number of groups whose underfilled bins are merged at each level, subject to
            ``group_items``.
        nearly_full: Fraction of the capacity at which a bin is finalized.
    """
    pieces = pieces.drop("sequence_id", "offset")
    item_col = get_unique_column_name(pieces, "item")
    tiebreak_col = get_unique_column_name(pieces, "tie")
    hashable_cols = [
        quoted(name) for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    # Materialize the generated ids so they stay stable if an executor is lost.
    pieces_with_ids = materialize_step(
        pieces.withColumns(
            {
                item_col: F.monotonically_increasing_id(),
                tiebreak_col: F.xxhash64(*hashable_cols),
            }
        )
    )
    items = pieces_with_ids.selectExpr(
        f"{item_col} AS item",
        "coalesce(bigint(length), 0) AS length",
        f"{tiebreak_col} AS tie",
    )
    levels = _pack_levels(items, capacity, group_items, fan_in, nearly_full * capacity)
    placements = materialize_step(_resolve_placements(levels)).toDF(
        item_col, "sequence_id", "offset"
    )
    return pieces_with_ids.join(broadcast_if_small(placements), item_col).drop(
        item_col, tiebreak_col
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``doc_ids`` and ``ids``.

    ``offsets`` holds the start position of each piece, where attention should be reset.
    """
    token_ids = F.aggregate(
        collect_in_order("ids", "offset"), F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return packed_pieces.groupBy("sequence_id").agg(
        collect_in_order("doc_id", "offset").alias("doc_ids"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
        token_ids.alias("ids"),
    )


def _pack_levels(
    items: DataFrame,
    capacity: int,
    group_items: int,
    fan_in: int,
    fill_threshold: float,
) -> list[DataFrame]:
    """Return the item placements at each merge level. A bin's id is the id of its first item."""
    num_items, min_length, max_length = items.selectExpr(
        "count(*)", "min(length)", "max(length)"
    ).first()
    if num_items and not 0 <= min_length <= max_length <= capacity:
        raise ValueError(
            f"lengths must be from 0 to {capacity}, not {min_length} to {max_length}"
        )

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_best_fit(group, capacity)

    levels = []
    num_groups = num_items // group_items + 1
    for level in count():
        group_id = F.pmod(F.xxhash64("item", F.lit(level)), F.lit(num_groups))
        grouped = items.withColumn("group", group_id).groupBy("group")
        levels.append(
            materialize_step(grouped.applyInArrow(pack_group, _PLACEMENT_SCHEMA))
        )
        if num_groups == 1:
            return levels
        items = levels[-1].where(
            (F.col("item") == F.col("bin")) & (F.col("fill") < fill_threshold)
        )
        items = items.selectExpr("item", "fill AS length", "tie")
        two_shortest = [row.length for row in items.orderBy("length").take(2)]
        prev_num_items = num_items
        num_items = items.count()
        # After the first level, stop early if the number of underfilled bins barely decreases.
        stalled = level > 0 and num_items > max(group_items, 0.99 * prev_num_items)
        if num_items < 2 or sum(two_shortest) > capacity or stalled:
            return levels
        num_groups = max(num_items // group_items, (num_groups - 1) // fan_in) + 1


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each original item's final bin and offset by joining across the merge levels."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        placements = level.join(
            placements.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return placements


def _pack_best_fit(group: pa.Table, capacity: int) -> pa.Table:
    """Pack with best-fit decreasing: place each item, longest first, in the tightest-fitting bin."""
    group = group.sort_by(
        [("length", "descending"), ("tie", "ascending"), ("item", "ascending")]
    )
    bins, offsets, bin_loads = np.zeros((3, len(group)), np.int64)
    open_bins: list[tuple[int, int]] = []
    for row_index, length in enumerate(group["length"].to_pylist()):
        best_fit_index = bisect_left(open_bins, (length, 0))
        free_space, bin_index = (
            open_bins.pop(best_fit_index)
            if best_fit_index < len(open_bins)
            else (capacity, row_index)
        )
        bins[row_index], offsets[row_index] = bin_index, capacity - free_space
        bin_loads[bin_index] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    item_ids = group["item"].to_numpy()
    columns = [item_ids, item_ids[bins], offsets, bin_loads[bins], group["tie"]]
    return pa.table(columns, ["item", "bin", "offset", "fill", "tie"])
