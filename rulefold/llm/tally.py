"""Per-key sums that are pre-aggregated within a task and shuffled as compressed binary cells.

One Spark row per n-gram takes about five times as much space as the same n-gram in a cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from rulefold.llm.batches import hash_columns, iter_run_bounds

# Maximum number of cells a tally is split into, so that each stays large enough to compress well.
FAN_OUT = 1024

_CELLS_SCHEMA = "part bigint, cell binary"
_ROWS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Tally:
    """A columnar table of int64 ``keys`` and float64 ``amounts``, both shaped (columns, rows)."""

    keys: np.ndarray
    amounts: np.ndarray

    def __len__(self) -> int:
        return self.keys.shape[1]

    def take(self, rows: np.ndarray) -> Tally:
        return Tally(self.keys.take(rows, axis=1), self.amounts.take(rows, axis=1))

    def summed(self) -> Tally:
        """Sum the amounts by key, returning the keys in order of first appearance."""
        groups, unique_hashes = pd.factorize(hash_columns(self.keys))
        key_indices = np.empty(len(unique_hashes), np.int64)
        key_indices[groups] = np.arange(len(self))
        sums = [
            np.bincount(groups, amount, len(unique_hashes)) for amount in self.amounts
        ]
        return Tally(self.keys.take(key_indices, axis=1), np.array(sums, np.float64))

    def cell(self) -> bytes:
        """Serialize to the key and amount column counts, followed by the compressed columns.

        Each column's bytes are grouped by significance (byte shuffling) to improve compression.
        """
        columns = np.vstack([self.keys, self.amounts.view(np.int64)])
        byte_planes = (
            columns.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1)
        )
        return bytes([len(self.keys), len(self.amounts)]) + zstandard.compress(
            byte_planes.tobytes(), 1
        )


PartitionedTallies = Iterator[tuple[Tally, np.ndarray]]


def shuffle_tallies(
    rows: DataFrame,
    address: Callable[[Iterable[pa.RecordBatch]], PartitionedTallies],
    num_partitions: int,
) -> DataFrame:
    """Partition and serialize tallies into rows of ``part`` (the partition id) and ``cell``.

    ``address`` runs in each task and yields tallies with the partition id of each row. If
    ``num_partitions`` exceeds ``FAN_OUT``, rows are routed through several increasingly
    fine-grained shuffles. A row's partition depends only on the row, so task retries are safe.
    """
    groups = FAN_OUT
    while groups < num_partitions:
        cells = rows.mapInArrow(
            partial(_serialize_tallies, address=address, groups=groups), _CELLS_SCHEMA
        )
        rows = cells.hint("rebalance", "part").sortWithinPartitions("part")
        address = _restore_partition_ids
        groups = groups * FAN_OUT
    return rows.mapInArrow(partial(_serialize_tallies, address=address), _CELLS_SCHEMA)


def read_cell(cell: bytes) -> Tally:
    key_width, amount_width = cell[:2]
    byte_planes = np.frombuffer(zstandard.decompress(cell[2:]), np.uint8)
    byte_planes = byte_planes.reshape(key_width + amount_width, 8, -1)
    columns = np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view(np.int64)[
        ..., 0
    ]
    return Tally(columns[:key_width], columns[key_width:].view(np.float64))


def deserialize_tallies(cells: Iterable[bytes]) -> Iterator[Tally]:
    """Deserialize cells into tallies of about a million rows each."""
    buffer, buffered_rows = [], 0
    for tally in map(read_cell, cells):
        buffer.append(tally)
        buffered_rows += len(tally)
        if buffered_rows >= _ROWS_AT_ONCE:
            yield _concat_tallies(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield _concat_tallies(buffer)


def sum_tallies(batches: Iterable[pa.RecordBatch]) -> Tally:
    """Sum one partition's cells by key. Memory scales with distinct keys, not with input rows."""
    total = []
    for tally in deserialize_tallies(
        cell.as_py() for batch in batches for cell in batch["cell"]
    ):
        total = [_concat_tallies([*total, tally]).summed()]
    return total[0]


def _serialize_tallies(
    batches: Iterable[pa.RecordBatch], address: Callable, groups: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Serialize each tally into one cell per partition.

    If ``groups`` is set, partitions are bucketed into that many groups with one cell each, and the
    partition id is appended as the last key column.
    """
    for tally, partition_ids in address(batches):
        if groups:
            tally, partition_ids = (
                Tally(np.vstack([tally.keys, partition_ids]), tally.amounts),
                partition_ids % groups,
            )
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
            kind="stable",
        )
        partition_ids = partition_ids[order]
        cells = {
            partition_ids[start]: tally.take(order[start:end]).cell()
            for start, end in iter_run_bounds(partition_ids)
        }
        columns = [
            pa.array(list(cells), pa.int64()),
            pa.array(list(cells.values()), pa.binary()),
        ]
        yield pa.record_batch(columns, ["part", "cell"])


def _restore_partition_ids(batches: Iterable[pa.RecordBatch]) -> PartitionedTallies:
    for tally in deserialize_tallies(
        cell.as_py() for batch in batches for cell in batch["cell"]
    ):
        yield Tally(tally.keys[:-1], tally.amounts), tally.keys[-1]


def _concat_tallies(tallies: list[Tally]) -> Tally:
    return Tally(
        np.hstack([t.keys for t in tallies]), np.hstack([t.amounts for t in tallies])
    )
