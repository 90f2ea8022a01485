"""Incrementally maintain item records and their differences from streaming sources.

Each item's latest record is held in streaming state, so a micro-batch reads and writes only its
own items. Rows may arrive out of order; ``row_ord`` determines which one is the latest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rulefold.functions.text import quoted
from rulefold.operators.disagreements import build_comparison_struct, differing_fields
from rulefold.operators.items import ItemTable
from rulefold.operators.relational import union_all
from rulefold.sinks.target import DELETED, Table, Target
from rulefold.streaming.runner import commit_batches


def track_active_items(items: ItemTable, target: Target) -> DataStreamWriter:
    """Upsert each item's active record and ``versions`` count into the ``items`` table."""
    active = items.active(F.count("*").alias("versions"))
    records = active.select(*map(quoted, items.fields), "row_ord", "versions")
    return _upsert(records, "items", target)


def track_differences(
    reference: ItemTable, other: ItemTable, target: Target
) -> DataStreamWriter:
    """Maintain the ``differences`` table: reference items that are missing or differ in ``other``.

    An item is deleted from the table once later records resolve its differences.
    """
    fields = reference.shared_fields(other)
    source_names = [reference.name, other.name]
    records = union_all(
        table.live_rows().select(
            "item_number", build_comparison_struct(fields).alias(table.name)
        )
        for table in (reference, other)
    )
    mismatched_fields = differing_fields(*source_names, fields)
    differences = (
        records.groupBy("item_number")
        .agg(*[F.max(name).alias(name) for name in source_names])
        .where(F.col(reference.name).isNotNull())
        .select(
            "item_number",
            F.when(F.col(other.name).isNull(), "missing")
            .otherwise("differs")
            .alias("status"),
            F.array_join(mismatched_fields, ",").alias("differing_fields"),
            *[F.col(name)["row_ord"].alias(f"{name}_row_ord") for name in source_names],
            (F.array_size(mismatched_fields) == 0).alias(DELETED),
        )
    )
    return _upsert(differences, "differences", target)


def _upsert(updates: DataFrame, table_name: str, target: Target) -> DataStreamWriter:
    return commit_batches(
        updates,
        target,
        lambda batch: {table_name: Table(batch, key=["item_number"])},
        "update",
    )
