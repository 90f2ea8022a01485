"""Resolve differences by upserting the authoritative system's items into a copy of another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.functions.text import quoted
from rulefold.operators.items import ItemTable
from rulefold.operators.relational import never_broadcast
from rulefold.session import materialize
from rulefold.sinks.target import Table, Target


def initialize_items(table: ItemTable, target: Target) -> None:
    """Initialize the target's ``items`` table with the active records of ``table``."""
    active_df = table.active().select(*map(quoted, table.fields))
    target.commit({"items": Table(active_df, key=["item_number"], replace=True)})


def upsert_items(source: ItemTable, target: Target) -> DataFrame:
    """Upsert the active records of ``source`` into ``items``. Nothing is deleted.

    Only changed records are written, and each changed cell is appended to ``change_log`` with its
    old and new value. Fields missing from the source keep their value, or are empty on insert.

    Returns the stored items, each with its ``merge_action``.
    """
    existing_df = target.read("items")
    fields = [c for c in existing_df.columns if c != "item_number"]
    old, incoming = F.col("old"), F.col("lead")
    new_values = {
        f: incoming[f] if f in source.fields else F.coalesce(old[f], F.lit(""))
        for f in fields
    }
    merge_action = (
        F.when(incoming.isNull(), "unmatched")
        .when(old.isNull(), "inserted")
        .when(old == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    is_changed = F.col("merge_action").isin("inserted", "updated")
    change_pair = F.when(is_changed, F.struct("old", "new")).alias("pair")
    source_df = source.active().select("item_number", F.struct("*").alias("lead"))
    merged_df = materialize(
        existing_df.select("item_number", F.struct(*map(quoted, fields)).alias("old"))
        .join(source_df, "item_number", "full")
        .withColumn(
            "new", F.struct(*[value.alias(f) for f, value in new_values.items()])
        )
        .withColumn("merge_action", merge_action)
        .select("item_number", "merge_action", change_pair)
    )

    changed_df = merged_df.where(is_changed).select(
        "item_number", "merge_action", "pair.*"
    )
    stack_args = [arg for f in fields for arg in (F.lit(f), old[f], F.col("new")[f])]
    change_log_df = changed_df.select(
        "item_number",
        "merge_action",
        F.stack(F.lit(len(fields)), *stack_args).alias(
            "field", "old_value", "new_value"
        ),
    ).where("old_value IS DISTINCT FROM new_value")
    upserts_df = changed_df.select("item_number", "new.*").select(
        *map(quoted, existing_df.columns)
    )
    target.commit(
        {
            "items": Table(upserts_df, key=["item_number"]),
            "change_log": Table(change_log_df),
        }
    )
    return target.read("items").join(
        never_broadcast(merged_df.drop("pair")), "item_number"
    )
