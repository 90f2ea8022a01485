"""Data quality checks for item sources: coverage, profiling, duplicates and fuzzy matching."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.functions.text import (
    INTEGER_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    empty_to_null,
    loose_key,
    quoted,
)
from rulefold.model import OBSOLETE
from rulefold.operators.items import ItemTable
from rulefold.operators.relational import (
    join_totals,
    never_broadcast,
    union_tagged,
    with_group_aggregates,
)
from rulefold.session import materialize

# Maps each inferred field type, narrowest first, to its Spark column type.
COLUMN_TYPES = {
    "empty": "string",
    "integer": "bigint",
    "decimal": "double",
    "text": "string",
}
# Number of decimal digits a double can hold without losing precision.
_EXACT_DIGITS = 15


def active_cells(tables: Sequence[ItemTable]) -> DataFrame:
    """Unpivot the active records to one row per source, item and field."""

    def unpivot_active(table: ItemTable) -> DataFrame:
        unpivoted = table.active().unpivot(
            ["item_number", "row_ord"],
            list(map(quoted, table.fields)),
            "field",
            "cell_value",
        )
        return unpivoted.select("item_number", "field", "cell_value", "row_ord")

    return union_tagged(
        "source_name", {table.name: unpivot_active(table) for table in tables}
    )


def compute_source_coverage(tables: Sequence[ItemTable]) -> DataFrame:
    """Return each item's status (active, obsolete or absent) and row count in every source."""
    dfs = {
        table.name: table.rows.select("item_number", "stocking_type_code")
        for table in tables
    }
    statuses, counts = [], []
    for name in dfs:
        in_source = F.col("source_name") == name
        status = (
            F.when(
                F.count_if(in_source & (F.col("stocking_type_code") != OBSOLETE)) > 0,
                "active",
            )
            .when(F.count_if(in_source) > 0, "obsolete")
            .otherwise("absent")
        )
        statuses.append(status.alias(f"{name}_status"))
        counts.append(F.count_if(in_source).alias(f"{name}_rows"))
    return (
        union_tagged("source_name", dfs).groupBy("item_number").agg(*statuses, *counts)
    )


def find_overwritten_values(tables: Sequence[ItemTable]) -> DataFrame:
    """Return the values lost when deduplication keeps a later row for the same item.

    Avoids broadcast joins: Spark estimates an array as a single element, so it would treat entire
    sources as small enough to broadcast.
    """

    def find_duplicates(table: ItemTable) -> ItemTable:
        df = table.live_rows()
        duplicate_keys = (
            df.groupBy("item_number").count().where("count > 1").hint("shuffle_hash")
        )
        df = join_totals(df, duplicate_keys, ["item_number"], "left_semi")
        return replace(table, rows=materialize(df))

    def diff_with_latest(table: ItemTable) -> DataFrame:
        def build_columns(prefix: str) -> list:
            cells = F.array(*map(quoted, table.fields)).alias(f"{prefix}_value")
            return ["item_number", F.col("row_ord").alias(f"{prefix}_row_ord"), cells]

        candidates = table.live_rows().select(*build_columns("lost"))
        latest = never_broadcast(table.active().select(*build_columns("kept")))
        cells = F.arrays_zip(
            F.lit(table.fields).alias("field"), "lost_value", "kept_value"
        )
        return (
            join_totals(candidates, latest, ["item_number"])
            .where("lost_row_ord < kept_row_ord")
            .select("item_number", "lost_row_ord", "kept_row_ord", F.inline(cells))
            .where("lost_value != kept_value")
            .select(
                "item_number",
                "field",
                "lost_row_ord",
                "lost_value",
                "kept_row_ord",
                "kept_value",
            )
        )

    return union_tagged(
        "source_name", {t.name: diff_with_latest(find_duplicates(t)) for t in tables}
    )


def profile_fields(tables: Sequence[ItemTable]) -> DataFrame:
    """Profile each source field: blank count, distinct count, maximum length and top value."""
    cells = {
        table.name: table.rows.unpivot("row_ord", None, "field", "text")
        for table in tables
    }
    non_blank = F.col("text") != ""
    profiles = (
        union_tagged("source_name", cells)
        .groupBy("source_name", "field", "text")
        .count()
        .groupBy("source_name", "field")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(~non_blank, F.col("count"))).alias("blank_count"),
            F.count_if(non_blank).alias("distinct_count"),
            F.max(F.length("text")).cast("bigint").alias("max_length"),
            F.min(F.when(non_blank, F.struct(-F.col("count"), "text")))["text"].alias(
                "top_value"
            ),
            F.max(F.when(non_blank, F.col("count"))).alias("top_count"),
        )
    )
    # List the fields from the schema so that empty sources still appear in the profile.
    one_row = tables[0].rows.sparkSession.range(1, numPartitions=1)
    fields = {
        t.name: one_row.select(F.explode(F.lit(t.fields)).alias("field"))
        for t in tables
    }
    all_fields = union_tagged("source_name", fields)
    return all_fields.join(profiles, ["source_name", "field"], "left").fillna(0)


def infer_types(table: ItemTable, keep_digits: bool = False) -> dict[str, str]:
    """Infer each field's type from all rows: ``empty``, ``integer``, ``decimal`` or ``text``.

    Numbers must be plain decimals after trimming, and the item number is always text. With
    ``keep_digits``, fields that would lose a leading zero or precision are also treated as text.
    """

    def get_type_rank(cell: Column) -> Column:
        trimmed = F.trim(cell)
        is_lossy = trimmed.rlike(r"\A0[0-9]") | (F.length(trimmed) > _EXACT_DIGITS)
        return (
            F.when(cell == "", 0)
            .when(~trimmed.rlike(PLAIN_DECIMAL_PATTERN) | (is_lossy & keep_digits), 3)
            .when(
                trimmed.rlike(INTEGER_PATTERN) & trimmed.try_cast("bigint").isNotNull(),
                1,
            )
            .otherwise(2)
        )

    ranks = table.rows.agg(
        *[F.max(get_type_rank(F.col(quoted(f)))) for f in table.fields]
    ).first()
    types = {
        field: [*COLUMN_TYPES][rank or 0] for field, rank in zip(table.fields, ranks)
    }
    return types | {"item_number": "text"}


def cast_fields(table: ItemTable, types: dict[str, str]) -> DataFrame:
    """Cast each field of the wide table to its inferred type, converting blanks to null."""
    cells = {field: empty_to_null(F.col(quoted(field))) for field in table.fields}
    typed = [
        cell.cast(COLUMN_TYPES[types[field]]).alias(field)
        for field, cell in cells.items()
    ]
    return table.rows.select("row_ord", *typed)


def unpivot_typed_cells(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    """Unpivot a ``cast_fields`` result to one row per cell, with one value column per type."""

    def build_cell_struct(field: str) -> Column:
        values = [
            (F.col(quoted(field)) if type_name == types[field] else F.lit(None))
            .cast(COLUMN_TYPES[type_name])
            .alias(f"{type_name}_value")
            for type_name in ("integer", "decimal", "text")
        ]
        metadata = F.lit(field).alias("field"), F.lit(types[field]).alias(
            "inferred_type"
        )
        return F.struct(*metadata, *values)

    return rows.select("row_ord", F.inline(F.array(*map(build_cell_struct, types))))


def fuzzy_match_item_numbers(baseline: ItemTable, other: ItemTable) -> DataFrame:
    """Match item numbers unique to each source on a normalized key, to find retyped variants.

    A pair is ``ambiguous`` if other unmatched numbers in either source share its ``loose_key``.
    """
    item_numbers = {
        table.name: table.rows.select("item_number") for table in (baseline, other)
    }
    unmatched = materialize(
        union_tagged("source_name", item_numbers)
        .groupBy("item_number")
        .agg(
            *[
                F.bool_or(F.col("source_name") == name).alias(name)
                for name in item_numbers
            ]
        )
        .where(F.col(baseline.name) != F.col(other.name))
        .withColumn("loose_key", loose_key(F.col("item_number")))
        .where(F.col("loose_key") != "")
    )
    flagged = with_group_aggregates(
        unmatched, ["loose_key"], (F.count("*") > 2).alias("ambiguous")
    )
    item_cols = [f"{name}_item" for name in item_numbers]
    left = flagged.where(baseline.name).withColumnRenamed("item_number", item_cols[0])
    right = unmatched.where(other.name).withColumnRenamed("item_number", item_cols[1])
    return left.join(right, "loose_key").select(*item_cols, "loose_key", "ambiguous")
