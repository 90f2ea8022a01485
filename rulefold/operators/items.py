"""Normalize item records from multiple source systems to a common schema."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.functions.text import quoted
from rulefold.model import OBSOLETE, require_columns
from rulefold.operators.relational import (
    get_latest_per_key,
    repartition_by_row_count,
    get_max_task_rows,
    union_tagged,
)
from rulefold.operators.skew import find_skewed_keys


@dataclass(frozen=True)
class ItemTable:
    """A source system's wide item table: ``row_ord``, then one non-null string column per field."""

    name: str
    rows: DataFrame
    codes: dict[str, str]

    @classmethod
    def of(
        cls, name: str, rows: DataFrame, code_separator: str | None = None
    ) -> ItemTable:
        """Validate and normalize a batch or streaming DataFrame of exported rows.

        If ``code_separator`` is set, column names are parsed as ``<field><separator><code>``,
        e.g. ``unit_cost_u22``.
        """
        require_columns(rows, ["row_ord"], name)
        columns = [c for c in rows.columns if c != "row_ord"]
        fields, codes = columns, {}
        if code_separator:
            parts = [c.rpartition(code_separator) for c in columns]
            fields = [field for field, _, _ in parts]
            codes = {field: code for field, _, code in parts}
        if "" in fields or len(set(fields)) < len(fields):
            raise ValueError(
                f"{name} has an empty or repeated field name among {columns}"
            )
        field_exprs = [
            f"coalesce(CAST({quoted(column)} AS string), '') AS {quoted(field)}"
            for column, field in zip(columns, fields)
        ]
        rows = rows.selectExpr("row_ord", *field_exprs)
        require_columns(rows, ["item_number", "stocking_type_code"], name)
        return cls(name, rows, codes)

    @property
    def fields(self) -> list[str]:
        return self.rows.columns[1:]

    def shared_fields(self, other: ItemTable) -> list[str]:
        """Return the sorted fields common to both tables, excluding the item number."""
        return sorted(set(self.fields) & set(other.fields) - {"item_number"})

    def live_rows(self) -> DataFrame:
        return self.rows.where(F.col("stocking_type_code") != OBSOLETE)

    def active(self, *extra_aggs: Column) -> DataFrame:
        """Return the latest non-obsolete record for each item.

        This requires a sort, so large tables are first repartitioned to bound the rows per task.
        If a single item is too large for one task, map-side aggregation is used instead.
        """
        rows, key = self.live_rows(), ["item_number"]
        row_count = 0 if rows.isStreaming else self.rows.count()
        if (
            row_count > get_max_task_rows(rows)
            and find_skewed_keys([rows], key) is None
        ):
            rows = repartition_by_row_count(rows, key, row_count)
        return get_latest_per_key(rows, key, "row_ord", *extra_aggs)

    def head(self, rows: int) -> ItemTable:
        """Limit the table to its first rows in input order, for a trial comparison."""
        return replace(self, rows=self.rows.orderBy("row_ord").limit(rows))

    def item_status(self) -> DataFrame:
        """Return each item's ``status``: ``obsolete`` if all of its rows are, else ``active``."""
        all_obsolete = F.bool_and(F.col("stocking_type_code") == OBSOLETE)
        status = F.when(all_obsolete, "obsolete").otherwise("active")
        return self.rows.groupBy("item_number").agg(status.alias("status"))


@dataclass(frozen=True)
class ItemSources:
    """Source data for one or more independent comparisons.

    Each record remains a single row, with its cells in an array, until after the join. Each item
    is therefore shuffled once instead of once per field.

    Attributes:
        records: DataFrames by source name, with the ``scope`` columns, ``row_ord``,
            ``item_number``, ``obsolete`` and ``cells``. Blank cells are empty strings, never null.
        fields: Each ``field`` with its Master ``code`` and its index in each source's ``cells``
            as ``<source>_at`` (null if the source lacks the field). A literal array for a single
            comparison, or a DataFrame including the ``scope`` columns for multiple comparisons.
        scope: Columns that identify each independent comparison.
        key_field: Name of the field that holds the item number.
    """

    records: dict[str, DataFrame]
    fields: Column | DataFrame
    scope: tuple[str, ...] = ()
    key_field: str = "item_number"

    @classmethod
    def of(cls, tables: Sequence[ItemTable]) -> ItemSources:
        records = {
            table.name: table.rows.select(
                "row_ord",
                "item_number",
                (F.col("stocking_type_code") == OBSOLETE).alias("obsolete"),
                F.array(*map(quoted, table.fields)).alias("cells"),
            )
            for table in tables
        }
        fields: dict[str, dict] = {}
        for table in tables:
            for position, name in enumerate(table.fields):
                entry = fields.setdefault(name, {"field": name})
                entry[f"{table.name}_at"] = position
                if name in table.codes:
                    entry["code"] = table.codes[name]
        positions_ddl = ", ".join(f"{table.name}_at: int" for table in tables)
        schema = f"array<struct<field: string, code: string, {positions_ddl}>>"
        return cls(
            records, F.from_json(F.lit(json.dumps(list(fields.values()))), schema)
        )

    @property
    def item_key(self) -> list[str]:
        return [*self.scope, "item_number"]

    def active(self, name: str) -> DataFrame:
        """Return the latest non-obsolete record for each item in the named source."""
        non_obsolete = self.records[name].where(~F.col("obsolete")).drop("obsolete")
        return get_latest_per_key(non_obsolete, self.item_key, "row_ord")

    def all_records(self) -> DataFrame:
        return union_tagged("source_name", self.records)

    def sizes(self) -> DataFrame:
        """Count rows and columns per comparison and ``source_name``, including empty sources."""
        fields = self.fields
        if not self.scope:
            one_row = self.all_records().sparkSession.range(1, numPartitions=1)
            fields = one_row.select(F.inline(fields))
        source_key = [*self.scope, "source_name"]
        fields_by_source = {
            name: fields.where(f"{name}_at IS NOT NULL") for name in self.records
        }
        columns = union_tagged("source_name", fields_by_source).selectExpr(
            *source_key, "false AS is_row"
        )
        rows = self.all_records().selectExpr(*source_key, "true AS is_row")
        count_exprs = [
            "count_if(is_row) AS row_count",
            "count_if(NOT is_row) AS column_count",
        ]
        return rows.union(columns).groupBy(*source_key).agg(*map(F.expr, count_exprs))

    def per_field(self, items: DataFrame) -> DataFrame:
        """Explode per-source cell arrays into one row per field, with one cell per source.

        A cell is null if the source lacks the field or the item.
        """
        if self.scope:
            rows = items.join(self.fields, list(self.scope))
        else:
            rows = items.select("*", F.inline(self.fields))
        return rows.withColumns(
            {name: F.get(name, f"{name}_at") for name in self.records}
        )
