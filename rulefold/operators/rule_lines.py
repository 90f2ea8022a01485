"""Build lines, instances and body fingerprints from raw rule and value rows.

An *instance* is one item's copy of a rule. Its *lines* are its rule rows, each repeated for every
matching value, followed by the values that have no matching rule row. Its *body* is the ordered
content of those lines; ``body_id`` is the body's fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefold.functions.fingerprint import digest_to_hex, digest, aggregate_set_digest
from rulefold.model import RuleKind, require_columns
from rulefold.operators.ordering import with_ordinal, with_window_ordinal
from rulefold.operators.relational import (
    join_null_safe,
    build_key_filter,
    repartition_by_row_count,
    union_all,
)
from rulefold.operators.skew import (
    can_be_skewed,
    find_skewed_groups,
    find_skewed_keys,
    salted_join,
)
from rulefold.session import materialize


@dataclass(frozen=True, eq=False)
class RuleTables:
    """The rules and values tables for one rule kind.

    Attributes:
        kind: Defines the key and content columns.
        rules: One row per rule line, with its input position in ``row_ord``.
        values: One row per listed value, also with ``row_ord``. None if the extract has no values.
        scope: Columns that identify independent extracts, such as each row's source workbook.
        small_scopes: Whether each scope's input (e.g. a workbook) is guaranteed to fit in one task.
        row_count: Upper bound on the combined row count of both tables; see ``counted``.
    """

    kind: RuleKind
    rules: DataFrame
    values: DataFrame | None = None
    scope: tuple[str, ...] = ()
    small_scopes: bool = False
    row_count: int | None = None
    _subset_of: RuleTables | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        common_columns = [*self.scope, "row_ord"]
        require_columns(
            self.rules, common_columns + self.kind.rule_columns, self.kind.rules_table
        )
        if self.values is not None:
            require_columns(
                self.values,
                common_columns + self.kind.value_columns,
                self.kind.values_table,
            )

    @property
    def by_name(self) -> dict[str, DataFrame]:
        """The available tables, keyed by name (e.g. ``air_rules``)."""
        tables = {
            self.kind.rules_table: self.rules,
            self.kind.values_table: self.values,
        }
        return {name: rows for name, rows in tables.items() if rows is not None}

    @property
    def instance_key(self) -> list[str]:
        return [*self.scope, *self.kind.key]

    @property
    def line_key(self) -> list[str]:
        return [*self.scope, *self.kind.line_key]

    @property
    def content(self) -> list[str]:
        return [
            c
            for c in self.kind.content
            if self.values is not None or c != "segment_value"
        ]

    @cached_property
    def counted(self) -> RuleTables:
        """These tables with ``row_count`` populated, for jobs that build the lines repeatedly.

        With a known count, rows are shuffled once instead of twice at the cost of an extra sort,
        and the count determines the number of partitions.
        """
        if self.row_count is not None:
            return self
        return replace(self, row_count=self.all_rows("row_ord").count())

    @cached_property
    def heavy_instances(self) -> DataFrame | None:
        """Skewed instances with too many lines for one task, or None. Subsets reuse this result."""
        if self._subset_of is not None:
            return self._subset_of.heavy_instances
        return self._suspects and find_skewed_groups(
            self._suspects, self.line_key, self.instance_key
        )

    @cached_property
    def heavy_lines(self) -> DataFrame | None:
        """Line keys within skewed instances that are themselves too large for one task."""
        if self.heavy_instances is None:
            return None
        if self._subset_of is not None:
            return self._subset_of.heavy_lines
        return find_skewed_keys(self._suspects, self.line_key)

    @cached_property
    def _suspects(self) -> list[DataFrame] | None:
        """Rows of candidate instances, which would be skewed if all their rows shared a line key.

        Counting per instance shuffles far less than counting per line, and rarely finds candidates.
        """
        tables = list(self.by_name.values())
        candidate_keys = find_skewed_keys(tables, self.instance_key)
        if candidate_keys is None:
            return None
        return [
            join_null_safe(table, candidate_keys, self.instance_key, "left_semi")
            for table in tables
        ]

    def at_most(self, row_count: int, max_instance_rows: int) -> RuleTables:
        """Return these tables with known upper bounds on the total and per-instance row counts.

        This avoids a scan to count the rows, and skips skew detection if no instance can be skewed.
        """
        skew_source = self
        if not can_be_skewed(self.rules, max_instance_rows):
            skew_source = replace(
                self.subset(lambda rows: rows.limit(0)), _subset_of=None
            )
        return replace(self, row_count=row_count, _subset_of=skew_source)

    def all_rows(self, *columns: str) -> DataFrame:
        """Select the given columns from both tables and union the results."""
        return union_all(rows.select(*columns) for rows in self.by_name.values())

    def subset(self, row_filter: Callable[[DataFrame], DataFrame]) -> RuleTables:
        """Apply the same row filter to both tables."""
        values = None if self.values is None else row_filter(self.values)
        return replace(
            self, rules=row_filter(self.rules), values=values, _subset_of=self
        )

    def matching(self, keys: DataFrame, on: list[str]) -> RuleTables:
        """Semi-join both tables to ``keys`` using the ``on`` columns."""
        return self.subset(lambda rows: rows.join(keys.select(*on), on, "left_semi"))


def join_rule_values(tables: RuleTables) -> DataFrame:
    """Full outer join rule rows to their values on null-safe keys. Duplicate keys multiply rows.

    ``rule_row_ord`` and ``value_row_ord`` identify each line's source rows (null if unmatched).
    """
    return _full_join_values(tables, tables.heavy_lines)


def build_rule_lines(
    tables: RuleTables, instances: DataFrame | None = None
) -> DataFrame:
    """Build the lines of every instance, with their position in the body as ``line_no``.

    If a materialized ``instances`` table is given, each of its rows is expanded into that
    instance's lines and all other instances are skipped.
    """
    content_columns = [F.col(c) for c in tables.content if c not in tables.kind.key]
    return _build_numbered_lines(tables, content_columns, instances)


def compute_line_digests(
    tables: RuleTables, instances: DataFrame | None = None
) -> DataFrame:
    """Like ``build_rule_lines``, but hash position and content into a single ``line`` digest."""
    lines = _build_numbered_lines(
        tables, [digest(*tables.content).alias("line")], instances
    )
    return lines.withColumn("line", digest("line_no", "line"))


def rule_instances(tables: RuleTables) -> DataFrame:
    """Return one row per instance, with its ``body_id`` and ``line_count``."""
    return (
        compute_line_digests(tables)
        .groupBy(*tables.instance_key)
        .agg(
            digest_to_hex(aggregate_set_digest("line")).alias("body_id"),
            F.count("*").alias("line_count"),
        )
    )


def _full_join_values(tables: RuleTables, skewed_keys: DataFrame | None) -> DataFrame:
    join_keys = tables.line_key
    rule_columns = [*tables.scope, *tables.kind.rule_columns]
    rules = tables.rules.selectExpr("row_ord AS rule_row_ord", *rule_columns)
    if tables.values is None:
        lines = rules.withColumn("value_row_ord", F.lit(None).cast("bigint"))
    else:
        values = tables.values.selectExpr(
            "row_ord AS value_row_ord", *join_keys, "segment_value"
        )
        lines = salted_join([rules, values], join_keys, skewed_keys)
    columns = dict.fromkeys(tables.instance_key + tables.content)
    return lines.select("rule_row_ord", "value_row_ord", *columns)


def _join_values_by_instance(tables: RuleTables) -> DataFrame:
    """Return the same rows as ``_full_join_values``, partitioned by instance.

    A full join would not preserve that partitioning. Instead, the rule rows of each line key are
    numbered, and each value is replicated once per number.
    """
    join_keys = tables.line_key
    payload_columns = [c for c in tables.kind.rule_columns if c not in join_keys]
    rule_struct = F.struct(
        F.col("row_ord").alias("rule_row_ord"), *payload_columns
    ).alias("rule")
    values = tables.values.selectExpr(
        *join_keys, "row_ord AS value_row_ord", "segment_value"
    )
    rows = union_all([tables.rules.select(*join_keys, rule_struct), values])
    running_window = (
        Window.partitionBy(*join_keys)
        .orderBy("listed")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line_window = Window.partitionBy(*join_keys, "copy")
    return (
        repartition_by_row_count(rows, tables.instance_key, tables.row_count)
        .withColumn("listed", F.isnull("rule"))
        .withColumn("seen", F.count("rule").over(running_window))
        .withColumn(
            "copy",
            F.explode(F.expr("sequence(if(listed, least(seen, 1), seen), seen)")),
        )
        .withColumns(
            {
                "rule": F.first("rule", ignorenulls=True).over(line_window),
                "has_values": F.bool_or("listed").over(line_window),
            }
        )
        .where("listed OR NOT has_values")
        .select("*", "rule.*")
        .select(
            "rule_row_ord",
            "value_row_ord",
            *join_keys,
            *payload_columns,
            "segment_value",
        )
    )


def _build_numbered_lines(
    tables: RuleTables, columns: list[Column], instances: DataFrame | None = None
) -> DataFrame:
    """Return each line's instance key, ``columns`` and ``line_no``, dropping rows with a null key.

    Skewed instances are split off at the scan and never shuffled by instance key alone.
    """
    key = tables.instance_key
    ordinal_columns = ["rule_row_ord", "value_row_ord"]
    order = [F.col(c).asc_nulls_last() for c in ordinal_columns]
    key_not_null = " AND ".join(f"{c} IS NOT NULL" for c in key)
    skewed_instances = tables.heavy_instances

    def build_lines(skewed: bool) -> DataFrame:
        def filter_by_skew(rows: DataFrame) -> DataFrame:
            rows = rows.where(key_not_null)
            how = "left_semi" if skewed else "left_anti"
            return (
                rows
                if skewed_instances is None
                else rows.join(skewed_instances, key, how)
            )

        filtered_tables = tables.subset(filter_by_skew)
        if instances is not None:
            target_instances = (
                materialize(filter_by_skew(instances)) if skewed else instances
            )
            filtered_tables = filtered_tables.subset(
                build_key_filter(target_instances.select(*key))
            )
        if skewed or tables.row_count is None or tables.values is None:
            lines = _full_join_values(
                filtered_tables, tables.heavy_lines if skewed else None
            )
        else:
            lines = _join_values_by_instance(filtered_tables)
        add_ordinal = with_ordinal if skewed else with_window_ordinal
        lines = add_ordinal(
            lines.select(*key, *columns, *ordinal_columns), "line_no", order, key
        )
        return (lines if instances is None else lines.join(target_instances, key)).drop(
            *ordinal_columns
        )

    non_skewed_lines = build_lines(skewed=False)
    return (
        non_skewed_lines
        if skewed_instances is None
        else non_skewed_lines.unionByName(build_lines(skewed=True))
    )
