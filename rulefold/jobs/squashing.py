"""Squash (deduplicate) a full extract into sheets, or into rules and membership tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.model import RULE_HEADERS, RuleKind
from rulefold.operators.rule_lines import RuleTables, build_rule_lines
from rulefold.operators.squash import (
    build_rule_membership,
    sheet_sort_order,
    squash,
    get_squash_group_columns,
)
from rulefold.sinks.files import FileLayout
from rulefold.sinks.target import Table, Target

UNROUTED_SHEET = "Unrouted"


def add_sheet_column(lines: DataFrame, kind: RuleKind) -> DataFrame:
    """Add a ``sheet`` column, defaulting to ``Unrouted`` for line types with no mapped sheet."""
    return lines.withColumn("sheet", F.coalesce(kind.sheet(), F.lit(UNROUTED_SHEET)))


def squash_to_sheets(tables: RuleTables, target: Target) -> DataFrame:
    """Write the ``squashed`` table partitioned by sheet and return its lines."""
    lines = add_sheet_column(squash(tables), tables.kind)
    layout = FileLayout(folders=["sheet"], order=sheet_sort_order())
    target.commit({"squashed": Table(lines, layout, replace=True)})
    return target.read("squashed")


def export_sheets(lines: DataFrame, kind: RuleKind, target: Target) -> None:
    """Export squashed lines as CSV for spreadsheets, using the same headers as the input files.

    The table is named after the rule kind. It is partitioned by sheet, and also by workbook or
    family when those columns are present.
    """
    partition_columns = [
        c for c in ("workbook", "family", "sheet") if c in lines.columns
    ]
    output_columns = [
        c for c in ("rule_id", *kind.content, *kind.lineage) if c in lines.columns
    ]
    headers = {c: RULE_HEADERS.get(c, c) for c in output_columns}
    layout = FileLayout(
        "csv",
        partition_columns,
        sheet_sort_order(),
        headers,
        one_file="workbook" in partition_columns,
    )
    target.commit({kind.name: Table(lines, layout, replace=True)})


def squash_to_membership(
    tables: RuleTables, target: Target, members: DataFrame | None = None
) -> DataFrame:
    """Write each distinct body once to ``rules`` and each instance to ``membership``.

    Unlike the sheet format, no cell grows with a rule's instance count. Joining the two tables on
    ``rule_id`` reconstructs every instance's lines. If ``members`` is given, each family is
    squashed independently and both tables include the family name. Returns the membership table.
    """
    tables = tables.counted
    membership = build_rule_membership(tables, members)
    first_instances = membership.where("instance_no = rule_id")
    rule_key = [*get_squash_group_columns(membership, tables), "rule_id"]
    rules = build_rule_lines(tables, first_instances).select(
        *rule_key, "line_no", *tables.content
    )
    target.commit(
        {
            "rules": Table(rules, replace=True),
            "membership": Table(membership, replace=True),
        }
    )
    return target.read("membership")
