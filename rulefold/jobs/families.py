"""Partition bulk extracts by product family and deduplicate the rules within each family.

The jobs write to a subfolder of the target named after the rule kind.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.jobs.squashing import add_sheet_column
from rulefold.model import RULES_SHEET, VALUES_SHEET
from rulefold.operators.families import assign_families, get_family_members
from rulefold.operators.relational import fits_broadcast, union_all, union_tagged
from rulefold.operators.rule_lines import RuleTables
from rulefold.operators.squash import (
    build_rules_and_membership,
    sheet_sort_order,
    squashed_lines,
    build_squashed_rules,
)
from rulefold.session import (
    map_concurrently,
    materialize,
    materialize_partitioned,
    release,
)
from rulefold.sinks.files import FileLayout
from rulefold.sinks.target import Table, Target

FAMILY_SHEET_LAYOUT = FileLayout(folders=["family"], order=["row_ord"])


def split_by_family(
    tables: RuleTables, catalog: DataFrame, families: DataFrame, target: Target
) -> Target:
    """Write the ``Rules`` and ``Values`` tables partitioned by family, preserving input order.

    ``families`` must be unique on ``family``. Their previous output is replaced even if they now
    have no rows; other families are unaffected. Returns the target for the rule kind.
    """
    members = materialize(get_family_members(catalog, families))
    sheets = {
        sheet: Table(
            assign_families(df, members), FAMILY_SHEET_LAYOUT, follows="split_families"
        )
        for sheet, df in zip((RULES_SHEET, VALUES_SHEET), tables.by_name.values())
    }
    kind_target = target / tables.kind.name
    kind_target.commit(sheets | {"split_families": Table(families, key=["family"])})
    release(members)
    return kind_target


def read_family_sheets(kind_target: Target) -> DataFrame:
    """Return the union of the tables written by ``split_by_family``, tagged with ``sheet``."""
    sheet_names = filter(kind_target.has, (RULES_SHEET, VALUES_SHEET))
    return union_tagged("sheet", {name: kind_target.read(name) for name in sheet_names})


def get_pending_families(
    families: DataFrame, kind_target: Target, state_table: str
) -> DataFrame:
    """Return the ``families`` that have no matching row in ``state_table``.

    All shared columns are join keys, so extra columns such as an input hash can be used to trigger
    reprocessing when a family's inputs change.
    """
    completed_df = kind_target.read(state_table, like=families)
    join_keys = [
        column for column in families.columns if column in completed_df.columns
    ]
    return families.join(completed_df, join_keys, "left_anti")


def squash_by_family(
    tables: RuleTables,
    catalog: DataFrame,
    families: DataFrame,
    target: Target,
    lineage_rows: bool = False,
) -> DataFrame:
    """Deduplicate the rules of pending ``families`` into ``squashed``, by family and sheet.

    All families share one query plan, and an item's rules are fingerprinted once even if it belongs
    to several families. With ``lineage_rows``, each rule's lineage lists are left null and the
    ``membership`` table gets one row per rule instance instead. Returns the deduplicated rule lines
    of all completed families.
    """
    kind_target = target / tables.kind.name
    pending_df = materialize(
        get_pending_families(families, kind_target, "squashed_families")
    )
    if kind_target.has("squashed_families") and pending_df.isEmpty():
        release(pending_df)
        return kind_target.read("squashed")

    members = materialize(get_family_members(catalog, pending_df))
    # Pre-filtering by item is only worthwhile when a broadcast join avoids the shuffle.
    if fits_broadcast(members.select("item_number")):
        tables = tables.matching(F.broadcast(members), ["item_number"])
    outputs = {"squashed_families": Table(pending_df, key=["family"])}
    if lineage_rows:
        rules, membership = build_rules_and_membership(tables, members)
        outputs["membership"] = Table(membership, follows="squashed_families")
    else:
        rules = materialize(build_squashed_rules(tables, members))
    lines = add_sheet_column(squashed_lines(rules, tables), tables.kind)
    layout = FileLayout(folders=["family", "sheet"], order=sheet_sort_order())
    kind_target.commit(
        outputs | {"squashed": Table(lines, layout, follows="squashed_families")}
    )
    release(pending_df, members, rules)
    return kind_target.read("squashed")


def split_and_squash(
    tables: RuleTables,
    catalog: DataFrame,
    families: DataFrame,
    target: Target,
    lineage_rows: bool = False,
) -> DataFrame:
    """Run ``split_by_family`` and ``squash_by_family``, skipping each family's completed steps."""
    pending_df = materialize(
        get_pending_families(families, target / tables.kind.name, "split_families")
    )
    if not pending_df.isEmpty():
        split_by_family(tables, catalog, pending_df, target)
    release(pending_df)
    return squash_by_family(tables, catalog, families, target, lineage_rows)


def partition_by_book(
    extracts: Sequence[RuleTables],
    catalog: DataFrame,
    family_lists: DataFrame,
    books: list[str],
    target: Target,
) -> Iterator[tuple[str, list[RuleTables]]]:
    """Yield each of the ``books`` with only the rows that ``squash_book`` needs for it.

    Each family is processed by the first book that lists it, so a single pass over the extracts
    writes its rows to that book's temporary partition, regardless of the number of books.
    """
    book_no = F.min(F.array_position(F.lit(books), F.col("book"))).alias("book_no")
    families = family_lists.groupBy(F.col("configured_family").alias("family")).agg(
        book_no
    )

    def partition_tables(tables: RuleTables) -> RuleTables:
        kind_target = target / tables.kind.name
        steps = ("split_families", "squashed_families")
        pending_df = union_all(
            get_pending_families(families, kind_target, step) for step in steps
        )
        members = get_family_members(catalog, pending_df).join(families, "family")
        item_books = materialize(members.select("item_number", "book_no").distinct())

        def write_partitions(df: DataFrame) -> DataFrame:
            # The writer already sorts each task's rows by book, so avoid a sort-merge join.
            joined_df = df.join(item_books.hint("shuffle_hash"), "item_number")
            return materialize_partitioned(
                joined_df.select(*df.columns, "book_no"), "book_no"
            )

        partitioned_tables = tables.subset(write_partitions)
        release(item_books)
        return partitioned_tables

    partitioned_extracts = map_concurrently(target.spark, partition_tables, extracts)
    for book_number, book in enumerate(books, 1):
        yield book, [
            _filter_by_book(tables, book_number) for tables in partitioned_extracts
        ]
    release(*[df for tables in partitioned_extracts for df in tables.by_name.values()])


def squash_book(
    extracts: Sequence[RuleTables],
    catalog: DataFrame,
    families: DataFrame,
    target: Target,
) -> DataFrame:
    """Partition and deduplicate one book's families into a shared target, with row-level lineage.

    Returns the target's resulting row counts per family and ``rule_kind``, with a ``status`` of
    ``empty``, ``skipped`` (completed by an earlier run) or ``written``.
    """
    families = materialize(families)
    # Unlike a join, a literal list is pushed down to the scans, which prunes other books' files.
    family_names = [name for (name,) in families.select("family").collect()]
    partition_filter = {"family": family_names}

    def process_kind(tables: RuleTables) -> tuple[str, DataFrame]:
        kind_target = target / tables.kind.name
        completed_df = kind_target.read("squashed_families", like=families).selectExpr(
            "family", "true AS old"
        )
        split_and_squash(tables, catalog, families, target, lineage_rows=True)
        dfs_by_metric = {
            "rule_rows": kind_target.read(RULES_SHEET, partition_filter, like=families),
            "value_rows": kind_target.read(
                VALUES_SHEET, partition_filter, like=families
            ),
            "instance_count": kind_target.read("membership", like=families),
            "rule_count": kind_target.read("squashed", partition_filter).where(
                "line_no = 0"
            ),
        }
        counts = (
            union_tagged(
                "counted",
                {name: df.select("family") for name, df in dfs_by_metric.items()},
            )
            .where(F.col("family").isin(family_names))
            .groupBy("family")
            .agg(
                *[
                    F.count_if(F.col("counted") == name).alias(name)
                    for name in dfs_by_metric
                ]
            )
        )
        status = "if(rule_rows + value_rows = 0, 'empty', if(old, 'skipped', 'written')) AS status"
        report = (
            families.join(completed_df, "family", "left")
            .join(counts, "family", "left")
            .fillna(0)
        )
        return tables.kind.name, report.selectExpr("family", status, *dfs_by_metric)

    reports = dict(map_concurrently(target.spark, process_kind, extracts))
    return materialize(union_tagged("rule_kind", reports))


def _filter_by_book(tables: RuleTables, book_number: int) -> RuleTables:
    return tables.subset(
        lambda df: df.where(F.col("book_no") == book_number).drop("book_no")
    )
