"""Squash (deduplicate) each family workbook independently, skipping those already processed.

Target tables:

    AIR, CSER    the squashed lines, partitioned by workbook and sheet
    membership   instance-to-rule mapping; replaces per-line lineage lists with ``lineage_rows``
    workbooks    processed workbook names, with their source delivery and content digest
    bodies       each workbook's rule fingerprints, used to detect changes in a new delivery
    rejected     invalid deliveries, with the rejection reason
    skipped      workbooks that the latest run skipped as already processed
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.model import RULE_KINDS, RULES_SHEET, VALUES_SHEET, RuleKind
from rulefold.operators.ordering import with_ordinal, with_window_ordinal
from rulefold.operators.relational import union_all, union_tagged
from rulefold.operators.squash import (
    build_rules_and_membership,
    sheet_sort_order,
    squashed_lines,
    build_squashed_rules,
)
from rulefold.session import map_concurrently, materialize, scratch_scope
from rulefold.sinks.files import FileLayout
from rulefold.sinks.target import Table, Target
from rulefold.sources.workbooks import (
    DELIVERY,
    Workbooks,
    content_digest,
    find_deliveries,
    workbook_name_column,
)

log = logging.getLogger(__name__)

_FILE_KEY = ["folder", "file_name"]
_WORKBOOK_KEY = ["folder", "workbook"]


def squash_workbook_files(
    spark: SparkSession,
    path_glob: str,
    target_path: str,
    kind: RuleKind | None = None,
    lineage_rows: bool = False,
) -> DataFrame:
    """Squash the unprocessed workbooks matching ``path_glob`` into the ``target_path`` directory.

    If ``kind`` is omitted, source folders must be named AIR or CSER. Returns the summary from
    ``read_saved_workbooks``.
    """
    target = Target(spark, target_path)
    kinds = RULE_KINDS if kind is None else [kind]
    deliveries = find_deliveries(spark, path_glob, kind)
    skipped = squash_new_workbooks(deliveries, target, kinds, lineage_rows)
    log.info("skipped %d workbooks that %s already holds", skipped.count(), target_path)
    log.info(
        "%d deliveries are listed in its table rejected",
        target.read("rejected").count(),
    )
    return read_saved_workbooks(target)


def squash_new_workbooks(
    deliveries: DataFrame,
    target: Target,
    kinds: Sequence[RuleKind] = RULE_KINDS,
    lineage_rows: bool = False,
) -> DataFrame:
    """Squash each workbook not yet in the target, using its first valid delivery.

    Returns the ``folder`` and ``file_name`` of the workbooks skipped as already processed.
    """
    skipped = _get_finished_files(deliveries, target)
    with scratch_scope(target.spark):
        if tables := build_new_workbook_tables(deliveries, target, kinds, lineage_rows):
            target.commit(tables)
    return skipped


def build_new_workbook_tables(
    deliveries: DataFrame,
    target: Target,
    kinds: Sequence[RuleKind] = RULE_KINDS,
    lineage_rows: bool = False,
) -> dict[str, Table]:
    """Build the tables for ``squash_new_workbooks`` to commit; empty if no delivery is pending.

    Processed workbooks and previously rejected deliveries are not decoded again.
    """
    excluded_kinds = [kind.name for kind in RULE_KINDS if kind not in kinds]
    deliveries = deliveries.where(~F.col("folder").isin(excluded_kinds))
    if not target.has("workbooks"):
        workbooks = Workbooks.read(deliveries)
        return _build_squashed_tables(
            workbooks, workbooks.first_deliveries, kinds, lineage_rows
        )

    pending = _get_unrejected_deliveries(
        deliveries.join(target.read("workbooks"), _FILE_KEY, "left_anti"), target
    )
    if pending.isEmpty():
        return {}
    workbooks = Workbooks.read(deliveries, pending)
    tables = _build_squashed_tables(
        workbooks, workbooks.first_deliveries, kinds, lineage_rows
    )
    return tables | {
        "skipped": Table(_get_finished_files(deliveries, target), replace=True)
    }


def refresh_workbooks(
    deliveries: DataFrame, target: Target, lineage_rows: bool = False
) -> DataFrame:
    """Reprocess stale workbooks from their latest valid delivery.

    A workbook is stale if a newer delivery exists, or if the processed delivery is missing or its
    content has changed (e.g. an overwritten file, regardless of modification time). Returns the
    number of distinct rules kept, added and removed for every processed workbook.
    """
    processed = target.read("workbooks")
    old_ids = processed.selectExpr(
        *_FILE_KEY, "workbook", "delivery_id AS old_delivery_id"
    )
    old_bodies = target.read("bodies").withColumn("old", F.lit(True))
    with scratch_scope(target.spark):
        current_deliveries = materialize(
            deliveries.select(*DELIVERY, "modified_at", content_digest())
        )
        overwritten = processed.join(
            current_deliveries, [*DELIVERY, "content_digest"], "left_anti"
        )
        newer_deliveries = current_deliveries.join(old_ids, _FILE_KEY).where(
            "delivery_id > old_delivery_id"
        )
        candidates = union_all(
            [
                newer_deliveries,
                current_deliveries.join(overwritten, _FILE_KEY, "left_semi"),
            ]
        )
        workbooks = Workbooks.read(
            deliveries, _get_unrejected_deliveries(candidates, target)
        )
        kinds = list_saved_kinds(target)
        target.commit(
            _build_squashed_tables(
                workbooks, workbooks.last_deliveries, kinds, lineage_rows
            )
        )

    new_ids = target.read("workbooks").selectExpr(
        *_WORKBOOK_KEY, "delivery_id AS new_delivery_id"
    )
    new_bodies = target.read("bodies").withColumn("new", F.lit(True))
    change_counts = (
        old_bodies.join(new_bodies, [*_WORKBOOK_KEY, "body_id"], "full")
        .groupBy(*_WORKBOOK_KEY)
        .agg(
            F.count_if(F.col("old") & F.col("new")).alias("rules_kept"),
            F.count_if(F.col("old").isNull()).alias("rules_added"),
            F.count_if(F.col("new").isNull()).alias("rules_removed"),
        )
    )
    delivery_ids = old_ids.drop("file_name").join(new_ids, _WORKBOOK_KEY)
    return delivery_ids.join(change_counts, _WORKBOOK_KEY, "left").fillna(0)


def list_saved_kinds(target: Target) -> list[RuleKind]:
    """Return the rule kinds that have been squashed into the target."""
    return [kind for kind in RULE_KINDS if target.has(kind.name)]


def saved_lines(target: Target) -> DataFrame:
    """Return the current squashed lines of all workbooks across both rule kinds."""
    return union_all(target.read(kind.name) for kind in list_saved_kinds(target))


def read_saved_workbooks(target: Target) -> DataFrame:
    """Return each processed workbook's run number, delivery ID, and saved rule and line counts."""
    counts = (
        saved_lines(target)
        .groupBy(*_WORKBOOK_KEY)
        .agg(
            F.count_if(F.col("line_no") == 0).alias("saved_rules"),
            F.count("*").alias("saved_lines"),
        )
    )
    processed = target.read("workbooks", run_no=True).select(
        *_WORKBOOK_KEY, "run_no", "delivery_id"
    )
    return processed.join(counts, _WORKBOOK_KEY, "left").fillna(0)


def ingest_workbook_rows(deliveries: DataFrame, target: Target) -> DataFrame:
    """Load the sheets of all valid deliveries into a rules table and a values table per kind.

    Returns the union of the four tables, tagged with ``folder`` and ``sheet``.
    """
    workbooks = Workbooks.read(deliveries)
    tables = {"rejected": workbooks.rejected}
    for kind in RULE_KINDS:
        tables |= workbooks.tables(kind, workbooks.usable).by_name
    target.commit({name: Table(df, replace=True) for name, df in tables.items()})

    def read_sheets(kind: RuleKind) -> DataFrame:
        table_names = {RULES_SHEET: kind.rules_table, VALUES_SHEET: kind.values_table}
        return union_tagged(
            "sheet", {sheet: target.read(name) for sheet, name in table_names.items()}
        )

    return union_tagged("folder", {kind.name: read_sheets(kind) for kind in RULE_KINDS})


def _get_finished_files(deliveries: DataFrame, target: Target) -> DataFrame:
    file_keys = deliveries.select(*_FILE_KEY)
    return (
        target.read("workbooks", like=file_keys)
        .select(*_FILE_KEY)
        .join(file_keys, _FILE_KEY, "left_semi")
    )


def _get_unrejected_deliveries(deliveries: DataFrame, target: Target) -> DataFrame:
    """Return materialized metadata (no file content) for deliveries not previously rejected."""
    metadata = deliveries.select(*DELIVERY, "modified_at")
    return materialize(metadata.join(target.read("rejected"), DELIVERY, "left_anti"))


def _build_squashed_tables(
    workbooks: Workbooks,
    selected_deliveries: DataFrame,
    kinds: Sequence[RuleKind],
    lineage_rows: bool,
) -> dict[str, Table]:
    def squash_kind(kind: RuleKind) -> tuple[Table, dict[str, DataFrame]]:
        tables = workbooks.tables(kind, selected_deliveries)
        if lineage_rows:
            rules, membership = build_rules_and_membership(tables)
            shared_tables = {"membership": membership.drop("delivery_id")}
        else:
            rules = materialize(build_squashed_rules(tables))
            shared_tables = {}
        lines = squashed_lines(rules.where(kind.sheet().isNotNull()), tables).drop(
            "delivery_id"
        )
        lines = lines.select(
            F.lit(kind.name).alias("folder"), kind.sheet().alias("sheet"), "*"
        )
        # Use one task and one output file per sheet, unless a rule has a very large join fan-out.
        is_small = tables.heavy_instances is None
        add_ordinal = with_window_ordinal if is_small else with_ordinal
        lines = add_ordinal(
            lines, "sheet_row", sheet_sort_order(), ["workbook", "sheet"]
        )
        layout = FileLayout(
            folders=["workbook", "sheet"], order=["sheet_row"], one_file=is_small
        )
        shared_tables["bodies"] = rules.select("workbook", "body_id")
        return Table(lines, layout, follows="workbooks"), shared_tables

    kind_names = [kind.name for kind in kinds]
    lines, shared_tables = zip(
        *map_concurrently(selected_deliveries.sparkSession, squash_kind, kinds)
    )
    processed = selected_deliveries.select(
        *_FILE_KEY, workbook_name_column(), "delivery_id", "content_digest"
    )
    tables = dict(zip(kind_names, lines))
    for table_name in shared_tables[0]:
        df = union_tagged(
            "folder",
            {name: dfs[table_name] for name, dfs in zip(kind_names, shared_tables)},
        )
        tables[table_name] = Table(df, follows="workbooks")
    return tables | {
        "workbooks": Table(processed, key=_WORKBOOK_KEY),
        "rejected": Table(workbooks.rejected, key=DELIVERY),
    }
