"""Backfill the streaming jobs from the stored tables and return each job's final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.jobs.families import read_family_sheets
from rulefold.jobs.workbooks import saved_lines
from rulefold.model import AIR, CSER, MASTER, SAR100, RuleKind
from rulefold.operators.families import get_family_members, get_requested_families
from rulefold.operators.rule_lines import RuleTables
from rulefold.operators.squash import item_count, summarize_rules
from rulefold.session import materialize
from rulefold.sinks.target import Target
from rulefold.sources.tables import (
    as_item_table,
    read_catalog,
    read_file_table,
    read_table,
)
from rulefold.streaming import items, rules
from rulefold.streaming.runner import REPLAY_BATCHES, replay
from rulefold.streaming.workbooks import squash_delivery_stream


def stream_squash_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate each workbook's rules as deliveries arrive and return the distinct rules."""
    store = _create_target(spark, target)
    deliveries = read_file_table(spark, data_dir, "rule_workbooks")
    min_id, max_id = (
        deliveries.agg(F.min("delivery_id"), F.max("delivery_id")).fillna(0).first()
    )
    batch_id = F.expr(
        f"(delivery_id - {min_id}) div {(max_id - min_id) // REPLAY_BATCHES + 1}"
    )
    replay([deliveries], lambda stream: squash_delivery_stream(stream, store), batch_id)
    # Materialize the lines: the summary scans them twice, and opening one file per sheet
    # dominates the cost of each scan.
    rule_cols = ["folder", "workbook", "sheet", "rule_id", "first_part", "part_numbers"]
    lines = materialize(
        saved_lines(store).select(*rule_cols, "number_of_appearances", "line_no")
    )
    return summarize_rules(lines, ["folder", "workbook"]).select(
        "folder",
        "workbook",
        "sheet",
        "rule_id",
        "first_part",
        "line_count",
        "part_numbers",
        "number_of_appearances",
    )


def stream_family_split(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Route streamed AIR rows to each family's Rules and Values sheets and return sheet sizes."""
    store = _create_target(spark, target)
    catalog, family_lists = read_catalog(spark, data_dir)
    members = get_family_members(catalog, get_requested_families(family_lists))
    replay(
        _read_rule_tables(spark, data_dir, AIR),
        lambda *streams: rules.route_to_families(
            RuleTables(AIR, *streams), members, store
        ),
    )
    return (
        read_family_sheets(store)
        .groupBy("family", "sheet")
        .agg(
            F.count("*").alias("row_count"),
            item_count(),
            F.min("row_ord").alias("first_row_ord"),
            F.max("row_ord").alias("last_row_ord"),
        )
    )


def stream_cser_rule_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally count occurrences of each distinct CSER rule as lines and values arrive."""
    store = _create_target(spark, target)
    replay(
        _read_rule_tables(spark, data_dir, CSER),
        lambda *streams: rules.count_rules(RuleTables(CSER, *streams), store),
    )
    return store.read("rule_counts").drop("body_id")


def stream_unmatched_values(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the AIR values with no matching rule line after all input has been processed."""
    store = _create_target(spark, target)
    replay(
        _read_rule_tables(spark, data_dir, AIR),
        lambda *streams: rules.track_unmatched_values(RuleTables(AIR, *streams), store),
    )
    return store.read("unmatched")


def stream_pull_progress(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the AIR value rows, pulls and items received per day and branch plant."""
    store = _create_target(spark, target)
    values = read_table(spark, data_dir, AIR.values_table)
    replay([values], lambda stream: rules.track_pull_progress(stream, AIR, store))
    return store.read("progress")


def stream_active_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert streamed SAR100 rows and return the current record for each item."""
    store = _create_target(spark, target)
    df = read_table(spark, data_dir, f"{SAR100}_items")
    replay(
        [df],
        lambda stream: items.track_active_items(as_item_table(SAR100, stream), store),
    )
    return store.read("items")


def stream_item_differences(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally track the items that differ between the Master and SAR100 streams."""
    store = _create_target(spark, target)
    sources = (MASTER, SAR100)
    replay(
        [read_table(spark, data_dir, f"{source}_items") for source in sources],
        lambda *streams: items.track_differences(
            *map(as_item_table, sources, streams), store
        ),
    )
    return store.read("differences")


def _create_target(spark: SparkSession, path: str | None) -> Target:
    target = Target(spark, path)
    if target.folder.names():
        raise FileExistsError(
            f"{path} is not empty; a backfill would deliver its rows twice"
        )
    return target


def _read_rule_tables(
    spark: SparkSession, data_dir: str, kind: RuleKind
) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in (kind.rules_table, kind.values_table)
    ]
