"""Audit the pulls that produced the extracts, merge re-pulled items and batch keys to re-pull."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.jobs.pulls import (
    merge_pulls,
    read_merged_tables,
    quarantine_rows,
    write_key_batches,
)
from rulefold.jobs.rule_library import merge_load_into_library, read_library_rules
from rulefold.model import AIR
from rulefold.operators.pulls import (
    audit_plants,
    diff_consecutive_pulls,
    find_items_to_repull,
)
from rulefold.operators.relational import union_all, union_tagged
from rulefold.operators.rule_lines import RuleTables
from rulefold.session import map_concurrently
from rulefold.sinks.target import Target
from rulefold.sources.tables import read_all_rules, read_rules, read_table

# Default cutoff for the queries that split their input into two incremental loads.
SECOND_LOAD_START = datetime(2024, 3, 11, tzinfo=UTC)


def merge_repulled_items(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Upsert each item's latest pull into the four stored tables and return their rows."""
    store = Target(spark, target)

    def merge_loads(tables: RuleTables) -> DataFrame:
        for load in _split_at_cutoff(tables, cutoff):
            merge_pulls(load, store)
        return union_tagged(
            "source_table", read_merged_tables(store, tables.kind).by_name
        )

    merged = union_all(
        map_concurrently(spark, merge_loads, read_all_rules(spark, data_dir))
    )
    return merged.select(
        "source_table", "row_ord", "item_number", "rule_no", "seq", "pulled_at"
    )


def rule_library_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Return the library of distinct AIR rules after upserting two loads split at ``cutoff``."""
    store = Target(spark, target)
    for load_no, load in enumerate(
        _split_at_cutoff(read_rules(spark, data_dir, AIR), cutoff), start=1
    ):
        merge_load_into_library(load, load_no, store)
    return read_library_rules(store)


def repull_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AIR rules added, removed or changed between consecutive pulls of an item."""
    return diff_consecutive_pulls(read_rules(spark, data_dir, AIR))


def pull_plant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pull against the expected branch plant and flag the pulls to rerun."""
    return audit_plants(read_all_rules(spark, data_dir))


def rule_row_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List each problem in rule or value rows that squashing would drop, duplicate or alter."""
    invalid_rows = quarantine_rows(
        read_all_rules(spark, data_dir), Target(spark, target)
    )
    problem = F.explode("problems").alias("problem")
    return invalid_rows.select(
        "source_table", "row_ord", problem, "item_number", "rule_no"
    )


def item_key_batches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the catalog's item numbers in batches of 250, for re-pulling their rules."""
    return write_key_batches(
        read_table(spark, data_dir, "family_catalog"), Target(spark, target)
    )


def repull_key_batches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write key batches for the items whose latest pull came from the wrong branch plant."""
    items = find_items_to_repull(read_all_rules(spark, data_dir))
    return write_key_batches(items, Target(spark, target))


def _split_at_cutoff(tables: RuleTables, cutoff: datetime) -> list[RuleTables]:
    before_cutoff = F.col("pulled_at") < cutoff
    return [
        tables.subset(lambda df: df.where(before_cutoff)),
        tables.subset(lambda df: df.where(~before_cutoff)),
    ]
