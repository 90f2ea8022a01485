"""Validate and ingest the family workbooks in ``rule_workbooks`` and deduplicate their rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.jobs import workbooks as jobs
from rulefold.model import AIR, CSER, RuleKind
from rulefold.plans.pulls import SECOND_LOAD_START
from rulefold.sinks.target import Target
from rulefold.sources.tables import read_file_table
from rulefold.sources.workbooks import Workbooks


def squash_air_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate rules within each AIR workbook and return its P Rules and C Rules sheets."""
    return _run_workbook_squash(spark, data_dir, AIR, target)


def squash_cser_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate rules within each CSER workbook and return its CSER Rules sheet."""
    return _run_workbook_squash(spark, data_dir, CSER, target)


def squash_workbooks_resume(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff_time: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Process deliveries made before ``cutoff_time``, resume, and report which run wrote each."""
    store = Target(spark, target)
    deliveries = _read_deliveries(spark, data_dir)
    jobs.squash_new_workbooks(
        deliveries.where(F.col("modified_at") < cutoff_time), store
    )
    jobs.squash_new_workbooks(deliveries, store)
    return jobs.read_saved_workbooks(store)


def refresh_changed_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process initial deliveries, replace redelivered workbooks and count their rule changes."""
    store = Target(spark, target)
    deliveries = _read_deliveries(spark, data_dir)
    jobs.squash_new_workbooks(deliveries, store)
    return jobs.refresh_workbooks(deliveries, store)


def ingest_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest each valid delivery as typed rows with their source workbook, sheet and row number."""
    df = jobs.ingest_workbook_rows(
        _read_deliveries(spark, data_dir), Target(spark, target)
    )
    meta_cols = [
        "delivery_id",
        "folder",
        "workbook",
        "sheet",
        F.col("row_ord").alias("sheet_row"),
    ]
    return df.select(*meta_cols, *dict.fromkeys(AIR.key + AIR.content))


def workbook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivery's row counts and whether a run would process, skip or reject it."""
    inventory = Workbooks.read(_read_deliveries(spark, data_dir)).inventory
    return inventory.select(
        "delivery_id", "folder", "file_name", "status", "rule_rows", "value_rows"
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_table(spark, data_dir, "rule_workbooks")


def _run_workbook_squash(
    spark: SparkSession, data_dir: str, kind: RuleKind, target: str | None
) -> DataFrame:
    store = Target(spark, target)
    jobs.squash_new_workbooks(_read_deliveries(spark, data_dir), store, [kind])
    columns = [
        "workbook",
        "sheet",
        "sheet_row",
        "rule_id",
        *kind.content,
        *kind.lineage,
    ]
    return store.read(kind.name).select(*columns)
