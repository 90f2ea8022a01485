"""Compare the item records of Master, MACP and SAR100 and write the reports as CSV."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.functions.encodings import UTF_8
from rulefold.model import ITEM_SOURCES
from rulefold.operators.compare import (
    CHUNK_ITEMS,
    build_chunk_manifest,
    build_difference_report,
    build_full_comparison,
    join_source_records,
)
from rulefold.operators.item_quality import (
    active_cells,
    infer_types,
    unpivot_typed_cells,
    cast_fields,
)
from rulefold.operators.items import ItemSources, ItemTable
from rulefold.operators.relational import union_tagged
from rulefold.session import map_concurrently, materialize
from rulefold.sinks.files import FileLayout
from rulefold.sinks.target import Table, Target
from rulefold.sources.csv_files import CsvFiles, find_rejects
from rulefold.sources.item_exports import (
    validate_exports,
    unpivot_exports,
    build_export_sources,
    build_export_table,
    find_exports,
    parse_exports,
)

# Maps report column names to CSV headers.
REPORT_HEADERS = {
    "item_number": "Item Number",
    "field": "Field",
    "code": "Code",
    "description": "Description",
    "master": "Master",
    "macp": "MACP",
    "sar100": "SAR100",
}


def compare_export_folders(
    spark: SparkSession, folders: str, target: str, encoding: str = UTF_8
) -> DataFrame:
    """Write the full comparison for every export folder matching the glob ``folders``."""
    sink = Target(spark, target)
    sources = load_export_sources(find_exports(spark, folders, encoding), sink)
    return write_full_comparison(sources, sink)


def report_export_folders(
    spark: SparkSession,
    folders: str,
    target: str,
    chunk_items: int = CHUNK_ITEMS,
    encoding: str = UTF_8,
) -> DataFrame:
    """Write the difference report for every export folder matching the glob ``folders``."""
    sink = Target(spark, target)
    sources = load_export_sources(find_exports(spark, folders, encoding), sink)
    return write_difference_report(sources, sink, chunk_items)


def write_typed_export_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    encoding: str = UTF_8,
    keep_digits: bool = False,
) -> DataFrame:
    """Run ``write_typed_tables`` on one folder's exports; malformed records go to ``rejected``."""
    sink = Target(spark, target)
    validated = validate_exports(find_exports(spark, folder, encoding))
    folder_name = folder.rstrip("/").rpartition("/")[2]
    sink.commit(
        {
            "rejected": Table(
                find_rejects(validated, "folder", "source_name"), replace=True
            )
        }
    )
    tables = [
        build_export_table(validated, folder_name, source) for source in ITEM_SOURCES
    ]
    return write_typed_tables(tables, sink, keep_digits)


def load_export_sources(exports: CsvFiles, target: Target) -> ItemSources:
    """Load complete export folders, writing rejects to ``rejected`` and ``rejected_folders``."""
    parsed, folders = parse_exports(validate_exports(exports))
    target.commit(
        {
            "rejected": Table(
                find_rejects(parsed, "folder", "source_name"), replace=True
            ),
            "rejected_folders": Table(
                folders.where("NOT complete").select("folder"), replace=True
            ),
        }
    )
    return build_export_sources(parsed, folders)


def write_full_comparison(sources: ItemSources, target: Target) -> DataFrame:
    """Write and return a side-by-side comparison of every item and field across all sources.

    Tables: ``comparison``, ``merged_cells`` (the same without codes), ``source_sizes`` and
    ``unnumbered`` (the rows without an item number).
    """
    comparison_df = build_full_comparison(
        sources, materialize(join_source_records(sources))
    )
    records_df = sources.all_records()
    # Sort only when writing multiple comparisons, to keep the file count per partition low.
    layout = FileLayout(
        "csv", sources.scope, order=["item_number"] if sources.scope else []
    )
    target.commit(
        {
            "comparison": _build_report_table(comparison_df, layout),
            "merged_cells": _build_report_table(comparison_df.drop("code"), layout),
            "source_sizes": Table(sources.sizes(), replace=True),
            "unnumbered": Table(
                records_df.where(F.col("item_number") == ""), replace=True
            ),
        }
    )
    return comparison_df


def write_difference_report(
    sources: ItemSources, target: Target, chunk_items: int = CHUNK_ITEMS
) -> DataFrame:
    """Write and return the fields that differ between Master and SAR100.

    Tables: ``differences`` (one file per chunk, partitioned by chunk number because item numbers
    may contain slashes), ``manifest`` (each chunk's label and size) and ``obsolete`` (skipped rows).
    """
    report_df = materialize(build_difference_report(sources, chunk_items))
    obsolete_df = sources.all_records().where("obsolete").drop("obsolete", "cells")
    layout = FileLayout(
        "csv", [*sources.scope, "chunk"], ["item_number", "field"], one_file=True
    )
    target.commit(
        {
            "differences": _build_report_table(report_df, layout),
            "manifest": Table(
                build_chunk_manifest(report_df, sources.scope), replace=True
            ),
            "obsolete": Table(obsolete_df, replace=True),
        }
    )
    return report_df


def ingest_export_cells(exports: CsvFiles, target: Target) -> DataFrame:
    """Write and return the ``cells`` table: all valid exports, unpivoted to one row per cell."""
    validated = validate_exports(exports)
    target.commit(
        {
            "cells": Table(unpivot_exports(validated), replace=True),
            "rejected": Table(
                find_rejects(validated, "folder", "source_name"), replace=True
            ),
        }
    )
    return target.read("cells")


def write_active_cells(tables: list[ItemTable], target: Target) -> DataFrame:
    """Write and return the ``active_cells`` table: the active record for each item and source."""
    target.commit({"active_cells": Table(active_cells(tables), replace=True)})
    return target.read("active_cells")


def write_typed_tables(
    tables: list[ItemTable], target: Target, keep_digits: bool = False
) -> DataFrame:
    """Write each source as a wide table, with columns cast to the types from ``infer_types``.

    Returns the ``unpivot_typed_cells`` output for the written tables, tagged with ``source_name``.
    """
    inferred_types = map_concurrently(
        target.spark, lambda table: infer_types(table, keep_digits), tables
    )
    schemas = {
        table.name: field_types for table, field_types in zip(tables, inferred_types)
    }
    target.commit(
        {t.name: Table(cast_fields(t, schemas[t.name]), replace=True) for t in tables}
    )
    return union_tagged(
        "source_name",
        {n: unpivot_typed_cells(target.read(n), schemas[n]) for n in schemas},
    )


def _build_report_table(rows: DataFrame, layout: FileLayout) -> Table:
    headers = {
        c: REPORT_HEADERS.get(c, c) for c in rows.columns if c not in layout.folders
    }
    return Table(rows, replace(layout, headers=headers), replace=True)
