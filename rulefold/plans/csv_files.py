"""Queries over the raw CSV files in the ``extract_files`` and ``item_export_files`` tables."""

from pyspark.sql import DataFrame, SparkSession

from rulefold.jobs import reconcile
from rulefold.jobs.extracts import audit_csv_files, load_extracts, squash_extracts
from rulefold.operators.families import get_requested_families
from rulefold.sinks.target import Target
from rulefold.sources.csv_files import CsvFiles
from rulefold.sources.extracts import validate_extracts
from rulefold.sources.item_exports import (
    validate_exports,
    infer_column_types,
    build_field_dictionary,
)
from rulefold.sources.tables import read_catalog, read_file_table

_EXTRACTS = "extract_files"
_EXPORTS = "item_export_files"


def combine_extract_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all valid records from the extract files as typed rows, in load order per file type."""
    return load_extracts(
        _read_csv_files(spark, data_dir, _EXTRACTS), Target(spark, target)
    )


def extracts_to_squashed_rules(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the raw extracts and return each requested family's distinct AIR and CSER rules."""
    catalog, family_lists = read_catalog(spark, data_dir)
    store = Target(spark, target)
    load_extracts(_read_csv_files(spark, data_dir, _EXTRACTS), store)
    return squash_extracts(catalog, get_requested_families(family_lists), store)


def csv_load_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report whether each raw file is usable, with counts of its valid and malformed records."""
    validated_files = {
        _EXTRACTS: validate_extracts(_read_csv_files(spark, data_dir, _EXTRACTS)),
        _EXPORTS: validate_exports(_read_csv_files(spark, data_dir, _EXPORTS)),
    }
    return audit_csv_files(validated_files, Target(spark, target))


def compare_export_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full three-way comparison for each export folder, using that folder's headers."""
    store = Target(spark, target)
    sources = reconcile.load_export_sources(
        _read_csv_files(spark, data_dir, _EXPORTS), store
    )
    return reconcile.write_full_comparison(sources, store)


def export_files_difference_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the fields that differ between Master and SAR100 in each export folder."""
    store = Target(spark, target)
    sources = reconcile.load_export_sources(
        _read_csv_files(spark, data_dir, _EXPORTS), store
    )
    return reconcile.write_difference_report(sources, store).drop("chunk")


def ingest_item_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Unpivot the usable item exports into one long-format table of raw string values."""
    return reconcile.ingest_export_cells(
        _read_csv_files(spark, data_dir, _EXPORTS), Target(spark, target)
    )


def export_field_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Master header's field, code, validation problems and the sources sharing it."""
    return build_field_dictionary(
        validate_exports(_read_csv_files(spark, data_dir, _EXPORTS))
    )


def export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's type and flag where a numeric cast would drop leading zeros."""
    return infer_column_types(
        validate_exports(_read_csv_files(spark, data_dir, _EXPORTS))
    )


def _read_csv_files(spark: SparkSession, data_dir: str, table: str) -> CsvFiles:
    return CsvFiles.from_table(read_file_table(spark, data_dir, table))
