"""Run the file-based jobs from the command line: ``python -m rulefold --help``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rulefold.functions.encodings import UTF_8
from rulefold.jobs.extracts import (
    load_extract_files,
    squash_extract_files,
    add_family_input_hashes,
)
from rulefold.jobs.families import split_by_family
from rulefold.jobs.reconcile import (
    compare_export_folders,
    report_export_folders,
    write_typed_export_folder,
)
from rulefold.jobs.squashing import export_sheets
from rulefold.jobs.transcoding import transcode_files
from rulefold.jobs.workbooks import (
    refresh_workbooks,
    list_saved_kinds,
    squash_workbook_files,
)
from rulefold.model import RULE_KINDS
from rulefold.operators.compare import CHUNK_ITEMS
from rulefold.operators.families import families_from_names, get_requested_families
from rulefold.session import build_session
from rulefold.sinks.target import Target
from rulefold.sources.catalog import load_catalog
from rulefold.sources.extracts import to_rule_tables
from rulefold.sources.workbooks import find_deliveries
from rulefold.streaming.workbooks import watch_workbook_files

_KINDS = {kind.name: kind for kind in RULE_KINDS}


def squash_workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Squash each family workbook that the target does not hold yet."""
    chosen = _KINDS.get(args.kind)
    squash_workbook_files(spark, args.source, args.target, chosen, args.lineage_rows)
    target = Target(spark, args.target)
    if args.refresh:
        refresh_workbooks(
            find_deliveries(spark, args.source, chosen), target, args.lineage_rows
        )
    if args.csv:
        for kind in list_saved_kinds(target):
            export_sheets(target.read(kind.name), kind, target / "csv")


def watch_workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep watching folders named AIR and CSER, and squash workbooks as they arrive."""
    writer = watch_workbook_files(spark, args.source, args.target, args.lineage_rows)
    writer.trigger(processingTime=args.every).start().awaitTermination()


def split_extracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Combine CSV extracts and write the Rules and Values of each family."""
    target = Target(spark, args.target)
    combined = load_extract_files(spark, args.source, target, args.encoding)
    catalog, families = _load_catalog_and_families(spark, args)
    for kind in RULE_KINDS:
        tables = to_rule_tables(combined, kind)
        stamped = add_family_input_hashes(tables, catalog, families, target)
        split_by_family(tables, catalog, stamped, target)


def squash_extracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Combine CSV extracts, split them by family and squash each family."""
    chosen = _load_catalog_and_families(spark, args)
    squash_extract_files(
        spark, args.source, args.target, *chosen, args.encoding, args.lineage_rows
    )
    target = Target(spark, args.target)
    if args.csv:
        for kind in RULE_KINDS:
            export_sheets((target / kind.name).read("squashed"), kind, target / "csv")


def compare_items(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every item and field of each folder's three exports side by side."""
    compare_export_folders(spark, args.source, args.target, args.encoding)


def report_differences(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the fields on which each folder's Master and SAR100 exports disagree."""
    report_export_folders(
        spark, args.source, args.target, args.chunk_items, args.encoding
    )


def type_items(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one folder's three exports as wide tables whose columns have inferred types."""
    write_typed_export_folder(
        spark, args.source, args.target, args.encoding, args.keep_digits
    )


def transcode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store CSV files as UTF-8, and set those with invalid bytes aside."""
    transcode_files(spark, args.source, args.encoding, args.target)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rulefold").setLevel(logging.INFO)
    args.job(build_session(), args)


def _load_catalog_and_families(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    catalog = load_catalog(spark, args.catalog, args.encoding)
    if args.family:
        return catalog, families_from_names(spark, args.family)
    return catalog, get_requested_families(catalog).dropna()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rulefold")
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(job, source: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.add_argument("source", help=f"wildcard for {source}")
        options.add_argument("target", help="folder for the output")
        options.set_defaults(job=job)
        return options

    workbooks = command(squash_workbooks, "the workbook files")
    workbooks.add_argument(
        "--kind", choices=_KINDS, help="default: the name of each file's folder"
    )
    workbooks.add_argument(
        "--refresh", action="store_true", help="redo files that have changed"
    )
    watch = command(watch_workbooks, "the workbook files")
    watch.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    split = command(split_extracts, "the extract files")
    squash = command(squash_extracts, "the extract files")
    for options in (split, squash):
        options.add_argument(
            "--catalog", required=True, help="CSV of items and their families"
        )
        options.add_argument(
            "--family", action="append", help="repeatable; default: all families"
        )
    for options in (workbooks, squash):
        options.add_argument(
            "--csv", action="store_true", help="also write the sheets as CSV"
        )
    for options in (workbooks, watch, squash):
        options.add_argument(
            "--lineage-rows", action="store_true", help="list each rule's users as rows"
        )
    compare = command(compare_items, "the export folders")
    report = command(report_differences, "the export folders")
    report.add_argument(
        "--chunk-items", type=int, default=CHUNK_ITEMS, help="items per chunk"
    )
    typed = command(type_items, "one export folder")
    typed.add_argument(
        "--keep-digits", action="store_true", help="leave codes like 0011 as text"
    )
    for options in (
        split,
        squash,
        compare,
        report,
        typed,
        command(transcode, "the CSV files"),
    ):
        options.add_argument(
            "--encoding", default=UTF_8, help="of the CSV files; default: UTF-8"
        )
    return parser
