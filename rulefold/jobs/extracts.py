"""Load raw CSV extracts into combined tables and deduplicate their rules per family.

For change detection, the ``files`` table stores a ``stamp`` per loaded file: a hash of its content
or, for files on disk, of its path, length, modification time and encoding. Loading is skipped if
the stamps are unchanged. Otherwise, only families with rows in an added, modified or removed file
are reprocessed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.functions.encodings import UTF_8
from rulefold.jobs.families import split_and_squash
from rulefold.model import RULE_KINDS, RuleKind
from rulefold.operators.families import get_family_members
from rulefold.operators.relational import union_tagged
from rulefold.operators.rule_lines import RuleTables
from rulefold.operators.squash import summarize_rules
from rulefold.session import map_concurrently, materialize, release
from rulefold.sinks.target import Table, Target
from rulefold.sources.csv_files import CsvFiles, build_load_audit, find_rejects
from rulefold.sources.extracts import (
    FILE_KINDS,
    validate_extracts,
    combine_extracts,
    to_rule_tables,
    find_extracts,
    parse_extracts,
)
from rulefold.sources.listing import list_files


def load_extract_files(
    spark: SparkSession, path_glob: str, target: Target, encoding: str = UTF_8
) -> DataFrame:
    """Run ``load_extracts`` on the matching files, without opening any if none has changed."""
    if _is_up_to_date(
        target, list_files(spark, path_glob).select(_file_metadata_hash(encoding))
    ):
        return _read_loaded_tables(target)
    return load_extracts(find_extracts(spark, path_glob, encoding), target, encoding)


def load_extracts(
    extracts: CsvFiles, target: Target, encoding: str = UTF_8
) -> DataFrame:
    """Write one typed table per file kind, and write input that failed to load to ``rejected``.

    Returns the union of all four tables, tagged with ``file_kind``.
    """
    if extracts.stored_records is None:
        file_hash = F.xxhash64("file_id", "file_kind", "file_text").alias("stamp")
    else:
        file_hash = _file_metadata_hash(encoding)
    files_df = extracts.files.select("file_id", "file_name", file_hash)
    if not _is_up_to_date(target, files_df):
        validated = validate_extracts(extracts)
        parsed_df = parse_extracts(validated)
        combined_df = combine_extracts(parsed_df)
        tables = {
            k: combined_df.where(F.col("file_kind") == k).drop("file_kind")
            for k in FILE_KINDS
        }
        malformed_df = parsed_df.where("reason IS NOT NULL")
        tables["rejected"] = find_rejects(validated, "file_name", ragged=malformed_df)
        tables["files"] = files_df
        target.commit({name: Table(df, replace=True) for name, df in tables.items()})
        release(parsed_df)
    return _read_loaded_tables(target)


def add_family_input_hashes(
    tables: RuleTables, catalog: DataFrame, families: DataFrame, target: Target
) -> DataFrame:
    """Add an ``inputs`` column that hashes each family's items and their source files."""
    input_hashes = (
        tables.all_rows("item_number", "file_id")
        .distinct()
        .join(target.read("files"), "file_id")
        .join(get_family_members(catalog, families), "item_number")
        .groupBy("family")
        .agg(F.bit_xor(F.xxhash64("item_number", "stamp")).alias("inputs"))
    )
    return materialize(families.join(input_hashes, "family", "left").fillna(0))


def squash_extract_files(
    spark: SparkSession,
    path_glob: str,
    target_path: str,
    catalog: DataFrame,
    families: DataFrame,
    encoding: str = UTF_8,
    lineage_rows: bool = False,
) -> DataFrame:
    """Run the full pipeline: ``load_extract_files``, then ``squash_extracts``."""
    target = Target(spark, target_path)
    load_extract_files(spark, path_glob, target, encoding)
    return squash_extracts(catalog, families, target, lineage_rows)


def squash_extracts(
    catalog: DataFrame, families: DataFrame, target: Target, lineage_rows: bool = False
) -> DataFrame:
    """Partition the target's loaded extracts by family and deduplicate each family's rules.

    Each step is committed per rule kind, so a rerun resumes where the previous run stopped.
    Returns one row per kind, family and distinct rule. See ``squash_by_family`` for
    ``lineage_rows``.
    """

    def process_kind(kind: RuleKind) -> tuple[str, DataFrame]:
        tables = to_rule_tables(combined_df, kind)
        family_hashes = add_family_input_hashes(tables, catalog, families, target)
        return kind.name, split_and_squash(
            tables, catalog, family_hashes, target, lineage_rows
        )

    combined_df = _read_loaded_tables(target)
    lines_by_kind = dict(map_concurrently(target.spark, process_kind, RULE_KINDS))
    return summarize_rules(
        union_tagged("rule_kind", lines_by_kind), ["rule_kind", "family"]
    ).select(
        "rule_kind",
        "family",
        "rule_id",
        "line_count",
        "first_part",
        "part_numbers",
        "rule_numbers",
        "number_of_appearances",
    )


def audit_csv_files(validated: dict[str, CsvFiles], target: Target) -> DataFrame:
    """Return per-file load counts and write all malformed records to ``quarantine``."""
    malformed_dfs = {
        name: files.ragged_records().select("file_id", "record_no", "reason", "cells")
        for name, files in validated.items()
    }
    target.commit(
        {"quarantine": Table(union_tagged("source_table", malformed_dfs), replace=True)}
    )
    return union_tagged(
        "source_table", {n: build_load_audit(files) for n, files in validated.items()}
    )


def _file_metadata_hash(encoding: str) -> Column:
    return F.xxhash64("path", "length", "modified_at", F.lit(encoding)).alias("stamp")


def _is_up_to_date(target: Target, files_df: DataFrame) -> bool:
    """Check whether the target's stored file hashes exactly match those in ``files_df``."""
    if not target.has("files"):
        return False
    loaded_df = target.read("files").selectExpr("stamp", "true AS loaded")
    joined_df = files_df.selectExpr("stamp", "true AS found").join(
        loaded_df, "stamp", "full"
    )
    return joined_df.where("found IS NULL OR loaded IS NULL").isEmpty()


def _read_loaded_tables(target: Target) -> DataFrame:
    return union_tagged("file_kind", {kind: target.read(kind) for kind in FILE_KINDS})
