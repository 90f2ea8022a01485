"""Test jobs that read wildcard paths, using the sample files on disk and edge-case folders."""

import os
from collections import Counter
from pathlib import Path

import pytest

from rulefold.jobs.extracts import load_extract_files, squash_extract_files
from rulefold.jobs.reconcile import (
    compare_export_folders,
    report_export_folders,
    write_typed_export_folder,
)
from rulefold.jobs.workbooks import squash_workbook_files
from rulefold.model import CSER, RULE_HEADERS
from rulefold.operators.families import families_from_names, get_requested_families
from rulefold.plans import csv_files, workbooks
from rulefold.sources.tables import read_catalog
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_csv_text,
    make_df,
    collect_rows,
    read_stored_rows,
    collect_row_counts,
)


def write(path: Path, content: bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def write_exports(
    folder: Path, master_value: str, sar100_value: str, encoding: str = "utf-8"
) -> None:
    file_texts = {
        "master_": f"Item Number A,Stocking Type Code B,Size C\n01,S,{master_value}\n",
        "macp_": "Item Number,Stocking Type Code\n",
        "sar100_": f"Item Number,Stocking Type Code,Size\n01,S,{sar100_value}\n",
    }
    for name, text in file_texts.items():
        write(folder / f"{name}.csv", text.encode(encoding))


def drop_column(rows, column: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name != column} for row in rows
    ]


@pytest.fixture(scope="module")
def disk(sample_dir, tmp_path_factory):
    """Write the three file tables out as files, with a folder per delivery since names may repeat."""
    root = tmp_path_factory.mktemp("disk")
    for row in read_stored_rows(sample_dir, "extract_files"):
        write(
            root / f"extracts/{row['file_id']}_{row['file_kind']}.csv",
            row["file_text"].encode(),
        )
    for row in read_stored_rows(sample_dir, "item_export_files"):
        write(
            root / f"exports/{row['folder']}/{row['source_name']}.csv",
            row["file_text"].encode(),
        )
    for row in read_stored_rows(sample_dir, "rule_workbooks"):
        path = root / f"books/{row['delivery_id']}/{row['folder']}/{row['file_name']}"
        os.utime(write(path, row["file_bytes"]), (row["delivery_id"],) * 2)
    return root


@pytest.fixture(scope="module")
def audit(sample_dir):
    return list(brute_force.csv_load_audit(sample_dir))


def test_sample_workbooks_match_reference(spark, sample_dir, disk, target):
    squash_workbook_files(spark, f"{disk}/books/*/*/*", target.folder.path)
    for kind in ("AIR", "CSER"):
        expected = list(
            getattr(brute_force, f"squash_{kind.lower()}_workbooks")(sample_dir)
        )
        assert_same_rows(collect_rows(target.read(kind).select(*expected[0])), expected)

    expected_rejects = Counter(
        (row["folder"], row["file_name"], row["status"])
        for row in brute_force.workbook_inventory(sample_dir)
        if row["status"] not in ("new", "repeat")
    )
    workbooks.ingest_workbooks(spark, sample_dir, (target / "ingested").folder.path)
    for store in (target, target / "ingested"):
        assert (
            collect_row_counts(store.read("rejected"), "folder", "file_name", "reason")
            == expected_rejects
            != {}
        )


def test_sample_extracts_match_reference(spark, sample_dir, disk, target):
    catalog_df, family_lists_df = read_catalog(spark, sample_dir)
    wildcard = f"{disk}/extracts/*"
    families_df = get_requested_families(family_lists_df)
    squashed_df = squash_extract_files(
        spark, wildcard, target.folder.path, catalog_df, families_df
    )
    assert_same_rows(
        collect_rows(squashed_df),
        list(brute_force.extracts_to_squashed_rules(sample_dir)),
    )
    assert_same_rows(
        drop_column(
            collect_rows(load_extract_files(spark, wildcard, target)), "file_id"
        ),
        drop_column(brute_force.combine_extract_files(sample_dir), "file_id"),
    )


def test_sample_exports_match_reference(spark, sample_dir, disk, target):
    comparison_df = compare_export_folders(
        spark, f"{disk}/exports/*", target.folder.path
    )
    assert_same_rows(
        collect_rows(comparison_df), list(brute_force.compare_export_files(sample_dir))
    )
    report_df = report_export_folders(
        spark, f"{disk}/exports/*", target.folder.path
    ).drop("chunk")
    assert_same_rows(
        collect_rows(report_df),
        list(brute_force.export_files_difference_report(sample_dir)),
    )


def test_quarantines_all_ragged_records(spark, sample_dir, audit, target):
    csv_files.csv_load_audit(spark, sample_dir, target.folder.path)
    expected_counts = {
        (row["source_table"], row["file_id"], reason): row[f"{reason}s"]
        for row in audit
        for reason in ("short_record", "long_record")
        if row[f"{reason}s"]
    }
    assert (
        collect_row_counts(
            target.read("quarantine"), "source_table", "file_id", "reason"
        )
        == expected_counts
        != {}
    )


def test_export_ingestion_reports_all_rejects(spark, sample_dir, audit, target):
    csv_files.ingest_item_exports(spark, sample_dir, target.folder.path)
    expected_rejects = Counter()
    for row in audit:
        if row["source_table"] == "item_export_files":
            ragged_count = row["short_records"] + row["long_records"]
            expected_rejects[row["file_id"],] = (
                ragged_count if row["status"] == "usable" else 1
            )
    assert (
        collect_row_counts(target.read("rejected"), "file_id")
        == +expected_rejects
        != {}
    )


def test_folders_with_same_basename_are_compared_separately(spark, tmp_path, target):
    write_exports(tmp_path / "in/2023/plant", "1", "1")
    write_exports(tmp_path / "in/2024/plant", "2", "3")
    report_df = report_export_folders(
        spark, f"{tmp_path}/in/*/plant", target.folder.path
    )
    assert collect_row_counts(report_df, "folder", "master", "sar100") == {
        ("2024/plant", "2", "3"): 1
    }
    assert target.read("rejected_folders").isEmpty()


def test_rejects_non_utf8_export_unless_encoding_is_specified(spark, tmp_path, target):
    write_exports(tmp_path / "plant", "½ €", "¾ €", "cp1252")
    assert report_export_folders(
        spark, f"{tmp_path}/plant", target.folder.path
    ).isEmpty()
    assert collect_row_counts(target.read("rejected"), "reason") == {
        ("invalid_bytes",): 2
    }
    report_df = report_export_folders(
        spark, f"{tmp_path}/plant", target.folder.path, encoding="cp1252"
    )
    assert collect_row_counts(report_df, "folder", "master", "sar100") == {
        ("plant", "½ €", "¾ €"): 1
    }


def test_empty_source_has_size_entry_and_typed_table(spark, tmp_path, target):
    write_exports(tmp_path / "plant", " 007", "1.5")
    compare_export_folders(spark, f"{tmp_path}/plant", target.folder.path)
    assert ("plant", "macp", 0, 2) in collect_row_counts(target.read("source_sizes"))
    write_typed_export_folder(spark, f"{tmp_path}/plant", target.folder.path)
    typed_rows = [
        list(collect_row_counts(target.read(source)))
        for source in ("master", "macp", "sar100")
    ]
    assert typed_rows == [[(1, "01", "S", 7)], [], [(1, "01", "S", 1.5)]]


def test_rerun_is_noop_and_new_file_reprocesses_only_affected_families(
    spark, tmp_path, target
):
    catalog_df = make_df(spark, "configured_family item_number", ("F", "a"), ("G", "b"))
    family_args = catalog_df, families_from_names(spark, ["F", "G"])

    def write_and_squash(**items_by_file):
        for name, items in items_by_file.items():
            header = [RULE_HEADERS[column] for column in CSER.rule_columns]
            rows = [[item, len(items), 1, "I", 10, "EQ", "x"] for item in items]
            write(
                tmp_path / f"in/{name}_cser_rules.csv",
                to_csv_text([header, *rows]).encode(),
            )
        wildcard = f"{tmp_path}/in/*"
        squash_extract_files(
            spark, wildcard, target.folder.path, *family_args, lineage_rows=True
        )
        return set(Path(target.folder.path).rglob("*"))

    assert write_and_squash(later="ab") == write_and_squash()
    write_and_squash(earlier="b")
    membership_df = (target / "CSER").read("membership", run_no=True)
    assert collect_row_counts(membership_df, "family", "run_no") == {
        ("F", 2): 1,
        ("G", 4): 2,
    }
    assert collect_row_counts((target / "CSER").read("Rules"), "family") == {
        ("F",): 1,
        ("G",): 2,
    }
