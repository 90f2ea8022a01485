"""Tests for workbook parsing, incremental ingestion, refreshes and directory watching."""

import os
from pathlib import Path

import pytest

from rulefold import CSER, Target
from rulefold.jobs.workbooks import refresh_workbooks, squash_workbook_files
from rulefold.model import RULE_HEADERS
from rulefold.session import materialize
from rulefold.sources import workbooks
from rulefold.sources.workbooks import Workbooks, find_deliveries
from rulefold.streaming.workbooks import watch_workbook_files
from tests.support import make_df, collect_row_counts, make_workbook_bytes

HEADER = [RULE_HEADERS[column] for column in CSER.rule_columns]
HEADER_XML = (
    "<row>" + "".join(f'<c t="str"><v>{name}</v></c>' for name in HEADER) + "</row>"
)


def book(*select_values):
    rules = [
        ["x", rule_no, 1, "I", 10, "EQ", value]
        for rule_no, value in enumerate(select_values)
    ]
    return make_workbook_bytes({"Rules": [HEADER, *rules], "Values": []})


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes files to the CSER directory, with increasing mtimes by default."""
    (tmp_path / "CSER").mkdir()
    mtimes = iter(range(1_700_000_000, 1_700_000_100))

    def write_file(name, content, mtime=None):
        path = tmp_path / "CSER" / name
        path.write_bytes(content)
        os.utime(path, (mtime or next(mtimes),) * 2)

    return write_file


def get_file_mtimes(target):
    return {
        path: path.stat().st_mtime_ns for path in Path(target.folder.path).rglob("*.*")
    }


def read(spark, *contents):
    rows = [(i, "CSER", f"{i}.xlsx", content) for i, content in enumerate(contents)]
    return Workbooks.read(
        make_df(spark, "delivery_id folder file_name file_bytes", *rows)
    )


def test_parses_all_cell_representations(spark):
    rich_text = "<r><t>0</t></r><r><rPr><b/></rPr><t>7 </t></r><rPh><t>hint</t></rPh>"
    rows_xml = f"""{HEADER_XML}
        <row r="4"><c t="inlineStr"><is>{rich_text}</is></c><c><f>1+1</f><v>2</v></c>
            <c r="E4"><v>1.50</v></c><c s="3"/><c t="inlineStr"><is><t>a_x000D_b</t></is></c></row>
        <row><c r="A5" s="1"/></row>
        <row><c r="AB6"><v>1</v></c></row>"""
    parsed = read(spark, make_workbook_bytes({"Rules": rows_xml, "Values": []}))
    rules_df = parsed.tables(CSER, parsed.usable).rules
    assert set(collect_row_counts(rules_df, "row_ord", *CSER.rule_columns)) == {
        (4, "07 ", 2, None, None, "1.50", None, "a\rb"),
        (6, None, None, None, None, None, None, None),
    }


def test_corruption_after_valid_rows_rejects_entire_file(spark):
    # Both sheets are deliberately corrupted: unclosed XML and an out-of-range shared string index.
    valid_xml = HEADER_XML + "<row><c><v>1</v></c></row>"
    corrupt_sheets = [
        valid_xml + "<row>",
        valid_xml + '<row><c t="s"><v>99</v></c></row>',
    ]
    parsed = read(
        spark,
        *[make_workbook_bytes({"Rules": xml, "Values": []}) for xml in corrupt_sheets],
    )
    assert collect_row_counts(parsed.rejected, "reason") == {("unreadable",): 2}
    assert parsed.tables(CSER, parsed.usable).rules.isEmpty()


def test_reruns_skip_processed_workbooks_and_refresh_applies_changes(
    spark, tmp_path, deliver, target
):
    input_glob = f"{tmp_path}/CSER/*"

    def run_job():
        saved_df = squash_workbook_files(spark, input_glob, target.folder.path, CSER)
        return set(collect_row_counts(saved_df, "workbook", "run_no", "saved_rules"))

    deliver("a b+%.xlsx", book("1", "2"))
    deliver("cut off.xlsx", book("1")[:100])
    assert run_job() == {("a b+%", 1, 2)}
    assert set(collect_row_counts(target.read("rejected"), "file_name", "reason")) == {
        ("cut off.xlsx", "unreadable")
    }
    first_run_mtimes = get_file_mtimes(target)

    deliver("a b+%.xlsx", book("2", "3", "4"))
    deliver("cut off.xlsx", book("1", "1"))
    assert run_job() == {("a b+%", 1, 2), ("cut off", 2, 1)}
    assert set(collect_row_counts(target.read("skipped"), "file_name")) == {
        ("a b+%.xlsx",)
    }
    second_run_mtimes = get_file_mtimes(target)
    assert first_run_mtimes.items() <= second_run_mtimes.items()

    run_job()
    assert get_file_mtimes(target) == second_run_mtimes

    changes_df = refresh_workbooks(find_deliveries(spark, input_glob), target)
    assert set(
        collect_row_counts(
            changes_df, "workbook", "rules_kept", "rules_added", "rules_removed"
        )
    ) == {
        ("a b+%", 1, 2, 1),
        ("cut off", 1, 0, 0),
    }
    assert sorted(row.select_value for row in target.read("CSER").collect()) == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_watcher_processes_files_as_they_arrive(spark, tmp_path, deliver, target):
    for name in ("first", "second"):
        deliver(f"{name}.xlsx", book(name))
        writer = watch_workbook_files(spark, f"{tmp_path}/CSER/*", target.folder.path)
        writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_row_counts(target.read("CSER"), "workbook", "select_value") == {
        ("first", "first"): 1,
        ("second", "second"): 1,
    }


def test_watcher_ingests_backdated_and_repaired_files(spark, tmp_path, deliver, target):
    def run_watcher():
        writer = watch_workbook_files(spark, f"{tmp_path}/CSER/*", target.folder.path)
        writer.trigger(availableNow=True).start().awaitTermination()

    run_watcher()
    deliver("new.xlsx", book("1"))
    deliver("cut off.xlsx", book("2")[:100], mtime=1_700_000_000)
    run_watcher()
    deliver("cut off.xlsx", book("2"), mtime=1_700_000_000)
    deliver("old.xlsx", book("3"), mtime=1_700_000_000 - 14 * 86_400)
    run_watcher()
    assert set(collect_row_counts(target.read("CSER"), "workbook")) == {
        ("new",),
        ("cut off",),
        ("old",),
    }
    mtimes_before_rerun = get_file_mtimes(target)
    run_watcher()
    assert get_file_mtimes(target) == mtimes_before_rerun


def test_every_matched_file_is_processed_or_rejected(spark, tmp_path, deliver, target):
    for name, content in {
        "a": book("1"),
        "_b": book("2"),
        ".c": book("3"),
        "z": b"",
    }.items():
        deliver(f"{name}.xlsx", content, mtime=1_700_000_000)
    saved_df = squash_workbook_files(
        spark, f"{tmp_path}/CSER/*", target.folder.path, CSER
    )
    assert collect_row_counts(saved_df, "workbook") == {("a",): 1}
    assert collect_row_counts(target.read("rejected"), "file_name", "reason") == {
        ("_b.xlsx", "hidden_name"): 1,
        (".c.xlsx", "hidden_name"): 1,
        ("z.xlsx", "unreadable"): 1,
    }


def test_refreshes_changed_files_regardless_of_mtime_without_shuffling_contents(
    strained_spark, tmp_path, deliver, monkeypatch, capsys
):
    input_glob = f"{tmp_path}/CSER/*"
    target = Target(strained_spark)

    def explain_and_materialize(df):
        if "cells" in df.columns:
            df.explain()
        return materialize(df)

    def make_padded_workbook(value):
        return book(value).ljust(5000, b"\0")

    monkeypatch.setattr(workbooks, "materialize", explain_and_materialize)
    mtimes = {"older": 1_600_000_000, "same": 1_700_000_000, "untouched": None}
    for name in mtimes:
        deliver(f"{name}.xlsx", make_padded_workbook("old"), mtime=1_700_000_000)
    squash_workbook_files(strained_spark, input_glob, target.folder.path, CSER)
    for name in filter(mtimes.get, mtimes):
        deliver(f"{name}.xlsx", make_padded_workbook("new"), mtimes[name])
    refresh_workbooks(find_deliveries(strained_spark, input_glob), target)
    assert set(
        collect_row_counts(
            target.read("CSER", run_no=True), "workbook", "select_value", "run_no"
        )
    ) == {
        ("older", "new", 2),
        ("same", "new", 2),
        ("untouched", "old", 1),
    }
    plans = capsys.readouterr().out
    assert plans.count("MapInArrow") == 2 and "Exchange" not in plans


def test_lineage_rows_writes_membership_instead_of_part_number_lists(
    spark, tmp_path, deliver, target
):
    deliver("a.xlsx", book("1", "2", "1"))
    squash_workbook_files(
        spark, f"{tmp_path}/CSER/*", target.folder.path, lineage_rows=True
    )
    assert collect_row_counts(
        target.read("CSER"), "rule_id", "part_numbers", "number_of_appearances"
    ) == {
        (0, None, 2): 1,
        (1, None, 1): 1,
    }
    assert set(collect_row_counts(target.read("membership"), "rule_no", "rule_id")) == {
        (0, 0),
        (1, 1),
        (2, 0),
    }
