"""Exports are parsed into records once, and the records of all sources are scanned once."""

import pytest

from rulefold.jobs import reconcile
from rulefold.sinks.target import Target
from rulefold.sources import item_exports
from rulefold.sources.csv_files import CsvFiles
from tests.support import make_df, collect_row_counts

PLAIN = "Item Number,Stocking Type Code\n"
CODED = "Item Number K1,Stocking Type Code K2\n"


@pytest.fixture
def exports(spark):
    # The malformed files and records are synthetic test data.
    files = [
        ("a", "master", CODED + '1,S\n1,S\n,S\nshort\n"open,S\n'),
        ("a", "macp", PLAIN + "1,O\n2,S,long\n"),
        ("a", "sar100", PLAIN),
        ("a", "other", PLAIN + "9,S\n"),
        ("b", "master", CODED + "3,S\nshort\n"),
        ("b", "macp", "Name\nx,y\n"),
        ("b", "sar100", None),
        (None, "macp", PLAIN + "4,S\nshort\n"),
    ]
    rows = [(file_id, *file) for file_id, file in enumerate(files)]
    return CsvFiles.from_table(
        make_df(spark, "file_id folder source_name file_text", *rows)
    )


def test_rejected_and_compared_records(exports, target):
    sources = reconcile.load_export_sources(exports, target)
    assert collect_row_counts(
        target.read("rejected"), "file_id", "reason", "record_no"
    ) == {
        (0, "short_record", 4): 1,
        (0, "unclosed_quote", 5): 1,
        (1, "long_record", 2): 1,
        (4, "short_record", 2): 1,
        (5, "bad_header", None): 1,
        (6, "empty", None): 1,
        (7, "short_record", 2): 1,
    }
    assert collect_row_counts(target.read("rejected_folders")) == {
        ("b",): 1,
        (None,): 1,
    }
    assert collect_row_counts(sources.all_records().drop("cells")) == {
        ("master", "a", 1, "1", False): 1,
        ("master", "a", 2, "1", False): 1,
        ("master", "a", 3, "", False): 1,
        ("macp", "a", 1, "1", True): 1,
    }


def test_records_are_parsed_and_scanned_once(
    exports, target, monkeypatch, stored_by, plan_of
):
    written_dfs = stored_by(item_exports, reconcile)
    monkeypatch.setattr(
        Target,
        "commit",
        lambda _, tables: written_dfs.extend(t.rows for t in tables.values()),
    )
    sources = reconcile.load_export_sources(exports, target)
    assert sum("posexplode" in plan_of(df) for df in written_dfs) == 1
    assert plan_of(sources.all_records()).count("ReadSchema") == 1
