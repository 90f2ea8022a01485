"""End-to-end CLI tests that read and write files on disk."""

import csv

import pytest

from rulefold import CSER
from rulefold.cli import main
from rulefold.model import RULE_HEADERS
from tests.support import to_csv_text, collect_row_counts, make_workbook_bytes

pytestmark = pytest.mark.usefixtures("spark")

RULES = [
    [RULE_HEADERS[column] for column in CSER.rule_columns],
    ["07", 1, 1, "I", 10, "EQ", "x"],
    ["7", 2, 1, "I", 10, "EQ", "x"],
]
EXPECTED_SQUASHED_ROWS = [
    ["0", "1", "I", "10", "EQ", "x", "", "07", "07,7", "1,2", "2"]
]


def read_csv_rows(base_dir, pattern):
    files = sorted(base_dir.glob(f"{pattern}/*.csv"))
    return [
        row
        for file in files
        for row in list(csv.reader(file.read_text().splitlines()))[1:]
    ]


def test_squash_workbooks(tmp_path):
    (tmp_path / "F 1.xlsx").write_bytes(
        make_workbook_bytes({"Rules": RULES, "Values": []})
    )
    command = [
        "squash-workbooks",
        f"{tmp_path}/*.xlsx",
        f"{tmp_path}/out",
        "--kind=CSER",
        "--csv",
    ]
    main(command)
    assert (
        read_csv_rows(
            tmp_path, "out/csv/CSER/run=1/by_workbook=F 1/by_sheet=CSER Rules"
        )
        == EXPECTED_SQUASHED_ROWS
    )

    (tmp_path / "F 1.xlsx").write_bytes(
        make_workbook_bytes({"Rules": RULES[:2], "Values": []})
    )
    main([*command, "--refresh"])
    assert [row[-3:] for row in read_csv_rows(tmp_path, "out/csv/CSER/run=2/*/*")] == [
        ["07", "1", "1"]
    ]


def test_split_then_squash_extracts(tmp_path, target):
    (tmp_path / "pull_cser_rules.csv").write_text(to_csv_text(RULES))
    (tmp_path / "catalog.csv").write_text(
        "Configured Family,Item Number\n045,07\n045,7\nG,7\n"
    )
    arguments = [
        f"{tmp_path}/pull*",
        target.folder.path,
        "--catalog",
        f"{tmp_path}/catalog.csv",
    ]
    main(["split-extracts", *arguments, "--family", "G"])
    main(["squash-extracts", *arguments, "--csv"])

    split_df = (target / "CSER").read("Rules", run_no=True)
    assert collect_row_counts(split_df, "family", "run_no") == {
        ("G", 1): 1,
        ("045", 2): 2,
    }
    assert (
        read_csv_rows(tmp_path, "target/csv/CSER/*/by_family=045/by_sheet=CSER Rules")
        == EXPECTED_SQUASHED_ROWS
    )


def test_compare_items_and_report_differences(tmp_path, target):
    file_texts = {
        "audit 1/master_.csv": "Item Number C1,Stocking Type Code C2,Color C3\n01,S,red\n",
        "audit 1/macp_.csv": "Item Number,Stocking Type Code\n01,S\nragged\n",
        "audit 1/sar100_.csv": "Color,Stocking Type Code,Item Number\nblue,S,01\n",
        "audit 2/master_.csv": "Item Number C1,Stocking Type Code C2\n02,S\n",
    }
    for name, text in file_texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    for job in ("compare-items", "report-differences"):
        main([job, f"{tmp_path}/audit*", target.folder.path])

    assert sorted(read_csv_rows(tmp_path, "target/comparison/*/by_folder=audit 1")) == [
        ["01", "C2", "Stocking Type Code", "S", "S", "S"],
        ["01", "C3", "Color", "red", "", "blue"],
    ]
    assert read_csv_rows(tmp_path, "target/differences/*/by_folder=*/by_chunk=0") == [
        ["01", "Color", "C3", "red", "<<DNE>>", "blue"]
    ]
    assert set(collect_row_counts(target.read("rejected_folders"))) == {("audit 2",)}
    assert set(
        collect_row_counts(target.read("rejected"), "source_name", "record_no")
    ) == {("macp", 2)}
