"""Check rule deduplication (squash) and its job outputs against hand-computed results."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rulefold import AIR, CSER, RuleTables
from rulefold.jobs.families import read_family_sheets, split_by_family, squash_by_family
from rulefold.jobs.squashing import (
    export_sheets,
    squash_to_membership,
    squash_to_sheets,
)
from rulefold.operators import ordering
from rulefold.operators.rule_lines import rule_instances
from rulefold.operators.squash import audit_squash, squash
from rulefold.plans.families import split_cser_by_family
from rulefold.sources.tables import read_rules
from tests.support import make_df, make_rule_tables, collect_row_counts


def line(item, rule_no, seq=1.0, **cells):
    return {"item_number": item, "rule_no": rule_no, "seq": seq, **cells}


def read_part_files(directory):
    """Read all rows from a directory's Parquet part files, in filename order."""
    files = sorted(Path(directory).glob("part-*"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


@pytest.fixture
def colours(spark):
    """Build tables with three copies of a two-value rule, one other rule and an orphan value."""
    rule_keys = [("07", 2), ("07", 10), ("7", 2)]
    rules = [line(*key, and_or="A", def_rel="IN") for key in rule_keys]
    rules.append(
        line("7", 3, and_or="A", parent_segment="20", def_rel="EQ", select_value="0")
    )
    values = [
        line(*key, segment_value=colour)
        for key in rule_keys
        for colour in ("red", "blue")
    ]
    values.append(line("8", 1, parent_segment="30", segment_value="green"))
    return make_rule_tables(spark, CSER, rules, values)


@pytest.mark.parametrize("block_rows", [1, 2, ordering.LIST_BLOCK_ROWS])
def test_deduplicates_rules_and_preserves_lineage(colours, monkeypatch, block_rows):
    monkeypatch.setattr(ordering, "LIST_BLOCK_ROWS", block_rows)
    assert sorted(collect_row_counts(squash(colours)).elements()) == [
        (0, 0, 1, "A", None, "IN", None, "red", "07", "07,7", "2,10,2", 3),
        (0, 1, 1, "A", None, "IN", None, "blue", "07", "07,7", "2,10,2", 3),
        (3, 0, 1, "A", "20", "EQ", "0", None, "7", "7", "3", 1),
        (4, 0, 1, None, "30", None, None, "green", "8", "8", "1", 1),
    ]


def test_distinct_rule_bodies_get_distinct_ids(spark):
    bodies = [
        [{"and_or": "a"}],
        [{"def_rel": "a"}],
        [{"and_or": "a", "def_rel": ""}],
        [{"and_or": "a;b", "parent_segment": "c"}],
        [{"and_or": "a", "parent_segment": "b;c"}],
        [{"and_or": "a", "seq": 1.5}],
        [{"and_or": "a"}, {"and_or": "a"}],
        [{"and_or": "a"}, {"and_or": "a"}, {"and_or": "a"}],
        [{"and_or": "a"}, {"and_or": "b"}],
        [{"and_or": "b"}, {"and_or": "a"}],
    ]
    rules = [
        line("x", rule_no, **cells)
        for rule_no, body in enumerate(bodies)
        for cells in body
    ]
    instances = rule_instances(make_rule_tables(spark, CSER, rules, []))
    assert len(collect_row_counts(instances, "body_id")) == len(bodies)


def test_body_id_depends_only_on_joined_line_content(spark):
    rules = [line("line and value", 1), line("line alone", 2)]
    values = [
        line(item, 1, segment_value="v") for item in ("line and value", "value alone")
    ]
    values.append(line("null value alone", 2))
    instances = rule_instances(make_rule_tables(spark, CSER, rules, values))
    assert sorted(collect_row_counts(instances, "rule_no", "body_id").values()) == [
        2,
        2,
    ]


def test_schema_error_names_the_missing_column(colours):
    with pytest.raises(ValueError, match="cser_values lacks the required columns: seq"):
        RuleTables(CSER, colours.rules, colours.values.drop("seq"))


def test_sheets_are_written_in_rule_order(spark, odd_dir, target):
    lines = squash_to_sheets(read_rules(spark, odd_dir, AIR), target)
    for line_type in "PC":
        rows = read_part_files(
            f"{target.path_of('squashed', 1)}/by_sheet={line_type} Rules"
        )
        sort_keys = [
            (row["rule_id"], row["seq"] is None, row["seq"], row["line_no"])
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert len(rows) == lines.where(F.col("line_type") == line_type).count() > 0


def test_sheets_export_with_the_input_headers(colours, target):
    export_sheets(squash_to_sheets(colours, target), CSER, target)
    first_file = sorted(
        Path(target.path_of("CSER", 2), "by_sheet=CSER Rules").glob("*.csv")
    )[0]
    header, row, *_ = csv.reader(first_file.read_text().splitlines())
    assert header[:4] == ["rule_id", "SEQ #", "And /Or", "Parent Sgmt"]
    assert row == ["0", "1", "A", "", "IN", "", "red", "07", "07,7", "2,10,2", "3"]


def test_audit_detects_input_changed_since_squash(spark, colours, target):
    squash_to_membership(colours, target)
    rules = colours.rules.replace("EQ", "NE")
    values = colours.values.replace("8", "9", "item_number")
    stored_dfs = target.read("rules"), target.read("membership")
    assert set(
        collect_row_counts(audit_squash(RuleTables(CSER, rules, values), *stored_dfs))
    ) == {
        ("07", 4, 0, 0, 0),
        ("7", 3, 0, 0, 1),
        ("8", 0, 0, 1, 0),
        ("9", 1, 1, 0, 0),
    }


@pytest.fixture
def catalog(spark):
    return make_df(
        spark, "item_number configured_family", ("07", "045"), ("7", "a/b "), ("8", "c")
    )


def families(spark, *names):
    return make_df(spark, "family", *[(name,) for name in names])


def test_split_rerun_overwrites_only_selected_families(spark, colours, catalog, target):
    store = split_by_family(
        colours, catalog, families(spark, "045", "a/b ", "c"), target
    )
    rows = read_part_files(f"{target.folder.path}/CSER/Values/run=1/by_family=045")
    assert [row["row_ord"] for row in rows] == [0, 1, 2, 3]

    filtered_tables = colours.subset(lambda df: df.where("rule_no = 10"))
    split_by_family(filtered_tables, catalog, families(spark, "045", "c"), target)
    assert collect_row_counts(read_family_sheets(store), "family", "sheet") == {
        ("045", "Rules"): 1,
        ("045", "Values"): 2,
        ("a/b ", "Rules"): 2,
        ("a/b ", "Values"): 2,
    }


def test_squash_rerun_skips_completed_families(spark, colours, catalog, target):
    squash_by_family(colours, catalog, families(spark, "045"), target)
    new_values = colours.values.withColumn("segment_value", F.lit("new"))
    updated_tables = RuleTables(CSER, colours.rules, new_values)
    for _ in range(2):
        lines = squash_by_family(
            updated_tables, catalog, families(spark, "045", "c"), target
        )
        assert set(collect_row_counts(lines, "family", "rule_id", "segment_value")) == {
            ("045", 0, "red"),
            ("045", 0, "blue"),
            ("c", 0, "new"),
        }
    assert not Path((target / "CSER").path_of("squashed", 3)).exists()


def test_filters_families_by_book_or_explicit_list(spark, odd_dir):
    def collect_families(selection):
        return {
            row.family
            for row in split_cser_by_family(spark, odd_dir, None, selection).collect()
        }

    assert collect_families(["45", "unknown"]) == {"45"}
    assert "45" in collect_families("b1") - collect_families("b0")
