"""Check item source reconciliation and job outputs against hand-computed results."""

import pytest

from rulefold.jobs.item_sync import upsert_items, initialize_items
from rulefold.jobs.reconcile import write_difference_report, write_full_comparison
from rulefold.operators.items import ItemSources, ItemTable
from tests.support import make_df, collect_row_counts

DNE = "<<DNE>>"


def table(spark, name, columns, *records, **options):
    rows = [(i, *record.split(",")) for i, record in enumerate(records)]
    return ItemTable.of(name, make_df(spark, f"row_ord {columns}", *rows), **options)


@pytest.fixture
def master(spark):
    columns = "item_number_c1 stocking_type_code_c2 col.or_c3"
    records = ["A/1,S,red", "B,S,blue", "C,O,green", ",O,none"]
    return table(spark, "master", columns, *records, code_separator="_")


@pytest.fixture
def sar100(spark):
    records = [
        "A/1,S,black,x",
        "A/1,S,red,",
        "A/1,O,white,y",
        "B,O,blue,z",
        "D,S,grey,w",
    ]
    return table(spark, "sar100", "item_number stocking_type_code col.or bin", *records)


@pytest.fixture
def sources(spark, master, sar100):
    columns = "item_number stocking_type_code col.or note"
    macp = table(spark, "macp", columns, "A/1,S,pink,n1", "A/1,S,rose,n2")
    return ItemSources.of([master, macp, sar100])


def test_difference_report_matches_expected_output(sources, target):
    report = write_difference_report(sources, target, chunk_items=1)
    assert sorted(collect_row_counts(report).elements()) == [
        (0, "A/1", "bin", "No Match", DNE, DNE, ""),
        (1, "B", "col.or", "c3", "blue", DNE, DNE),
        (1, "B", "item_number", "c1", "B", DNE, DNE),
        (1, "B", "stocking_type_code", "c2", "S", DNE, DNE),
    ]
    written_df = target.read("differences")
    assert written_df.columns == [
        "Item Number",
        "Field",
        "Code",
        "Master",
        "MACP",
        "SAR100",
    ]
    assert collect_row_counts(written_df) == collect_row_counts(report.drop("chunk"))
    assert set(collect_row_counts(target.read("manifest"), "label", "row_count")) == {
        ("chunk_A/1_to_A/1", 1),
        ("chunk_B_to_B", 3),
    }
    assert collect_row_counts(target.read("obsolete"), "source_name") == {
        ("master",): 2,
        ("sar100",): 2,
    }


def test_duplicate_keys_fan_out_only_across_sources_with_the_field(sources, target):
    cells = write_full_comparison(sources, target)
    assert collect_row_counts(
        cells.where("item_number = 'A/1'"), "description", "code"
    ) == {
        ("stocking_type_code", "c2"): 6,
        ("col.or", "c3"): 6,
        ("bin", None): 3,
        ("note", None): 2,
    }
    assert collect_row_counts(target.read("comparison")) == collect_row_counts(cells)
    assert collect_row_counts(target.read("merged_cells")) == collect_row_counts(
        cells.drop("code")
    )
    assert set(
        collect_row_counts(target.read("unnumbered"), "source_name", "row_ord")
    ) == {("master", 3)}
    assert set(collect_row_counts(target.read("source_sizes"))) == {
        ("master", 4, 3),
        ("macp", 2, 4),
        ("sar100", 5, 4),
    }


def test_upsert_logs_each_change_once(spark, sar100, target):
    source = table(
        spark, "master", "item_number stocking_type_code col.or", "A/1,S,", "B,S,blue"
    )
    initialize_items(sar100, target)
    assert set(collect_row_counts(upsert_items(source, target))) == {
        ("A/1", "S", "", "", "updated"),
        ("B", "S", "blue", "", "inserted"),
        ("D", "S", "grey", "w", "unmatched"),
    }
    assert collect_row_counts(upsert_items(source, target), "merge_action") == {
        ("unchanged",): 2,
        ("unmatched",): 1,
    }
    assert sorted(collect_row_counts(target.read("change_log")).elements()) == [
        ("A/1", "updated", "col.or", "red", ""),
        ("B", "inserted", "bin", None, ""),
        ("B", "inserted", "col.or", None, "blue"),
        ("B", "inserted", "stocking_type_code", None, "S"),
    ]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("item_number_a", "lacks the required columns: stocking_type_code"),
        ("item_number_a stocking_type_code_b cost_c cost_d", "repeated field"),
        ("item_number_a stocking_type_code_b cost", "empty"),
    ],
)
def test_rejects_invalid_schema(spark, columns, complaint):
    with pytest.raises(ValueError, match=complaint):
        table(spark, "master", columns, code_separator="_")
