"""Each book reads only its own rows, not the full extracts or the output of other books."""

import pytest

from rulefold import CSER
from rulefold.jobs import families as jobs
from rulefold.plans import families as plans
from rulefold.sinks.target import Table, Target
from tests.support import make_df, make_rule_tables, collect_row_counts


@pytest.fixture
def run_books(spark, monkeypatch, tmp_path):
    """Provide a family-list runner that returns the report and each book's input rule items."""
    lines = [
        {"item_number": item, "rule_no": 1, "seq": 1.0} for item in [*"abbcd", None]
    ]
    lines += [{"item_number": "a"}]
    extracts = [
        make_rule_tables(spark, CSER, lines, [lines[0] | {"segment_value": "v"}])
    ]
    members = [
        ("a", "x"),
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        ("c", "y"),
        (None, "x"),
        ("d", None),
    ]
    catalog_df = make_df(spark, "item_number configured_family", *members)
    monkeypatch.setattr(plans, "read_all_rules", lambda *_: extracts)

    def run(*entries):
        family_lists_df = make_df(spark, "book configured_family", *entries)
        input_items = []

        def squash_book_spy(book_extracts, *args):
            input_items.append(
                "".join(
                    sorted(
                        row.item_number or "?"
                        for row in book_extracts[0].rules.collect()
                    )
                )
            )
            return jobs.squash_book(book_extracts, *args)

        monkeypatch.setattr(
            plans, "read_catalog", lambda *_: (catalog_df, family_lists_df)
        )
        monkeypatch.setattr(plans, "squash_book", squash_book_spy)
        report_df = plans.squash_book_by_book(spark, "", f"{tmp_path}/target")
        return collect_row_counts(report_df.drop("rule_kind")), input_items

    return run


def test_book_receives_only_rows_of_pending_families(run_books):
    entries = [("B", "x"), ("B", "x"), ("a", "x"), ("a", "y"), ("a", "z"), ("a", None)]
    report, input_items = run_books(*entries)
    assert report == {
        ("B", "x", "written", 4, 1, 2, 2): 1,
        ("a", "x", "skipped", 4, 1, 2, 2): 1,
        ("a", "y", "written", 3, 0, 2, 2): 1,
        ("a", "z", "empty", 0, 0, 0, 0): 1,
        ("a", None, "empty", 0, 0, 0, 0): 1,
    }
    assert input_items == ["aabb", "bbc"]
    assert run_books(("c", "y")) == ({("c", "y", "skipped", 3, 0, 2, 2): 1}, [""])


def test_family_filter_prunes_partitions(spark, tmp_path, plan_of):
    families = ["045", "", "a/b ", "long" * 30, "__HIVE_DEFAULT_PARTITION__"]
    df = make_df(spark, "row_ord family", *enumerate([*families, "45"]))
    target = Target(spark, f"{tmp_path}/target")
    target.commit({"rows": Table(df, jobs.FAMILY_SHEET_LAYOUT)})
    filtered_df = target.read("rows", only={"family": families})
    assert collect_row_counts(filtered_df, "family") == {
        (name,): 1 for name in families
    }
    assert "PartitionFilters: [coalesce(by_family" in plan_of(filtered_df)
    assert target.read("rows", only={"family": []}).isEmpty()
