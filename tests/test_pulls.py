"""Tests for incremental loads into stored tables."""

from pathlib import Path

from rulefold import CSER
from rulefold.jobs.pulls import merge_pulls, read_merged_tables, write_key_batches
from rulefold.jobs.rule_library import merge_load_into_library, read_library_rules
from tests.odd_tables import PULL_TIMESTAMPS
from tests.support import make_df, make_rule_tables, collect_row_counts


def row(item, pull_index, value=None, rule_no=1):
    key = {"item_number": item, "rule_no": rule_no, "seq": 1.0}
    return key | {"pulled_at": PULL_TIMESTAMPS[pull_index], "select_value": value}


def test_merge_handles_late_partial_and_replayed_loads(spark, target):
    rules = [row("a", 0), row("b", 0), row("b", 1), row("b", 1), row(None, 1)]
    values = [row("a", 1), row("b", 0)]
    tables = make_rule_tables(spark, CSER, rules, values)
    for predicate in ("row_ord >= 3", "row_ord = 1", "row_ord != 1", "row_ord >= 3"):
        merge_pulls(
            tables.subset(lambda df, predicate=predicate: df.where(predicate)), target
        )

    merged = read_merged_tables(target, CSER)
    assert collect_row_counts(merged.rules, "item_number", "row_ord") == {
        ("b", 2): 1,
        ("b", 3): 1,
    }
    assert collect_row_counts(merged.values, "item_number", "row_ord") == {("a", 0): 1}
    assert set(merged.rules.columns) == set(tables.rules.columns)
    assert collect_row_counts((target / "CSER").read("unnumbered"), "row_ord") == {
        (4,): 1
    }


def test_library_ids_are_stable_when_rules_become_unused(spark, target):
    merge_load_into_library(
        make_rule_tables(spark, CSER, [row("a", 0, "x"), row("b", 0, "y")], []),
        1,
        target,
    )
    initial_ids = {
        line.select_value: line.library_id for line in target.read("lines").collect()
    }

    rows = [
        row("a", 2, "stale"),
        row("a", 3, "y"),
        row("b", 3, rule_no=None),
        row("c", 3, "z"),
    ]
    for _ in range(2):
        merge_load_into_library(make_rule_tables(spark, CSER, rows, []), 2, target)
        library = (
            read_library_rules(target)
            .join(target.read("lines"), "library_id")
            .collect()
        )
        assert sorted(
            (r.select_value, r.first_load, r.number_of_appearances) for r in library
        ) == [
            ("x", 1, 0),
            ("y", 1, 1),
            ("z", 2, 1),
        ]
        assert (
            initial_ids.items()
            <= {r.select_value: r.library_id for r in library}.items()
        )


def test_key_batches_are_written_one_per_line(spark, target):
    items = make_df(
        spark, "item_number", *zip(["b", "07", "7", "a b", "b", "", None, "B"])
    )
    write_key_batches(items, target, size=2)
    files = sorted(Path(target.path_of("key_batches", 1)).glob("part-*"))
    assert "".join(file.read_text() for file in files) == "07;7\nB;a b\nb\n"
