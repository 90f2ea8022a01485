"""Test that estimates and samples stay within their documented bounds."""

from collections import Counter

import pytest

from rulefold.model import MASTER, SAR100
from rulefold.operators.disagreements import sample_differences
from rulefold.operators.items import ItemSources
from rulefold.plans import (
    reconciliation,
    reconciliation_sql,
    rule_analysis,
    rule_analysis_sql,
)
from rulefold.sources.tables import as_item_table, read_table
from tests.support import run_sql, collect_row_counts

with_nonempty_datasets = pytest.mark.parametrize("dataset", ["sample", "odd"])


@with_nonempty_datasets
@pytest.mark.parametrize("query", [rule_analysis.approx_distinct_rules])
def test_approx_distinct_rule_counts_are_within_five_percent(result, data_dir):
    exact_by_family = {
        r["family"]: r
        for r in run_sql(data_dir, rule_analysis_sql.EXACT_DISTINCT_RULES)
    }
    assert Counter(row["family"] for row in result) == Counter(list(exact_by_family))
    for row in result:
        expected = exact_by_family[row["family"]]
        assert row["instance_count"] == expected["instance_count"]
        assert row["approx_rules"] == pytest.approx(expected["rules"], rel=0.05, abs=2)


@with_nonempty_datasets
@pytest.mark.parametrize("query", [rule_analysis.approx_rule_size_quantiles])
def test_size_quantiles_are_observed_values_within_rank_tolerance(result, data_dir):
    exact_rows = run_sql(data_dir, rule_analysis_sql.EXACT_RULE_SIZES)
    sizes_by_line_type = {row["line_type"]: row["sizes"] for row in exact_rows}
    assert len(result) == len(exact_rows)
    for row in result:
        sizes = sizes_by_line_type[row["line_type"]]
        assert (row["instance_count"], row["max_size"]) == (len(sizes), max(sizes))
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in sizes
            assert (
                100 * sum(size <= estimate for size in sizes) / len(sizes)
                >= percentile - 0.5
            )
            assert (
                100 * sum(size < estimate for size in sizes) / len(sizes)
                <= percentile + 0.5
            )


@with_nonempty_datasets
@pytest.mark.parametrize("query", [rule_analysis.approx_frequent_values])
def test_reports_all_frequent_values_and_excludes_rare_values(result, data_dir):
    def index_counts_by_value(rows, count_column):
        return {
            (row["parent_segment"], row["segment_value"]): row[count_column]
            for row in rows
        }

    exact_counts = index_counts_by_value(
        run_sql(data_dir, rule_analysis_sql.EXACT_VALUE_COUNTS), "row_count"
    )
    approx_counts = index_counts_by_value(result, "approx_rows")
    total_rows = sum(exact_counts.values())
    assert {row["total_rows"] for row in result} == {total_rows}
    assert {
        value for value, count in exact_counts.items() if count >= 0.002 * total_rows
    } <= set(approx_counts)
    for value, estimate in approx_counts.items():
        assert exact_counts[value] >= 0.001 * total_rows
        assert abs(estimate - exact_counts[value]) <= 0.001 * total_rows


@with_nonempty_datasets
@pytest.mark.parametrize("query", [reconciliation.difference_review_sample])
def test_samples_up_to_25_distinct_differences_per_field(result, data_dir):
    all_differences = run_sql(data_dir, reconciliation_sql.ALL_SHARED_DIFFERENCES)
    expected_counts = {
        row["field"]: min(25, row["field_differences"]) for row in all_differences
    }
    sampled_rows = {tuple(row.values()) for row in result}
    assert Counter(row["field"] for row in result) == expected_counts
    assert len(sampled_rows) == len(result)
    assert sampled_rows <= {tuple(row.values()) for row in all_differences}


def test_sample_depends_on_seed_not_partitioning(spark, odd_dir):
    def collect_sample(num_partitions, seed):
        tables = [
            as_item_table(
                name,
                read_table(spark, odd_dir, f"{name}_items").repartition(num_partitions),
            )
            for name in (MASTER, SAR100)
        ]
        return collect_row_counts(
            sample_differences(ItemSources.of(tables), per_field=2, seed=seed)
        )

    assert (
        collect_sample(1, seed=0)
        == collect_sample(5, seed=0)
        != collect_sample(1, seed=1)
    )
