"""Find rules to merge or bundle beyond exact deduplication, and estimate extract statistics."""

from pyspark.sql import DataFrame, SparkSession

from rulefold.model import AIR, CSER
from rulefold.operators import estimates, rule_sets, rule_usage, rule_variants
from rulefold.operators.relational import union_tagged
from rulefold.operators.rule_logic import merge_by_logic
from rulefold.session import map_concurrently
from rulefold.sources.tables import read_all_rules, read_members, read_rules, read_table


def equivalent_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group AIR rules that differ only by renumbered, reordered or duplicate lines."""
    return rule_variants.find_equivalence_classes(read_rules(spark, data_dir, AIR))


def near_duplicate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos by matching each AIR rule to the most used rule differing in one line."""
    return rule_variants.find_nearest_neighbours(read_rules(spark, data_dir, AIR))


def rule_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster AIR rules connected by single-line edits and propose a standard for each cluster."""
    return rule_variants.cluster_rule_variants(read_rules(spark, data_dir, AIR))


def merge_rules_by_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group AIR and CSER rules by the option values they accept, and flag contradictions."""
    extracts = read_all_rules(spark, data_dir)
    options = read_table(spark, data_dir, "option_values")
    merged = map_concurrently(
        spark, lambda tables: merge_by_logic(tables, options), extracts
    )
    return union_tagged(
        "rule_kind", {t.kind.name: rules for t, rules in zip(extracts, merged)}
    )


def redundant_rules_within_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSER rules that duplicate a lower-numbered rule of the same item."""
    return rule_usage.find_redundant_instances(read_rules(spark, data_dir, CSER))


def identical_rule_set_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items that have identical sets of AIR rules."""
    return rule_sets.group_identical_items(read_rules(spark, data_dir, AIR))


def similar_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs whose AIR rule sets differ but have a Jaccard similarity of at least 0.8."""
    return rule_sets.find_similar_items(read_rules(spark, data_dir, AIR))


def rule_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSER rules that almost always co-occur on items and could be bundled."""
    return rule_sets.mine_rule_associations(read_rules(spark, data_dir, CSER))


def segment_value_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references to each option value, to assess the impact of renaming or removing it."""
    return rule_usage.count_option_usage(read_all_rules(spark, data_dir))


def approx_distinct_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct AIR rules per family and in the whole extract."""
    members = read_members(spark, data_dir)
    return estimates.estimate_distinct_rules(read_rules(spark, data_dir, AIR), members)


def approx_rule_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AIR rule size quantiles per line type."""
    return estimates.estimate_rule_sizes(
        read_rules(spark, data_dir, AIR), by="line_type"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent option values in the AIR value lists, with estimated counts."""
    return estimates.estimate_frequent_values(
        read_table(spark, data_dir, AIR.values_table)
    )
