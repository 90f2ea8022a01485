"""Report rule usage per line type, within an item, within a family and across families.

``members`` is always a table of distinct ``family`` and ``item_number`` pairs.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.functions.fingerprint import digest, aggregate_set_digest
from rulefold.operators.relational import (
    join_totals,
    union_all,
    union_tagged,
    with_group_aggregates,
)
from rulefold.operators.rule_lines import RuleTables, rule_instances, build_rule_lines
from rulefold.operators.squash import (
    deduplicate_bodies,
    first_instance_columns,
    item_count,
)
from rulefold.session import materialize


def summarize_line_types(tables: RuleTables) -> DataFrame:
    """Return each line type's output sheet, if any, and its size before and after squashing."""
    return _compute_squash_sizes(rule_instances(tables), "line_type").select(
        "line_type",
        tables.kind.sheet().alias("sheet"),
        "instance_count",
        "item_count",
        "rule_count",
        F.col("lines_after").alias("squashed_lines"),
    )


def compute_squash_savings(tables: RuleTables, members: DataFrame) -> DataFrame:
    """Compute how much squashing shrinks each family, grouping items with no family under null."""
    instances = rule_instances(tables).join(members, "item_number", "left")
    saved_share = 1 - F.col("lines_after") / F.col("lines_before")
    return _compute_squash_sizes(instances, "family").withColumn(
        "saved_share", saved_share
    )


def shared_rules(tables: RuleTables, members: DataFrame) -> DataFrame:
    """Return rules used by multiple families, which remain duplicated after squashing by family."""
    # Count each instance only in its item's lowest family to avoid double counting.
    members = with_group_aggregates(
        members, ["item_number"], F.min("family").alias("home")
    )
    return (
        rule_instances(tables)
        .join(members, "item_number")
        .groupBy("body_id", "family")
        .agg(
            F.min(F.struct(*first_instance_columns(tables.kind))).alias("first"),
            F.count_if(F.col("family") == F.col("home")).alias("instances"),
        )
        .groupBy("body_id")
        .agg(
            F.min("first").alias("first"),
            F.count("*").alias("family_count"),
            F.array_join(F.sort_array(F.collect_list("family")), ",").alias("families"),
            F.sum("instances").alias("number_of_appearances"),
        )
        .where("family_count > 1")
        .select("first.*", "family_count", "families", "number_of_appearances")
    )


def compute_family_overlap(tables: RuleTables, members: DataFrame) -> DataFrame:
    """Compute the overlap and Jaccard similarity of each pair of families that share a rule.

    Rules used by exactly the same families are pre-aggregated, so the self-join produces each pair
    once per distinct set of families rather than once per rule.
    """
    instances = rule_instances(tables).join(members, "item_number")
    family_rules = materialize(instances.select("family", "body_id").distinct())
    family_sets = (
        family_rules.withColumn("member", digest("family"))
        .groupBy("body_id")
        .agg(
            aggregate_set_digest("member").alias("circle"),
            F.count("*").alias("families"),
        )
        .where("families > 1")
        .groupBy("circle")
        .agg(F.min("body_id").alias("body_id"), F.count("*").alias("weight"))
    )
    rule_counts = family_rules.groupBy("family").agg(F.count("*").alias("rules"))
    set_members = materialize(
        join_totals(family_rules.join(family_sets, "body_id"), rule_counts, ["family"])
    )
    left = set_members.selectExpr(
        "body_id", "weight", "family AS family_a", "rules AS rules_a"
    )
    right = set_members.selectExpr("body_id", "family AS family_b", "rules AS rules_b")
    return (
        left.join(right, "body_id")
        .where("family_a < family_b")
        .groupBy("family_a", "family_b", "rules_a", "rules_b")
        .agg(F.sum("weight").alias("shared_rules"))
        .withColumn(
            "jaccard", F.expr("shared_rules / (rules_a + rules_b - shared_rules)")
        )
    )


def find_missing_core_rules(
    tables: RuleTables, members: DataFrame, core_share: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Find items missing a rule that at least ``core_share`` of their family's items have.

    Most items have the core rules, so joining them to every item stays close to the input size.
    """
    item_rules = materialize(
        rule_instances(tables)
        .groupBy("item_number", "body_id")
        .agg(F.min(F.struct(*first_instance_columns(tables.kind))).alias("first"))
        .join(members, "item_number")
    )
    items = item_rules.select("family", "item_number").distinct()
    core_rules = (
        item_rules.groupBy("family", "body_id")
        .agg(F.min("first").alias("first"), F.count("*").alias("holders"))
        .join(items.groupBy("family").agg(F.count("*").alias("family_items")), "family")
        .where(
            f"holders * {core_share.denominator} >= family_items * {core_share.numerator}"
        )
    )
    return (
        join_totals(items, core_rules, ["family"])
        .join(item_rules, ["family", "item_number", "body_id"], "left_anti")
        .select("family", "item_number", "first.*", "holders", "family_items")
    )


def find_redundant_instances(tables: RuleTables) -> DataFrame:
    """Find instances that duplicate the body of a lower-numbered rule on the same item."""
    instances = materialize(rule_instances(tables))
    aggregates = [F.min("rule_no").alias("kept_rule_no"), F.count("*").alias("copies")]
    return (
        with_group_aggregates(instances, ["item_number", "body_id"], *aggregates)
        .where("copies > 1 AND rule_no > kept_rule_no")
        .select(*tables.kind.key, "kept_rule_no", "copies", "line_count")
    )


def find_drift_from_standard(tables: RuleTables, members: DataFrame) -> DataFrame:
    """Return the lines that differ between each instance and its family's standard.

    The standard is the family's majority body for that rule number. Each distinct pair of body and
    standard is compared once, regardless of how many instances share it.
    """
    key = list(tables.kind.key)
    family_rule_key = ["family", *key[1:]]
    content_columns = [c for c in tables.content if c not in key]
    instances = materialize(rule_instances(tables).join(members, "item_number"))
    standards = (
        instances.groupBy(*family_rule_key, "body_id")
        .count()
        .groupBy(*family_rule_key)
        .agg(
            F.max_by("body_id", "count").alias("standard_id"),
            (2 * F.max("count") > F.sum("count")).alias("majority"),
        )
        .where("majority")
    )
    drifted = materialize(
        join_totals(instances, standards, family_rule_key).where(
            "body_id != standard_id"
        )
    )

    pair_key = ["body_id", "standard_id"]
    pair_sides = (
        drifted.select(*pair_key)
        .distinct()
        .unpivot(pair_key, pair_key, "side", "shown_id")
    )
    representatives = materialize(
        deduplicate_bodies(instances, tables.kind)
        .selectExpr(*key, "body_id AS shown_id")
        .join(pair_sides, "shown_id", "left_semi")
    )
    differences = (
        build_rule_lines(tables, representatives)
        .join(pair_sides, "shown_id")
        .groupBy(*pair_key, *content_columns)
        .agg(
            F.count_if(F.col("side") == "body_id").alias("item_lines"),
            F.count_if(F.col("side") == "standard_id").alias("standard_lines"),
        )
        .where("item_lines != standard_lines")
    )
    report = drifted.join(differences, pair_key)
    return report.select(
        "family", *key, *content_columns, "item_lines", "standard_lines"
    )


def count_option_usage(extracts: Sequence[RuleTables]) -> DataFrame:
    """Count the references to each option value per rule kind, and the items that reference it."""

    def get_option_references(tables: RuleTables) -> DataFrame:
        return union_all(
            rows.selectExpr(
                "parent_segment", f"{column} AS option_value", "item_number"
            )
            for rows, column in zip(
                tables.by_name.values(), ("select_value", "segment_value")
            )
        )

    references_by_kind = {
        f"{tables.kind.name.lower()}_mentions": get_option_references(tables)
        for tables in extracts
    }
    return (
        union_tagged("kind", references_by_kind)
        .where("option_value IS NOT NULL")
        .groupBy("parent_segment", "option_value")
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(name)
                for name in references_by_kind
            ],
            item_count(),
        )
    )


def _compute_squash_sizes(instances: DataFrame, group_key: str) -> DataFrame:
    """Count items, instances, rules and lines per group in a single pass over the instances."""
    per_item_or_body = instances.groupingSets(
        [[group_key, "item_number"], [group_key, "body_id"]],
        group_key,
        "item_number",
        "body_id",
    ).agg(F.count("*").alias("copies"), F.max("line_count").alias("lines"))
    is_body = F.col("body_id").isNotNull()
    return per_item_or_body.groupBy(group_key).agg(
        F.count("item_number").alias("item_count"),
        F.sum(F.when(is_body, F.col("copies"))).alias("instance_count"),
        F.count("body_id").alias("rule_count"),
        F.count_if(is_body & (F.col("copies") == 1)).alias("single_use_rules"),
        F.sum(F.when(is_body, F.col("copies") * F.col("lines"))).alias("lines_before"),
        F.sum(F.when(is_body, F.col("lines"))).alias("lines_after"),
    )
