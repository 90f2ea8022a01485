"""Find equivalent and near-duplicate rules (one edit apart) that exact squashing does not merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.functions.fingerprint import (
    digest,
    digest_from_hex,
    aggregate_set_digest,
    remove_digest_member,
)
from rulefold.operators.graph import connected_components
from rulefold.operators.ordering import with_window_ordinal
from rulefold.operators.relational import join_totals, with_group_aggregates
from rulefold.operators.rule_lines import (
    RuleTables,
    join_rule_values,
    compute_line_digests,
    rule_instances,
)
from rulefold.operators.squash import deduplicate_bodies, first_instance_columns
from rulefold.session import materialize

# In shorter rules, a one-line change affects too much of the rule to be treated as accidental.
MIN_NEIGHBOUR_LINES = 3


def find_equivalence_classes(tables: RuleTables) -> DataFrame:
    """Group the rules that have the same set of lines once each ``seq`` is replaced by its rank."""
    key = list(tables.kind.key)
    bodies = _rank_bodies_by_usage(tables)
    lines = join_rule_values(tables.matching(bodies, key))
    lines = materialize(lines.select(*dict.fromkeys(key + tables.content)).distinct())
    ranks = with_window_ordinal(
        lines.select(*key, "seq").distinct(), "rank", ["seq"], key
    )
    classes = (
        join_totals(lines, ranks, [*key, "seq"])
        .withColumn("line", digest("rank", *[c for c in tables.content if c != "seq"]))
        .groupBy(*key)
        .agg(aggregate_set_digest("line").alias("class_id"))
    )
    return with_group_aggregates(
        materialize(bodies.join(classes, key)),
        ["class_id"],
        F.min(F.struct(*key)).alias("lowest"),
        F.count("*").alias("class_rules"),
        F.sum("number_of_appearances").alias("class_appearances"),
    ).select(
        *first_instance_columns(tables.kind),
        F.col("lowest.item_number").alias("class_part"),
        F.col("lowest.rule_no").alias("class_rule_no"),
        "class_rules",
        "class_appearances",
    )


def find_nearest_neighbours(tables: RuleTables) -> DataFrame:
    """For each rule, count the rules that differ from it in one line and return the most used."""
    deletion_keys = materialize(
        _find_shared_deletion_keys(tables, _rank_bodies_by_usage(tables))
    )
    is_top_ranked = F.col("standing") == F.col("leader")
    second_ranked = (
        deletion_keys.where(~is_top_ranked)
        .groupBy("gap")
        .agg(F.min("standing").alias("runner_up"))
    )
    neighbour = F.when(is_top_ranked, F.col("runner_up")).otherwise(F.col("leader"))
    return (
        join_totals(deletion_keys, second_ranked, ["gap"])
        .groupBy(*tables.kind.key)
        .agg(
            F.sum(F.col("sharers") - 1).alias("neighbour_count"),
            F.min(F.struct(neighbour.alias("rule"), "line_no")).alias("best"),
        )
        .select(
            *first_instance_columns(tables.kind),
            "neighbour_count",
            F.col("best.rule.item_number").alias("best_part"),
            F.col("best.rule.rule_no").alias("best_rule_no"),
            (-F.col("best.rule.minus_uses")).alias("best_appearances"),
            "best.line_no",
        )
    )


def cluster_rule_variants(tables: RuleTables) -> DataFrame:
    """Cluster rules transitively linked by one-line edits, with the most used as the standard."""
    bodies = _rank_bodies_by_usage(tables)
    edges = _find_shared_deletion_keys(tables, bodies).selectExpr(
        "standing AS source", "leader AS target"
    )
    clusters = connected_components(edges).toDF("standing", "standard")
    clustered = bodies.join(clusters, "standing", "left")
    return with_group_aggregates(
        clustered.withColumn("standard", F.coalesce("standard", "standing")),
        ["standard"],
        F.count("*").alias("cluster_rules"),
        F.sum("number_of_appearances").alias("cluster_appearances"),
    ).select(
        *first_instance_columns(tables.kind),
        F.col("standard.item_number").alias("standard_part"),
        F.col("standard.rule_no").alias("standard_rule_no"),
        "cluster_rules",
        "cluster_appearances",
    )


def _rank_bodies_by_usage(tables: RuleTables) -> DataFrame:
    """Return distinct bodies with ``standing``, a unique key that sorts by descending usage."""
    usage_sort_key = F.struct(
        (-F.col("number_of_appearances")).alias("minus_uses"), *tables.kind.key
    )
    bodies = deduplicate_bodies(rule_instances(tables), tables.kind)
    return materialize(bodies.withColumn("standing", usage_sort_key))


def _find_shared_deletion_keys(tables: RuleTables, bodies: DataFrame) -> DataFrame:
    """Return one row per body and line whose deletion key is shared with another body.

    The deletion key, ``gap``, is the digest of the body without that line. Two bodies differ in
    exactly one line if and only if they share a key, and they share at most one. Aggregating each
    key's body count (``sharers``) and most used body (``leader``) avoids an all-pairs comparison.
    """
    length_counts = bodies.groupBy("line_count").count()
    shared_lengths = length_counts.where(
        f"count > 1 AND line_count >= {MIN_NEIGHBOUR_LINES}"
    )
    candidates = bodies.join(shared_lengths, "line_count", "left_semi")
    lines = compute_line_digests(
        tables, candidates.withColumn("body", digest_from_hex("body_id"))
    )
    deletion_key = remove_digest_member("body", "line").alias("gap")
    deletion_keys = materialize(
        lines.select(*tables.kind.key, "standing", "line_no", deletion_key)
    )
    aggregates = [F.count("*").alias("sharers"), F.min("standing").alias("leader")]
    return with_group_aggregates(deletion_keys, ["gap"], *aggregates).where(
        "sharers > 1"
    )
