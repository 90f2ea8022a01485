"""Deduplicate (squash) rules: keep one copy of each distinct body and the items that use it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.model import RuleKind
from rulefold.operators.ordering import (
    collect_in_order,
    list_block_index,
    with_ordinal,
    with_running_totals,
    with_window_ordinal,
)
from rulefold.operators.relational import (
    join_totals,
    never_broadcast,
    union_all,
    with_group_aggregates,
)
from rulefold.operators.rule_lines import RuleTables, rule_instances, build_rule_lines
from rulefold.session import materialize

# Number of consecutive lines of an instance that share a shuffle key in the audit join.
_AUDIT_BLOCK_LINES = 32


def squash(tables: RuleTables, members: DataFrame | None = None) -> DataFrame:
    """Return one row per line of each distinct rule, with ``rule_id``, ``line_no`` and lineage.

    Rules are deduplicated within each scope of ``tables``, and also within each family if
    ``members`` (distinct ``family`` and ``item_number`` pairs) is given.
    """
    return squashed_lines(materialize(build_squashed_rules(tables, members)), tables)


def build_squashed_rules(
    tables: RuleTables, members: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct rule, with the key of its first instance and its lineage.

    Instances are numbered from 0 in key order, and ``rule_id`` is the number of the first one.
    ``part_numbers`` lists each item once; ``rule_numbers`` has one entry per instance.
    """
    numbered = _number_instances(tables, members)
    group_cols = get_squash_group_columns(numbered, tables)
    return _aggregate_lineage(
        numbered, tables.kind, [*group_cols, "body_id", "line_count"]
    )


def build_rules_and_membership(
    tables: RuleTables, members: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized distinct rules and a mapping from each instance to its ``rule_id``.

    The rules match ``build_squashed_rules``, except that ``part_numbers`` and ``rule_numbers`` are
    null, so no value grows in size with the number of items that use a rule.
    """
    numbered = _number_instances(tables, members)
    group_cols = get_squash_group_columns(numbered, tables)
    key_cols = tables.kind.key
    first_instance = F.min(
        F.struct(F.col("instance_no").alias("rule_id"), *key_cols)
    ).alias("first")
    rules = materialize(
        numbered.groupBy(*group_cols, "body_id", "line_count")
        .agg(first_instance, F.count("*").alias("number_of_appearances"))
        .selectExpr("*", "first.*", "first.item_number AS first_part")
        .withColumns(
            dict.fromkeys(["part_numbers", "rule_numbers"], F.lit(None).cast("string"))
        )
        .drop("first")
    )
    membership = numbered.join(
        rules.select(*group_cols, "body_id", "rule_id"), [*group_cols, "body_id"]
    )
    return rules, membership.select(*group_cols, "rule_id", *key_cols)


def squashed_lines(rules: DataFrame, tables: RuleTables) -> DataFrame:
    """Expand the materialized output of ``build_squashed_rules`` to one row per rule line.

    ``seq`` is cast to an integer only here, after the rule bodies have been compared.
    """
    group_cols = get_squash_group_columns(rules, tables)
    lines = build_rule_lines(tables, rules).withColumn(
        "seq", F.col("seq").try_cast("bigint")
    )
    return lines.select(
        *group_cols, "rule_id", "line_no", *tables.content, *tables.kind.lineage
    )


def get_squash_group_columns(df: DataFrame, tables: RuleTables) -> list[str]:
    """Return the scope and family columns of ``df`` within which ``rule_id`` is assigned."""
    return [c for c in dict.fromkeys([*tables.scope, "family"]) if c in df.columns]


def summarize_rules(lines: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the first line of each squashed rule, with the rule's ``line_count``."""
    rule_key = [*group_cols, "rule_id"]
    line_counts = lines.groupBy(*rule_key).agg(F.count("*").alias("line_count"))
    return lines.where("line_no = 0").join(line_counts, rule_key)


def sheet_sort_order() -> list[Column]:
    """Return the sort order of squashed lines within an output sheet."""
    return [F.col("rule_id"), F.col("seq").asc_nulls_last(), F.col("line_no")]


def deduplicate_bodies(
    instances: DataFrame, kind: RuleKind, *extra_aggs: Column
) -> DataFrame:
    """One row per body: the key of its first instance, ``number_of_appearances`` and ``more``."""
    bodies = instances.groupBy("body_id", "line_count").agg(
        F.min(F.struct(*kind.key)).alias("_first"),
        F.count("*").alias("number_of_appearances"),
        *extra_aggs,
    )
    return bodies.select("_first.*", "*").drop("_first")


def first_instance_columns(kind: RuleKind) -> list[Column]:
    """Return the key columns of ``deduplicate_bodies``, aliased to the names used in reports."""
    aliases = {"item_number": "first_part", "rule_no": "first_rule_no"}
    return [F.col(c).alias(aliases.get(c, c)) for c in kind.key]


def item_count() -> Column:
    """Return an aggregate expression that counts distinct items."""
    return F.countDistinct("item_number").alias("item_count")


def build_rule_membership(
    tables: RuleTables, members: DataFrame | None = None
) -> DataFrame:
    """Map each instance to the ``rule_id`` that ``squash`` assigns to it.

    This represents lineage as rows, for rules with too many instances to fit in a list.
    ``report_row`` orders the instances with the most frequent rules first.
    """
    numbered = _number_instances(tables, members)
    group_cols = get_squash_group_columns(numbered, tables)
    membership = with_group_aggregates(
        numbered,
        [*group_cols, "body_id"],
        F.min("instance_no").alias("rule_id"),
        F.count("*").alias("number_of_appearances"),
    ).select(
        *group_cols, *tables.kind.key, "instance_no", "rule_id", "number_of_appearances"
    )
    frequency_order = [F.desc("number_of_appearances"), "rule_id", "instance_no"]
    return with_ordinal(membership, "report_row", frequency_order, group_cols)


def rank_rules_by_frequency(tables: RuleTables) -> DataFrame:
    """Rank the distinct rules by frequency, with the cumulative share of instances covered."""
    numbered = _number_instances(tables)
    rules = numbered.groupBy("body_id", "line_count").agg(
        F.min("instance_no").alias("rule_id"),
        F.min("item_number").alias("first_part"),
        F.count("*").alias("number_of_appearances"),
        item_count(),
    )
    ranked = with_running_totals(
        rules,
        {"rules_so_far": F.lit(1), "covered": F.col("number_of_appearances")},
        [F.desc("number_of_appearances"), "rule_id"],
    )
    return ranked.select(
        "rule_id",
        (F.col("rules_so_far") - 1).alias("frequency_rank"),
        "first_part",
        "number_of_appearances",
        "item_count",
        "line_count",
        F.try_divide("covered", F.lit(numbered.count())).alias("covered_share"),
    )


def audit_squash(
    tables: RuleTables, rules: DataFrame, membership: DataFrame
) -> DataFrame:
    """Reconcile stored squash output with the input by value, without relying on fingerprints.

    ``rules`` has the lines of each ``rule_id`` and ``membership`` the ``rule_id`` of each instance.
    Returns per-item counts of input lines and of lines that are missing, extra or altered when
    the input is reconstructed from those two tables.
    Lines are shuffled in blocks because adjacent lines share most values and compress well.
    """
    key_cols = list(tables.kind.key)
    content = F.struct(*[c for c in tables.content if c not in key_cols])
    block = F.expr(f"line_no div {_AUDIT_BLOCK_LINES}").alias("block")
    stored = rules.select("rule_id", block, "line_no", content)
    stored = stored.toDF("stored_id", "stored_block", "stored_no", "rebuilt")
    # Compare line numbers by subtraction; a direct equality would add them to the shuffle key.
    join_condition = F.expr(
        "rule_id = stored_id AND block = stored_block AND line_no - stored_no = 0"
    )
    compared = (
        build_rule_lines(tables.counted)
        .join(
            never_broadcast(membership.select(*key_cols, "rule_id")), key_cols, "left"
        )
        .select("item_number", "rule_id", block, "line_no", content.alias("given"))
        .join(never_broadcast(stored), join_condition, "left")
        .selectExpr(
            "item_number", "rebuilt IS NOT NULL AS found", "given != rebuilt AS altered"
        )
    )
    stored_counts = join_totals(
        membership, rules.groupBy("rule_id").count(), ["rule_id"]
    )
    return (
        union_all(
            [compared, stored_counts.selectExpr("item_number", "count AS stored_lines")]
        )
        .groupBy("item_number")
        .agg(
            F.count("found").alias("line_count"),
            F.expr("count_if(NOT found) AS lost_lines"),
            F.expr(
                "coalesce(sum(stored_lines), 0) - count_if(found) AS invented_lines"
            ),
            F.count_if("altered").alias("altered_lines"),
        )
    )


def _number_instances(
    tables: RuleTables, members: DataFrame | None = None
) -> DataFrame:
    instances = rule_instances(tables)
    if members is not None:
        instances = instances.join(members, "item_number")
    group_cols = get_squash_group_columns(instances, tables)
    if tables.small_scopes:
        return with_window_ordinal(
            instances, "instance_no", tables.kind.key, group_cols
        )
    # Materialize first, or sampling for range partitioning would fingerprint every line again.
    return with_ordinal(
        materialize(instances), "instance_no", tables.kind.key, group_cols
    )


def _aggregate_lineage(
    numbered: DataFrame, kind: RuleKind, body_key: list[str]
) -> DataFrame:
    """Aggregate numbered instances by ``body_key``, building the lineage lists in blocks."""
    blocks = (
        numbered.groupBy(*body_key, list_block_index("instance_no"))
        .agg(
            F.min("instance_no").alias("rule_id"),
            collect_in_order(F.struct(*kind.key), "instance_no").alias("users"),
        )
        .selectExpr(
            *body_key,
            "rule_id",
            "size(users) AS appearances",
            """struct(
                users[0] AS first,
                element_at(users, -1).item_number AS last_item,
                array_join(array_distinct(users.item_number), ',') AS items,
                array_join(CAST(users.rule_no AS array<string>), ',') AS numbers
            ) AS block""",
        )
    )
    bodies = blocks.groupBy(*body_key).agg(
        F.min("rule_id").alias("rule_id"),
        F.sum("appearances").alias("number_of_appearances"),
        collect_in_order("block", "rule_id").alias("blocks"),
    )
    # An item whose instances span a block boundary appears in both blocks, so drop the duplicate.
    part_numbers = """array_join(transform(blocks, (block, i) -> CASE
        WHEN i = 0 THEN block.items
        WHEN blocks[i - 1].last_item != block.first.item_number THEN ',' || block.items
        ELSE substring(block.items, length(block.first.item_number) + 1)
    END), '')"""
    return bodies.selectExpr(
        *body_key,
        *[f"blocks[0].first.{c} AS {c}" for c in kind.key],
        "rule_id",
        "blocks[0].first.item_number AS first_part",
        f"{part_numbers} AS part_numbers",
        "array_join(blocks.numbers, ',') AS rule_numbers",
        "number_of_appearances",
    )
