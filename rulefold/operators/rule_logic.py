"""Compare rules by logical equivalence, based on the option selections they accept.

See ``normal_form`` for how rules are parsed. Matching is conservative: it may miss a merge, but
every proposed merge is valid.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.functions.fingerprint import digest
from rulefold.operators.normal_form import (
    compute_action_digests,
    normalize_alternatives,
    compute_normal_forms,
    normalize_terms,
    parse_logic,
)
from rulefold.operators.options import VALUES_PER_BLOCK
from rulefold.operators.relational import (
    join_totals,
    never_broadcast,
    with_group_aggregates,
)
from rulefold.operators.rule_lines import RuleTables, rule_instances, build_rule_lines
from rulefold.operators.squash import deduplicate_bodies
from rulefold.session import materialize


def merge_by_logic(tables: RuleTables, options: DataFrame | None = None) -> DataFrame:
    """Return one row per distinct rule, with its merge target and contradictions.

    ``logic`` is ``sound``, ``never_applies`` (unsatisfiable condition), ``cannot_be_met``
    (unsatisfiable consequence) or ``unreadable``. Only sound rules are merged, into the most used
    rule in their group. ``contradicted_items`` counts the items on which another rule contradicts
    this one. If ``options`` provides each option's allowed values, exclusions and bounds can also
    match explicit value lists.
    """
    instances = materialize(rule_instances(tables.counted))
    # Every downstream row carries its body ID, so replace the fingerprint with a surrogate key.
    bodies = materialize(
        deduplicate_bodies(instances, tables.kind)
        .withColumnRenamed("body_id", "fingerprint")
        .withColumn("body_id", F.monotonically_increasing_id())
    )
    logic = parse_logic(build_rule_lines(tables.counted, bodies))
    terms = normalize_terms(logic, options)
    alternatives = normalize_alternatives(terms)
    normal_forms = compute_normal_forms(logic.steps, alternatives)

    body_ids = never_broadcast(bodies.select("fingerprint", "body_id"))
    instances = instances.withColumnRenamed("body_id", "fingerprint").join(
        body_ids, "fingerprint"
    )
    contradictions = _find_contradictions(
        instances, _extract_constraints(logic.steps, terms), alternatives
    )
    rules = materialize(
        bodies.drop("line_type", "fingerprint").join(normal_forms, "body_id")
    )
    usage_sort_key = F.struct(-F.col("number_of_appearances"), "item_number", "rule_no")
    return (
        with_group_aggregates(
            rules,
            ["form"],
            F.min(usage_sort_key).alias("kept"),
            F.count("*").alias("merged_rules"),
            F.sum("number_of_appearances").alias("merged_appearances"),
        )
        .join(contradictions, "body_id", "left")
        .selectExpr(
            "item_number AS first_part",
            "rule_no AS first_rule_no",
            "line_type",
            "number_of_appearances",
            "logic",
            "kept.item_number AS merged_part",
            "kept.rule_no AS merged_rule_no",
            "merged_rules",
            "merged_appearances",
            "coalesce(contradicted_items, 0L) AS contradicted_items",
            "example.item_number AS contradicted_part",
            "example.other AS contradicting_rule_no",
        )
    )


def _extract_constraints(steps: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each rule's constraints as an ``accepted`` bitmask per ``subject`` and ``outcome``.

    A consequence with a single alternative restricts an option to the listed values. An action
    requires a specific operation on a named component.
    """
    consequence_terms = terms.where("consequence")
    single_alternative_bodies = (
        consequence_terms.groupBy("body_id")
        .agg((F.min("alternative") == F.max("alternative")).alias("single"))
        .where("single")
    )
    option_terms = consequence_terms.where("relation = 'IN'").join(
        single_alternative_bodies, "body_id", "left_semi"
    )
    subject_key = ["line_type", "second_item_number"]
    component_actions = compute_action_digests(
        steps.where("second_item_number IS NOT NULL"), *subject_key
    )
    return (
        option_terms.select(
            "body_id", digest("parent_segment"), digest("value"), "members"
        )
        .union(
            component_actions.select(
                "body_id", digest(*subject_key), "actions", F.lit(1)
            )
        )
        .toDF("body_id", "subject", "outcome", "accepted")
    )


def _find_contradictions(
    instances: DataFrame, constraints: DataFrame, alternatives: DataFrame
) -> DataFrame:
    """Count the items on which each body is contradicted, and include one ``example``.

    An item's rules contradict each other if the same choice triggers them all and they accept no
    common outcome for a subject. These groups are found by aggregation, without a pairwise join.
    A choice's members are exploded only if it occurs more than once for the same item and subject.
    """
    constraints = materialize(constraints)
    conflict_key = ["item_number", "choice", "member", "subject"]
    subject_conditions = alternatives.where("NOT consequence").join(
        constraints.select("body_id", "subject").distinct(), "body_id"
    )
    item_conditions = materialize(
        instances.groupBy("item_number", "body_id")
        .agg(F.min("rule_no").alias("rule_no"))
        .join(subject_conditions, "body_id")
    ).withColumn("topic", F.xxhash64("item_number", "choice", "subject"))
    duplicate_keys = item_conditions.groupBy("topic").count().where("count > 1")
    triggered = (
        join_totals(item_conditions, duplicate_keys, ["topic"], "left_semi")
        .withColumn("member", F.explode(F.lit(list(range(VALUES_PER_BLOCK)))))
        .where("getbit(members, member) = 1")
        .select("body_id", "rule_no", *conflict_key)
    )
    candidates = with_group_aggregates(
        materialize(triggered),
        conflict_key,
        F.count("*").alias("rules"),
        F.min("rule_no").alias("lowest"),
        F.max("rule_no").alias("highest"),
    ).where("rules > 1")
    satisfiable_groups = (
        candidates.join(constraints, ["body_id", "subject"])
        .groupBy(*conflict_key, "rules", "outcome")
        .agg(F.count("*").alias("count"), F.bit_and("accepted").alias("accepted"))
        .where("count = rules AND accepted != 0")
    )
    other_rule_no = F.expr("if(rule_no = lowest, highest, lowest)").alias("other")
    return (
        candidates.join(satisfiable_groups, conflict_key, "left_anti")
        .groupBy("body_id")
        .agg(
            F.countDistinct("item_number").alias("contradicted_items"),
            F.min(F.struct("item_number", other_rule_no)).alias("example"),
        )
    )
