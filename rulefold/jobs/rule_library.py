"""Incrementally maintain a persistent library of deduplicated rules.

A rule's ``library_id`` is the fingerprint of its body, so it is stable across loads. Tables:

    rules         one row per distinct body, with the load and instance where it first appeared
    lines         the lines of each rule body
    items         the source pull for each item's memberships
    memberships   the current mapping from rule instance to body
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.operators.pulls import PULL_KEY, get_latest_pulls
from rulefold.operators.rule_lines import RuleTables, rule_instances, build_rule_lines
from rulefold.operators.squash import deduplicate_bodies, first_instance_columns
from rulefold.session import materialize
from rulefold.sinks.target import Table, Target


def merge_load_into_library(load: RuleTables, load_no: int, target: Target) -> None:
    """Append a load's new rule bodies and replace the memberships of the items it contains.

    Only the latest pull of each item in the load is used. The merge is idempotent.
    """
    latest_pulls = materialize(get_latest_pulls(load))
    tables = load.matching(latest_pulls, PULL_KEY)
    instances = materialize(rule_instances(tables))
    bodies = deduplicate_bodies(instances, load.kind).withColumnRenamed(
        "body_id", "library_id"
    )
    new_bodies = materialize(
        bodies.join(target.read("rules", like=bodies), "library_id", "left_anti")
    )

    first_load = F.lit(load_no).cast("bigint").alias("first_load")
    rules = new_bodies.select(
        "library_id", first_load, *first_instance_columns(load.kind), "line_count"
    )
    lines = build_rule_lines(tables, new_bodies).select(
        "library_id", "line_no", *tables.content
    )
    memberships = instances.selectExpr(*load.kind.key, "body_id AS library_id")
    target.commit(
        {
            "rules": Table(rules),
            "lines": Table(lines),
            "items": Table(latest_pulls, key=["item_number"]),
            "memberships": Table(memberships, follows="items"),
        }
    )


def read_library_rules(target: Target) -> DataFrame:
    """Return every rule in the library with its current membership count, which may be 0."""
    memberships_by_rule = target.read("memberships").groupBy("library_id")
    counts = memberships_by_rule.agg(F.count("*").alias("number_of_appearances"))
    return target.read("rules").join(counts, "library_id", "left").fillna(0)
