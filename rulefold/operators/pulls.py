"""Compare and audit pulls: extraction runs of rule rows, identified by ``pulled_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulefold.functions.text import ascii_upper, empty_to_null
from rulefold.operators.relational import union_tagged
from rulefold.operators.rule_lines import RuleTables, rule_instances
from rulefold.operators.squash import item_count
from rulefold.session import materialize

PULL_KEY = ["item_number", "pulled_at"]


def get_latest_pulls(tables: RuleTables) -> DataFrame:
    """Return each item's latest ``pulled_at`` across the rules and values tables."""
    rows = tables.all_rows(*PULL_KEY).where("item_number IS NOT NULL")
    return rows.groupBy("item_number").agg(F.max("pulled_at").alias("pulled_at"))


def diff_consecutive_pulls(tables: RuleTables) -> DataFrame:
    """Return the instances added, removed or changed between consecutive pulls of each item."""
    previous_pulled_at = F.lag("pulled_at").over(
        Window.partitionBy("item_number").orderBy("pulled_at")
    )
    pulls = tables.all_rows(*PULL_KEY).dropna().distinct()
    pull_pairs = materialize(
        pulls.withColumn("previous_pulled_at", previous_pulled_at).dropna()
    )
    tables_by_pull = RuleTables(
        tables.kind, tables.rules, tables.values, scope=("pulled_at",)
    )
    instances = materialize(
        rule_instances(tables_by_pull.matching(pull_pairs, ["item_number"]))
    )
    join_keys = [*tables.kind.key, "pulled_at", "previous_pulled_at"]

    def get_snapshot(prefix: str, time_column: str) -> DataFrame:
        snapshot = instances.withColumnRenamed("pulled_at", time_column).join(
            pull_pairs, ["item_number", time_column]
        )
        return snapshot.selectExpr(
            *join_keys, f"body_id AS {prefix}_body", f"line_count AS {prefix}_lines"
        )

    change_kind = (
        F.when(F.col("old_body").isNull(), "added")
        .when(F.col("new_body").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        get_snapshot("old", "previous_pulled_at")
        .join(get_snapshot("new", "pulled_at"), join_keys, "full")
        .where("old_body IS DISTINCT FROM new_body")
        .select(*join_keys, change_kind.alias("change_kind"), "old_lines", "new_lines")
        .fillna(0, ["old_lines", "new_lines"])
    )


def audit_plants(extracts: Sequence[RuleTables]) -> DataFrame:
    """Count rows from an unexpected branch plant, per rule kind and pull.

    The expected plant is the most frequent one overall. If most of a pull's rows come from other
    plants, it selected the wrong plant and is flagged ``pull_again``.
    """
    columns = ["pulled_at", "item_number", "branch_plant"]
    rows = union_tagged(
        "rule_kind", {t.kind.name: t.all_rows(*columns) for t in extracts}
    )
    row_counts = materialize(
        rows.groupBy(*rows.columns)
        .count()
        .withColumn("plant", empty_to_null(ascii_upper(F.trim("branch_plant"))))
    )
    plant = F.col("plant")
    plant_totals = (
        row_counts.where(plant.isNotNull())
        .groupBy("plant")
        .agg(F.sum("count").alias("rows"))
    )
    most_frequent = plant_totals.orderBy(F.desc("rows"), "plant").first()
    expected_plant = F.lit(most_frequent.plant if most_frequent else None).cast(
        "string"
    )
    return (
        row_counts.groupBy(
            "rule_kind", "pulled_at", expected_plant.alias("expected_plant")
        )
        .agg(
            F.sum("count").alias("row_count"),
            item_count(),
            F.sum(F.when(plant != expected_plant, F.col("count")).otherwise(0)).alias(
                "other_plant_rows"
            ),
            F.sum(F.when(plant.isNull(), F.col("count")).otherwise(0)).alias(
                "no_plant_rows"
            ),
        )
        .withColumn("pull_again", 2 * F.col("other_plant_rows") > F.col("row_count"))
    )


def find_items_to_repull(extracts: Sequence[RuleTables]) -> DataFrame:
    """Return the items whose latest pull of any rule kind selected the wrong plant."""
    wrong_plant_pulls = audit_plants(extracts).where("pull_again")
    latest_pulls = union_tagged(
        "rule_kind", {t.kind.name: get_latest_pulls(t) for t in extracts}
    )
    affected_items = latest_pulls.join(
        wrong_plant_pulls, ["rule_kind", "pulled_at"], "left_semi"
    )
    return affected_items.select("item_number").distinct()
