"""Assembly structure derived from AIR rules: an item uses every component its rules reference.

Rule conditions are not evaluated, so results cover every component an item could be built from.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.operators.graph import heights, loops, shortest_paths, shortest_paths_to
from rulefold.operators.items import ItemTable
from rulefold.operators.relational import with_group_aggregates
from rulefold.session import materialize


def where_used(rules: DataFrame, master: ItemTable) -> DataFrame:
    """Count the rule lines and items that reference each component, and add its Master status."""
    status = master.item_status().selectExpr(
        "item_number AS component", "status AS master_status"
    )
    return (
        _mentions(rules)
        .groupBy("source", "target")
        .count()
        .groupBy(F.col("target").alias("component"))
        .agg(
            F.sum("count").alias("line_count"),
            F.count("*").alias("item_count"),
            F.min("source").alias("first_part"),
        )
        .join(status, "component", "left")
        .fillna({"master_status": "unknown"})
        .select("component", "master_status", "line_count", "item_count", "first_part")
    )


def find_transitive_components(rules: DataFrame) -> DataFrame:
    """Return every item's direct and indirect components with their minimum ``depth``."""
    return shortest_paths(_get_component_edges(rules)).toDF(
        "item_number", "component", "depth"
    )


def find_cycles(rules: DataFrame) -> DataFrame:
    """Return the items on dependency cycles, grouped by strongly connected component."""
    members = loops(_get_component_edges(rules)).toDF("item_number", "cycle_id")
    return with_group_aggregates(
        members, ["cycle_id"], F.count("*").alias("cycle_size")
    )


def compute_assembly_levels(rules: DataFrame) -> DataFrame:
    """Compute each item's assembly level: 0 for a leaf, otherwise 1 + its highest component level.

    The level is null for items that are on a cycle or depend on one.
    """
    edges = _get_component_edges(rules)
    component_counts = (
        edges.selectExpr("stack(2, source, 1L, target, 0L) AS (node, components)")
        .groupBy("node")
        .agg(F.sum("components").alias("direct_components"))
    )
    return component_counts.join(heights(edges), "node", "left").selectExpr(
        "node AS item_number",
        "if(direct_components = 0, 0L, height) AS assembly_level",
        "direct_components",
    )


def find_obsolete_dependencies(rules: DataFrame, master: ItemTable) -> DataFrame:
    """Return items that depend on obsolete components, with the count and the nearest one."""
    obsolete = (
        master.item_status()
        .where("status = 'obsolete'")
        .selectExpr("item_number AS target")
    )
    return (
        shortest_paths_to(_get_component_edges(rules), obsolete)
        .groupBy(F.col("source").alias("item_number"))
        .agg(
            F.min("depth").alias("depth"),
            F.min(F.struct("depth", "target"))["target"].alias("nearest_obsolete"),
            F.count("*").alias("obsolete_count"),
        )
    )


def _mentions(rules: DataFrame) -> DataFrame:
    references = rules.where("item_number != '' AND second_item_number != ''")
    return references.selectExpr(
        "item_number AS source", "second_item_number AS target"
    )


def _get_component_edges(rules: DataFrame) -> DataFrame:
    return materialize(_mentions(rules).distinct())
