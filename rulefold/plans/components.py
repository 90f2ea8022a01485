"""Traverse the graph of components referenced by AIR rules, to any sub-assembly depth."""

from pyspark.sql import DataFrame, SparkSession

from rulefold.model import AIR, MASTER
from rulefold.operators import components
from rulefold.sources.tables import read_items, read_table


def component_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's usage counts and its status in Master."""
    return components.where_used(
        _rules(spark, data_dir), read_items(spark, data_dir, MASTER)
    )


def component_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive components of each configured item, with their depth."""
    return components.find_transitive_components(_rules(spark, data_dir))


def component_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with circular component references, grouped by cycle."""
    return components.find_cycles(_rules(spark, data_dir))


def assembly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's assembly level, so components can be cleaned up before their parents."""
    return components.compute_assembly_levels(_rules(spark, data_dir))


def obsolete_component_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that depend, at any depth, on a component marked obsolete in Master."""
    master = read_items(spark, data_dir, MASTER)
    return components.find_obsolete_dependencies(_rules(spark, data_dir), master)


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AIR.rules_table)
