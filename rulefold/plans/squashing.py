"""Deduplicate (squash) the combined AIR and CSER extracts and expose the intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from rulefold.jobs.squashing import squash_to_membership, squash_to_sheets
from rulefold.model import AIR, CSER
from rulefold.operators.rule_lines import RuleTables, join_rule_values
from rulefold.operators.rule_text import parse_rule_texts, render_rules
from rulefold.operators.rule_usage import summarize_line_types
from rulefold.operators.squash import audit_squash, rank_rules_by_frequency, squash
from rulefold.sinks.target import Target
from rulefold.sources.tables import read_rules, read_table


def squash_air(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate AIR rules and return each rule's lines with the items that use it."""
    return squash_to_sheets(
        read_rules(spark, data_dir, AIR), Target(spark, target)
    ).drop("sheet")


def squash_cser(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate CSER rules and return each rule's lines with the items that use it."""
    return squash_to_sheets(
        read_rules(spark, data_dir, CSER), Target(spark, target)
    ).drop("sheet")


def squash_air_without_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate AIR rules by their lines alone, as when no values table is provided."""
    return squash(RuleTables(AIR, read_table(spark, data_dir, AIR.rules_table)))


def air_lines_with_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of AIR rule lines and their values."""
    return join_rule_values(read_rules(spark, data_dir, AIR))


def cser_lines_with_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of CSER rule lines and their values."""
    return join_rule_values(read_rules(spark, data_dir, CSER))


def air_rule_membership(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Map each AIR rule instance to its deduplicated rule."""
    return squash_to_membership(read_rules(spark, data_dir, AIR), Target(spark, target))


def cser_rule_membership(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Map each CSER rule instance to its deduplicated rule."""
    return squash_to_membership(
        read_rules(spark, data_dir, CSER), Target(spark, target)
    )


def air_squash_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check that each item's lines can be reconstructed from the stored AIR rules and membership.

    An empty target is populated first. For an existing target, the audit shows how much the
    input has changed since it was written.
    """
    tables = read_rules(spark, data_dir, AIR)
    store = Target(spark, target)
    if not store.has("membership"):
        squash_to_membership(tables, store)
    return audit_squash(tables, store.read("rules"), store.read("membership"))


def air_rule_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank distinct AIR rules by frequency, with their cumulative share of rule instances."""
    return rank_rules_by_frequency(read_rules(spark, data_dir, AIR))


def line_type_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output sheet and rule counts per AIR line type, including types with no sheet."""
    return summarize_line_types(read_rules(spark, data_dir, AIR))


def cser_rule_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each CSER rule instance as one line of delimited text."""
    return render_rules(read_rules(spark, data_dir, CSER))


def expand_rule_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the serialized CSER rules as a consumer would, flagging malformed lines."""
    return parse_rule_texts(cser_rule_texts(spark, data_dir), CSER)
