"""Split and squash the extracts by product family, and compare the families."""

from pyspark.sql import DataFrame, SparkSession

from rulefold.jobs.families import (
    partition_by_book,
    read_family_sheets,
    split_by_family,
    squash_book,
    squash_by_family,
)
from rulefold.jobs.squashing import squash_to_membership
from rulefold.model import AIR, CSER, RuleKind
from rulefold.operators import rule_usage
from rulefold.operators.families import (
    audit_catalog,
    get_family_members,
    compute_family_sizes,
    families_from_names,
    get_requested_families,
)
from rulefold.operators.relational import union_tagged
from rulefold.sinks.target import Target
from rulefold.sources.tables import (
    read_all_rules,
    read_catalog,
    read_members,
    read_rules,
)

# Families to process: a book name, a list of family names, or None for all requested families.
FamilySelection = str | list[str] | None


def split_air_by_family(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    selection: FamilySelection = None,
) -> DataFrame:
    """Write the AIR rules and values partitioned by requested family, and return the rows."""
    return _run_family_split(spark, data_dir, AIR, target, selection)


def split_cser_by_family(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    selection: FamilySelection = None,
) -> DataFrame:
    """Write the CSER rules and values partitioned by requested family, and return the rows."""
    return _run_family_split(spark, data_dir, CSER, target, selection)


def squash_air_by_family(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    selection: FamilySelection = None,
) -> DataFrame:
    """Deduplicate the AIR rules within each requested family."""
    return _run_family_squash(spark, data_dir, AIR, target, selection)


def squash_cser_by_family(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    selection: FamilySelection = None,
) -> DataFrame:
    """Deduplicate the CSER rules within each requested family."""
    return _run_family_squash(spark, data_dir, CSER, target, selection)


def squash_book_by_book(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split and squash the books sequentially into one target, and report what each one adds."""
    catalog, family_lists = read_catalog(spark, data_dir)
    extracts = read_all_rules(spark, data_dir)
    store = Target(spark, target)
    books = sorted(book for (book,) in family_lists.select("book").distinct().collect())
    reports = {
        book: squash_book(
            book_extracts, catalog, get_requested_families(family_lists, book), store
        )
        for book, book_extracts in partition_by_book(
            extracts, catalog, family_lists, books or [""], store
        )
    }
    count_cols = ["rule_rows", "value_rows", "instance_count", "rule_count"]
    return union_tagged("book", reports).select(
        "book", "family", "rule_kind", "status", *count_cols
    )


def air_rule_membership_by_family(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Map each AIR rule instance to the matching squashed rule in its family."""
    catalog, family_lists = read_catalog(spark, data_dir)
    members = get_family_members(catalog, get_requested_families(family_lists))
    return squash_to_membership(
        read_rules(spark, data_dir, AIR), Target(spark, target), members
    )


def family_split_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item and row counts for each requested family, including empty families."""
    return compute_family_sizes(
        read_all_rules(spark, data_dir), *read_catalog(spark, data_dir)
    )


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that have no rules or that a split by family would drop or duplicate."""
    return audit_catalog(
        read_all_rules(spark, data_dir), *read_catalog(spark, data_dir)
    )


def family_squash_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much deduplication reduces the AIR rules of each family."""
    members = read_members(spark, data_dir)
    return rule_usage.compute_squash_savings(read_rules(spark, data_dir, AIR), members)


def rules_shared_across_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AIR rules used by more than one family."""
    members = read_members(spark, data_dir)
    return rule_usage.shared_rules(read_rules(spark, data_dir, AIR), members)


def family_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise CSER rule overlap, to identify families that can be maintained together."""
    members = read_members(spark, data_dir)
    return rule_usage.compute_family_overlap(read_rules(spark, data_dir, CSER), members)


def items_missing_core_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items missing an AIR rule that at least 75% of their family uses."""
    members = read_members(spark, data_dir)
    return rule_usage.find_missing_core_rules(read_rules(spark, data_dir, AIR), members)


def rule_drift_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines where an item's CSER rule differs from its family's majority version."""
    members = read_members(spark, data_dir)
    return rule_usage.find_drift_from_standard(
        read_rules(spark, data_dir, CSER), members
    )


def _load_catalog_and_families(
    spark: SparkSession, data_dir: str, selection: FamilySelection
) -> tuple[DataFrame, DataFrame]:
    catalog, family_lists = read_catalog(spark, data_dir)
    if isinstance(selection, list):
        return catalog, families_from_names(spark, selection)
    return catalog, get_requested_families(family_lists, selection)


def _run_family_split(
    spark: SparkSession,
    data_dir: str,
    kind: RuleKind,
    target: str | None,
    selection: FamilySelection,
) -> DataFrame:
    catalog, families = _load_catalog_and_families(spark, data_dir, selection)
    tables = read_rules(spark, data_dir, kind)
    store = split_by_family(tables, catalog, families, Target(spark, target))
    columns = dict.fromkeys(
        ["row_ord", *kind.key, *kind.content, *tables.rules.columns]
    )
    return read_family_sheets(store).select("family", "sheet", *columns)


def _run_family_squash(
    spark: SparkSession,
    data_dir: str,
    kind: RuleKind,
    target: str | None,
    selection: FamilySelection,
) -> DataFrame:
    catalog, families = _load_catalog_and_families(spark, data_dir, selection)
    tables = read_rules(spark, data_dir, kind)
    return squash_by_family(tables, catalog, families, Target(spark, target)).drop(
        "sheet"
    )
