"""Compare the item tables of Master, MACP and SAR100, and analyze and resolve the differences."""

from pyspark.sql import DataFrame, SparkSession

from rulefold.jobs import reconcile
from rulefold.jobs.item_sync import upsert_items, initialize_items
from rulefold.model import MACP, MASTER, SAR100
from rulefold.operators import disagreements, item_quality
from rulefold.operators.compare import build_full_comparison
from rulefold.operators.items import ItemSources
from rulefold.sinks.target import Target
from rulefold.sources.tables import read_all_items, read_members, read_sources

_COMPARED = (MASTER, SAR100)


def compare_items_full(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a side-by-side comparison of every item and field across the three sources."""
    return reconcile.write_full_comparison(
        read_sources(spark, data_dir), Target(spark, target)
    )


def compare_items_preview(
    spark: SparkSession, data_dir: str, rows: int = 1000
) -> DataFrame:
    """Preview the full comparison using only the first ``rows`` rows of each source."""
    preview_tables = [table.head(rows) for table in read_all_items(spark, data_dir)]
    return build_full_comparison(ItemSources.of(preview_tables))


def item_difference_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the fields of active Master items that differ in SAR100, in chunks of 5,000 items."""
    return reconcile.write_difference_report(
        read_sources(spark, data_dir), Target(spark, target)
    )


def difference_chunk_manifest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the difference report and return the label and size of each chunk."""
    store = Target(spark, target)
    reconcile.write_difference_report(read_sources(spark, data_dir), store)
    return store.read("manifest")


def item_cell_store(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the active item records of all sources to one long-format table, one row per cell."""
    return reconcile.write_active_cells(
        read_all_items(spark, data_dir), Target(spark, target)
    )


def typed_item_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each source as a wide table with inferred column types and read back every cell."""
    return reconcile.write_typed_tables(
        read_all_items(spark, data_dir), Target(spark, target)
    )


def sync_sar100_from_master(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert Master into a stored copy of SAR100 and return each item with its merge action."""
    master, sar100 = read_all_items(spark, data_dir, _COMPARED)
    store = Target(spark, target)
    if not store.has("items"):
        initialize_items(sar100, store)
    return upsert_items(master, store)


def consensus_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most common value per item and field; ties prefer Master, SAR100, then MACP."""
    return disagreements.compute_consensus(
        read_sources(spark, data_dir, (MASTER, SAR100, MACP))
    )


def three_way_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per field, how often each source differs while the other two agree."""
    return disagreements.count_source_disagreements(read_sources(spark, data_dir))


def difference_kinds_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count formatting-only and value differences between Master and SAR100 per field."""
    return disagreements.count_difference_kinds(
        read_sources(spark, data_dir, _COMPARED)
    )


def top_value_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common mismatched Master and SAR100 value pairs per field."""
    return disagreements.find_top_substitutions(
        read_sources(spark, data_dir, _COMPARED)
    )


def difference_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 25 differences per field for manual review."""
    return disagreements.sample_differences(read_sources(spark, data_dir, _COMPARED))


def squash_difference_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items by the set of fields that differ between Master and SAR100."""
    return disagreements.group_difference_patterns(
        *read_all_items(spark, data_dir, _COMPARED)
    )


def differences_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the agreement between SAR100 and Master items for each product family."""
    master, sar100 = read_all_items(spark, data_dir, _COMPARED)
    return disagreements.score_family_agreement(
        master, sar100, read_members(spark, data_dir)
    )


def item_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources contain each item, including items the difference report excludes."""
    return item_quality.compute_source_coverage(read_all_items(spark, data_dir))


def overwritten_item_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values discarded when deduplication keeps only the last row of each item."""
    return item_quality.find_overwritten_values(read_all_items(spark, data_dir))


def item_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the three raw item tables."""
    return item_quality.profile_fields(read_all_items(spark, data_dir))


def item_number_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the Master and SAR100 item numbers that have no exact match."""
    return item_quality.fuzzy_match_item_numbers(
        *read_all_items(spark, data_dir, _COMPARED)
    )
