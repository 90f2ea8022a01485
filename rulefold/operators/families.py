"""Product family membership, family sizes and catalog checks for splitting data by family.

Names and item numbers are matched exactly, including case, surrounding spaces and leading zeros.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.operators.ordering import collect_in_order, with_ordinal
from rulefold.operators.relational import union_tagged
from rulefold.operators.rule_lines import RuleTables

# Batch size and delimiter for the item numbers in an extract request.
KEY_BATCH_SIZE = 250
KEY_SEPARATOR = ";"


def get_requested_families(
    family_lists: DataFrame, book: str | None = None
) -> DataFrame:
    """Return the distinct requested families as ``family``, optionally for a single ``book``."""
    entries = (
        family_lists if book is None else family_lists.where(F.col("book") == book)
    )
    return entries.select(F.col("configured_family").alias("family")).distinct()


def families_from_names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create a DataFrame with the distinct ``names`` in a ``family`` column."""
    families = F.lit(sorted({*names})).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(families).alias("family"))


def get_family_members(
    catalog: DataFrame, families: DataFrame | None = None
) -> DataFrame:
    """Return distinct (``family``, ``item_number``) pairs for ``families``, or all named ones."""
    entries = _get_catalog_entries(catalog)
    if families is None:
        return entries.where(F.col("family") != "").distinct()
    return entries.join(families, "family", "left_semi").distinct()


def assign_families(df: DataFrame, members: DataFrame) -> DataFrame:
    """Return each row once per family its item belongs to, with ``family`` as the first column."""
    return df.join(members, "item_number").select("family", *df.columns)


def compute_family_sizes(
    extracts: Sequence[RuleTables], catalog: DataFrame, family_lists: DataFrame
) -> DataFrame:
    """Count items and per-table rows for each book and requested family, defaulting to 0."""
    per_item = _count_rows_per_item(extracts)
    count_cols = per_item.columns[1:]
    sizes = (
        get_family_members(catalog, get_requested_families(family_lists))
        .join(per_item, "item_number", "left")
        .groupBy("family")
        .agg(F.count("*").alias("item_count"), *[F.sum(c).alias(c) for c in count_cols])
    )
    entries = family_lists.select(
        "book", F.col("configured_family").alias("family")
    ).distinct()
    joined = entries.join(sizes, "family", "left").fillna(0)
    return joined.select("book", "family", "item_count", *count_cols)


def audit_catalog(
    extracts: Sequence[RuleTables], catalog: DataFrame, family_lists: DataFrame
) -> DataFrame:
    """Return the items a split by family would drop, duplicate or leave empty, with the reason."""
    counts = _count_rows_per_item(extracts)
    totals = counts.select(
        "item_number", sum(map(F.col, counts.columns[1:])).alias("row_count")
    )
    requested = get_requested_families(family_lists).withColumn("listed", F.lit(True))
    has_family = F.col("family") != ""
    family_counts = (
        _get_catalog_entries(catalog)
        .distinct()
        .join(requested, "family", "left")
        .groupBy("item_number")
        .agg(
            F.count_if(has_family).alias("family_count"),
            F.count_if(has_family & F.col("listed")).alias("listed_count"),
        )
    )
    problem = (
        F.when(F.col("row_count") == 0, "no_rules")
        .when(F.col("family_count") == 0, "no_family")
        .when(F.col("listed_count") == 0, "not_listed")
        .when(F.col("listed_count") > 1, "several_families")
    )
    return (
        totals.join(family_counts, "item_number", "full")
        .fillna(0)
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("item_number", "problem", "row_count", "family_count", "listed_count")
    )


def key_batches(items: DataFrame, batch_size: int = KEY_BATCH_SIZE) -> DataFrame:
    """Batch the sorted, distinct item numbers into delimited strings for extract requests."""
    item_numbers = (
        items.select("item_number").where(F.col("item_number") != "").distinct()
    )
    delimited_keys = F.array_join(
        collect_in_order("item_number", "position"), KEY_SEPARATOR
    )
    return (
        with_ordinal(item_numbers, "position", ["item_number"])
        .groupBy(F.expr(f"position div {batch_size:d}").alias("batch_no"))
        .agg(
            F.count("*").alias("item_count"),
            F.min("item_number").alias("first_item"),
            F.max("item_number").alias("last_item"),
            delimited_keys.alias("item_numbers"),
        )
    )


def _get_catalog_entries(catalog: DataFrame) -> DataFrame:
    entries = catalog.select(F.col("configured_family").alias("family"), "item_number")
    return entries.where(F.col("item_number").isNotNull())


def _count_rows_per_item(extracts: Sequence[RuleTables]) -> DataFrame:
    """Return ``item_number`` followed by one row count per table, e.g. ``air_rule_rows``."""
    tables = {
        f"{name.removesuffix('s')}_rows": df.select("item_number").dropna()
        for extract in extracts
        for name, df in extract.by_name.items()
    }
    counts = [F.count_if(F.col("table") == name).alias(name) for name in tables]
    return union_tagged("table", tables).groupBy("item_number").agg(*counts)
