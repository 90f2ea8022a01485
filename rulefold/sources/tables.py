"""Read Parquet tables from a data folder, each stored as ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rulefold.model import ITEM_SOURCES, MASTER, RULE_KINDS, RuleKind
from rulefold.operators.families import get_family_members
from rulefold.operators.items import ItemSources, ItemTable
from rulefold.operators.rule_lines import RuleTables


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_file_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that stores one whole file per row.

    Decoding is expensive relative to the stored size, so a table with fewer Parquet files than
    cores is repartitioned across all cores by its ID (the first column).
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, df.columns[0])
        if len(df.inputFiles()) < num_cores
        else df
    )


def read_rules(spark: SparkSession, data_dir: str, kind: RuleKind) -> RuleTables:
    rules = read_table(spark, data_dir, kind.rules_table)
    return RuleTables(kind, rules, read_table(spark, data_dir, kind.values_table))


def read_all_rules(spark: SparkSession, data_dir: str) -> list[RuleTables]:
    return [read_rules(spark, data_dir, kind) for kind in RULE_KINDS]


def read_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the item-to-family catalog and the lists of requested families."""
    catalog = read_table(spark, data_dir, "family_catalog")
    return catalog, read_table(spark, data_dir, "family_lists")


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the items of every named family in the catalog."""
    return get_family_members(read_table(spark, data_dir, "family_catalog"))


def as_item_table(source: str, rows: DataFrame) -> ItemTable:
    """Wrap a source's batch or streaming rows. Only Master column names have a code suffix."""
    return ItemTable.of(source, rows, code_separator="_" if source == MASTER else None)


def read_items(spark: SparkSession, data_dir: str, source: str) -> ItemTable:
    return as_item_table(source, read_table(spark, data_dir, f"{source}_items"))


def read_all_items(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = ITEM_SOURCES
) -> list[ItemTable]:
    return [read_items(spark, data_dir, source) for source in sources]


def read_sources(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = ITEM_SOURCES
) -> ItemSources:
    return ItemSources.of(read_all_items(spark, data_dir, sources))
