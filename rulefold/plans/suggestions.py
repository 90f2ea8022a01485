"""Machine learning suggestions for missing or incorrect data in the catalog and item tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.learning.clustering import cluster_items
from rulefold.learning.evaluation import publish_predictions
from rulefold.learning.labels import suggest_classes, suggest_families
from rulefold.learning.linkage import link_items
from rulefold.learning.outliers import rank_outlier_items
from rulefold.model import AIR, MACP, MASTER, SAR100
from rulefold.sinks.target import Target
from rulefold.sources.tables import read_items, read_members, read_sources, read_table


def predict_item_family(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict families for items missing from the catalog, training on labeled items' AIR rules."""
    rules = read_table(spark, data_dir, AIR.rules_table)
    predictions = suggest_families(rules, read_members(spark, data_dir))
    is_correct = F.col("predicted_family") == F.col("known_family")
    return publish_predictions(predictions, is_correct, Target(spark, target))


def suggest_commodity_class(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict missing commodity classes for active Master records, training on labeled records."""
    predictions = suggest_classes(read_items(spark, data_dir, MASTER))
    is_correct = F.col("predicted_class") == F.col("known_class")
    return publish_predictions(predictions, is_correct, Target(spark, target))


def match_renumbered_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Link each unmatched SAR100 item to its most likely Master item using non-key fields."""
    links = link_items(
        read_items(spark, data_dir, MASTER), read_items(spark, data_dir, SAR100)
    )
    is_correct = F.col("master_item") == F.col("sar100_item")
    return publish_predictions(links, is_correct, Target(spark, target))


def propose_item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster configured items into new families by the options their AIR rules reference."""
    return cluster_items(read_table(spark, data_dir, AIR.rules_table))


def unusual_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by how anomalous their values are for their commodity class."""
    return rank_outlier_items(read_sources(spark, data_dir, (MASTER, SAR100, MACP)))
