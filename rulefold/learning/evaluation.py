"""Select holdout items and report prediction accuracy on them."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.session import materialize
from rulefold.sinks.target import Table, Target

log = logging.getLogger(__name__)

TEST_SPLIT = "test"


def held_out(bucket_count: int) -> Column:
    """Return a deterministic predicate selecting ``bucket_count`` of 16 item-number hash buckets."""
    return (
        F.conv(F.substring(F.md5("item_number"), 1, 1), 16, 10).cast("int")
        < bucket_count
    )


def publish_predictions(
    predictions: DataFrame, is_correct: Column, target: Target
) -> DataFrame:
    """Write the ``predictions`` and ``accuracy`` tables, scoring test items with ``is_correct``."""
    predictions = materialize(predictions)
    accuracy = predictions.where(F.col("item_role") == TEST_SPLIT).agg(
        F.count("*").alias("test_items"),
        F.try_divide(F.count_if(is_correct), F.count("*")).alias("accuracy"),
    )
    target.commit(
        {
            "predictions": Table(predictions, replace=True),
            "accuracy": Table(accuracy, replace=True),
        }
    )
    log.info("held-out items: %s, accuracy: %s", *target.read("accuracy").first())
    return target.read("predictions")
