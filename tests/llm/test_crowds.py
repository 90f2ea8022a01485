"""Salted and Bloom-filtered joins match plain joins and handle hot keys and clean rows separately."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulefold.llm import bloom, pii
from rulefold.llm.crowds import join_skewed
from rulefold.session import materialize
from tests.llm.texts import documents, with_clashing_columns
from tests.support import collect_row_counts


@pytest.fixture(scope="module")
def rows(strained_spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id END AS k"
    return with_clashing_columns(
        strained_spark.range(1200, numPartitions=12).selectExpr("id", key_expr)
    )


@pytest.fixture(scope="module")
def table(strained_spark):
    return strained_spark.range(0, 1500, 5).selectExpr("id AS k", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, table, how):
    joined_df = join_skewed(rows, table, rows.groupBy("k").count(), how)
    assert collect_row_counts(joined_df) == collect_row_counts(
        rows.join(table, "k", how)
    )


def test_identical_hot_key_rows_are_spread_across_partitions(rows, table):
    joined_df = join_skewed(rows.drop("id"), table, rows.groupBy("k").count(), "inner")
    partition_counts = collect_row_counts(joined_df.select("k", F.spark_partition_id()))
    hot_key_counts = [count for (key, _), count in partition_counts.items() if key == 0]
    assert sum(hot_key_counts) == 600 and max(hot_key_counts) <= 400


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).select(F.xxhash64("id"))
    bloom_filter = bloom.build_bloom_filter(keys_df).value
    random_keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 100_000)
    assert bloom.might_contain(bloom_filter, keys_df.toArrow()[0].to_numpy()).all()
    assert bloom.might_contain(bloom_filter, random_keys).mean() < 0.005


def test_anti_join_is_exact_when_keys_exceed_broadcast_limit(rows):
    key_counts_df = materialize(rows.where("k % 5 = 0").groupBy("k").count())
    assert collect_row_counts(
        bloom.anti_join_keys(rows, key_counts_df)
    ) == collect_row_counts(rows.where("NOT k % 5 <=> 0"))


def test_masks_every_copy_of_heavily_duplicated_text(strained_spark):
    # The email address is synthetic test data.
    clean = [(n, "write to the desk") for n in range(200)]
    duplicates = [(n, "write to Qwyx mq@example.org") for n in range(200, 300)]
    masked = [(n, "write to [REMOVED] [EMAIL]") for n, _ in duplicates]
    result_df = pii.sanitise(documents(strained_spark, clean + duplicates))
    assert collect_row_counts(result_df) == collect_row_counts(
        documents(strained_spark, clean + masked)
    )
