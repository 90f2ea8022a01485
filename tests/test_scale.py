"""Tests for data skew handling and the physical plans of the main queries."""

import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rulefold import AIR, CSER
from rulefold.operators import ordering, skew
from rulefold.operators.compare import align_cells
from rulefold.operators.ordering import (
    concat_in_order,
    with_ordinal,
    with_running_totals,
)
from rulefold.operators.relational import (
    MAX_BROADCAST_BYTES_SETTING,
    broadcast_if_small,
    with_group_aggregates,
)
from rulefold.operators.rule_lines import join_rule_values, rule_instances
from rulefold.operators.skew import (
    find_skewed_keys,
    find_skewed_keys_from_counts,
    salted_join,
)
from rulefold.operators.squash import squash
from rulefold.plans import reconciliation
from rulefold.session import materialize
from rulefold.sources.tables import read_rules, read_sources
from tests.support import make_df, make_rule_tables, collect_row_counts


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def shuffled(strained_spark):
    """Return rows numbered 0 to 199 in random order, with most of them in one group."""
    rows = [("hot" if n % 10 else f"g{n % 3}", n) for n in range(200)]
    return make_df(
        strained_spark, "group row_ord", *random.Random(0).sample(rows, len(rows))
    )


def test_ordinals_are_contiguous_across_partitions(shuffled):
    numbered_df = with_ordinal(shuffled, "n", [F.desc("row_ord")])
    assert all(row.n == 199 - row.row_ord for row in numbered_df.collect())

    group_counts = Counter()
    for row in (
        with_ordinal(shuffled, "n", ["row_ord"], ["group"]).orderBy("row_ord").collect()
    ):
        assert row.n == group_counts[row.group]
        group_counts[row.group] += 1
    assert group_counts.total() == 200


def test_running_totals_accumulate_across_partitions(shuffled):
    totals = with_running_totals(shuffled, {"total": F.col("row_ord")}, ["row_ord"])
    assert sorted(row.total for row in totals.collect()) == list(accumulate(range(200)))


def test_concat_preserves_order_across_blocks(shuffled, monkeypatch):
    monkeypatch.setattr(ordering, "LIST_BLOCK_ROWS", 7)
    df = shuffled.withColumn("text", F.col("row_ord").cast("string"))
    hot_row = (
        concat_in_order(df, ["group"], "row_ord", "text", ",")
        .where("group = 'hot'")
        .first()
    )
    assert (hot_row.text, hot_row.entries) == (
        ",".join(str(n) for n in range(200) if n % 10),
        180,
    )


@pytest.mark.parametrize("broadcast_limit", [1, 100])
def test_salted_full_join_matches_unsalted_join(
    strained_spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_KEYS", broadcast_limit)
    counts_by_key = {
        "both": (45, 30, 2),
        "alone": (60, 0, 0),
        None: (1, 50, 0),
        "cold": (1, 0, 2),
    }
    dfs = []
    for side, column in enumerate("abc"):
        rows = [
            (key, str(n))
            for key, counts in counts_by_key.items()
            for n in range(counts[side])
        ]
        # Identical rows all get the same salt, which leaves the other salt buckets empty.
        rows += [("copies", "x")] * (70 if side == 0 else 1)
        dfs.append(make_df(strained_spark, f"key {column}", *rows))

    skewed_keys = find_skewed_keys(dfs, ["key"])
    assert {row.key for row in skewed_keys.collect()} == {
        "both",
        "alone",
        None,
        "copies",
    }
    assert collect_row_counts(
        salted_join(dfs, ["key"], skewed_keys)
    ) == collect_row_counts(salted_join(dfs, ["key"], None))


def test_salted_join_spreads_skewed_key_across_partitions(strained_spark):
    dfs = [
        make_df(strained_spark, "key a", *[("hot", str(n)) for n in range(600)]),
        make_df(strained_spark, "key b", ("hot", "x")),
    ]
    joined_df = salted_join(dfs, ["key"], find_skewed_keys(dfs, ["key"]))
    partition_sizes = collect_row_counts(joined_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == 600 and max(partition_sizes.values()) < 400


def test_salt_bucket_counts_depend_on_join_output_size(strained_spark):
    counts_df = strained_spark.sql(
        "VALUES ('cold', 4, 5), ('square', 16, 16), ('long', 91, 0)"
    )
    skewed_keys = find_skewed_keys_from_counts(
        counts_df, ["col1"], [F.col("col2"), F.col("col3")]
    )
    assert dict(skewed_keys.collect()) == {"square": [11, 11], "long": [37, 1]}


def test_salting_preserves_oversized_rule_fingerprint(spark, strained_spark):
    rules = [{"item_number": "x", "rule_no": 1, "seq": float(n)} for n in (2, 1, 2)]
    values = [
        rules[0] | {"seq": float(n % 4), "segment_value": str(n)} for n in range(150)
    ]
    unsalted, salted = (
        make_rule_tables(s, CSER, rules, values) for s in (spark, strained_spark)
    )
    assert unsalted.heavy_instances is None and salted.heavy_lines is not None
    assert collect_row_counts(rule_instances(salted)) == collect_row_counts(
        rule_instances(unsalted)
    )


def test_oversized_rule_lines_stay_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(skew.HEAVY_KEY_ROWS_SETTING, "100")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rule = {"item_number": "x", "rule_no": 1, "seq": 1.0}
    values = [rule | {"segment_value": str(n)} for n in range(900)]
    lines = squash(make_rule_tables(session, CSER, [rule], values))
    assert collect_row_counts(lines, "line_no", "segment_value") == {
        (n, str(n)): 1 for n in range(900)
    }
    assert max(collect_row_counts(lines.select(F.spark_partition_id())).values()) < 450


@pytest.mark.parametrize("small_scopes", [False, True])
def test_high_fanout_join_key_is_spread_across_partitions_by_default(
    spark, small_scopes
):
    key = {"item_number": "x", "rule_no": 1}
    rules = [key | {"select_value": str(n)} for n in range(1500)]
    values = [key | {"segment_value": str(n)} for n in range(1500)]
    tables = replace(
        make_rule_tables(spark, CSER, rules, values), small_scopes=small_scopes
    )
    squashed_df = squash(tables).where(
        "line_no = 1500 * int(select_value) + int(segment_value)"
    )
    for lines in (join_rule_values(tables), squashed_df):
        partition_sizes = [
            row["count"]
            for row in lines.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 1500**2 and max(partition_sizes) < 1500**2 / 2


def test_group_aggregates_support_aqe_skew_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = materialize(
        session.range(20_000).selectExpr("id", "if(id % 10 = 0, id, 1) AS key")
    )
    counts_df = with_group_aggregates(df, ["key"], F.count("*"))
    counts_df.collect()
    assert "skew=true" in plan_of(counts_df)


def test_broadcast_depends_on_measured_size(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, "1000")
    for length, should_broadcast in [(10, True), (2000, False)]:
        keys = broadcast_if_small(make_df(session, "key", ("k" * length,)))
        joined_df = make_df(session, "key", ("k",)).join(keys, "key", "left_semi")
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == should_broadcast


def test_fingerprinting_prunes_columns_pushes_down_filters_and_avoids_python_udfs(
    spark, odd_dir, plan_of
):
    plan = plan_of(rule_instances(read_rules(spark, odd_dir, AIR)))
    assert "PushedFilters: [IsNotNull(item_number)" in plan
    assert plan.count("hashpartitioning") == 3
    for unwanted in (
        "branch_plant",
        "description",
        "Python",
        "SinglePartition",
        "collect_list",
    ):
        assert unwanted not in plan


def test_aligning_items_shuffles_each_source_once(strained_spark, odd_dir, plan_of):
    plan = plan_of(align_cells(read_sources(strained_spark, odd_dir)))
    assert plan.count("hashpartitioning") == 3


def test_top_substitutions_apply_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "10, Partial" in plan_of(
        reconciliation.top_value_substitutions(spark, odd_dir)
    )
