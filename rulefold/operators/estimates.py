"""Estimates from fixed-size, mergeable sketches, used to size a squash job before running it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.operators.relational import union_tagged
from rulefold.operators.rule_lines import RuleTables, rule_instances
from rulefold.session import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# The count error of a frequent value is below 3.5 * total rows / _TRACKED_VALUES.
_TRACKED_VALUES = 10_000
# Cap the number of scan partitions, because a single task merges all of their sketches.
_MAX_SKETCHES = 8_000


def estimate_distinct_rules(tables: RuleTables, members: DataFrame) -> DataFrame:
    """Count instances and estimate distinct rules per family; a null family is the grand total."""
    instances = materialize(rule_instances(tables).select("item_number", "body_id"))
    sketch = F.hll_sketch_agg("body_id", _DISTINCT_SKETCH_BITS)
    return (
        instances.join(members, "item_number")
        .unionByName(instances, allowMissingColumns=True)
        .groupBy("family")
        .agg(
            F.count("*").alias("instance_count"),
            F.hll_sketch_estimate(sketch).alias("approx_rules"),
        )
    )


def estimate_rule_sizes(tables: RuleTables, by: str) -> DataFrame:
    """Estimate quantiles of the line count per instance, grouped by the key column ``by``.

    Sizes are derived from rule and value row counts per line key, which avoids running the join.
    """
    is_rule = F.col("table") == tables.kind.rules_table
    n_lines = F.greatest(F.count_if(is_rule), F.lit(1)) * F.greatest(
        F.count_if(~is_rule), F.lit(1)
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "size", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        union_tagged("table", tables.by_name)
        .dropna(subset=tables.instance_key)
        .groupBy(*tables.line_key)
        .agg(n_lines.alias("lines"))
        .groupBy(*tables.instance_key)
        .agg(F.sum("lines").alias("size"))
        .groupBy(by)
        .agg(
            F.count("*").alias("instance_count"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
            F.max("size").alias("max_size"),
        )
    )


def estimate_frequent_values(values: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the (segment, value) pairs estimated to make up at least ``min_share`` of the rows."""
    # The sketch only tracks scalar values, so serialize each pair as JSON.
    pair_json = F.to_json(F.struct("parent_segment", "segment_value"))
    top_k = F.expr(f"approx_top_k(pair, {int(2 / min_share)}, {_TRACKED_VALUES})")
    return (
        values.where("segment_value IS NOT NULL")
        .select(pair_json.alias("pair"))
        .coalesce(_MAX_SKETCHES)
        .agg(top_k.alias("frequent"), F.count("*").alias("total_rows"))
        .select(F.inline("frequent").alias("pair", "approx_rows"), "total_rows")
        .where(F.col("approx_rows") >= min_share * F.col("total_rows"))
        .withColumn(
            "pair", F.from_json("pair", "parent_segment string, segment_value string")
        )
        .select("pair.*", "approx_rows", "total_rows")
    )
