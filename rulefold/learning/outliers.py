"""Detect item values that are outliers for their item kind, even when all sources agree."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefold.functions.text import decimal_value, normalize_text
from rulefold.learning.fields import infer_numeric_and_categorical_fields
from rulefold.operators.disagreements import compute_consensus
from rulefold.operators.items import ItemSources
from rulefold.operators.ordering import with_ordinal
from rulefold.operators.relational import join_totals, with_group_aggregates
from rulefold.session import materialize

_PEER_GROUP_KEY = ["item_kind", "field"]
# Numeric values are compared on a finely binned asinh scale (logarithmic, but linear near zero).
_MIN_AMOUNT = 0.01
_STEPS_PER_UNIT = 50
# One-sided tail probability of a normal distribution and its z-score.
_TAIL, _TAIL_DEVIATIONS = 0.05, 1.645
# Floor on the spread, so an outlier must differ by a sizable factor even among identical peers.
_MIN_SPREAD = 0.25


def rank_outlier_items(
    sources: ItemSources, kind_field: str = "commodity_class"
) -> DataFrame:
    """Rank every item with a scorable value by its most anomalous field.

    All numeric and categorical fields are scored, except the item number, stocking type and kind.
    Free-text fields are skipped because they have no typical value.

    Scoring uses the consensus value across sources. ``surprise`` is the log-likelihood ratio of the
    typical value for the item's kind to the observed value. Numeric values are scored by distance
    from the median, scaled by the 5th or 95th percentile, which is robust to a few outliers.
    Categorical values are scored by frequency among peers. The global distribution counts as one
    extra peer, so smaller kinds are smoothed more toward it. The caller chooses the rank cutoff.
    """
    consensus = compute_consensus(sources).where(
        ~F.col("field").isin(sources.key_field, "stocking_type_code")
    )
    consensus = materialize(
        consensus.withColumn("text", normalize_text(F.col("chosen_value")))
    )
    item_kinds = consensus.where(F.col("field") == kind_field).selectExpr(
        "item_number", "text AS item_kind"
    )
    other_fields = consensus.where(F.col("field") != kind_field)
    field_values = materialize(other_fields.join(item_kinds, "item_number", "left"))
    numeric_fields, categorical_fields = infer_numeric_and_categorical_fields(
        field_values, "chosen_value"
    )

    scored = _score_numeric_fields(
        field_values.where(F.col("field").isin(numeric_fields))
    ).unionByName(
        _score_categorical_fields(
            field_values.where(F.col("field").isin(categorical_fields))
        )
    )
    # Mix the two likelihoods relative to the larger one (log-sum-exp) to avoid underflow.
    mixture_sql = (
        "(peers * exp(nearest - in_kind) + exp(nearest - in_all)) / (peers + 1)"
    )
    field_score = F.struct(
        F.expr(f"nearest - ln({mixture_sql})").alias("surprise"),
        "field",
        F.col("chosen_value").alias("cell_value"),
        "typical_value",
        "votes",
        "voters",
    )
    item_scores = (
        scored.withColumn("peers", F.expr("if(item_kind IS NULL, 0, members - 1)"))
        .withColumn("in_kind", F.expr("if(peers = 0, in_all, in_kind)"))
        .withColumn(
            "typical_value", F.expr("if(peers = 0, typical_of_all, typical_of_kind)")
        )
        .withColumn("nearest", F.least("in_kind", "in_all"))
        .groupBy("item_number", "item_kind")
        .agg(F.max(field_score).alias("worst"))
        .select("item_number", "item_kind", "worst.*")
    )
    ranked = with_ordinal(
        materialize(item_scores), "position", [F.desc("surprise"), "item_number"]
    )
    return ranked.select(
        (F.col("position") + 1).alias("unusual_rank"), *item_scores.columns
    )


def _score_numeric_fields(field_values: DataFrame) -> DataFrame:
    """Add the ``in_kind`` and ``in_all`` scores, both typical values and the peer group size."""
    scaled_value = F.asinh(decimal_value(F.col("text")) / _MIN_AMOUNT)
    numeric_values = field_values.withColumn("level", scaled_value).where(
        F.abs("level") < math.inf
    )
    bin_index = F.rint(F.col("level") * _STEPS_PER_UNIT).alias("step")
    histogram = materialize(numeric_values.groupBy(*_PEER_GROUP_KEY, bin_index).count())

    def compute_group_stats(stats_col: str, *group_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_cols)
        cdf = F.sum("count").over(window.orderBy("step")) / F.sum("count").over(window)
        quantiles = [
            (
                F.min(F.when(F.col("reached") >= probability, F.col("step")))
                / _STEPS_PER_UNIT
            ).alias(name)
            for name, probability in {
                "low": _TAIL,
                "median": 0.5,
                "high": 1 - _TAIL,
            }.items()
        ]
        bin_counts = histogram.groupBy(*group_cols, "step").agg(
            F.sum("count").alias("count")
        )
        stats = F.struct(F.sum("count").alias("members"), *quantiles).alias(stats_col)
        return bin_counts.withColumn("reached", cdf).groupBy(*group_cols).agg(stats)

    def tail_distance(stats_col: str) -> Column:
        median = f"{stats_col}.median"
        return F.expr(
            f"if(level < {median}, {median} - {stats_col}.low, {stats_col}.high - {median})"
        )

    def build_score_columns(scope: str) -> list[Column]:
        # In a small peer group the outlier is itself the percentile, so cap at the global spread.
        spread = (
            F.least(tail_distance(f"of_{scope}"), tail_distance("of_all"))
            / _TAIL_DEVIATIONS
        )
        median = F.col(f"of_{scope}.median")
        z_score = (F.col("level") - median) / F.greatest(spread, F.lit(_MIN_SPREAD))
        typical_value = F.format_string("%.2f", F.sinh(median) * _MIN_AMOUNT)
        return [
            (z_score**2 / 2).alias(f"in_{scope}"),
            typical_value.alias(f"typical_of_{scope}"),
        ]

    group_stats = join_totals(
        compute_group_stats("of_kind", *_PEER_GROUP_KEY),
        compute_group_stats("of_all", "field"),
        ["field"],
    )
    return join_totals(numeric_values, group_stats, _PEER_GROUP_KEY).select(
        *field_values.columns,
        "of_kind.members",
        *build_score_columns("kind"),
        *build_score_columns("all"),
    )


def _score_categorical_fields(field_values: DataFrame) -> DataFrame:
    """Categorical version of ``_score_numeric_fields``, using leave-one-out counts per kind."""
    mode = F.max(F.struct("count", "text"))
    group_size = F.sum("count").alias("members")
    kind_stats = materialize(field_values.groupBy(*_PEER_GROUP_KEY, "text").count())
    global_stats = kind_stats.groupBy("field", "text").agg(
        F.sum("count").alias("count")
    )
    global_stats = with_group_aggregates(
        global_stats, ["field"], mode.alias("top")
    ).selectExpr(
        "field", "text", "ln(top.count / count) AS in_all", "top.text AS typical_of_all"
    )
    kind_stats = with_group_aggregates(
        kind_stats, _PEER_GROUP_KEY, mode.alias("top"), group_size
    ).selectExpr(
        *_PEER_GROUP_KEY,
        "text",
        "members",
        "if(count > 1, ln((top.count - 1) / (count - 1)), double('inf')) AS in_kind",
        "top.text AS typical_of_kind",
    )
    return join_totals(
        field_values,
        kind_stats.join(global_stats, ["field", "text"]),
        [*_PEER_GROUP_KEY, "text"],
    )
