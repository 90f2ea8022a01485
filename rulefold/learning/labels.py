"""Suggest missing families and commodity classes with naive Bayes on item attributes and rules.

The model is a table of counts per label and feature (the ``sign`` column). Items are scored with a
join, so there is no limit on the number of labels or features.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefold.functions.text import decimal_value, empty_to_null, quoted, normalize_text
from rulefold.learning.evaluation import TEST_SPLIT, held_out
from rulefold.learning.fields import infer_numeric_and_categorical_fields
from rulefold.operators.items import ItemTable
from rulefold.operators.relational import (
    broadcast_if_small,
    get_max_broadcast_bytes,
    never_broadcast,
    repartition_by_row_count,
    union_all,
)
from rulefold.session import materialize

# Candidate smoothing values, tuned on a validation split of one sixth of the training items.
_SMOOTHINGS = (0.01, 0.1, 1.0)
# Fixed-point weights keep sums, and therefore ties, independent of row order.
_WEIGHT_SCALE = 10**9
_SIGN_BYTES = "96 + 2 * octet_length(string(sign)) + 16 * size(labels)"


def suggest_families(rules: DataFrame, members: DataFrame) -> DataFrame:
    """Predict families from the options, values, components and formulas in items' AIR rules.

    Items in multiple families are excluded. See ``suggest_labels`` for the output schema.
    """
    features = [
        _build_feature("option", F.col("parent_segment")),
        _build_feature(
            "test", F.concat("parent_segment", F.lit(" "), "def_rel", "select_value")
        ),
        *[
            _build_feature(column, F.col(column))
            for column in ("second_item_number", "table_name", "derived_calculation")
        ],
    ]
    lines = rules.select("item_number", F.array(*features).alias("signs")).dropna()
    lines = repartition_by_row_count(
        lines, ["item_number"], rules.count() * len(features)
    )
    families = members.groupBy("item_number").agg(
        F.min("family").alias("known"), F.count("*").alias("families")
    )
    examples = lines.join(materialize(families), "item_number", "left")
    return suggest_labels(examples.where("coalesce(families, 1) = 1"), "family")


def suggest_classes(items: ItemTable) -> DataFrame:
    """Predict commodity classes from all other fields: log-binned numbers, categories and tokens."""
    fields = [
        field
        for field in items.fields
        if field not in ("item_number", "commodity_class")
    ]
    cells = F.explode(F.map_from_arrays(F.lit(fields), F.array(*map(quoted, fields))))
    numeric_fields, categorical_fields = infer_numeric_and_categorical_fields(
        items.rows.select(cells.alias("field", "cell")), "cell"
    )
    text_fields = [
        field for field in fields if field not in numeric_fields + categorical_fields
    ]

    def build_token_features(field: str) -> Column:
        tokens = F.split(F.upper(F.trim(quoted(field))), " +")
        return F.transform(tokens, lambda token: _build_feature(field, token))

    categorical_features = [
        _build_feature(c, normalize_text(F.col(quoted(c)))) for c in categorical_fields
    ]
    numeric_features = [
        _build_feature(c, F.floor(3 * F.log(decimal_value(F.trim(quoted(c))))))
        for c in numeric_fields
    ]
    examples = items.active().select(
        "item_number",
        empty_to_null(F.col("commodity_class")).alias("known"),
        F.concat(
            *map(build_token_features, text_fields),
            F.array(*categorical_features, *numeric_features),
        ).alias("signs"),
    )
    return suggest_labels(examples, "class", one_row_each=True)


def suggest_labels(
    examples: DataFrame, label_name: str, one_row_each: bool = False
) -> DataFrame:
    """Train on 75% of the labelled items to predict ``known`` from the features in ``signs``.

    An item's features may span multiple rows. Returns the remaining items with ``item_role``
    (``test`` or ``unlabelled``), ``known_<label_name>``, ``predicted_<label_name>`` and
    ``confidence``, or no rows if the training set is empty. Items with no features seen in
    training get the most frequent label.

    Set ``one_row_each`` if each item has a single row. Features are then deduplicated within each
    row, avoiding a global distinct.
    """
    role = (
        F.when(F.col("known").isNull(), "unlabelled")
        .when(held_out(4), TEST_SPLIT)
        .otherwise("train")
    )
    item_columns = ["item_number", "item_role", "known"]
    feature = F.explode_outer(F.array_distinct("signs")).alias("sign")
    features = examples.withColumn("item_role", role).select(*item_columns, feature)
    features = materialize(features if one_row_each else features.distinct())
    train_df = features.where("item_role = 'train'")
    scoring_df = features.where("item_role != 'train'")

    fallback_exprs = (
        "min(struct(-items, predicted)).predicted",
        "max(items) / sum(items)",
    )
    fallback_label, fallback_confidence = (
        _count_by_label(train_df).selectExpr(*fallback_exprs).first()
    )
    predictions = _predict(train_df, scoring_df, [_tune_smoothing(train_df)])
    return (
        scoring_df.where(F.lit(fallback_label is not None))
        .select(*item_columns)
        .distinct()
        .join(predictions.drop("known"), "item_number", "left")
        .select(
            "item_number",
            "item_role",
            F.col("known").alias(f"known_{label_name}"),
            F.coalesce("predicted_0", F.lit(fallback_label)).alias(
                f"predicted_{label_name}"
            ),
            F.coalesce("confidence_0", F.lit(fallback_confidence)).alias("confidence"),
        )
    )


def _tune_smoothing(train_df: DataFrame) -> float:
    predictions = _predict(
        train_df.where(~held_out(6)), train_df.where(held_out(6)), _SMOOTHINGS
    )
    correct_exprs = [
        f"count_if(predicted_{i} = known)" for i in range(len(_SMOOTHINGS))
    ]
    correct_counts = dict(
        zip(_SMOOTHINGS, predictions.selectExpr(*correct_exprs).first())
    )
    return max(_SMOOTHINGS, key=correct_counts.get)


def _predict(
    train_df: DataFrame, scoring_df: DataFrame, smoothing_values: Sequence[float]
) -> DataFrame:
    """Predict each item's most likely label among those that share a feature with it.

    The i-th smoothing value produces ``predicted_<i>`` and ``confidence_<i>``. Features are
    partitioned by item before being exploded into item-label pairs, so the pairs are never shuffled.
    """
    label_stats = materialize(
        _count_by_label(train_df).withColumn("label", F.monotonically_increasing_id())
    )
    label_count, item_count = label_stats.selectExpr(
        "count(*)", "coalesce(sum(items), 0)"
    ).first()
    label_stats = broadcast_if_small(label_stats)
    model = materialize(
        train_df.dropna()
        .groupBy("sign", F.col("known").alias("predicted"))
        .count()
        .join(label_stats, "predicted")
        .groupBy("sign")
        .agg(
            F.expr("collect_list(struct(label, count)) AS seen"),
            F.sum("count").alias("uses"),
        )
        .selectExpr("sign", "uses", "seen.label AS labels", "seen.count AS counts")
    )
    total_exprs = (
        "count(*)",
        "coalesce(sum(uses), 1)",
        "coalesce(sum(double(uses) * size(labels)), 0)",
    )
    vocab_size, occurrence_count, pair_count = model.selectExpr(*total_exprs).first()
    rows_per_feature = max(
        1, min(pair_count, item_count * label_count) / occurrence_count
    )

    weights = []
    weight_sums = []
    log_scores = {}
    prediction_exprs = []
    for i, alpha in enumerate(smoothing_values):
        weight = f"CAST(ln(1 + count / {alpha}D) AS decimal(18, 9))"
        weights.append(f"bigint({weight} * {_WEIGHT_SCALE}) AS weight_{i}")
        weight_sums.append(F.expr(f"sum(weight_{i}) / {_WEIGHT_SCALE} AS support_{i}"))
        unseen_log_prob = f"ln({alpha}D / (signs + {alpha}D * {vocab_size}))"
        log_scores[f"fit_{i}"] = F.expr(
            f"ln(items) + own_signs * {unseen_log_prob} + support_{i}"
        )
        prediction_exprs.append(
            F.expr(f"min(struct(-fit_{i}, predicted)).predicted AS predicted_{i}")
        )
        prediction_exprs.append(
            F.expr(f"round(1 / sum(exp(fit_{i} - top_fit_{i})), 9) AS confidence_{i}")
        )
    # This lookup is small enough to broadcast: it has fewer than sqrt(2 * sum(counts)) rows.
    weights = (
        model.selectExpr("explode(counts) AS count")
        .distinct()
        .selectExpr("*", *weights)
    )
    item_window = Window.partitionBy("item_number", "known")
    return (
        _join_feature_counts(scoring_df, model, scoring_df.count() * rows_per_feature)
        .join(F.broadcast(weights), "count")
        .groupBy("item_number", "known", "own_signs", "label")
        .agg(*weight_sums)
        .join(label_stats, "label")
        .withColumns(log_scores)
        .withColumns(
            {f"top_{column}": F.max(column).over(item_window) for column in log_scores}
        )
        .groupBy("item_number", "known")
        .agg(*prediction_exprs)
    )


def _join_feature_counts(
    scoring_df: DataFrame, model: DataFrame, pair_count: float
) -> DataFrame:
    """Join each item's features to their ``label`` and ``count`` entries, partitioned by item.

    ``own_signs`` is the number of the item's features found in the model. The most frequent
    features, which have the most labels, use a broadcast join after repartitioning. The rest are
    joined first, so their label arrays are included in the shuffle.
    """
    is_common = F.col("uses") >= _get_broadcast_frequency_threshold(model)
    common_counts = model.where(is_common).selectExpr(
        "sign", "struct(labels, counts) AS common"
    )
    rare_counts = model.where(~is_common).selectExpr(
        "sign", "struct(labels, counts) AS rare"
    )
    common_features = F.broadcast(common_counts.select("sign"))
    feature_dfs = [
        scoring_df.join(common_features, "sign", "left_semi"),
        scoring_df.join(common_features, "sign", "left_anti").join(
            never_broadcast(rare_counts), "sign"
        ),
    ]
    item_columns = ["item_number", "known"]
    label_counts_expr = "inline(arrays_zip(seen.labels, seen.counts)) AS (label, count)"
    return (
        repartition_by_row_count(union_all(feature_dfs), ["item_number"], pair_count)
        .withColumn("own_signs", F.count("*").over(Window.partitionBy(*item_columns)))
        .join(F.broadcast(common_counts), "sign", "left")
        .withColumn("seen", F.coalesce("common", "rare"))
        .selectExpr(*item_columns, "own_signs", label_counts_expr)
    )


def _get_broadcast_frequency_threshold(model: DataFrame) -> int:
    """Return a frequency threshold such that features at or above it fit in a broadcast.

    Collects one row per power-of-two frequency bucket to the driver.
    """
    bucket = F.expr("length(bin(uses))")
    bucket_sizes = model.groupBy(bucket).agg(F.expr(f"sum({_SIGN_BYTES})")).collect()
    remaining_bytes = get_max_broadcast_bytes(model)
    for bit_length, size_bytes in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= size_bytes
        if remaining_bytes < 0:
            return 1 << bit_length
    return 0


def _count_by_label(train_df: DataFrame) -> DataFrame:
    return train_df.groupBy(F.col("known").alias("predicted")).agg(
        F.countDistinct("item_number").alias("items"), F.count("sign").alias("signs")
    )


def _build_feature(name: str, value: Column) -> Column:
    """Build a ``name=value`` feature string, or null if the value is null."""
    return F.concat(F.lit(f"{name}="), value.cast("string"))
