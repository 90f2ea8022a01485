"""Items are paired with candidate labels within a task, however much of the model is broadcast."""

from rulefold.learning.labels import suggest_labels
from rulefold.operators.relational import MAX_BROADCAST_BYTES_SETTING
from tests.support import collect_row_counts


def test_item_label_pairs_are_not_shuffled(spark, shuffles_of):
    def build_suggestions(session):
        features_expr = "array(-1, id % 10, 100 + id % 70) AS signs"
        df = session.range(400).selectExpr(
            "string(id) AS item_number", "id % 10 AS known", features_expr
        )
        return suggest_labels(df, "tag")

    low_broadcast_session = spark.newSession()
    low_broadcast_session.conf.set(MAX_BROADCAST_BYTES_SETTING, "1000")
    partial_broadcast_df = build_suggestions(low_broadcast_session)
    item_shuffles = [
        keys for keys in shuffles_of(partial_broadcast_df) if "item_number" in keys
    ]
    assert item_shuffles and not any(
        "predicted" in keys or "label" in keys for keys in item_shuffles
    )
    assert collect_row_counts(partial_broadcast_df) == collect_row_counts(
        build_suggestions(spark)
    )
