"""No task holds the features of all its records in memory at once."""

from rulefold.learning import labels
from rulefold.operators.items import ItemTable
from tests.support import make_df, collect_row_counts


def test_features_are_deduplicated_without_hash_aggregate(spark, plan_of, stored_by):
    records = [
        (n, f"item {n}", "S", f"C{n % 2}", f"w{n % 2} w{n % 2} n{n}") for n in range(40)
    ]
    df = make_df(
        spark, "row_ord item_number stocking_type_code commodity_class text", *records
    )
    materialized_dfs = stored_by(labels)
    labels.suggest_classes(ItemTable.of("master", df))
    features_df = materialized_dfs[0]
    assert "HashAggregate" not in plan_of(features_df)
    assert list(collect_row_counts(features_df, "item_number", "sign").values()) == [
        1
    ] * 3 * len(records)
