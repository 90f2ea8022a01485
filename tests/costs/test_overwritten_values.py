"""Finding overwritten values does not collect any source table to the driver."""

from rulefold.operators import item_quality
from rulefold.operators.items import ItemTable
from rulefold.session import materialize
from tests.support import make_df, collect_row_counts


def test_sources_with_small_size_estimates_are_not_broadcast(spark, plan_of, stored_by):
    records = [
        (1, None, "S", "red"),
        (2, "", "S", "blue"),
        (3, "", "O", "grey"),
        (4, "b", "S", ""),
    ]
    df = materialize(
        make_df(spark, "row_ord item_number stocking_type_code colour", *records)
    )
    materialized_dfs = stored_by(item_quality)
    overwritten_df = item_quality.find_overwritten_values([ItemTable.of("macp", df)])
    assert not any(
        "Broadcast" in plan_of(step_df)
        for step_df in [*materialized_dfs, overwritten_df]
    )
    assert collect_row_counts(overwritten_df) == {
        ("macp", "", "colour", 1, "red", 2, "blue"): 1
    }
