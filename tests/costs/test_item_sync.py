"""Item upserts scale the task count with the row count and never broadcast the full item list."""

from pyspark.sql import functions as F

from rulefold import Target
from rulefold.jobs.item_sync import upsert_items, initialize_items
from rulefold.operators.items import ItemTable
from rulefold.operators.relational import TASK_ROWS_SETTING
from tests.support import collect_row_counts


def test_upsert_keeps_partition_sizes_bounded(spark, tmp_path, plan_of):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "100")

    def make_item_table(name, colour):
        base_columns = [
            "id AS row_ord",
            "id AS item_number",
            "'S' AS stocking_type_code",
        ]
        return ItemTable.of(
            name, session.range(2000).selectExpr(*base_columns, f"{colour} AS colour")
        )

    master = make_item_table("master", "id % 2")
    target = Target(session, f"{tmp_path}/target")
    initialize_items(make_item_table("sar100", "0"), target)
    merged_df = upsert_items(master, target)
    assert "Broadcast" not in plan_of(merged_df)
    assert collect_row_counts(merged_df, "colour", "merge_action") == {
        ("0", "unchanged"): 1000,
        ("1", "updated"): 1000,
    }
    for df in (master.active(), target.read("items"), merged_df):
        assert max(collect_row_counts(df.select(F.spark_partition_id())).values()) < 150
