"""The summary of streamed workbooks scans each sheet's file once."""

from rulefold.plans import streams


def test_saved_sheets_are_scanned_once(spark, odd_dir, target, plan_of, stored_by):
    materialized_dfs = stored_by(streams)
    summary_df = streams.stream_squash_workbooks(spark, odd_dir, target.folder.path)
    plan_lines = "".join(map(plan_of, [*materialized_dfs, summary_df])).splitlines()
    assert (
        sum(line.startswith("Location") and "/AIR/run=" in line for line in plan_lines)
        == 1
    )
