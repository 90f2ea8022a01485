"""Tests for incremental streaming updates and failure recovery."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rulefold import CSER, RuleTables, Target
from rulefold.folder import Folder
from rulefold.operators.items import ItemTable
from rulefold.operators.rule_lines import rule_instances
from rulefold.operators.squash import deduplicate_bodies, item_count
from rulefold.plans.streams import stream_active_items
from rulefold.sinks.buckets import BUCKET_BYTES_SETTING
from rulefold.streaming import runner
from rulefold.streaming.items import track_active_items, track_differences
from rulefold.streaming.rules import (
    count_rules,
    route_to_families,
    track_unmatched_values,
)
from tests.odd_tables import PULL_TIMESTAMPS
from tests.support import make_df, make_rule_tables, collect_row_counts

ITEM_COLUMNS = "row_ord item_number stocking_type_code colour"


@pytest.fixture
def feed(tmp_path):
    """Return a helper that appends each DataFrame to its own directory and streams from it."""

    def append_batch(*dfs):
        streams = []
        for i, df in enumerate(dfs):
            source_dir = f"{tmp_path}/feed-{i}"
            df.write.mode("append").parquet(source_dir)
            streams.append(
                df.sparkSession.readStream.schema(df.schema).parquet(source_dir)
            )
        return streams

    return append_batch


def drain(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


def make_rule_row(row_ord, item, pull=0, **overrides):
    key = {"item_number": item, "rule_no": 1, "seq": 1.0}
    return {"row_ord": row_ord, **key, "pulled_at": PULL_TIMESTAMPS[pull], **overrides}


def feed_rules(spark, feed, rules, values):
    tables = make_rule_tables(spark, CSER, rules, values)
    return RuleTables(CSER, *feed(tables.rules, tables.values))


@pytest.fixture(params=["before the commit", "after the commit"])
def drain_with_a_crash(request, monkeypatch):
    """Fail a query after a batch is written but before it is checkpointed, then restart it."""
    original_publish = Folder.publish_text

    def failing_publish(*args):
        if request.param == "after the commit":
            original_publish(*args)
        raise OSError("power cut")

    def fail_and_restart(writer):
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "publish_text", failing_publish)
            with pytest.raises(StreamingQueryException, match="power cut"):
                drain(writer)
        drain(writer)

    return fail_and_restart


def test_appends_rows_exactly_once_after_crash(spark, feed, target, drain_with_a_crash):
    members_df = make_df(spark, "family item_number", ("F", "a"), ("G", "a"))
    for row_ord, run_query in enumerate([drain, drain_with_a_crash]):
        rule_streams = feed_rules(spark, feed, [make_rule_row(row_ord, "a")], [])
        run_query(
            route_to_families(
                rule_streams, members_df, Target(spark, target.folder.path)
            )
        )
    assert collect_row_counts(target.read("Rules"), "row_ord") == {(0,): 2, (1,): 2}


def test_updates_state_exactly_once_after_crash(
    spark, feed, target, drain_with_a_crash
):
    records = [(5, "a", "S", "red"), (7, "a", "S", "blue"), (6, "a", "S", "late")]
    for record, run_query in zip(records, [drain, drain_with_a_crash, drain]):
        (stream,) = feed(make_df(spark, ITEM_COLUMNS, record))
        run_query(track_active_items(ItemTable.of("sar100", stream), target))
    assert collect_row_counts(target.read("items")) == {("a", "S", "blue", 7, 3): 1}


def test_missing_checkpoint_raises_instead_of_skipping_rows(spark, feed, target):
    target.commit({}, batch_id=5)
    (stream,) = feed(make_df(spark, ITEM_COLUMNS, (1, "a", "S", "red")))
    with pytest.raises(StreamingQueryException, match="checkpoint has lost"):
        drain(track_active_items(ItemTable.of("sar100", stream), target))


def test_backfill_rejects_target_with_existing_commits(spark, odd_dir, target):
    target.commit({})
    with pytest.raises(FileExistsError):
        stream_active_items(spark, odd_dir, target.folder.path)


def test_differences_are_inserted_updated_and_deleted(spark, feed, target, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_RUNS", 2)
    for master, sar100, expected in [
        (
            [(1, "a", "S", "red")],
            [(1, "z", "S", "")],
            [("a", "missing", None, 1, None)],
        ),
        ([], [(2, "a", "S", "blue")], [("a", "differs", "colour", 1, 2)]),
        ([(3, "a", "S", "blue")], [(4, "a", "O", "grey")], []),
    ]:
        streams = feed(
            *[make_df(spark, ITEM_COLUMNS, *rows) for rows in (master, sar100)]
        )
        drain(
            track_differences(*map(ItemTable.of, ("master", "sar100"), streams), target)
        )
        assert list(collect_row_counts(target.read("differences"))) == expected


def test_late_value_reassigns_instance_to_another_rule(spark, feed, target):
    def update_counts(rules, values):
        drain(count_rules(feed_rules(spark, feed, rules, values), target))
        return set(
            collect_row_counts(
                target.read("rule_counts"), "first_part", "number_of_appearances"
            )
        )

    rules = [make_rule_row(0, "a"), make_rule_row(1, "b")]
    assert update_counts(rules, [make_rule_row(0, "b", segment_value="v")]) == {
        ("a", 1),
        ("b", 1),
    }
    assert update_counts([], [make_rule_row(1, "a", segment_value="v")]) == {("a", 2)}


def test_rule_line_matches_values_regardless_of_arrival_order(spark, feed, target):
    def update_unmatched(rules, values):
        drain(track_unmatched_values(feed_rules(spark, feed, rules, values), target))
        return sorted(row.row_ord for row in target.read("unmatched").collect())

    assert update_unmatched(
        [], [make_rule_row(0, "a"), make_rule_row(1, "a", pull=1)]
    ) == [0, 1]
    assert update_unmatched([make_rule_row(0, "a")], []) == [1]
    assert update_unmatched([], [make_rule_row(2, "a")]) == [1]


def test_incremental_counts_match_full_recompute_as_instances_change(
    spark, feed, target
):
    rng, rules, values = random.Random(9), [], []
    for batch in range(5):
        rows = [
            make_rule_row(9 * batch + n, rng.choice("abcdef"), rule_no=n % 2)
            for n in range(9)
        ]
        rules = rules + rows[:6]
        values = values + rows[6:]
        drain(count_rules(feed_rules(spark, feed, rows[:6], rows[6:]), target))
        instances_df = rule_instances(make_rule_tables(spark, CSER, rules, values))
        expected_df = deduplicate_bodies(instances_df, CSER, item_count())
        actual_df = target.read("rule_counts")
        assert collect_row_counts(actual_df.drop("body_id")) == collect_row_counts(
            expected_df.drop("body_id")
        )


@pytest.mark.parametrize("job", [count_rules, track_unmatched_values])
def test_small_batch_scans_small_fraction_of_history(
    spark, feed, tmp_path, monkeypatch, job
):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, "40000")
    target = Target(session, f"{tmp_path}/target")
    original_read = Target.read
    scanned_files = set()

    def process_batch(item_ids):
        rows = [
            make_rule_row(n, random.Random(n).randbytes(20).hex()) for n in item_ids
        ]
        scanned_files.clear()
        drain(job(feed_rules(session, feed, rows, rows), target))

    def read_spy(*args, **kwargs):
        df = original_read(*args, **kwargs)
        scanned_files.update(
            Path(f.removeprefix("file://")) for f in df.inputFiles() if "/run=" in f
        )
        return df

    monkeypatch.setattr(Target, "read", read_spy)
    process_batch(range(30_000))
    history_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("target/*/run=2/*/*.parquet")
    )
    for batch in range(9):
        process_batch([30_000 + batch])
        assert (
            0 < len(scanned_files) <= 30
            and sum(file.stat().st_size for file in scanned_files) < history_bytes / 10
        )
