"""A batch reads its history once, and shuffles it once even with too many keys to broadcast."""

import pytest

from rulefold import CSER, Target
from rulefold.operators.relational import MAX_BROADCAST_BYTES_SETTING
from rulefold.operators.rule_lines import rule_instances
from rulefold.operators.skew import HEAVY_KEY_ROWS_SETTING
from rulefold.streaming import rules as stream
from tests.support import make_rule_tables, collect_row_counts


def test_history_is_not_shuffled_by_line(
    spark, tmp_path, monkeypatch, shuffles_of, stored_by
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, "0")
    target = Target(session, f"{tmp_path}/target")
    materialized_dfs = stored_by(stream)
    monkeypatch.setattr(
        stream,
        "_commit_rule_batches",
        lambda batch, _, build_tables: target.commit(build_tables(batch)),
    )
    lines = [{"item_number": item, "rule_no": 1, "seq": 1.0} for item in "abc"]
    for rules, values in [(lines, []), ([], [lines[0] | {"segment_value": "late"}])]:
        stream.count_rules(make_rule_tables(session, CSER, rules, values), target)
    counts = collect_row_counts(
        target.read("rule_counts"), "first_part", "number_of_appearances"
    )
    assert counts == {("a", 1): 1, ("b", 2): 1}
    assert not any("seq" in keys for keys in shuffles_of(*materialized_dfs))


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.fixture
def send(session, tmp_path, monkeypatch):
    """Provide a function that commits one batch and returns the rule counts."""
    target = Target(session, f"{tmp_path}/target")
    monkeypatch.setattr(
        stream,
        "_commit_rule_batches",
        lambda batch, _, build_tables: target.commit(build_tables(batch)),
    )

    def commit_batch(rules, values):
        stream.count_rules(make_rule_tables(session, CSER, rules, values), target)
        counts_df = target.read("rule_counts")
        return set(
            collect_row_counts(
                counts_df, "first_part", "line_count", "number_of_appearances"
            )
        )

    return commit_batch


def line(item, rule_no=1):
    return {"item_number": item, "rule_no": rule_no, "seq": 1.0}


def test_history_is_not_scanned_for_size_estimation(
    session, send, monkeypatch, plan_of
):
    assert send([], []) == set()
    send([line("a"), line("b"), line("b"), line(None), line("c", None)], [])
    df_class, plans = type(session.range(0)), []
    for name in ("count", "collect", "toArrow"):

        def action_spy(df, action=getattr(df_class, name)):
            plans.append(plan_of(df))
            return action(df)

        monkeypatch.setattr(df_class, name, action_spy)
    assert send([line("a"), line(None)], [line("b", None)]) == {("a", 2, 2)}
    assert plans and not any(
        "/cser_rules/" in plan or "/cser_values/" in plan for plan in plans
    )


@pytest.mark.parametrize("broadcast_bytes, late_item", [("1000000", "a"), ("0", "b")])
def test_detects_instance_that_becomes_skewed_across_batches(
    session, send, monkeypatch, broadcast_bytes, late_item
):
    session.conf.set(HEAVY_KEY_ROWS_SETTING, "20")
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, broadcast_bytes)
    heavy_keys_by_batch = []

    def rule_instances_spy(tables):
        heavy_keys_by_batch.append(
            tables.heavy_instances and list(collect_row_counts(tables.heavy_instances))
        )
        return rule_instances(tables)

    monkeypatch.setattr(stream, "rule_instances", rule_instances_spy)
    send([line("a")] * 7, [])
    assert send([], [line("a")] * 3) == {("a", 21, 1)}
    send([], [line(late_item)])
    assert heavy_keys_by_batch == [None, [("a", 1)], [("a", 1)]]
