"""Merging logically equivalent rules needs few shuffles and no row per value a predicate allows."""

from rulefold import CSER
from rulefold.operators import normal_form
from rulefold.operators.rule_lines import rule_instances, build_rule_lines
from tests.support import make_rule_tables, collect_row_counts
from tests.test_rule_logic import parse_and_merge_rules, option_values


def test_high_cardinality_options_are_compared_in_blocks(spark, stored_by):
    groups = [
        ["I a GT 63", "I a GE 64"],
        ["I a GT 64"],
        ["I a NE 127", "I a LT 127; O a GE 128"],
        ["I a NE 126"],
        ["I a IN 63 64; A b NE 199", "I a GT 62; A a LE 64; A b LT 199"],
        ["I a IN 63 64; A b NE 198"],
    ]
    items = {
        f"item {n}": [f"{text}; T z EQ 1" for text in group]
        for n, group in enumerate(groups)
    }
    conflicting = ["I a GE 127; T z LT 100", "I a LE 127; T z GE 100"]
    compatible = [
        "I b GE 127; T z LE 100",
        "I b LE 127; T z GE 100",
        "I b LT 127; T z GT 100",
    ]
    materialized_dfs = stored_by(normal_form)
    rules = parse_and_merge_rules(
        spark,
        CSER,
        items | {"x": conflicting, "y": compatible},
        option_values(spark, range(200)),
    )
    for item, texts in items.items():
        merged = {(rules[text].merged_part, rules[text].merged_rules) for text in texts}
        assert merged == {(item, len(texts))}
    assert {text for text, rule in rules.items() if rule.contradicted_items} == set(
        conflicting
    )
    assert max(df.count() for df in materialized_dfs) < 200


def test_counted_tables_produce_same_lines_in_one_shuffle(spark, shuffles_of):
    key = {"item_number": "x", "rule_no": 1}
    rules = [
        key | {"seq": s, "select_value": str(n)}
        for n, s in enumerate([2, 1, 2, None, 4, 4])
    ]
    values = [
        key | {"seq": s, "segment_value": str(n)}
        for n, s in enumerate([3, 2, None, 2, 3])
    ]
    tables = make_rule_tables(
        spark, CSER, rules, [*values, key | {"seq": 1}, key | {"rule_no": 2}]
    )
    assert collect_row_counts(build_rule_lines(tables.counted)) == collect_row_counts(
        build_rule_lines(tables)
    )
    assert len(shuffles_of(rule_instances(tables.counted))) == 1
