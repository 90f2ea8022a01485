"""Validation shuffles rule and value rows once, and flags the same problems in skewed instances."""

from rulefold import CSER
from rulefold.operators import rule_quality
from tests.support import make_rule_tables


def test_all_problems_are_found_in_one_shuffle(
    spark, strained_spark, shuffles_of, stored_by
):
    line = {"item_number": "x", "rule_no": 1, "seq": 1.0}
    rules = [line, line, line | {"item_number": None, "seq": None}]
    values = [
        line | {"seq": 1.5},
        *[line | {"segment_value": str(n % 30)} for n in range(31)],
    ]
    materialized_dfs = stored_by(rule_quality)
    default_result = rule_quality.find_invalid_rows(
        make_rule_tables(spark, CSER, rules, values)
    )
    assert len(shuffles_of(*materialized_dfs, *default_result.values())) == 1

    skewed_result = rule_quality.find_invalid_rows(
        make_rule_tables(strained_spark, CSER, rules, values)
    )
    for invalid_dfs in (default_result, skewed_result):
        assert [
            {r.row_ord: r.problems for r in df.collect()} for df in invalid_dfs.values()
        ] == [
            {1: ["repeated_line"], 2: ["null_key", "null_seq"]},
            {0: ["fractional_seq", "orphan_value"], 31: ["repeated_value"]},
        ]
