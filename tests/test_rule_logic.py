"""Tests for merging logically equivalent rules.

Covers hand-written rules and random rules checked against their truth tables.
"""

import operator
import random
from collections import Counter
from itertools import product

import pytest

from rulefold import AIR, CSER
from rulefold.operators.rule_logic import merge_by_logic
from rulefold.plans import rule_analysis
from rulefold.plans.common_sql import AIR_BODIES_CTE, CSER_BODIES_CTE
from tests.support import make_df, make_rule_tables, run_sql


def parse_and_merge_rules(spark, kind, rules_by_item, options=None):
    """Merge rules written like ``I size IN 1 2; T finish EQ red`` or ``...; T part formula``."""
    rules, values = [], []
    for item, texts in rules_by_item.items():
        for rule_no, text in enumerate(texts):
            for seq, (and_or, subject, op, *operands) in enumerate(
                map(str.split, text.split(";"))
            ):
                key = {
                    "item_number": item,
                    "rule_no": rule_no,
                    "line_type": "P",
                    "seq": float(seq),
                }
                if not operands:
                    cells = {"second_item_number": subject, "derived_calculation": op}
                elif op.endswith("IN"):
                    cells = {"parent_segment": subject, "def_rel": op.replace("_", " ")}
                    values += [
                        key | cells | {"segment_value": value} for value in operands
                    ]
                else:
                    cells = {
                        "parent_segment": subject,
                        "def_rel": op,
                        "select_value": operands[0],
                    }
                rules.append(key | cells | {"and_or": and_or})
    merged = merge_by_logic(
        make_rule_tables(spark, kind, rules, values), options
    ).collect()
    return {rules_by_item[row.first_part][row.first_rule_no]: row for row in merged}


def option_values(spark, order):
    rows = [
        (rank, option, str(value))
        for option in "abz"
        for rank, value in enumerate(order)
    ]
    return make_df(spark, "row_ord parent_segment option_value", *rows)


EQUIVALENT_RULE_GROUPS = [
    [
        "I a IN 1 2",
        "I a IN 2 1 1",
        "I a EQ 2; O a EQ 1",
        "I a IN 1 2 3; A a NE 3",
        "I a LT 3; A a IN 1 2 3",
    ],
    [
        "I a EQ 1; A b NE 2",
        "I b NOT_IN 2; A a IN 1",
        "I a EQ 1; A b NE 2; O a EQ 1; A a EQ 2",
    ],
    ["I a GE 5", "I a GE 5.00; A a GT 4", "I a GE 5; A a NE 3"],
    ["I a GT 5"],
    ["I a EQ 1; O b NE 2"],
    ["I b IN 1 2"],
]
DEFECTIVE_RULES = {
    "I a EQ 1; A a EQ 2; T z EQ 1": "never_applies",
    "I a GT 5; A a LE 5; T z EQ 1": "never_applies",
    "I a GE 5; A a LE 5; A a NE 5; T z EQ 1": "never_applies",
    "I a EQ 1; T z EQ 1; A z NE 1": "cannot_be_met",
    "I a LIKE 1; T z EQ 1": "unreadable",
    "I a EQ 1; I b EQ 1; T z EQ 1": "unreadable",
}
CONFLICTING_RULES = ["I c IN 1 2; T y IN 1 2", "I c IN 2 3; T y EQ 3"]
COMPATIBLE_RULES = [
    CONFLICTING_RULES[0],
    "I c EQ 2; T y IN 2 3",
    "I c EQ 9; T y EQ 3",
    "I c EQ 1; T y EQ 3; O x EQ 1",
]


@pytest.fixture(scope="module")
def verdicts(spark):
    texts = [
        f"{condition}; T z EQ 1"
        for group in EQUIVALENT_RULE_GROUPS
        for condition in group
    ]
    rules_by_item = {
        "same": texts,
        "flawed": list(DEFECTIVE_RULES),
        "clash": CONFLICTING_RULES,
        "fine": COMPATIBLE_RULES,
    }
    return parse_and_merge_rules(spark, CSER, rules_by_item)


@pytest.mark.parametrize("group", EQUIVALENT_RULE_GROUPS, ids=lambda group: group[0])
def test_merges_logically_equivalent_rules(verdicts, group):
    rows = [verdicts[f"{condition}; T z EQ 1"] for condition in group]
    for row in rows:
        assert (row.merged_rule_no, row.merged_rules) == (
            rows[0].first_rule_no,
            len(group),
        )


@pytest.mark.parametrize("text", DEFECTIVE_RULES)
def test_defective_rules_are_flagged_and_not_merged(verdicts, text):
    assert (verdicts[text].logic, verdicts[text].merged_rules) == (
        DEFECTIVE_RULES[text],
        1,
    )


def test_conflicts_require_same_item_and_disjoint_outcomes(verdicts):
    conflicts = {
        text: (row.contradicted_items, row.contradicted_part, row.contradicting_rule_no)
        for text, row in verdicts.items()
        if row.contradicted_items
    }
    assert conflicts == {
        CONFLICTING_RULES[0]: (1, "clash", 1),
        CONFLICTING_RULES[1]: (1, "clash", 0),
    }


def test_actions_conflict_only_on_the_same_component(spark):
    texts = [
        "I a EQ 1; T pin 2",
        "I a IN 1; T pin 2",
        "I a IN 1 2; T pin 3",
        "I a EQ 1; T nut 3",
    ]
    rows = parse_and_merge_rules(spark, AIR, {"item": texts})
    actual = [
        (rows[text].merged_rules, rows[text].contradicted_items) for text in texts
    ]
    assert actual == [(2, 1), (2, 1), (1, 1), (1, 0)]


def build_truth_table(text, order=None):
    def evaluate_predicate(value, op, operands):
        if op in ("GT", "GE", "LT", "LE"):
            ranks = map(domain.index, (value, float(operands[0])))
            return getattr(operator, op.lower())(*ranks)
        return (value in map(float, operands)) == (op in ("EQ", "IN"))

    def evaluate_condition(assignment):
        disjuncts = []
        for and_or, option, op, *operands in map(str.split, text.split(";")[:-1]):
            acc = disjuncts.pop() if and_or == "A" else True
            disjuncts.append(
                acc and evaluate_predicate(assignment[option], op, operands)
            )
        return any(disjuncts)

    domain = order or [n / 2 for n in range(1, 8)]
    return [evaluate_condition({"a": a, "b": b}) for a, b in product(domain, domain)]


@pytest.mark.parametrize("order", [None, [3, 1, 4, 2]])
def test_random_rules_merge_only_when_truth_tables_match(spark, order):
    rng = random.Random(4)

    def generate_predicate(and_or):
        op = rng.choice(["EQ", "NE", "IN", "IN", "NOT_IN", "GT", "GE", "LT", "LE"])
        operands = rng.sample("123", 2 if op.endswith("IN") else 1)
        return " ".join([and_or, rng.choice("aab"), op, *operands])

    conditions = {
        "; ".join(map(generate_predicate, ["I", *rng.choices("AAO", k=n % 4)]))
        for n in range(1200)
    }
    texts = [f"{condition}; T z EQ 1" for condition in sorted(conditions)]
    rows = parse_and_merge_rules(
        spark, CSER, {"item": texts}, order and option_values(spark, order)
    )
    assert sum(row.merged_rules > 1 for row in rows.values()) > 150
    for text, row in rows.items():
        assert build_truth_table(text, order) == build_truth_table(
            texts[row.merged_rule_no], order
        )
        assert row.logic == (
            "sound" if any(build_truth_table(text, order)) else "never_applies"
        )


def test_ranges_and_exclusions_merge_with_in_lists_when_domain_is_known(spark):
    groups = [
        ["I a IN 3 1", "I a NOT_IN 4 2 9", "I a LT 4", "I a LE 1"],
        ["I a GT 9", "I a GT 9; A a GT 9"],
        ["I unknown EQ 1"],
        ["I unknown IN 1"],
    ]
    expected = {
        f"{condition}; T z EQ 1": len(group) for group in groups for condition in group
    }
    rows = parse_and_merge_rules(
        spark, CSER, {"item": list(expected)}, option_values(spark, [3, 1, 4, 2])
    )
    assert {text: row.merged_rules for text, row in rows.items()} == expected


@pytest.mark.parametrize("dataset", ["sample", "odd"])
@pytest.mark.parametrize("query", [rule_analysis.merge_rules_by_logic])
def test_every_distinct_rule_is_in_exactly_one_group(result, data_dir):
    for kind, bodies_cte in {"AIR": AIR_BODIES_CTE, "CSER": CSER_BODIES_CTE}.items():
        rules = [row for row in result if row["rule_kind"] == kind]
        expected = run_sql(
            data_dir, f"WITH {bodies_cte} SELECT item_number, rule_no, uses FROM bodies"
        )
        assert Counter(tuple(row.values()) for row in expected) == Counter(
            (r["first_part"], r["first_rule_no"], r["number_of_appearances"])
            for r in rules
        )
        groups = [
            (r["merged_part"], r["merged_rule_no"], r["line_type"]) for r in rules
        ]
        assert [r["merged_rules"] for r in rules] == list(
            map(Counter(groups).get, groups)
        )
        assert all(r["logic"] == "sound" for r in rules if r["merged_rules"] > 1)
