"""Check pruned similarity search and association mining against all-pairs brute force."""

import random
from itertools import combinations, permutations

import pytest

from rulefold import CSER
from rulefold.operators.rule_sets import mine_rule_associations, find_similar_items
from tests.support import make_rule_tables, collect_row_counts


@pytest.fixture(scope="module")
def holdings():
    """Map items to rule sets: variants of a few base sets, plus one item with every rule."""
    rng = random.Random(2)
    base_sets = [rng.sample(range(60), size) for size in (1, 4, 5, 9, 10, 30)]

    def perturb(base_set):
        return {rule for rule in base_set if rng.random() < 0.93} | {rng.randrange(70)}

    rules_by_item = {
        f"i{n:03}": (perturb if n % 2 else set)(rng.choice(base_sets))
        for n in range(150)
    }
    return rules_by_item | {"z": set(range(70))}


@pytest.fixture
def tables(strained_spark, holdings):
    rules = [
        {"item_number": item, "rule_no": rule, "select_value": str(rule)}
        for item, rule_set in holdings.items()
        for rule in rule_set
    ]
    return make_rule_tables(strained_spark, CSER, rules, [])


def test_similar_items_match_brute_force(tables, holdings):
    item_by_rule_set = {
        frozenset(rule_set): item for item, rule_set in reversed(holdings.items())
    }
    expected = {
        (*sorted([item_by_rule_set[a], item_by_rule_set[b]]), len(a & b)): 1
        for a, b in combinations(item_by_rule_set, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    }
    assert len(expected) > 50
    assert (
        collect_row_counts(
            find_similar_items(tables), "item_a", "item_b", "shared_rules"
        )
        == expected
    )


def test_rule_associations_match_brute_force(tables, holdings):
    items_by_rule = [
        {item for item in holdings if rule in holdings[item]} for rule in range(70)
    ]
    expected = {
        (a, b, support): 1
        for a, b in permutations(range(70), 2)
        if (support := len(items_by_rule[a] & items_by_rule[b])) >= 5
        and 10 * support >= 9 * len(items_by_rule[a])
    }
    assert len(expected) > 50
    assert (
        collect_row_counts(
            mine_rule_associations(tables), "if_rule_no", "then_rule_no", "both_items"
        )
        == expected
    )
