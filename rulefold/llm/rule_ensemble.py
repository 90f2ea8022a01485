"""An interpretable, rule-based quality classifier (RuleFit, Friedman and Popescu 2008).

Shallow boosted trees are trained on a bounded sample of labelled text statistics. The path to each
node becomes a rule, a lasso logistic regression selects and weights the useful rules, and the model
is compiled into one column expression. Scoring therefore needs no Python UDF and no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.functions.text import quoted
from rulefold.llm.corpus import sample_labelled_rows
from rulefold.llm.logistic import fit_lasso, sigmoid
from rulefold.llm.text_statistics import MEASURES

_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 2
_LEAF_SMOOTHING = 1.0
_RIDGE = 0.05


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def column(self) -> Column:
        value = F.coalesce(F.col(quoted(self.feature)), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules that add their weight to the log odds when all conditions hold. Prints as a table."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        rows = [(self.intercept, "always")]
        rows += [
            (weight, " and ".join(map(str, rule)))
            for rule, weight in self.weights.items()
        ]
        return "\n".join(f"{weight:+7.3f}  {text}" for weight, text in rows)

    def score(self) -> Column:
        """Return the probability of label 1 from the feature columns, treating nulls as 0."""
        terms = [F.lit(self.intercept)]
        for rule, weight in self.weights.items():
            matches = reduce(
                lambda a, b: a & b, (condition.column() for condition in rule)
            )
            terms.append(F.when(matches, weight).otherwise(0.0))
        return 1 / (1 + F.exp(-_balanced_sum(terms)))


def train(
    statistics: DataFrame,
    labels: DataFrame,
    features: Sequence[str] = tuple(MEASURES),
    num_trees: int = 40,
    depth: int = 3,
    lasso: float = 0.03,
    max_rows: int = 20_000,
) -> RuleEnsemble:
    """Train on the ``compute_text_statistics`` rows that have a ``quality`` label of 0 or 1.

    Splits never separate equal feature values, and training is deterministic for a given sample.
    With no labelled rows, the model has no rules and scores every text 0.5.

    Args:
        statistics: DataFrame with ``doc_id`` and the features; other columns are ignored.
        labels: DataFrame with ``doc_id`` and ``quality``.
        features: Numeric columns that rules may test.
        num_trees: Number of trees used to generate candidate rules.
        depth: Maximum tree depth, and therefore the maximum number of conditions per rule.
        lasso: L1 penalty, scaled by the square root of the row count. Higher gives fewer rules.
        max_rows: Maximum number of labelled rows to sample.
    """
    feature_vector = F.array(
        [F.coalesce(F.col(quoted(name)), F.lit(0.0)) for name in features]
    )
    features_df = statistics.select("doc_id", feature_vector.alias("features"))
    sample = (
        sample_labelled_rows(features_df, labels, "quality", max_rows)
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(sample):
        return RuleEnsemble(0.0, {})
    targets = sample["label"].to_numpy().astype(float)
    feature_values = dict(
        zip(features, np.array(sample["features"].to_pylist()).T.copy())
    )

    # Deduplicate rules that match the same rows, keeping the shortest. The empty rule is the intercept.
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(
        [(), *_generate_tree_paths(feature_values, targets, num_trees, depth)], key=len
    ):
        rules_by_coverage.setdefault(
            np.packbits(_evaluate_rule(rule, feature_values)).tobytes(), rule
        )
    rules = list(rules_by_coverage.values())
    rule_indices, row_indices = np.nonzero(
        [_evaluate_rule(rule, feature_values) for rule in rules]
    )
    penalties = lasso * np.sqrt(len(targets) * np.array([len(rule) for rule in rules]))
    ones = np.ones(len(row_indices), np.float32)
    weights = fit_lasso(
        row_indices,
        rule_indices,
        ones,
        targets,
        np.ones(len(targets)),
        penalties,
        _RIDGE,
    )
    selected_indices = sorted(
        np.flatnonzero(weights[1:]) + 1, key=lambda i: -abs(weights[i])
    )
    return RuleEnsemble(
        float(weights[0]), {rules[i]: float(weights[i]) for i in selected_indices}
    )


def _generate_tree_paths(
    feature_values: dict[str, np.ndarray],
    targets: np.ndarray,
    num_trees: int,
    depth: int,
) -> Iterator[Rule]:
    """Yield every node path of gradient-boosted trees, each fit on half the rows and features."""
    rng = np.random.default_rng(0)
    base_rate = (targets.sum() + 1) / (len(targets) + 2)
    margins = np.full(len(targets), np.log(base_rate / (1 - base_rate)))
    for _ in range(num_trees):
        probabilities = sigmoid(margins)
        residuals = targets - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_features = rng.permutation(list(feature_values))[
            : len(feature_values) // 2 + 1
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [
            ((), np.flatnonzero(rng.random(len(targets)) < 0.5))
        ]
        while nodes:
            path, row_indices = nodes.pop()
            candidate_features = sampled_features if len(path) < depth else []
            node_stats = residuals[row_indices], hessians[row_indices]
            splits = [
                (
                    *_find_best_split(feature_values[name][row_indices], *node_stats),
                    name,
                )
                for name in candidate_features
            ]
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain > 0:
                for above in (False, True):
                    child_path = (*path, Condition(name, above, threshold))
                    nodes.append(
                        (
                            child_path,
                            row_indices[
                                (feature_values[name][row_indices] > threshold) == above
                            ],
                        )
                    )
                    yield child_path
            else:
                leaf_value = residuals[row_indices].sum() / (
                    hessians[row_indices].sum() + _LEAF_SMOOTHING
                )
                margins[_evaluate_rule(path, feature_values)] += (
                    _LEARNING_RATE * leaf_value
                )


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the gain and threshold of a feature's best split; the gain is 0 if none exists."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    residuals = residuals[order].cumsum()
    hessians = hessians[order].cumsum()
    split_indices = np.arange(_MIN_LEAF_ROWS - 1, len(values) - _MIN_LEAF_ROWS)
    split_indices = split_indices[values[split_indices] < values[split_indices + 1]]
    if not len(split_indices):
        return 0.0, 0.0

    def score_node(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _LEAF_SMOOTHING)

    right_scores = score_node(
        residuals[-1] - residuals[split_indices], hessians[-1] - hessians[split_indices]
    )
    gains = (
        score_node(residuals[split_indices], hessians[split_indices])
        + right_scores
        - score_node(residuals[-1], hessians[-1])
    )
    best_index = split_indices[gains.argmax()]
    return float(gains.max()), float(values[best_index] + values[best_index + 1]) / 2


def _evaluate_rule(rule: Rule, feature_values: dict[str, np.ndarray]) -> np.ndarray:
    matches = np.ones(len(next(iter(feature_values.values()))), bool)
    for feature, above, threshold in rule:
        matches &= (feature_values[feature] > threshold) == above
    return matches


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow, even with many terms."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
