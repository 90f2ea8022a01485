"""Judge quality by rules that vote, weighed by how far the corpus shows that each can be trusted.

Requiring a text to pass every rule multiplies the rules' mistakes. Here each rule votes good or bad
where it is sure, and abstains in between. Expectation-maximisation (Dawid and Skene, 1979) finds
from their agreement, without labels, how often each is right on good and on bad texts, and the
votes are combined into the probability that a text is good.

Only built-in functions touch the rows. The corpus enters the estimate as the number of texts per
pattern of votes, of which r rules allow no more than 3 ** r.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.llm.logistic import sigmoid

GOOD, ABSTAIN, BAD = 1, 0, -1

# Before the corpus says otherwise, a rule is right this often, and that belief weighs as much as
# this share of the corpus. It keeps a corpus without bad texts from being split in two regardless.
_PRIOR_ACCURACY = 0.8
_PRIOR_WEIGHT = 0.01
_PRIOR_TEXTS = 5
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Rule:
    """Votes by two SQL conditions over ``text_statistics``, and abstains where neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


PROSE_RULES = (
    Rule(
        "word_length",
        "mean_word_length BETWEEN 4 AND 7",
        "mean_word_length NOT BETWEEN 3 AND 10",
    ),
    Rule("symbols", "symbols_per_word <= 0.02", "symbols_per_word > 0.1"),
    Rule("letters", "letter_share >= 0.92", "letter_share < 0.8"),
    Rule(
        "letterless_words",
        "letterless_word_share <= 0.05",
        "letterless_word_share > 0.2",
    ),
    Rule("upper_case", "upper_case_share <= 0.1", "upper_case_share > 0.4"),
    Rule(
        "sentences",
        "sentence_marks_per_word BETWEEN 0.03 AND 0.2",
        "sentence_marks_per_word NOT BETWEEN 0.005 AND 0.5",
    ),
    Rule("repeated_words", "repeated_word_share <= 0.15", "repeated_word_share > 0.4"),
    Rule(
        "duplicate_lines", "duplicate_line_share <= 0.1", "duplicate_line_share > 0.3"
    ),
    Rule("vocabulary", "vocabulary_richness >= 0.8", "vocabulary_richness < 0.65"),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts, and per rule how often its vote is right on good and on bad ones."""

    rules: Sequence[Rule]
    good_share: float
    right_on_good: Sequence[float]
    right_on_bad: Sequence[float]

    def probability(self) -> Column:
        """That a row of ``text_statistics`` is good; ``good_share`` if all rules abstain."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        evidence = _compute_vote_log_odds(
            np.array(self.right_on_good), np.array(self.right_on_bad)
        )
        for rule, if_good, if_bad in zip(
            self.rules, *(side.tolist() for side in evidence)
        ):
            odds += F.lit([if_bad, 0.0, if_good])[rule.vote() - BAD]
        return 1 / (1 + F.exp(-odds))


def fit_label_model(
    statistics: DataFrame, rules: Sequence[Rule] = PROSE_RULES
) -> LabelModel:
    """Estimate the rules' accuracies from all rows of ``text_statistics``, repeated ones too.

    A condition that is null does not hold. Without rows, the prior accuracies stand.
    """
    patterns = sorted(
        statistics.groupBy(*[rule.vote() for rule in rules]).count().collect()
    )
    table = np.array(patterns, float).reshape(-1, len(rules) + 1)
    votes_good = table[:, :-1] == GOOD
    votes_bad = table[:, :-1] == BAD
    texts = table[:, -1]
    belief = _PRIOR_TEXTS + _PRIOR_WEIGHT * texts.sum()

    def rate(right: np.ndarray, wrong: np.ndarray) -> np.ndarray:
        return (right + _PRIOR_ACCURACY * belief) / (right + wrong + belief)

    # The search starts from the verdict that it replaces: good if no rule objects.
    good = (~votes_bad.any(axis=1)).astype(float)
    for _ in range(_MAX_ITERATIONS):
        good_texts = texts * good
        bad_texts = texts * (1 - good)
        share = float(rate(good_texts.sum(), bad_texts.sum()))
        on_good = rate(good_texts @ votes_good, good_texts @ votes_bad)
        # A rule may turn out to be worthless, but its vote never counts for the opposite.
        on_bad = np.maximum(
            rate(bad_texts @ votes_bad, bad_texts @ votes_good), 1 - on_good
        )
        if_good, if_bad = _compute_vote_log_odds(on_good, on_bad)
        before = good
        good = sigmoid(
            math.log(share / (1 - share)) + votes_good @ if_good + votes_bad @ if_bad
        )
        if np.allclose(good, before, rtol=0, atol=1e-9):
            break
    return LabelModel(rules, share, on_good.tolist(), on_bad.tolist())


def score_quality(
    statistics: DataFrame, rules: Sequence[Rule] = PROSE_RULES
) -> DataFrame:
    """Add to ``text_statistics`` the ``probability`` of being good and the rules that ``objected``.

    Columns of these names are replaced. Equal votes get equal probabilities, and a text without
    words is judged on measures that are all 0.
    """
    objections = [F.when(rule.vote() == BAD, rule.name) for rule in rules]
    probability = fit_label_model(statistics, rules).probability()
    return statistics.withColumns(
        {"probability": probability, "objected": F.concat_ws(",", *objections)}
    )


def _compute_vote_log_odds(
    on_good: np.ndarray, on_bad: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """What each rule's good vote and its bad vote add to the log odds of a good text."""
    return np.log(on_good / (1 - on_bad)), np.log((1 - on_good) / on_bad)
