"""Tests for text statistics (against brute force) and both quality models (on unseen text).

The low-quality documents are synthetic text that has been deliberately corrupted.
"""

import random
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest

from rulefold.llm import quality_rules, rule_ensemble
from rulefold.llm.quality_rules import Rule
from rulefold.llm.text_statistics import compute_text_statistics
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_text,
    split_words,
)
from tests.support import collect_row_counts

NOISE_TRANSFORMS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: f"{text.split()[0]} " * 80,
]
ROWS = [
    (
        n,
        (
            NOISE_TRANSFORMS[n // 5 % 4](generate_text(n))
            if n % 5 == 0
            else generate_text(n)
        ),
    )
    for n in range(600)
]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    characters = "".join(words)
    categories = Counter(map(unicodedata.category, characters))
    return {
        "n_words": len(words),
        "word_chars": len(characters),
        "n_symbols": sum(c in "#*$%&|<>" for c in characters),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for j in range(3)
            }
        ),
        "n_distinct_words": len(set(words)),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_letters": sum(map(str.isalpha, characters)),
        "n_upper_case": categories["Lu"],
    }


@pytest.fixture(scope="module")
def statistics(spark):
    return compute_text_statistics(documents(spark, ROWS + EDGE_CASE_ROWS))


def test_counts_match_python_reference(spark):
    rng = random.Random(5)
    fragments = ["a", "a", "B", "é", "<|", "7.", "\U0001f600", "\u00a0"]
    fragments += [" ", " ", " ", "\n", "\r\n", "\x0b"]
    rows = [(n, "".join(rng.choices(fragments, k=n % 90))) for n in range(900)]
    rows += [(900, "a " * 50_000), *EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, *reference_counts(text).values()) for doc_id, text in rows
    )
    assert (
        collect_row_counts(
            compute_text_statistics(documents(spark, rows)),
            "doc_id",
            *reference_counts(""),
        )
        == expected
    )


def test_label_model_recovers_noisy_rule_accuracies_without_labels(spark):
    rng = random.Random(6)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.6]
    true_labels = [rng.choices([1, -1], [0.7, 0.3])[0] for _ in range(20_000)]
    votes = {
        f"v{i}": [
            t * (rng.random() < 0.8) * (1 if rng.random() < accuracy else -1)
            for t in true_labels
        ]
        for i, accuracy in enumerate(accuracies)
    }
    votes_df = spark.createDataFrame(pa.table({"truth": true_labels, **votes}))
    rules = [Rule(name, f"{name} = 1", f"{name} = -1") for name in votes]
    model = quality_rules.fit_label_model(votes_df, rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.right_on_good, *model.right_on_bad] == pytest.approx(
        accuracies * 2, abs=0.03
    )

    predicates = ["probability >= 0.5", "objected = ''"]
    accuracy_exprs = [
        f"avg(int(({predicate}) = (truth = 1)))" for predicate in predicates
    ]
    model_accuracy, veto_accuracy = (
        quality_rules.score_quality(votes_df, rules).selectExpr(*accuracy_exprs).first()
    )
    assert model_accuracy > 0.93 and veto_accuracy < 0.65


def test_rejects_corrupted_text_but_tolerates_single_rule_failure(spark, statistics):
    scored_df = quality_rules.score_quality(statistics)
    assert scored_df.where("probability BETWEEN 0 AND 1").count() == len(
        ROWS + EDGE_CASE_ROWS
    )
    eval_df = scored_df.where("doc_id BETWEEN 0 AND 599")
    assert eval_df.where("probability < 0.5 != (doc_id % 5 = 0)").isEmpty()

    clean_rows = [row for row in ROWS if row[0] % 5] + [
        (0, generate_text(0, 100) + "\nRefrain" * 5)
    ]
    scored_df = quality_rules.score_quality(
        compute_text_statistics(documents(spark, clean_rows))
    )
    assert scored_df.where("doc_id = 0").first().objected == "duplicate_lines"
    assert scored_df.where("probability < 0.5").isEmpty()


def test_sparse_ensemble_classifies_held_out_text_without_udfs_or_shuffles(
    spark, statistics, capsys
):
    label_rows = [(n, int(n % 5 > 0)) for n in range(400)] + [
        (9001, None),
        (9008, 1),
        (None, 0),
    ]
    model = rule_ensemble.train(
        statistics, labels(spark, "quality", label_rows), max_rows=300
    )
    assert 0 < len(model.weights) < 25 and "always" in str(model)
    scored_df = statistics.withColumn("score", model.score())
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(
        ROWS + EDGE_CASE_ROWS
    )
    assert scored_df.where(
        "doc_id BETWEEN 400 AND 599 AND score < 0.5 != (doc_id % 5 = 0)"
    ).isEmpty()
    scored_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_conjunctions_capture_feature_interactions(spark):
    grid_df = spark.range(900).selectExpr(
        "id AS doc_id", "id % 30 AS x", "id div 30 AS y"
    )
    grid_df = grid_df.selectExpr("*", "int(x > 9 != (y > 19)) AS quality")
    model = rule_ensemble.train(grid_df, grid_df, features=["x", "y"])
    assert grid_df.where(
        (model.score() > 0.5).cast("int") != grid_df["quality"]
    ).isEmpty()


def test_empty_tables(spark, statistics):
    empty_df = compute_text_statistics(documents(spark, []))
    assert quality_rules.score_quality(empty_df).isEmpty()
    model = rule_ensemble.train(empty_df, labels(spark, "quality", []))
    assert set(collect_row_counts(statistics.select(model.score()))) == {(0.5,)}
