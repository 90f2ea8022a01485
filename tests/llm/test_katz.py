"""Tests for the sharded Katz backoff model, compared with a recursive in-memory reference."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from rulefold.llm import katz, tally
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    split_lowercase_words,
    generate_text,
)

START, END = "<start mark>", "<end mark>"
TRAIN_ROWS = [(n, generate_text(n)) for n in range(150)] + EDGE_CASE_ROWS
HELD_OUT_ROWS = [
    (500 + n, generate_text(f"unseen {n}") + f" never hot seen{n}") for n in range(10)
]


def ngrams(text, order):
    tokens = [START] * (order - 1) + split_lowercase_words(text) + [END]
    return list(zip(*(tokens[i:] for i in range(order))))


def fit_reference_model(texts, order):
    counts_by_context = defaultdict(Counter)
    discounts = {}
    for size in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in ngrams(text, size))
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts_of_counts = Counter(counts.values())
        discounts[size - 1] = katz.compute_katz_discounts(
            [counts_of_counts[count] for count in range(7)]
        )

    @cache
    def get_discounted_probs(context):
        counts = counts_by_context[context]
        discounted = {
            word: c * discounts[len(context)][min(c, 6)] for word, c in counts.items()
        }
        total = counts.total() + (discounted == dict(counts))
        return {word: count / total for word, count in discounted.items()}

    @cache
    def get_backoff_weight(context):
        lower_order_mass = math.fsum(
            get_prob(context[1:], word)
            for word in get_discounted_probs(context)
            if context
        )
        return (1 - math.fsum(get_discounted_probs(context).values())) / (
            1 - lower_order_mass
        )

    def get_prob(context, word):
        if word in get_discounted_probs(context):
            return get_discounted_probs(context)[word]
        return get_backoff_weight(context) * (
            get_prob(context[1:], word) if context else 1
        )

    return get_prob, counts_by_context[()]


def test_discounts_follow_good_turing_and_reserve_singleton_mass():
    counts_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounts = katz.compute_katz_discounts(counts_of_counts)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21)) and discounts[6] == 1
    )
    assert sum(
        c * counts_of_counts[c] * (1 - discounts[c]) for c in range(7)
    ) == pytest.approx(counts_of_counts[1])
    assert (
        katz.compute_katz_discounts([0, 3, 9, 0, 0, 0, 0])
        == katz.compute_katz_discounts([0] * 7)
        == [1] * 7
    )


@pytest.mark.parametrize(
    "order, layout",
    [
        (2, {"max_frequent_words": 0}),
        (2, {"shard_tokens": 1000}),
        (4, {"shard_tokens": 1000, "max_frequent_words": 60}),
    ],
)
def test_scores_match_reference_across_shard_layouts(spark, monkeypatch, order, layout):
    monkeypatch.setattr(tally, "FAN_OUT", 6)
    train_rows = [*TRAIN_ROWS, (400, "hot pair " * 4000)]
    model = katz.train(documents(spark, train_rows), order, **layout)
    get_prob, unigram_counts = fit_reference_model(
        [text for _, text in train_rows], order
    )
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
    expected = defaultdict(Counter)
    for doc_id, text in train_rows + HELD_OUT_ROWS:
        for *context, word in ngrams(text, order):
            expected[doc_id].update(
                n_tokens=1,
                n_known=word in unigram_counts,
                base_score=math.log10((unigram_counts[word] + 0.5) / smoothed_total),
                score=math.log10(get_prob(tuple(context), word)),
            )
    scored_rows = model.score(documents(spark, train_rows + HELD_OUT_ROWS)).collect()
    assert model.shape.tokens == unigram_counts.total() and len(scored_rows) == len(
        expected
    )
    for row in scored_rows:
        expected_row = dict(
            expected[row.doc_id], n_known=int(expected[row.doc_id]["n_known"])
        )
        assert {name: row[name] for name in expected_row} == pytest.approx(
            expected_row, rel=1e-9
        )


def test_reference_probabilities_sum_to_one_per_context():
    get_prob, unigram_counts = fit_reference_model([text for _, text in TRAIN_ROWS], 3)
    contexts = [ngram[:2] for ngram in ngrams(generate_text(0), 3)[:12]] + [
        ("never", "seen")
    ]
    for context in contexts:
        assert math.fsum(
            get_prob(context, w) for w in [*unigram_counts, "?"]
        ) == pytest.approx(1)


def test_skewed_context_is_split_across_shards(spark):
    rows = [(n, " ".join(f"the w{n}x{i} y{i}" for i in range(100))) for n in range(60)]
    shards_df = katz.train(documents(spark, rows), shard_tokens=1000).shards
    assert shards_df.agg(F.max("tokens")).first()[0] < 2500


def test_save_and_load_preserve_scores(spark, tmp_path):
    model = katz.train(documents(spark, TRAIN_ROWS[:30]))
    model.save(f"{tmp_path}/model")
    scores = [
        dict(
            m.score(documents(spark, HELD_OUT_ROWS)).select("doc_id", "score").collect()
        )
        for m in (model, katz.KatzModel.load(spark, f"{tmp_path}/model"))
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_empty_tables(spark):
    model = katz.train(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert tuple(model.score(documents(spark, [(1, "a b")])).first()) == (
        1,
        3,
        0,
        0,
        0,
        1,
    )
