"""Tests for held-out accuracy and fairness on neutral identity mentions. All text is synthetic."""

import pytest

from rulefold.llm import toxicity
from rulefold.llm.corpus import select_id_and_text, sample_labelled_rows
from tests.llm.texts import EDGE_CASE_ROWS, VOCABULARY, documents, labels, generate_text
from tests.support import collect_row_counts

INSULTS = ["dolt", "oaf", "nitwit", "dunce"]


def make_sentence(seed, is_toxic, identity_term):
    return f"{generate_text(seed, 9)[:-1]} {identity_term} {INSULTS[seed % 4].upper() if is_toxic else 'neighbour'}!"


def score_texts(spark, model, texts):
    scored_df = documents(spark, list(enumerate(texts))).select("doc_id", model.score())
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity term appears only in toxic examples."""
    label_rows = [(n, int(n % 3 == 0)) for n in range(300)]
    rows = [
        (n, make_sentence(n, is_toxic, "deaf" if is_toxic else "young"))
        for n, is_toxic in label_rows
    ]
    edge_case_labels = [
        (9001, 0),
        (9002, None),
        (9006, 0),
        (9008, 0),
        (9008, 0),
        (None, 1),
        (7777, 1),
    ]
    return documents(spark, rows + EDGE_CASE_ROWS), labels(
        spark, "toxic", label_rows + edge_case_labels
    )


def test_pairing_removes_false_positives_on_neutral_mentions_and_keeps_true_positives(
    spark, biased
):
    baseline_model, debiased_model = (
        toxicity.train(*biased, pairing=weight) for weight in (0, 1)
    )
    neutral_texts = [make_sentence(n, False, "deaf") for n in range(1000, 1020)]
    toxic_texts = [make_sentence(n, True, "young") for n in range(1000, 1020)]
    assert (
        min(score_texts(spark, baseline_model, neutral_texts))
        > 0.5
        > 0.1
        > max(score_texts(spark, debiased_model, neutral_texts))
    )
    assert min(score_texts(spark, debiased_model, toxic_texts)) > 0.9


def test_drops_only_toxic_rows_and_respects_sample_limit(spark, biased):
    docs_df, labels_df = biased
    assert (
        sample_labelled_rows(
            select_id_and_text(docs_df), labels_df, "toxic", 100
        ).count()
        == 100
    )
    non_toxic_df = toxicity.train(docs_df, labels_df, max_rows=100).drop_toxic(docs_df)
    assert collect_row_counts(non_toxic_df) == collect_row_counts(
        docs_df.where("nvl(doc_id % 3 != 0 OR doc_id >= 300, true)")
    )


def test_detects_unseen_insult_inflections_by_stem(spark):
    def make_inflected_text(n):
        return f"{generate_text(n, 20)} {'nitwit' if n % 4 == 0 else 'neighbour'}{VOCABULARY[n]}."

    docs_df = documents(spark, [(n, make_inflected_text(n)) for n in range(200)])
    model = toxicity.train(
        docs_df, labels(spark, "toxic", [(n, int(n % 4 == 0)) for n in range(200)])
    )
    scores = score_texts(
        spark, model, [make_inflected_text(n) for n in range(200, 260)]
    )
    assert [score >= toxicity.THRESHOLD for score in scores] == [
        n % 4 == 0 for n in range(200, 260)
    ]


def test_empty_training_set_yields_zero_scores(spark):
    model = toxicity.train(documents(spark, []), labels(spark, "toxic", []))
    assert (
        score_texts(spark, model, [None, "oaf"]) == [0, 0]
        and score_texts(spark, model, []) == []
    )


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, label):
    model = toxicity.train(
        documents(spark, [(1, None)]), labels(spark, "toxic", [(1, label)])
    )
    assert [round(score) for score in score_texts(spark, model, ["", "word"])] == [
        label,
        label,
    ]
