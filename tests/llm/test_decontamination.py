"""Tests for seeded alignment, compared with brute-force alignment of all document-item pairs."""

import random
import re

import numpy as np

from rulefold.llm.decontamination import (
    align,
    find_benchmark_matches,
    drop_contaminated,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_row_counts

BENCHMARK_ITEMS = [(n, generate_text(f"item {n}", 20 + 4 * n)) for n in range(6)]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[0],
    (20, None),
    (21, ""),
    (22, "One"),
    (None, BENCHMARK_ITEMS[1][1]),
]


def reference_score(item, passage):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[j] - 1))
        best_score = max(best_score, *row)
    return best_score


def tokenize(text):
    return re.findall(r"\w+", text.lower())


def test_alignment_scores_and_spans_match_smith_waterman():
    rng = np.random.default_rng(1)
    for _ in range(300):
        item, passage = (rng.integers(4, size=rng.integers(25)) for _ in range(2))
        score, start, end = align(item, passage)
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )


def test_edited_copy_detection_matches_brute_force(strained_spark):
    rng = random.Random(2)

    def apply_random_edits(text, edit_rate):
        edits = [rng.choice([[], ["else"], [w, "also"]]) for w in text.split()]
        edited = [
            edit if rng.random() < edit_rate else [w]
            for w, edit in zip(text.split(), edits)
        ]
        return ", ".join(word.upper() for words in edited for word in words)

    rows = [
        (
            n,
            f"{generate_text(n)} {apply_random_edits(BENCHMARK_ITEMS[n % 6][1], n / 100)} {generate_text(-n)}",
        )
        for n in range(60)
    ]
    rows += [(n, generate_text(n, 200)) for n in range(60, 90)]
    expected = {}
    for doc_id, text in rows:
        for item_id, item in BENCHMARK_ITEMS:
            score = reference_score(tokenize(item), tokenize(text))
            if score >= min(len(tokenize(item)), 26):
                expected[doc_id, item_id, score] = 1
    docs_df = documents(strained_spark, rows)
    benchmark_df = documents(strained_spark, BENCHMARK_ITEMS, "item_id")
    actual = collect_row_counts(
        find_benchmark_matches(docs_df, benchmark_df), "doc_id", "item_id", "score"
    )
    # A match may be missed for lack of a seed only when the edit rate exceeds 50%.
    assert {match for match in expected if match[0] <= 50} <= actual.keys()
    assert actual.items() <= expected.items() and 40 < len(expected) < 60


def test_handles_edge_case_rows_and_skewed_benchmark_item(spark):
    contaminated_rows = [(n, f"{BENCHMARK_ITEMS[0][1]} {n % 50}") for n in range(300)]
    contaminated_rows += [
        (None, BENCHMARK_ITEMS[2][1]),
        *[(300, f"{generate_text('long', 60_000)} {BENCHMARK_ITEMS[1][1]} " * 2)] * 2,
    ]
    docs_df = documents(spark, contaminated_rows + EDGE_CASE_ROWS)
    benchmark_df = documents(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS, "item_id")
    assert collect_row_counts(
        find_benchmark_matches(docs_df, benchmark_df).drop("score")
    ) == {
        **{(n, 0, 1.0, 0, 20): 1 for n in range(300)},
        (None, 2, 1.0, 0, 28): 1,
        (300, 1, 1.0, 60_000, 60_024): 1,
        (300, None, 1.0, 60_000, 60_024): 1,
    }
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_row_counts(documents(spark, EDGE_CASE_ROWS))


def test_drops_contaminated_rows_without_broadcasting_keys(strained_spark):
    contaminated_rows = [
        (n, f"{generate_text(n % 20)} {BENCHMARK_ITEMS[n % 2][1]}") for n in range(60)
    ]
    docs_df = documents(strained_spark, contaminated_rows + EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs_df, documents(strained_spark, BENCHMARK_ITEMS, "item_id")
    )
    assert clean_df.columns == docs_df.columns
    assert collect_row_counts(clean_df) == collect_row_counts(
        documents(strained_spark, EDGE_CASE_ROWS)
    )


def test_empty_documents_or_benchmark_yield_no_matches(spark):
    for rows, items in [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])]:
        benchmark_df = documents(spark, items, "item_id")
        assert find_benchmark_matches(documents(spark, rows), benchmark_df).isEmpty()
