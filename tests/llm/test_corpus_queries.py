"""Tests for the built-in queries and the pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rulefold.llm import queries
from rulefold.session import materialize
from tests.llm.test_pii import reference_spans
from tests.llm.test_quality import reference_counts
from tests.llm.test_simhash import reference_simhash
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    split_lowercase_words,
    generate_text,
)
from tests.support import read_stored_rows, collect_row_counts

with_sample_dataset = pytest.mark.parametrize("dataset", ["sample"])


def load_document_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@with_sample_dataset
@pytest.mark.parametrize("query", [queries.katz_scores])
def test_katz_model_beats_unigram_baseline_on_held_out_documents(result, data_dir):
    token_counts = {
        n: len(split_lowercase_words(text)) + 1
        for n, text in load_document_texts(data_dir).items()
    }
    train_tokens = sum(
        count for n, count in token_counts.items() if assign_fold(n) != 1
    )
    actual = [
        (r["doc_id"], r["held_out"], r["n_tokens"], r["train_tokens"]) for r in result
    ]
    assert sorted(actual) == [
        (n, assign_fold(n) == 1, count, train_tokens)
        for n, count in token_counts.items()
    ]
    assert (
        sum(row["score"] - row["base_score"] for row in result if row["held_out"]) > 0
    )


@with_sample_dataset
@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_labels_are_predicted(result, data_dir, label):
    assert {r["doc_id"]: r["held_out"] for r in result} == {
        n: assign_fold(n) == 0 for n in load_document_texts(data_dir)
    }
    label_rows = read_stored_rows(data_dir, "labels")
    true_labels = {
        row["doc_id"]: row[label]
        for row in label_rows
        if assign_fold(row["doc_id"]) == 0
    }
    is_correct = [
        row["predicted"] == true_labels[row["doc_id"]]
        for row in result
        if row["doc_id"] in true_labels
    ]
    assert sum(is_correct) > max(
        0.9 * len(is_correct), *Counter(true_labels.values()).values()
    )


@with_sample_dataset
@pytest.mark.parametrize("query", [queries.personal_data])
def test_pii_spans_start_with_baseline_regex_spans(result, data_dir):
    texts = load_document_texts(data_dir)
    assert len(result) == len(texts) and any(row["n_term"] for row in result)
    for row in result:
        baseline = ",".join(
            ":".join(map(str, span)) for span in reference_spans(texts[row["doc_id"]])
        )
        assert row["base_sha256"] == hashlib.sha256(baseline.encode()).hexdigest()
        assert row["spans"].partition(",term:")[0] == baseline
        assert row["n_email"] == baseline.count("email") and row[
            "n_card"
        ] == baseline.count("card")


@with_sample_dataset
@pytest.mark.parametrize("query", [queries.benchmark_leaks])
def test_detects_all_verbatim_benchmark_leaks(result, data_dir):
    texts = load_document_texts(data_dir)
    items = read_stored_rows(data_dir, "benchmark")
    verbatim = {
        (n, i["item_id"])
        for n, text in texts.items()
        for i in items
        if i["text"] in text
    }
    assert verbatim <= {(row["doc_id"], row["item_id"]) for row in result}
    assert 0 < len(result) < 1.3 * len(verbatim)


@with_sample_dataset
@pytest.mark.parametrize("query", [queries.simhash_groups])
def test_fingerprints_are_hex_encoded(result, data_dir):
    expected = {
        n: f"{reference_simhash(text):016x}"
        for n, text in load_document_texts(data_dir).items()
    }
    assert {row["doc_id"]: row["fingerprint"] for row in result} == expected


@with_sample_dataset
@pytest.mark.parametrize("query", [queries.packed_pieces])
def test_packing_wastes_under_one_percent(result, data_dir):
    assert {row["doc_id"] for row in result} == set(load_document_texts(data_dir))
    assert sum(r["length"] for r in result) > 0.99 * 4096 * len(
        {r["sequence_id"] for r in result}
    )


@with_sample_dataset
@pytest.mark.parametrize("query", [queries.quality_verdicts])
def test_quality_filter_agrees_with_unseen_labels(result, data_dir):
    texts = load_document_texts(data_dir)
    for row in result:
        counts = reference_counts(texts[row["doc_id"]])
        assert row == row | {name: counts[name] for name in counts.keys() & row.keys()}
        assert row["base_failed"] == (
            row["n_words"] < max(50, 2 * row["n_repeat_words"])
        )
    predictions = {
        row["doc_id"]: row["kept"] for row in result if not row["base_failed"]
    }
    label_rows = [
        row
        for row in read_stored_rows(data_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in label_rows
    ) > 0.98 * len(label_rows)


@with_sample_dataset
@pytest.mark.parametrize("query", [queries.archived_pages])
def test_all_archived_pages_round_trip(result, data_dir):
    assert sorted(
        (r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in result
    ) == [
        (
            page["page_id"],
            len(html := page["html"].encode()),
            hashlib.sha256(html).hexdigest(),
        )
        for page in read_stored_rows(data_dir, "pages")
    ]


def write_corpus(spark, output_dir, doc_rows, label_rows, benchmark_rows):
    docs_df = documents(spark, doc_rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    labels(spark, "toxic", label_rows).write.parquet(f"{output_dir}/labels.parquet")
    documents(spark, benchmark_rows, "item_id").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_removes_only_targeted_rows_and_preserves_edge_cases(
    spark, tmp_path
):
    # The insult and the email address are synthetic test data.
    clean = [(n, generate_text(n)) for n in range(40)]
    toxic = [(n, f"{generate_text(n)} Nitwit, nitwit!") for n in range(40, 60)]
    injected = [
        (60, generate_text(0).upper().lower()),
        (61, generate_text(61) + " " + generate_text("item", 30)),
    ]
    rows = [*clean, *toxic, *injected, (62, "kim@example.org"), *EDGE_CASE_ROWS]
    label_rows = [(n, int(n >= 40)) for n in range(10, 55)]
    docs_df = write_corpus(
        spark, tmp_path, rows, label_rows, [(1, generate_text("item", 30))]
    )

    removed_ids_by_stage = [range(40, 60), [60, 9002, 9003, 9008, 9009], [61], []]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        before_df = docs_df
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.schema == before_df.schema
        assert collect_row_counts(before_df, "doc_id") - collect_row_counts(
            docs_df, "doc_id"
        ) == Counter(zip(ids))
    assert collect_row_counts(
        docs_df.exceptAll(before_df), "doc_id", "text", "n_chars"
    ) == {(62, "[EMAIL]", 7): 1}
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert collect_row_counts(
        packed_df.where("piece = 0"), "doc_id"
    ) == collect_row_counts(docs_df, "doc_id")


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
