"""Predefined queries that run each operator on full tables in a data directory.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
Models are trained on four of five folds, and ``held_out`` flags the rows in the fifth.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.llm import katz, pii, quality_rules, rule_ensemble, toxicity, warc
from rulefold.llm.archive import ContentArchive
from rulefold.llm.corpus import assign_fold
from rulefold.llm.decontamination import find_benchmark_matches
from rulefold.llm.packing import SEQUENCE_TOKENS, pack_pieces
from rulefold.llm.simhash import find_near_duplicate_groups
from rulefold.llm.text_statistics import compute_text_statistics
from rulefold.llm.tokenizing import tokenize_to_pieces
from rulefold.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.3

_CLASSIFIER_FOLD, _LANGUAGE_MODEL_FOLD = 0, 1


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus-trained Katz model and a baseline."""
    docs = read_table(spark, data_dir, "documents")
    model = katz.train(docs.where(~_is_in_fold(_LANGUAGE_MODEL_FOLD)))
    return model.score(docs).select(
        "doc_id",
        _is_in_fold(_LANGUAGE_MODEL_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.shape.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rule ensemble on the labels and return each document's probability of being good."""
    statistics = compute_text_statistics(read_table(spark, data_dir, "documents"))
    model = rule_ensemble.train(statistics, _read_training_labels(spark, data_dir))
    return _build_predictions(statistics, model.score(), QUALITY_THRESHOLD)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's redacted PII spans as ``kind:start:end``, with counts and digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kinds = [kind.name for kind in pii.CONTACT_DETAILS]

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return pii.sanitise(docs, spans_column="spans").select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(pii.TERM_KIND)).cast("bigint").alias("n_term"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("sanitised_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and its alignment."""
    docs = read_table(spark, data_dir, "documents")
    return find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    return _build_predictions(
        docs, train_toxicity_model(spark, data_dir).score(), toxicity.THRESHOLD
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with its checksum."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they pass length and repetition checks and P(good) >= 0.5."""
    scored_docs = quality_rules.score_quality(
        compute_text_statistics(read_table(spark, data_dir, "documents"))
    )
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return scored_docs.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("probability") >= 0.5)).alias("kept"),
        *["probability", "objected"],
    )


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive a WARC record for each page, then read the records back and return their metadata."""
    archive = ContentArchive(spark, target)
    archive.add(warc.build_page_records(read_table(spark, data_dir, "pages")))
    return archive.records().select(
        warc.extract_page_id(warc.get_header_field("WARC-Record-ID")).alias("page_id"),
        F.length("full_payload").cast("bigint").alias("payload_bytes"),
        F.sha2("full_payload", 256).alias("payload_digest"),
        warc.get_header_field("WARC-Type").alias("record_type"),
        warc.extract_page_id(warc.get_header_field("WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the training labels in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.train(docs, _read_training_labels(spark, data_dir))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``tokenize_to_pieces`` and add an ``ids_crc32`` checksum to each piece.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_to_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~_is_in_fold(_CLASSIFIER_FOLD))


def _build_predictions(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    held_out = _is_in_fold(_CLASSIFIER_FOLD).alias("held_out")
    scored_docs = df.select("doc_id", held_out, score.alias("score"))
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _is_in_fold(fold: int) -> Column:
    return assign_fold().eqNullSafe(fold)
