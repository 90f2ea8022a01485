"""Tests that token pieces match the tokenizer output and sequence packing stays within bounds."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rulefold.llm.packing import pack_pieces, assemble_sequences
from rulefold.llm.tokenizing import tokenize_to_pieces
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_row_counts

EDGE_CASE_TEXT = (
    "ΟΔΟΣ İ e\u0301 \u0301x it 's <|endoftext|>a\x1cb\u2028c\x85 1,5 ~ a~b 漢字"
)


def make_lengths_df(spark, lengths):
    table = pa.table({"n": range(len(lengths)), "size": pa.array(lengths, pa.int64())})
    df = with_clashing_columns(spark.createDataFrame(table))
    return df.withColumns({"length": df["size"], "offset": df["n"]})


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence has no gaps and fits the capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in packed_df.fillna(0).orderBy("offset", "length").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_document_tokens(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(n, generate_text(n, 5 * n)) for n in range(60)] + [
        (60, EDGE_CASE_TEXT),
        *EDGE_CASE_ROWS,
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 256)):
            piece_ids = ids[start : start + 256]
            expected[
                doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()
            ] += 1

    packed_df = pack_pieces(
        tokenize_to_pieces(documents(spark, rows), path, 1, 256), 256
    )
    assert (
        collect_row_counts(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    validate_and_count_sequences(packed_df, 256)
    assert collect_row_counts(packed_df, "doc_id", "ids") == Counter(
        (doc_id, ids.tobytes())
        for row in assemble_sequences(packed_df).collect()
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    )


def test_tree_merge_of_underfilled_sequences_approaches_lower_bound(strained_spark):
    rng = random.Random(4)
    lengths = [rng.randint(1, 300) for _ in range(2000)] + [0, None, 1000]
    pieces_df = make_lengths_df(strained_spark, lengths)
    merged_df = pack_pieces(pieces_df, 1000, group_items=40, fan_in=3)
    assert collect_row_counts(
        merged_df.drop("sequence_id", "offset")
    ) == collect_row_counts(pieces_df.drop("offset"))
    unmerged_count = validate_and_count_sequences(
        pack_pieces(pieces_df, 1000, group_items=40, nearly_full=0), 1000
    )
    assert (
        validate_and_count_sequences(merged_df, 1000)
        < 1.03 * sum(filter(None, lengths)) / 1000
        < unmerged_count
    )


def test_tree_merge_terminates_when_no_two_pieces_fit_together(spark):
    assert (
        validate_and_count_sequences(
            pack_pieces(make_lengths_df(spark, [51] * 90), 100, group_items=10), 100
        )
        == 90
    )


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="from 0 to 100"):
        pack_pieces(make_lengths_df(spark, [101]), 100)


def test_empty_table(spark):
    assert assemble_sequences(
        pack_pieces(spark.sql("SELECT 1 doc_id, 1 length, X'' ids LIMIT 0"))
    ).isEmpty()
