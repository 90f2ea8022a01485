"""Tests for reconstructing threads from quoted text alone. All messages are synthetic."""

import random
import textwrap

import pyarrow as pa
import pytest

from rulefold.llm.quotations import link_quotations, parse_message
from tests.llm.texts import generate_text, with_clashing_columns
from tests.support import collect_row_counts

SCHEMA = pa.schema(
    {"message_id": pa.int64(), "sent_at": pa.int64(), "role": "str", "text": "str"}
)


def make_messages_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_clashing_columns(spark.createDataFrame(table))


def quote(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


@pytest.mark.parametrize(
    "text, own",
    [
        ("On Monday, Kim wrote:\n\n> a\n>> b\n\n  yes\n\n  no\n", "  yes\n\n  no"),
        ("top\r\n\r\nKim schrieb am Montag:\r\n > > a", "top"),
        ("> a\none\n> b\ntwo", "one\ntwo"),
        ("As the poet wrote:\n2 > 1", "As the poet wrote:\n2 > 1"),
        ("> only a quote", ""),
    ],
)
def test_strips_quotes_and_attribution_lines(text, own):
    assert parse_message(text)[0] == own


@pytest.mark.parametrize("block_messages", [7, 1000])
def test_reconstructs_random_threads_from_rewrapped_and_truncated_quotes(
    spark, block_messages
):
    rng = random.Random(7)
    rows, expected, last_turn_by_root = [], {}, {}
    for n in range(150):
        body = text = f"{generate_text(n, 30)} Thanks."
        parent = (
            n - 1 if 0 < n < 40 else rng.choice([None] * (n // 4 + 1) + list(range(n)))
        )
        if parent is not None:
            parent_body = expected[parent][-1]
            first_sentence = parent_body.split(".")[0] + "."
            quoted_text = rng.choice(
                [rows[parent][-1], textwrap.fill(parent_body, 25), first_sentence]
            )
            text = rng.choice(
                [
                    f"{body}\n\nKim wrote:\n{quote(quoted_text)}",
                    f"{quote(quoted_text)}\n{body}",
                ]
            )
        root, _, depth = (n, 0, -1) if parent is None else expected[parent][:3]
        last_turn_by_root[root] = last_turn_by_root.get(root, -1) + 1
        expected[n] = (
            root,
            last_turn_by_root[root],
            depth + 1,
            -n,
            parent and -parent,
            "user",
            body,
        )
        rows.append((-n, n, "user", text))
    linked_df = link_quotations(
        make_messages_df(spark, rng.sample(rows, 150)), block_messages=block_messages
    )
    assert collect_row_counts(linked_df) == dict.fromkeys(expected.values(), 1)


def test_handles_missing_messages_timestamp_ties_and_edge_case_rows(strained_spark):
    long_text = generate_text("long", 60_000)
    rows = [
        (1, None, None, None),
        (2, 1, "user", ""),
        (3, 2, "user", long_text),
        (3, 2, "user", long_text),
        (
            4,
            2,
            "user",
            f"{quote(quote(long_text) + chr(10) + 'This one was lost.')}\nOk.",
        ),
        (None, 3, "user", "> Nobody here has said this. Ok.\nStill."),
        (6, 4, "user", "> Said later.\nHow?"),
        (7, 5, "user", "Said later."),
    ]
    linked_df = link_quotations(make_messages_df(strained_spark, rows))
    assert sorted(
        collect_row_counts(
            linked_df, "conversation_id", "turn", "message_id", "reply_to"
        )
    ) == [
        (0, 0, 1, None),
        (1, 0, 2, None),
        (2, 0, 3, None),
        (3, 0, 3, None),
        (3, 1, 4, 3),
        (5, 0, None, None),
        (6, 0, 6, None),
        (7, 0, 7, None),
    ]


def test_links_full_quotes_inline_replies_and_repeated_passages(strained_spark):
    rows = [
        (0, 0, "user", "Is it ready?"),
        (1, 1, "user", "Is it ready? I need it today."),
        (2, 2, "user", "> Is it ready?\nYes."),
        (3, 3, "user", "Which size? Which colour?"),
        (4, 4, "user", "> Which size?\nLarge.\n> Which colour?\nGreen."),
        (5, 5, "user", ">> Which colour?\n> Green.\nFine."),
        *[(n, n, "user", "> Same here.\nSame here.") for n in range(6, 40)],
    ]
    linked_df = link_quotations(
        make_messages_df(strained_spark, rows), block_messages=4
    )
    assert sorted(collect_row_counts(linked_df, "message_id", "reply_to", "depth")) == [
        *[
            (0, None, 0),
            (1, None, 0),
            (2, 0, 1),
            (3, None, 0),
            (4, 3, 1),
            (5, 4, 2),
            (6, None, 0),
        ],
        *[(n, n - 1, n - 6) for n in range(7, 40)],
    ]


def test_empty_table(spark):
    assert link_quotations(make_messages_df(spark, [])).isEmpty()
