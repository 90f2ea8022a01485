"""Tests for PII spans (against Python regexes) and disclosure (against hand-computed values).

All names, addresses and numbers are synthetic.
"""

import random
import re

from pyspark.sql import functions as F

from rulefold.llm import pii
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import collect_row_counts

CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(value):
    return [int(c) for c in value if c.isdigit()]


def passes_luhn(digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(reversed(digits)))
        % 10
        == 0
    )


REFERENCE_PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 < len(extract_digits(v)) < 20 and passes_luhn(extract_digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def reference_spans(text):
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_spans_match_reference_and_non_pii_text_is_unchanged(spark):
    rng = random.Random(3)
    fragments = [
        "a.b@c.de",
        "@",
        ".",
        "_",
        "-",
        " ",
        " ",
        "\n",
        "+",
        "1",
        "256",
        "0" * 12,
        "10.0.0.1",
    ]
    fragments += [
        "é",
        "\U0001f600",
        "\ufeff",
        CARD_NUMBER,
        "+1 (555) 010-9999",
        "+4222222222222",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(1500)]
    policy = pii.RedactionPolicy(max_disclosure=2)
    redacted_rows = pii.sanitise(documents(spark, rows), policy, "spans").collect()
    assert len(redacted_rows) == len(rows)
    for row in redacted_rows:
        text = rows[row.doc_id][1]
        assert list(map(tuple, row.spans)) == reference_spans(text)
        redacted_offsets = {i for _, start, end in row.spans for i in range(start, end)}
        non_pii_text = "".join(
            c for i, c in enumerate(text) if i not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z]+]", "", row.text) == non_pii_text


def test_disclosing_terms_are_generalised_or_removed(strained_spark):
    rows = [(n, f"write to the marketing desk {n % 2}") for n in range(40)] + [
        (50, "Write to Marzipan Qwyx at MQ@example.org, the desk of marzipan."),
        (51, "mq@example.org \U0001f600 marzipan qwyx"),
        (52, "at the desk"),
    ]
    docs_df = documents(strained_spark, rows)
    redacted_texts = dict(pii.sanitise(docs_df).select("doc_id", "text").collect())
    assert redacted_texts == dict(rows) | {
        50: "Write to ma* [REMOVED] at [EMAIL], the desk [REMOVED] ma*.",
        51: "[EMAIL] \U0001f600 ma* [REMOVED]",
    }
    terms_df = pii.find_disclosing_terms(docs_df, pii.RedactionPolicy(min_texts=2))
    assert collect_row_counts(
        terms_df.select("entity", "term", F.round(F.pow(2, "disclosed_bits"), 6))
    ) == {
        ("email:mq@example.org", "marzipan", 43 / 2): 2,
        ("email:mq@example.org", "qwyx", 43 / 2): 2,
    }


def test_handles_edge_case_rows_and_adversarial_input(spark):
    adversarial_rows = [
        (1, "1" * 300_000),
        (2, "a" * 300_000 + " @"),
        (3, "1 " * 100_000),
    ]
    addresses = " ".join(f"u{n}@a.bc" for n in range(20_000))
    email_rows = [(4, "x@y" + ".z" * 100_000), (5, addresses), (5, addresses)]
    redacted_rows = [(4, "[EMAIL]"), *[(5, " ".join(["[EMAIL]"] * 20_000))] * 2]
    result_df = pii.sanitise(
        documents(spark, EDGE_CASE_ROWS + adversarial_rows + email_rows)
    )
    assert collect_row_counts(result_df) == collect_row_counts(
        documents(spark, EDGE_CASE_ROWS + adversarial_rows + redacted_rows)
    )


def test_empty_table(spark):
    assert pii.sanitise(documents(spark, [])).isEmpty()
