"""Test column expressions against plain Python on all short strings over an edge-case alphabet."""

import re
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from rulefold.functions import text
from rulefold.functions.fingerprint import (
    digest_to_hex,
    digest,
    digest_from_hex,
    aggregate_set_digest,
    remove_digest_member,
)
from tests.support import make_df

TEXTS = ["".join(t) for length in range(6) for t in product("-0.1 ", repeat=length)]
TEXTS += [
    "1\n",
    "1e3",
    "+1",
    "٣",
    "ß é",
    "Unit Cost U22",
    "00x-01/b",
    "9007199254740993.10",
]


def make_decimal_converter(convert):
    return lambda t: (
        convert(Decimal(t)) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None
    )


REFERENCE_FUNCTIONS = {
    text.decimal_value: make_decimal_converter(float),
    text.whole_part: make_decimal_converter(int),
    text.canonical_decimal: make_decimal_converter(
        lambda number: f"{number.normalize() + 0:f}"
    ),
    text.ascii_upper: lambda t: t.encode().upper().decode(),
    text.loose_key: lambda t: re.sub("[^A-Za-z0-9]", "", t).upper().lstrip("0"),
    text.header_field: lambda t: t.rpartition(" ")[0],
    text.header_code: lambda t: t.rpartition(" ")[2],
}


@pytest.mark.parametrize("function", REFERENCE_FUNCTIONS)
def test_text_function_matches_reference(spark, function):
    result_df = make_df(spark, "text", *zip([*TEXTS, None])).select(
        "text", function(F.col("text"))
    )
    assert dict(result_df.collect()) == {
        t: REFERENCE_FUNCTIONS[function](t) for t in TEXTS
    } | {None: None}


def test_digest_distinguishes_nulls_and_column_boundaries(spark):
    rows = list(product([None, "", "a", "aa"], repeat=3))
    digests_df = make_df(spark, "x y z", *rows).select(
        digest("x", "y", "z").alias("digest")
    )
    hex_df = digests_df.withColumn("hex", digest_to_hex(F.col("digest")))
    assert hex_df.where(
        digest_from_hex("hex") == F.col("digest")
    ).distinct().count() == len(rows)


def test_removes_member_from_set_digest(spark):
    members_df = make_df(spark, "x", *zip("abc")).withColumn("member", digest("x"))
    full_digest_df = members_df.agg(
        aggregate_set_digest("member").alias("whole"),
        F.max_by("member", "x").alias("last"),
    )
    subset_digest_df = members_df.where("x < 'c'").agg(aggregate_set_digest("member"))
    assert (
        full_digest_df.select(remove_digest_member("whole", "last")).first()
        == subset_digest_df.first()
    )
