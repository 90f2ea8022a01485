"""Synthetic documents and DataFrame helpers for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tu vä".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES[:7]]
]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(VOCABULARY))]

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    """score Rank key text_key plain masks found spans item tie fingerprint words
    n_words digest payload number parsed length label part""".split()
)


def generate_text(seed: object, n_words: int = 80) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(str(seed))
    words = rng.choices(VOCABULARY, _WEIGHTS, k=n_words)
    sentences = [" ".join(words[start : start + 10]) for start in range(0, n_words, 10)]
    return "".join(
        text.capitalize() + "." + rng.choice("  \n") for text in sentences
    ).strip()


# Nulls, empty and very long texts, ties and duplicates. These IDs are not used by other test data.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, " ÉCOLE  école\u00a0Ab\taB \U0001f600 \x00 \ufeff\n\n"),
    (9006, generate_text("long", 60_000)),
    (9007, "x" * 200_000),
    (9008, generate_text("repeated")),
    (9008, generate_text("repeated")),
    (9009, generate_text("repeated")),
    (9010, generate_text("first of one id")),
    (9010, generate_text("second of one id")),
    (None, generate_text("no id")),
    (-7, generate_text("negative id")),
]


def documents(
    spark: SparkSession, rows: list[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Build a multi-partition (id, text) DataFrame with extra columns to test name collisions."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in [*CLASHING_COLUMNS, "a.b"]})


def labels(spark: SparkSession, label_column: str, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), label_column: pa.int32()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return [word.decode() for word in (text or "").encode().lower().split()]
