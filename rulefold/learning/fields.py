"""Infer from a field's values whether it is numeric, categorical or free text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Match plain decimals only; zero-padded numbers are identifiers rather than quantities.
_NUMERIC_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
# Minimum probability that two values of a categorical field are equal, regardless of row count.
_CODE_AGREEMENT_THRESHOLD = 0.02


def infer_numeric_and_categorical_fields(
    cells: DataFrame, value_column: str
) -> tuple[list[str], list[str]]:
    """Return the names of the numeric fields and the categorical fields.

    A ``field`` is numeric if most of its non-empty values are numbers, and otherwise categorical
    if its values repeat often enough. The rest, such as descriptions and dates, are free text.
    Collects one row per field to the driver.
    """
    count = F.col("count").cast("double")
    total = F.sum(count)
    field_stats = (
        cells.groupBy("field", F.trim(value_column).alias("text"))
        .count()
        .where("text != ''")
        .groupBy("field")
        .agg(
            (
                F.sum(F.when(F.col("text").rlike(_NUMERIC_PATTERN), count)) > total / 2
            ).alias("numeric"),
            (
                F.sum(count * (count - 1))
                >= _CODE_AGREEMENT_THRESHOLD * total * (total - 1)
            ).alias("recurs"),
        )
        .collect()
    )
    numeric_fields = sorted(row.field for row in field_stats if row.numeric)
    return numeric_fields, sorted(
        row.field for row in field_stats if row.recurs and not row.numeric
    )
