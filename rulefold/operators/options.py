"""Evaluate rule tests against each option's possible values.

An option's values are indexed in order and split into blocks of 64. A set of values is stored as
one row per ``block`` with a ``members`` bitmask, so ``NE x`` does not need a row for every value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefold.functions.fingerprint import digest_to_hex, digest, aggregate_set_digest
from rulefold.operators.relational import broadcast_if_small, union_all
from rulefold.session import materialize

VALUES_PER_BLOCK = 64

_VALUE_KEY = ["parent_segment", "option_value"]
_TEST_KEY = ["body_id", "seq"]
_IS_DECIDABLE_SQL = (
    "coalesce(ranked, 0) > 0 AND (below IS NOT NULL OR def_rel NOT RLIKE '^[GL][TE]$')"
)


def resolve_tests_to_values(
    tests: DataFrame,
    lines: DataFrame,
    options: DataFrame,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Return a ``members`` bitmask of matching values, possibly empty, per test and ``block``.

    ``tests`` has one row per ``body_id`` and ``seq``; its ``passthrough_columns`` are preserved.
    ``lines`` provides the tests' operands. ``options`` lists each ``option_value`` of a
    ``parent_segment``, with ascending ``row_ord`` defining the order for range comparisons. A test
    of an unknown option, or against a bound that is not one of the option's values, becomes an
    opaque Boolean variable shared only by identical tests.
    """
    values = broadcast_if_small(materialize(_rank_option_values(options)))
    option_sizes = values.where("position = 0").select(
        "parent_segment", "size", "ranked"
    )

    def join_option_values(rows: DataFrame, operand: Column) -> DataFrame:
        rows = rows.withColumn("option_value", operand).join(
            option_sizes, "parent_segment", "left"
        )
        return rows.join(values.drop("size", "ranked"), _VALUE_KEY, "left")

    tests = join_option_values(tests, F.col("select_value"))
    operands = lines.where("def_rel IS NOT NULL")
    operands = join_option_values(operands, F.coalesce("select_value", "segment_value"))
    operand_masks = (
        operands.where("position IS NOT NULL")
        .groupBy(*_TEST_KEY, F.expr(f"position div {VALUES_PER_BLOCK}").alias("block"))
        .agg(F.expr(f"bit_or(shiftleft(1L, position % {VALUES_PER_BLOCK})) AS named"))
    )
    resolved_tests = (
        tests.where(_IS_DECIDABLE_SQL)
        .withColumn(
            "block",
            F.explode(F.expr(f"sequence(0L, (size - 1) div {VALUES_PER_BLOCK})")),
        )
        .join(operand_masks, [*_TEST_KEY, "block"], "left")
        .withColumn("members", _matching_values_bitmask())
    )
    opaque_tests = (
        operands.where(f"NOT ({_IS_DECIDABLE_SQL})")
        .select(*_TEST_KEY, "option_value")
        .distinct()
        .withColumn("named", digest("option_value"))
        .groupBy(*_TEST_KEY)
        .agg(aggregate_set_digest("named").alias("operands"))
        .join(tests.where(f"NOT ({_IS_DECIDABLE_SQL})"), _TEST_KEY)
        .withColumn(
            "parent_segment",
            digest_to_hex(digest("parent_segment", "def_rel", "operands")),
        )
        .selectExpr("*", "0L AS block", "1L AS members")
    )
    return union_all(
        rows.select(*passthrough_columns, "parent_segment", "block", "members")
        for rows in (resolved_tests, opaque_tests)
    )


def _rank_option_values(options: DataFrame) -> DataFrame:
    """Deduplicate and rank each option's values, assigning each a zero-based ``position``.

    ``below`` counts the values ranked lower and ``through`` those ranked lower or equal. ``size``
    is the option's total number of values and ``ranked`` the number with a non-null rank.
    """
    option_window = Window.partitionBy("parent_segment")
    rank_order = F.asc_nulls_last("rank")
    rank_window = option_window.orderBy(rank_order)
    has_rank = F.col("rank").isNotNull()
    values = (
        options.dropna(subset=_VALUE_KEY)
        .groupBy(*_VALUE_KEY)
        .agg(F.min("row_ord").alias("rank"))
    )
    return values.select(
        *_VALUE_KEY,
        (
            F.row_number().over(option_window.orderBy(rank_order, "option_value")) - 1
        ).alias("position"),
        F.when(has_rank, F.rank().over(rank_window) - 1).alias("below"),
        F.when(has_rank, F.count("*").over(rank_window)).alias("through"),
        F.count("*").over(option_window).alias("size"),
        F.count("rank").over(option_window).alias("ranked"),
    )


def _matching_values_bitmask() -> Column:
    def prefix_mask(count_column: str) -> Column:
        num_bits = f"int(greatest({count_column} - {VALUES_PER_BLOCK} * block, 0))"
        return F.expr(
            f"if({num_bits} >= {VALUES_PER_BLOCK}, -1L, ~shiftleft(-1L, {num_bits}))"
        )

    relation = F.col("def_rel")
    operand_mask = F.coalesce("named", F.lit(0))
    return (
        F.when(relation.isin("EQ", "IN"), operand_mask)
        .when(
            relation.isin("NE", "NOT IN"), prefix_mask("size").bitwiseXOR(operand_mask)
        )
        .when(
            relation == "GT", prefix_mask("ranked").bitwiseXOR(prefix_mask("through"))
        )
        .when(relation == "GE", prefix_mask("ranked").bitwiseXOR(prefix_mask("below")))
        .when(relation == "LT", prefix_mask("below"))
        .when(relation == "LE", prefix_mask("through"))
    )
