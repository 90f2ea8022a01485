"""Find the rule and value rows that squashing would silently drop, duplicate or corrupt."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefold.functions.text import quoted
from rulefold.operators.relational import (
    join_null_safe,
    join_totals,
    never_broadcast,
    repartition_by_row_count,
    union_all,
)
from rulefold.operators.rule_lines import RuleTables
from rulefold.operators.skew import find_skewed_keys
from rulefold.session import materialize


def find_invalid_rows(tables: RuleTables) -> dict[str, DataFrame]:
    """Return invalid rows by table name, with their failed checks in a ``problems`` array.

    ``null_key``, ``null_seq`` and ``fractional_seq`` apply to all rows. ``repeated_line`` applies
    to rule rows, and ``repeated_value`` and ``orphan_value`` apply to value rows.
    """
    key = tables.instance_key
    skewed_keys = find_skewed_keys(list(tables.by_name.values()), key)
    if skewed_keys is None:
        return _validate_by_instance(tables.counted)
    non_skewed_tables = tables.counted.subset(
        lambda rows: join_null_safe(rows, skewed_keys, key, "left_anti")
    )
    skewed_tables = tables.subset(
        lambda rows: join_null_safe(rows, skewed_keys, key, "left_semi")
    )
    results = _validate_by_instance(non_skewed_tables), _validate_with_joins(
        skewed_tables
    )
    return {
        name: union_all(result[name] for result in results) for name in tables.by_name
    }


def _validate_by_instance(tables: RuleTables) -> dict[str, DataFrame]:
    """Validate both tables in a single shuffle by partitioning their rows on the instance key."""
    line_key = tables.line_key

    def pack_non_key_columns(name: str, rows: DataFrame) -> DataFrame:
        payload = F.struct(*[quoted(c) for c in rows.columns if c not in line_key])
        return rows.select(*line_key, payload.alias(name))

    rows = union_all(
        pack_non_key_columns(name, rows) for name, rows in tables.by_name.items()
    )
    values_table = tables.kind.values_table
    segment_value = (
        F.lit("") if tables.values is None else F.col(values_table)["segment_value"]
    )
    duplicate_window = Window.partitionBy(*line_key, "_is_value", "_listed")
    annotated = (
        repartition_by_row_count(rows, tables.instance_key, tables.row_count)
        .withColumn(
            "row_ord", F.coalesce(*[F.col(name)["row_ord"] for name in tables.by_name])
        )
        .withColumns(
            {"_is_value": F.isnull(tables.kind.rules_table), "_listed": segment_value}
        )
        .withColumn("_first_copy", F.min("row_ord").over(duplicate_window))
        .withColumn(
            "_has_line",
            F.bool_or(~F.col("_is_value")).over(Window.partitionBy(*line_key)),
        )
    )
    checks = _build_row_checks(tables, F.col("_is_value"), F.col("_has_line"))
    invalid_rows = materialize(_filter_failed_rows(annotated, checks, rows.columns))
    return {
        name: invalid_rows.where(F.col(name).isNotNull())
        .select(*line_key, f"{name}.*", "problems")
        .select(*map(quoted, rows.columns), "problems")
        for name, rows in tables.by_name.items()
    }


def _validate_with_joins(tables: RuleTables) -> dict[str, DataFrame]:
    """Validate instances of any size using joins, at the cost of several shuffles."""
    line_key = tables.line_key
    rules = _with_first_occurrence(tables.rules, line_key)
    checks = _build_row_checks(tables, F.lit(False), F.lit(True))
    invalid_by_table = {
        tables.kind.rules_table: _filter_failed_rows(
            rules, checks, tables.rules.columns
        )
    }
    if tables.values is not None:
        lines = tables.rules.select(
            *line_key, F.lit(True).alias("_has_line")
        ).distinct()
        values = _with_first_occurrence(tables.values, [*line_key, "segment_value"])
        values = join_null_safe(values, never_broadcast(lines), line_key, "left")
        checks = _build_row_checks(tables, F.lit(True), F.isnotnull("_has_line"))
        invalid_by_table[tables.kind.values_table] = _filter_failed_rows(
            values, checks, tables.values.columns
        )
    return invalid_by_table


def _build_row_checks(
    tables: RuleTables, is_value: Column, has_line: Column
) -> dict[str, Column]:
    is_duplicate = F.col("row_ord") > F.col("_first_copy")
    return {
        "null_key": F.expr(" OR ".join(f"{c} IS NULL" for c in tables.kind.key)),
        "null_seq": F.col("seq").isNull(),
        "fractional_seq": F.col("seq") != F.rint("seq"),
        "repeated_line": is_duplicate & ~is_value,
        "repeated_value": is_duplicate & is_value,
        "orphan_value": ~has_line,
    }


def _with_first_occurrence(rows: DataFrame, key: list[str]) -> DataFrame:
    """Add ``_first_copy``: the lowest ``row_ord`` of a duplicate key, or null for a unique key."""
    key_stats = rows.groupBy(*key).agg(
        F.min("row_ord").alias("_first_copy"), F.count("*").alias("n")
    )
    return join_totals(rows, key_stats.where("n > 1").drop("n"), key, "left")


def _filter_failed_rows(
    rows: DataFrame, checks: dict[str, Column], columns: list[str]
) -> DataFrame:
    failed_checks = F.concat_ws(
        ",", *[F.when(failed, name) for name, failed in checks.items()]
    )
    return rows.where(failed_checks != "").select(
        *columns, F.split(failed_checks, ",").alias("problems")
    )
