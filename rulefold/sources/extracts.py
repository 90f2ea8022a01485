"""Load bulk rule and value extracts from multiple CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefold.functions.encodings import UTF_8
from rulefold.functions.text import decimal_value, empty_to_null, whole_part
from rulefold.model import RULE_HEADERS, RULE_KINDS, RuleKind
from rulefold.operators.rule_lines import RuleTables
from rulefold.session import materialize
from rulefold.sources.csv_files import (
    CsvFiles,
    header_status,
    has_unique_required_names,
    record_error_reason,
    usable,
)

FILE_KINDS = [
    name for kind in RULE_KINDS for name in (kind.rules_table, kind.values_table)
]

_NUMBER_COLUMNS = {"rule_no": whole_part, "seq": decimal_value}
_RECORDS_PER_STRETCH = 1 << 16
_FILES_PER_SHELF = 1 << 12


def find_extracts(
    spark: SparkSession, path_glob: str, encoding: str = UTF_8
) -> CsvFiles:
    """Read and classify the extract files that match ``path_glob``."""
    return classify_extracts(CsvFiles.from_wildcard(spark, path_glob, encoding))


def classify_extracts(files: CsvFiles) -> CsvFiles:
    """Add ``file_kind``, derived from a file name such as ``pull7_air_values_2.csv``."""
    file_kind = F.regexp_substr(F.lower("file_name"), F.lit("|".join(FILE_KINDS)))
    return files.with_columns(file_kind=file_kind)


def validate_extracts(extracts: CsvFiles) -> CsvFiles:
    """Add ``status``. A valid header has no duplicates and all columns required for its kind."""
    required = required_headers(F.col("file_kind"))
    status = header_status(has_unique_required_names("header", required))
    return extracts.with_columns(
        status=F.when(required.isNull(), "unknown_kind").otherwise(status)
    )


def parse_extracts(validated_files: CsvFiles) -> DataFrame:
    """Parse the usable files once and materialize all their records.

    Valid records have typed rule columns. Malformed records have raw ``cells`` and a ``reason``.
    """
    columns = list(RULE_HEADERS)
    positions = F.expr(
        f"transform({_header_array_sql(columns)}, h -> int(array_position(header, h)))"
    )
    raw_cells = F.when(F.col("surplus") != 0, F.col("cells"))
    metadata_columns = ["file_kind", "file_id", "file_name", "record_no"]
    return materialize(
        usable(validated_files)
        .with_columns(positions=positions)
        .records()
        .withColumns({"reason": record_error_reason(), "raw": raw_cells})
        .withColumn(
            "cells",
            F.expr("transform(positions, position -> get(cells, position - 1))"),
        )
        .select(
            *metadata_columns,
            *cast_rule_cells(columns),
            "reason",
            F.col("raw").alias("cells"),
        )
    )


def combine_extracts(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records with ``row_ord``, a 0-based row number per ``file_kind``.

    To avoid sorting the records, each file chunk is aggregated into one summary row. The summaries
    give the number of valid records before each chunk and the malformed records to skip within it.
    """
    chunk_keys = ["file_kind", "file_id", "stretch"]
    parsed_df = parsed_df.withColumn(
        "stretch", F.expr(f"record_no div {_RECORDS_PER_STRETCH}")
    )
    chunks_df = parsed_df.groupBy(*chunk_keys).agg(
        F.min("record_no").alias("first_record"),
        F.expr("count_if(reason IS NULL) AS sound"),
        F.expr("collect_list(record_no) FILTER (WHERE reason IS NOT NULL) AS ragged"),
    )
    chunks_df = chunks_df.withColumn("shelf", F.expr(f"file_id div {_FILES_PER_SHELF}"))

    def count_preceding_valid(partition_by: list[str], *order_by: str) -> Column:
        return F.sum("sound").over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        ) - F.col("sound")

    file_group_keys = ["file_kind", "shelf"]
    file_groups_df = chunks_df.groupBy(*file_group_keys).agg(
        F.sum("sound").alias("sound")
    )
    file_groups_df = file_groups_df.select(
        *file_group_keys, count_preceding_valid(["file_kind"], "shelf").alias("before")
    )
    offset = (
        F.col("before")
        + count_preceding_valid(file_group_keys, "file_id", "stretch")
        - F.col("first_record")
    )
    offsets_df = chunks_df.join(file_groups_df, file_group_keys).select(
        *chunk_keys, "ragged", offset.alias("shift")
    )
    row_ord_sql = "record_no + shift - size(filter(ragged, other -> other < record_no)) AS row_ord"
    return (
        parsed_df.where("reason IS NULL")
        .join(materialize(offsets_df), chunk_keys)
        .selectExpr("file_kind", row_ord_sql, "file_id", "record_no", *RULE_HEADERS)
    )


def to_rule_tables(combined_df: DataFrame, kind: RuleKind) -> RuleTables:
    """Select the rules and values tables for ``kind`` from the output of ``combine_extracts``."""

    def select_table(name: str, columns: list[str]) -> DataFrame:
        df = combined_df.where(F.col("file_kind") == name)
        return df.select(
            "row_ord", "file_id", "record_no", *columns, "branch_plant", "date_updated"
        )

    rules_df = select_table(kind.rules_table, [*kind.rule_columns, "description"])
    return RuleTables(
        kind, rules_df, select_table(kind.values_table, kind.value_columns)
    )


def required_headers(table_name: Column) -> Column:
    """Return the required headers for a table such as ``air_rules``, or null if it is unknown."""
    map_entries = []
    for kind in RULE_KINDS:
        columns_by_table = {
            kind.rules_table: kind.rule_columns,
            kind.values_table: kind.value_columns,
        }
        map_entries += [
            f"'{name}', {_header_array_sql(columns)}"
            for name, columns in columns_by_table.items()
        ]
    return F.try_element_at(F.expr(f"map({', '.join(map_entries)})"), table_name)


def cast_rule_cells(columns: list[str]) -> list[Column]:
    """Extract typed rule columns from ``cells``, an array of strings in ``RULE_HEADERS`` order.

    Empty cells, and numbers that are not plain decimals, become null.
    """
    column_order = list(RULE_HEADERS)
    return [
        _NUMBER_COLUMNS.get(name, empty_to_null)(
            F.expr(f"cells[{column_order.index(name)}]")
        ).alias(name)
        for name in columns
    ]


def _header_array_sql(columns: list[str]) -> str:
    return "array(" + ", ".join(f"'{RULE_HEADERS[c]}'" for c in columns) + ")"
