"""Read item exports from raw CSV files: one folder per comparison, with one file per source."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.functions.encodings import UTF_8
from rulefold.functions.text import (
    INTEGER_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    header_code,
    header_field,
)
from rulefold.model import ITEM_SOURCES, MACP, MASTER, OBSOLETE, SAR100
from rulefold.operators.items import ItemSources, ItemTable
from rulefold.session import materialize
from rulefold.sources.csv_files import (
    CsvFiles,
    header_status,
    has_unique_required_names,
    usable,
)

# Fields required in every export.
ITEM_NUMBER = "Item Number"
STOCKING_TYPE = "Stocking Type Code"


class ParsedExports(CsvFiles):
    """Validated exports whose ``stored_records`` already include source file metadata."""

    def where(self, condition: Column) -> CsvFiles:
        return ParsedExports(
            self.files.where(condition), self.stored_records.where(condition)
        )

    def records(self) -> DataFrame:
        return self.stored_records


@dataclass(frozen=True, kw_only=True)
class _SingleTableSources(ItemSources):
    """Item sources backed by a single table, avoiding a union that would scan it per source."""

    stacked: DataFrame

    def all_records(self) -> DataFrame:
        return self.stacked.where(F.col("source_name").isin(*self.records))


def find_exports(spark: SparkSession, folders: str, encoding: str = UTF_8) -> CsvFiles:
    """Find CSV exports under the ``folders`` glob, naming each folder by its matched path."""
    return classify_exports(
        CsvFiles.from_wildcard(spark, f"{folders.rstrip('/')}/*.csv", encoding)
    )


def classify_exports(files: CsvFiles) -> CsvFiles:
    """Derive ``source_name`` from the file name prefix and drop files that match no source."""
    source = F.regexp_substr(
        F.lower("file_name"), F.lit(rf"\A({'|'.join(ITEM_SOURCES)})")
    )
    return files.with_columns(source_name=source).where(
        F.col("source_name").isNotNull()
    )


def validate_exports(exports: CsvFiles) -> CsvFiles:
    """Add ``fields`` and ``status``. Usable exports have no empty, duplicate or missing headers."""
    field_names = F.transform("header", header_field)
    has_required = has_unique_required_names(
        "fields", F.lit([ITEM_NUMBER, STOCKING_TYPE])
    )
    return exports.with_columns(
        fields=F.when(F.col("source_name") == MASTER, field_names).otherwise(
            F.col("header")
        ),
        status=header_status(has_required & ~F.array_contains("fields", "")),
    )


def unpivot_exports(validated: CsvFiles) -> DataFrame:
    """Unpivot the well-formed records of usable exports to one row per cell, keeping raw text."""
    return (
        usable(validated)
        .sound_records()
        .withColumn("item_number", _cell(ITEM_NUMBER))
        .select(
            "folder",
            "source_name",
            "record_no",
            "item_number",
            F.inline(F.arrays_zip("fields", "cells")).alias("field", "cell_value"),
        )
    )


def summarize_export_folders(validated: CsvFiles) -> DataFrame:
    """Return each folder's source headers and a ``complete`` flag (one usable file per source)."""
    source = F.col("source_name")
    headers = [
        F.max(F.when(source == name, F.col("header"))).alias(name)
        for name in ITEM_SOURCES
    ]
    is_complete = F.bool_and(F.col("status") == "usable")
    for name in ITEM_SOURCES:
        is_complete &= F.count_if(source == name) == 1
    return validated.files.groupBy("folder").agg(
        *headers, is_complete.alias("complete")
    )


def parse_exports(validated: CsvFiles) -> tuple[ParsedExports, DataFrame]:
    """Materialize the headers and the records of usable exports so each is parsed only once.

    Returns the parsed exports and the materialized ``summarize_export_folders`` result. For
    incomplete folders, only records with a mismatched field count are kept.
    """
    metadata_columns = ["file_id", "folder", "source_name", "status"]
    headers = materialize(validated.files.select(*metadata_columns, "header"))
    folders = materialize(summarize_export_folders(CsvFiles(headers)))
    files = usable(validated).files.join(
        folders.select("folder", "complete"), "folder", "left"
    )
    records = materialize(
        replace(validated, files=files)
        .records()
        .where("complete OR NOT surplus <=> 0")
        .select(
            *metadata_columns,
            "record_no",
            "surplus",
            _cell(ITEM_NUMBER).alias("item_number"),
            (_cell(STOCKING_TYPE) == OBSOLETE).alias("obsolete"),
            "cells",
        )
    )
    return ParsedExports(headers, records), folders


def build_export_sources(parsed: ParsedExports, folders: DataFrame) -> ItemSources:
    """Build one comparison per complete folder in the materialized ``folders`` summary."""
    complete_folders = folders.where("complete")
    records = parsed.sound_records().selectExpr(
        "source_name",
        "folder",
        "record_no AS row_ord",
        "item_number",
        "obsolete",
        "cells",
    )
    fields = (
        complete_folders.withColumn("codes", F.transform(MASTER, header_code))
        .withColumn(MASTER, F.transform(MASTER, header_field))
        .withColumn("field", F.explode(F.array_distinct(F.concat(*ITEM_SOURCES))))
        .select(
            "folder",
            "field",
            F.get("codes", _field_index(MASTER, F.col("field"))).alias("code"),
            *[
                _field_index(name, F.col("field")).alias(f"{name}_at")
                for name in ITEM_SOURCES
            ],
        )
    )
    by_source = {
        name: records.where(F.col("source_name") == name).drop("source_name")
        for name in ITEM_SOURCES
    }
    return _SingleTableSources(
        by_source, fields, ("folder",), ITEM_NUMBER, stacked=records
    )


def build_export_table(validated: CsvFiles, folder: str, source: str) -> ItemTable:
    """Convert one export to a wide table for operators that take an ``ItemTable``."""
    export = usable(validated).where(
        (F.col("folder") == folder) & (F.col("source_name") == source)
    )
    headers = export.files.select("fields", F.transform("header", header_code)).take(2)
    if len(headers) != 1:
        raise ValueError(
            f"folder {folder} does not have exactly one usable {source} export"
        )
    fields, codes = headers[0]
    rename_map = {ITEM_NUMBER: "item_number", STOCKING_TYPE: "stocking_type_code"}
    names = [rename_map.get(field, field) for field in fields]
    cells = [F.col("cells")[i].alias(name) for i, name in enumerate(names)]
    df = export.sound_records().select(F.col("record_no").alias("row_ord"), *cells)
    return ItemTable(source, df, dict(zip(names, codes)) if source == MASTER else {})


def build_field_dictionary(validated: CsvFiles) -> DataFrame:
    """List each Master header's field, code and validation error, and which sources share it."""
    field = F.col("field")
    name_count = F.size(F.filter("fields", lambda other: other == field))
    return (
        summarize_export_folders(validated)
        .withColumn("fields", F.transform(MASTER, header_field))
        .select("*", F.posexplode(MASTER).alias("column_no", "header"))
        .withColumn("field", header_field(F.col("header")))
        .select(
            "folder",
            F.col("column_no").cast("bigint"),
            "header",
            "field",
            header_code(F.col("header")).alias("code"),
            F.when(field == "", "empty_name")
            .when(name_count > 1, "repeated_name")
            .alias("problem"),
            *[
                F.array_contains(s, field).eqNullSafe(True).alias(f"in_{s}")
                for s in (MACP, SAR100)
            ],
        )
    )


def infer_column_types(validated: CsvFiles) -> DataFrame:
    """Infer each column's type and count cells that would lose leading zeros in a numeric cast."""
    column_key = ["folder", "source_name", "field"]
    cell = F.col("cell_value")
    counts = (
        unpivot_exports(validated)
        .groupBy(*column_key)
        .agg(
            F.count_if(cell != "").alias("filled_cells"),
            F.count_if(cell == "").alias("empty_cells"),
            F.count_if(cell.rlike(r"\A0[0-9]")).alias("leading_zero_cells"),
            F.count_if(cell.rlike(INTEGER_PATTERN)).alias("integers"),
            F.count_if(cell.rlike(PLAIN_DECIMAL_PATTERN)).alias("decimals"),
        )
    )
    non_empty_count = F.col("filled_cells")
    inferred_type = (
        F.when(F.col("field") == ITEM_NUMBER, "text")
        .when(non_empty_count == 0, "empty")
        .when(non_empty_count == F.col("integers"), "integer")
        .when(non_empty_count == F.col("decimals"), "decimal")
        .otherwise("text")
    )
    return (
        usable(validated)
        .files.select("folder", "source_name", F.explode("fields").alias("field"))
        .join(counts, column_key, "left")
        .fillna(0)
        .withColumn("inferred_type", inferred_type)
        .select(
            *column_key,
            "inferred_type",
            "filled_cells",
            "empty_cells",
            "leading_zero_cells",
        )
    )


def _field_index(fields: str, field: Column | str) -> Column:
    return F.nullif(F.array_position(fields, field), F.lit(0)).cast("int") - 1


def _cell(field: str) -> Column:
    return F.get("cells", _field_index("fields", field))
