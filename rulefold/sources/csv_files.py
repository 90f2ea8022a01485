"""Read CSV files with differing headers, preserving record numbers and raw cell values.

Spark's CSV source applies one schema to all files, cannot distinguish missing cells from empty
ones and cannot split files in multiline mode. This reader represents each record as an array of
strings instead. Byte order marks and empty lines are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.functions.csv_text import first_record, split_cells, split_records
from rulefold.functions.encodings import UTF_8, decoded, strip_bom
from rulefold.operators.ordering import with_ordinal
from rulefold.session import materialize
from rulefold.sources.csv_blocks import parse_csv_records
from rulefold.sources.listing import HIDDEN_NAME, list_files

INVALID_BYTES = "invalid_bytes"
UNCLOSED_QUOTE = "unclosed_quote"


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files.

    Attributes:
        files: One row per file with ``file_id``, ``header`` (null for an empty file), ``defect``
            (the reason the file is unreadable, if any) and any other file metadata.
        stored_records: Parsed records by ``file_id``, or None if ``files`` holds the file contents.
    """

    files: DataFrame
    stored_records: DataFrame | None = None

    @classmethod
    def from_table(cls, df: DataFrame) -> CsvFiles:
        """Read files from a DataFrame with one ``file_id`` and ``file_text`` per row."""
        contents_df = df.withColumn("file_text", strip_bom(F.col("file_text")))
        csv_files = cls(contents_df).with_columns(
            first=first_record(F.col("file_text")), header=split_cells(F.col("first"))
        )
        error_reason = F.when(
            F.expr("first IS NOT NULL AND header IS NULL"), UNCLOSED_QUOTE
        )
        return cls(csv_files.files.withColumn("defect", error_reason).drop("first"))

    @classmethod
    def from_wildcard(
        cls, spark: SparkSession, path_glob: str, encoding: str = UTF_8
    ) -> CsvFiles:
        """Read matching files with their ``list_files`` metadata. Large files span multiple tasks.

        ``encoding`` must be UTF-8 or a single-byte encoding; UTF-16 must be transcoded first.
        """
        if "\n".encode(encoding) != b"\n":
            raise ValueError(
                f"files in {encoding} cannot be cut into lines; transcode them first"
            )
        listing_df = with_file_ids(list_files(spark, path_glob))
        decoded_line = decoded(F.col("value").cast("binary"), encoding)
        lines_df = spark.read.text(path_glob, lineSep="\n").select(
            _normalize_file_uri(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.coalesce(decoded_line, F.lit("?")).alias("line"),
            decoded_line.isNull().alias("invalid"),
        )
        records_df = materialize(
            parse_csv_records(
                lines_df.join(listing_df.select("path", "file_id"), "path").drop("path")
            )
        )
        headers_df = records_df.where("record_no = 0").drop("invalid")
        headers_df = headers_df.withColumnRenamed("cells", "header")
        invalid_files_df = (
            records_df.where("invalid").select("file_id", "invalid").distinct()
        )
        error_reason = (
            F.when(F.col("hidden"), HIDDEN_NAME)
            .when(F.col("invalid"), INVALID_BYTES)
            .when(F.expr("record_no = 0 AND header IS NULL"), UNCLOSED_QUOTE)
        )
        files_df = listing_df.join(headers_df, "file_id", "left").join(
            invalid_files_df, "file_id", "left"
        )
        files_df = materialize(
            files_df.withColumn("defect", error_reason).drop("record_no", "invalid")
        )
        return cls(files_df, records_df.where("record_no > 0").drop("invalid"))

    def with_columns(self, **columns: Column) -> CsvFiles:
        """Add columns that are evaluated once per file. Each may reference earlier ones."""
        files_df = self.files
        for name, column in columns.items():
            files_df = files_df.withColumn(name, _evaluate_once(column))
        return replace(self, files=files_df)

    def where(self, condition: Column) -> CsvFiles:
        return replace(self, files=self.files.where(condition))

    def records(self) -> DataFrame:
        """Return the data records, each with its file's metadata columns.

        ``record_no`` starts at 1. ``surplus`` is the number of ``cells`` minus the number of header
        columns. ``cells`` and ``surplus`` are null for a record with an unclosed quote.
        """
        files_df = self.files.withColumn("width", F.array_size("header"))
        if self.stored_records is None:
            raw_records = split_records(F.col("file_text"))
            records_df = (
                files_df.select(
                    "*", F.posexplode(raw_records).alias("record_no", "record")
                )
                .where("record_no > 0")
                .withColumn("record_no", F.col("record_no").cast("bigint"))
                .withColumn("cells", _evaluate_once(split_cells(F.col("record"))))
                .drop("file_text", "record")
            )
        else:
            records_df = files_df.join(self.stored_records, "file_id")
        return records_df.withColumn(
            "surplus", F.array_size("cells") - F.col("width")
        ).drop("width")

    def sound_records(self) -> DataFrame:
        """Return valid records, whose cell count matches the header."""
        return self.records().where("surplus = 0")

    def ragged_records(self) -> DataFrame:
        """Return malformed records, each with its ``record_error_reason`` as ``reason``."""
        return (
            self.records()
            .withColumn("reason", record_error_reason())
            .where("reason IS NOT NULL")
        )


def record_error_reason() -> Column:
    """Return ``short_record``, ``long_record`` or ``unclosed_quote``; null for a valid record."""
    cell_count_diff = F.col("surplus")
    length_error = F.when(cell_count_diff < 0, "short_record").when(
        cell_count_diff > 0, "long_record"
    )
    return length_error.when(cell_count_diff.isNull(), UNCLOSED_QUOTE)


def with_file_ids(listing_df: DataFrame) -> DataFrame:
    """Add a 1-based ``file_id`` in natural sort order of the paths (part 2 before part 10)."""
    padded_path = F.regexp_replace("path", "[0-9]+", "0" * 20 + "$0")
    natural_sort_key = F.regexp_replace(padded_path, "0*([0-9]{20})", "$1")
    numbered_df = with_ordinal(listing_df, "file_id", [natural_sort_key, "path"])
    return numbered_df.withColumn("file_id", F.col("file_id") + 1)


def header_status(has_valid_header: Column) -> Column:
    """Return a file's status: its ``defect`` if any, else ``empty``, ``usable`` or ``bad_header``."""
    status = F.when(F.col("header").isNull(), "empty").when(has_valid_header, "usable")
    return F.coalesce("defect", status.otherwise("bad_header"))


def has_unique_required_names(names_column: str, required: Column) -> Column:
    """Check that the array in ``names_column`` has no duplicates and all ``required`` names."""
    is_unique = F.size(F.array_distinct(names_column)) == F.size(names_column)
    return is_unique & (F.size(F.array_except(required, names_column)) == 0)


def usable(validated_files: CsvFiles) -> CsvFiles:
    return validated_files.where(F.col("status") == "usable")


def find_rejects(
    validated_files: CsvFiles, *metadata_columns: str, ragged: DataFrame | None = None
) -> DataFrame:
    """Return unusable files and the malformed records of usable files, each with a ``reason``.

    Pass already materialized malformed records as ``ragged`` to avoid parsing the files again.
    """
    rejected_files_df = validated_files.files.where(F.col("status") != "usable")
    malformed_df = (
        usable(validated_files).ragged_records() if ragged is None else ragged
    )
    return malformed_df.select(
        "file_id", *metadata_columns, "reason", "record_no", "cells"
    ).unionByName(
        rejected_files_df.select(
            "file_id", *metadata_columns, F.col("status").alias("reason")
        ),
        allowMissingColumns=True,
    )


def build_load_audit(validated_files: CsvFiles) -> DataFrame:
    """Return each file's ``status``, column count and counts of valid, short and long records."""
    cell_count_diff = F.col("surplus")
    counts_df = (
        validated_files.records()
        .groupBy("file_id")
        .agg(
            F.count_if(cell_count_diff == 0).alias("sound_records"),
            F.count_if(cell_count_diff < 0).alias("short_records"),
            F.count_if(cell_count_diff > 0).alias("long_records"),
        )
    )
    column_count = F.array_size("header").cast("bigint").alias("column_count")
    files_df = validated_files.files.select("file_id", "status", column_count)
    return files_df.join(counts_df, "file_id", "left").fillna(0)


def _evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into every filter."""
    return F.explode(F.array(expression))


def _normalize_file_uri(uri: Column) -> Column:
    """Normalize a file URI to match ``list_files``: percent-decoded, ``file:/a`` for local files."""
    decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded_uri, r"\A(\w+):///", "$1:/")
