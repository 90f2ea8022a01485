"""Read family workbooks: spreadsheets with a Rules and a Values sheet, delivered in bulk.

A *delivery* is a row of ``delivery_id`` (arrival order), ``folder`` (``AIR`` or ``CSER``),
``file_name``, ``modified_at`` and ``file_bytes``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rulefold.model import RULE_HEADERS, RULE_KINDS, RULES_SHEET, VALUES_SHEET, RuleKind
from rulefold.operators.relational import (
    fits_broadcast,
    with_group_aggregates,
    filter_to_time_range,
)
from rulefold.operators.rule_lines import RuleTables
from rulefold.session import materialize
from rulefold.sources.extracts import required_headers, cast_rule_cells
from rulefold.sources.listing import HIDDEN_NAME, list_files, read_files
from rulefold.sources.xlsx import DECODED_SCHEMA, decode_workbooks

EXTENSION = ".xlsx"
# Key columns that uniquely identify a delivery.
DELIVERY = ["delivery_id", "folder", "file_name"]

_IDS_PER_SECOND = 1 << 29


def find_deliveries(
    spark: SparkSession, path_glob: str, kind: RuleKind | None = None
) -> DataFrame:
    """Load matching files as deliveries of ``kind``, inferred from the folder name by default.

    The ID combines the modification time in seconds with a hash of the path, length and timestamp,
    so it is stable across runs until the file changes. Spark skips empty and hidden files; they
    are included here (hidden files with null bytes) so that they get a rejection reason.
    """
    files = read_files(spark, path_glob, list_files(spark, path_glob))
    version_hash = F.pmod(
        F.xxhash64("path", "length", "modified_at"), F.lit(_IDS_PER_SECOND)
    )
    path_parts = F.split("path", "/")
    return files.select(
        (F.unix_seconds("modified_at") * _IDS_PER_SECOND + version_hash).alias(
            "delivery_id"
        ),
        (F.element_at(path_parts, -2) if kind is None else F.lit(kind.name)).alias(
            "folder"
        ),
        F.element_at(path_parts, -1).alias("file_name"),
        "modified_at",
        F.col("content").alias("file_bytes"),
    )


def content_digest() -> Column:
    return F.xxhash64("file_bytes").alias("content_digest")


def workbook_name_column() -> Column:
    """Return the delivery's file name without the extension."""
    return F.left("file_name", F.length("file_name") - len(EXTENSION)).alias("workbook")


@dataclass(frozen=True)
class Workbooks:
    """Decoded deliveries.

    Attributes:
        inventory: One row per delivery. ``status`` is ``new`` for the first usable delivery of a
            file name and ``repeat`` for later ones. Rejection reasons are ``not_matched`` (wrong
            extension), ``unknown_kind``, ``hidden_name``, ``unreadable``, ``missing_sheet`` and
            ``bad_header``. ``last_usable`` is the ID of the latest usable delivery of that name.
        decoded: The data rows of all sheets, with cell values as an array of strings.
    """

    inventory: DataFrame
    decoded: DataFrame

    @classmethod
    def read(cls, deliveries: DataFrame, only: DataFrame | None = None) -> Workbooks:
        """Decode each delivery once. Invalid files get a status instead of failing the job.

        ``only`` is a materialized table with the ``DELIVERY`` key and ``modified_at`` of the
        deliveries to include. File contents are never shuffled for this join: if ``only`` is too
        large to broadcast, all files in its time range are decoded in the scan stage, and it is
        joined to their summaries instead.
        """
        if only is not None:
            deliveries = filter_to_time_range(deliveries, only, "modified_at")
            only = only.select(*DELIVERY)
            if fits_broadcast(only):
                deliveries = deliveries.join(F.broadcast(only), DELIVERY, "left_semi")
        decode = partial(
            decode_workbooks,
            sheets=[RULES_SHEET, VALUES_SHEET],
            headers=[*RULE_HEADERS.values()],
        )
        content = F.when(F.col("file_name").endswith(EXTENSION), F.col("file_bytes"))
        digest = F.when(F.col("file_bytes").isNotNull(), content_digest()).alias(
            "content_digest"
        )
        files = deliveries.select(*DELIVERY, digest, content.alias("content"))
        decoded = materialize(
            files.mapInArrow(decode, from_arrow_schema(DECODED_SCHEMA))
        )
        summaries = decoded.where("sheet IS NULL")
        if only is not None:
            summaries = summaries.join(only, DELIVERY, "left_semi")
        return cls(materialize(_build_inventory(summaries)), decoded)

    @property
    def usable(self) -> DataFrame:
        return self.inventory.where(F.col("status").isin("new", "repeat"))

    @property
    def first_deliveries(self) -> DataFrame:
        return self.inventory.where(F.col("status") == "new")

    @property
    def last_deliveries(self) -> DataFrame:
        return self.inventory.where(F.col("delivery_id") == F.col("last_usable"))

    @property
    def rejected(self) -> DataFrame:
        unusable = self.inventory.where(~F.col("status").isin("new", "repeat"))
        return unusable.selectExpr(*DELIVERY, "status AS reason")

    def tables(self, kind: RuleKind, selected: DataFrame) -> RuleTables:
        """Build typed tables for ``selected`` usable deliveries. ``row_ord`` is the sheet row."""
        df = self.decoded.where(F.col("folder") == kind.name)
        df = df.join(selected, DELIVERY, "left_semi")
        lineage = [
            "delivery_id",
            workbook_name_column(),
            F.col("sheet_row").alias("row_ord"),
        ]

        def select_sheet(sheet: str, columns: list[str]) -> DataFrame:
            return df.where(F.col("sheet") == sheet).select(
                *lineage, *cast_rule_cells(columns)
            )

        rules = select_sheet(RULES_SHEET, kind.rule_columns)
        values = select_sheet(VALUES_SHEET, kind.value_columns)
        # The XLSX format limits a sheet to 1,048,576 rows.
        return RuleTables(
            kind, rules, values, ("delivery_id", "workbook"), small_scopes=True
        )


def _build_inventory(summaries: DataFrame) -> DataFrame:
    rules, values = (F.col("sheets")[sheet] for sheet in (RULES_SHEET, VALUES_SHEET))

    def has_valid_header(sheet: Column, suffix: str) -> Column:
        required = required_headers(F.concat(F.lower("folder"), F.lit(suffix)))
        present = F.filter(
            sheet["header"], lambda name: F.array_contains(required, name)
        )
        return F.sort_array(present) == F.sort_array(required)

    rejection_reason = (
        F.when(~F.col("file_name").endswith(EXTENSION), "not_matched")
        .when(~F.col("folder").isin([kind.name for kind in RULE_KINDS]), "unknown_kind")
        .when(F.col("content_digest").isNull(), HIDDEN_NAME)
        .when(F.col("sheets").isNull(), "unreadable")
        .when(rules.isNull() | values.isNull(), "missing_sheet")
        .when(~has_valid_header(rules, "_rules"), "bad_header")
        .when(
            (values["data_rows"] > 0) & ~has_valid_header(values, "_values"),
            "bad_header",
        )
    )
    return with_group_aggregates(
        summaries.withColumn("problem", rejection_reason),
        ["folder", "file_name"],
        F.expr("min(delivery_id) FILTER (WHERE problem IS NULL) AS first_usable"),
        F.expr("max(delivery_id) FILTER (WHERE problem IS NULL) AS last_usable"),
    ).selectExpr(
        *DELIVERY,
        "content_digest",
        "coalesce(problem, if(delivery_id = first_usable, 'new', 'repeat')) AS status",
        f"if(problem IS NULL, sheets['{RULES_SHEET}'].data_rows, NULL) AS rule_rows",
        f"if(problem IS NULL, sheets['{VALUES_SHEET}'].data_rows, NULL) AS value_rows",
        "last_usable",
    )
