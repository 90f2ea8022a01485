"""Helpers for building test input and comparing results."""

import csv
import io
import zipfile
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rulefold import RuleKind, RuleTables

_COLUMN_TYPES = {
    "seq": pa.float64(),
    "file_bytes": pa.binary(),
    **dict.fromkeys(["pulled_at", "modified_at"], pa.timestamp("us", "UTC")),
    **dict.fromkeys(
        ["row_ord", "rule_no", "entry_id", "delivery_id", "file_id"], pa.int64()
    ),
}


def make_arrow_table(rows: list[dict], columns: list[str]) -> pa.Table:
    """Build a typed Arrow table. Missing values are null; ``row_ord`` defaults to the row index."""
    rows = [{"row_ord": position, **row} for position, row in enumerate(rows)]
    return pa.Table.from_pylist(
        rows, pa.schema((c, _COLUMN_TYPES.get(c, pa.string())) for c in columns)
    )


def make_df(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    names = columns.split()
    return spark.createDataFrame(
        make_arrow_table([dict(zip(names, row)) for row in rows], names)
    )


def make_rule_tables(
    spark: SparkSession, kind: RuleKind, rules: list, values: list
) -> RuleTables:
    def to_df(rows: list[dict], columns: list[str]) -> DataFrame:
        return spark.createDataFrame(
            make_arrow_table(rows, ["row_ord", *columns, "pulled_at"])
        )

    return RuleTables(
        kind, to_df(rules, kind.rule_columns), to_df(values, kind.value_columns)
    )


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table, sorting by its first column to restore input order."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*(columns or ["*"])).collect())


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine decimal places."""
    actual_counts = Counter(map(_normalize_row, actual))
    expected_counts = Counter(map(_normalize_row, expected))
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if unexpected or missing:
        raise AssertionError(
            f"{len(actual)} rows instead of {len(expected)}\n"
            f"{unexpected.total()} unexpected, such as {sorted(unexpected, key=repr)[:2]}\n"
            f"{missing.total()} missing, such as {sorted(missing, key=repr)[:2]}"
        )


def _normalize_row(row: dict) -> tuple:
    def normalize_value(value):
        if isinstance(value, float):
            return f"{value + 0.0:.9f}"
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return tuple((name, normalize_value(row[name])) for name in sorted(row))


def to_csv_text(records: list[list], line_terminator: str = "\r\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook_bytes(
    sheets: dict[str, list[list] | str], shared: bool = True
) -> bytes:
    """Build an XLSX workbook from sheets given as rows of cells or as raw row XML."""
    shared_strings: dict[str, int] = {}

    def render_text(value: str) -> str:
        return f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if shared:
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is>{render_text(value)}</is></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = "".join(
            render_cell(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NAMESPACE}/{kind}" Target="{path}"/>'
            for i, (kind, path) in enumerate(targets)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{entries}</Relationships>'

    parts = {}
    for i, rows in enumerate(sheets.values()):
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(render_row(n, r) for n, r in enumerate(rows, 1))
        )
        parts[f"xl/s{i}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    parts |= {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            *[("worksheet", f"s{i}.xml") for i in range(len(sheets))],
            ("sharedStrings", "/xl/sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": (
            f"<sst {_SPREADSHEET_XMLNS}>"
            + "".join(f"<si>{render_text(s)}</si>" for s in shared_strings)
            + "</sst>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()
