"""Decode XLSX workbooks into rows of text cells, the only step with no built-in Spark function.

Decoding runs in the executors' Python workers and streams each sheet. Validation, type casting
and all row transformations are left to Spark.
"""

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHEET_SUMMARY_TYPE = pa.struct(
    {"header": pa.list_(pa.string()), "data_rows": pa.int64()}
)
DECODED_SCHEMA = pa.schema(
    {
        "delivery_id": pa.int64(),
        "folder": pa.string(),
        "file_name": pa.string(),
        "content_digest": pa.int64(),
        "sheet": pa.string(),
        "sheet_row": pa.int64(),
        "cells": pa.list_(pa.string()),
        "sheets": pa.map_(pa.string(), _SHEET_SUMMARY_TYPE),
    }
)

_ROWS_PER_BATCH = 10_000
_ESCAPED_CONTROL_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_workbooks(
    batches: Iterable[pa.RecordBatch], sheets: Sequence[str], headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Decode batches of workbook files into ``DECODED_SCHEMA`` rows.

    Each input row has the first four columns of ``DECODED_SCHEMA`` followed by the file's bytes.
    Each data row in the requested ``sheets`` yields one row with its ``cells`` aligned to
    ``headers``. Each file ends with a summary row with a null ``sheet``, whose ``sheets`` column
    describes the sheets found. That column is null if the file is corrupt, which invalidates any
    rows already emitted for the file.
    """
    rows = (
        (*meta, *row)
        for batch in batches
        for *meta, content in zip(
            *(c.to_pylist() for c in batch.columns[:-1]), batch.columns[-1]
        )
        for row in _iter_workbook_rows(content.as_py(), sheets, headers)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=DECODED_SCHEMA)


def _iter_workbook_rows(
    content: bytes | None, sheets: Sequence[str], headers: Sequence[str]
) -> Iterator[tuple]:
    summaries = {}
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as package:
            parts, strings = _open_workbook(package)
            for sheet in filter(parts.__contains__, sheets):
                summary = summaries[sheet] = {"header": [], "data_rows": 0}
                columns = {}
                for row_number, cells in _iter_sheet_rows(
                    package, parts[sheet], strings
                ):
                    if row_number == 1:
                        summary["header"] = list(cells.values())
                        columns = {header: column for column, header in cells.items()}
                    else:
                        summary["data_rows"] += 1
                        yield sheet, row_number, [
                            cells.get(columns.get(h)) for h in headers
                        ], None
    except _CORRUPT_FILE_ERRORS:
        summaries = None
    yield None, None, None, summaries


def _open_workbook(package: zipfile.ZipFile) -> tuple[dict[str, str], list[str]]:
    """Return a mapping of sheet names to part paths, and the shared strings table."""
    workbook_part = _read_relationships(package, "")["officeDocument"]
    parts = _read_relationships(package, workbook_part)
    sheets = {
        sheet.get("name"): parts[rel_id]
        for sheet in ElementTree.fromstring(package.read(workbook_part)).iterfind(
            "{*}sheets/{*}sheet"
        )
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
    }
    if "sharedStrings" not in parts:
        return sheets, []
    return sheets, [
        _extract_text(entry)
        for entry in _iter_elements(package, parts["sharedStrings"], "si")
    ]


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both ID and last type URI segment."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    parts = {}
    for rel in rels:
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = path
    return parts


def _iter_sheet_rows(
    package: zipfile.ZipFile, part: str, strings: list[str]
) -> Iterator[tuple]:
    """Yield each row's number and non-empty cells by column. Rows and cells may omit addresses."""
    row_number = 0
    for row in _iter_elements(package, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        cells, column = {}, -1
        for cell in row:
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            if text := _read_cell_text(cell, strings):
                cells[column] = text
        if cells:
            yield row_number, cells


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    suffix = "}" + tag
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _read_cell_text(cell: ElementTree.Element, strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}v") and child.text:
            return strings[int(child.text)] if cell.get("t") == "s" else child.text
        if child.tag.endswith("}is"):
            return _extract_text(child)
    return None


def _extract_text(element: ElementTree.Element) -> str:
    """Extract the string from a plain or rich text element, excluding phonetic hints."""
    text_nodes = element.findall("{*}t") + element.findall("{*}r/{*}t")
    text = "".join(node.text or "" for node in text_nodes)
    return _ESCAPED_CONTROL_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(address: str) -> int:
    """Return the zero-based column index of a cell address: 0 for ``A7``, 26 for ``AA7``."""
    letters = address.rstrip("0123456789")
    if len(letters) > 3:
        raise ValueError(f"no sheet has a cell {address}")
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1
