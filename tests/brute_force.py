"""Single-machine, pure-Python reference implementations of the queries over raw files."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import UTC, datetime
from functools import cache
from itertools import product
from xml.etree.ElementTree import fromstring

from rulefold.model import AIR, CSER, RULE_HEADERS, RuleKind
from tests.support import read_stored_rows

KINDS = {"AIR": AIR, "CSER": CSER}
SOURCES = ("master", "macp", "sar100")
ITEM = "Item Number"
STOCKING = "Stocking Type Code"
DECIMAL = r"-?[0-9]+(\.[0-9]+)?"


def select_columns(row: dict, columns) -> dict:
    return {
        c: row.get(c)
        for c in (columns.split() if isinstance(columns, str) else columns)
    }


def squash(kind: RuleKind, rules: list[dict], values: list[dict]) -> list[dict]:
    """Deduplicate rules, returning one entry per distinct ``body`` (a tuple of lines)."""
    instances = defaultdict(lambda: ([], []))
    for side, rows in enumerate((rules, values)):
        for row in rows:
            key = tuple(row[c] for c in kind.key)
            if None not in key:
                instances[key][side].append(row)

    def join_keys_match(a: dict, b: dict) -> bool:
        return select_columns(a, "seq parent_segment") == select_columns(
            b, "seq parent_segment"
        )

    instances_by_body = defaultdict(list)
    for instance_id, key in enumerate(sorted(instances)):
        instance_rules, instance_values = instances[key]
        lines = []
        for rule in instance_rules:
            matched_values = [
                value["segment_value"]
                for value in instance_values
                if join_keys_match(rule, value)
            ]
            lines += [
                rule | {"segment_value": value} for value in matched_values or [None]
            ]
        orphans = [
            v
            for v in instance_values
            if not any(join_keys_match(rule, v) for rule in instance_rules)
        ]
        lines += [select_columns(value, kind.value_columns) for value in orphans]
        body = tuple(
            tuple(select_columns(line, kind.content).values()) for line in lines
        )
        instances_by_body[body].append((instance_id, key))

    def get_sheet_name(key: tuple) -> str | None:
        return (
            "CSER Rules"
            if kind is CSER
            else {"P": "P Rules", "C": "C Rules"}.get(key[2])
        )

    return [
        {
            "body": body,
            "sheet": get_sheet_name(occurrences[0][1]),
            "rule_id": occurrences[0][0],
            "line_count": len(body),
            "first_part": occurrences[0][1][0],
            "part_numbers": ",".join(dict.fromkeys(key[0] for _, key in occurrences)),
            "rule_numbers": ",".join(str(key[1]) for _, key in occurrences),
            "number_of_appearances": len(occurrences),
        }
        for body, occurrences in instances_by_body.items()
    ]


def cast_cells(cells: dict, columns) -> dict:
    row = {c: cells.get(RULE_HEADERS[c]) or None for c in columns}
    for column, convert in (
        ("seq", float),
        ("rule_no", lambda text: int(text.split(".")[0])),
    ):
        row[column] = (
            convert(row[column]) if re.fullmatch(DECIMAL, row[column] or "") else None
        )
    return row


def read_sheets(content: bytes) -> dict[str, dict[int, dict[str, str]]]:
    """Parse an XLSX file into ``{sheet name: {row number: {column letters: text}}}``."""
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: fromstring(package.read(name)) for name in package.namelist()}
    shared_strings = [
        "".join(entry.itertext()) for entry in parts.get("xl/sharedStrings.xml", [])
    ]
    paths = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    sheets = {}
    for sheet in parts["xl/workbook.xml"].findall(".//{*}sheet"):
        rows = sheets[sheet.get("name")] = defaultdict(dict)
        rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
        for cell in parts[f"xl/{paths[rel_id]}"].findall(".//{*}c"):
            text = "".join(cell.itertext())
            column_letters, row_number = re.fullmatch(
                r"(\D+)(\d+)", cell.get("r")
            ).groups()
            if text := shared_strings[int(text)] if cell.get("t") == "s" else text:
                rows[int(row_number)][column_letters] = text
    return sheets


def parse_delivery(delivery: dict) -> dict:
    if not delivery["file_name"].endswith(".xlsx"):
        return {"status": "not_matched"}
    try:
        sheets = read_sheets(delivery["file_bytes"])
    except zipfile.BadZipFile:
        return {"status": "unreadable"}
    if not {"Rules", "Values"} <= set(sheets):
        return {"status": "missing_sheet"}
    kind, tables = KINDS[delivery["folder"]], {}
    for name, columns in (("Rules", kind.rule_columns), ("Values", kind.value_columns)):
        header = sheets[name].pop(1, {})
        has_valid_header = all(
            list(header.values()).count(RULE_HEADERS[c]) == 1 for c in columns
        )
        if not has_valid_header and (name == "Rules" or sheets[name]):
            return {"status": "bad_header"}
        tables[name] = [
            cast_cells({header.get(col): text for col, text in cells.items()}, columns)
            | {"sheet_row": n}
            for n, cells in sorted(sheets[name].items())
        ]
    return {
        "tables": tables,
        "rule_rows": len(tables["Rules"]),
        "value_rows": len(tables["Values"]),
        "rules": squash(kind, tables["Rules"], tables["Values"]),
    }


@cache
def deliveries(data_dir: str) -> list[dict]:
    rows = read_stored_rows(data_dir, "rule_workbooks")
    return [
        row | parse_delivery(row) | {"workbook": row["file_name"][:-5]} for row in rows
    ]


def versions(data_dir: str) -> list[list[dict]]:
    """Group the valid deliveries by folder and file name."""
    by_name = defaultdict(list)
    for delivery in deliveries(data_dir):
        if "tables" in delivery:
            by_name[delivery["folder"], delivery["file_name"]].append(delivery)
    return list(by_name.values())


def get_saved_rules(delivery: dict) -> list[dict]:
    return [rule for rule in delivery["rules"] if rule["sheet"]]


def workbook_inventory(data_dir):
    first_delivery_ids = {history[0]["delivery_id"] for history in versions(data_dir)}
    for delivery in deliveries(data_dir):
        delivery = {
            "status": (
                "new" if delivery["delivery_id"] in first_delivery_ids else "repeat"
            )
        } | delivery
        yield select_columns(
            delivery, "delivery_id folder file_name status rule_rows value_rows"
        )


def ingest_workbooks(data_dir):
    for delivery in deliveries(data_dir):
        for sheet, rows in delivery.get("tables", {}).items():
            origin = select_columns(delivery, "delivery_id folder workbook") | {
                "sheet": sheet
            }
            yield from (
                origin | select_columns(row, ["sheet_row", *AIR.key, *AIR.content])
                for row in rows
            )


def build_squashed_sheets(data_dir, kind):
    for delivery in (
        history[0]
        for history in versions(data_dir)
        if history[0]["folder"] == kind.name
    ):
        next_row = defaultdict(int)
        for rule in get_saved_rules(delivery):
            lines = [dict(zip(kind.content, cells)) for cells in rule["body"]]
            lines = [
                c | {"seq": None if c["seq"] is None else int(c["seq"])} for c in lines
            ]
            for line in sorted(lines, key=lambda c: (c["seq"] is None, c["seq"] or 0)):
                position = {
                    "workbook": delivery["workbook"],
                    "sheet_row": next_row[rule["sheet"]],
                }
                next_row[rule["sheet"]] += 1
                yield position | line | select_columns(
                    rule, ["sheet", "rule_id", *kind.lineage]
                )


def squash_air_workbooks(data_dir):
    return build_squashed_sheets(data_dir, AIR)


def squash_cser_workbooks(data_dir):
    return build_squashed_sheets(data_dir, CSER)


def squash_workbooks_resume(data_dir):
    for history in versions(data_dir):
        before_cutoff = [
            delivery
            for delivery in history
            if delivery["modified_at"] < datetime(2024, 3, 11, tzinfo=UTC)
        ]
        delivery = (before_cutoff or history)[0]
        yield select_columns(delivery, "folder workbook delivery_id") | {
            "run_no": 1 if before_cutoff else 2,
            "saved_rules": len(get_saved_rules(delivery)),
            "saved_lines": sum(
                rule["line_count"] for rule in get_saved_rules(delivery)
            ),
        }


def refresh_changed_workbooks(data_dir):
    for history in versions(data_dir):
        old, new = (
            {rule["body"] for rule in delivery["rules"]}
            for delivery in (history[0], history[-1])
        )
        yield select_columns(history[0], "folder workbook") | {
            "old_delivery_id": history[0]["delivery_id"],
            "new_delivery_id": history[-1]["delivery_id"],
            "rules_kept": len(old & new),
            "rules_added": len(new - old),
            "rules_removed": len(old - new),
        }


def stream_squash_workbooks(data_dir):
    columns = "sheet rule_id first_part line_count part_numbers number_of_appearances"
    for delivery, *_ in versions(data_dir):
        yield from (
            select_columns(delivery, "folder workbook") | select_columns(rule, columns)
            for rule in get_saved_rules(delivery)
        )


@cache
def csv_files(data_dir: str, table: str) -> list[dict]:
    files = read_stored_rows(data_dir, table)
    for file in files:
        text = io.StringIO(file["file_text"].removeprefix("\N{BOM}"), newline="")
        header, *records = [record for record in csv.reader(text) if record] or [[]]
        has_field_codes = file.get("source_name") == "master"
        fields = (
            [name.rpartition(" ")[0] for name in header] if has_field_codes else header
        )
        if table == "extract_files":
            kind, table_type = file["file_kind"].upper().split("_")
            columns = (
                KINDS[kind].rule_columns
                if table_type == "RULES"
                else KINDS[kind].value_columns
            )
            has_complete_header = {RULE_HEADERS[c] for c in columns} <= set(fields)
        else:
            has_complete_header = {ITEM, STOCKING} <= set(fields) and "" not in fields
        valid_records = {
            n: r for n, r in enumerate(records, start=1) if len(r) == len(header)
        }
        file |= {
            "header": header,
            "fields": fields,
            "records": records,
            "sound": {
                n: dict(zip(fields, record)) for n, record in valid_records.items()
            },
            "usable": has_complete_header and len(set(fields)) == len(fields),
        }
    return files


def get_usable_files(data_dir: str, table: str) -> list[dict]:
    return [file for file in csv_files(data_dir, table) if file["usable"]]


def csv_load_audit(data_dir):
    for table in ("extract_files", "item_export_files"):
        for file in csv_files(data_dir, table):
            column_count = len(file["header"])
            yield {
                "source_table": table,
                "file_id": file["file_id"],
                "status": (
                    "usable"
                    if file["usable"]
                    else "bad_header" if column_count else "empty"
                ),
                "column_count": column_count,
                "sound_records": len(file["sound"]),
                "short_records": sum(
                    len(record) < column_count for record in file["records"]
                ),
                "long_records": sum(
                    len(record) > column_count for record in file["records"]
                ),
            }


def combine_extract_files(data_dir):
    next_row = defaultdict(int)
    for file in get_usable_files(data_dir, "extract_files"):
        for record_no, cells in file["sound"].items():
            position = {"record_no": record_no, "row_ord": next_row[file["file_kind"]]}
            next_row[file["file_kind"]] += 1
            yield select_columns(file, "file_kind file_id") | position | cast_cells(
                cells, RULE_HEADERS
            )


def extracts_to_squashed_rules(data_dir):
    rows = list(combine_extract_files(data_dir))
    catalog = read_stored_rows(data_dir, "family_catalog")
    families = {
        entry["configured_family"]
        for entry in read_stored_rows(data_dir, "family_lists")
    }
    for kind, family in product(KINDS.values(), families):
        items = {e["item_number"] for e in catalog if e["configured_family"] == family}
        rules, values = (
            [
                row
                for row in rows
                if row["file_kind"] == table and row["item_number"] in items
            ]
            for table in (kind.rules_table, kind.values_table)
        )
        for rule in squash(kind, rules, values):
            summary = select_columns(rule, ["rule_id", "line_count", *kind.lineage])
            yield {"rule_kind": kind.name, "family": family} | summary


def ingest_item_exports(data_dir):
    for file in get_usable_files(data_dir, "item_export_files"):
        for record_no, cells in file["sound"].items():
            record = select_columns(file, "folder source_name") | {
                "record_no": record_no
            }
            for field, cell in cells.items():
                yield record | {
                    "item_number": cells[ITEM],
                    "field": field,
                    "cell_value": cell,
                }


def export_column_types(data_dir):
    for file in get_usable_files(data_dir, "item_export_files"):
        for field in file["fields"]:
            non_empty = [
                cells[field] for cells in file["sound"].values() if cells[field]
            ]
            type_patterns = {
                "empty": "",
                "integer": "-?[0-9]+",
                "decimal": DECIMAL,
                "text": "(?s).*",
            }
            inferred_type = next(
                n
                for n, p in type_patterns.items()
                if all(re.fullmatch(p, c) for c in non_empty)
            )
            yield select_columns(file, "folder source_name") | {
                "field": field,
                "inferred_type": "text" if field == ITEM else inferred_type,
                "filled_cells": len(non_empty),
                "empty_cells": len(file["sound"]) - len(non_empty),
                "leading_zero_cells": sum(
                    bool(re.match("0[0-9]", cell)) for cell in non_empty
                ),
            }


def by_folder(files: list[dict]) -> dict[str, dict[str, dict]]:
    folders = defaultdict(dict)
    for file in files:
        folders[file["folder"]][file["source_name"]] = file
    return folders


def export_field_dictionary(data_dir):
    for folder, files in by_folder(csv_files(data_dir, "item_export_files")).items():
        master, macp, sar100 = (files.get(name, {"header": []}) for name in SOURCES)
        for position, header in enumerate(master["header"]):
            field, _, code = header.rpartition(" ")
            duplicate_problem = (
                "repeated_name" if master["fields"].count(field) > 1 else None
            )
            yield {
                "folder": folder,
                "column_no": position,
                "header": header,
                "field": field,
                "code": code,
                "problem": duplicate_problem if field else "empty_name",
                "in_macp": field in macp["header"],
                "in_sar100": field in sar100["header"],
            }


def iter_export_comparisons(data_dir):
    """Yield ``(folder, field codes, records per source)`` for folders with three usable sources."""
    for folder, files in by_folder(
        get_usable_files(data_dir, "item_export_files")
    ).items():
        if len(files) == 3:
            codes = dict(
                header.rpartition(" ")[::2] for header in files["master"]["header"]
            )
            yield folder, codes, [files[name]["sound"].values() for name in SOURCES]


def compare_export_files(data_dir):
    for folder, codes, sources in iter_export_comparisons(data_dir):
        cells = defaultdict(lambda: ([], [], []))
        for i, records in enumerate(sources):
            for record in records:
                for field in set(record) - {ITEM} if record[ITEM] else ():
                    cells[record[ITEM], field][i].append(record[field] or None)
        for (item, field), values_by_source in cells.items():
            row_key = {"folder": folder, "item_number": item, "description": field}
            for cell_values in product(
                *(values or [None] for values in values_by_source)
            ):
                yield row_key | {"code": codes.get(field)} | dict(
                    zip(SOURCES, cell_values)
                )


def export_files_difference_report(data_dir):
    for folder, codes, sources in iter_export_comparisons(data_dir):
        active = [
            {r[ITEM]: r for r in records if r[STOCKING] != "O"} for records in sources
        ]
        for item in active[0]:
            master, _, sar100 = records = [source.get(item, {}) for source in active]
            for field in master | sar100:
                if master.get(field) != sar100.get(field):
                    row_key = {"folder": folder, "item_number": item, "field": field}
                    cell_values = {
                        name: r.get(field, "<<DNE>>")
                        for name, r in zip(SOURCES, records)
                    }
                    yield row_key | {"code": codes.get(field, "No Match")} | cell_values
