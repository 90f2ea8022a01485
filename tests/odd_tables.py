"""A small synthetic dataset with deliberately dirty data, covering all input tables.

Includes nulls in every nullable column, duplicate rows, delimiters and line breaks in cells, text
whose sort order depends on code points, one oversized item and rule, cycles, and malformed files.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from rulefold.model import AIR, CSER, RULE_HEADERS, RuleKind
from tests.support import make_arrow_table, to_csv_text, make_workbook_bytes

ITEMS = ["07", "7", "7 ", "", "a,b", "9 1/16", "Ž1", "\uff21", "\U0001d400", "nan"]
ITEMS += [f"I{i}" for i in range(34)]
TEXTS = ["a", "A", "a ", "", "0", "nan", "NA", "é"]
TEXTS += ["x;y", "x|y", 'q"', "l\nm", "c\r\nd", "e,f", "\\"]
FAMILIES = ["F", "F ", "f", "045", "45", "A/B+C 50%", "", "Ünï", "L" * 300]
CELLS = [
    "1",
    "1.0",
    "01",
    " 1",
    "-0",
    "0.00",
    "ab",
    "AB ",
    "é",
    "É",
    "<<DNE>>",
    'q",\n',
    "",
    None,
]
PULL_TIMESTAMPS = [
    datetime(2024, 3, 4, 23, 30, tzinfo=UTC) + timedelta(hours=h)
    for h in (0, 1, 144.5, 200)
]

MASTER_COLUMNS = (
    """item_number_k01 stocking_type_code_k02 description_d10 description_2_d11
    unit_of_measure_u20 commodity_class_c30 gl_class_c31 planner_no_p40 lead_time_days_p41
    unit_weight_u21 unit_cost_u22 finish_code_c32 lot_controlled_p42 date_updated_t50
    drawing_rev_d12""".split()
)
_FIELDS = [column[:-4] for column in MASTER_COLUMNS]
SAR100_COLUMNS = [*_FIELDS[:-1], "safety_stock"]
MACP_COLUMNS = [
    *[
        c
        for c in SAR100_COLUMNS
        if c not in ("description_2", "unit_weight", "date_updated")
    ],
    "plant_note",
]

_PASSTHROUGH_COLUMNS = ["branch_plant", "date_updated", "pulled_at"]
COLUMNS = {
    "air_rules": ["row_ord", *AIR.rule_columns, "description", *_PASSTHROUGH_COLUMNS],
    "air_values": ["row_ord", *AIR.value_columns, *_PASSTHROUGH_COLUMNS],
    "cser_rules": ["row_ord", *CSER.rule_columns, "description", *_PASSTHROUGH_COLUMNS],
    "cser_values": ["row_ord", *CSER.value_columns, *_PASSTHROUGH_COLUMNS],
    "family_catalog": ["row_ord", "item_number", "configured_family"],
    "family_lists": ["entry_id", "book", "configured_family"],
    "option_values": ["row_ord", "parent_segment", "option_value"],
    "master_items": ["row_ord", *MASTER_COLUMNS],
    "macp_items": ["row_ord", *MACP_COLUMNS],
    "sar100_items": ["row_ord", *SAR100_COLUMNS],
    "rule_workbooks": [
        "delivery_id",
        "folder",
        "file_name",
        "modified_at",
        "file_bytes",
    ],
    "extract_files": ["file_id", "file_kind", "file_name", "modified_at", "file_text"],
    "item_export_files": [
        "file_id",
        "folder",
        "source_name",
        "modified_at",
        "file_text",
    ],
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables as Parquet with ID gaps and shuffled rows. Omitted tables are empty."""
    for name, columns in COLUMNS.items():
        rows = [
            row | {columns[0]: 3 * i + 2} for i, row in enumerate(tables.get(name, []))
        ]
        random.Random(0).shuffle(rows)
        pq.write_table(make_arrow_table(rows, columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    catalog = [(item, "F") for item in ITEMS[10:24]] + [
        (item, "45") for item in ITEMS[24:30]
    ]
    catalog += [
        (rng.choice([*ITEMS, None, "idle"]), rng.choice([*FAMILIES, None]))
        for _ in ITEMS
    ]
    catalog += [("idle, no family", None), ("idle, empty family", "")]
    listed_families = [*FAMILIES[:2], *FAMILIES[3:], "F", "F", "nobody"]
    tables = {
        "family_catalog": [
            {"item_number": i, "configured_family": f} for i, f in catalog
        ],
        "family_lists": [
            {"book": f"b{i % 2}", "configured_family": family}
            for i, family in enumerate(listed_families)
        ],
        "option_values": [
            {"parent_segment": option, "option_value": value}
            for option in ("10", "", None)
            for value in [*TEXTS[:9], TEXTS[0], None]
        ],
        "rule_workbooks": _workbooks(rng),
        "extract_files": _generate_extract_files(rng),
        "item_export_files": _generate_export_files(rng),
        **_generate_item_tables(rng),
    }
    for kind in (AIR, CSER):
        tables[kind.rules_table], tables[kind.values_table] = rule_rows(
            rng, kind, ITEMS
        )
    return tables


def rule_rows(
    rng: random.Random, kind: RuleKind, items: list[str]
) -> tuple[list, list]:
    """Generate rule and value rows from patterns, editing, renumbering, reordering or re-pulling some."""
    patterns = [
        _generate_rule_pattern(rng, line_count)
        for line_count in (1, 2, 3, 3, 4, 1, 2, 3, 1, 1)
    ]
    instances = [
        (item, n, p)
        for item in items
        for n, p in enumerate(patterns)
        if rng.random() < 0.9
    ]
    instances += [(items[0], 100 + n, rng.choice(patterns)) for n in range(len(items))]
    instances += [
        (item, 99, _generate_rule_pattern(random.Random(5), 1, values=len(items)))
        for item in items[1:3]
    ]
    pull_times = {item: rng.choice(PULL_TIMESTAMPS) for item in items}
    repeat_pulls = [
        (*instance, rng.choice(PULL_TIMESTAMPS))
        for instance in rng.sample(instances, len(instances) // 15)
    ]

    rules, values = [], []
    for item, rule_no, (line_type, lines), pulled_at in [
        (*inst, pull_times[inst[0]]) for inst in instances
    ] + repeat_pulls:
        base_row = {"item_number": item, "rule_no": rule_no, "line_type": line_type}
        base_row |= {
            "pulled_at": pulled_at,
            "branch_plant": rng.choice(["p1", " P1", "P2", "", None]),
        }
        lines = rng.sample(lines, len(lines)) if rng.random() < 0.04 else lines
        seq_multiplier = 10 if rng.random() < 0.04 else 1
        for line, segment_values in lines:
            line = base_row | line | {"seq": line["seq"] * seq_multiplier}
            if rng.random() < 0.03:
                line |= {
                    "select_value": rng.choice(TEXTS),
                    "second_item_number": rng.choice(items),
                }
            rules.append(line)
            values += [line | {"segment_value": value} for value in segment_values]
    edges = [(items[i], items[(i + 1) % 3]) for i in range(3)] + list(
        zip(items[20:], items[21:])
    )
    edge_template = {
        "rule_no": 50,
        "line_type": "P",
        "seq": 1.0,
        "pulled_at": PULL_TIMESTAMPS[0],
    }
    if kind is AIR:
        rules += [
            edge_template | {"item_number": a, "second_item_number": b}
            for a, b in edges
        ]
    return _add_dirty_rows(rng, rules, kind.rule_columns), _add_dirty_rows(
        rng, values, kind.value_columns
    )


def _generate_rule_pattern(
    rng: random.Random, line_count: int, values: int = 0
) -> tuple:
    def generate_line(seq: float) -> tuple[dict, list]:
        cells = {
            "seq": seq,
            "and_or": rng.choice(["I", "A", "O", "T", None]),
            "def_rel": rng.choice(["IN", "EQ", None]),
            "parent_segment": rng.choice(["10", "010", "", None]),
            "select_value": rng.choice([*TEXTS, None]),
            "second_item_number": rng.choice(["part", "old", "", None]),
            "description": rng.choice(TEXTS),
        }
        return cells, rng.choices([*TEXTS, None], k=values or rng.choice([0, 0, 1, 2]))

    return rng.choice(["P", "P", "C", "C", "p", "X"]), [
        generate_line(1 + n / 2) for n in range(line_count)
    ]


def _add_dirty_rows(
    rng: random.Random, rows: list[dict], columns: list[str]
) -> list[dict]:
    rows = [
        row | {rng.choice(columns): None} if rng.random() < 0.03 else row
        for row in rows
    ]
    return rows + rng.sample(rows, len(rows) // 60)


def _generate_item_tables(rng: random.Random) -> dict[str, list[dict]]:
    items = [*ITEMS, None]
    base_rows = {
        item: {f: rng.choice(CELLS) for f in _FIELDS + MACP_COLUMNS} for item in items
    }

    def generate_table(
        columns: list[str], fields: list[str], extra_items: list[str]
    ) -> list[dict]:
        rows = []
        for item in rng.choices(items, k=70) + extra_items:
            cells = dict(base_rows.get(item, {}))
            cells |= {
                field: rng.choice(CELLS)
                for field in rng.sample(fields, rng.randrange(3))
            }
            stocking_type = (
                "O" if item == "old" else rng.choice([*"SSSSSSOOo", "O ", None])
            )
            cells |= {"item_number": item, "stocking_type_code": stocking_type}
            rows.append(
                {column: cells.get(field) for column, field in zip(columns, fields)}
            )
        return rows

    extra_master_items = ["old", "0x-1", "X1", "y2", "--"]
    return {
        "master_items": generate_table(
            MASTER_COLUMNS, _FIELDS, extra_master_items + ["I1"] * 45
        ),
        "macp_items": generate_table(MACP_COLUMNS, MACP_COLUMNS, ["I1", "I1"]),
        "sar100_items": generate_table(
            SAR100_COLUMNS, SAR100_COLUMNS, ["x 1", "Y/2", "00"] + ["I2"] * 35
        ),
    }


def _generate_sheet_rows(
    rng: random.Random, rows: list[dict], columns: list[str]
) -> list[list]:
    """Return a header and rows with shuffled columns, an unknown column and malformed numbers."""
    columns = rng.sample([*columns, "unknown"], len(columns) + 1)
    numeric_edge_cases = ["10.90", "tbd", " 1", "1e1", "-2", "1."]
    rows = [
        (
            row | {rng.choice(["rule_no", "seq"]): rng.choice(numeric_edge_cases)}
            if i % 17 == 3
            else row
        )
        for i, row in enumerate(rows)
    ]
    header = [RULE_HEADERS.get(column, column) for column in columns]
    return [header, *[[row.get(column) for column in columns] for row in rows]]


def _workbooks(rng: random.Random) -> list[dict]:
    files = []
    for kind in (AIR, CSER):

        def generate_sheets() -> dict:
            rules, values = rule_rows(rng, kind, rng.sample(ITEMS, 4))
            rules_sheet = _generate_sheet_rows(rng, rules, kind.rule_columns)
            rules_sheet.insert(3, ["", None])
            return {
                "Values": _generate_sheet_rows(rng, values, kind.value_columns),
                "Rules": rules_sheet,
            }

        base_sheets = generate_sheets()
        duplicate_columns_sheet = [row + row[:2] for row in base_sheets["Rules"]]
        for name, content in [
            ("late.xlsx", make_workbook_bytes(base_sheets)[:200]),
            ("a b+%.xlsx", make_workbook_bytes(base_sheets)),
            (
                "045.xlsx",
                make_workbook_bytes(
                    {"Notes": [["x"]]} | generate_sheets(), shared=False
                ),
            ),
            (".xlsx", make_workbook_bytes(generate_sheets() | {"Values": []})),
            (
                "bare.xlsx",
                make_workbook_bytes(
                    {"Rules": base_sheets["Rules"][:1], "Values": [["?"]]}
                ),
            ),
            ("upper.XLSX", make_workbook_bytes(base_sheets)),
            (
                "half.xlsx",
                make_workbook_bytes({"Rules": base_sheets["Rules"], "values": []}),
            ),
            (
                "twice.xlsx",
                make_workbook_bytes(base_sheets | {"Rules": duplicate_columns_sheet}),
            ),
            (
                "low.xlsx",
                make_workbook_bytes(
                    base_sheets | {"Values": [[], *base_sheets["Values"]]}
                ),
            ),
            (
                "a b+%.xlsx",
                make_workbook_bytes(base_sheets | {"Rules": base_sheets["Rules"][:-9]}),
            ),
            ("late.xlsx", make_workbook_bytes(generate_sheets())),
            (
                ".xlsx",
                make_workbook_bytes({"Rules": base_sheets["Rules"][:1], "Values": []}),
            ),
            ("045.xlsx", b""),
        ]:
            metadata = {
                "folder": kind.name,
                "file_name": name,
                "modified_at": rng.choice(PULL_TIMESTAMPS),
            }
            files.append(metadata | {"file_bytes": content})
    return files


def _generate_extract_files(rng: random.Random) -> list[dict]:
    files = []
    for kind in (AIR, CSER):
        rules, values = rule_rows(rng, kind, ITEMS[:16])
        for name, rows, columns in [
            (kind.rules_table, rules, [*kind.rule_columns, "description"]),
            (kind.values_table, values, [*kind.value_columns, "branch_plant"]),
        ]:
            second_part = _generate_sheet_rows(rng, rows[41:], columns[:-1])
            ragged_rows = (
                second_part[:5]
                + [second_part[5][:-1], [], second_part[6] + [""], [""]]
                + second_part[5:]
            )
            texts = [
                "\N{BOM}\r\n"
                + to_csv_text(_generate_sheet_rows(rng, rows[:41], columns)),
                to_csv_text(ragged_rows, "\n").removesuffix("\n"),
                to_csv_text(_generate_sheet_rows(rng, rows[:5], columns[1:])),
                to_csv_text([row + row[:1] for row in second_part[:4]] + [["short"]]),
                to_csv_text(second_part[:1]),
                rng.choice(["", "\n\r\n", "\N{BOM}"]),
            ]
            metadata = {
                "file_kind": name,
                "file_name": f"{name}.csv",
                "modified_at": PULL_TIMESTAMPS[0],
            }
            files += [metadata | {"file_text": text} for text in texts]
    return files


def _generate_export_files(rng: random.Random) -> list[dict]:
    files = []
    for folder in [
        "a/1",
        "007",
        "",
        "no macp",
        "twice",
        "no code",
        "empty",
        "header only",
    ]:
        for source in ("master", "macp", "sar100"):
            fields = ["Item Number", "Stocking Type Code"]
            fields += rng.sample(
                ["Unit Cost", "No. ", "a,b", "item_number", "Ü", "`"], 4
            )
            fields = rng.sample(fields, len(fields)) + (
                fields[-1:] if folder == "twice" else []
            )
            value_pools = {
                "Item Number": ITEMS[:9],
                "Stocking Type Code": ["S", "S", "O", "o", ""],
            }
            value_pools["Unit Cost"] = rng.choice(
                [["1", "-20", "007", ""], ["1.5", "2"], [""], ["1\n"]]
            )
            records = [
                [rng.choice(value_pools.get(f, CELLS)) for f in fields]
                for _ in range(12)
            ]
            records.insert(4, ["ragged"])
            header = (
                [f"{f} C{i}" for i, f in enumerate(fields)]
                if source == "master"
                else fields
            )
            if (folder, source) == ("no code", "master"):
                header = [*header[:-1], "Bare"]
            row_limit = {("empty", "master"): 0, ("header only", "sar100"): 1}.get(
                (folder, source)
            )
            metadata = {
                "folder": folder,
                "source_name": source,
                "modified_at": PULL_TIMESTAMPS[0],
            }
            if (folder, source) != ("no macp", "macp"):
                files.append(
                    metadata
                    | {"file_text": to_csv_text([header, *records][:row_limit])}
                )
    return files
