"""Common table expressions shared by the DuckDB reference queries.

The queries favour readability over speed. They compare full rule bodies, use global windows and
generate all pairs, so they validate the Spark plans without sharing any of their optimizations.
"""

AIR_KEY = "item_number, rule_no, line_type"
CSER_KEY = "item_number, rule_no"
AIR_CONTENT = (
    "line_type, seq, and_or, def_rel, parent_segment, select_value, segment_value, "
    "second_item_number, table_name, derived_calculation, ext_program_id"
)
CSER_CONTENT = "seq, and_or, parent_segment, def_rel, select_value, segment_value"
RULE_TABLES = ("air_rules", "air_values", "cser_rules", "cser_values")


def same(columns: str, left: str = "r", right: str = "v") -> str:
    """Build a null-safe join condition on ``columns`` between two table aliases."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns.split(", ")
    )


def joined(rules_table: str, values_table: str, key: str) -> str:
    """Build the ``joined`` CTE: a full outer join of rule rows and value rows."""
    join_keys = f"{key}, seq, parent_segment"
    coalesced_keys = ", ".join(
        f"coalesce(r.{c}, v.{c}) AS {c}" for c in join_keys.split(", ")
    )
    return f"""joined AS (
        SELECT r.row_ord AS rule_row_ord, v.row_ord AS value_row_ord,
               r.* REPLACE ({coalesced_keys}), v.segment_value
        FROM {rules_table} r FULL JOIN {values_table} v ON {same(join_keys)})"""


def bodies(rules_table: str, values_table: str, key: str, content: str) -> str:
    """Build the CTEs ``lines``, ``instances`` (with ``body`` as text) and distinct ``bodies``."""
    key_not_null = " AND ".join(f"{c} IS NOT NULL" for c in key.split(", "))
    return f"""{joined(rules_table, values_table, key)},
    lines AS (
        SELECT *, to_json(struct_pack({content}))::VARCHAR AS line,
               row_number() OVER (
                   PARTITION BY {key} ORDER BY rule_row_ord NULLS LAST, value_row_ord
               ) - 1 AS line_no
        FROM (SELECT * REPLACE (if(seq = 0, 0, seq) AS seq) FROM joined) -- as text, -0.0 is not 0.0
        WHERE {key_not_null}),
    instances AS (
        SELECT {key}, string_agg(line, '' ORDER BY line_no) AS body, count(*) AS line_count,
               row_number() OVER (ORDER BY {key}) - 1 AS instance_no
        FROM lines GROUP BY {key}),
    bodies AS (
        SELECT *, count(*) OVER (PARTITION BY body) AS uses FROM instances
        QUALIFY instance_no = min(instance_no) OVER (PARTITION BY body))"""


def rule_rows_cte(columns: str) -> str:
    """Build the ``rule_rows`` CTE: the union of the four rule tables, with ``source_table``."""
    selects = [f"SELECT '{t}' AS source_table, {columns} FROM {t}" for t in RULE_TABLES]
    return f"rule_rows AS ({' UNION ALL '.join(selects)})"


AIR_BODIES_CTE = bodies("air_rules", "air_values", AIR_KEY, AIR_CONTENT)
CSER_BODIES_CTE = bodies("cser_rules", "cser_values", CSER_KEY, CSER_CONTENT)

NAMED_MEMBERS_CTE = """members AS (
    SELECT DISTINCT configured_family AS family, item_number FROM family_catalog
    WHERE configured_family <> '' AND item_number IS NOT NULL)"""

LISTED_MEMBERS_CTE = """members AS (
    SELECT DISTINCT configured_family AS family, item_number
    FROM family_catalog JOIN family_lists USING (configured_family)
    WHERE item_number IS NOT NULL)"""


def _unpivot_cells_sql(
    source: str, item_col: str, stocking_col: str, field_expr: str, code_expr: str
) -> str:
    return f"""
        SELECT '{source}' AS source_name, row_ord, item AS item_number, obsolete,
               {field_expr} AS field, {code_expr} AS code, coalesce(cell, '') AS cell
        FROM (SELECT *, coalesce({item_col}, '') AS item, coalesce({stocking_col}, '') = 'O' AS obsolete
              FROM {source}_items)
        UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS(* EXCLUDE (row_ord, item, obsolete))))"""


_MASTER_CELLS_SQL = _unpivot_cells_sql(
    "master",
    "item_number_k01",
    "stocking_type_code_k02",
    "regexp_replace(header, '_[^_]*$', '')",
    "regexp_extract(header, '[^_]*$')",
)

# cells: the item tables unpivoted to one row per cell.
# active: the cells of each item's last non-obsolete record in each source.
# m, p, s: the active cells of Master, MACP and SAR100 respectively.
# shared: the fields common to Master and SAR100, for the items active in both.
ITEM_CELLS_CTE = f"""cells AS ({_MASTER_CELLS_SQL}
        UNION ALL {_unpivot_cells_sql("macp", "item_number", "stocking_type_code", "header", "NULL")}
        UNION ALL {_unpivot_cells_sql("sar100", "item_number", "stocking_type_code", "header", "NULL")}),
    active AS (
        SELECT * FROM cells WHERE NOT obsolete
        QUALIFY row_ord = max(row_ord) OVER (PARTITION BY source_name, item_number)),
    codes AS (SELECT DISTINCT field, code FROM cells WHERE source_name = 'master'),
    m AS (SELECT item_number, field, cell AS master FROM active WHERE source_name = 'master'),
    p AS (SELECT item_number, field, cell AS macp FROM active WHERE source_name = 'macp'),
    s AS (SELECT item_number, field, cell AS sar100 FROM active WHERE source_name = 'sar100'),
    shared AS (SELECT * FROM m JOIN s USING (item_number, field) WHERE field <> 'item_number')"""
