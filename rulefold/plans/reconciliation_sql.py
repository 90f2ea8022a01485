"""DuckDB reference SQL for the queries in ``reconciliation``."""

from rulefold.plans.common_sql import ITEM_CELLS_CTE, NAMED_MEMBERS_CTE


def _item_comparison_sql(row_filter: str) -> str:
    return f"""
    WITH {ITEM_CELLS_CTE},
    ranked AS (
        SELECT *, dense_rank() OVER (PARTITION BY source_name ORDER BY row_ord) AS row_no
        FROM cells),
    taken AS (
        SELECT source_name, item_number, field, nullif(cell, '') AS cell FROM ranked
        WHERE {row_filter} AND item_number <> '' AND field <> 'item_number')
    SELECT item_number, code, field AS description,
           a.cell AS master, b.cell AS macp, c.cell AS sar100
    FROM (FROM taken WHERE source_name = 'master') a
    FULL JOIN (FROM taken WHERE source_name = 'macp') b USING (item_number, field)
    FULL JOIN (FROM taken WHERE source_name = 'sar100') c USING (item_number, field)
    LEFT JOIN codes USING (field)"""


COMPARE_ITEMS_FULL = _item_comparison_sql("true")

COMPARE_ITEMS_PREVIEW = _item_comparison_sql("row_no <= 1000")

ITEM_DIFFERENCE_REPORT = f"""
WITH {ITEM_CELLS_CTE},
chunks AS (
    SELECT item_number, (row_number() OVER (ORDER BY item_number) - 1) // 5000 AS chunk
    FROM m WHERE field = 'item_number')
SELECT chunk, item_number, field, coalesce(code, 'No Match') AS code,
       coalesce(master, '<<DNE>>') AS master, coalesce(macp, '<<DNE>>') AS macp,
       coalesce(sar100, '<<DNE>>') AS sar100
FROM m FULL JOIN s USING (item_number, field) JOIN chunks USING (item_number)
LEFT JOIN p USING (item_number, field) LEFT JOIN codes USING (field)
WHERE m.master IS DISTINCT FROM s.sar100"""

DIFFERENCE_CHUNK_MANIFEST = f"""
SELECT chunk, 'chunk_' || min(item_number) || '_to_' || max(item_number) AS label,
       min(item_number) AS first_item, max(item_number) AS last_item,
       count(DISTINCT item_number) AS item_count, count(*) AS row_count
FROM ({ITEM_DIFFERENCE_REPORT}) GROUP BY chunk"""

TYPED_ITEM_TABLES = f"""
WITH {ITEM_CELLS_CTE},
types AS (
    SELECT source_name, field, CASE
        WHEN field = 'item_number' THEN 'text'
        WHEN bool_and(cell = '') THEN 'empty'
        WHEN bool_and(cell = '' OR regexp_full_match(cell, ' *-?[0-9]+ *')
                      AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '| *-?[0-9]+([.][0-9]+)? *')) THEN 'decimal'
        ELSE 'text' END AS inferred_type
    FROM cells GROUP BY source_name, field)
SELECT source_name, row_ord, field, inferred_type,
       if(inferred_type = 'integer', try_cast(cell AS BIGINT), NULL) AS integer_value,
       if(inferred_type = 'decimal', try_cast(cell AS DOUBLE), NULL) AS decimal_value,
       if(inferred_type = 'text', nullif(cell, ''), NULL) AS text_value
FROM cells JOIN types USING (source_name, field)"""

ITEM_CELL_STORE = f"""
WITH {ITEM_CELLS_CTE} SELECT source_name, item_number, field, cell AS cell_value, row_ord FROM active"""

_SAR100_FIELDS = (
    """stocking_type_code description description_2 unit_of_measure commodity_class
    gl_class planner_no lead_time_days unit_weight unit_cost finish_code lot_controlled
    date_updated safety_stock""".split()
)

_MERGED_FIELDS = ", ".join(
    f"coalesce(max(coalesce(master, sar100)) FILTER (field = '{name}'), '') AS {name}"
    for name in _SAR100_FIELDS
)

SYNC_SAR100_FROM_MASTER = f"""
WITH {ITEM_CELLS_CTE}
SELECT item_number, {_MERGED_FIELDS},
       CASE WHEN count(master) = 0 THEN 'unmatched' WHEN count(sar100) = 0 THEN 'inserted'
            WHEN bool_or(master <> sar100) THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM m FULL JOIN s USING (item_number, field) GROUP BY item_number"""

CONSENSUS_ITEM_RECORDS = f"""
WITH {ITEM_CELLS_CTE},
ballots AS (
    SELECT item_number, field, cell AS chosen_value, source_name,
           count(*) OVER (PARTITION BY item_number, field, cell) AS votes,
           count(*) OVER (PARTITION BY item_number, field) AS voters
    FROM active WHERE cell <> '' AND field <> 'item_number')
SELECT * FROM ballots QUALIFY row_number() OVER (
    PARTITION BY item_number, field
    ORDER BY votes DESC, list_position(['master', 'sar100', 'macp'], source_name)) = 1"""

THREE_WAY_AGREEMENT = f"""
WITH {ITEM_CELLS_CTE}
SELECT field, count(*) AS item_count,
       count(*) FILTER (master = macp AND macp = sar100) AS all_equal,
       count(*) FILTER (master <> macp AND macp = sar100) AS master_odd,
       count(*) FILTER (master <> macp AND master = sar100) AS macp_odd,
       count(*) FILTER (master = macp AND macp <> sar100) AS sar100_odd,
       count(*) FILTER (master <> macp AND macp <> sar100 AND master <> sar100) AS all_differ
FROM shared JOIN p USING (item_number, field) GROUP BY field"""

_CASE_FOLD_ARGS = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"

DIFFERENCE_KINDS_BY_FIELD = f"""
WITH {ITEM_CELLS_CTE},
trimmed AS (
    SELECT *, regexp_replace(master, '^ +| +$', '', 'g') AS a,
           regexp_replace(sar100, '^ +| +$', '', 'g') AS b
    FROM shared)
SELECT field,
       CASE WHEN master = sar100 THEN 'equal'
            WHEN master = '' OR sar100 = '' THEN 'blank'
            WHEN a = b THEN 'spacing'
            WHEN translate(a, {_CASE_FOLD_ARGS}) = translate(b, {_CASE_FOLD_ARGS}) THEN 'case'
            WHEN regexp_full_match(a || ' ' || b, '-?[0-9]+([.][0-9]+)? -?[0-9]+([.][0-9]+)?')
                 AND try_cast(a AS DECIMAL(38, 18)) = try_cast(b AS DECIMAL(38, 18))
                 THEN 'number_format'
            ELSE 'value' END AS kind,
       count(*) AS item_count,
       count(*)::DOUBLE / (SELECT count(DISTINCT item_number) FROM shared) AS item_share
FROM trimmed GROUP BY 1, 2"""

TOP_VALUE_SUBSTITUTIONS = f"""
WITH {ITEM_CELLS_CTE}
SELECT field, master, sar100, count(*) AS item_count, min(item_number) AS first_item,
       row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, master, sar100) AS pair_rank
FROM shared WHERE master <> sar100 GROUP BY field, master, sar100 QUALIFY pair_rank <= 10"""

# The full population that the difference review sample is drawn from.
ALL_SHARED_DIFFERENCES = f"""
WITH {ITEM_CELLS_CTE}
SELECT field, item_number, master, sar100, count(*) OVER (PARTITION BY field) AS field_differences
FROM shared WHERE master <> sar100"""

SQUASH_DIFFERENCE_PATTERNS = f"""
WITH {ITEM_CELLS_CTE},
patterns AS (
    SELECT item_number, string_agg(field, ',' ORDER BY field) AS pattern, count(*) AS field_count
    FROM shared WHERE master <> sar100 GROUP BY item_number)
SELECT pattern, field_count, count(*) AS number_of_appearances, min(item_number) AS first_part,
       string_agg(item_number, ',' ORDER BY item_number) AS part_numbers
FROM patterns GROUP BY ALL"""

DIFFERENCES_BY_FAMILY = f"""
WITH {ITEM_CELLS_CTE}, {NAMED_MEMBERS_CTE},
items AS (
    SELECT item_number, count(sar100) = 0 AS missing, count(*) FILTER (master <> sar100) AS unequal
    FROM m LEFT JOIN s USING (item_number, field) GROUP BY item_number)
SELECT family, count(*) AS item_count, count(*) FILTER (missing) AS missing_items,
       count(*) FILTER (unequal > 0) AS differing_items, sum(unequal)::BIGINT AS differing_cells,
       (item_count - missing_items - differing_items)::DOUBLE / item_count AS clean_share
FROM items LEFT JOIN members USING (item_number) GROUP BY family"""

_COVERAGE_COLUMNS = ", ".join(
    f"""CASE bool_and(obsolete) FILTER (source_name = '{name}')
        WHEN true THEN 'obsolete' WHEN false THEN 'active' ELSE 'absent' END AS {name}_status,
    count(*) FILTER (source_name = '{name}') AS {name}_rows"""
    for name in ("master", "macp", "sar100")
)

ITEM_SOURCE_COVERAGE = f"""
WITH {ITEM_CELLS_CTE}
SELECT item_number, {_COVERAGE_COLUMNS} FROM cells WHERE field = 'item_number' GROUP BY item_number"""

OVERWRITTEN_ITEM_VALUES = f"""
WITH {ITEM_CELLS_CTE}
SELECT source_name, item_number, field, lost.row_ord AS lost_row_ord, lost.cell AS lost_value,
       kept.row_ord AS kept_row_ord, kept.cell AS kept_value
FROM cells lost JOIN active kept USING (source_name, item_number, field)
WHERE NOT lost.obsolete AND lost.cell <> kept.cell"""

ITEM_FIELD_PROFILE = f"""
WITH {ITEM_CELLS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY source_name, field, cell) AS copies FROM cells)
SELECT source_name, field, count(*) AS row_count, count(*) FILTER (cell = '') AS blank_count,
       count(DISTINCT nullif(cell, '')) AS distinct_count, max(length(cell)) AS max_length,
       first(cell ORDER BY copies DESC, cell) FILTER (cell <> '') AS top_value,
       coalesce(max(copies) FILTER (cell <> ''), 0) AS top_count
FROM counted GROUP BY source_name, field"""

ITEM_NUMBER_LOOKALIKES = """
WITH unmatched(in_master, item) AS (
    SELECT true, * FROM (
        SELECT item_number_k01 FROM master_items EXCEPT SELECT item_number FROM sar100_items)
    UNION ALL SELECT false, * FROM (
        SELECT item_number FROM sar100_items EXCEPT SELECT item_number_k01 FROM master_items)),
loose AS (
    SELECT *, ltrim(upper(regexp_replace(item, '[^A-Za-z0-9]', '', 'g')), '0') AS loose_key
    FROM unmatched)
SELECT a.item AS master_item, b.item AS sar100_item, loose_key,
       count(*) OVER (PARTITION BY loose_key) > 1 AS ambiguous
FROM loose a JOIN loose b USING (loose_key)
WHERE a.in_master AND NOT b.in_master AND loose_key <> ''"""
