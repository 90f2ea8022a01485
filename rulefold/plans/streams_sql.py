"""DuckDB reference SQL for the results of the ``streams`` queries after all input is processed."""

from rulefold.plans.common_sql import AIR_KEY, CSER_BODIES_CTE, ITEM_CELLS_CTE, same
from rulefold.plans.families_sql import SPLIT_AIR_BY_FAMILY

STREAM_FAMILY_SPLIT = f"""
SELECT family, sheet, count(*) AS row_count, count(DISTINCT item_number) AS item_count,
       min(row_ord) AS first_row_ord, max(row_ord) AS last_row_ord
FROM ({SPLIT_AIR_BY_FAMILY}) GROUP BY family, sheet"""

STREAM_CSER_RULE_COUNTS = f"""
WITH {CSER_BODIES_CTE}
SELECT arg_min(item_number, instance_no) AS first_part,
       arg_min(rule_no, instance_no) AS first_rule_no, line_count,
       count(*) AS number_of_appearances, count(DISTINCT item_number) AS item_count
FROM instances GROUP BY body, line_count"""

STREAM_UNMATCHED_VALUES = f"""
SELECT row_ord, pulled_at, {AIR_KEY}, seq, parent_segment, segment_value
FROM air_values v ANTI JOIN air_rules r ON {same(f"pulled_at, {AIR_KEY}, seq, parent_segment")}"""

STREAM_PULL_PROGRESS = """
SELECT to_timestamp(floor(epoch(pulled_at) / 86400) * 86400) AS day_start, branch_plant,
       count(*) AS row_count, count(DISTINCT pulled_at) AS pull_count,
       count(DISTINCT item_number) AS item_count,
       count(*) FILTER (item_number IS NULL OR rule_no IS NULL OR line_type IS NULL)
       AS null_key_rows
FROM air_values GROUP BY ALL"""

STREAM_ACTIVE_ITEMS = """
SELECT *, count(*) OVER item AS versions
FROM (SELECT coalesce(COLUMNS(* EXCLUDE (row_ord)), ''), row_ord FROM sar100_items)
WHERE stocking_type_code <> 'O'
WINDOW item AS (PARTITION BY item_number) QUALIFY row_ord = max(row_ord) OVER item"""

STREAM_ITEM_DIFFERENCES = f"""
WITH {ITEM_CELLS_CTE}
SELECT item_number, if(count(b.cell) = 0, 'missing', 'differs') AS status,
       string_agg(field, ',' ORDER BY field) FILTER (a.cell <> b.cell) AS differing_fields,
       max(a.row_ord) AS master_row_ord, max(b.row_ord) AS sar100_row_ord
FROM (FROM active WHERE source_name = 'master') a
LEFT JOIN (FROM active WHERE source_name = 'sar100') b USING (item_number, field)
GROUP BY item_number HAVING status = 'missing' OR differing_fields IS NOT NULL"""
