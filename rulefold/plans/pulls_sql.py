"""DuckDB reference SQL for the queries in ``pulls``."""

from rulefold.plans.common_sql import (
    AIR_CONTENT,
    AIR_KEY,
    CSER_KEY,
    rule_rows_cte,
    bodies,
    same,
)

MERGE_REPULLED_ITEMS = f"""
WITH {rule_rows_cte("row_ord, item_number, rule_no, seq, pulled_at")}
SELECT * FROM rule_rows WHERE item_number IS NOT NULL
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY source_table LIKE 'air%', item_number)"""

_AIR_PULLS_CTE = """air_pulls AS (
    SELECT item_number, pulled_at FROM air_rules
    UNION SELECT item_number, pulled_at FROM air_values)"""

_LOADED_BODIES_CTE = bodies(
    "(FROM air_rules JOIN latest USING (item_number, pulled_at))",
    "(FROM air_values JOIN latest USING (item_number, pulled_at))",
    f"load_no, {AIR_KEY}",
    AIR_CONTENT,
)

# Library IDs are opaque, so this query returns every column except the ID.
RULE_LIBRARY_WITHOUT_IDS = f"""
WITH {_AIR_PULLS_CTE},
latest AS (
    SELECT item_number, if(pulled_at < TIMESTAMPTZ '2024-03-11 00:00:00+00', 1, 2) AS load_no,
           max(pulled_at) AS pulled_at
    FROM air_pulls GROUP BY 1, 2),
{_LOADED_BODIES_CTE},
memberships AS (
    SELECT body FROM instances
    JOIN (SELECT item_number, max(load_no) AS load_no FROM latest GROUP BY item_number)
    USING (item_number, load_no))
SELECT load_no::BIGINT AS first_load, item_number AS first_part, rule_no AS first_rule_no,
       line_type, line_count,
       (SELECT count(*) FROM memberships m WHERE m.body = b.body) AS number_of_appearances
FROM bodies b"""

REPULL_RULE_CHANGES = f"""
WITH {_AIR_PULLS_CTE}, {bodies("air_rules", "air_values", f"pulled_at, {AIR_KEY}", AIR_CONTENT)},
steps AS (
    SELECT *, lag(pulled_at) OVER (PARTITION BY item_number ORDER BY pulled_at)
              AS previous_pulled_at
    FROM air_pulls QUALIFY previous_pulled_at IS NOT NULL),
earlier AS (
    SELECT s.*, rule_no, line_type, body, line_count FROM steps s
    JOIN instances i ON i.item_number = s.item_number AND i.pulled_at = s.previous_pulled_at),
later AS (SELECT * FROM steps JOIN instances USING (item_number, pulled_at))
SELECT {AIR_KEY}, pulled_at, previous_pulled_at,
       CASE WHEN e.body IS NULL THEN 'added' WHEN l.body IS NULL THEN 'removed' ELSE 'changed'
       END AS change_kind,
       coalesce(e.line_count, 0) AS old_lines, coalesce(l.line_count, 0) AS new_lines
FROM earlier e FULL JOIN later l USING ({AIR_KEY}, pulled_at, previous_pulled_at)
WHERE e.body IS DISTINCT FROM l.body"""

PULL_PLANT_AUDIT = f"""
WITH {rule_rows_cte("item_number, pulled_at, branch_plant")},
plants AS (
    SELECT *, nullif(translate(regexp_replace(branch_plant, '^ +| +$', '', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS plant
    FROM rule_rows),
judged AS (
    SELECT *, (SELECT plant FROM plants WHERE plant IS NOT NULL
               GROUP BY plant ORDER BY count(*) DESC, plant LIMIT 1) AS expected_plant
    FROM plants)
SELECT upper(split_part(source_table, '_', 1)) AS rule_kind, pulled_at, expected_plant,
       count(*) AS row_count, count(DISTINCT item_number) AS item_count,
       count(*) FILTER (plant <> expected_plant) AS other_plant_rows,
       count(*) FILTER (plant IS NULL) AS no_plant_rows,
       2 * other_plant_rows > row_count AS pull_again
FROM judged GROUP BY 1, 2, 3"""


def _row_validation_sql(kind: str, key: str) -> str:
    line_key = f"{key}, seq, parent_segment"
    common_checks = {
        "null_key": "WHERE " + " OR ".join(f"{c} IS NULL" for c in key.split(", ")),
        "null_seq": "WHERE seq IS NULL",
        "fractional_seq": "WHERE seq <> trunc(seq)",
    }
    duplicate_check = "QUALIFY row_ord > min(row_ord) OVER (PARTITION BY {})".format
    checks_by_table = {
        f"{kind}_rules": common_checks | {"repeated_line": duplicate_check(line_key)},
        f"{kind}_values": {
            **common_checks,
            "repeated_value": duplicate_check(f"{line_key}, segment_value"),
            "orphan_value": f"ANTI JOIN {kind}_rules r ON {same(line_key)}",
        },
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS source_table, row_ord, '{problem}' AS problem, item_number, rule_no "
        f"FROM {table} v {condition}"
        for table, checks in checks_by_table.items()
        for problem, condition in checks.items()
    )


RULE_ROW_VALIDATION = f"{_row_validation_sql('air', AIR_KEY)} UNION ALL {_row_validation_sql('cser', CSER_KEY)}"


def _key_batches_sql(items_query: str) -> str:
    return f"""
    SELECT batch_no, count(*) AS item_count, min(item_number) AS first_item,
           max(item_number) AS last_item,
           string_agg(item_number, ';' ORDER BY item_number) AS item_numbers
    FROM (SELECT item_number, (row_number() OVER (ORDER BY item_number) - 1) // 250 AS batch_no
          FROM (SELECT DISTINCT item_number FROM ({items_query}) WHERE item_number <> ''))
    GROUP BY batch_no"""


ITEM_KEY_BATCHES = _key_batches_sql("FROM family_catalog")

REPULL_KEY_BATCHES = _key_batches_sql(f"""
    WITH {rule_rows_cte("item_number, pulled_at")}
    SELECT item_number
    FROM (SELECT upper(split_part(source_table, '_', 1)) AS rule_kind, item_number,
                 max(pulled_at) AS pulled_at
          FROM rule_rows GROUP BY 1, 2)
    JOIN ({PULL_PLANT_AUDIT}) USING (rule_kind, pulled_at) WHERE pull_again""")
