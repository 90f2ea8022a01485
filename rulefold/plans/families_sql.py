"""DuckDB reference SQL for the queries in ``families``."""

from rulefold.plans.common_sql import (
    AIR_BODIES_CTE,
    AIR_CONTENT,
    AIR_KEY,
    CSER_BODIES_CTE,
    CSER_CONTENT,
    CSER_KEY,
    LISTED_MEMBERS_CTE,
    NAMED_MEMBERS_CTE,
    rule_rows_cte,
)
from rulefold.plans.squashing_sql import squashed


def _family_split_sql(kind: str) -> str:
    return f"""
    WITH {LISTED_MEMBERS_CTE}
    SELECT family, sheets.*
    FROM (SELECT 'Rules' AS sheet, * FROM {kind}_rules
          UNION ALL BY NAME SELECT 'Values' AS sheet, * FROM {kind}_values) sheets
    JOIN members USING (item_number)"""


def _book_report_sql(kind: str, bodies_cte: str) -> str:
    return f"""(
    WITH {bodies_cte}, {LISTED_MEMBERS_CTE},
    a AS (SELECT family, count(*) n FROM members JOIN {kind}_rules USING (item_number) GROUP BY 1),
    b AS (SELECT family, count(*) n FROM members JOIN {kind}_values USING (item_number) GROUP BY 1),
    c AS (
        SELECT family, count(*) AS n, count(DISTINCT body) AS rules
        FROM members JOIN instances USING (item_number) GROUP BY 1)
    SELECT book, family, '{kind.upper()}' AS rule_kind,
           CASE WHEN a.n IS NULL AND b.n IS NULL THEN 'empty'
                WHEN book > min(book) OVER (PARTITION BY family) THEN 'skipped'
                ELSE 'written' END AS status,
           coalesce(a.n, 0) AS rule_rows, coalesce(b.n, 0) AS value_rows,
           coalesce(c.n, 0) AS instance_count, coalesce(c.rules, 0) AS rule_count
    FROM (SELECT DISTINCT book, configured_family AS family FROM family_lists)
    LEFT JOIN a USING (family) LEFT JOIN b USING (family) LEFT JOIN c USING (family))"""


SPLIT_AIR_BY_FAMILY = _family_split_sql("air")

SPLIT_CSER_BY_FAMILY = _family_split_sql("cser")

SQUASH_AIR_BY_FAMILY = squashed(
    AIR_BODIES_CTE, AIR_KEY, AIR_CONTENT, LISTED_MEMBERS_CTE
)

SQUASH_CSER_BY_FAMILY = squashed(
    CSER_BODIES_CTE, CSER_KEY, CSER_CONTENT, LISTED_MEMBERS_CTE
)

SQUASH_BOOK_BY_BOOK = f"""
{_book_report_sql("air", AIR_BODIES_CTE)} UNION ALL {_book_report_sql("cser", CSER_BODIES_CTE)}"""

AIR_RULE_MEMBERSHIP_BY_FAMILY = f"""
WITH {AIR_BODIES_CTE}, {LISTED_MEMBERS_CTE},
numbered AS (
    SELECT family, {AIR_KEY}, body,
           row_number() OVER (PARTITION BY family ORDER BY {AIR_KEY}) - 1 AS instance_no
    FROM instances JOIN members USING (item_number)),
mapped AS (
    SELECT * EXCLUDE (body), min(instance_no) OVER copies AS rule_id,
           count(*) OVER copies AS number_of_appearances
    FROM numbered WINDOW copies AS (PARTITION BY family, body))
SELECT *, row_number() OVER (
    PARTITION BY family ORDER BY number_of_appearances DESC, rule_id, instance_no) - 1 AS report_row
FROM mapped"""

FAMILY_SPLIT_MANIFEST = f"""
WITH {LISTED_MEMBERS_CTE}, {rule_rows_cte("item_number")}
SELECT book, family, count(DISTINCT item_number) AS item_count,
       count(*) FILTER (source_table = 'air_rules') AS air_rule_rows,
       count(*) FILTER (source_table = 'air_values') AS air_value_rows,
       count(*) FILTER (source_table = 'cser_rules') AS cser_rule_rows,
       count(*) FILTER (source_table = 'cser_values') AS cser_value_rows
FROM (SELECT DISTINCT book, configured_family AS family FROM family_lists)
LEFT JOIN members USING (family) LEFT JOIN rule_rows USING (item_number)
GROUP BY book, family"""

CATALOG_AUDIT = f"""
WITH {NAMED_MEMBERS_CTE}, {rule_rows_cte("item_number")},
items AS (SELECT item_number FROM family_catalog UNION SELECT item_number FROM rule_rows),
counted AS (
    SELECT item_number,
           (SELECT count(*) FROM rule_rows r WHERE r.item_number = i.item_number) AS row_count,
           (SELECT count(*) FROM members m WHERE m.item_number = i.item_number) AS family_count,
           (SELECT count(*) FROM members m WHERE m.item_number = i.item_number
            AND family IN (SELECT configured_family FROM family_lists)) AS listed_count
    FROM items i WHERE item_number IS NOT NULL)
SELECT *, CASE WHEN row_count = 0 THEN 'no_rules' WHEN family_count = 0 THEN 'no_family'
               WHEN listed_count = 0 THEN 'not_listed' WHEN listed_count > 1 THEN 'several_families'
          END AS problem
FROM counted WHERE problem IS NOT NULL"""

FAMILY_SQUASH_SAVINGS = f"""
WITH {AIR_BODIES_CTE}, {NAMED_MEMBERS_CTE},
copies AS (
    SELECT *, count(*) OVER rule AS uses, row_number() OVER rule = 1 AS kept
    FROM instances LEFT JOIN members USING (item_number)
    WINDOW rule AS (PARTITION BY family, body))
SELECT family, count(DISTINCT item_number) AS item_count, count(*) AS instance_count,
       count(DISTINCT body) AS rule_count, count(*) FILTER (uses = 1) AS single_use_rules,
       sum(line_count)::BIGINT AS lines_before,
       (sum(line_count) FILTER (kept))::BIGINT AS lines_after,
       1 - lines_after::DOUBLE / lines_before AS saved_share
FROM copies GROUP BY family"""

_FIRST_INSTANCE_COLUMNS = """arg_min(item_number, instance_no) AS first_part,
    arg_min(rule_no, instance_no) AS first_rule_no, arg_min(line_type, instance_no) AS line_type"""

RULES_SHARED_ACROSS_FAMILIES = f"""
WITH {AIR_BODIES_CTE}, {NAMED_MEMBERS_CTE}
SELECT {_FIRST_INSTANCE_COLUMNS}, count(DISTINCT family) AS family_count,
       string_agg(DISTINCT family, ',' ORDER BY family) AS families,
       count(DISTINCT instance_no) AS number_of_appearances
FROM instances JOIN members USING (item_number) GROUP BY body HAVING family_count > 1"""

FAMILY_RULE_OVERLAP = f"""
WITH {CSER_BODIES_CTE}, {NAMED_MEMBERS_CTE},
held AS (
    SELECT *, count(*) OVER (PARTITION BY family) AS rules
    FROM (SELECT DISTINCT family, body FROM instances JOIN members USING (item_number)))
SELECT a.family AS family_a, b.family AS family_b, a.rules AS rules_a, b.rules AS rules_b,
       count(*) AS shared_rules, count(*)::DOUBLE / (a.rules + b.rules - count(*)) AS jaccard
FROM held a JOIN held b ON a.body = b.body AND a.family < b.family
GROUP BY a.family, b.family, a.rules, b.rules"""

ITEMS_MISSING_CORE_RULES = f"""
WITH {AIR_BODIES_CTE}, {NAMED_MEMBERS_CTE},
held AS (SELECT * FROM instances JOIN members USING (item_number)),
items AS (
    SELECT *, count(*) OVER (PARTITION BY family) AS family_items
    FROM (SELECT DISTINCT family, item_number FROM held)),
rules AS (
    SELECT family, body, {_FIRST_INSTANCE_COLUMNS}, count(DISTINCT item_number) AS holders
    FROM held GROUP BY family, body)
SELECT family, item_number, first_part, first_rule_no, line_type, holders, family_items
FROM items JOIN rules USING (family) ANTI JOIN held USING (family, item_number, body)
WHERE 4 * holders >= 3 * family_items"""

RULE_DRIFT_LINES = f"""
WITH {CSER_BODIES_CTE}, {NAMED_MEMBERS_CTE},
held AS (SELECT family, item_number, rule_no, body FROM instances JOIN members USING (item_number)),
standards AS (
    SELECT DISTINCT family, rule_no, body AS standard FROM held
    QUALIFY 2 * count(*) OVER (PARTITION BY family, rule_no, body)
            > count(*) OVER (PARTITION BY family, rule_no)),
judged AS (SELECT * FROM held JOIN standards USING (family, rule_no)),
spelled AS (SELECT body AS text, {CSER_CONTENT} FROM bodies JOIN lines USING ({CSER_KEY})),
both_sides AS (
    SELECT *, true AS own FROM judged JOIN spelled ON text = body
    UNION ALL SELECT *, false FROM judged JOIN spelled ON text = standard)
SELECT family, item_number, rule_no, {CSER_CONTENT},
       count(*) FILTER (own) AS item_lines, count(*) FILTER (NOT own) AS standard_lines
FROM both_sides GROUP BY ALL HAVING item_lines <> standard_lines"""
