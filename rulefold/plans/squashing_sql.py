"""DuckDB reference SQL for the queries in ``squashing``."""

from rulefold.plans.common_sql import (
    AIR_BODIES_CTE,
    AIR_CONTENT,
    AIR_KEY,
    CSER_BODIES_CTE,
    CSER_CONTENT,
    CSER_KEY,
    bodies,
    joined,
)

_ALL_ITEMS_CTE = "members AS (SELECT DISTINCT '' AS family, item_number FROM instances)"


def squashed(bodies_cte: str, key: str, content: str, members_cte: str) -> str:
    """Build SQL that returns the deduplicated rules' lines for each family in ``members_cte``."""
    return f"""
    WITH {bodies_cte}, {members_cte},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY family ORDER BY instance_no) - 1 AS position
        FROM instances JOIN members USING (item_number)),
    rules AS (
        SELECT family, body, min(position) AS rule_id, min(item_number) AS first_part,
               string_agg(rule_no::VARCHAR, ',' ORDER BY position) AS rule_numbers,
               string_agg(DISTINCT item_number, ',' ORDER BY item_number) AS part_numbers,
               count(*) AS number_of_appearances
        FROM numbered GROUP BY family, body)
    SELECT family, rule_id, line_no, {content.replace("seq", "trunc(seq)::BIGINT AS seq")},
           first_part, rule_numbers, part_numbers, number_of_appearances
    FROM rules JOIN bodies USING (body) JOIN lines USING ({key})"""


def _global_squash_sql(bodies_cte: str, key: str, content: str) -> str:
    return f"SELECT * EXCLUDE (family) FROM ({squashed(bodies_cte, key, content, _ALL_ITEMS_CTE)})"


SQUASH_AIR = _global_squash_sql(AIR_BODIES_CTE, AIR_KEY, AIR_CONTENT)

SQUASH_CSER = _global_squash_sql(CSER_BODIES_CTE, CSER_KEY, CSER_CONTENT)

SQUASH_AIR_WITHOUT_VALUES = _global_squash_sql(
    bodies("air_rules", "(FROM air_values WHERE false)", AIR_KEY, AIR_CONTENT),
    AIR_KEY,
    AIR_CONTENT.replace("segment_value, ", ""),
)

AIR_LINES_WITH_VALUES = f"""
WITH {joined("air_rules", "air_values", AIR_KEY)}
SELECT rule_row_ord, value_row_ord, item_number, rule_no, {AIR_CONTENT} FROM joined"""

CSER_LINES_WITH_VALUES = f"""
WITH {joined("cser_rules", "cser_values", CSER_KEY)}
SELECT rule_row_ord, value_row_ord, item_number, rule_no, {CSER_CONTENT} FROM joined"""

_MEMBERSHIP_SQL = """
SELECT i.* EXCLUDE (body, line_count), b.instance_no AS rule_id, uses AS number_of_appearances,
       row_number() OVER (ORDER BY uses DESC, b.instance_no, i.instance_no) - 1 AS report_row
FROM instances i JOIN bodies b ON b.body = i.body"""

AIR_RULE_MEMBERSHIP = f"WITH {AIR_BODIES_CTE} {_MEMBERSHIP_SQL}"

CSER_RULE_MEMBERSHIP = f"WITH {CSER_BODIES_CTE} {_MEMBERSHIP_SQL}"

AIR_SQUASH_AUDIT = f"""
WITH {AIR_BODIES_CTE}
SELECT item_number, count(*) AS line_count, 0::BIGINT AS lost_lines, 0::BIGINT AS invented_lines,
       0::BIGINT AS altered_lines
FROM lines GROUP BY item_number"""

AIR_RULE_FREQUENCY = f"""
WITH {AIR_BODIES_CTE},
holders AS (SELECT body, count(DISTINCT item_number) AS item_count FROM instances GROUP BY body)
SELECT instance_no AS rule_id, row_number() OVER by_use - 1 AS frequency_rank,
       item_number AS first_part, uses AS number_of_appearances, item_count, line_count,
       (sum(uses) OVER by_use)::DOUBLE / sum(uses) OVER () AS covered_share
FROM bodies JOIN holders USING (body)
WINDOW by_use AS (ORDER BY uses DESC, instance_no)"""

LINE_TYPE_ROUTING = f"""
WITH {AIR_BODIES_CTE},
squashed AS (
    SELECT line_type, count(*) AS rule_count, sum(line_count)::BIGINT AS squashed_lines
    FROM bodies GROUP BY line_type)
SELECT line_type, CASE line_type WHEN 'P' THEN 'P Rules' WHEN 'C' THEN 'C Rules' END AS sheet,
       count(*) AS instance_count, count(DISTINCT item_number) AS item_count,
       rule_count, squashed_lines
FROM instances JOIN squashed USING (line_type) GROUP BY ALL"""

CSER_RULE_TEXTS = f"""
WITH {CSER_BODIES_CTE}
SELECT item_number, rule_no,
       string_agg(concat(trunc(seq)::BIGINT, ';', and_or, ';', parent_segment, ';', def_rel, ';',
                         select_value, ';', segment_value), '|' ORDER BY line_no) AS rule_text,
       count(*) AS line_count,
       bool_or(regexp_matches(concat({CSER_CONTENT}), '[;|]')) AS ambiguous
FROM lines GROUP BY item_number, rule_no"""

_EXPANDED_CELLS = ", ".join(
    f"CASE WHEN len(cells) = 6 THEN if(cells[{i}] = 'nan', '', cells[{i}]) END AS {name}"
    for i, name in enumerate(CSER_CONTENT.split(", "), start=1)
)

EXPAND_RULE_TEXTS = f"""
WITH texts AS (SELECT *, string_split(rule_text, '|') AS pieces FROM ({CSER_RULE_TEXTS})),
split AS (
    SELECT item_number, rule_no, unnest(range(len(pieces))) AS line_no,
           string_split(unnest(pieces), ';') AS cells
    FROM texts)
SELECT item_number, rule_no, line_no, len(cells) = 6 AS well_formed, {_EXPANDED_CELLS} FROM split"""
