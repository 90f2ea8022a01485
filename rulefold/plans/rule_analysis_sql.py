"""DuckDB reference SQL for the exact and approximate queries in ``rule_analysis``."""

from rulefold.plans.common_sql import (
    AIR_BODIES_CTE,
    AIR_CONTENT,
    AIR_KEY,
    CSER_BODIES_CTE,
    NAMED_MEMBERS_CTE,
)

EQUIVALENT_RULES = f"""
WITH {AIR_BODIES_CTE},
ranked AS (
    SELECT * REPLACE (dense_rank() OVER (PARTITION BY instance_no ORDER BY seq NULLS FIRST) AS seq)
    FROM lines JOIN (SELECT {AIR_KEY}, instance_no FROM bodies) USING ({AIR_KEY})),
forms AS (
    SELECT instance_no, list_sort(list(DISTINCT to_json(struct_pack({AIR_CONTENT}))::VARCHAR))
           AS form
    FROM ranked GROUP BY instance_no)
SELECT item_number AS first_part, rule_no AS first_rule_no, line_type,
       arg_min(item_number, instance_no) OVER alike AS class_part,
       arg_min(rule_no, instance_no) OVER alike AS class_rule_no,
       count(*) OVER alike AS class_rules, (sum(uses) OVER alike)::BIGINT AS class_appearances
FROM bodies JOIN forms USING (instance_no) WINDOW alike AS (PARTITION BY form)"""

_NEIGHBOURS_CTE = f"""spelled AS (
    SELECT instance_no, line_count, line_no, line
    FROM lines JOIN bodies USING ({AIR_KEY}) WHERE line_count >= 3),
neighbours AS (
    SELECT a.instance_no AS one, b.instance_no AS other,
           (line_count * (line_count - 1) // 2 - sum(line_no))::BIGINT AS differing_line
    FROM spelled a JOIN spelled b USING (line_count, line_no, line)
    GROUP BY one, other, line_count HAVING count(*) = line_count - 1)"""

NEAR_DUPLICATE_RULES = f"""
WITH {AIR_BODIES_CTE}, {_NEIGHBOURS_CTE}
SELECT a.item_number AS first_part, a.rule_no AS first_rule_no, a.line_type,
       count(*) OVER (PARTITION BY one) AS neighbour_count, b.item_number AS best_part,
       b.rule_no AS best_rule_no, b.uses AS best_appearances, differing_line AS line_no
FROM neighbours JOIN bodies a ON a.instance_no = one JOIN bodies b ON b.instance_no = other
QUALIFY row_number() OVER (PARTITION BY one ORDER BY b.uses DESC, other) = 1"""

RULE_VARIANT_CLUSTERS = f"""
WITH RECURSIVE {AIR_BODIES_CTE}, {_NEIGHBOURS_CTE},
linked(rule, member) AS (
    SELECT instance_no, instance_no FROM bodies
    UNION SELECT rule, other FROM linked JOIN neighbours ON one = member)
SELECT a.item_number AS first_part, a.rule_no AS first_rule_no, a.line_type,
       first(b.item_number ORDER BY b.uses DESC, member) AS standard_part,
       first(b.rule_no ORDER BY b.uses DESC, member) AS standard_rule_no,
       count(*) AS cluster_rules, sum(b.uses)::BIGINT AS cluster_appearances
FROM linked JOIN bodies a ON a.instance_no = rule JOIN bodies b ON b.instance_no = member
GROUP BY ALL"""

REDUNDANT_RULES_WITHIN_ITEM = f"""
WITH {CSER_BODIES_CTE}
SELECT item_number, rule_no, min(rule_no) OVER alike AS kept_rule_no,
       count(*) OVER alike AS copies, line_count
FROM instances WINDOW alike AS (PARTITION BY item_number, body) QUALIFY rule_no > kept_rule_no"""

_ITEM_RULES_CTE = """holdings AS (
    SELECT DISTINCT i.item_number, b.instance_no AS rule
    FROM instances i JOIN bodies b USING (body)),
rule_sets AS (SELECT item_number, list(rule ORDER BY rule) AS rules FROM holdings GROUP BY 1)"""

IDENTICAL_RULE_SET_ITEMS = f"""
WITH {AIR_BODIES_CTE}, {_ITEM_RULES_CTE}
SELECT item_number, min(item_number) OVER alike AS representative,
       count(*) OVER alike AS group_size, len(rules) AS rule_count
FROM rule_sets WINDOW alike AS (PARTITION BY rules)"""

SIMILAR_RULE_SETS = f"""
WITH {AIR_BODIES_CTE}, {_ITEM_RULES_CTE},
elements AS (
    SELECT item, len(rules) AS size, unnest(rules) AS rule
    FROM (SELECT rules, min(item_number) AS item FROM rule_sets GROUP BY rules))
SELECT a.item AS item_a, b.item AS item_b, count(*) AS shared_rules,
       count(*)::DOUBLE / (a.size + b.size - count(*)) AS jaccard
FROM elements a JOIN elements b ON a.rule = b.rule AND a.item < b.item
GROUP BY a.item, b.item, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""

RULE_ASSOCIATIONS = f"""
WITH {CSER_BODIES_CTE}, {_ITEM_RULES_CTE},
held AS (
    SELECT h.item_number AS holder, rule, b.item_number AS part, rule_no,
           count(*) OVER (PARTITION BY rule) AS items
    FROM holdings h JOIN bodies b ON rule = instance_no)
SELECT a.part AS if_part, a.rule_no AS if_rule_no, b.part AS then_part, b.rule_no AS then_rule_no,
       a.items AS if_items, b.items AS then_items, count(*) AS both_items,
       count(*)::DOUBLE / a.items AS confidence
FROM held a JOIN held b ON a.holder = b.holder AND a.rule <> b.rule
GROUP BY 1, 2, 3, 4, 5, 6 HAVING both_items >= 5 AND 10 * both_items >= 9 * if_items"""

SEGMENT_VALUE_USAGE = """
WITH mentions(air, item_number, parent_segment, option_value) AS (
    SELECT true, item_number, parent_segment, select_value FROM air_rules
    UNION ALL SELECT true, item_number, parent_segment, segment_value FROM air_values
    UNION ALL SELECT false, item_number, parent_segment, select_value FROM cser_rules
    UNION ALL SELECT false, item_number, parent_segment, segment_value FROM cser_values)
SELECT parent_segment, option_value, count(*) FILTER (air) AS air_mentions,
       count(*) FILTER (NOT air) AS cser_mentions, count(DISTINCT item_number) AS item_count
FROM mentions WHERE option_value IS NOT NULL GROUP BY ALL"""

# Exact baselines for the three approximate queries.

EXACT_DISTINCT_RULES = f"""
WITH {AIR_BODIES_CTE}, {NAMED_MEMBERS_CTE}
SELECT family, count(*) AS instance_count, count(DISTINCT body) AS rules
FROM (SELECT family, body FROM instances JOIN members USING (item_number)
      UNION ALL SELECT NULL, body FROM instances)
GROUP BY family"""

EXACT_RULE_SIZES = f"""
WITH {AIR_BODIES_CTE} SELECT line_type, list(line_count) AS sizes FROM instances GROUP BY line_type"""

EXACT_VALUE_COUNTS = """
SELECT parent_segment, segment_value, count(*) AS row_count
FROM air_values WHERE segment_value IS NOT NULL GROUP BY ALL"""
