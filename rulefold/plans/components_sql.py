"""DuckDB reference SQL for the queries in ``components``."""

# paths: a breadth-first search from every item that tracks visited items to terminate on cycles.
_GRAPH_CTE = """mentions AS (
    SELECT item_number, second_item_number AS component FROM air_rules
    WHERE item_number <> '' AND second_item_number <> ''),
uses AS (SELECT DISTINCT * FROM mentions),
statuses AS (
    SELECT item_number_k01 AS component,
           if(bool_and(coalesce(stocking_type_code_k02, '') = 'O'), 'obsolete', 'active') AS status
    FROM master_items GROUP BY 1),
waves(item_number, depth, wave, seen) AS (
    SELECT item_number, 1::BIGINT, list(component), list(component) FROM uses GROUP BY item_number
    UNION ALL
    SELECT w.item_number, depth + 1, list(DISTINCT component),
           list_concat(any_value(seen), list(DISTINCT component))
    FROM (SELECT *, unnest(wave) AS via FROM waves) w JOIN uses u ON u.item_number = via
    WHERE NOT list_contains(seen, component) GROUP BY w.item_number, depth),
paths AS (SELECT item_number, unnest(wave) AS component, depth FROM waves)"""

COMPONENT_WHERE_USED = f"""
WITH RECURSIVE {_GRAPH_CTE}
SELECT component, coalesce(status, 'unknown') AS master_status, count(*) AS line_count,
       count(DISTINCT item_number) AS item_count, min(item_number) AS first_part
FROM mentions LEFT JOIN statuses USING (component) GROUP BY ALL"""

COMPONENT_EXPLOSION = f"WITH RECURSIVE {_GRAPH_CTE} SELECT * FROM paths"

COMPONENT_CYCLES = f"""
WITH RECURSIVE {_GRAPH_CTE}
SELECT there.item_number, min(there.component) AS cycle_id, count(*) AS cycle_size
FROM paths there JOIN paths back
ON back.item_number = there.component AND back.component = there.item_number
GROUP BY there.item_number"""

ASSEMBLY_LEVELS = f"""
WITH RECURSIVE {_GRAPH_CTE},
items AS (SELECT item_number FROM uses UNION SELECT component FROM uses),
endless AS (
    SELECT item_number FROM paths
    WHERE component IN (SELECT component FROM paths WHERE component = item_number)),
finite_uses AS (SELECT * FROM uses ANTI JOIN endless USING (item_number)),
climbs(item_number, steps) AS (
    SELECT item_number, 0::BIGINT FROM items ANTI JOIN uses USING (item_number)
    UNION SELECT u.item_number, steps + 1
    FROM climbs c JOIN finite_uses u ON component = c.item_number)
SELECT item_number,
       (SELECT max(steps) FROM climbs c WHERE c.item_number = i.item_number) AS assembly_level,
       (SELECT count(*) FROM uses u WHERE u.item_number = i.item_number) AS direct_components
FROM items i"""

OBSOLETE_COMPONENT_IMPACT = f"""
WITH RECURSIVE {_GRAPH_CTE}
SELECT item_number, min(depth) AS depth,
       first(component ORDER BY depth, component) AS nearest_obsolete, count(*) AS obsolete_count
FROM paths JOIN statuses USING (component) WHERE status = 'obsolete' GROUP BY item_number"""
