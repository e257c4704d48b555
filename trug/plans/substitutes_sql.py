"""DuckDB reference queries for the variety and replacement jobs."""

from trug.plans.inputs_sql import (
    BOXED_LINES,
    CATALOGUE_LABELS,
    DRAFTS,
    LINKS,
    REQUESTED_KEYS,
)

VARIETIES_FOR_LABELS_SQL = f"""
WITH {DRAFTS}, {CATALOGUE_LABELS}
SELECT basket_id, variety_id, label
FROM (SELECT basket_id, unnest(items) AS label FROM drafts) JOIN catalogue USING (label)"""

REPLACEMENT_VARIETIES_SQL = f"""
WITH {REQUESTED_KEYS}, {LINKS}
SELECT k.request_id, neighbour AS variety_id, count(*)::INT AS replaces
FROM requested_keys k JOIN links ON node = k.variety_id
ANTI JOIN requested_keys own ON own.request_id = k.request_id AND own.variety_id = neighbour
GROUP BY ALL"""

REPLACEMENT_FAMILIES_SQL = f"""
WITH RECURSIVE {BOXED_LINES}, {LINKS},
all_keys AS (
    SELECT variety_id FROM variety UNION SELECT unnest([variety, replace_with]) FROM replacement
),
reach AS (
    SELECT variety_id, variety_id AS reached FROM all_keys WHERE variety_id IS NOT NULL
    UNION
    SELECT variety_id, neighbour FROM reach JOIN links ON node = reached
),
families AS (
    SELECT variety_id, min(reached) AS family, count(*) AS family_size FROM reach GROUP BY ALL
),
demand AS (
    SELECT family, count(DISTINCT purchase) AS family_purchases
    FROM families LEFT JOIN boxed ON variety = variety_id GROUP BY family
)
SELECT * FROM families JOIN demand USING (family)"""

NEAREST_SELLING_REPLACEMENT_SQL = f"""
WITH RECURSIVE {BOXED_LINES}, {LINKS},
selling AS (
    SELECT v.variety_id AS substitute, count(*) AS recent_lines
    FROM boxed b JOIN variety v ON v.variety_id = b.variety
    WHERE purchase IS NOT NULL AND charge_date > 20240101 GROUP BY ALL
),
retired AS (SELECT variety_id FROM variety ANTI JOIN selling ON substitute = variety_id),
rings AS (
    SELECT variety_id, 0 AS hops, [variety_id] AS ring, [variety_id] AS seen FROM retired
    UNION ALL
    SELECT variety_id, hops + 1, list(DISTINCT neighbour), seen || list(DISTINCT neighbour)
    FROM (SELECT *, unnest(ring) AS node FROM rings) JOIN links USING (node)
    WHERE NOT list_contains(seen, neighbour)
    GROUP BY variety_id, hops, seen
),
nearest AS (
    SELECT variety_id, substitute, hops, recent_lines
    FROM (SELECT *, unnest(ring) AS substitute FROM rings) JOIN selling USING (substitute)
    QUALIFY row_number() OVER (
        PARTITION BY variety_id ORDER BY hops, recent_lines DESC, substitute
    ) = 1
)
SELECT * FROM retired LEFT JOIN nearest USING (variety_id)"""
