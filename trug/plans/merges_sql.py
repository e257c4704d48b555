"""DuckDB reference queries for the first run of each merge job."""

from trug.plans.ingestion_sql import LATEST_PAGE_ORDER, PAGE_LINES
from trug.plans.inputs_sql import baskets

UPSERT_BOXES_SQL = """
SELECT * EXCLUDE (received_at)
FROM (SELECT * FROM cart_box UNION ALL BY NAME SELECT * FROM box_update)
QUALIFY row_number() OVER (
    PARTITION BY box_id ORDER BY updated_at DESC, update_id DESC NULLS LAST
) = 1"""

MERGE_PAGE_LINES_SQL = f"""
WITH {PAGE_LINES},
kept AS (SELECT DISTINCT * FROM cart_box_item),
winners AS (
    SELECT item_id, n.cart_box, n.variety, n.product_group,
        CASE WHEN s.stored_at IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
    FROM newest_lines n LEFT JOIN kept s USING (item_id)
    WHERE s.stored_at IS NULL OR n.fetched_at > s.stored_at
)
SELECT * FROM winners
UNION ALL
SELECT item_id, cart_box, variety, product_group, 'stored'
FROM kept ANTI JOIN winners USING (item_id)"""

REFRESH_CATALOGUE_SQL = f"""
WITH {PAGE_LINES},
fetched AS (
    SELECT key AS variety_id, product_group, color FROM page_varieties
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY {LATEST_PAGE_ORDER}) = 1
)
SELECT f.*, CASE
    WHEN v.variety_id IS NULL THEN 'added'
    WHEN f.product_group IS DISTINCT FROM v.product_group OR f.color IS DISTINCT FROM v.color
        THEN 'changed'
    ELSE 'kept'
END AS outcome
FROM fetched f LEFT JOIN variety v ON v.variety_id = f.variety_id
UNION ALL
SELECT *, 'kept' FROM variety ANTI JOIN fetched USING (variety_id)"""

_ITEMS = """
SELECT 0, b.purchase, l.product_group || ' ' || v.color
FROM ({}) l JOIN ({}) b ON b.box_id = l.cart_box JOIN ({}) v ON v.variety_id = l.variety
WHERE b.purchase IS NOT NULL AND l.product_group IS NOT NULL AND v.color IS NOT NULL"""
_ITEMS_BEFORE = _ITEMS.format("FROM cart_box_item", "FROM cart_box", "FROM variety")
_ITEMS_AFTER = _ITEMS.format(
    MERGE_PAGE_LINES_SQL, UPSERT_BOXES_SQL, REFRESH_CATALOGUE_SQL
)

SYNC_BASKETS_SQL = f"""
WITH {baskets(_ITEMS_BEFORE, 4, "earlier")}, {baskets(_ITEMS_AFTER, 4, "later")}
SELECT purchase, array_to_string(earlier.items, '|') AS labels_before,
    array_to_string(later.items, '|') AS labels_after,
    CASE
        WHEN earlier.items IS NULL THEN 'added'
        WHEN later.items IS NULL THEN 'removed'
        WHEN earlier.items = later.items THEN 'unchanged'
        ELSE 'changed'
    END AS outcome
FROM earlier FULL JOIN later USING (purchase)"""
