"""DuckDB reference queries for the steps that build baskets from the input tables."""

from trug.plans.ingestion_sql import LATEST_PAGE_ORDER, PAGE_LINES
from trug.plans.inputs_sql import (
    BASKET_COLUMNS,
    DRAFTS,
    LABELLED_LINES,
    SHOP_ITEMS,
    baskets,
)

SCAN_TABLE_SQL = "SELECT * FROM cart_box"

EXTRACT_FETCHED_MODELS_SQL = f"""
WITH {PAGE_LINES}
SELECT model_name, key, * EXCLUDE (model_name, key, fetched_at)
FROM (
    SELECT 'cart_box' AS model_name, * FROM page_boxes
    UNION ALL BY NAME
    SELECT 'variety' AS model_name, * FROM page_varieties
)
QUALIFY row_number() OVER (PARTITION BY model_name, key ORDER BY {LATEST_PAGE_ORDER}) = 1"""

WRITE_RESULTS_SQL = f"""
WITH {LABELLED_LINES}, {baskets(SHOP_ITEMS, 0)}
SELECT purchase, {BASKET_COLUMNS} FROM baskets"""

FILTER_PURCHASED_SQL = "SELECT * FROM cart_box WHERE purchase IS NOT NULL"

FILTER_CUSTOMERS_SQL = "SELECT * FROM cart_box SEMI JOIN customer_list USING (customer)"

FILTER_CHARGED_AFTER_SQL = "SELECT * FROM cart_box WHERE charge_date > 20230101"

FILTER_SPECIAL_BOX_SQL = "SELECT * FROM cart_box WHERE variety = 'box-assorted'"

JOIN_ITEM_BOX_SQL = """
SELECT i.* EXCLUDE (stored_at), purchase, customer, charge_date
FROM cart_box_item i JOIN cart_box b ON b.box_id = i.cart_box"""

JOIN_ITEM_VARIETY_SQL = """
SELECT i.* EXCLUDE (stored_at), color, i.product_group || ' ' || color AS label
FROM cart_box_item i JOIN variety v ON v.variety_id = i.variety"""

ITEM_LABEL_SQL = f"""
SELECT product_group, color, label, count(*) AS line_rows
FROM ({JOIN_ITEM_VARIETY_SQL}) GROUP BY ALL"""

FILTER_BASKET_SIZE_SQL = f"""
WITH {LABELLED_LINES}, {baskets(SHOP_ITEMS, 4)}
SELECT purchase, {BASKET_COLUMNS} FROM baskets"""

MERGE_BASKET_ITEMS_SQL = f"""
WITH {LABELLED_LINES}
SELECT customer, {BASKET_COLUMNS}
FROM (SELECT customer, list_sort(list(DISTINCT label)) AS items FROM purchased GROUP BY customer)
WHERE customer IS NOT NULL"""

BASKETS_FROM_ROWS_SQL = f"WITH {DRAFTS} SELECT basket_id, {BASKET_COLUMNS} FROM drafts"
