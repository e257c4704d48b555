"""DuckDB reference queries for the order line jobs."""

from trug.plans.inputs_sql import (
    BASKET_COLUMNS,
    CATALOGUE_LABELS,
    LABELLED_LINES,
    LIST_ITEMS,
    MEMBERS,
    SHOP_ITEMS,
    baskets,
)

PURCHASED_LINES_SQL = f"""
WITH {LABELLED_LINES}
SELECT item_id, cart_box AS box_id, purchase, customer, charge_date, variety AS variety_id, label,
    year AS charge_year
FROM purchased"""

REJECTED_RECORDS_SQL = """
SELECT item_id, i.cart_box, i.variety, i.product_group,
    CASE
        WHEN b.box_id IS NULL THEN 'unknown_box'
        WHEN v.variety_id IS NULL THEN 'unknown_variety'
        WHEN v.color IS NULL THEN 'null_color'
        WHEN i.product_group IS NULL THEN 'null_group'
    END AS reason,
    count(*) AS copies
FROM cart_box_item i
LEFT JOIN cart_box b ON b.box_id = i.cart_box
LEFT JOIN variety v ON v.variety_id = i.variety
WHERE (b.box_id IS NULL OR b.purchase IS NOT NULL) AND reason IS NOT NULL
GROUP BY ALL"""

UNRESOLVABLE_LABELS_SQL = f"""
WITH {LABELLED_LINES}, {CATALOGUE_LABELS},
strays AS (
    SELECT label, count(*) AS line_count, count(DISTINCT purchase) AS purchase_count,
        split_part(label, ' ', 1) AS first_word
    FROM purchased ANTI JOIN catalogue USING (label) GROUP BY label
)
SELECT *, (SELECT count(*) FROM variety WHERE product_group = first_word) AS group_varieties
FROM strays"""

PURCHASE_BASKETS_SQL = f"""
WITH {LABELLED_LINES}, {baskets(SHOP_ITEMS, 6)}
SELECT purchase, {BASKET_COLUMNS} FROM baskets"""

LIST_BASKETS_SQL = f"""
WITH {LABELLED_LINES}, {MEMBERS}, {baskets(LIST_ITEMS, 4)}
SELECT grp AS list_name, purchase, {BASKET_COLUMNS} FROM baskets"""
