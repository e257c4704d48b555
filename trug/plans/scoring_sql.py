"""DuckDB reference queries for the scoring jobs."""

from trug.plans.inputs_sql import DRAFTS, LIST_RULES, SHOP_RULES, STRONG_SHOP_RULES


def predictions(baskets_table: str, key_col: str) -> str:
    """Build the ``predictions`` CTE: each basket's key, size and sorted predicted labels."""
    return f"""
predictions AS (
    SELECT {key_col}, len(items)::INT AS item_size, list_sort(list_distinct(list(consequent))) AS labels
    FROM {baskets_table} LEFT JOIN rules
        ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
    GROUP BY ALL
)"""


PREDICTION_COLUMNS = """
coalesce(array_to_string(labels, '|'), '') AS prediction, len(labels)::INT AS prediction_size"""

BASKET_SUGGESTIONS_SQL = f"""
WITH RECURSIVE {STRONG_SHOP_RULES}, {predictions("baskets", "purchase")}
SELECT purchase, item_size, {PREDICTION_COLUMNS} FROM predictions"""

APPLY_RULES_SQL = f"""
WITH RECURSIVE {SHOP_RULES}, {DRAFTS}, {predictions("drafts", "basket_id")}
SELECT basket_id, item_size, {PREDICTION_COLUMNS} FROM predictions"""

OPEN_CART_SUGGESTIONS_SQL = f"""
WITH RECURSIVE {SHOP_RULES},
carts AS (
    SELECT cart_box AS box_id, list(DISTINCT label) AS items
    FROM labelled WHERE purchase IS NULL GROUP BY ALL
),
candidates AS (
    SELECT box_id, consequent AS label, max(confidence) AS confidence
    FROM carts
    JOIN rules ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
    GROUP BY ALL
)
SELECT box_id,
    row_number() OVER (PARTITION BY box_id ORDER BY confidence DESC, label)::INT AS place,
    label, confidence
FROM candidates QUALIFY place <= 3"""

TOP_SUGGESTIONS_PER_CUSTOMER_SQL = f"""
WITH RECURSIVE {LIST_RULES},
histories AS (SELECT customer, list(DISTINCT label) AS items FROM purchased GROUP BY ALL),
candidates AS (
    SELECT list_name, customer, consequent AS label, max(confidence) AS confidence
    FROM histories JOIN members USING (customer)
    JOIN rules ON grp = list_name
        AND list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
    GROUP BY ALL
)
SELECT list_name, customer,
    row_number() OVER (PARTITION BY list_name, customer ORDER BY confidence DESC, label)::INT
        AS place,
    label, confidence
FROM candidates QUALIFY place <= 5"""
