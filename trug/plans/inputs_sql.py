"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The ``*_sql`` modules define each job's expected result as plain DuckDB SQL over the input tables.
The queries favour readability over scalability, and the tests compare job outputs against them.
"""

BOXED_LINES = """
boxed AS (
    SELECT DISTINCT i.*, b.purchase, b.customer, b.charge_date, b.charge_date // 10000 AS year
    FROM cart_box_item i JOIN cart_box b ON b.box_id = i.cart_box
)"""

LABELLED_LINES = f"""{BOXED_LINES},
labelled AS (
    SELECT l.*, l.product_group || ' ' || v.color AS label
    FROM boxed l JOIN variety v ON v.variety_id = l.variety
    WHERE l.product_group IS NOT NULL AND v.color IS NOT NULL
),
purchased AS (SELECT * FROM labelled WHERE purchase IS NOT NULL)"""

MEMBERS = "members AS (SELECT DISTINCT list_name, customer FROM customer_list)"

CATALOGUE_LABELS = """
catalogue AS (SELECT variety_id, product_group || ' ' || color AS label FROM variety)"""

LINKS = """
links AS (
    SELECT variety AS node, replace_with AS neighbour FROM replacement WHERE variety <> replace_with
    UNION
    SELECT replace_with, variety FROM replacement WHERE variety <> replace_with
)"""

REQUESTED_KEYS = """
requested_keys AS (
    SELECT DISTINCT request_id, customer, unnest(string_split(varieties, ',')) AS variety_id
    FROM suggestion_request
)"""

DRAFTS = """
drafts AS (
    SELECT basket_id, list_sort(list_distinct(coalesce(item_labels, []))) AS items FROM draft_basket
)"""

# Depends on LABELLED_LINES.
CUSTOMER_SEEDS = """
latest_lines AS (
    SELECT customer, charge_date, item_id, label, row_number() OVER (
        PARTITION BY customer ORDER BY charge_date DESC NULLS LAST, item_id
    )::INT AS place
    FROM purchased WHERE customer IS NOT NULL
    QUALIFY place <= 3
),
customer_seeds AS (
    SELECT customer, list_sort(list(DISTINCT label)) AS items FROM latest_lines GROUP BY customer
)"""

# Depends on REQUESTED_KEYS and CATALOGUE_LABELS.
VARIETY_SEEDS = """
variety_seeds AS (
    SELECT request_id, list(DISTINCT label) AS items
    FROM requested_keys JOIN catalogue USING (variety_id)
    WHERE customer IS NULL AND label IS NOT NULL
    GROUP BY request_id
)"""

SHOP_ITEMS = "SELECT 0, purchase, label FROM purchased"
LIST_ITEMS = (
    "SELECT list_name, purchase, label FROM purchased JOIN members USING (customer)"
)

RULE_COLUMNS = """
array_to_string(antecedent, '|') AS antecedent, consequent, freq, support, confidence, lift"""

BASKET_COLUMNS = """
coalesce(array_to_string(items, '|'), '') AS item_labels, len(items)::INT AS item_size"""


def baskets(items_sql: str, size_limit: int | str, cte_name: str = "baskets") -> str:
    """Build a ``baskets(grp, purchase, items)`` CTE from a ``(group, purchase, item)`` query."""
    return f"""
{cte_name} AS (
    SELECT grp, purchase, list_sort(list(DISTINCT item)) AS items
    FROM ({items_sql}) entries(grp, purchase, item)
    GROUP BY grp, purchase HAVING count(DISTINCT item) > {size_limit}
)"""


def rule_mining_ctes(
    items_sql: str,
    size_limit: int | str = 4,
    support_pct: int = 2,
    confidence_pct: int = 30,
) -> str:
    """Each group's ``baskets``, ``totals``, ``itemsets`` and ``rules``, under WITH RECURSIVE."""
    return f"""{baskets(items_sql, size_limit)},
totals AS (SELECT grp, count(*) AS total FROM baskets GROUP BY grp),
contents AS (
    SELECT grp, total, purchase, unnest(items) AS item FROM baskets JOIN totals USING (grp)
),
occurrences AS (
    SELECT grp, total, purchase, [item] AS items FROM contents
    QUALIFY 100 * count(*) OVER (PARTITION BY grp, item) >= {support_pct} * total
    UNION ALL
    SELECT o.grp, o.total, o.purchase, list_append(o.items, c.item)
    FROM occurrences o JOIN contents c
        ON c.grp = o.grp AND c.purchase = o.purchase AND c.item > o.items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY o.grp, o.items, c.item) >= {support_pct} * o.total
),
itemsets AS (SELECT grp, total, items, count(*) AS freq FROM occurrences GROUP BY ALL),
rules AS (
    SELECT w.grp, w.total, a.items AS antecedent, w.consequent, w.freq, a.freq AS antecedent_freq,
        w.freq / w.total AS support, w.freq / a.freq AS confidence,
        (w.freq / a.freq) / (c.freq / w.total) AS lift
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets) w
    JOIN itemsets a ON a.grp = w.grp AND a.items = list_filter(w.items, lambda x: x <> w.consequent)
    JOIN itemsets c ON c.grp = w.grp AND c.items = [w.consequent]
    WHERE 100 * w.freq >= {confidence_pct} * a.freq
)"""


def profiled(product_expr: str = "product_group", lines: str = "boxed") -> str:
    """Build the customer profile CTEs.

    Defines ``bought``, ``vocabulary`` and ``profiles(customer, product_count, items, slots)``.
    """
    return f"""
bought AS (
    SELECT DISTINCT customer, {product_expr} AS product FROM {lines}
    WHERE purchase IS NOT NULL AND customer IS NOT NULL AND charge_date > 20230101
        AND ({product_expr}) IS NOT NULL
),
vocabulary AS (
    SELECT product, (row_number() OVER (ORDER BY product) - 1)::INT AS slot
    FROM bought GROUP BY product
),
profiles AS (
    SELECT customer, count(*)::INT AS product_count,
        list_sort(list(product)) AS items, list_sort(list(slot)) AS slots
    FROM bought JOIN vocabulary USING (product) GROUP BY customer HAVING count(*) > 3
)"""


def buyer_measure_ctes(boxes_table: str = "cart_box") -> str:
    """Build the ``measures`` and ``scores`` (z-score) CTEs for special-box buyers."""

    def zscore(column: str) -> str:
        stddev = f"nullif(stddev_samp({column}) OVER (), 0)"
        return f"coalesce(({column} - avg({column}) OVER ()) / {stddev}, 0)"

    return f"""
measures AS (
    SELECT customer, avg(current_percentage) AS current_percentage, count(*) AS box_count,
        avg(total_items) AS total_items
    FROM {boxes_table}
    WHERE variety = 'box-assorted' AND purchase IS NOT NULL AND customer IS NOT NULL
    GROUP BY customer
),
scores AS (
    SELECT *, {zscore("current_percentage")} AS acurrent_percentage,
        {zscore("box_count")} AS acount, {zscore("total_items")} AS atotal_items
    FROM measures
)"""


SHOP_RULES = f"{LABELLED_LINES}, {rule_mining_ctes(SHOP_ITEMS)}"
STRONG_SHOP_RULES = f"{LABELLED_LINES}, {rule_mining_ctes(SHOP_ITEMS, 6, 10, 60)}"
LIST_RULES = f"{LABELLED_LINES}, {MEMBERS}, {rule_mining_ctes(LIST_ITEMS)}"

PROFILE_VECTORS = """
SELECT customer, product_count, (
    SELECT string_agg(list_contains(slots, slot)::INT, '' ORDER BY slot) FROM vocabulary
) AS products
FROM profiles"""
