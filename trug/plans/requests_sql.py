"""DuckDB reference queries for the request seed jobs."""

from trug.plans.inputs_sql import (
    BASKET_COLUMNS,
    CATALOGUE_LABELS,
    CUSTOMER_SEEDS,
    LABELLED_LINES,
    LIST_RULES,
    REQUESTED_KEYS,
    VARIETY_SEEDS,
)
from trug.plans.scoring_sql import PREDICTION_COLUMNS

SEED_SUBSETS = f"""{CUSTOMER_SEEDS},
seed_labels AS (SELECT customer, unnest(items) AS label FROM customer_seeds),
grown AS (
    SELECT customer, [label] AS items FROM seed_labels
    UNION ALL
    SELECT customer, list_append(items, label)
    FROM grown JOIN seed_labels USING (customer) WHERE label > items[-1]
),
subsets AS (
    SELECT *, (
        row_number() OVER (PARTITION BY customer ORDER BY len(items) DESC, items) - 1
    )::VARCHAR AS subset_id
    FROM grown
)"""

# Requires the LIST_RULES CTEs. Produces one row per subset and customer list that has baskets.
LIST_PREDICTIONS = f"""{SEED_SUBSETS},
list_predictions AS (
    SELECT customer, subset_id, items, s.grp AS list_name,
        list_sort(list_distinct(list(consequent))) AS labels
    FROM (SELECT *, unnest((SELECT list(grp) FROM totals)) AS grp FROM subsets) s
    LEFT JOIN rules r ON r.grp = s.grp
        AND list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
    GROUP BY ALL
)"""

SEED_FROM_CUSTOMER_SQL = f"""
WITH {LABELLED_LINES}, {CUSTOMER_SEEDS}
SELECT customer, array_to_string(items, '|') AS seed, len(items)::INT AS seed_size
FROM customer_seeds"""

SEED_FROM_VARIETIES_SQL = f"""
WITH {REQUESTED_KEYS}, {CATALOGUE_LABELS}
SELECT request_id, count(*)::INT AS key_count,
    (count(*) - count(c.variety_id))::INT AS unknown_keys,
    (count(c.variety_id) - count(label))::INT AS unlabelled_keys,
    coalesce(string_agg(DISTINCT label, '|' ORDER BY label), '') AS seed,
    count(DISTINCT label)::INT AS seed_size
FROM requested_keys k LEFT JOIN catalogue c ON c.variety_id = k.variety_id
GROUP BY request_id"""

SEED_SUBSETS_SQL = f"""
WITH RECURSIVE {LABELLED_LINES}, {SEED_SUBSETS}
SELECT customer, subset_id, {BASKET_COLUMNS} FROM subsets"""

SUBSET_PREDICTIONS_SQL = f"""
WITH RECURSIVE {LIST_RULES}, {LIST_PREDICTIONS}
SELECT request_id, {PREDICTION_COLUMNS}, {BASKET_COLUMNS}
FROM suggestion_request JOIN list_predictions USING (customer)
QUALIFY row_number() OVER (PARTITION BY request_id, labels ORDER BY item_size, item_labels) = 1"""

SUGGESTED_LABELS_SQL = f"""
WITH RECURSIVE {LIST_RULES}, {REQUESTED_KEYS}, {CATALOGUE_LABELS}, {VARIETY_SEEDS}
SELECT request_id, consequent AS label, count(*) AS rule_count,
    count(DISTINCT grp)::INT AS list_count, max(confidence) AS best_confidence,
    list_contains(items, consequent) AS in_seed
FROM variety_seeds JOIN rules ON list_has_all(items, antecedent)
GROUP BY ALL"""
