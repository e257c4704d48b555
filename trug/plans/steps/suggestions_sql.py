"""DuckDB reference queries for the steps that generate suggestions from baskets and requests."""

from trug.plans.inputs_sql import (
    CUSTOMER_SEEDS,
    DRAFTS,
    LABELLED_LINES,
    LIST_RULES,
    REQUESTED_KEYS,
    RULE_COLUMNS,
    STRONG_SHOP_RULES,
)
from trug.plans.requests_sql import LIST_PREDICTIONS
from trug.plans.scoring_sql import PREDICTION_COLUMNS, predictions

ITEMSETS_BY_FREQ_SQL = f"""
WITH RECURSIVE {STRONG_SHOP_RULES}
SELECT row_number() OVER (ORDER BY freq DESC, items) AS place,
    array_to_string(items, '|') AS itemset, freq
FROM itemsets"""

RULES_BY_CONFIDENCE_SQL = f"""
WITH RECURSIVE {STRONG_SHOP_RULES}
SELECT row_number() OVER (ORDER BY confidence, r.antecedent, consequent) AS place, {RULE_COLUMNS}
FROM rules r"""

SUGGESTIONS_RANKED_SQL = f"""
WITH RECURSIVE {STRONG_SHOP_RULES}, {predictions("baskets", "purchase")}
SELECT purchase, item_size, {PREDICTION_COLUMNS},
    row_number() OVER (ORDER BY item_size, labels DESC, purchase) AS place
FROM predictions"""

LIMIT_ROWS_SQL = f"WITH {LABELLED_LINES}, {CUSTOMER_SEEDS} SELECT * FROM latest_lines"

UNION_SEGMENT_PREDICTIONS_SQL = f"""
WITH RECURSIVE {LIST_RULES}, {LIST_PREDICTIONS}
SELECT customer, subset_id, list_name, array_to_string(labels, '|') AS prediction
FROM list_predictions WHERE len(labels) > 0"""

SPLIT_SEED_KEYS_SQL = (
    f"WITH {REQUESTED_KEYS} SELECT request_id, variety_id FROM requested_keys"
)

FILTER_VARIETY_KEYS_SQL = f"""
WITH {REQUESTED_KEYS} SELECT * FROM variety SEMI JOIN requested_keys USING (variety_id)"""

FILTER_REPLACEMENT_EDGES_SQL = f"""
WITH {REQUESTED_KEYS}
SELECT * FROM replacement
WHERE variety IN (SELECT variety_id FROM requested_keys)
    OR replace_with IN (SELECT variety_id FROM requested_keys)"""

LABEL_PRODUCT_GROUP_SQL = f"""
WITH {DRAFTS}
SELECT DISTINCT label, split_part(label, ' ', 1) AS product_group
FROM (SELECT unnest(items) AS label FROM drafts)"""

FILTER_PRODUCT_GROUPS_SQL = f"""
SELECT * FROM variety SEMI JOIN ({LABEL_PRODUCT_GROUP_SQL}) USING (product_group)"""
