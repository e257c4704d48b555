"""DuckDB reference SQL for the basket streams' output after all input is processed."""

from trug.plans.inputs_sql import LABELLED_LINES, RULE_COLUMNS, SHOP_RULES

STREAM_BASKETS_SQL = f"""
WITH {LABELLED_LINES}
SELECT purchase, string_agg(DISTINCT label, '|' ORDER BY label) AS item_labels,
    count(DISTINCT label)::INT AS item_size, count(DISTINCT item_id) AS line_count,
    max(stored_at) AS last_stored_at
FROM purchased GROUP BY purchase"""

STREAM_PAIR_RULES_SQL = f"""
WITH RECURSIVE {SHOP_RULES}
SELECT {RULE_COLUMNS} FROM rules r WHERE len(r.antecedent) = 1"""
