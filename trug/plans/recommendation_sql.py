"""DuckDB reference queries for recommendations based on predefined customer lists."""

from trug.plans.inputs_sql import (
    CATALOGUE_LABELS,
    CUSTOMER_SEEDS,
    LINKS,
    LIST_RULES,
    REQUESTED_KEYS,
    VARIETY_SEEDS,
)

BY_CUSTOMER = """
SELECT request_id, items FROM suggestion_request JOIN customer_seeds USING (customer)"""
BY_VARIETIES = "SELECT request_id, items FROM variety_seeds"


def answers(rule_ctes: str, seeds_query: str) -> str:
    """Build SQL that applies the rules to a query of ``(request_id, items)`` seeds."""
    return f"""
WITH RECURSIVE {rule_ctes}, {CUSTOMER_SEEDS}, {REQUESTED_KEYS}, {CATALOGUE_LABELS}, {VARIETY_SEEDS},
{LINKS},
suggested AS (
    SELECT DISTINCT request_id, variety_id
    FROM ({seeds_query}) JOIN rules ON list_has_all(items, antecedent)
    JOIN catalogue ON label = consequent
),
nearby AS (
    SELECT request_id, neighbour AS variety_id FROM suggested JOIN links ON node = variety_id
    EXCEPT
    SELECT * FROM suggested
)
SELECT *, 'suggested' AS kind FROM suggested
UNION ALL
SELECT *, 'replacement' FROM nearby"""


RECOMMEND_FOR_CUSTOMER_SQL = answers(LIST_RULES, BY_CUSTOMER)

RECOMMEND_FOR_VARIETIES_SQL = answers(LIST_RULES, BY_VARIETIES)
