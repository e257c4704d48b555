"""DuckDB reference queries for the rule evaluation jobs."""

from trug.plans.inputs_sql import LABELLED_LINES, baskets, rule_mining_ctes

_ITEMS_BY_LIMIT = "SELECT unnest([4, 6]), purchase, label FROM purchased"

RULE_THRESHOLD_SWEEP_SQL = f"""
WITH RECURSIVE {LABELLED_LINES}, {rule_mining_ctes(_ITEMS_BY_LIMIT, "grp", 1, 30)},
offers AS (
    SELECT o.purchase, r.grp, r.freq, r.total, r.antecedent_freq
    FROM occurrences o JOIN rules r ON r.grp = o.grp AND r.antecedent = o.items
    ANTI JOIN contents c ON c.grp = o.grp AND c.purchase = o.purchase AND c.item = r.consequent
),
settings AS (
    SELECT *, unnest([30, 60]) AS confidence_pct
    FROM (SELECT *, unnest([1, 2, 5, 10]) AS support_pct FROM (SELECT unnest([4, 6]) AS size_limit))
)
SELECT *,
    (SELECT count(*) FROM baskets WHERE grp = size_limit) AS baskets,
    (SELECT count(*) FROM itemsets WHERE grp = size_limit AND 100 * freq >= support_pct * total)
        AS itemsets,
    (
        SELECT count(*) FROM rules WHERE grp = size_limit AND 100 * freq >= support_pct * total
            AND 100 * freq >= confidence_pct * antecedent_freq
    ) AS rules,
    (
        SELECT count(DISTINCT purchase) FROM offers
        WHERE grp = size_limit AND 100 * freq >= support_pct * total
            AND 100 * freq >= confidence_pct * antecedent_freq
    ) AS served_baskets
FROM settings"""

_ITEMS_BY_YEAR = (
    "SELECT year, purchase, label FROM purchased WHERE year IN (2023, 2024)"
)


def _year_measures_sql(year: int) -> str:
    return f"""
    (
        SELECT avg((list_has_all(items, r.antecedent) AND list_contains(items, r.consequent))::INT)
        FROM baskets WHERE grp = {year}
    ) AS support_{year},
    (
        SELECT avg(list_contains(items, r.consequent)::INT)
        FROM baskets WHERE grp = {year} AND list_has_all(items, r.antecedent)
    ) AS confidence_{year}"""


RULE_DRIFT_SQL = f"""
WITH RECURSIVE {LABELLED_LINES}, {rule_mining_ctes(_ITEMS_BY_YEAR)}
SELECT array_to_string(r.antecedent, '|') AS antecedent, consequent,
    CASE years WHEN [2023] THEN 'gone' WHEN [2024] THEN 'new' ELSE 'kept' END AS status,
    {_year_measures_sql(2023)}, {_year_measures_sql(2024)}
FROM (SELECT antecedent, consequent, list(grp) AS years FROM rules GROUP BY ALL) r"""

_TRAINING_ITEMS = (
    "SELECT 0, purchase, label FROM purchased WHERE charge_date <= 20240101"
)
_TEST_ITEMS = "SELECT 0, purchase, label FROM purchased WHERE charge_date > 20240101"

RULE_HOLDOUT_HIT_RATE_SQL = f"""
WITH RECURSIVE {LABELLED_LINES}, {rule_mining_ctes(_TRAINING_ITEMS)}, {baskets(_TEST_ITEMS, 4, "tests")},
holdings AS (SELECT purchase, unnest(items) AS label, true AS is_held FROM tests),
predictions AS (
    SELECT DISTINCT purchase, consequent AS label, true AS is_predicted
    FROM tests JOIN rules ON list_has_all(items, antecedent)
)
SELECT label, count(is_held) AS held, count(is_predicted) AS predicted,
    count(is_held AND is_predicted) AS hits,
    hits / nullif(held, 0) AS hit_rate, hits / nullif(predicted, 0) AS hit_precision
FROM holdings FULL JOIN predictions USING (purchase, label)
GROUP BY label"""
