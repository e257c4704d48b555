"""DuckDB reference queries for the mining jobs."""

from trug.plans.inputs_sql import (
    BOXED_LINES,
    LABELLED_LINES,
    LIST_ITEMS,
    LIST_RULES,
    MEMBERS,
    RULE_COLUMNS,
    SHOP_ITEMS,
    SHOP_RULES,
    STRONG_SHOP_RULES,
    baskets,
    rule_mining_ctes,
)

FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {STRONG_SHOP_RULES}
SELECT array_to_string(items, '|') AS itemset, len(items)::INT AS item_size, freq FROM itemsets"""

ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {SHOP_RULES}
SELECT {RULE_COLUMNS} FROM rules"""

_VARIETY_ITEMS = """
SELECT 0, purchase, variety FROM boxed WHERE purchase IS NOT NULL AND variety IS NOT NULL"""

VARIETY_RULES_SQL = f"""
WITH RECURSIVE {BOXED_LINES}, {rule_mining_ctes(_VARIETY_ITEMS)}
SELECT {RULE_COLUMNS} FROM rules"""

LIST_RULES_SQL = f"""
WITH RECURSIVE {LIST_RULES}
SELECT grp AS list_name, {RULE_COLUMNS} FROM rules"""

NONREDUNDANT_RULES_SQL = f"""
WITH RECURSIVE {LABELLED_LINES}, {MEMBERS}, {rule_mining_ctes(LIST_ITEMS, confidence_pct=0)}
SELECT r.grp AS list_name, array_to_string(r.antecedent, '|') AS antecedent, r.consequent, r.freq,
    r.confidence, max(s.confidence) FILTER (s.antecedent <> r.antecedent) AS shorter_confidence
FROM rules r JOIN rules s
    ON s.grp = r.grp AND s.consequent = r.consequent AND list_has_all(r.antecedent, s.antecedent)
WHERE 100 * r.freq >= 30 * r.antecedent_freq
GROUP BY r.grp, r.antecedent, r.consequent, r.freq, r.confidence
HAVING coalesce(shorter_confidence < r.confidence, true)"""

LIST_ITEMSETS_SQL = f"""
WITH RECURSIVE {LIST_RULES}, {baskets(SHOP_ITEMS, 4, "shop_baskets")}
SELECT grp AS list_name, array_to_string(items, '|') AS itemset, freq, freq / total AS support,
    (SELECT avg(list_has_all(b.items, s.items)::INT) FROM shop_baskets b) AS shop_support
FROM itemsets s"""

_ITEMS_BY_LOAD = """
SELECT 'before', purchase, label FROM purchased WHERE stored_at < TIMESTAMP '2024-07-01'
UNION ALL
SELECT 'after', purchase, label FROM purchased"""

REFRESH_ITEMSETS_SQL = f"""
WITH RECURSIVE {LABELLED_LINES}, {rule_mining_ctes(_ITEMS_BY_LOAD)}
SELECT array_to_string(items, '|') AS itemset,
    (SELECT count(*) FROM baskets b WHERE b.grp = 'before' AND list_has_all(b.items, s.items))
        AS freq_before,
    (SELECT count(*) FROM baskets b WHERE b.grp = 'after' AND list_has_all(b.items, s.items))
        AS freq_after,
    bool_or(grp = 'before') AS frequent_before, bool_or(grp = 'after') AS frequent_after
FROM itemsets s GROUP BY items"""
