"""DuckDB reference queries for the profiling jobs."""

from trug.plans.inputs_sql import BOXED_LINES, MEMBERS, PROFILE_VECTORS, profiled

GROUP_PROFILES = f"{BOXED_LINES}, {profiled()}"
VARIETY_PROFILES = f"""{BOXED_LINES}, {profiled("product_group || ' ' || variety")}"""

PURCHASE_PROFILES_SQL = f"WITH {GROUP_PROFILES} {PROFILE_VECTORS}"

VARIETY_PROFILES_SQL = f"""
WITH {VARIETY_PROFILES}
SELECT customer, (SELECT count(*) FROM vocabulary)::INT AS width, product_count,
    array_to_string(slots, ',') AS slots
FROM profiles"""

_BUYERS = """
product, slot, count(*) AS buyers, count(product_count) AS profiled_buyers
FROM bought JOIN vocabulary USING (product) LEFT JOIN profiles USING (customer) GROUP BY ALL"""

PRODUCT_VOCABULARY_SQL = f"""
(WITH {GROUP_PROFILES} SELECT 'group' AS grain, {_BUYERS})
UNION ALL
(WITH {VARIETY_PROFILES} SELECT 'variety' AS grain, {_BUYERS})"""

PROFILE_COUNTS_BY_CUTOFF_SQL = f"""
WITH {BOXED_LINES},
cutoffs AS (SELECT unnest([20220101, 20230101, 20240101]) AS cutoff),
counting AS (
    SELECT cutoff, customer, product_group,
        count(DISTINCT product_group) OVER (PARTITION BY cutoff, customer) AS breadth
    FROM boxed JOIN cutoffs ON charge_date > cutoff
    WHERE purchase IS NOT NULL AND customer IS NOT NULL AND product_group IS NOT NULL
)
SELECT cutoff, breadth_limit, count(DISTINCT customer) AS buyers,
    count(DISTINCT customer) FILTER (breadth > breadth_limit) AS profiled,
    count(DISTINCT product_group)::INT AS width
FROM (SELECT cutoff, unnest([1, 3, 5, 10]) AS breadth_limit FROM cutoffs)
LEFT JOIN counting USING (cutoff)
GROUP BY ALL"""

LIST_MEMBERS_SQL = f"""
WITH {GROUP_PROFILES}, {MEMBERS}
SELECT list_name, count(*) AS members,
    row_number() OVER (ORDER BY count(*) DESC, list_name)::INT AS size_rank,
    (SELECT count(*) FROM profiles) AS profiled, stddev_samp(count(*)) OVER () AS balance_score
FROM members JOIN profiles USING (customer) GROUP BY list_name"""

LIST_SIGNATURES_SQL = f"""
WITH {GROUP_PROFILES}, {MEMBERS},
listed AS (
    SELECT list_name, items, count(*) OVER (PARTITION BY list_name) AS list_size
    FROM members JOIN profiles USING (customer)
),
shares AS (
    SELECT list_name, product_group, count(*) AS buyers, count(*) / list_size AS buyer_share
    FROM (SELECT *, unnest(items) AS product_group FROM listed)
    GROUP BY list_name, product_group, list_size
)
SELECT *, buyer_share / (SELECT avg(list_contains(items, product_group)::INT) FROM profiles) AS lift
FROM shares"""
