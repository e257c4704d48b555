"""DuckDB reference SQL for the profile stream's output after all input is processed."""

from trug.plans.inputs_sql import BOXED_LINES

STREAM_PROFILES_SQL = f"""
WITH {BOXED_LINES},
first_times AS (
    SELECT customer, product_group, min(stored_at) AS first_time FROM boxed
    WHERE purchase IS NOT NULL AND customer IS NOT NULL AND product_group IS NOT NULL
        AND charge_date > 20230101
    GROUP BY ALL
)
SELECT customer, string_agg(product_group, '|' ORDER BY product_group) AS product_groups,
    count(*)::INT AS product_count, list_sort(list(first_time))[4] AS qualified_at
FROM first_times GROUP BY customer HAVING count(*) > 3"""
