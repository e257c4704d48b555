"""DuckDB reference queries for the steps that build profiles from lines and boxes."""

from trug.plans.inputs_sql import BASKET_COLUMNS, buyer_measure_ctes
from trug.plans.merges_sql import UPSERT_BOXES_SQL
from trug.plans.profiling_sql import GROUP_PROFILES, VARIETY_PROFILES

_PRODUCT_SETS = f"""
SELECT customer, {BASKET_COLUMNS}
FROM (SELECT customer, list_sort(list(product)) AS items FROM bought GROUP BY customer)"""

CUSTOMER_PRODUCT_SETS_SQL = f"WITH {GROUP_PROFILES} {_PRODUCT_SETS}"

CUSTOMER_VARIETY_SETS_SQL = f"WITH {VARIETY_PROFILES} {_PRODUCT_SETS}"

FILTER_CUSTOMER_BREADTH_SQL = f"""
WITH {GROUP_PROFILES} SELECT customer, {BASKET_COLUMNS} FROM profiles"""

PROFILE_COUNT_SQL = f"WITH {GROUP_PROFILES} SELECT count(*) AS profiled FROM profiles"

PROJECT_COLUMNS_SQL = """
SELECT box_id, customer, current_percentage, 1 AS box_count, total_items FROM cart_box
WHERE variety = 'box-assorted' AND purchase IS NOT NULL AND customer IS NOT NULL"""

SPECIAL_BOX_STATS_SQL = f"WITH {buyer_measure_ctes()} SELECT * FROM measures"


def _baseline_zscore_sql(measure: str) -> str:
    mean, stddev = (
        f"(SELECT {agg_func}({measure}) FROM earlier)" for agg_func in ("avg", "stddev")
    )
    return f"coalesce(({measure} - {mean}) / nullif({stddev}, 0), 0)"


ZSCORE_SQL = f"""
WITH earlier AS ({SPECIAL_BOX_STATS_SQL}), boxes AS ({UPSERT_BOXES_SQL}), {buyer_measure_ctes("boxes")}
SELECT *, {_baseline_zscore_sql("current_percentage")} AS acurrent_percentage,
    {_baseline_zscore_sql("box_count")} AS acount, {_baseline_zscore_sql("total_items")} AS atotal_items
FROM measures"""

VECTOR_TO_COLUMNS_SQL = f"""
WITH {buyer_measure_ctes()}
SELECT customer, acurrent_percentage AS feature_0, acount AS feature_1, atotal_items AS feature_2
FROM scores"""
