"""DuckDB reference queries for the special-box buyer jobs."""

from trug.plans.inputs_sql import buyer_measure_ctes

SPECIAL_BOX_PROFILES_SQL = f"WITH {buyer_measure_ctes()} SELECT * FROM scores"


def _moments_sql(measure: str) -> str:
    return f"""
SELECT '{measure}' AS measure, count({measure}) AS customers, avg({measure}) AS mean_value,
    stddev_samp({measure}) AS deviation
FROM measures"""


SPECIAL_BOX_MOMENTS_SQL = f"""
WITH {buyer_measure_ctes()}
{_moments_sql("current_percentage")}
UNION ALL {_moments_sql("box_count")}
UNION ALL {_moments_sql("total_items")}"""
