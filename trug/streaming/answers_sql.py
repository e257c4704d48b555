"""DuckDB reference SQL for the recommendation stream's output after all input is processed."""

from trug.plans.inputs_sql import SHOP_RULES
from trug.plans.recommendation_sql import BY_CUSTOMER, BY_VARIETIES, answers

STREAM_REQUEST_ANSWERS_SQL = answers(
    SHOP_RULES, f"{BY_CUSTOMER} UNION ALL {BY_VARIETIES}"
)
