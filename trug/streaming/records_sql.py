"""DuckDB reference SQL for the versioned record streams' output after all input is processed."""

from trug.plans.ingestion_sql import PAGE_LINES
from trug.plans.inputs_sql import buyer_measure_ctes
from trug.plans.merges_sql import UPSERT_BOXES_SQL

STREAM_PAGE_LINES_SQL = f"""
WITH {PAGE_LINES}
SELECT item_id, cart_box, variety, product_group, purchase, page_id, sightings FROM newest_lines"""

STREAM_SPECIAL_BOX_STATS_SQL = f"""
WITH boxes AS ({UPSERT_BOXES_SQL}), {buyer_measure_ctes("boxes")}
SELECT customer, box_count, current_percentage, total_items FROM measures"""
