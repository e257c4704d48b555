"""DuckDB reference queries for the response page ingestion jobs."""

from trug.plans.inputs_sql import (
    BASKET_COLUMNS,
    PROFILE_VECTORS,
    baskets,
    buyer_measure_ctes,
    profiled,
)

PAGE_RECORDS = """
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS page FROM result_page
),
checked AS (
    SELECT *, CASE
        WHEN body IS NULL OR body = '' THEN 'empty'
        WHEN json_type(page) <> 'OBJECT' THEN 'malformed'
        WHEN json_type(page, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'failed'
        ELSE 'ok'
    END AS status
    FROM parsed
),
page_records AS (
    SELECT page_id, model_name, fetched_at, unnest(results) AS record,
        (generate_subscripts(results, 1) - 1)::INT AS record_index
    FROM (SELECT *, json_extract(page, '$.results[*]') AS results FROM checked WHERE status = 'ok')
)"""

BOX_FIELDS = """
(record ->> 'purchase')::BIGINT AS purchase, (record ->> 'customer')::BIGINT AS customer,
(record ->> 'charge_date')::INT AS charge_date, record ->> 'variety' AS variety,
(record ->> 'total_items')::DOUBLE AS total_items,
(record ->> 'current_percentage')::DOUBLE AS current_percentage"""

LATEST_PAGE_ORDER = "fetched_at DESC, page_id DESC"
LATEST_RECORD_ORDER = f"{LATEST_PAGE_ORDER}, record_index DESC"


def side_loaded_records_sql(model: str) -> str:
    return f"""
    SELECT page_id, fetched_at, entry.key AS key, entry.value AS record
    FROM (
        SELECT page_id, fetched_at, unnest(map_entries(
            json_extract(page, '$.fetched_results.{model}')::MAP(VARCHAR, JSON)
        )) AS entry
        FROM checked WHERE status = 'ok' AND model_name = 'cart_box_item'
    )"""


PAGE_LINES = f"""{PAGE_RECORDS},
page_boxes AS (SELECT page_id, fetched_at, key, {BOX_FIELDS} FROM ({side_loaded_records_sql("cart_box")})),
page_varieties AS (
    SELECT page_id, fetched_at, key, record ->> 'product_group' AS product_group,
        record ->> 'color' AS color
    FROM ({side_loaded_records_sql("variety")})
),
page_lines AS (
    SELECT l.*, b.purchase, b.customer, b.charge_date, v.color,
        b.key IS NULL AS missing_box, v.key IS NULL AS missing_variety
    FROM (
        SELECT page_id, fetched_at, record_index, (record ->> '_KEY')::BIGINT AS item_id,
            (record ->> 'cart_box')::BIGINT AS cart_box, record ->> 'variety' AS variety,
            record ->> 'product_group' AS product_group
        FROM page_records WHERE model_name = 'cart_box_item'
    ) l
    LEFT JOIN page_boxes b ON b.page_id = l.page_id AND b.key = l.cart_box::VARCHAR
    LEFT JOIN page_varieties v ON v.page_id = l.page_id AND v.key = l.variety
),
newest_lines AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS sightings
    FROM page_lines WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY {LATEST_RECORD_ORDER}) = 1
)"""

PAGE_AUDIT_SQL = f"""
WITH {PAGE_LINES}
SELECT page_id, status,
    (SELECT count(*) FROM page_records r WHERE r.page_id = p.page_id)::INT AS records,
    (SELECT count(*) FROM page_lines l WHERE l.page_id = p.page_id AND missing_box)::INT
        AS missing_boxes,
    (SELECT count(*) FROM page_lines l WHERE l.page_id = p.page_id AND missing_variety)::INT
        AS missing_varieties
FROM checked p"""

FLATTEN_RESULT_PAGES_SQL = f"""
WITH {PAGE_LINES}
SELECT page_id, record_index, item_id, cart_box, variety, product_group, purchase, customer, color
FROM page_lines"""

EXTRACT_FETCHED_BOXES_SQL = f"""
WITH {PAGE_LINES}
SELECT key::BIGINT AS box_id, * EXCLUDE (key, page_id, fetched_at),
    count(*) OVER (PARTITION BY key) AS page_count
FROM page_boxes
QUALIFY row_number() OVER (PARTITION BY key ORDER BY {LATEST_PAGE_ORDER}) = 1"""

INFER_RECORD_SCHEMA_SQL = f"""
WITH {PAGE_RECORDS},
entries AS (
    SELECT model_name, unnest(map_entries(record::MAP(VARCHAR, JSON))) AS entry FROM page_records
),
kinds AS (
    SELECT model_name, entry.key AS field_name,
        CASE
            WHEN NOT regexp_full_match(entry.value, '-?[0-9]{{1,38}}') THEN json_type(entry.value)
            WHEN try_cast(entry.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'BIGINT'
            WHEN entry.value IS NOT NULL THEN 'DECIMAL'
        END AS kind
    FROM entries
)
SELECT model_name, field_name,
    CASE
        WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'DECIMAL')) THEN 'decimal'
        WHEN bool_and(kind IN ('BIGINT', 'DECIMAL', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        ELSE 'string'
    END AS field_type,
    count(*) AS filled,
    (SELECT count(*) FROM page_records r WHERE r.model_name = k.model_name) AS records
FROM kinds k WHERE kind <> 'NULL'
GROUP BY model_name, field_name"""

_PAGE_ITEMS = """
SELECT 0, purchase, product_group || ' ' || color FROM page_lines
WHERE purchase IS NOT NULL AND product_group IS NOT NULL AND color IS NOT NULL"""

BASKETS_FROM_PAGES_SQL = f"""
WITH {PAGE_LINES}, {baskets(_PAGE_ITEMS, 6)}
SELECT purchase, {BASKET_COLUMNS} FROM baskets"""

PROFILES_FROM_PAGES_SQL = f"""
WITH {PAGE_LINES}, {profiled(lines="page_lines")}
{PROFILE_VECTORS}"""

SPECIAL_BOX_PROFILES_FROM_PAGES_SQL = f"""
WITH {PAGE_RECORDS},
boxes AS (
    SELECT {BOX_FIELDS} FROM page_records
    WHERE model_name = 'cart_box' AND (record ->> '_KEY') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record ->> '_KEY' ORDER BY {LATEST_RECORD_ORDER}) = 1
), {buyer_measure_ctes("boxes")}
SELECT * FROM scores"""
