"""DuckDB SQL equivalents of the collection and product queries."""

from millrace.plans.sql_parts import (
    json_integer,
    json_number,
    json_string,
    strip_whitespace,
)

_FETCHES_CTE = """
WITH tries AS (
    SELECT *, list_position(list_transform(replies, lambda r: coalesce(
        r.http_status BETWEEN 200 AND 299 AND r.latency_ms <= 2000 AND json_valid(r.body), false)), true) AS won
    FROM product_requests
), fetches AS (
    SELECT *, coalesce(won <= 3, false) AS ok, least(won, 3)::INT AS attempts,
           CASE WHEN ok THEN NULL
                WHEN replies[3].http_status IS NULL THEN 'no_reply'
                WHEN coalesce(replies[3].latency_ms > 2000, true) THEN 'timeout'
                WHEN replies[3].http_status NOT BETWEEN 200 AND 299 THEN 'bad_status'
                ELSE 'bad_json' END AS cause,
           'item_id=' || item_id || ' failed after 3 tries: ' || CASE cause
                WHEN 'no_reply' THEN 'no connection'
                WHEN 'timeout' THEN 'no reply in time'
                WHEN 'bad_status' THEN concat('HTTP ', replies[3].http_status, ': ', replies[3].body)
                WHEN 'bad_json' THEN 'the body is not well-formed JSON' END AS error
    FROM tries
)"""

KEYED_COLLECTION = f"""{_FETCHES_CTE}
SELECT request_id, item_id, ok, attempts, [0, 50, 150][attempts] AS backoff_ms,
       CASE WHEN ok THEN replies[won].body END AS body, error
FROM fetches"""

FETCH_DEAD_LETTERS = f"""{_FETCHES_CTE}
SELECT request_id, item_id, cause, replies[3].http_status AS last_status, replies[3].body AS last_body, error
FROM fetches WHERE NOT ok"""

FETCH_RETRY_PROFILE = f"""{_FETCHES_CTE}
SELECT requested_at::DATE AS request_day, count(*) AS requests, count(*) FILTER (won = 1) AS first_try,
       count(*) FILTER (won = 2) AS second_try, count(*) FILTER (won = 3) AS third_try,
       count(*) FILTER (NOT ok) AS dead_letters, sum(attempts)::BIGINT AS tries
FROM fetches GROUP BY request_day"""

DEAD_LETTER_REPLAY = f"""{_FETCHES_CTE}
SELECT request_id, item_id,
       CASE WHEN won <= 3 THEN 'collected' WHEN won <= 6 THEN 'recovered' ELSE 'dead' END AS outcome,
       least(won, 6)::INT AS attempts, CASE WHEN won <= 6 THEN replies[won].body END AS body
FROM tries"""

PRODUCT_CTES = f"""
WITH answers AS (
    SELECT *, list_filter(replies[1:3], lambda r: r.http_status BETWEEN 200 AND 299) AS good FROM product_requests
), bodies AS (
    SELECT *, good[1].body AS raw_body, CASE WHEN json_valid(raw_body) THEN raw_body::JSON END AS doc
    FROM answers WHERE len(good) > 0
), typed AS (
    SELECT *, {json_integer("doc -> 'id'")} AS id, {json_string("doc -> 'name'")} AS name,
           lower({strip_whitespace(json_string("doc -> 'category'"))}) AS category, {json_number("doc -> 'price'")} AS price
    FROM bodies
), checked AS (
    SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN ['body:type'] ELSE list_filter([
        CASE WHEN (doc -> 'id') IS NULL THEN 'id:missing' WHEN id IS NULL THEN 'id:type' END,
        CASE WHEN (doc -> 'name') IS NULL THEN 'name:missing' WHEN name IS NULL THEN 'name:type' END,
        CASE WHEN (doc -> 'category') IS NULL THEN 'category:missing' WHEN category IS NULL THEN 'category:type' END,
        CASE WHEN (doc -> 'price') IS NULL THEN 'price:missing' WHEN price IS NULL THEN 'price:type'
             WHEN price <= 0 THEN 'price:range' END
    ], lambda fault: fault IS NOT NULL) END AS faults
    FROM typed
), products AS (
    SELECT * FROM checked WHERE len(faults) = 0
), catalogue AS (
    SELECT item_id, request_id, requested_at, name, category, price FROM products
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY requested_at DESC, request_id DESC) = 1
)"""

PRODUCT_ETL = f"""{PRODUCT_CTES}
SELECT count(*) AS requested, count(faults) AS collected, requested - collected AS extract_failed,
       count(*) FILTER (len(faults) = 0) AS valid_count, collected - valid_count AS invalid_count,
       valid_count AS saved_count, valid_count AS roundtrip_count
FROM product_requests LEFT JOIN checked USING (request_id)"""

PRODUCT_CSV_EXPORT = (
    f"{PRODUCT_CTES} SELECT request_id, id, name, category, price FROM products"
)

PRODUCT_QUARANTINE = f"""{PRODUCT_CTES}
SELECT request_id, item_id, raw_body, array_to_string(faults, ',') AS errors, len(faults)::INT AS error_count
FROM checked WHERE len(faults) > 0"""

PRODUCT_CATALOG_UPSERT = f"{PRODUCT_CTES} SELECT * FROM catalogue"

CATALOG_GAP_REPORT = f"""{PRODUCT_CTES}, gaps AS (
    SELECT item_id, count(*) AS event_rows FROM shop_events ANTI JOIN products USING (item_id)
    WHERE event_type IN ('purchase', 'refund') AND item_id IS NOT NULL GROUP BY item_id
), latest AS (
    SELECT * FROM product_requests
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT item_id, event_rows, request_id,
       CASE WHEN request_id IS NULL THEN 'unrequested' WHEN faults IS NULL THEN 'fetch' ELSE 'validation' END AS stage,
       CASE WHEN stage = 'validation' THEN array_to_string(faults, ',')
            WHEN stage = 'fetch' AND replies[3].http_status IS NULL THEN 'no connection'
            WHEN stage = 'fetch' THEN concat('HTTP ', replies[3].http_status, ': ', replies[3].body) END AS reason
FROM gaps LEFT JOIN latest USING (item_id) LEFT JOIN (SELECT request_id, faults FROM checked) USING (request_id)"""
