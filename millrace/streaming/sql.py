"""DuckDB reference queries for the final output of the streaming jobs."""

from millrace.plans.products.sql import PRODUCT_CTES
from millrace.plans.sales.sql import CLEANED_FEED_CTE
from millrace.plans.sql_parts import finite_or_null
from millrace.plans.users.sql import USER_CTES

STATUS_COUNTS = """
SELECT coalesce(status, '') AS status, count(*) AS requests, (SELECT count(*) FROM web_logs) AS total_requests,
       (SELECT 100 * count(*) FILTER (status LIKE '5%') / count(*) FROM web_logs) AS server_error_pct
FROM web_logs GROUP BY 1"""

DAILY_EVENTS = f"""
SELECT event_time::DATE AS event_day, event_type, count(event_id) AS event_count, avg({finite_or_null("amount")}) AS mean_amount
FROM shop_events WHERE event_type IN ('purchase', 'refund') GROUP BY ALL"""

CLEANED_DELIVERIES = f"""{CLEANED_FEED_CTE}
SELECT delivery_id, count(*) AS line_count, count(*) FILTER (price_filled) AS filled_prices,
       sum(flag)::BIGINT AS flagged_lines, coalesce(sum(net_sales), 0) AS total_sales
FROM cleaned GROUP BY delivery_id"""

RECORD_ROUTING = f"""{USER_CTES}
SELECT page_id, record_index, user_id, if(error_count = 0, 'valid', 'quarantine') AS destination, error_count
FROM records
UNION ALL SELECT page_id, -1, NULL, 'quarantine', 1 FROM feed_pages WHERE NOT readable"""

CATALOG_SUMMARY = f"""{PRODUCT_CTES}
SELECT category, count(*) AS products, avg(price) AS mean_price, max(requested_at) AS last_requested_at
FROM catalogue GROUP BY category"""
