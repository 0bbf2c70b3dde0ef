"""DuckDB reference SQL for the shop event queries."""

from millrace.plans.products.sql import PRODUCT_CTES
from millrace.plans.sql_parts import fences, finite_or_null

PURCHASE_REFUND_SUMMARY = f"""
SELECT event_type, count(event_id) AS event_count, avg({finite_or_null("amount")}) AS mean_amount,
       (row_number() OVER (ORDER BY event_count DESC, event_type))::INT AS place
FROM shop_events WHERE event_type IN ('purchase', 'refund') GROUP BY event_type"""

EVENT_SUMMARY_BY_PRODUCT_CATEGORY = f"""{PRODUCT_CTES}
SELECT event_type, category, count(event_id) AS event_count, avg({finite_or_null("amount")}) AS mean_amount
FROM shop_events LEFT JOIN catalogue USING (item_id)
WHERE event_type IN ('purchase', 'refund') GROUP BY event_type, category"""

MONTHLY_EVENT_SUMMARY = f"""
WITH purchases AS (SELECT * FROM shop_events WHERE event_type = 'purchase' AND isfinite(amount))
SELECT date_trunc('month', event_time)::DATE AS month_start, count(*) AS event_count, sum(amount) AS total_amount,
       avg(amount) AS mean_amount
FROM purchases, (SELECT {fences("amount")} FROM purchases)
WHERE amount BETWEEN lo AND hi GROUP BY month_start"""
