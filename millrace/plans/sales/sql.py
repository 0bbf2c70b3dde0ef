"""DuckDB SQL reference implementations of the order line queries."""

from millrace.plans.sql_parts import clip_to_bounds, fences, parse_timestamp, number

_LINE_COLUMNS = "order_id, order_date, region, category, quantity, unit_price, discount"


def _typed(source: str) -> str:
    return f"""(
    SELECT * REPLACE ({parse_timestamp("order_date")} AS order_date, {number("quantity")} AS quantity,
                      CASE WHEN {number("unit_price")} >= 0 THEN {number("unit_price")} END AS unit_price,
                      {number("discount")} AS discount)
    FROM {source})"""


def _fitted_rules_cte(source: str) -> str:
    return f"""
WITH history AS {_typed(source)},
medians AS (SELECT category, median(unit_price) AS usual FROM history WHERE category IS NOT NULL GROUP BY category),
overall AS (SELECT median(unit_price) AS fallback FROM history),
limits AS (
    SELECT {fences("coalesce(unit_price, usual, fallback)", "p_")}, {fences("quantity", "q_")}
    FROM history LEFT JOIN medians USING (category), overall
)"""


def _rules_query(source: str) -> str:
    return f"""{_fitted_rules_cte(source)}
SELECT 'price_median' AS rule_name, category AS subject, usual AS figure FROM medians
UNION ALL SELECT 'price_fallback', 'unit_price', fallback FROM overall
UNION ALL SELECT unnest(['lower_fence', 'upper_fence']), 'unit_price', unnest([p_lo, p_hi]) FROM limits
UNION ALL SELECT unnest(['lower_fence', 'upper_fence']), 'quantity', unnest([q_lo, q_hi]) FROM limits"""


def _cleaning_cte(source: str) -> str:
    return f"""{_fitted_rules_cte("sales_raw")},
clipped AS (
    SELECT lines.* REPLACE (coalesce(region, 'Unknown') AS region, {clip_to_bounds("quantity", "q_")} AS quantity,
                            {clip_to_bounds("coalesce(unit_price, usual, fallback)", "p_")} AS unit_price),
           lines.unit_price IS NULL AS price_filled
    FROM {_typed(source)} lines LEFT JOIN medians USING (category), overall, limits
), cleaned AS (
    SELECT *, unit_price * quantity * (1 - discount) AS net_sales, if(unit_price > 100000, 1, 0) AS flag FROM clipped
)"""


def _strict_cleaning_cte(source: str) -> str:
    """Build strict cleaning CTEs for a source with a ``run`` column. Each run is cleaned using its own statistics."""
    return f"""
by_category AS (
    SELECT * REPLACE (coalesce(discount, 0) AS discount, coalesce(
        unit_price, if(category IS NULL, NULL, median(unit_price) OVER (PARTITION BY run, category))) AS unit_price)
    FROM {_typed(source)}
), filled AS (
    SELECT * REPLACE (coalesce(unit_price, median(unit_price) OVER (PARTITION BY run)) AS unit_price) FROM by_category
), limits AS (
    SELECT run, {fences("unit_price", "p_")}, {fences("quantity", "q_")},
           count(*) FILTER (quantity IS NULL OR unit_price IS NULL OR discount NOT BETWEEN 0 AND 1) AS bad_rows
    FROM filled GROUP BY run
), clipped AS (
    SELECT filled.* REPLACE ({clip_to_bounds("quantity", "q_")} AS quantity, {clip_to_bounds("unit_price", "p_")} AS unit_price)
    FROM filled JOIN limits USING (run) WHERE bad_rows = 0
), cleaned AS (SELECT *, quantity * unit_price * (1 - discount) AS amount FROM clipped)"""


_KPI_AGGREGATES = """
    round_even(coalesce(sum(amount), 0), 0) AS total_sales, count(DISTINCT order_id) AS order_count,
    round_even(coalesce(sum(amount) / nullif(order_count, 0), 0), 0) AS average_order"""

_METRICS_QUERY = f"""
    SELECT run, 'category' AS kind, category AS item,
           (row_number() OVER (PARTITION BY run ORDER BY sum(amount) DESC, category))::INT AS place,
           round_even(sum(amount), 0) AS figure
    FROM cleaned WHERE category IS NOT NULL GROUP BY run, category QUALIFY place <= 10
    UNION ALL
    SELECT run, 'kpi', unnest(['total_sales', 'order_count', 'average_order']), NULL,
           unnest([total_sales, order_count, average_order])
    FROM (SELECT run, {_KPI_AGGREGATES} FROM runs LEFT JOIN cleaned USING (run) GROUP BY run)
    WHERE run NOT IN (SELECT run FROM limits WHERE bad_rows > 0)
    UNION ALL
    SELECT run, 'refused', 'bad_rows', NULL, bad_rows FROM limits WHERE bad_rows > 0"""

_STRICT_HISTORY_CTE = (
    f"WITH runs AS (SELECT 1 AS run), {_strict_cleaning_cte('(FROM sales_raw, runs)')}"
)

CLEANED_FEED_CTE = _cleaning_cte("sales_feed")

SALES_TYPE_COERCION = f"SELECT line_id, order_date, quantity, unit_price, discount FROM {_typed('sales_feed')}"

SALES_PRICE_IMPUTATION = f"""
SELECT line_id, category, coalesce(region, 'Unknown') AS region, category_median,
       coalesce(own, category_median, median(own) OVER ()) AS unit_price,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN category_median IS NOT NULL THEN 'category' ELSE 'overall' END
           AS price_from
FROM (
    SELECT *, unit_price AS own,
           if(category IS NULL, NULL, median(unit_price) OVER (PARTITION BY category)) AS category_median
    FROM {_typed("sales_feed")}
)"""

SALES_CLEANING_RULES = _rules_query("sales_raw")

SALES_FEED_CLEANING = (
    f"{CLEANED_FEED_CTE} SELECT line_id, {_LINE_COLUMNS}, net_sales, flag FROM cleaned"
)

CLEANING_RULE_DRIFT = f"""
SELECT rule_name, subject, h.figure AS history_figure, f.figure AS feed_figure,
       CASE WHEN f.subject IS NULL THEN 'only_history' WHEN h.subject IS NULL THEN 'only_feed'
            WHEN h.figure IS NULL AND f.figure IS NULL OR abs(h.figure - f.figure) <= 1e-6 + 1e-5 * abs(f.figure)
            THEN 'same' ELSE 'differs' END AS verdict
FROM ({_rules_query("sales_raw")}) h FULL JOIN ({_rules_query("sales_feed")}) f USING (rule_name, subject)"""

SALES_CLEANING_REPORT = f"""{_cleaning_cte("sales_raw")}
SELECT category, category_name, count(order_id) AS order_lines, round_even(avg(unit_price), 1) AS mean_price,
       round_even(median(unit_price), 1) AS median_price, round_even(coalesce(sum(net_sales), 0), 1) AS total_sales
FROM cleaned LEFT JOIN category_info USING (category) WHERE category IS NOT NULL GROUP BY ALL"""

CATEGORY_REGION_PIVOT = f"""{_cleaning_cte("sales_raw")}, named AS (FROM cleaned WHERE category IS NOT NULL)
SELECT category, region, round_even(coalesce(sum(net_sales), 0), 1) AS total_sales
FROM (FROM (SELECT DISTINCT category FROM named), (SELECT DISTINCT region FROM named))
LEFT JOIN named USING (category, region) GROUP BY ALL"""

SALES_CLEANING_AUDIT = f"""{_cleaning_cte("sales_raw")}
SELECT 'before' AS stage, count(*) AS row_count,
       7 * count(*) - count(order_id) - count(order_date) - count(region) - count(category) - count(quantity)
           - count(unit_price) - count(discount) AS null_cells,
       max({number("quantity")}) AS max_quantity
FROM sales_raw
UNION ALL
SELECT 'after', count(*),
       8 * count(*) - count(order_id) - count(order_date) - count(region) - count(category) - count(quantity)
           - count(unit_price) - count(discount) - count(net_sales),
       max(quantity)
FROM cleaned"""

SALES_CATEGORY_LOOKUP = """
SELECT line_id, category, category_name, category_info.category IS NOT NULL AS listed
FROM sales_feed LEFT JOIN category_info USING (category)"""

UNMAPPED_CATEGORIES = """
SELECT category, count(*) FILTER (NOT fed) AS history_lines, count(*) FILTER (fed) AS feed_lines,
       (row_number() OVER (ORDER BY category))::INT AS place
FROM (SELECT category, false AS fed FROM sales_raw UNION ALL SELECT category, true FROM sales_feed)
ANTI JOIN category_info USING (category) WHERE category IS NOT NULL GROUP BY category"""

SALES_DELIVERY_GATE = f"""
SELECT delivery_id, count(*) AS line_count, count(*) FILTER (quantity IS NULL) AS bad_quantities,
       count(*) FILTER (discount NOT BETWEEN 0 AND 1) AS bad_discounts, bad_quantities + bad_discounts = 0 AS accepted
FROM {_typed("sales_feed")} GROUP BY delivery_id"""

REFUSED_DELIVERY_LINES = f"""
SELECT *, nullif(concat_ws(',', if({number("quantity")} IS NULL, 'quantity', NULL),
                           if({number("discount")} NOT BETWEEN 0 AND 1, 'discount', NULL)), '') AS fault
FROM sales_feed QUALIFY count(fault) OVER (PARTITION BY delivery_id) > 0"""

# Point-in-time merged lines for each row of ``runs``, using feed lines received before that run's ``cutoff``.
_MERGED_CTE = f"""
accepted AS (
    SELECT run, sales_feed.* FROM runs JOIN sales_feed ON received_at < cutoff
    QUALIFY bool_and({number("quantity")} IS NOT NULL AND coalesce({number("discount")}, 0) BETWEEN 0 AND 1)
        OVER (PARTITION BY run, delivery_id)
), merged AS (
    SELECT run, {_LINE_COLUMNS}, delivery_id FROM accepted
    QUALIFY order_id IS NULL
        OR delivery_id = first(delivery_id) OVER (
            PARTITION BY run, order_id ORDER BY received_at DESC, delivery_id DESC)
    UNION ALL
    SELECT run, {_LINE_COLUMNS}, NULL FROM (FROM runs, sales_raw) ANTI JOIN accepted USING (run, order_id)
)"""

SALES_ORDER_MERGE = f"""
WITH runs AS (SELECT 1 AS run, 'infinity'::TIMESTAMP AS cutoff), {_MERGED_CTE} SELECT * EXCLUDE (run) FROM merged"""

SALES_RECONCILIATION = f"""
WITH latest AS (
    FROM sales_feed
    QUALIFY delivery_id = first(delivery_id) OVER (PARTITION BY order_id ORDER BY received_at DESC, delivery_id DESC)
), h AS (
    SELECT order_id, count(*) AS n, sum({number("quantity")} * {number("unit_price")}) AS gross
    FROM sales_raw WHERE order_id IS NOT NULL GROUP BY order_id
), f AS (
    SELECT order_id, count(*) AS n, sum({number("quantity")} * {number("unit_price")}) AS gross
    FROM latest WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id,
       CASE WHEN f.n IS NULL THEN 'only_history' WHEN h.n IS NULL THEN 'only_feed' ELSE 'differs' END AS verdict,
       h.n AS history_lines, f.n AS feed_lines, h.gross AS history_gross, f.gross AS feed_gross
FROM h FULL JOIN f USING (order_id)
WHERE (h.n = f.n AND (h.gross IS NULL AND f.gross IS NULL OR abs(h.gross - f.gross) <= 1e-6 + 1e-5 * abs(f.gross)))
      IS NOT TRUE"""

SALES_STRICT_CLEANING = f"""{_STRICT_HISTORY_CTE}
SELECT order_id, category, quantity, unit_price, discount, amount FROM cleaned"""

MONTHLY_SALES_KPIS = f"""{_STRICT_HISTORY_CTE}
SELECT coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month, {_KPI_AGGREGATES},
       format('{{:,}}원', total_sales::HUGEINT) AS total_sales_text, format('{{:,}}건', order_count) AS order_count_text
FROM cleaned GROUP BY order_month"""

DAILY_SALES_REPORT = (
    f"{_STRICT_HISTORY_CTE} SELECT * EXCLUDE (run) FROM ({_METRICS_QUERY})"
)

SALES_REPORT_HISTORY = f"""
WITH runs AS (
    SELECT DISTINCT date_trunc('month', received_at)::DATE AS run, run + INTERVAL 1 MONTH AS cutoff FROM sales_feed
), {_MERGED_CTE}, {_strict_cleaning_cte("merged")}
SELECT run AS run_month, kind, item, place, figure FROM ({_METRICS_QUERY})"""

# Exact baselines for the approximate queries.
CATEGORY_PRICES = f"""
SELECT category, list(unit_price) FILTER (unit_price IS NOT NULL) AS prices
FROM {_typed("sales_raw")} WHERE category IS NOT NULL GROUP BY category"""

EXACT_ORDER_COUNTS = """
SELECT if(grouping(category) = 1, 'all', 'category') AS grain, category, count(*) AS line_count,
       count(DISTINCT order_id) AS orders
FROM (SELECT order_id, category FROM sales_raw UNION ALL SELECT order_id, category FROM sales_feed)
GROUP BY ROLLUP (category) HAVING grain = 'all' OR category IS NOT NULL"""
