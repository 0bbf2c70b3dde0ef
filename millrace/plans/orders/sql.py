"""DuckDB reference SQL for the order queries."""

from millrace.plans.sql_parts import (
    WELCH_STATISTICS,
    box_summary,
    clip_to_bounds,
    crosstab,
    fences,
    finite_or_null,
    parse_timestamp,
)

_NUMERIC_COLUMNS = ("quantity", "unit_price", "customer_age", "amount")
_CATEGORICAL_COLUMNS = ("region", "category", "payment_method", "customer_gender")
_COLUMN_TYPES = {
    "order_id": "bigint",
    "order_date": "string",
    **dict.fromkeys(_CATEGORICAL_COLUMNS, "string"),
    **dict.fromkeys(_NUMERIC_COLUMNS, "double"),
}

_OUTLIER_FREE_CTE = f"""
WITH sales AS (SELECT * REPLACE ({", ".join(f"{finite_or_null(name)} AS {name}" for name in _NUMERIC_COLUMNS)}) FROM sales_wide),
limits AS (SELECT {fences("amount")} FROM sales),
kept AS (SELECT sales.* FROM sales, limits WHERE amount BETWEEN lo AND hi)"""

_SALES_AGGREGATES = (
    "sum(amount) AS total_sales, avg(amount) AS average_sales, count(*) AS sales_count"
)

OUTLIER_FREE_ORDERS = f"{_OUTLIER_FREE_CTE} SELECT * FROM kept"

OUTLIER_FREE_SALES_SUMMARY = f"""{_OUTLIER_FREE_CTE}
SELECT region, category, {_SALES_AGGREGATES},
       (row_number() OVER (ORDER BY total_sales DESC, region NULLS LAST, category NULLS LAST))::INT AS place
FROM kept GROUP BY region, category"""

REGION_CATEGORY_BARS = f"""{_OUTLIER_FREE_CTE}
SELECT coalesce(region, '미상') AS region, coalesce(category, '미상') AS category, {_SALES_AGGREGATES} FROM kept GROUP BY 1, 2"""

QUARTILE_RULE_COMPARISON = f"""{_OUTLIER_FREE_CTE},
rules AS (
    SELECT 'linear' AS quartile_rule, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM sales
    UNION ALL
    SELECT 'nearest', sorted[1 + round((n - 1) * 0.25)::BIGINT], sorted[1 + round((n - 1) * 0.75)::BIGINT]
    FROM (SELECT list(amount ORDER BY amount NULLS LAST) AS sorted, count(amount) AS n FROM sales)
), inside AS (
    FROM rules LEFT JOIN sales ON amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
), differing AS (
    SELECT region, category FROM inside GROUP BY ALL
    HAVING count(amount) FILTER (quartile_rule = 'linear') <> count(amount) FILTER (quartile_rule = 'nearest')
)
SELECT quartile_rule, q1, q3, count(amount) AS kept_rows, coalesce(sum(amount), 0) AS total_sales,
       (SELECT count(*) FROM differing) AS differing_groups
FROM inside GROUP BY quartile_rule, q1, q3"""

LARGEST_ORDERS = """
SELECT (row_number() OVER (ORDER BY amount DESC, order_id))::INT AS place,
       order_id, order_date, region, category, amount
FROM sales_wide WHERE isfinite(amount) QUALIFY place <= 100"""

SALES_NULL_PROFILE = _OUTLIER_FREE_CTE + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS place, '{data_type}' AS column_type,
           count(*) - count({name}) AS null_count, count({name}) AS present_count FROM sales"""
    for position, (name, data_type) in enumerate(_COLUMN_TYPES.items(), start=1)
)

SALES_QUANTILES = _OUTLIER_FREE_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, pct, n AS value_count, linear[1 + pct // 25] AS linear_value,
           sorted[1 + floor((n - 1) * pct / 100 + 0.5)::BIGINT] AS nearest_value
    FROM (SELECT unnest([0, 25, 50, 75, 100]) AS pct), (
        SELECT count({name}) AS n, list({name} ORDER BY {name} NULLS LAST) AS sorted,
               quantile_cont({name}, [0, 0.25, 0.5, 0.75, 1]) AS linear
        FROM sales
    )""" for name in _NUMERIC_COLUMNS)

SALES_OUTLIER_FILTER = f"""{_OUTLIER_FREE_CTE}
SELECT order_id, amount, lo AS lower_fence, hi AS upper_fence,
       CASE WHEN amount IS NULL THEN 'missing' WHEN amount < lo THEN 'low' WHEN amount > hi THEN 'high' ELSE 'kept' END
           AS verdict
FROM sales, limits"""

SALES_WINSORIZE = f"""{_OUTLIER_FREE_CTE}
SELECT order_id, {clip_to_bounds("s.quantity", "q_")} AS quantity, {clip_to_bounds("s.unit_price", "p_")} AS unit_price,
       (s.quantity BETWEEN q_lo AND q_hi) IS FALSE AS quantity_clipped,
       (s.unit_price BETWEEN p_lo AND p_hi) IS FALSE AS price_clipped
FROM sales s, (SELECT {fences("quantity", "q_")}, {fences("unit_price", "p_")} FROM sales)"""

AMOUNT_HISTOGRAM = f"""{_OUTLIER_FREE_CTE},
span AS (
    SELECT if(min(amount) = max(amount), 0.5, 0) AS margin, min(amount) - margin AS lo, max(amount) + margin AS hi
    FROM kept HAVING count(*) > 0
), bins AS (
    SELECT k::INT AS bin_no, lo + (k - 1) * (hi - lo) / 30 AS bin_start, lo + k * (hi - lo) / 30 AS bin_end
    FROM span, range(1, 31) AS numbers(k)
)
SELECT bin_no, bin_start, bin_end, count(amount) AS order_count
FROM bins LEFT JOIN kept ON amount >= bin_start AND (amount < bin_end OR bin_no = 30) GROUP BY ALL"""

AMOUNT_DENSITY = f"""{_OUTLIER_FREE_CTE},
grid AS (
    SELECT k::INT AS point_no, lo + (k - 1) * (hi - lo) / 199 AS grid_amount, *
    FROM range(1, 201) AS numbers(k), (
        SELECT count(*) AS n, min(amount) AS lo, max(amount) AS hi, stddev_samp(amount) * pow(count(*), -0.2) AS h
        FROM kept HAVING lo < hi
    )
)
SELECT point_no, grid_amount, sum(exp(-pow((grid_amount - amount) / h, 2) / 2)) / sqrt(2 * pi()) / (n * h) AS density,
       density * n * (hi - lo) / 30 AS scaled_count
FROM grid, kept GROUP BY point_no, grid_amount, n, h, lo, hi"""

CATEGORY_BOX_SUMMARY = (
    f"{_OUTLIER_FREE_CTE} {box_summary('kept', 'category', 'amount')}"
)

MONTHLY_SALES = f"""{_OUTLIER_FREE_CTE},
dated AS (SELECT date_trunc('month', {parse_timestamp("order_date")}) AS month, amount FROM kept)
SELECT month::DATE AS month_start, coalesce(sum(amount), 0) AS total_sales, count(amount) AS order_count
FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM dated)
LEFT JOIN dated USING (month) GROUP BY month"""

SALES_CORRELATION_MATRIX = _OUTLIER_FREE_CTE + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM kept WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in _NUMERIC_COLUMNS
    for b in _NUMERIC_COLUMNS
)

REGION_CATEGORY_CROSSTAB = (
    f"{_OUTLIER_FREE_CTE} {crosstab('kept', 'region', 'category')}"
)

# P-values are omitted because DuckDB has no function to compute them.
REGION_PAIR_T_STATISTICS = f"""{_OUTLIER_FREE_CTE},
regions AS (SELECT region, count(*), avg(amount), var_samp(amount) FROM kept GROUP BY region)
SELECT region_a, region_b, n_a, n_b, mean_a, mean_b, {WELCH_STATISTICS}
FROM regions a(region_a, n_a, mean_a, var_a) JOIN regions b(region_b, n_b, mean_b, var_b) ON region_a < region_b"""

LIST_PRICE_REGRESSION_METRICS = f"""{_OUTLIER_FREE_CTE},
errors AS (SELECT category, amount, amount - quantity * unit_price AS error FROM kept WHERE error IS NOT NULL)
SELECT if(grouping(category) = 1, 'all', 'category') AS grain, category, count(*) AS n,
       CASE WHEN min(amount) < max(amount) THEN 1 - avg(error * error) / var_pop(amount) END AS r2,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM errors GROUP BY ROLLUP (category)"""


def _standardize(name: str) -> str:
    imputed = f"coalesce({name}, (SELECT median({name}) FROM training))"
    stddev = f"(SELECT if(min(x) < max(x), stddev_pop(x), 1) FROM (SELECT {imputed} AS x FROM training))"
    return f"({imputed} - (SELECT avg({imputed}) FROM training)) / {stddev} AS {name}_z"


def _ordinal_encode(name: str) -> str:
    non_null_rows = f"FROM training WHERE {name} IS NOT NULL"
    mode = (
        f"(SELECT {name} {non_null_rows} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    )
    position = f"list_position((SELECT list(DISTINCT {name} ORDER BY {name}) {non_null_rows}), coalesce({name}, {mode}))"
    return f"CASE WHEN {mode} IS NOT NULL THEN coalesce({position}, 0) - 1 END AS {name}_code"


SALES_FEATURE_MATRIX = f"""{_OUTLIER_FREE_CTE},
training AS (FROM sales WHERE {parse_timestamp("order_date")} < TIMESTAMP '2025-09-01')
SELECT order_id, {", ".join([*map(_standardize, _NUMERIC_COLUMNS[:3]), *map(_ordinal_encode, _CATEGORICAL_COLUMNS)])} FROM sales"""
