"""DuckDB fragments shared by the ``sql`` modules. They implement value parsing independently of the Spark code."""


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite doubles with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def number(expr: str) -> str:
    """Build SQL that parses a numeric string as a double."""
    is_numeric = rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"(CASE WHEN {is_numeric} THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END)"


def parse_timestamp(expr: str) -> str:
    """Build SQL that parses a date or datetime string as a timestamp."""
    pattern = r"' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)? *'"
    parsed = f"try_strptime(replace(trim({expr}), 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])"
    return f"(CASE WHEN regexp_full_match({expr}, {pattern}) AND trim({expr}) >= '0001' THEN {parsed} END)"


def strip_whitespace(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def fences(expr: str, prefix: str = "") -> str:
    """Build the Tukey fence aggregates ``<prefix>lo`` (Q1 - 1.5 * IQR) and ``<prefix>hi`` (Q3 + 1.5 * IQR)."""
    q1 = f"quantile_cont({expr}, 0.25)"
    q3 = f"quantile_cont({expr}, 0.75)"
    return f"{q1} - 1.5 * ({q3} - {q1}) AS {prefix}lo, {q3} + 1.5 * ({q3} - {q1}) AS {prefix}hi"


def clip_to_bounds(expr: str, prefix: str) -> str:
    """Build SQL that clips a value to the bounds computed by ``fences``."""
    lower, upper = f"{prefix}lo", f"{prefix}hi"
    return f"(CASE WHEN {expr} < {lower} THEN {lower} WHEN {expr} > {upper} THEN {upper} ELSE {expr} END)"


def box_summary(source: str, key: str, expr: str) -> str:
    """Build a query for the box plot statistics of ``expr``, grouped by ``key``."""
    return f"""
    SELECT {key}, count(*) AS n, q1, median, q3,
           min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
           max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
           count(*) FILTER (x < q1 - 1.5 * (q3 - q1)) AS low_outliers,
           count(*) FILTER (x > q3 + 1.5 * (q3 - q1)) AS high_outliers
    FROM (
        SELECT {key}, {expr} AS x, quantile_cont({expr}, 0.25) OVER same AS q1,
               median({expr}) OVER same AS median, quantile_cont({expr}, 0.75) OVER same AS q3
        FROM {source} WHERE {key} IS NOT NULL AND {expr} IS NOT NULL
        WINDOW same AS (PARTITION BY {key})
    )
    GROUP BY ALL"""


def crosstab(source: str, row_key: str, column_key: str) -> str:
    """Build a contingency table query with observed and expected counts for every combination of the two keys."""
    return f"""
    FROM (
        WITH named AS (SELECT {row_key}, {column_key}, 1 AS one FROM {source} WHERE {row_key} || {column_key} IS NOT NULL),
        grid AS (
            FROM (SELECT {row_key}, count(*) AS across FROM named GROUP BY ALL),
                 (SELECT {column_key}, count(*) AS down FROM named GROUP BY ALL)
        )
        SELECT {row_key}, {column_key}, count(one) AS observed, across * down / (SELECT count(*) FROM named) AS expected
        FROM grid LEFT JOIN named USING ({row_key}, {column_key}) GROUP BY {row_key}, {column_key}, across, down
    )"""


WELCH_STATISTICS = """
    (mean_a - mean_b) / sqrt(nullif(var_a / n_a + var_b / n_b, 0)) AS t_statistic,
    pow(nullif(var_a / n_a + var_b / n_b, 0), 2)
        / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1)) AS dof"""


def json_string(expr: str) -> str:
    """Build SQL that extracts a JSON string as text."""
    return f"(CASE WHEN json_type({expr}) = 'VARCHAR' THEN ({expr}) ->> '$' END)"


def json_number(expr: str) -> str:
    """Build SQL that coerces a JSON number, numeric string or boolean to a double."""
    text = f"(({expr}) ->> '$')"
    return f"(CASE WHEN json_type({expr}) = 'BOOLEAN' THEN ({text} = 'true')::INT ELSE {number(text)} END)"


def json_integer(expr: str) -> str:
    """Build SQL that casts a ``json_number`` to an integer if it has no fractional part."""
    return f"(CASE WHEN {json_number(expr)} % 1 = 0 THEN try_cast({json_number(expr)} AS BIGINT) END)"


def json_boolean(expr: str) -> str:
    """Build SQL that coerces a JSON boolean, 1 or 0, or a string such as 'yes' or 'off' to a boolean."""
    token = f"lower({json_string(expr)})"
    return f"""(CASE WHEN {token} IN ('1', 'true', 't', 'yes', 'y', 'on') THEN true
        WHEN {token} IN ('0', 'false', 'f', 'no', 'n', 'off') THEN false
        WHEN {token} IS NULL THEN CASE {json_number(expr)} WHEN 1 THEN true WHEN 0 THEN false END END)"""
