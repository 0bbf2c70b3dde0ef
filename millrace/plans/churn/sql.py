"""DuckDB reference SQL for the subscriber queries."""

from millrace.plans.sql_parts import (
    WELCH_STATISTICS,
    box_summary,
    crosstab,
    number,
    strip_whitespace,
)

_NULL_TOKENS = "('', ' ', 'NA', 'N/A', 'null')"
_NUMERIC_COLUMNS = (
    "senior",
    "tenure_months",
    "support_calls",
    "monthly_charges",
    "total_charges",
)
_CATEGORICAL_COLUMNS = ("gender", "contract", "payment_method", "internet_service")


def _null_if_missing(name: str) -> str:
    return f"(CASE WHEN {name} NOT IN {_NULL_TOKENS} THEN {name} END)"


def _typed(table: str, numbers: tuple[str, ...] = _NUMERIC_COLUMNS) -> str:
    exprs = {
        name: _null_if_missing(name)
        for name in (*_NUMERIC_COLUMNS, *_CATEGORICAL_COLUMNS)
    }
    exprs |= {name: number(name) for name in numbers}
    exprs |= {
        name: strip_whitespace(_null_if_missing(name)) for name in ("contract", "churn")
    }
    return f"""(
    SELECT *, CASE WHEN lower(churn) IN ('yes', 'true', '1') THEN 1 WHEN lower(churn) IN ('no', 'false', '0') THEN 0 END
              AS label
    FROM (SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in exprs.items())}) FROM {table}))"""


def _cells(source: str, columns: tuple[str, ...]) -> str:
    """Build SQL that unpivots ``columns`` into ``feature`` and value ``x``, plus one null padding row per feature."""
    return f"""(
    SELECT *, unnest({list(columns)}) AS feature, unnest([{", ".join(columns)}]) AS x FROM {source}
    UNION ALL BY NAME SELECT unnest({list(columns)}) AS feature)"""


CHURN_TYPED_LOAD = f"SELECT * FROM {_typed('telco_recent')}"

CHURN_TYPE_INFERENCE = f"""
SELECT column_name,
       CASE WHEN text_cells > 0 OR integer_cells + decimal_cells = 0 THEN 'string'
            WHEN decimal_cells > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
       missing_cells, integer_cells, decimal_cells, text_cells
FROM (
    SELECT feature AS column_name, count(customer_id) - count({_null_if_missing("x")}) AS missing_cells,
           count(try_cast(x AS BIGINT)) FILTER (regexp_full_match(x, ' *[+-]?[0-9]+ *')) AS integer_cells,
           count({number("x")}) - integer_cells AS decimal_cells,
           count({_null_if_missing("x")}) - count({number("x")}) AS text_cells
    FROM {_cells("telco_churn", (*_NUMERIC_COLUMNS, *_CATEGORICAL_COLUMNS, "churn"))} GROUP BY feature
)"""

CHURN_LABEL_AUDIT = f"""
SELECT table_name, lower(churn) AS churn_text, label, count(*) AS subscribers,
       bool_and(label IS NOT NULL) OVER (PARTITION BY table_name) AS table_trainable
FROM (
    SELECT 'telco_churn' AS table_name, * FROM {_typed("telco_churn")}
    UNION ALL SELECT 'telco_recent', * FROM {_typed("telco_recent")}
)
GROUP BY table_name, churn_text, label"""

CHURN_CHARGE_BOX_SUMMARY = box_summary(
    _typed("telco_churn"), "churn", "monthly_charges"
)

CHURN_CONTRACT_CROSSTAB = crosstab(_typed("telco_churn"), "contract", "churn")

CHURN_SIGNAL_AUC = f"""
WITH ranked AS (
    SELECT feature, if(x IS NULL, NULL, label) AS outcome,
           rank() OVER (PARTITION BY feature, outcome IS NULL ORDER BY x)
               + (count(*) OVER (PARTITION BY feature, outcome IS NULL, x) - 1) / 2 AS mid_rank
    FROM {_cells(_typed("telco_churn"), _NUMERIC_COLUMNS[1:])}
)
SELECT feature, count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
       (sum(mid_rank) FILTER (outcome = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS roc_auc
FROM ranked GROUP BY feature"""

CHURN_FEATURE_MATRIX = f"""
WITH past AS {_typed("telco_churn")}, recent AS {_typed("telco_recent")},
medians AS (SELECT feature, median(x) AS usual FROM {_cells("past", _NUMERIC_COLUMNS)} WHERE x IS NOT NULL GROUP BY feature),
levels AS (
    SELECT feature, x AS level, first(x) OVER (PARTITION BY feature ORDER BY count(*) DESC, x) AS usual
    FROM {_cells("past", _CATEGORICAL_COLUMNS)} WHERE x IS NOT NULL GROUP BY feature, x
)
SELECT customer_id, feature, coalesce(x, usual) AS figure
FROM {_cells("recent", _NUMERIC_COLUMNS)} JOIN medians USING (feature) WHERE customer_id IS NOT NULL
UNION ALL
SELECT customer_id, feature || '=' || level, if(coalesce(x, usual) = level, 1, 0)
FROM {_cells("recent", _CATEGORICAL_COLUMNS)} JOIN levels USING (feature) WHERE customer_id IS NOT NULL"""

# The t-test and chi-square queries omit p-values because DuckDB has no function to compute them.
CHURN_T_STATISTICS = f"""
SELECT feature, n_a AS n_churned, n_b AS n_retained, mean_a AS mean_churned, mean_b AS mean_retained, {WELCH_STATISTICS}
FROM (
    SELECT feature, count(x) FILTER (label = 1) AS n_a, count(x) FILTER (label = 0) AS n_b,
           avg(x) FILTER (label = 1) AS mean_a, avg(x) FILTER (label = 0) AS mean_b,
           var_samp(x) FILTER (label = 1) AS var_a, var_samp(x) FILTER (label = 0) AS var_b
    FROM {_cells(_typed("telco_churn"), _NUMERIC_COLUMNS[1:])} GROUP BY feature
)"""

CHURN_CHI_SQUARE_STATISTICS = f"""
WITH cells AS {_cells(_typed("telco_churn", numbers=()), ("senior", *_CATEGORICAL_COLUMNS))},
used AS (FROM cells WHERE x IS NOT NULL AND label IS NOT NULL),
sizes AS (
    SELECT feature, count(*) AS total, nullif((count(DISTINCT x) - 1) * (count(DISTINCT label) - 1), 0) AS dof
    FROM used GROUP BY feature
), grid AS (
    SELECT feature, x, label, dof, total, with_x * with_label / total AS expected, count(customer_id) AS observed
    FROM sizes
    JOIN (SELECT feature, x, count(*) AS with_x FROM used GROUP BY ALL) USING (feature)
    JOIN (SELECT feature, label, count(*) AS with_label FROM used GROUP BY ALL) USING (feature)
    LEFT JOIN used USING (feature, x, label) GROUP BY ALL
)
SELECT feature, coalesce(total, 0) AS n,
       sum(pow(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0), 2) / expected) FILTER (dof > 0) AS chi2, dof
FROM (SELECT DISTINCT feature FROM cells) LEFT JOIN grid USING (feature) GROUP BY feature, total, dof"""
