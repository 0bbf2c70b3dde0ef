from datetime import datetime

import pytest

from millrace.errors import DuplicateKeyError, RefusedError
from millrace.plans.sales import queries, sql
from millrace.plans.sales.cleaning import run_cleaning, pivot_sales_by_region
from millrace.plans.sales.report import clean_strictly, compute_report_metrics
from millrace.plans.sales.rules import CleaningRules
from millrace.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, run_duckdb, collect_rows

# The median price is 20 for Tea, 70 for Pots and 60 overall. The IQR outlier bounds for quantity are -1 and 7.
LINES = [
    ("o1", "2025-04-01", "North", "Tea", "1", "20", "0"),
    ("o1", "2025-04-31", None, "Tea", "2", "ask", "0.5"),
    ("o2", "2025-04-02", "South", "Pots", "3", "60", "0"),
    (None, "2025-04-02", "North", "Pots", "4", "-9", None),
    ("o3", "2025-05-03", "South", "Pots", "900", "80", "0.25"),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMAS["sales_raw"])


def names(spark, *rows):
    return spark.createDataFrame(rows, SCHEMAS["category_info"])


def test_cleaning_job_matches_hand_computed_results(spark, lines, tmp_path):
    result = run_cleaning(
        lines, names(spark, ("Tea", "차"), ("Cups", "잔")), str(tmp_path)
    )
    assert_rows_equal(
        result.cleaned.select("quantity", "unit_price", "net_sales"),
        [
            (1.0, 20.0, 20.0),
            (2.0, 20.0, 20.0),
            (3.0, 60.0, 180.0),
            (4.0, 70.0, None),
            (7.0, 80.0, 420.0),
        ],
    )
    assert_rows_equal(
        result.by_category,
        [("Tea", "차", 2, 20.0, 20.0, 40.0), ("Pots", None, 2, 70.0, 70.0, 600.0)],
    )
    pivoted_df = pivot_sales_by_region(result.by_category_and_region)
    assert pivoted_df.columns == ["category", "North", "South", "Unknown"]
    assert_rows_equal(pivoted_df, [("Tea", 20.0, 0.0, 20.0), ("Pots", 0.0, 600.0, 0.0)])
    assert_rows_equal(result.audit, [("before", 5, 3, 900.0), ("after", 5, 4, 7.0)])


def test_saved_rules_clean_new_typed_rows_without_refitting(spark, lines, tmp_path):
    CleaningRules.learn(lines).save(str(tmp_path))
    day = datetime(2026, 1, 1)
    new_df = spark.createDataFrame(
        [
            ("n", day, None, "Tea", 5000, float("nan"), 0.0),
            ("n", day, None, "New", 5000, None, 0.0),
            ("n", day, None, "Tea", 5000, 1e9, 0.0),
        ],
        "order_id string, order_date timestamp_ntz, region string, category string, quantity long, unit_price double,"
        " discount double",
    )
    cleaned_df = CleaningRules.load(spark, str(tmp_path)).apply(new_df)
    expected = [
        (day, "Unknown", 7.0, price, imputed)
        for price, imputed in [(20.0, True), (60.0, True), (145.0, False)]
    ]
    assert_rows_equal(
        cleaned_df.select(
            "order_date", "region", "quantity", "unit_price", "price_filled"
        ),
        expected,
    )


def test_cleaning_job_fails_on_duplicate_lookup_keys(spark, lines, tmp_path):
    with pytest.raises(DuplicateKeyError, match="Tea"):
        run_cleaning(lines, names(spark, ("Tea", "a"), ("Tea", "b")), str(tmp_path))


def test_report_metrics_match_hand_computed_results(lines):
    kpi_values = {"total_sales": 920.0, "order_count": 3.0, "average_order": 307.0}
    kpi_rows = [("kpi", metric, None, value) for metric, value in kpi_values.items()]
    metrics_df = compute_report_metrics(lines.drop("order_date", "region"))
    assert_rows_equal(
        metrics_df,
        [*kpi_rows, ("category", "Pots", 1, 880.0), ("category", "Tea", 2, 40.0)],
    )


def test_top_categories_are_ranked_before_rounding_with_ties_broken_by_name(spark):
    prices = {"z": "10.4", "b": "10.25", "a": "10.25", None: "10.5"}
    rows = [
        (None, None, None, category, "1", price, None)
        for category, price in prices.items()
    ]
    metrics_df = compute_report_metrics(
        spark.createDataFrame(rows, SCHEMAS["sales_raw"]), categories=2
    )
    assert_rows_equal(
        metrics_df.filter("kind = 'category'"),
        [("category", "z", 1, 10.0), ("category", "a", 2, 10.0)],
    )
    assert collect_rows(
        metrics_df.filter("item = 'average_order'").select("figure")
    ) == [(0,)]


@pytest.mark.parametrize(
    ("changes", "rule", "bad_rows"),
    [
        ({"900": "many"}, "quantity", 1),
        ({"0.5": "1.5", "0.25": "-1"}, "discount", 2),
        (dict.fromkeys(["20", "60", "80"], "?"), "unit_price", 5),
    ],
)
def test_strict_cleaning_reports_violated_rule(lines, changes, rule, bad_rows):
    with pytest.raises(RefusedError) as exc_info:
        clean_strictly(lines.replace(changes))
    assert [name.split()[0] for name in exc_info.value.violations] == [
        rule
    ] and exc_info.value.bad_rows == bad_rows


def test_pivoted_table_matches_long_format(spark, small_tables):
    pivoted_df = queries.category_region_wide(spark, small_tables)
    cells = [
        (row.category, region, row[region])
        for row in pivoted_df.collect()
        for region in pivoted_df.columns[1:]
    ]
    assert_rows_equal(
        cells,
        run_duckdb(small_tables, sql.CATEGORY_REGION_PIVOT).fetchall(),
        rounding=0.1,
    )
