"""Tests for the outputs written by the log, product, user and forecast jobs."""

import json

import pytest
from pyspark.sql import functions as F

from millrace.collection.calls import Response
from millrace.collection.service import ServiceFetcher
from millrace.errors import RoundTripError
from millrace.functions.csv_text import BYTE_ORDER_MARK
from millrace.plans.forecasts.combining import (
    validate_lookups,
    fetch_responses,
    get_lookup_errors,
    run_forecast_collection,
)
from millrace.plans.forecasts.queries import forecast_rejections
from millrace.plans.logs.archive import archive_logs, verify_archive
from millrace.plans.products import sql as products_sql
from millrace.plans.products.catalog import merge_into_catalog
from millrace.plans.products.gaps import run_gap_report
from millrace.plans.products.loading import fetch_and_validate, run_product_load
from millrace.plans.users import sql as users_sql
from millrace.plans.users.directory import merge_into_directory
from millrace.plans.users.feed import (
    check_pages,
    select_quarantined,
    run_feed_validation,
)
from millrace.plans.users.queries import user_quarantine
from millrace.sources.tables import SCHEMAS, read_table
from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb,
    collect_rows,
    settings,
    read_output_texts,
)


def test_archive_overwrites_all_partitions_even_in_dynamic_mode(spark, tmp_path):
    def make_logs_df(*timestamps):
        return spark.createDataFrame(
            [(None, ts, "/\N{SEEDLING}", None, None) for ts in timestamps],
            SCHEMAS["web_logs"],
        )

    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        archive_logs(make_logs_df("2025-01-01"), str(tmp_path))
        daily_stats = archive_logs(
            make_logs_df("2025-11-03T23:00-09:00", "2025-11-31", None), str(tmp_path)
        )
    assert_rows_equal(daily_stats, [("2025-11-03", 1, 1, 2), ("unknown", 2, 2, 4)])
    assert sorted(path.name for path in tmp_path.glob("log_day=*")) == [
        "log_day=2025-11-03",
        "log_day=unknown",
    ]


def test_archive_verification_fails_on_missing_partition(spark):
    logs_df = spark.createDataFrame(
        [("2025-11-03T10:00",), ("2025-11-04T10:00",)], "logged_at string"
    )
    with pytest.raises(RoundTripError, match="day 2025-11-04 has 1 rows but 0"):
        verify_archive(
            logs_df,
            spark.createDataFrame([("2025-11-03", "/")], "log_day string, path string"),
        )


def test_product_reload_overwrites_previous_output(spark, small_tables, tmp_path):
    for _ in range(2):
        summary_df = run_product_load(
            read_table(spark, small_tables, "product_requests"), str(tmp_path)
        )
    assert_matches_sql(summary_df, small_tables, products_sql.PRODUCT_ETL)
    (csv_text,) = read_output_texts(tmp_path, "products_csv/*.csv")
    assert csv_text.startswith(f"{BYTE_ORDER_MARK}id,name,category,price\n")
    for status, error_column in {"failed": "fetch_error", "invalid": "errors"}.items():
        assert all(
            row[error_column]
            for row in spark.read.parquet(
                f"{tmp_path}/fetched/status={status}"
            ).collect()
        )


def test_catalog_upsert_is_idempotent_and_order_independent(
    spark, small_tables, tmp_path
):
    validated_df = fetch_and_validate(
        read_table(spark, small_tables, "product_requests")
    )
    for batch in (2, 0, 1, 2):
        catalog_df = merge_into_catalog(
            validated_df.filter(F.col("request_id") % 3 == batch), str(tmp_path)
        )
    assert_matches_sql(catalog_df, small_tables, products_sql.PRODUCT_CATALOG_UPSERT)


def test_user_directory_upsert_is_idempotent_and_order_independent(
    spark, small_tables, tmp_path
):
    validated_df = run_feed_validation(
        read_table(spark, small_tables, "user_pages"), str(tmp_path)
    )
    for batch in (2, 0, 1, 2):
        directory_df = merge_into_directory(
            validated_df.filter(F.col("page_id") % 3 == batch), f"{tmp_path}/directory"
        )
    assert_matches_sql(directory_df, small_tables, users_sql.USER_DIRECTORY_UPSERT)


def test_quarantine_preserves_raw_payload_and_errors(spark, tmp_path):
    awkward_tables.write_odd(tmp_path)
    bodies = dict(
        run_duckdb(tmp_path, "SELECT page_id, body FROM user_pages").fetchall()
    )
    actual = []
    for page_id, record_index, _, raw_payload, errors in collect_rows(
        user_quarantine(spark, str(tmp_path))
    ):
        if record_index < 0:
            assert (raw_payload, errors) == (bodies[page_id], "page:type")
        else:
            assert (
                json.loads(raw_payload)
                == json.loads(bodies[page_id])["results"][record_index]
            )
            actual += [
                (page_id, record_index, *error.split(":"))
                for error in errors.split(",")
            ]
    expected = run_duckdb(tmp_path, users_sql.USER_VALIDATION_ERRORS).select(
        "page_id, record_index, location, code"
    )
    assert_rows_equal(actual, expected.fetchall())


def test_forecasts_are_also_exported_to_csv_and_dropped_lookups_are_accounted_for(
    spark, tables, tmp_path
):
    responses_df = read_table(spark, tables, "forecast_replies")
    stored_df = run_forecast_collection(responses_df, str(tmp_path))
    csv_texts = read_output_texts(tmp_path, "forecasts_csv/*.csv")
    assert all(
        text.startswith(f"{BYTE_ORDER_MARK}lookup_id,hour_index,") for text in csv_texts
    )
    assert sum(text.count("\n") - 1 for text in csv_texts) == stored_df.count()

    rejections = forecast_rejections(spark, tables).collect()
    stored_ids = {row.lookup_id for row in stored_df.collect()}
    rejected_ids = {row.lookup_id for row in rejections}
    empty_forecasts = run_duckdb(
        tables,
        """SELECT lookup_id FROM forecast_replies WHERE body LIKE '%"time": []%'""",
    ).fetchall()
    remaining_ids = (
        {row.lookup_id for row in responses_df.collect()} - stored_ids - rejected_ids
    )
    assert not stored_ids & rejected_ids and remaining_ids <= {
        lookup_id for (lookup_id,) in empty_forecasts
    }
    assert {"missing", "type", "length", "range"} == {row.code for row in rejections}


def test_forecast_lookup_reports_fetch_error_when_one_service_fails(spark, tmp_path):
    # Mock responses; the IP service returns 404 for lookup 1.
    bodies = {
        "weather": {
            "hourly": {
                "time": ["2025-10-01T09:00"],
                "temperature_c": [7],
                "precipitation_probability": [0],
            }
        },
        "country": {
            "country_name": "A",
            "country_code": "XA",
            "capital": "B",
            "population": 5,
            "area_km2": 2.5,
        },
        "ip": {
            "ip": "192.0.2.1",
            "ip_country": "A",
            "ip_city": "B",
            "ip_timezone": "C",
        },
    }

    def make_fetcher(service):
        async def mock_call(request, attempt):
            return Response(
                404 if (service, request["lookup_id"]) == ("ip", 1) else 200,
                json.dumps(bodies[service]),
            )

        return ServiceFetcher(mock_call)

    lookups_df = spark.range(3).toDF("lookup_id")
    responses_df = fetch_responses(
        lookups_df,
        {service: make_fetcher(service) for service in bodies},
        f"{tmp_path}/replies",
    )
    forecasts_df = run_forecast_collection(responses_df, str(tmp_path))
    assert_rows_equal(
        forecasts_df.select("lookup_id", "population", "temperature_c"),
        [(0, 5, 7.0), (2, 5, 7.0)],
    )
    (rejection,) = get_lookup_errors(validate_lookups(responses_df)).collect()
    assert (
        rejection[:4] == (1, "ip", "reply", "fetch") and "HTTP 404" in rejection.message
    )


def test_gap_report_and_dead_letters_preserve_fetch_error_message(spark, tmp_path):
    async def mock_call(request, attempt):
        raise OSError(f"certificate expired (try {attempt})")

    events_df = spark.createDataFrame(
        [(1, None, 7, "refund", 1.0), (2, None, 8, "purchase", 1.0)],
        SCHEMAS["shop_events"],
    )
    requests_df = spark.createDataFrame(
        [(1, 7, None, None)], SCHEMAS["product_requests"]
    )
    gaps_df = run_gap_report(
        events_df, requests_df, str(tmp_path), ServiceFetcher(mock_call)
    )
    assert_rows_equal(
        gaps_df,
        [
            (7, 1, 1, "fetch", "certificate expired (try 3)"),
            (8, 1, None, "unrequested", None),
        ],
    )
    assert_rows_equal(
        spark.read.json(f"{tmp_path}/dead_letters").select("error"),
        [("certificate expired (try 3)",)],
    )


def test_page_exceeding_parser_limits_reports_size_error(spark):
    body = F.concat(
        F.lit('{"results": [{"username": "'),
        F.repeat(F.lit("x"), F.col("id").cast("int")),
        F.lit('"}]}'),
    )
    page_df = spark.range(21_000_000, 21_000_001).select(
        F.col("id").alias("page_id"), body.alias("body")
    )
    assert_rows_equal(
        select_quarantined(check_pages(page_df)).select("errors"), [("page:size",)]
    )
