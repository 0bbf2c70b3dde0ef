"""CLI commands. Each reads its inputs, runs one plan and prints a summary.

An input is read as Parquet if its path or its files end in ``.parquet``, and otherwise in the job's text format.
"""

import csv
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.collection.fetching import Fetcher, FetchPolicy
from millrace.collection.recorded import replay_recorded
from millrace.collection.service import HttpFetcher
from millrace.collection.store import CollectionStore
from millrace.errors import InputError, RefusedError
from millrace.functions.text import SPREADSHEET_MISSING_TOKENS, format_thousands
from millrace.ml.models import BoostingSettings, ForestSettings, TabularModel
from millrace.operators.sql import run_sql
from millrace.operators.table_rules import require_columns
from millrace.plans.churn.analysis import run_churn_analysis
from millrace.plans.churn.model import score_subscribers
from millrace.plans.churn.subscribers import read_subscriber_files
from millrace.plans.events.summaries import read_event_files, summarize_by_type
from millrace.plans.forecasts.combining import (
    validate_lookups,
    fetch_responses,
    get_lookup_errors,
    run_forecast_collection,
)
from millrace.plans.logs.archive import archive_logs
from millrace.plans.logs.traffic import read_log_files, traffic_report
from millrace.plans.orders.analysis import run_order_analysis
from millrace.plans.orders.summaries import read_order_files, sales_overview
from millrace.plans.products.catalog import catalog_summary, merge_into_catalog
from millrace.plans.products.collecting import run_collection
from millrace.plans.products.gaps import run_gap_report
from millrace.plans.products.loading import (
    LOAD_POLICY,
    fetch_and_validate,
    run_product_load,
    write_by_status,
)
from millrace.plans.sales.cleaning import audit, run_cleaning, pivot_sales_by_region
from millrace.plans.sales.deliveries import OrderStore
from millrace.plans.sales.lines import LINE_COLUMNS, REQUIRED_COLUMNS, read_line_files
from millrace.plans.sales.publishing import ReportHistory, run_report_loop
from millrace.plans.sales.report import TOP_CATEGORIES
from millrace.plans.sales.rules import UNKNOWN_REGION, CleaningRules
from millrace.plans.uploads.loading import check_headers, load_rows, read_upload_files
from millrace.plans.uploads.store import UploadedSalesStore
from millrace.plans.users.directory import merge_into_directory
from millrace.plans.users.feed import (
    error_summary,
    read_page_files,
    run_feed_validation,
)
from millrace.sources.csv_files import read_csv_inferred, read_csv_typed
from millrace.sources.parquet_files import (
    is_parquet,
    landed,
    read_parquet,
    write_parquet,
)
from millrace.sources.tables import SCHEMAS
from millrace.streaming.base import read_file_stream
from millrace.streaming.churn import ChurnScoring
from millrace.streaming.events import DailyEvents
from millrace.streaming.logs import BusiestKeys, StatusCounts
from millrace.streaming.products import CatalogLoad
from millrace.streaming.sales import FeedCleaning, ReportRefresh
from millrace.streaming.users import PageValidation
from millrace.workspace import checkpoint

_Reader = Callable[[SparkSession, str], DataFrame]

# Row limit for previewing saved results. Results that are not saved are printed in full.
_MAX_DISPLAY_ROWS = 100

# Maps each streaming job's name to its class and the table that defines its input schema.
_STREAMS = {
    "status-counts": (StatusCounts, "web_logs"),
    "busiest-keys": (BusiestKeys, "web_logs"),
    "daily-events": (DailyEvents, "shop_events"),
    "report-refresh": (ReportRefresh, "sales_raw"),
    "feed-cleaning": (FeedCleaning, "sales_feed"),
    "page-validation": (PageValidation, "user_pages"),
    "catalog-load": (CatalogLoad, "product_requests"),
    "churn-scoring": (ChurnScoring, "telco_recent"),
}


def log_report(spark: SparkSession, logs: str, *, output: str | None = None) -> None:
    """Report traffic, server errors and the top paths and IP addresses in CSV access logs."""
    _output_results(
        output,
        report=traffic_report(_read_input(spark, logs, read_log_files)).orderBy(
            "kind", "place", "item"
        ),
    )


def log_archive(spark: SparkSession, logs: str, *, output: str) -> None:
    """Archive access logs as Parquet partitioned by day, and verify the archive."""
    _print(
        archive_logs(
            _read_input(spark, logs, read_log_files), f"{output}/logs"
        ).orderBy("log_day")
    )


def event_summary(spark: SparkSession, events: str) -> None:
    """Count the purchases and refunds in CSV shop events."""
    _show(summarize_by_type(_read_input(spark, events, read_event_files)))


def validate_users(
    spark: SparkSession, pages: str, *, output: str, directory: str | None = None
) -> None:
    """Validate JSON pages of users. With --directory, also merge valid users into the user directory at that path."""
    validated_df = run_feed_validation(
        _read_input(spark, pages, read_page_files), output
    )
    if directory:
        merge_into_directory(validated_df, directory)
    _print(
        validated_df.groupBy("destination").count(),
        error_summary(validated_df).orderBy("records", ascending=False),
    )


def collect(
    spark: SparkSession,
    requests: str,
    *,
    output: str,
    url_template: str | None = None,
    max_in_flight: int = 10,
) -> None:
    """Fetch every request from a URL template such as https://host/items/{item_id}, or replay recorded responses."""
    requests_df, fetcher = _load_requests_and_fetcher(spark, requests, url_template)
    _show(
        run_collection(
            requests_df, output, fetcher, FetchPolicy(max_in_flight=max_in_flight)
        ).summary()
    )


def resume_collection(
    spark: SparkSession, requests: str, *, store: str, url_template: str | None = None
) -> None:
    """Run the initial fetch if the store is empty, then retry its dead letters."""
    requests_df, fetcher = _load_requests_and_fetcher(spark, requests, url_template)
    collection = CollectionStore(spark, store, key="item_id")
    collection.collect(requests_df, fetcher)
    collection.replay(fetcher)
    _show(collection.outcomes().groupBy("outcome").count())


def load_products(
    spark: SparkSession,
    requests: str,
    *,
    output: str,
    url_template: str | None = None,
    max_in_flight: int = 5,
) -> None:
    """Fetch and validate products, and write them as CSV and Parquet."""
    requests_df, fetcher = _load_requests_and_fetcher(spark, requests, url_template)
    _show(
        run_product_load(
            requests_df,
            output,
            fetcher,
            replace(LOAD_POLICY, max_in_flight=max_in_flight),
        )
    )


def update_catalog(
    spark: SparkSession, requests: str, *, output: str, url_template: str | None = None
) -> None:
    """Fetch and validate products, and merge them into the stored catalog."""
    validated_df = write_by_status(
        fetch_and_validate(*_load_requests_and_fetcher(spark, requests, url_template)),
        f"{output}/fetched",
    )
    _print(catalog_summary(merge_into_catalog(validated_df, f"{output}/catalog")))


def catalog_gaps(
    spark: SparkSession,
    events: str,
    *,
    requests: str,
    output: str,
    url_template: str | None = None,
) -> None:
    """List the traded items for which no request returns a valid product, with the reason for each."""
    requests_df, fetcher = _load_requests_and_fetcher(spark, requests, url_template)
    gaps_df = run_gap_report(
        _read_declared_table(spark, events, "shop_events"), requests_df, output, fetcher
    )
    _show(gaps_df.orderBy("event_rows", ascending=False))


def forecasts(
    spark: SparkSession, source: str, *, output: str, url: Sequence[str] = ()
) -> None:
    """Combine weather, country and IP responses into hourly forecasts, written as CSV and Parquet.

    SOURCE contains responses, or the lookups to fetch if --url SERVICE=TEMPLATE is given for weather, country and ip.
    """
    if url:
        lookups_df = _read_input(
            spark,
            source,
            partial(read_csv_typed, schema="lookup_id bigint", required=["lookup_id"]),
        )
        fetchers = {
            service: HttpFetcher(template)
            for service, template in map(_parse_key_value, url)
        }
        responses_df = fetch_responses(lookups_df, fetchers, f"{output}/replies")
    else:
        responses_df = _read_declared_table(spark, source, "forecast_replies")
    rejected_df = write_parquet(
        get_lookup_errors(validate_lookups(responses_df)), f"{output}/rejections"
    )
    _show(
        run_forecast_collection(responses_df, output).groupBy().count(),
        rejected_df.groupBy("api_name", "code").count(),
    )


def load_uploads(spark: SparkSession, uploads: str, *, output: str) -> None:
    """Load a directory of CSV files with differing headers into one table, and list the rejected files."""
    files_df = _read_input(spark, uploads, read_upload_files)
    write_parquet(load_rows(files_df), f"{output}/lines")
    _show(
        write_parquet(check_headers(files_df), f"{output}/files").filter("NOT accepted")
    )


def load_sales_uploads(
    spark: SparkSession,
    uploads: str,
    *,
    rules: str,
    output: str,
    top: int = TOP_CATEGORIES,
    missing_tokens: bool = True,
) -> None:
    """Clean a directory of CSV files with the rules saved by clean-sales, and load them into the sales store."""
    store = UploadedSalesStore(spark, output)
    null_tokens = SPREADSHEET_MISSING_TOKENS if missing_tokens else ()
    store.load(
        _read_input(spark, uploads, read_upload_files),
        CleaningRules.load(spark, rules),
        null_tokens,
    )
    _show(store.refused())
    _print(store.best_categories(top))


def clean_sales(
    spark: SparkSession,
    lines: str,
    *,
    categories: str,
    output: str,
    region_fill: str = UNKNOWN_REGION,
    missing_tokens: bool = False,
) -> None:
    """Fit cleaning rules on CSV order lines, apply them, and report by category and region.

    With --missing-tokens, values such as NA and #N/A are read as null.
    """
    raw_df = _read_for_reuse(
        spark, lines, _make_line_reader(LINE_COLUMNS, missing_tokens)
    )
    result = run_cleaning(
        raw_df,
        _read_declared_table(spark, categories, "category_info"),
        output,
        region_fill,
    )
    _show(result.audit, result.by_category.orderBy("category"))
    _output_results(
        output,
        wide_grid=pivot_sales_by_region(result.by_category_and_region).orderBy(
            "category"
        ),
    )


def apply_rules(
    spark: SparkSession,
    lines: str,
    *,
    rules: str,
    output: str,
    missing_tokens: bool = False,
) -> None:
    """Clean new CSV order lines with the rules saved by clean-sales."""
    raw_df = require_columns(
        _read_input(spark, lines, _make_line_reader(LINE_COLUMNS, missing_tokens)),
        LINE_COLUMNS,
    )
    _show(
        audit(
            raw_df,
            write_parquet(
                CleaningRules.load(spark, rules).apply(raw_df), f"{output}/cleaned"
            ),
        )
    )


def merge_deliveries(
    spark: SparkSession, deliveries: str, *, history: str, output: str
) -> None:
    """Merge valid deliveries into the order line store, which is seeded from --history."""
    store = OrderStore(spark, output)
    merged_df = store.merge(
        _read_declared_table(spark, history, "sales_raw"),
        _read_declared_table(spark, deliveries, "sales_feed"),
    )
    print(
        f"{merged_df.count()} lines stored, {store.quarantine().count()} in quarantine"
    )


def sales_report(
    spark: SparkSession,
    lines: str,
    *,
    subscribers: str,
    output: str,
    every: float | None = None,
    top: int = TOP_CATEGORIES,
    missing_tokens: bool = False,
) -> None:
    """Publish the sales report once, or repeatedly with a delay of --every seconds between runs."""

    def read_and_checkpoint(spark: SparkSession, path: str) -> DataFrame:
        # Unlike a staged table, a checkpoint is cleaned up after its run, so a recurring job does not accumulate files.
        return checkpoint(
            _make_line_reader(REQUIRED_COLUMNS, missing_tokens)(spark, path).select(
                *REQUIRED_COLUMNS
            )
        )

    def read_inputs() -> tuple[DataFrame, DataFrame]:
        return _read_input(spark, lines, read_and_checkpoint), _read_input(
            spark, subscribers, read_subscriber_files
        )

    for result in run_report_loop(read_inputs, output, every, top):
        if not isinstance(result, RefusedError):
            print(f"report {result.run}")
            _show(
                _format_figures(result.figures).orderBy("place", "item"),
                result.churn_charges.orderBy("churn"),
            )
        elif every is None:
            raise result
        else:
            print(f"millrace: {result}", file=sys.stderr)


def report_history(
    spark: SparkSession, deliveries: str, *, history: str, output: str
) -> None:
    """Backfill the month-end sales report for each month with deliveries."""
    lines_df = _read_declared_table(spark, history, "sales_raw")
    feed_df = _read_declared_table(spark, deliveries, "sales_feed")
    _show(
        _format_figures(ReportHistory(lines_df, feed_df, output).backfill()).orderBy(
            "run_month", "place", "item"
        )
    )


def sales_summary(
    spark: SparkSession, orders: str, *, output: str | None = None
) -> None:
    """Profile CSV orders and summarize sales by region and category, excluding outliers."""
    overview = sales_overview(_read_for_reuse(spark, orders, read_order_files))
    _output_results(
        output,
        profile=overview.profile,
        row_counts=overview.row_counts,
        summary=overview.summary.sort("place"),
    )


def sales_analysis(
    spark: SparkSession, orders: str, *, output: str, max_rounds: int = 150
) -> None:
    """Write chart tables for CSV orders, run statistical tests, and train and save the order amount model."""
    orders_df = _read_for_reuse(spark, orders, read_order_files)
    run_order_analysis(
        orders_df, output, settings=BoostingSettings(max_rounds=max_rounds)
    ).show(vertical=True)


def churn_analysis(
    spark: SparkSession, subscribers: str, *, output: str, trees: int = 300
) -> None:
    """Test CSV subscriber features for association with churn, and train and save the churn model."""
    subscribers_df = _read_input(spark, subscribers, read_subscriber_files)
    run_churn_analysis(subscribers_df, output, ForestSettings(trees=trees)).show(
        vertical=True
    )


def score_churn(
    spark: SparkSession, subscribers: str, *, model: str, output: str
) -> None:
    """Score CSV subscribers with the model saved by churn-analysis."""
    scores_df = score_subscribers(
        _read_input(spark, subscribers, read_subscriber_files),
        TabularModel.load(spark, model),
    )
    _show(
        write_parquet(scores_df, f"{output}/scores").orderBy(
            "churn_probability", ascending=False
        )
    )


def sql(
    spark: SparkSession,
    text: str,
    *,
    table: Sequence[str] = (),
    param: Sequence[str] = (),
    output: str | None = None,
) -> None:
    """Run SQL over each --table NAME=LOCATION, binding each --param NAME=VALUE to the parameter marker :NAME."""
    tables = {
        name: _read_input(spark, path, read_csv_inferred)
        for name, path in map(_parse_key_value, table)
    }
    _output_results(
        output,
        result=run_sql(
            spark,
            text,
            tables,
            {name: _typed(value) for name, value in map(_parse_key_value, param)},
        ),
    )


def stream(
    spark: SparkSession,
    job: str,
    folder: str,
    *,
    output: str,
    file_format: str = "parquet",
    every: str | None = None,
    files_per_batch: int | None = None,
    history: str | None = None,
    model: str | None = None,
) -> None:
    """Run a streaming job over the files that arrive in a directory.

    JOB is status-counts, busiest-keys, daily-events, report-refresh, page-validation, catalog-load, feed-cleaning
    (with --history) or churn-scoring (with --model). It stops after processing all available files, unless --every
    sets a trigger interval such as '1 minute'.
    """
    if job not in _STREAMS:
        raise InputError(
            f"unknown continuous job {job!r}; choose from {', '.join(_STREAMS)}"
        )
    job_class, table = _STREAMS[job]
    if (job_class is FeedCleaning) != bool(history) or (
        job_class is ChurnScoring
    ) != bool(model):
        raise InputError(
            "--history is for feed-cleaning and --model for churn-scoring, which need them"
        )
    extra_args = [_read_input(spark, history, read_line_files)] if history else []
    extra_args += [lambda: TabularModel.load(spark, model)] if model else []
    streaming_job = job_class(spark, output, every)
    streaming_job.start(
        read_file_stream(spark, folder, SCHEMAS[table], file_format, files_per_batch),
        *extra_args,
    ).awaitTermination()
    _show(streaming_job.current())


COMMANDS = (
    log_report,
    log_archive,
    event_summary,
    validate_users,
    collect,
    resume_collection,
    load_products,
    update_catalog,
    catalog_gaps,
    forecasts,
    load_uploads,
    load_sales_uploads,
    clean_sales,
    apply_rules,
    merge_deliveries,
    sales_report,
    report_history,
    sales_summary,
    sales_analysis,
    churn_analysis,
    score_churn,
    sql,
    stream,
)


def _read_input(spark: SparkSession, path: str, read_text: _Reader) -> DataFrame:
    return (
        read_parquet(spark, path) if is_parquet(spark, path) else read_text(spark, path)
    )


def _read_for_reuse(spark: SparkSession, path: str, read_text: _Reader) -> DataFrame:
    """Like ``_read_input``, but materialize text input for jobs that scan it multiple times."""
    return _read_input(spark, path, lambda *source: landed(read_text(*source)))


def _make_line_reader(required: Sequence[str], missing_tokens: bool) -> _Reader:
    null_tokens = SPREADSHEET_MISSING_TOKENS if missing_tokens else ()
    return partial(read_line_files, required=required, missing_tokens=null_tokens)


def _read_declared_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet, or CSV that must contain every column in the table's declared schema."""
    schema = SCHEMAS[table]
    return _read_input(
        spark,
        path,
        partial(
            read_csv_typed, schema=schema, required=StructType.fromDDL(schema).names
        ),
    )


def _load_requests_and_fetcher(
    spark: SparkSession, path: str, url_template: str | None
) -> tuple[DataFrame, Fetcher]:
    schema = "request_id bigint, item_id bigint, requested_at timestamp_ntz"
    requests = _read_input(
        spark,
        path,
        partial(read_csv_typed, schema=schema, required=["request_id", "item_id"]),
    )
    return requests, HttpFetcher(url_template) if url_template else replay_recorded


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise InputError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _typed(text: str) -> object:
    """Parse a parameter value as JSON (such as 1.5, true or "007"), falling back to the raw string."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def _format_figures(df: DataFrame) -> DataFrame:
    return df.withColumn("figure", format_thousands(df["figure"]))


def _output_results(output: str | None, **results: DataFrame) -> None:
    """Write each result to a subdirectory of ``output`` and preview it, or print it in full if ``output`` is None."""
    for name, df in results.items():
        if output is None:
            _print(df)
        else:
            checkpointed_df = checkpoint(df)
            write_parquet(checkpointed_df, f"{output}/{name}")
            _show(checkpointed_df)


def _show(*dfs: DataFrame) -> None:
    for df in dfs:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _print(*dfs: DataFrame) -> None:
    """Print all rows, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="|", lineterminator="\n")
    for df in dfs:
        writer.writerow(df.columns)
        writer.writerows(df.toLocalIterator(prefetchPartitions=True))
        print()
