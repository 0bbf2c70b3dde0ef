"""Reference SQL for every query whose full result can be expressed in DuckDB."""

from millrace.plans.churn import queries as churn
from millrace.plans.churn import sql as churn_sql
from millrace.plans.events import queries as events
from millrace.plans.events import sql as events_sql
from millrace.plans.forecasts import queries as forecasts
from millrace.plans.forecasts import sql as forecasts_sql
from millrace.plans.logs import queries as logs
from millrace.plans.logs import sql as logs_sql
from millrace.plans.orders import queries as orders
from millrace.plans.orders import sql as orders_sql
from millrace.plans.products import queries as products
from millrace.plans.products import sql as products_sql
from millrace.plans.sales import queries as sales
from millrace.plans.sales import sql as sales_sql
from millrace.plans.users import queries as users
from millrace.plans.users import sql as users_sql
from millrace.streaming import queries as streams
from millrace.streaming import sql as streams_sql

REFERENCE_SQL = {
    orders.outlier_free_sales_summary: orders_sql.OUTLIER_FREE_SALES_SUMMARY,
    orders.outlier_free_orders: orders_sql.OUTLIER_FREE_ORDERS,
    orders.quartile_rule_comparison: orders_sql.QUARTILE_RULE_COMPARISON,
    orders.region_category_bars: orders_sql.REGION_CATEGORY_BARS,
    orders.largest_orders: orders_sql.LARGEST_ORDERS,
    orders.sales_null_profile: orders_sql.SALES_NULL_PROFILE,
    orders.sales_quantiles: orders_sql.SALES_QUANTILES,
    orders.sales_outlier_filter: orders_sql.SALES_OUTLIER_FILTER,
    orders.sales_winsorize: orders_sql.SALES_WINSORIZE,
    orders.amount_histogram: orders_sql.AMOUNT_HISTOGRAM,
    orders.amount_density: orders_sql.AMOUNT_DENSITY,
    orders.category_box_summary: orders_sql.CATEGORY_BOX_SUMMARY,
    orders.monthly_sales: orders_sql.MONTHLY_SALES,
    orders.sales_correlation_matrix: orders_sql.SALES_CORRELATION_MATRIX,
    orders.region_category_crosstab: orders_sql.REGION_CATEGORY_CROSSTAB,
    orders.list_price_regression_metrics: orders_sql.LIST_PRICE_REGRESSION_METRICS,
    orders.sales_feature_matrix: orders_sql.SALES_FEATURE_MATRIX,
    sales.sales_type_coercion: sales_sql.SALES_TYPE_COERCION,
    sales.sales_price_imputation: sales_sql.SALES_PRICE_IMPUTATION,
    sales.sales_cleaning_rules: sales_sql.SALES_CLEANING_RULES,
    sales.sales_feed_cleaning: sales_sql.SALES_FEED_CLEANING,
    sales.cleaning_rule_drift: sales_sql.CLEANING_RULE_DRIFT,
    sales.sales_cleaning_report: sales_sql.SALES_CLEANING_REPORT,
    sales.category_region_pivot: sales_sql.CATEGORY_REGION_PIVOT,
    sales.sales_cleaning_audit: sales_sql.SALES_CLEANING_AUDIT,
    sales.sales_category_lookup: sales_sql.SALES_CATEGORY_LOOKUP,
    sales.unmapped_categories: sales_sql.UNMAPPED_CATEGORIES,
    sales.sales_delivery_gate: sales_sql.SALES_DELIVERY_GATE,
    sales.refused_delivery_lines: sales_sql.REFUSED_DELIVERY_LINES,
    sales.sales_order_merge: sales_sql.SALES_ORDER_MERGE,
    sales.sales_reconciliation: sales_sql.SALES_RECONCILIATION,
    sales.sales_strict_cleaning: sales_sql.SALES_STRICT_CLEANING,
    sales.monthly_sales_kpis: sales_sql.MONTHLY_SALES_KPIS,
    sales.daily_sales_report: sales_sql.DAILY_SALES_REPORT,
    sales.sales_report_history: sales_sql.SALES_REPORT_HISTORY,
    logs.access_log_report: logs_sql.ACCESS_LOG_REPORT,
    logs.log_frequency_tables: logs_sql.LOG_FREQUENCY_TABLES,
    logs.log_path_error_rates: logs_sql.LOG_PATH_ERROR_RATES,
    logs.log_archive_verified: logs_sql.LOG_ARCHIVE_VERIFIED,
    events.purchase_refund_summary: events_sql.PURCHASE_REFUND_SUMMARY,
    events.event_summary_by_product_category: events_sql.EVENT_SUMMARY_BY_PRODUCT_CATEGORY,
    events.sql_monthly_event_summary: events_sql.MONTHLY_EVENT_SUMMARY,
    users.user_feed_validation: users_sql.USER_FEED_VALIDATION,
    users.user_valid_records: users_sql.USER_VALID_RECORDS,
    users.user_validation_errors: users_sql.USER_VALIDATION_ERRORS,
    users.user_error_summary: users_sql.USER_ERROR_SUMMARY,
    users.user_directory_upsert: users_sql.USER_DIRECTORY_UPSERT,
    products.keyed_collection: products_sql.KEYED_COLLECTION,
    products.fetch_dead_letters: products_sql.FETCH_DEAD_LETTERS,
    products.fetch_retry_profile: products_sql.FETCH_RETRY_PROFILE,
    products.dead_letter_replay: products_sql.DEAD_LETTER_REPLAY,
    products.product_etl: products_sql.PRODUCT_ETL,
    products.product_csv_export: products_sql.PRODUCT_CSV_EXPORT,
    products.product_quarantine: products_sql.PRODUCT_QUARANTINE,
    products.product_catalog_upsert: products_sql.PRODUCT_CATALOG_UPSERT,
    products.catalog_gap_report: products_sql.CATALOG_GAP_REPORT,
    forecasts.forecast_collection: forecasts_sql.FORECAST_COLLECTION,
    churn.churn_type_inference: churn_sql.CHURN_TYPE_INFERENCE,
    churn.churn_typed_load: churn_sql.CHURN_TYPED_LOAD,
    churn.churn_label_audit: churn_sql.CHURN_LABEL_AUDIT,
    churn.churn_charge_box_summary: churn_sql.CHURN_CHARGE_BOX_SUMMARY,
    churn.churn_contract_crosstab: churn_sql.CHURN_CONTRACT_CROSSTAB,
    churn.churn_signal_auc: churn_sql.CHURN_SIGNAL_AUC,
    churn.churn_feature_matrix: churn_sql.CHURN_FEATURE_MATRIX,
    streams.stream_log_counts: streams_sql.STATUS_COUNTS,
    streams.stream_log_top_keys: logs_sql.BUSIEST_KEYS,
    streams.stream_event_summary: streams_sql.DAILY_EVENTS,
    streams.stream_report_refresh: sales_sql.DAILY_SALES_REPORT,
    streams.stream_sales_cleaning: streams_sql.CLEANED_DELIVERIES,
    streams.stream_user_validation: streams_sql.RECORD_ROUTING,
    streams.stream_product_catalog: streams_sql.CATALOG_SUMMARY,
}
