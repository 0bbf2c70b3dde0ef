"""Validate each lookup's three API responses and flatten them into one row per forecast hour."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.collection.fetching import Fetcher, FetchPolicy, fetch
from millrace.errors import InputError
from millrace.functions.json_values import parse_json
from millrace.operators import validation as v
from millrace.operators.reshape import unpivot_columns
from millrace.sources.csv_files import write_csv
from millrace.sources.parquet_files import write_parquet
from millrace.workspace import repartition_small_input

_HOURLY_FIELDS = {
    "time": v.ListOf(v.timestamp()),
    "temperature_c": v.ListOf(v.number()),
    "precipitation_probability": v.ListOf(v.integer(v.between(0, 100))),
}


def _has_equal_lengths(hourly: Column) -> Column:
    # A missing array has a null size, which least and greatest ignore; it is reported as missing instead.
    sizes = [F.array_size(hourly[name]) for name in _HOURLY_FIELDS]
    return F.least(*sizes).eqNullSafe(F.greatest(*sizes))


_HOURLY = v.Record(
    _HOURLY_FIELDS,
    checks=(v.Check("length", "must hold equally long lists", _has_equal_lengths),),
)

SERVICE_SCHEMAS = {
    "weather": v.Record({"hourly": _HOURLY}, name="body"),
    "country": v.Record(
        {
            "country_name": v.string(),
            "country_code": v.string(),
            "capital": v.string(),
            "population": v.integer(),
            "area_km2": v.number(),
        },
        name="body",
    ),
    "ip": v.Record(
        {
            "ip": v.string(),
            "ip_country": v.string(),
            "ip_city": v.string(),
            "ip_timezone": v.string(),
        },
        name="body",
    ),
}


def fetch_responses(
    lookups: DataFrame,
    fetchers: Mapping[str, Fetcher],
    location: str,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch every ``lookup_id`` from each service concurrently and write the responses to ``location``.

    The policy's request limit applies per service. Failed requests are also stored, with a ``fetch_error`` and no body.
    """
    if set(fetchers) != set(SERVICE_SCHEMAS):
        raise InputError(
            f"a forecast needs exactly these services: {', '.join(SERVICE_SCHEMAS)}"
        )
    service_responses = (
        fetch(lookups, "lookup_id", fetcher, policy).withColumn(
            "api_name", F.lit(service)
        )
        for service, fetcher in fetchers.items()
    )
    responses = reduce(DataFrame.union, service_responses).select(
        F.monotonically_increasing_id().alias("reply_id"),
        "lookup_id",
        "api_name",
        F.localtimestamp().alias("received_at"),
        "body",
        F.col("error").alias("fetch_error"),
    )
    return write_parquet(responses, location)


def validate_lookups(responses: DataFrame) -> DataFrame:
    """Return one row per lookup with each service's latest parsed response and ``<service>_errors``.

    The latest response is used even if it is invalid and an earlier one was valid. A single aggregation selects
    all three responses, so older ones are never parsed.
    """
    fetch_error = (
        F.col("fetch_error")
        if "fetch_error" in responses.columns
        else F.lit(None).cast("string")
    )

    def get_latest_response(service: str) -> Column:
        sort_key = F.when(
            F.col("api_name") == service, F.struct("received_at", "reply_id")
        )
        return F.max_by(
            F.struct("body", fetch_error.alias("fetch_error")), sort_key
        ).alias(f"_{service}")

    lookups = repartition_small_input(
        responses.groupBy("lookup_id").agg(*map(get_latest_response, SERVICE_SCHEMAS)),
        scan=responses,
    )
    for service, schema in SERVICE_SCHEMAS.items():
        response = F.col(f"_{service}")
        errors_col = f"{service}_errors"
        lookups = v.validate(
            lookups,
            parse_json(responses.sparkSession, response["body"]),
            schema,
            service,
            errors_col,
        )
        missing_errors = v.error_list("reply", "missing", "is required")
        request_errors = v.error_list("reply", "fetch", response["fetch_error"])
        no_response_errors = F.when(response.isNull(), missing_errors).when(
            response["fetch_error"].isNotNull(), request_errors
        )
        lookups = lookups.withColumn(
            errors_col, F.coalesce(no_response_errors, F.col(errors_col))
        ).drop(response)
    return lookups


def explode_hourly_forecasts(lookups: DataFrame) -> DataFrame:
    """Explode lookups with three valid responses into one row per forecast hour, with the country and IP fields."""
    valid_lookups = lookups.filter(
        sum(F.size(f"{service}_errors") for service in SERVICE_SCHEMAS) == 0
    )
    hours = F.posexplode(
        F.arrays_zip(*(f"weather.hourly.{name}" for name in _HOURLY_FIELDS))
    )
    return valid_lookups.select(
        "lookup_id", "country", "ip", hours.alias("hour_index", "hour")
    ).select(
        "lookup_id",
        "hour_index",
        "country.*",
        "ip.*",
        F.col("hour.time").alias("forecast_time"),
        "hour.temperature_c",
        F.col("hour.precipitation_probability")
        .cast("int")
        .alias("precipitation_probability"),
    )


def get_lookup_errors(lookups: DataFrame) -> DataFrame:
    """Return one row per service and error for each rejected lookup."""
    errors_by_service = {
        service: F.col(f"{service}_errors") for service in SERVICE_SCHEMAS
    }
    return unpivot_columns(
        lookups, errors_by_service, "api_name", "errors", ["lookup_id"]
    ).select("lookup_id", "api_name", F.inline("errors"))


def run_forecast_collection(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write hourly forecasts to ``output_dir/forecasts`` (Parquet) and ``output_dir/forecasts_csv``, and return them."""
    forecasts = write_parquet(
        explode_hourly_forecasts(validate_lookups(responses)), f"{output_dir}/forecasts"
    )
    write_csv(forecasts, f"{output_dir}/forecasts_csv")
    return forecasts
