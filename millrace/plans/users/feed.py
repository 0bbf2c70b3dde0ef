"""Parse JSON pages of the form ``{count, results: [...]}`` and validate each user record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_values import as_integer, parse_json
from millrace.functions.numeric import percent
from millrace.operators import validation as v
from millrace.operators.joins import with_group_aggregates
from millrace.sources.documents import read_documents
from millrace.sources.parquet_files import write_parquet
from millrace.workspace import measure, repartition_small_input

# To customize, pass the copy returned by ``USER_SCHEMA.with_check(path, check)`` or ``.with_rewrite(path, rewrite)``.
USER_SCHEMA = v.Record(
    {
        "id": v.integer(v.greater_than(0)),
        "username": v.string(),
        "email": v.string(v.email_address()),
        "age": v.integer(v.between(1, 120)),
        "is_active": v.boolean(),
        "signup_date": v.string(),
        "profile": v.Record(
            {
                "country": v.string(),
                "tier": v.one_of("free", "pro", "enterprise"),
                "score": v.number(v.between(0, 100)),
            }
        ),
        "tags": v.ListOf(v.string()),
    }
)

# Sentinel ``record_index`` for the placeholder row of a page with no records.
PAGE_LEVEL_INDEX = -1

_PAGE_SCHEMA = "struct<count: variant, results: array<variant>>"
# Spark's JSON parser fails silently when it hits a size limit. Pages smaller than this never hit one.
_ALWAYS_PARSED_BYTES = 16 << 20


def read_page_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a directory of JSON files as pages, using each file's modification time as ``fetched_at``."""
    column_mapping = {
        "document_id": "page_id",
        "modified_at": "fetched_at",
        "text": "body",
    }
    return read_documents(spark, location).withColumnsRenamed(column_mapping)


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode each page's ``results`` into rows with a variant ``record`` and its ``record_index``.

    A page that is empty or not ``readable`` yields one row at ``PAGE_LEVEL_INDEX``. ``declared_count`` is the page's
    own ``count``; it is reported but not validated. ``body`` is retained only for unreadable pages.
    """
    results = F.col("_page.results")
    return (
        repartition_small_input(pages)
        .withColumn(
            "_page", parse_json(pages.sparkSession, F.col("body"), _PAGE_SCHEMA)
        )
        .withColumn("body", F.when(results.isNull(), F.col("body")))
        .withColumn("readable", results.isNotNull())
        .withColumn(
            "declared_count",
            F.when(results.isNotNull(), as_integer(F.col("_page.count"))),
        )
        .select("*", F.posexplode_outer(results).alias("record_index", "record"))
        .drop("_page")
        .withColumn("record_index", F.coalesce("record_index", F.lit(PAGE_LEVEL_INDEX)))
    )


def check_pages(pages: DataFrame, declaration: v.Record = USER_SCHEMA) -> DataFrame:
    """Return one row per record with its typed ``user``, ``errors`` and ``destination`` ('valid' or 'quarantine').

    No page is dropped. An unreadable page yields one quarantined row, with error code 'size' if it may be too large
    rather than malformed. A page with an empty list yields one row with destination 'empty'. Quarantined rows retain
    their JSON in ``raw``. Supports both batch and streaming DataFrames.
    """
    record = F.col("record")
    readable = F.col("readable")
    errors = F.col("errors")
    is_record = F.col("record_index") != PAGE_LEVEL_INDEX
    size_error = v.error_list(
        "page", "size", "cannot be parsed at this size; deliver it in smaller pages"
    )
    type_error = v.error_list(
        "page", "type", "must be a JSON object with a list of results"
    )
    page_error = F.when(
        F.octet_length("body") >= _ALWAYS_PARSED_BYTES, size_error
    ).otherwise(type_error)
    # One large page can skew a small input, so repartition again after exploding.
    records_df = repartition_small_input(explode_pages(pages), scan=pages)
    return (
        v.validate(records_df, record, declaration, value="user")
        .withColumn(
            "errors",
            F.when(is_record, errors).when(~readable, page_error).otherwise(F.array()),
        )
        .withColumns(
            {
                "raw": F.when(
                    F.size(errors) > 0, F.coalesce(F.to_json(record), "body")
                ),
                "destination": F.when(F.size(errors) > 0, "quarantine")
                .when(is_record, "valid")
                .otherwise("empty"),
            }
        )
        .drop("body", "record")
    )


def run_feed_validation(
    pages: DataFrame, output_dir: str, declaration: v.Record = USER_SCHEMA
) -> DataFrame:
    """Validate pages in one pass, write to ``output_dir/records`` partitioned by destination, and read them back."""
    return write_parquet(
        check_pages(pages, declaration), f"{output_dir}/records", "destination"
    )


def page_summary(validated_df: DataFrame) -> DataFrame:
    """Return each page's readability, declared count, and total, valid and invalid record counts."""
    is_record = F.col("record_index") != PAGE_LEVEL_INDEX
    is_valid = F.col("destination") == "valid"
    return validated_df.groupBy("page_id", "readable", "declared_count").agg(
        F.count_if(is_record).alias("records"),
        F.count_if(is_valid).alias("valid_records"),
        F.count_if(is_record & ~is_valid).alias("invalid_records"),
    )


def select_valid_users(validated_df: DataFrame) -> DataFrame:
    """Return valid records as flattened, typed rows."""
    return validated_df.filter(F.col("destination") == "valid").select(
        "page_id",
        "fetched_at",
        "record_index",
        F.col("user.id").alias("user_id"),
        "user.username",
        "user.email",
        F.col("user.age").cast("int").alias("age"),
        "user.is_active",
        "user.signup_date",
        "user.profile.*",
        "user.tags",
    )


def select_quarantined(validated_df: DataFrame) -> DataFrame:
    """Return invalid records and unreadable pages with their raw JSON and all errors, e.g. 'age:range,tags.0:type'."""
    return validated_df.filter(F.col("destination") == "quarantine").select(
        "page_id",
        "record_index",
        F.col("user.id").alias("user_id"),
        "raw",
        v.format_errors(F.col("errors")).alias("errors"),
    )


def explode_record_errors(validated_df: DataFrame) -> DataFrame:
    """Return one row per record-level error, with its location, code and message."""
    errors_df = _filter_record_rows(validated_df).select(
        "page_id", "record_index", F.col("user.id").alias("user_id"), F.inline("errors")
    )
    return errors_df.select(
        "page_id", "record_index", "location", "user_id", "code", "message"
    )


def error_summary(validated_df: DataFrame) -> DataFrame:
    """Count errors, affected records and affected pages per rule. Array indices are grouped together, e.g. 'tags.*'."""

    def get_failed_rule(error: Column) -> Column:
        field_path = F.regexp_replace(error["location"], r"\.[0-9]+", ".*")
        return F.struct(field_path.alias("field_path"), error["code"].alias("code"))

    # Also count every record under a null rule to get the total record count without a second scan.
    per_record_df = (
        _filter_record_rows(validated_df)
        .select("page_id", F.transform("errors", get_failed_rule).alias("rules"))
        .withColumn(
            "rule", F.explode(F.array_append(F.array_distinct("rules"), F.lit(None)))
        )
    )
    per_page_df = per_record_df.groupBy("rule", "page_id").agg(
        F.sum(
            F.size(F.filter("rules", lambda failed_rule: failed_rule == F.col("rule")))
        ).alias("errors"),
        F.count("*").alias("records"),
    )
    per_rule_df = per_page_df.groupBy("rule").agg(
        F.sum("errors").alias("errors"),
        F.sum("records").alias("records"),
        F.count("*").alias("pages"),
    )
    counts_df = with_group_aggregates(
        measure(per_rule_df), [], all_records=F.max("records")
    ).frame
    record_pct = percent(F.col("records"), F.col("all_records"))
    return counts_df.dropna(subset=["rule"]).select(
        "rule.*", "errors", "records", "pages", record_pct.alias("record_pct")
    )


def routing_report(validated_df: DataFrame) -> DataFrame:
    """Return the destination and error count of each record and each unreadable page."""
    return validated_df.filter(F.col("destination") != "empty").select(
        "page_id",
        "record_index",
        F.col("user.id").alias("user_id"),
        "destination",
        F.size("errors").alias("error_count"),
    )


def _filter_record_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("record_index") != PAGE_LEVEL_INDEX)
