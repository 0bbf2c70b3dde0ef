"""A cleaned sales table loaded from uploaded CSV files, with an audit record for each file."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import total
from millrace.functions.text import SPREADSHEET_MISSING_TOKENS
from millrace.operators.joins import join_lookup
from millrace.operators.ranking import latest_per_key, top_n
from millrace.plans.sales.lines import LINE_COLUMNS, replace_null_tokens
from millrace.plans.sales.report import TOP_CATEGORIES
from millrace.plans.sales.rules import CleaningRules
from millrace.plans.uploads.loading import check_headers, load_rows
from millrace.sources.snapshots import Snapshots


@dataclass(frozen=True)
class UploadedSalesStore:
    """Stores each load's cleaned ``lines`` and its ``files`` manifest as snapshots under ``location``.

    Reads use the latest load of each upload, so reloading is idempotent and a corrected upload replaces its lines.
    A load writes only its own rows and is committed once its manifest is fully written.
    """

    spark: SparkSession
    location: str

    def load(
        self,
        uploads: DataFrame,
        rules: CleaningRules,
        missing_tokens: Sequence[str] = SPREADSHEET_MISSING_TOKENS,
    ) -> None:
        """Clean and store the records from accepted uploads, treating values in ``missing_tokens`` as null."""
        null_count = sum(F.col(name).isNull().cast("int") for name in LINE_COLUMNS)
        raw_df = replace_null_tokens(
            load_rows(uploads).drop("memo"), missing_tokens
        ).withColumn("nulls_before", null_count)
        load_id = self._snapshots("files").next_number()
        lines_df = self._snapshots("lines").write(
            load_id, rules.apply(raw_df).withColumn("nulls_after", null_count)
        )
        metrics_df = lines_df.groupBy("upload_id").agg(
            F.count("*").alias("line_count"),
            F.sum("nulls_before").alias("nulls_before"),
            F.sum("nulls_after").alias("nulls_after"),
            total("net_sales").alias("total_sales"),
        )
        manifest_df = (
            check_headers(uploads)
            .join(metrics_df, "upload_id", "left")
            .fillna(0, metrics_df.columns[1:])
        )
        self._snapshots("files").write(load_id, manifest_df)

    def files(self) -> DataFrame:
        """Return each upload's latest header check, line count, null counts before and after cleaning, and sales."""
        return latest_per_key(
            self._snapshots("files").read(name_column="load"), ["upload_id"], ["load"]
        )

    def refused(self) -> DataFrame:
        """Return the rejected uploads and their missing columns."""
        return (
            self.files()
            .filter(~F.col("accepted"))
            .select("upload_id", "file_name", "missing_columns")
        )

    def lines(self) -> DataFrame:
        """Return the cleaned, typed lines from the latest load of each upload."""
        lines_df = self._snapshots("lines").read(name_column="load")
        join_keys = ["upload_id", "load"]
        return join_lookup(
            lines_df, self.files().select(*join_keys), join_keys, "semi"
        ).drop("load", "nulls_before", "nulls_after")

    def best_categories(self, limit: int = TOP_CATEGORIES) -> DataFrame:
        """Return the top categories by stored net sales, with their rank in ``place``."""
        category_sales_df = (
            self.lines()
            .dropna(subset=["category"])
            .groupBy("category")
            .agg(total("net_sales").alias("net_sales"))
        )
        return top_n(category_sales_df, [F.desc("net_sales"), "category"], limit)

    def _snapshots(self, name: str) -> Snapshots:
        return Snapshots(self.spark, f"{self.location}/{name}")
