"""Immutable cleaning rules that are fitted on one table of order lines and can be applied to any other."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.imputation import (
    MedianImputer,
    fit_median_imputer,
    fit_median_imputer_from_counts,
)
from millrace.operators.outliers import Fences, winsorize
from millrace.operators.reconcile import reconcile
from millrace.operators.reshape import dataframe_from_rows
from millrace.operators.table_rules import require_columns
from millrace.plans.sales.lines import (
    CLIPPED_COLUMNS,
    PRICING_COLUMNS,
    LineCounts,
    net_amount,
    cast_lines,
)
from millrace.sources.parquet_files import read_parquet, write_parquet
from millrace.workspace import run_concurrently, measure

# The label for a missing region, and the cleaned price above which a line is flagged.
UNKNOWN_REGION = "Unknown"
PRICE_FLAG_THRESHOLD = 100_000

_RULE_SCHEMA = "rule_name string, subject string, figure double"


@dataclass(frozen=True)
class CleaningRules:
    """Imputation rules for missing prices and regions, and outlier fences for clipping price and quantity."""

    price_fill: MedianImputer
    fences: Mapping[str, Fences]
    region_fill: str = UNKNOWN_REGION

    @classmethod
    def learn(
        cls, lines: DataFrame, region_fill: str = UNKNOWN_REGION
    ) -> "CleaningRules":
        """Fit per-category and overall median prices before imputation, and outlier fences after it."""
        counts = LineCounts.of(lines)
        imputer = fit_median_imputer_from_counts(
            counts.prices, "category", "unit_price"
        )
        return cls(imputer, counts.fences(imputer), region_fill)

    def apply(self, lines: DataFrame) -> DataFrame:
        """Cast, impute and winsorize the lines, adding ``net_sales``, ``flag`` (1 = high price) and ``price_filled``.

        No rows are dropped and each is processed independently, so streaming DataFrames are also supported.
        """
        typed_df = cast_lines(require_columns(lines, ["region", *PRICING_COLUMNS]))
        imputed_df = self.price_fill.explain(
            typed_df.fillna({"region": self.region_fill})
        )
        derived_columns = {
            "net_sales": net_amount(),
            "flag": F.when(F.col("unit_price") > PRICE_FLAG_THRESHOLD, 1).otherwise(0),
            "price_filled": F.col("filled_from") != "own",
        }
        return (
            winsorize(imputed_df, CLIPPED_COLUMNS, self.fences)
            .withColumns(derived_columns)
            .drop("group_median", "filled_from")
        )

    def to_frame(self) -> DataFrame:
        """Return the fitted parameters as a DataFrame with ``rule_name``, ``subject`` and ``figure`` columns."""
        medians_df = self.price_fill.medians.frame
        param_rows = [("price_fallback", "unit_price", self.price_fill.fallback)]
        for column_name, (lower, upper) in self.fences.items():
            param_rows += [
                ("lower_fence", column_name, lower),
                ("upper_fence", column_name, upper),
            ]
        global_params_df = dataframe_from_rows(
            medians_df.sparkSession, _RULE_SCHEMA, param_rows
        )
        return global_params_df.union(
            medians_df.select(F.lit("price_median"), "category", "group_median")
        )

    def save(self, location: str) -> DataFrame:
        """Write the rules to Parquet so later runs can skip reading the history, and return the saved parameters."""
        params_df = self.to_frame()
        region_fill_df = dataframe_from_rows(
            params_df.sparkSession,
            _RULE_SCHEMA,
            [("region_fill", self.region_fill, None)],
        )
        return write_parquet(params_df.union(region_fill_df), location).filter(
            F.col("rule_name") != "region_fill"
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "CleaningRules":
        """Load rules written by ``save``."""
        rules_df = read_parquet(spark, location)
        is_median = F.col("rule_name") == "price_median"
        medians = measure(
            rules_df.filter(is_median)
            .drop("rule_name")
            .toDF("category", "group_median")
        )
        params = {
            (rule_name, subject): value
            for rule_name, subject, value in rules_df.filter(~is_median).collect()
        }
        return cls(
            MedianImputer(
                "category",
                "unit_price",
                medians,
                params["price_fallback", "unit_price"],
            ),
            {
                name: Fences(params["lower_fence", name], params["upper_fence", name])
                for name in CLIPPED_COLUMNS
            },
            next(
                (
                    subject
                    for rule_name, subject in params
                    if rule_name == "region_fill"
                ),
                UNKNOWN_REGION,
            ),
        )


def compute_rule_drift(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare rules fitted on the history with rules fitted on the feed alone to detect when refitting is needed."""
    history_rules, feed_rules = run_concurrently(
        history.sparkSession,
        *(partial(CleaningRules.learn, df) for df in (history, feed)),
    )
    comparison_df = reconcile(
        history_rules.to_frame(),
        feed_rules.to_frame(),
        ["rule_name", "subject"],
        ("history", "feed"),
    )
    return comparison_df.select(
        "rule_name", "subject", "history_figure", "feed_figure", "verdict"
    )


def impute_prices(lines: DataFrame) -> DataFrame:
    """Fill null regions and impute prices from the input, adding ``category_median`` and the source ``price_from``."""
    typed_df = cast_lines(lines).fillna({"region": UNKNOWN_REGION})
    imputed_df = fit_median_imputer(typed_df, "category", "unit_price").explain(
        typed_df
    )
    renamed_df = imputed_df.withColumnsRenamed(
        {"group_median": "category_median", "filled_from": "price_from"}
    )
    return renamed_df.replace(
        {"group": "category", "fallback": "overall"}, subset=["price_from"]
    )
