"""Order line schema, type casting and validation rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import mask_negative
from millrace.functions.text import null_if_missing
from millrace.operators.coercion import coerce_numbers, coerce_timestamps
from millrace.operators.imputation import MedianImputer
from millrace.operators.order_statistics import weighted_quantiles
from millrace.operators.outliers import OUTER_QUARTILES, Fences
from millrace.sources.csv_files import read_csv_text
from millrace.workspace import Measured, measure

LINE_COLUMNS = (
    "order_id",
    "order_date",
    "region",
    "category",
    "quantity",
    "unit_price",
    "discount",
)
REQUIRED_COLUMNS = ("order_id", "category", "quantity", "unit_price", "discount")
# The columns that fully determine a line's amount.
PRICING_COLUMNS = ("category", "quantity", "unit_price", "discount")
CLIPPED_COLUMNS = ("unit_price", "quantity")


def read_line_files(
    spark: SparkSession,
    location: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    missing_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read order lines as strings from CSV files with a header. Only empty cells and ``missing_tokens`` become null."""
    return replace_null_tokens(read_csv_text(spark, location, required), missing_tokens)


def replace_null_tokens(lines: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Replace raw order line values that exactly match one of ``tokens`` with null."""
    columns = [name for name in LINE_COLUMNS if name in lines.columns]
    return (
        lines.withColumns(
            {name: null_if_missing(F.col(name), tokens) for name in columns}
        )
        if tokens
        else lines
    )


def cast_lines(lines: DataFrame) -> DataFrame:
    """Cast the numeric columns and, if present, ``order_date``. Invalid values and negative prices become null."""
    typed = coerce_numbers(lines, ["quantity", "unit_price", "discount"])
    typed = typed.withColumn("unit_price", mask_negative(F.col("unit_price")))
    return (
        coerce_timestamps(typed, ["order_date"])
        if "order_date" in lines.columns
        else typed
    )


def net_amount() -> Column:
    """Return a typed line's amount after discount, or null if any input is null."""
    return F.col("unit_price") * F.col("quantity") * (1 - F.col("discount"))


def is_bad_quantity(quantity: Column) -> Column:
    """Check whether a quantity is null. Unlike a price, it cannot be imputed from other lines."""
    return quantity.isNull()


def is_bad_discount(discount: Column) -> Column:
    """Check whether a discount is outside [0, 1]. A null discount is treated as zero."""
    return ~F.zeroifnull(discount).between(0, 1)


def count_by_pricing_columns(lines: DataFrame) -> DataFrame:
    """Count ``rows`` per distinct combination of ``PRICING_COLUMNS``. The result stays small when prices repeat."""
    return lines.groupBy(*PRICING_COLUMNS).agg(F.count("*").alias("rows"))


@dataclass(frozen=True)
class LineCounts:
    """Row counts by (category, price) and by (quantity, discount), which are sufficient to fit the cleaning rules.

    Medians, IQR bounds and validation checks depend on each other, so they need several passes. These run over the
    counts, which are about the size of the price list, so the order lines are scanned only once.
    """

    table: Measured

    @classmethod
    def of(cls, lines: DataFrame, weight: Column | None = None) -> "LineCounts":
        """Count raw or typed lines, grouping before casting to avoid parsing the same string for every line."""
        price_keys = ["category", "unit_price"]
        term_keys = ["quantity", "discount"]
        counts = lines.groupingSets(
            [price_keys, term_keys], *price_keys, *term_keys
        ).agg(
            (F.grouping("unit_price") == 0).alias("by_price"),
            F.sum(F.lit(1) if weight is None else weight).alias("rows"),
        )
        return cls(measure(cast_lines(counts)))

    @property
    def prices(self) -> Measured:
        return self.table.derive(
            self.table.frame.filter("by_price").select("category", "unit_price", "rows")
        )

    @property
    def terms(self) -> DataFrame:
        return self.table.frame.filter(~F.col("by_price")).select(
            "quantity", "discount", "rows"
        )

    def fences(self, imputer: MedianImputer) -> dict[str, Fences]:
        """Compute the IQR bounds for quantity and price, imputing missing prices first."""
        imputed = imputer.apply(self.table.frame).withColumn(
            "unit_price", F.when(F.col("by_price"), F.col("unit_price"))
        )
        quartiles = weighted_quantiles(
            self.table.derive(imputed), CLIPPED_COLUMNS, OUTER_QUARTILES
        )
        return {name: Fences.around(q1, q3) for name, (q1, q3) in quartiles.items()}
