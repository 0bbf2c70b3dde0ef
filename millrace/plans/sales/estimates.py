"""Approximate aggregations over order lines. Each scans the input once and shuffles only sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import total
from millrace.operators.estimates import (
    distinct_sketches,
    estimated_distinct,
    estimated_quantiles,
)
from millrace.operators.quantiles import QUARTILES
from millrace.plans.sales.lines import cast_lines
from millrace.workspace import checkpoint


def approx_price_quartiles(lines: DataFrame) -> DataFrame:
    """Compute the exact count and approximate quartiles of valid prices per non-null category."""
    estimates = estimated_quantiles(F.col("unit_price"), list(QUARTILES.values()))
    quartiles = (estimates[index].alias(name) for index, name in enumerate(QUARTILES))
    typed = cast_lines(lines.dropna(subset=["category"]))
    return typed.groupBy("category").agg(
        F.count("unit_price").alias("price_count"), *quartiles
    )


def order_counts(lines: DataFrame) -> DataFrame:
    """Compute the exact line count and approximate distinct order count, overall and per non-null category."""
    sketches = checkpoint(distinct_sketches(lines, ["category"], "order_id"))
    aggs = total("rows").alias("line_count"), estimated_distinct().alias(
        "order_estimate"
    )
    overall = sketches.agg(F.lit("all").alias("grain"), *aggs)
    by_category = (
        sketches.dropna(subset=["category"])
        .groupBy(F.lit("category").alias("grain"), "category")
        .agg(*aggs)
    )
    return by_category.unionByName(overall, allowMissingColumns=True)
