"""Running totals, row numbers, top-N and latest-record deduplication, without requiring a group to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import join_lookup
from millrace.workspace import Measured, checkpoint, measure

SortOrder = Sequence[Column | str]


def with_running_total(
    table: Measured, keys: Sequence[str], order_by: SortOrder, weight: Column
) -> Measured:
    """Add ``weight_before``, the total weight of the group's preceding rows, and ``group_weight``, the group total.

    Large tables are range-partitioned so that a skewed group can span multiple tasks. Running totals are computed
    within each partition, then offset by the group's weight in earlier partitions.
    """
    if table.fits_one_task:
        return table.derive(_with_window_totals(table.frame, keys, order_by, weight))

    partitioned = checkpoint(
        table.frame.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    partition_weights = partitioned.groupBy(*partition_keys).agg(
        F.sum(weight).alias("_weight")
    )
    # Only groups that cross a partition boundary need an offset, which leaves at most two rows per partition.
    offsets = (
        _with_window_totals(partition_weights, keys, ["_slice"], F.col("_weight"))
        .filter(F.col("group_weight") != F.col("_weight"))
        .select(
            *partition_keys,
            F.col("weight_before").alias("_shift"),
            F.col("group_weight").alias("_whole")
        )
    )
    adjusted = join_lookup(
        _with_window_totals(partitioned, partition_keys, order_by, weight),
        offsets,
        partition_keys,
    ).withColumns(
        {
            "weight_before": F.col("weight_before") + F.zeroifnull("_shift"),
            "group_weight": F.coalesce("_whole", "group_weight"),
        }
    )
    return table.derive(adjusted.drop("_slice", "_shift", "_whole"))


def _with_window_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, weight: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "weight_before": F.sum(weight).over(running_window) - weight,
            "group_weight": F.sum(weight).over(group_window),
        }
    )


def with_row_number(
    table: DataFrame | Measured,
    order_by: SortOrder,
    keys: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group in the given order. Supports groups of any size."""
    table = measure(table)
    if table.fits_one_task and not keys:
        return top_n(table.frame, order_by, table.rows, name)
    running_counts = with_running_total(table, keys, order_by, F.lit(1)).frame
    return running_counts.withColumn(
        name, (F.col("weight_before") + 1).cast("int")
    ).drop("weight_before", "group_weight")


def top_n(df: DataFrame, order_by: SortOrder, n: int, name: str = "place") -> DataFrame:
    """Return the first ``n`` rows in the given order, with their row number. Each task keeps only its local top N."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so only each task's top rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``recency_cols``.

    Hot keys are partially aggregated before the shuffle.
    """
    payload = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*recency_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
