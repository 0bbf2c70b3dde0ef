import pytest
from pyspark.sql import functions as F

from millrace.operators.estimates import (
    distinct_sketches,
    estimated_distinct,
    frequent_items,
)


@pytest.mark.parametrize("heavy_first", [True, False])
def test_frequent_items_stay_within_error_bounds_on_long_tailed_data(
    spark, heavy_first
):
    row_count = 400_000
    position = F.col("id") if heavy_first else row_count - 1 - F.col("id")
    item = (
        F.when(position < 2000, "just enough")
        .when(position < 3599, "too few")
        .when(position % 3 == 0, "hot")
    )
    df = spark.range(row_count, numPartitions=5).select(
        item.otherwise(position.cast("string")).alias("item")
    )
    actual = {
        row.item: row
        for row in frequent_items(df, [], "item", share=0.005, error=0.001).collect()
    }
    assert set(actual) == {"just enough", "hot"} and actual["hot"].rows == row_count
    assert actual["just enough"].estimate == pytest.approx(2000, abs=400)
    assert actual["hot"].estimate == pytest.approx((row_count - 3599) / 3, abs=400)


def test_distinct_estimate_is_independent_of_duplicates_and_partitioning(spark):
    def estimate(df):
        return distinct_sketches(df, [], "id").agg(estimated_distinct()).first()[0]

    ids_df = spark.range(200_000, numPartitions=1)
    assert (
        estimate(ids_df)
        == estimate(ids_df.union(ids_df).repartition(7))
        == pytest.approx(200_000, rel=0.03)
    )
    assert (
        estimate(spark.createDataFrame([("",), (None,), ("a",), ("a",)], "id string"))
        == 2
    )
