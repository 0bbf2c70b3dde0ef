"""Join order line categories to the display name lookup table using exact string matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_many_to_one
from millrace.operators.ranking import with_row_number


def with_category_names(df: DataFrame, category_info: DataFrame) -> DataFrame:
    """Add ``category_name`` and a ``listed`` flag for matched categories. Duplicate lookup keys raise an error."""
    lookup = category_info.select(
        "category", "category_name", F.lit(True).alias("listed")
    )
    return join_many_to_one(df, lookup, ["category"]).fillna({"listed": False})


def find_unmapped_categories(
    history: DataFrame, feed: DataFrame, category_info: DataFrame
) -> DataFrame:
    """Return the non-null categories missing from the lookup, in sorted order, with history and feed line counts."""
    combined = history.select("category", F.lit(False).alias("in_feed")).union(
        feed.select("category", F.lit(True))
    )
    in_feed = F.col("in_feed")
    counts = (
        combined.dropna()
        .groupBy("category")
        .agg(
            F.count_if(~in_feed).alias("history_lines"),
            F.count_if(in_feed).alias("feed_lines"),
        )
    )
    return with_row_number(counts.join(category_info, "category", "anti"), ["category"])
