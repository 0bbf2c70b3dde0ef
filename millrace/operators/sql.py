"""Run user-supplied SQL against DataFrames registered as temporary views."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Plan ``query`` with ``tables`` registered as temporary views and ``:name`` markers bound to ``parameters``.

    Values are bound as literals rather than interpolated, which prevents SQL injection. The views exist only while
    the query is planned; any existing temporary views they shadow are restored afterwards.
    """
    catalog = spark.catalog
    conflicting_names = [
        name
        for name in tables
        if catalog.tableExists(name) and catalog.getTable(name).isTemporary
    ]
    shadowed_views = {name: spark.table(name) for name in conflicting_names}
    try:
        for name, df in tables.items():
            df.select("*").createOrReplaceTempView(name)
        return spark.sql(query, args=dict(parameters or {}))
    finally:
        for name in tables:
            if name in shadowed_views:
                shadowed_views[name].createOrReplaceTempView(name)
            else:
                catalog.dropTempView(name)
