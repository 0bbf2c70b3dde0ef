"""Feature preprocessing that is fitted once on training data, saved, and applied to batch or streaming DataFrames.

MLlib's ``Imputer`` approximates medians and its ``StandardScaler`` uses the sample standard deviation. These rules use
exact medians and the population standard deviation, and keep category codes in a table rather than in driver memory.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.functions.names import column
from millrace.functions.numeric import finite
from millrace.functions.text import map_lookup
from millrace.operators.joins import join_lookup
from millrace.operators.order_statistics import column_quantiles
from millrace.operators.quantiles import count_values
from millrace.operators.ranking import with_row_number
from millrace.operators.reshape import dataframe_from_rows, unpivot_columns
from millrace.sources.parquet_files import read_parquet, write_parquet
from millrace.workspace import Measured, run_concurrently, measure

UNSEEN_CODE = -1

_CODE_SCHEMA = "column_name string, value string, code int"
_MAX_DENSE_INDICATORS = 64


class NumberRule(NamedTuple):
    """Numeric column parameters: impute missing values with ``median``, then apply ``(value - centre) / scale``."""

    median: float
    centre: float = 0.0
    scale: float = 1.0


class CategoryRule(NamedTuple):
    """Categorical column parameters: ``mode`` imputes missing values and ``levels`` is the training cardinality."""

    mode: str
    levels: int


@dataclass(frozen=True)
class FeatureRules:
    """Fitted preprocessing rules per column. Columns with no values in the training data produce no feature.

    ``codes`` maps each categorical column's sorted training values to 0-based codes. The model input is that code or,
    with ``one_hot``, a 0/1 indicator for each value.
    """

    numbers: Mapping[str, NumberRule]
    categories: Mapping[str, CategoryRule]
    codes: Measured
    one_hot: bool

    def number(self, name: str) -> Column:
        """Return the imputed and scaled numeric column, or null if the column has no rule."""
        if name not in self.numbers:
            return F.lit(None).cast("double")
        median, centre, scale = self.numbers[name]
        return (_impute_median(name, median) - centre) / scale

    def code(self, name: str) -> Column:
        """Return the category code or ``UNSEEN_CODE``, or null if the column has no rule. Requires ``with_codes``."""
        if name not in self.categories:
            return F.lit(None).cast("int")
        return F.coalesce(column(f"_code_{name}"), F.lit(UNSEEN_CODE))

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Join the codes for every categorical column onto ``df``, for use by ``code``."""
        for name, rule in self.categories.items():
            codes_df = self.codes.frame.filter(F.col("column_name") == name)
            codes_df = codes_df.select(
                F.col("value").alias("_value"), F.col("code").alias(f"_code_{name}")
            )
            # If the full code table is too large to broadcast, this column's subset may still fit, so it is remeasured.
            lookup = (
                self.codes.derive(codes_df) if self.codes.fits_broadcast else codes_df
            )
            imputed_df = df.withColumn(
                "_value", F.coalesce(column(name).cast("string"), F.lit(rule.mode))
            )
            df = join_lookup(imputed_df, lookup, ["_value"]).drop("_value")
        return df

    def inputs(self) -> list[Column]:
        """Return only the columns that ``vector`` needs. Requires ``with_codes``."""
        return [
            *(column(f"_code_{name}") for name in self.categories),
            *map(column, self.numbers),
        ]

    def vector(self) -> Column:
        """Assemble all features into an MLlib vector, with a single zero if there are none. Requires ``with_codes``.

        With few indicators the vector is dense, which is much faster for MLlib's trees. Otherwise it holds the same
        values in sparse form, so row size does not grow with cardinality.
        """
        return (
            self._sparse_vector() if self._is_sparse else array_to_vector(self.array())
        )

    def array(self) -> Column:
        """Return the values of ``vector`` as a plain array, which is much cheaper to build. Requires ``with_codes``."""
        if self._is_sparse:
            return vector_to_array(self._sparse_vector())
        features = [self.number(name) for name in self.numbers]
        for name, rule in self.categories.items():
            code_col = self.code(name)
            features += (
                [code_col == code for code in range(rule.levels)]
                if self.one_hot
                else [code_col]
            )
        return F.array(*(feature.cast("double") for feature in features or [F.lit(0)]))

    @property
    def size(self) -> int:
        """The number of features."""
        return len(self.numbers) + sum(
            rule.levels if self.one_hot else 1 for rule in self.categories.values()
        )

    @property
    def _is_sparse(self) -> bool:
        return self.one_hot and self.size - len(self.numbers) > _MAX_DENSE_INDICATORS

    def _sparse_vector(self) -> Column:
        *offsets, size = accumulate(
            (rule.levels for rule in self.categories.values()),
            initial=len(self.numbers),
        )
        codes = [self.code(name) for name in self.categories]
        indices = [
            offset + F.greatest(code, F.lit(0)) for offset, code in zip(offsets, codes)
        ]
        vector_struct = F.struct(
            F.lit(0).alias("type"),
            F.lit(size).alias("size"),
            F.array(*map(F.lit, range(len(self.numbers))), *indices).alias("indices"),
            F.array(
                *map(self.number, self.numbers),
                *((code != UNSEEN_CODE).cast("int") for code in codes),
            ).alias("values"),
        )
        # Spark has no function that builds a sparse vector, but it can parse one from JSON without leaving the JVM.
        return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]

    def indicator_table(self, df: DataFrame, key: str) -> DataFrame:
        """Unpivot to one ``figure`` per ``key`` and ``feature``: numeric values and 0/1 per training 'column=value'."""
        empty_df = df.select(
            key, F.lit("").alias("feature"), F.lit(0.0).alias("figure")
        ).filter(F.lit(False))
        parts = [empty_df]
        if self.numbers:
            numeric_cols = {name: self.number(name) for name in self.numbers}
            parts.append(unpivot_columns(df, numeric_cols, "feature", "figure", [key]))
        if self.categories:
            code_cols = {name: self.code(name) for name in self.categories}
            levels = map_lookup(
                F.col("column_name"),
                {name: rule.levels for name, rule in self.categories.items()},
            )
            exploded_df = unpivot_columns(
                self.with_codes(df), code_cols, "column_name", "own_code", [key]
            ).withColumn("code", F.explode(F.sequence(F.lit(0), levels - 1)))
            decoded_df = join_lookup(exploded_df, self.codes, ["column_name", "code"])
            is_match = F.col("code") == F.col("own_code")
            parts.append(
                decoded_df.select(
                    key,
                    F.concat_ws("=", "column_name", "value"),
                    is_match.cast("double"),
                )
            )
        return reduce(DataFrame.union, parts)

    def save(self, path: str) -> None:
        """Write one Parquet table containing the codes and a metadata row with the per-column ``rules`` as JSON."""
        rules = json.dumps(
            {
                "numbers": self.numbers,
                "categories": self.categories,
                "one_hot": self.one_hot,
            }
        )
        metadata_df = dataframe_from_rows(
            self.codes.frame.sparkSession, "rules string", [[rules]]
        )
        write_parquet(
            self.codes.frame.unionByName(metadata_df, allowMissingColumns=True), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureRules":
        """Load rules written by ``save``. The training data is not needed."""
        saved_df = read_parquet(spark, path)
        rules = json.loads(saved_df.filter(F.col("rules").isNotNull()).first().rules)
        return cls(
            {name: NumberRule(*rule) for name, rule in rules["numbers"].items()},
            {name: CategoryRule(*rule) for name, rule in rules["categories"].items()},
            measure(saved_df.filter(F.col("rules").isNull()).drop("rules")),
            rules["one_hot"],
        )


def learn_feature_rules(
    train_df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    standardize: bool = False,
    one_hot: bool = False,
) -> FeatureRules:
    """Fit median and mode imputation (ties go to the smallest value), category codes and optional standardization."""
    numeric_rules, (category_rules, codes) = run_concurrently(
        train_df.sparkSession,
        lambda: _learn_numeric_rules(train_df, numeric, standardize),
        lambda: _learn_category_rules(train_df, categorical),
    )
    return FeatureRules(numeric_rules, category_rules, codes, one_hot)


def _learn_numeric_rules(
    train_df: DataFrame, names: Sequence[str], standardize: bool
) -> dict[str, NumberRule]:
    if not names:
        return {}
    quantiles = column_quantiles(train_df, names, [0.5])
    medians = {
        name: median for name, (median,) in quantiles.items() if median is not None
    }
    if not (standardize and medians):
        return {name: NumberRule(median) for name, median in medians.items()}

    def compute_scaling(value: Column) -> Column:
        varies = F.min(value) < F.max(value)
        return F.when(varies, F.array(F.avg(value), F.stddev_pop(value))).otherwise(
            F.array(F.min(value), F.lit(1.0))
        )

    moments = train_df.agg(
        *(
            compute_scaling(_impute_median(name, median))
            for name, median in medians.items()
        )
    ).first()
    return {
        name: NumberRule(median, *scaling)
        for (name, median), scaling in zip(medians.items(), moments)
    }


def _learn_category_rules(
    train_df: DataFrame, names: Sequence[str]
) -> tuple[dict[str, CategoryRule], Measured]:
    if not names:
        return {}, measure(dataframe_from_rows(train_df.sparkSession, _CODE_SCHEMA, []))
    values = unpivot_columns(
        train_df,
        {name: column(name).cast("string") for name in names},
        "column_name",
        "value",
    )
    counts = count_values(values.dropna(), ["column_name"], "value")
    indexed_df = with_row_number(counts, ["value"], ["column_name"]).withColumn(
        "code", F.col("place") - 1
    )
    most_frequent = F.min_by("value", F.struct(-F.col("rows"), "value"))
    stats_df = counts.frame.groupBy("column_name").agg(most_frequent, F.count("*"))
    rules = {
        name: CategoryRule(mode, levels) for name, mode, levels in stats_df.collect()
    }
    codes = measure(indexed_df.select("column_name", "value", "code"))
    return {name: rules[name] for name in names if name in rules}, codes


def _impute_median(name: str, median: float) -> Column:
    return F.coalesce(finite(column(name)), F.lit(median))
