"""Quality filtering that rejects texts whose statistics are outliers for their language and source.

Baselines are fitted on the corpus itself using minimum covariance determinant (MCD) estimates, which tolerate up to
one-third contamination in a group. No labels are needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import unique_column_name
from millrace.llm.frames import apply_preserving_columns
from millrace.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from millrace.llm.text_statistics import STATISTICS, with_text_statistics
from millrace.operators.joins import join_lookup
from millrace.operators.table_rules import require_columns
from millrace.workspace import Measured, checkpoint, measure

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_GROUP_KEYS = ["lang", "source"]
_PEER_GROUP_KEYS = ["scope", *_GROUP_KEYS]

# (numerator, denominator, scale) per ratio feature. The scale is a negligible difference in the ratio's square root.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_capitals", "word_chars", 0.05),
    ("n_nonletters", "word_chars", 0.05),
    ("n_dup_lines", "n_lines", 0.15),
    ("n_repeat_words", "n_words", 0.15),
    ("n_stutters", "n_words", 0.05),
)
_NEGLIGIBLE_LOG_WORD_LENGTH = 0.06
_DIMENSIONS = len(_RATIO_FEATURES) + 1

# Ratios are noisier in short texts. At this word count, the allowed variance is doubled.
_NOISY_WORDS = 30


def base_failed() -> Column:
    """Flag texts that fail the base rule: fewer than 10 words, or over 20% of words in repeated 5-grams."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


@dataclass(frozen=True)
class QualityRules:
    """The fitted ``estimate`` used to score texts for each ``lang`` and ``source``."""

    estimates: Measured

    @classmethod
    def learn(cls, stats: DataFrame, min_group_size: int = 40) -> "QualityRules":
        """Fit the rules on the text statistics of all rows that pass the base rule.

        Rows with identical statistics are deduplicated so that heavy duplication does not bias the fit. A group with
        fewer than ``min_group_size`` texts falls back to its language, or to the whole corpus if that is also too
        small. A null language or source is treated as a regular value.
        """
        eligible = (
            require_columns(stats, [*_GROUP_KEYS, *STATISTICS])
            .filter(~base_failed())
            .select(*_GROUP_KEYS, *STATISTICS)
        )
        vectors = checkpoint(
            eligible.distinct().select(
                *_GROUP_KEYS, F.array(*_feature_vector()).alias("vector")
            )
        )

        group_sizes = checkpoint(
            vectors.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("texts"))
        )
        candidate_scopes = group_sizes.select(
            F.struct(*_GROUP_KEYS).alias("group"), "texts", F.inline(_peer_scopes())
        )
        scope_sizes = candidate_scopes.groupBy(*_PEER_GROUP_KEYS).agg(
            F.sum("texts").alias("peers")
        )
        selected_scopes = checkpoint(
            join_lookup(candidate_scopes, scope_sizes, _PEER_GROUP_KEYS)
            .filter((F.col("peers") >= min_group_size) | (F.col("scope") == 0))
            .groupBy("group")
            .agg(F.max(F.struct(*_PEER_GROUP_KEYS)).alias("narrowest"))
            .select("group", "narrowest.*")
        )

        scoped_vectors = vectors.select("vector", F.inline(_peer_scopes()))
        fitted = fit_mcd(
            join_lookup(
                scoped_vectors,
                selected_scopes.select(*_PEER_GROUP_KEYS).distinct(),
                _PEER_GROUP_KEYS,
                "semi",
            ),
            _PEER_GROUP_KEYS,
            _DIMENSIONS,
        )
        estimate = F.struct("scope", "fitted_rows", "center", "whitening").alias(
            "estimate"
        )
        return cls(
            measure(
                join_lookup(selected_scopes, fitted, _PEER_GROUP_KEYS).select(
                    "group.*", estimate
                )
            )
        )

    def apply(self, stats: DataFrame, tail_probability: float = 1e-6) -> DataFrame:
        """Add ``base_failed``, the Mahalanobis ``distance`` and the ``kept`` flag to rows with text statistics.

        A text is kept unless it fails the base rule or exceeds the distance that normally distributed data would exceed
        with ``tail_probability``. Groups unseen during fitting get a null distance, and only the base rule applies.
        """
        estimate_col = unique_column_name(stats, "estimate")
        lookup = self.estimates.derive(
            self.estimates.frame.withColumnRenamed("estimate", estimate_col)
        )
        n_words = F.col("n_words")
        distance_sq = (
            squared_distance(_feature_vector(), F.col(estimate_col))
            * n_words
            / (n_words + _NOISY_WORDS)
        )
        is_inlier = F.coalesce(
            F.col("distance")
            <= chi_square_quantile(tail_probability, _DIMENSIONS) ** 0.5,
            F.lit(True),
        )
        return (
            join_lookup(stats, lookup, _GROUP_KEYS)
            .withColumns(
                {"base_failed": base_failed(), "distance": F.sqrt(distance_sq)}
            )
            .withColumn("kept", ~F.col("base_failed") & is_inlier)
            .drop(estimate_col)
        )


def assess_quality(docs: DataFrame) -> DataFrame:
    """Fit and apply the rules, returning ``doc_id``, ``lang``, ``source``, text statistics and results per document.

    Texts are read once, in full, and are not rejected for being long. Null and empty texts fail the base rule.
    Duplicate rows and rows with a null id are scored normally. Extra columns are dropped, and empty input gives no rows.
    """
    projected = require_columns(docs, ["doc_id", "text", *_GROUP_KEYS]).select(
        "doc_id", "text", *_GROUP_KEYS
    )
    stats = checkpoint(with_text_statistics(projected).drop("text"))
    return QualityRules.learn(stats).apply(stats)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged. Texts are read twice to avoid shuffling them."""
    rules = QualityRules.learn(with_text_statistics(docs))
    return apply_preserving_columns(
        docs,
        ["text", *_GROUP_KEYS],
        lambda df: rules.apply(with_text_statistics(df)).filter("kept"),
    )


def _feature_vector() -> list[Column]:
    """Return features transformed to be approximately normal and scaled so that one unit is a negligible difference."""

    def safe_divide(numerator: Column, denominator: str) -> Column:
        return numerator / F.greatest(F.col(denominator), F.lit(1))

    word_length = (
        F.log(safe_divide(F.greatest(F.col("word_chars"), F.lit(1)), "n_words"))
        / _NEGLIGIBLE_LOG_WORD_LENGTH
    )
    return [
        word_length,
        *(
            F.sqrt(safe_divide(F.col(numerator), denominator)) / scale
            for numerator, denominator, scale in _RATIO_FEATURES
        ),
    ]


def _peer_scopes() -> Column:
    """Return a row's peer groups by ``scope``, the number of grouping keys: corpus (0), language (1), own group (2)."""

    def build_peer_group(scope: int) -> Column:
        key_cols = (
            F.when(F.lit(i < scope), F.col(key)).alias(key)
            for i, key in enumerate(_GROUP_KEYS)
        )
        return F.struct(F.lit(scope).alias("scope"), *key_cols)

    return F.array(*map(build_peer_group, range(len(_GROUP_KEYS) + 1)))
