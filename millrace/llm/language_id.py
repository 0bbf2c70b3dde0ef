"""Nearest-centroid language identification with several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over the hashed byte n-grams of its letters. Each language
is clustered so that its scripts and styles get their own centroids, and a text is assigned the language of the centroid
with the highest cosine similarity. The prediction is rejected if that similarity is well below that of the language's
training texts with the same number of n-grams.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.errors import InputError
from millrace.llm.arrays import (
    pack_byte_windows,
    is_run_start,
    hash_multipliers,
    offsets_to_row_indices,
    row_sums,
)
from millrace.llm.blocks import LETTER, MARK, TextBlock
from millrace.llm.frames import (
    Columns,
    annotate,
    iter_blocks,
    inverse_document_frequencies,
    valid_utf8_text,
)
from millrace.llm.sampling import sample_per_group, limit_bytes_per_group
from millrace.operators.table_rules import require_columns
from millrace.workspace import BROADCAST_BYTES, measure

UNDETERMINED = "und"

_GRAM_BYTES = (2, 3, 4)
_FEATURE_BITS = 15
_FEATURES = 1 << _FEATURE_BITS
_KMEANS_ITERATIONS = 10

# Rejection thresholds are a fraction of a low similarity quantile, over a language's texts truncated to these lengths.
_PROBE_LENGTHS = (1, 4, 16, 64, 256, 1024)
_REACH_QUANTILE, _REACH_SHARE = 0.05, 0.7


@dataclass(frozen=True)
class LanguageModel:
    """Per-language profiles of ``lang``, ``centroids`` and similarity thresholds (``cosines``) by n-gram count (``grams``)."""

    languages: Sequence[Mapping]
    rarity: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        num_centroids: int = 4,
        sample_texts: int = 1_500,
        sample_bytes: int = 4 << 20,
    ) -> "LanguageModel":
        """Fit a model on ``text`` and ``lang``, skipping rows with no language label or no letters.

        Document frequencies cover all labelled rows. Each language is clustered in its own task, on a sample of at most
        ``sample_texts`` distinct, untruncated texts and ``sample_bytes`` bytes.
        """
        labelled_docs = require_columns(docs, ["text", "lang"]).filter(
            F.col("lang").isNotNull()
        )
        labelled_docs = labelled_docs.select(
            F.col("lang").cast("string"), valid_utf8_text().alias("text")
        )
        idf = inverse_document_frequencies(
            labelled_docs, lambda texts: _extract_ngram_features(texts)[0], _FEATURES
        ).astype(np.float32)

        def fit_language(sample: pa.Table) -> pa.Table:
            texts = sample.sort_by("draw")["text"].combine_chunks()
            return pa.table(
                {
                    "lang": sample["lang"][:1],
                    **_fit_language_profile(texts, idf, num_centroids),
                }
            )

        docs_with_letters = labelled_docs.filter(F.col("text").rlike(r"\p{L}"))
        sample = sample_per_group(
            docs_with_letters, "lang", F.col("text"), sample_texts
        )
        schema = (
            "lang string, centroids binary, grams array<double>, cosines array<double>"
        )
        languages = measure(
            limit_bytes_per_group(sample, "lang", sample_bytes)
            .groupBy("lang")
            .applyInArrow(fit_language, schema)
        )
        if not languages.fits_broadcast:
            raise InputError(
                f"the centroids of {languages.rows} languages exceed {BROADCAST_BYTES}"
            )
        return cls(languages.frame.toArrow().sort_by("lang").to_pylist(), idf)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` (nearest language), ``score`` (cosine similarity) and ``rejected`` (score below threshold).

        Ties go to the first language by name. Null texts, texts with no letters, and all texts if the model has no
        languages, are labelled ``und`` with a score of 0 and rejected. Predictions depend only on the full text, so
        duplicate rows get the same result. An empty table stays empty, and other columns pass through unless their
        names collide with the new ones.
        """
        predict_block = partial(_predict, self.languages, self.rarity)
        return annotate(
            require_columns(docs, ["text"]),
            predict_block,
            "lang_pred string, score double, rejected boolean",
        )


@dataclass(frozen=True)
class _Vectors:
    """Sparse unit vectors in CSR layout. The ``features`` and ``weights`` of text ``i`` start at ``offsets[i]``."""

    features: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rarity: np.ndarray) -> "_Vectors":
        features, counts, offsets = _extract_ngram_features(texts)
        weights = (1 + np.log(counts, dtype=np.float32)) * rarity[features]
        return cls(
            features,
            weights
            / np.repeat(np.sqrt(row_sums(weights**2, offsets)), np.diff(offsets)),
            offsets,
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        return np.array(
            [
                row_sums(centroid[self.features] * self.weights, self.offsets)
                for centroid in centroids
            ]
        )

    def sums(self, cluster_ids: np.ndarray, num_clusters: int) -> np.ndarray:
        flat_indices = (
            cluster_ids[offsets_to_row_indices(self.offsets)] * _FEATURES
            + self.features
        )
        return np.bincount(
            flat_indices, self.weights, num_clusters * _FEATURES
        ).reshape(num_clusters, _FEATURES)


def _extract_ngram_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct features, their counts, and the row offsets. A text with no letters has no features."""
    padded = pc.binary_join_element_wise(
        " ", pc.fill_null(texts.cast(pa.string()), ""), "   ", ""
    )
    block = TextBlock.of(padded).lowered()
    char_classes = block.kinds()
    in_word = (char_classes & (LETTER | MARK) != 0) & np.repeat(
        block.count(char_classes & LETTER == 0) < block.lengths, block.lengths
    )
    is_start = in_word | np.roll(in_word, -1)
    byte_windows = pack_byte_windows(
        np.where(in_word, block.data, np.uint8(ord(" "))), 4
    )[is_start]

    # Pack the row index into the upper bits of each feature, so a single sort can count the features of all texts.
    row_prefixes = (
        np.arange(
            len(block) + 1, dtype=np.min_scalar_type((len(block) + 1) << _FEATURE_BITS)
        )
        << _FEATURE_BITS
    )
    window_prefixes = np.repeat(
        row_prefixes[:-1], block.lengths - block.count(~is_start)
    )
    multipliers = hash_multipliers(3, len(_GRAM_BYTES)).astype(np.uint32)
    hashes_by_width = (
        (byte_windows & (1 << 8 * width) - 1) * multiplier
        for width, multiplier in zip(_GRAM_BYTES, multipliers)
    )
    packed_keys = np.sort(
        np.concatenate(
            [
                window_prefixes | hashes >> 32 - _FEATURE_BITS
                for hashes in hashes_by_width
            ]
        )
    )
    run_starts = np.flatnonzero(is_run_start(packed_keys))
    distinct_keys = packed_keys[run_starts]
    counts = np.diff(run_starts, append=len(packed_keys))
    return (
        (distinct_keys & _FEATURES - 1).astype(np.intp),
        counts,
        np.searchsorted(distinct_keys, row_prefixes),
    )


def _fit_language_profile(
    texts: pa.Array, rarity: np.ndarray, num_centroids: int
) -> Columns:
    """Cluster one language with spherical k-means, and calibrate its rejection thresholds at several text lengths."""
    blocks = [_Vectors.of(block, rarity) for (block,) in iter_blocks([texts])]
    assignments = [
        np.arange(len(block.offsets) - 1) % num_centroids for block in blocks
    ]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = sum(
            block.sums(cluster_ids, num_centroids)
            for block, cluster_ids in zip(blocks, assignments)
        )
        centroids = (
            cluster_sums
            / np.maximum(np.linalg.norm(cluster_sums, axis=1, keepdims=True), 1e-9)
        ).astype(np.float32)
        assignments = [block.cosines(centroids).argmax(axis=0) for block in blocks]

    gram_counts, thresholds = [], []
    for length in _PROBE_LENGTHS:
        prefix_vectors = _Vectors.of(pc.utf8_slice_codeunits(texts, 0, length), rarity)
        gram_counts.append(np.median(np.diff(prefix_vectors.offsets)))
        thresholds.append(
            _REACH_SHARE
            * float(
                np.quantile(
                    prefix_vectors.cosines(centroids).max(axis=0), _REACH_QUANTILE
                )
            )
        )
    return {
        "centroids": [centroids.astype("<f2").tobytes()],
        "grams": [gram_counts],
        "cosines": [thresholds],
    }


def _predict(
    languages: Sequence[Mapping], rarity: np.ndarray, texts: pa.Array
) -> Columns:
    vectors = _Vectors.of(texts, rarity)
    gram_counts = np.diff(vectors.offsets)
    predicted_ids = np.zeros(len(texts), int)
    scores = np.full(len(texts), -1.0)
    thresholds = np.ones(len(texts))
    for language_id, language in enumerate(languages, 1):
        centroids = (
            np.frombuffer(language["centroids"], "<f2")
            .astype(np.float32)
            .reshape(-1, _FEATURES)
        )
        similarities = vectors.cosines(centroids).max(axis=0)
        is_closer = (similarities > scores) & (gram_counts > 0)
        predicted_ids[is_closer], scores[is_closer] = (
            language_id,
            similarities[is_closer],
        )
        thresholds[is_closer] = np.interp(
            gram_counts[is_closer], language["grams"], language["cosines"]
        )
    labels = pa.array([UNDETERMINED, *(language["lang"] for language in languages)])
    return {
        "lang_pred": labels.take(predicted_ids),
        "score": scores.clip(0, 1),
        "rejected": scores < thresholds,
    }
