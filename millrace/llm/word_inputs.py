"""Word-level features for the toxicity model: word ids, character trigrams and label-derived evidence scores."""

from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import (
    pack_byte_windows,
    mix,
    lengths_to_offsets,
    concat_ranges,
)
from millrace.llm.blocks import TextBlock, Words

TRIGRAM_ROWS = 1 << 12

# Stems are word prefixes of these byte lengths. They generalize evidence to word forms not seen in training.
_STEM_BYTES = (4, 5, 6, 7, 8)
# A word must appear in at least this many training texts to get its own embedding.
_MIN_DOCUMENT_FREQUENCY = 5
# Evidence is the log odds that texts containing a feature are toxic at rate _TELLING_SHARE rather than the base rate.
# Values below _LEAST_EVIDENCE count as zero, and larger values saturate according to _EVIDENCE_SCALE.
_TELLING_SHARE = 0.95
_LEAST_EVIDENCE = 2.5
_EVIDENCE_SCALE = 12.0


@dataclass(frozen=True)
class WordInputs:
    """Features for each distinct word: whole-word and stem ``evidence``, embedding index and lowercased text."""

    evidence: np.ndarray
    rows: np.ndarray
    spelling: TextBlock

    def trigrams(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding index of the trigram centered on each byte of the given words, and per-word offsets."""
        lengths = self.spelling.lengths[word_ids]
        data = self.spelling.data
        offsets = lengths_to_offsets(lengths)
        middle = data[concat_ranges(self.spelling.offsets[word_ids], lengths)].astype(
            np.uint32
        )
        before = np.roll(middle, 1)
        after = np.roll(middle, -1)
        before[offsets[:-1]], after[offsets[1:] - 1] = 0, 0
        return (
            mix(before << 16 | middle << 8 | after).view(np.int64) & TRIGRAM_ROWS - 1,
            offsets,
        )


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the vocabulary (``known``) and of predictive words and stems (``telling``) with strengths."""

    known: np.ndarray
    telling: np.ndarray
    strengths: np.ndarray

    @classmethod
    def learn(cls, words: Words, is_toxic: np.ndarray) -> tuple["Lexicon", np.ndarray]:
        """Fit a lexicon and return it with the leave-one-out evidence for every training token.

        Excluding a text's own contribution avoids target leakage, so the network learns how well evidence generalizes.
        """
        pairs, inverse, counts = np.unique(
            words.owners << 32 | words.codes, return_inverse=True, return_counts=True
        )
        text_ids, word_ids = np.divmod(pairs, 1 << 32)
        text_log_odds = _text_log_odds(words.counts, is_toxic)

        predictive_hashes = [np.zeros(1, np.uint64)]
        strengths = [np.zeros(1, np.float32)]
        features = _features(words.vocabulary.lowered())
        loo_evidence = np.zeros((2, len(pairs)), np.float32)
        for index, hashes in enumerate(features):
            unique_hashes, feature_ids = np.unique(hashes, return_inverse=True)
            log_odds, contributions = _feature_log_odds(
                text_ids, feature_ids[word_ids], counts, text_log_odds
            )
            log_odds[unique_hashes == 0] = -np.inf
            predictive_hashes.append(unique_hashes[log_odds > _LEAST_EVIDENCE])
            strengths.append(_evidence_strength(log_odds[log_odds > _LEAST_EVIDENCE]))
            strongest = loo_evidence[min(index, 1)]
            np.maximum(
                strongest,
                _evidence_strength(log_odds[feature_ids[word_ids]] - contributions),
                out=strongest,
            )

        unique_hashes, feature_ids = np.unique(features[0], return_inverse=True)
        doc_frequencies = np.bincount(
            np.unique(text_ids << 32 | feature_ids[word_ids]) % (1 << 32)
        )
        vocab_hashes = np.append(
            np.uint64(0), unique_hashes[doc_frequencies >= _MIN_DOCUMENT_FREQUENCY]
        )
        predictive_hashes, order = np.unique(
            np.concatenate(predictive_hashes), return_index=True
        )
        return (
            cls(vocab_hashes, predictive_hashes, np.concatenate(strengths)[order]),
            loo_evidence.T[inverse],
        )

    def inputs(self, vocabulary: TextBlock) -> WordInputs:
        lowercased = vocabulary.lowered()
        features = _features(lowercased)
        strengths = self.strengths[_lookup_indices(self.telling, features)]
        evidence = np.column_stack([strengths[0], strengths[1:].max(axis=0)])
        return WordInputs(
            evidence, _lookup_indices(self.known, features[0]), lowercased
        )


def _features(vocabulary: TextBlock) -> np.ndarray:
    """Return one row of whole-word hashes, then one row per stem length, with 0 where a word is too short."""
    prefixes = pack_byte_windows(vocabulary.data, 8)[vocabulary.offsets[:-1]]
    stems = [
        mix(prefixes & (1 << 8 * length) - 1) * (vocabulary.lengths >= length)
        for length in _STEM_BYTES
    ]
    return np.stack([vocabulary.hashes(), *stems])


def _text_log_odds(word_counts: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Return, for each text, the log odds that a feature occurring once in it is predictive rather than neutral.

    A neutral feature occurs in proportion to text length. A predictive one does so only half of the time, since even
    the shortest toxic text contains some. Short toxic texts therefore give stronger evidence per word than long ones.
    """
    prior = np.clip(word_counts[is_toxic].sum() / word_counts.sum(), 0.01, 0.5)
    weights = (1 + word_counts[is_toxic].mean() / np.maximum(word_counts, 1)) / 2
    return np.where(
        is_toxic,
        np.log(weights * _TELLING_SHARE / prior),
        np.log((1 - _TELLING_SHARE) / (1 - prior)),
    )


def _feature_log_odds(
    text_ids: np.ndarray,
    feature_ids: np.ndarray,
    counts: np.ndarray,
    text_log_odds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate (text, feature, count) entries into per-feature log odds and the contribution of each entry's text.

    Contributions scale with log term frequency, since a word that appears in a text tends to recur in it.
    """
    pairs, inverse = np.unique(text_ids << 32 | feature_ids, return_inverse=True)
    contributions = text_log_odds[pairs >> 32] * (
        1 + np.log(np.bincount(inverse, counts))
    )
    return np.bincount(pairs % (1 << 32), contributions), contributions[inverse]


def _evidence_strength(log_odds: np.ndarray) -> np.ndarray:
    return np.tanh(np.maximum(log_odds - _LEAST_EVIDENCE, 0) / _EVIDENCE_SCALE).astype(
        np.float32
    )


def _lookup_indices(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in a sorted table. Missing hashes map to the sentinel at index 0."""
    indices = np.searchsorted(table, hashes, "right") - 1
    return indices * (table[indices] == hashes)
