"""Toxicity scoring with a bidirectional gated recurrent network over word and character features.

Each text is split into sliding windows with 50% overlap and takes its maximum window score, so toxic content is not
diluted in long texts. Labels are per text, so training alternates between selecting each text's highest-scoring window
and fitting on those windows. The network is trained on a bounded sample, then scores every window on the executors.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from millrace.llm.blocks import TextBlock, Words
from millrace.llm.frames import (
    Columns,
    annotate,
    document_id,
    iter_blocks,
    valid_utf8_text,
)
from millrace.llm.minhash import GramSets
from millrace.llm.recurrent import Adam, Weights, forward, init_weights, sigmoid
from millrace.llm.sampling import sample_per_group, limit_bytes_per_group
from millrace.llm.word_inputs import TRIGRAM_ROWS, Lexicon, WordInputs
from millrace.operators.joins import join_lookup
from millrace.operators.table_rules import require_columns
from millrace.workspace import checkpoint

WINDOW_WORDS, STRIDE_WORDS = 32, 16

_INFERENCE_BATCH_WINDOWS = 512
_WORD_BATCH_SIZE = 1 << 15
_EVIDENCE_GAIN = 4
# Windows per batch from each pool: top-scoring toxic windows, top-scoring non-toxic windows and all non-toxic windows.
_TRAIN_BATCH_WINDOWS = 32


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters. ``sample_texts`` and ``sample_bytes`` cap the training sample per label."""

    sample_texts: int = 2_500
    sample_bytes: int = 7 << 20
    hidden: int = 12
    embedding: int = 6
    passes: int = 3
    steps_per_pass: int = 80
    rate: float = 0.02
    embedding_penalty: float = 0.02
    embedding_noise: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model. ``base_score`` is used for texts with no words, or all texts if it has no weights."""

    lexicon: Lexicon | None
    weights: Weights | None
    base_score: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Rows with no id, label or words are ignored. An id with conflicting labels is toxic, and near-duplicates are
        dropped. If only one class is present, every text gets that label as its score; with no examples, it gets 0.
        """
        valid_labels = checkpoint(
            require_columns(labels, ["doc_id", "toxic"])
            .select(document_id().alias("doc_id"), F.col("toxic").cast("int"))
            .filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        sampled_labels = sample_per_group(
            valid_labels, "toxic", F.col("doc_id"), settings.sample_texts
        )
        require_columns(docs, ["doc_id", "text"])
        texts = docs.select(
            document_id().alias("doc_id"), valid_utf8_text().alias("text")
        )
        examples = join_lookup(texts, sampled_labels, ["doc_id"], "inner").distinct()
        sample = limit_bytes_per_group(
            examples, "toxic", settings.sample_bytes
        ).toArrow()
        sample = _drop_near_duplicates(
            sample.sort_by([("draw", "ascending"), ("text", "ascending")])
        )

        words = TextBlock.of(sample["text"].combine_chunks()).alphanumeric_words()
        is_toxic = sample["toxic"].to_numpy() == 1
        classes = set(is_toxic[words.counts > 0].tolist())
        if len(classes) < 2:
            return cls(None, None, float(any(classes)))
        lexicon, weights = _train(words, is_toxic, settings)
        # Training is class-balanced, so add the prior log odds to calibrate the probabilities to this corpus.
        toxic_rate = valid_labels.agg(F.avg("toxic")).first()[0]
        weights["bias"] += np.log(toxic_rate / (1 - toxic_rate))
        return cls(lexicon, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``worst_word``, the starting word index of the first highest-scoring window.

        Words are alphanumeric runs, indexed from 0. Null or empty texts have no words and get a null ``worst_word``.
        The score depends only on the full text, so duplicate rows get the same score. Empty input gives empty output.
        Other columns are preserved, unless they share a name with one of the two output columns.
        """
        score = partial(_score, self.lexicon, self.weights, self.base_score)
        return annotate(
            require_columns(docs, ["text"]),
            score,
            "score double, worst_word bigint",
            block_bytes=4 << 20,
        )


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over a block's words, stored as each window's text index, start position and word count."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def over(cls, words: Words) -> "_Windows":
        counts = (words.counts > 0) * (
            1 - np.minimum(WINDOW_WORDS - words.counts, 0) // STRIDE_WORDS
        )
        text_ids = np.repeat(np.arange(len(counts)), counts)
        starts = words.offsets[text_ids] + STRIDE_WORDS * concat_ranges(0, counts)
        return cls(
            text_ids,
            starts,
            np.minimum(words.offsets[text_ids + 1] - starts, WINDOW_WORDS),
        )

    def places(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' word positions by time step and a mask of valid steps. Padding repeats the last word."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        lengths = self.lengths[window_ids]
        return self.starts[window_ids] + np.minimum(steps, lengths - 1), steps < lengths

    def worst(self, logits: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has any windows."""
        order = np.lexsort((-logits, self.texts))
        return order[is_run_start(self.texts[order])]


def _embed(weights: Weights, inputs: WordInputs, word_ids: np.ndarray) -> np.ndarray:
    """Build each word's input vector from its evidence, word embedding and mean trigram embedding."""
    trigrams, offsets = inputs.trigrams(word_ids)
    trigram_means = (
        row_sums(weights["trigrams"].take(trigrams, axis=0), offsets)
        / np.diff(offsets)[:, None]
    )
    parts = [
        _EVIDENCE_GAIN * inputs.evidence[word_ids],
        weights["words"][inputs.rows[word_ids]],
        trigram_means,
    ]
    return np.concatenate(parts, axis=1, dtype=np.float32)


def _compute_logits(
    weights: Weights,
    inputs: WordInputs,
    words: Words,
    windows: _Windows,
    evidence: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the logit of every window. If given, per-token ``evidence`` overrides the lexicon's evidence."""
    word_ids = np.arange(len(words.vocabulary))
    batches = np.array_split(word_ids, len(word_ids) // _WORD_BATCH_SIZE + 1)
    vectors = np.concatenate([_embed(weights, inputs, batch) for batch in batches])
    logits = []
    for start in range(0, len(windows.texts), _INFERENCE_BATCH_WINDOWS):
        positions, mask = windows.places(slice(start, start + _INFERENCE_BATCH_WINDOWS))
        sequences = vectors.take(words.codes[positions], axis=0)
        if evidence is not None:
            sequences[:, :, : evidence.shape[1]] = _EVIDENCE_GAIN * evidence[positions]
        logits.append(forward(weights, sequences.mT, mask)[0])
    return np.concatenate(logits)


def _train(
    words: Words, is_toxic: np.ndarray, settings: ToxicitySettings
) -> tuple[Lexicon, Weights]:
    rng = np.random.default_rng(settings.seed)
    lexicon, evidence = Lexicon.learn(words, is_toxic)
    inputs = lexicon.inputs(words.vocabulary)
    windows = _Windows.over(words)
    labels = is_toxic[windows.texts].astype(int)

    weights = init_weights(
        evidence.shape[1] + 2 * settings.embedding, settings.hidden, rng
    )
    for name, num_rows in (("words", len(lexicon.known)), ("trigrams", TRIGRAM_ROWS)):
        weights[name] = rng.normal(0, 0.1, (num_rows, settings.embedding)).astype(
            np.float32
        )
    optimiser = Adam(weights)
    total_steps = settings.passes * settings.steps_per_pass

    # The network is untrained in the first epoch, so rank windows by their lexicon evidence instead.
    cumulative_evidence = np.append(
        0, np.cumsum((evidence**2).sum(axis=1), dtype=float)
    )
    logits = (
        cumulative_evidence[windows.starts + windows.lengths]
        - cumulative_evidence[windows.starts]
    )
    for epoch in range(settings.passes):
        if epoch:
            logits = _compute_logits(weights, inputs, words, windows, evidence)
        top_ids = windows.worst(logits)
        pools = (
            top_ids[labels[top_ids] == 1],
            top_ids[labels[top_ids] == 0],
            np.flatnonzero(labels == 0),
        )
        for _ in range(settings.steps_per_pass):
            batch = np.concatenate(
                [rng.choice(pool, _TRAIN_BATCH_WINDOWS) for pool in pools]
            )
            positions, mask = windows.places(batch)
            # Regularization: noise masks small embeddings, and the L2 penalty lets only predictive ones grow large.
            noise = rng.normal(
                0, settings.embedding_noise, (*positions.shape, 2 * settings.embedding)
            )
            word_ids = words.codes[positions]
            batch_evidence = evidence[positions]
            gradients = _compute_gradients(
                weights, inputs, word_ids, mask, batch_evidence, noise, labels[batch]
            )
            for name in ("words", "trigrams"):
                gradients[name] += settings.embedding_penalty * weights[name]
            optimiser.step(
                gradients, settings.rate * (1 - optimiser.steps / total_steps)
            )
    return lexicon, weights


def _compute_gradients(
    weights: Weights,
    inputs: WordInputs,
    word_ids: np.ndarray,
    mask: np.ndarray,
    evidence: np.ndarray,
    noise: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    """Compute the gradients of a batch's mean cross-entropy loss, given per-token evidence and embedding noise."""
    unique_ids, inverse = np.unique(word_ids, return_inverse=True)
    vectors = _embed(weights, inputs, unique_ids)[inverse]
    evidence_dim = evidence.shape[2]
    vectors[:, :, :evidence_dim] = _EVIDENCE_GAIN * evidence
    vectors[:, :, evidence_dim:] += noise
    logits, backward = forward(weights, vectors.mT, mask, taped=True)
    gradients, d_vectors = backward(
        ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    )

    def scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.column_stack(
            [np.bincount(indices, column, size) for column in values.T]
        ).astype(np.float32)

    d_unique = scatter_add(
        inverse.ravel(),
        d_vectors.mT.reshape(word_ids.size, -1)[:, evidence_dim:],
        len(unique_ids),
    )
    d_words, d_trigram_means = np.split(d_unique, 2, axis=1)
    trigrams, offsets = inputs.trigrams(unique_ids)
    gradients["words"] = scatter_add(
        inputs.rows[unique_ids], d_words, len(weights["words"])
    )
    gradients["trigrams"] = scatter_add(
        trigrams,
        (d_trigram_means / np.diff(offsets)[:, None])[offsets_to_row_indices(offsets)],
        TRIGRAM_ROWS,
    )
    return gradients


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Deduplicate by label and minimum n-gram hash, so rare words in duplicated texts do not appear predictive."""
    blocks = (
        GramSets.of(texts, 3)
        for (texts,) in iter_blocks([sample["text"].combine_chunks()])
    )
    min_hashes = np.concatenate(
        [np.zeros(0, np.uint64), *(sets.grams[sets.offsets[:-1]] for sets in blocks)]
    )
    _, first_indices = np.unique(
        min_hashes + sample["toxic"].to_numpy().astype(np.uint64), return_index=True
    )
    return sample.take(np.sort(first_indices))


def _score(
    lexicon: Lexicon | None, weights: Weights | None, base_score: float, texts: pa.Array
) -> Columns:
    words = TextBlock.of(texts).alphanumeric_words()
    windows = _Windows.over(words)
    scores = np.full(len(texts), base_score)
    positions = np.full(len(texts), -1)
    if weights and len(windows.texts):
        logits = _compute_logits(
            weights, lexicon.inputs(words.vocabulary), words, windows
        )
        top_ids = windows.worst(logits)
        text_ids = windows.texts[top_ids]
        scores[text_ids] = sigmoid(logits[top_ids].astype(float))
        positions[text_ids] = windows.starts[top_ids] - words.offsets[text_ids]
    return {"score": scores, "worst_word": pa.array(positions, mask=positions < 0)}
