"""Detection of licence names and notices using a positional inverted index of their rarest words.

One pass over the corpus computes the inverse document frequency (IDF) of every template word. Each template is then
indexed by its rarest words and their positions. Each occurrence of an indexed word votes for a template start position.
Where enough votes agree, the template's required phrases are verified and the match is scored. No text is shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm.arrays import (
    is_run_start,
    find_matching_indices,
    group_records_by_row,
)
from millrace.llm.blocks import TextBlock, Words
from millrace.llm.frames import Columns, annotate, inverse_document_frequencies
from millrace.llm.license_templates import TEMPLATES, LicenseTemplate
from millrace.operators.table_rules import require_columns

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_WORD_BYTES = b"".join(_WORD.findall(bytes(range(256))))

_RESULT_SCHEMA = (
    "n_words bigint,"
    " licenses array<struct<label: string, template: bigint, first_word: bigint, last_word: bigint, score: double>>"
)

# Maximum number of indexed words per template, and the fraction of their weight a candidate position needs in votes.
_INDEXED_WORDS = 8
_MIN_VOTE_FRACTION = 0.5
# In a fuzzy match, word positions may shift by up to this fraction of the template length.
_SLACK = 0.2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, which lists each match's ``label``, ``template`` index, word span and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0, with A to Z lowercased. The score
    is the IDF-weighted fraction of the template's word bigrams present in the match. A template without key phrases
    matches wherever its words appear consecutively. Null and empty texts have no words and no matches, and long texts
    are scanned in full. Duplicate rows get the same result, an empty table stays empty, and other columns pass through,
    including nulls, unless their names collide with the two new ones.
    """
    tokenized_templates = [_tokenize(template.text) for template in templates]
    if not (tokenized_templates and all(tokenized_templates)):
        raise ValueError("at least one template is needed, and each needs a word")
    vocabulary = pa.array(
        [b"", *sorted({word for words in tokenized_templates for word in words})],
        pa.large_binary(),
    )
    idf = inverse_document_frequencies(
        require_columns(docs, ["text"]),
        partial(_distinct_word_ids, vocabulary),
        len(vocabulary),
    )
    return annotate(
        docs,
        partial(_Index.scan, _Index.build(templates, vocabulary, idf, min_score)),
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template encoded as one character per word, so its phrases can be found by substring search."""

    label: str
    wording: str
    phrases: Sequence[str]
    slack: int
    pair_weights: np.ndarray

    def verify(self, window: str) -> tuple[int, int, float] | None:
        """Return a match's first and last word positions and score, or None if no match has all required phrases."""
        if (start := window.find(self.wording)) >= 0:
            return start, start + len(self.wording) - 1, 1.0
        positions = np.array(
            [window.find(self.wording[i : i + 2]) for i in range(len(self.wording) - 1)]
        )
        if not (
            all(phrase in window for phrase in self.phrases) and (positions >= 0).any()
        ):
            return None
        return (
            positions[positions >= 0].min(),
            positions.max() + 1,
            np.average(positions >= 0, weights=self.pair_weights),
        )


@dataclass(frozen=True)
class _Index:
    """Inverted index of (word, template, position, vote weight) postings, sorted by word. Id 0 is out of vocabulary."""

    vocabulary: pa.Array
    patterns: Sequence[_EncodedTemplate]
    postings: np.ndarray
    min_score: float

    @classmethod
    def build(
        cls,
        templates: Sequence[LicenseTemplate],
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_score: float,
    ) -> "_Index":
        word_to_id = {
            word: word_id for word_id, word in enumerate(vocabulary.to_pylist())
        }
        patterns, postings = [], []
        for template_id, template in enumerate(templates):
            word_ids = np.array([word_to_id[word] for word in _tokenize(template.text)])
            phrases = [
                [word_to_id[word] for word in _tokenize(phrase)]
                for phrase in template.key_phrases
            ] or [word_ids]
            slack = int(_SLACK * len(word_ids)) if template.key_phrases else 0
            bigram_weights = idf[word_ids[1:]] + idf[word_ids[:-1]]
            patterns.append(
                _EncodedTemplate(
                    template.label,
                    _ids_to_string(word_ids),
                    list(map(_ids_to_string, phrases)),
                    slack,
                    bigram_weights,
                )
            )
            rarest_positions = np.argsort(-idf[word_ids], kind="stable")[
                : min(_INDEXED_WORDS, (len(word_ids) + 1) // 2)
            ]
            postings += [
                (
                    word_ids[i],
                    template_id,
                    i,
                    idf[word_ids[i]] / idf[word_ids[rarest_positions]].sum(),
                )
                for i in rarest_positions
            ]
        posting_dtype = [
            ("word", "i8"),
            ("template", "i8"),
            ("place", "i8"),
            ("vote", "f8"),
        ]
        return cls(
            vocabulary, patterns, np.array(sorted(postings), posting_dtype), min_score
        )

    def scan(self, texts: pa.Array) -> Columns:
        words, word_ids = _encode_words(self.vocabulary, texts)
        matches = []
        for row, template_id, min_start, max_start in self._candidates(words, word_ids):
            pattern, row_word_ids = (
                self.patterns[template_id],
                word_ids[words.offsets[row] : words.offsets[row + 1]],
            )
            start = max(min_start - pattern.slack, 0)
            match = pattern.verify(
                _ids_to_string(
                    row_word_ids[
                        start : max_start + len(pattern.wording) + pattern.slack
                    ]
                )
            )
            if match and match[2] >= self.min_score:
                matches.append(
                    (row, start + match[0], start + match[1], template_id, match[2])
                )
        matches = np.array(sorted(matches), "i8, i8, i8, i8, f8")
        rows, first_words, last_words, template_ids, scores = (
            matches[name].copy() for name in matches.dtype.names
        )
        labels = pa.array([pattern.label for pattern in self.patterns]).take(
            template_ids
        )
        licenses = group_records_by_row(
            rows,
            len(texts),
            label=labels,
            template=template_ids,
            first_word=first_words,
            last_word=last_words,
            score=scores,
        )
        return {"n_words": words.counts, "licenses": licenses}

    def _candidates(
        self, words: Words, numbers: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (row, template id, earliest start, latest start) for each group of nearby starts with enough votes."""
        positions = np.flatnonzero(
            np.isin(numbers, self.postings["word"], kind="table")
        )
        hits, posting_ids = find_matching_indices(
            numbers[positions], self.postings["word"]
        )
        rows = words.owner_at(positions[hits])
        template_ids = self.postings["template"][posting_ids]
        starts = (
            positions[hits] - words.offsets[rows] - self.postings["place"][posting_ids]
        )
        order = np.lexsort((starts, template_ids, rows))
        rows = rows[order]
        template_ids = template_ids[order]
        starts = starts[order]
        posting_ids = posting_ids[order]

        slack = np.array([pattern.slack for pattern in self.patterns])[template_ids]
        is_group_start = is_run_start(rows, template_ids) | (
            np.diff(starts, prepend=0) > slack
        )
        vote_keys = np.unique(
            (np.cumsum(is_group_start) - 1) * len(self.postings) + posting_ids
        )
        group_ids, group_posting_ids = np.divmod(vote_keys, len(self.postings))
        has_enough_votes = (
            np.bincount(group_ids, self.postings["vote"][group_posting_ids])
            >= _MIN_VOTE_FRACTION
        )
        columns = (
            rows[is_group_start],
            template_ids[is_group_start],
            starts[is_group_start],
            starts[np.roll(is_group_start, -1)],
        )
        return zip(*(column[has_enough_votes].tolist() for column in columns))


def _tokenize(text: str) -> list[bytes]:
    return _WORD.findall(text.encode().lower())


def _ids_to_string(numbers: Sequence[int]) -> str:
    return "".join(map(chr, numbers))


def _encode_words(vocabulary: pa.Array, texts: pa.Array) -> tuple[Words, np.ndarray]:
    block = TextBlock.of(pc.ascii_lower(texts))
    words = block.words(block.is_any_of(_WORD_BYTES))
    return (
        words,
        pc.fill_null(
            pc.index_in(words.vocabulary.to_arrow(), vocabulary), 0
        ).to_numpy()[words.codes],
    )


def _distinct_word_ids(vocabulary: pa.Array, texts: pa.Array) -> np.ndarray:
    words, word_ids = _encode_words(vocabulary, texts)
    in_vocab_positions = np.flatnonzero(word_ids)
    row_word_keys = np.sort(
        words.owner_at(in_vocab_positions) * len(vocabulary)
        + word_ids[in_vocab_positions]
    )
    return row_word_keys[is_run_start(row_word_keys)] % len(vocabulary)
