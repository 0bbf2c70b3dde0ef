"""Text batches stored as a single byte array for vectorized tokenization, counting and hashing with NumPy."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    mix,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    window_hashes,
)

# Character class bit flags and their corresponding Unicode categories.
LETTER, CAPITAL, MARK, DIGIT = 1, 2, 4, 8
_CATEGORY_FLAGS = {"Lu": LETTER | CAPITAL, "L": LETTER, "M": MARK, "N": DIGIT}


def _char_flags(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))
    return _CATEGORY_FLAGS.get(category) or _CATEGORY_FLAGS.get(category[0], 0)


_ASCII_FLAGS = bytes(map(_char_flags, range(128))) + bytes(128)


@dataclass(frozen=True)
class TextBlock:
    """UTF-8 texts in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Create a view over an Arrow string or binary array, treating nulls as empty strings."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> "TextBlock":
        return TextBlock.of(pc.utf8_lower(self.to_arrow().view(pa.large_string())))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per text. Costs several operations per byte, so best for short texts such as words."""
        return mix(
            row_sums(mix(concat_ranges(0, self.lengths) << 8 | self.data), self.offsets)
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return row_sums(mask, self.offsets)

    def is_any_of(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes contained in ``byte_values``."""
        return self._translated(bytes(byte in byte_values for byte in range(256))).view(
            bool
        )

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def is_continuation(self) -> np.ndarray:
        """Return a mask of UTF-8 continuation bytes."""
        return self.data & 0xC0 == 0x80

    def kinds(self) -> np.ndarray:
        """Return, for each byte, the class flags of the character it belongs to."""
        flags = self._translated(_ASCII_FLAGS)
        lead_idx = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2
            + (self.data[lead_idx] >= 0xE0)
            + (self.data[lead_idx] >= 0xF0).astype(np.int64)
        )
        code_points = self.data[lead_idx] & (0x7F >> widths)
        for offset in (1, 2, 3):
            has_byte = widths > offset
            code_points[has_byte] = (
                code_points[has_byte] << 6
                | self.data[lead_idx[has_byte] + offset] & 0x3F
            )
        unique, inverse = np.unique(code_points, return_inverse=True)
        flags[concat_ranges(lead_idx, widths)] = np.repeat(
            np.fromiter(map(_char_flags, unique.tolist()), np.uint8)[inverse], widths
        )
        return flags

    def words(self, mask: np.ndarray) -> "Words":
        """Tokenize the texts into words, defined as maximal runs of bytes selected by ``mask``."""
        continues_word = np.zeros(len(mask) + 1, bool)
        continues_word[1:-1] = mask[1:] & mask[:-1]
        continues_word[self.offsets] = False
        first_idx = np.flatnonzero(mask & ~continues_word[:-1])
        last_idx = np.flatnonzero(mask & ~continues_word[1:])
        encoded = (
            TextBlock(self.data[mask], lengths_to_offsets(last_idx + 1 - first_idx))
            .to_arrow()
            .dictionary_encode()
        )
        offsets = np.searchsorted(first_idx, self.offsets)
        return Words(
            encoded.indices.to_numpy(), offsets, TextBlock.of(encoded.dictionary)
        )

    def spaced_words(self) -> "Words":
        """Tokenize on ASCII whitespace."""
        return self.words(~self.is_space())

    def alphanumeric_words(self) -> "Words":
        """Tokenize into runs of letters, combining marks and digits, in any script."""
        return self.words(self.kinds() != 0)

    def _translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(bytearray(self.data).translate(table), np.uint8)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a block. ``codes`` index into ``vocabulary``; text ``i`` starts at ``offsets[i]``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: TextBlock

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_row_indices(self.offsets)

    def owner_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def caseless_hashes(self) -> np.ndarray:
        """Return a hash of each lowercased word. Hashes are consistent across blocks."""
        return self.vocabulary.lowered().hashes()[self.codes]

    def ngrams(self, word_hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each word n-gram. N-grams do not cross text boundaries."""
        starts = concat_ranges(self.offsets[:-1], np.maximum(self.counts - n + 1, 0))
        return starts, window_hashes(word_hashes, n)[starts]
