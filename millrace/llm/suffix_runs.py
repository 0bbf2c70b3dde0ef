"""Sparse suffix array utilities: sample suffixes, sort them into front-coded runs, and find duplicate substrings.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is a position determined only by the
window's content, so identical windows have the same anchor offset. Adjacent windows usually share an anchor and are
stored as one entry: the *suffix* from the anchor to the end of the last window, and the *context* from the start of the
first window to the anchor. Every suffix is at least ``depth`` bytes long.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import xxhash
import zstandard

from millrace.llm.arrays import (
    pack_byte_windows,
    span_coverage_mask,
    is_run_start,
    is_duplicated,
    hash_multipliers,
    lengths_to_offsets,
)
from millrace.llm.blocks import TextBlock
from millrace.llm.loser_tree import merge_runs

# An entry's anchor location, its context, suffix and common prefix lengths, and the prefix length used for bucketing.
ENTRY_DTYPE = np.dtype(
    [("id", "<i8"), ("checksum", "<i4"), ("anchor", "<i4")]
    + [(field, "<i2") for field in ("context", "suffix", "shared", "routed_by")]
)

_WINDOW_BATCH_SIZE = 1 << 16


def anchored_windows(
    block: TextBlock, window: int, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of anchors, with the start offsets of the first and last window that share each anchor.

    The anchor is the leftmost position with the minimum hash among those at least ``depth`` bytes before the window end.
    """
    has_window = block.lengths >= window
    is_start = span_coverage_mask(
        block.offsets[:-1][has_window],
        block.offsets[1:][has_window] - window + 1,
        len(block.data),
    )
    byte_ngrams = pack_byte_windows(block.data, 8)
    multiplier = hash_multipliers(2, 1) << 8 * max(0, 8 - depth)
    n_candidates = window - depth + 1
    for batch_start in range(0, len(block.data) - window + 1, _WINDOW_BATCH_SIZE):
        # Pack the hash in the high bits and the position in the low bits, so a sliding minimum finds each anchor.
        ranks = (
            byte_ngrams[
                batch_start : batch_start + _WINDOW_BATCH_SIZE + n_candidates - 1
            ]
            * multiplier
            >> 32
            << 32
        )
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width = width + step
        anchors = np.where(
            is_start[batch_start : batch_start + len(ranks)], ranks.astype(np.int32), -1
        )
        firsts = np.flatnonzero(is_run_start(anchors))
        lasts = np.append(firsts[1:], len(anchors)) - 1
        yield tuple(
            batch_start
            + np.stack([anchors[firsts], firsts, lasts])[:, anchors[firsts] >= 0]
        )


def slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def hash_byte_strings(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings)
    ).view(np.int64)


@dataclass(frozen=True)
class Suffixes:
    """Suffix entries and their bytes. Once sorted, ``shared`` holds the longest common prefix (LCP) array."""

    entries: np.ndarray
    suffixes: list[bytes]
    contexts: list[bytes]

    @classmethod
    def joined(cls, parts: Sequence["Suffixes"]) -> "Suffixes":
        suffixes, contexts = (
            [*chain(*(getattr(part, name) for part in parts))]
            for name in ("suffixes", "contexts")
        )
        return cls(np.concatenate([part.entries for part in parts]), suffixes, contexts)

    @classmethod
    def merged(cls, runs: Sequence[bytes]) -> "Suffixes":
        """Decode front-coded runs and merge them."""
        parts = [cls._decoded(run) for run in runs]
        combined = cls.joined(parts)
        lcp = combined.entries["shared"].tolist()
        order = merge_runs(
            combined.suffixes, lcp, [len(part.entries) for part in parts]
        )
        combined.entries["shared"] = lcp
        return combined.take(order)

    def take(self, indices: Sequence[int]) -> "Suffixes":
        suffixes, contexts = (
            [strings[i] for i in indices] for strings in (self.suffixes, self.contexts)
        )
        return Suffixes(self.entries[indices], suffixes, contexts)

    def sorted(self) -> "Suffixes":
        ordered = self.take(
            sorted(range(len(self.suffixes)), key=self.suffixes.__getitem__)
        )
        ordered.entries["shared"] = _common_prefix_lengths(ordered.suffixes)
        return ordered

    def without_twins(self) -> tuple["Suffixes", np.ndarray]:
        """Deduplicate sorted entries by suffix and context. Return the distinct entries and all duplicated entries."""
        is_equal = (self.entries["shared"] == self.entries["suffix"]) & ~is_run_start(
            self.entries["suffix"]
        )
        ties = np.flatnonzero(is_equal | np.roll(is_equal, -1))
        first_seen: dict[tuple[bytes, bytes], int] = {}
        canonical = np.arange(len(self.entries))
        canonical[ties] = [
            first_seen.setdefault((self.suffixes[i], self.contexts[i]), i)
            for i in ties.tolist()
        ]
        distinct_indices = np.flatnonzero(canonical == np.arange(len(canonical)))
        return (
            self.take(distinct_indices.tolist()),
            self.entries[ties[is_duplicated(canonical[ties])]],
        )

    def runs(self, n_buckets: int) -> Iterator[tuple[int, bytes]]:
        """Hash-partition sorted entries by prefix, yielding each bucket id and its compressed, front-coded run."""
        key_lengths = self.entries["routed_by"].tolist()
        buckets = (
            hash_byte_strings(
                [suffix[:length] for suffix, length in zip(self.suffixes, key_lengths)]
            )
            % n_buckets
        )
        order = np.argsort(buckets, kind="stable")
        compressor = zstandard.ZstdCompressor(level=3)
        for indices in np.split(
            order, np.flatnonzero(is_run_start(buckets[order]))[1:]
        ):
            run = self.take(indices.tolist())
            run.entries["shared"] = _common_prefix_lengths(run.suffixes)
            tails = [
                suffix[lcp:]
                for suffix, lcp in zip(run.suffixes, run.entries["shared"].tolist())
            ]
            # Byte-shuffle (transpose) the entries, which compresses much better.
            entry_bytes = (
                run.entries.view(np.uint8).reshape(len(indices), -1).T.tobytes()
            )
            payload = b"".join(
                [len(indices).to_bytes(4), entry_bytes, *tails, *run.contexts]
            )
            yield int(buckets[indices[0]]), compressor.compress(payload)

    def repeats(self, window: int, depth: int) -> np.ndarray:
        """Return entries that share a window with another entry, trimmed to those windows. Requires sorted entries.

        Two windows with anchor offset k are equal if their contexts match on the last k bytes and their suffixes on the
        rest. Sorting by suffix or by reversed context makes matches adjacent, and the LCP arrays give their lengths.
        """
        has_prefix_match = self.entries["shared"] >= depth
        candidates = self.take(
            np.flatnonzero(has_prefix_match | np.roll(has_prefix_match, -1)).tolist()
        )
        lcp, context_len, suffix_len = (
            candidates.entries[name].copy() for name in ("shared", "context", "suffix")
        )
        reversed_contexts = [context[::-1] for context in candidates.contexts]
        order = sorted(range(len(reversed_contexts)), key=reversed_contexts.__getitem__)
        context_lcp = _common_prefix_lengths([reversed_contexts[i] for i in order])
        ranks = np.argsort(order)

        min_offset = np.full(len(order), window)
        max_offset = np.full(len(order), -1)
        for offset in range(window - depth + 1):
            eligible = np.flatnonzero(
                (context_len >= offset) & (suffix_len >= window - offset)
            )
            suffix_groups = np.cumsum(lcp < window - offset)
            context_groups = np.cumsum(context_lcp < offset)
            matches = eligible[
                is_duplicated(
                    suffix_groups[eligible] << 32 | context_groups[ranks[eligible]]
                )
            ]
            min_offset[matches], max_offset[matches] = (
                np.minimum(min_offset[matches], offset),
                offset,
            )
        candidates.entries["context"], candidates.entries["suffix"] = (
            max_offset,
            window - min_offset,
        )
        return candidates.entries[max_offset >= 0]

    @classmethod
    def _decoded(cls, run: bytes) -> "Suffixes":
        payload = zstandard.decompress(run)
        count = int.from_bytes(payload[:4])
        entry_bytes = np.frombuffer(payload, np.uint8, count * ENTRY_DTYPE.itemsize, 4)
        entries = entry_bytes.reshape(-1, count).T.copy().view(ENTRY_DTYPE).ravel()
        offsets = (
            4
            + len(entry_bytes)
            + lengths_to_offsets(
                np.append(entries["suffix"] - entries["shared"], entries["context"])
            )
        )
        segments = slice_bytes(payload, offsets[:-1], offsets[1:])
        suffix = b""
        suffixes = [
            suffix := suffix[:lcp] + tail
            for lcp, tail in zip(entries["shared"].tolist(), segments)
        ]
        return cls(entries, suffixes, segments[count:])


def _common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return the LCP array: the number of leading bytes each string shares with the previous one."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    width = lengths.max(initial=0) + 1
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)
    is_mismatch = padded[1:] != padded[:-1]
    is_mismatch[:, -1] = True
    lcp = np.zeros(len(strings), np.int64)
    lcp[1:] = np.minimum(
        is_mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return lcp
