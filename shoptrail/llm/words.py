"""Vectorised word splitting and 64-bit n-gram hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.batches import sizes_to_offsets, flatten_bytes

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which diffuses every input bit across the hash."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word i is ``data[starts[i]:ends[i]]``, and text t contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, without normalisation."""
        data, offsets = flatten_bytes(texts)
        return cls._runs(data, offsets, (data != 0x20) & (data - 0x09 > 0x0D - 0x09))

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase alphanumeric words, ignoring whitespace and punctuation."""
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        # Exclude UTF-8 Latin-1 symbols (C2 xx) and general and CJK punctuation (E2/E3 80 xx).
        symbols = np.flatnonzero(data == 0xC2)
        punct = np.flatnonzero((data[:-1] - 0xE2 < 2) & (data[1:] == 0x80))
        in_word[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = (
            False
        )
        return cls._runs(data, offsets, in_word)

    @classmethod
    def _runs(
        cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The batch row index of each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word: the sum of its 8-byte chunks, each mixed with its index."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts] & _LOW_BYTE_MASKS.take(ends - starts, mode="clip")
            )

        lengths = self.ends - self.starts
        sums = hash_chunks(self.starts, self.ends) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        chunk_idx = concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_hashes = hash_chunks(
            self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]
        )
        indexed_hashes = mix64(chunk_hashes + chunk_idx.view(np.uint64))
        sums[long_words] += np.add.reduceat(
            indexed_hashes, sizes_to_offsets(extra_chunks)[:-1]
        )
        return mix64(sums)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def window_hashes(
        self, starts: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """Hash ``length`` words from each start index. Different seeds give independent hashes."""
        multipliers = mix64(np.arange(1, length + 1) + (seed << 32)) | np.uint64(1)
        sums = np.zeros(len(starts), np.uint64)
        for offset, multiplier in enumerate(multipliers):
            terms = self.hashes[offset:].take(starts)
            terms *= multiplier
            sums += terms
        return mix64(sums).view(np.int64)

    def places(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert batch-level word indices to positions within each word's text."""
        return word_indices - self.bounds[self.rows[word_indices]]
