"""Convert documents to sets of hashed word n-grams and prefilter those that cannot have a match."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.blocks import to_arrays
from shoptrail.llm import repeats
from shoptrail.llm.batches import slice_batches, sizes_to_offsets
from shoptrail.llm.documents import DOC_KEY
from shoptrail.llm.words import Words

SKETCH_WORDS = 8


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct n-gram hashes per text: text t has ``grams[bounds[t]:bounds[t + 1]]``."""

    grams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "ShingleSets":
        """Shingle the texts, lowercasing only A-Z. A text under ``n`` words is a single shingle."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, n)
        sizes = np.where(lengths > 0, words.counts - lengths + 1, 0)
        offsets = sizes_to_offsets(sizes)
        grams = np.empty(offsets[-1], np.int64)
        grams[np.repeat(lengths == n, sizes)] = words.window_hashes(
            words.window_starts(n), n
        )
        for length in range(1, n):
            short_rows = np.flatnonzero(lengths == length)
            grams[offsets[short_rows]] = words.window_hashes(
                words.bounds[short_rows], length
            )
        for start, end in pairwise(offsets.tolist()):
            grams[start:end].sort()
        is_first = np.ones(len(grams) + 1, bool)
        is_first[1:-1] = grams[1:] != grams[:-1]
        is_first[offsets] = True
        return cls(
            grams[is_first[:-1]],
            offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
        )

    @property
    def rows(self) -> np.ndarray:
        """The batch row index of each n-gram."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def digests(self) -> pa.Array:
        """Return a 128-bit hash of each set."""
        sets = (self.grams[start:end] for start, end in pairwise(self.bounds.tolist()))
        return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())

    def sketches(self) -> pa.Array:
        """Return a bitmap sketch of each set, in which every n-gram flips one bit.

        The Hamming distance of two sketches is at most the size of their sets' symmetric difference.
        """
        n_sets = len(self.bounds) - 1
        n_bits = 64 * SKETCH_WORDS
        bit_indices = (self.grams % n_bits).astype(np.uint64)
        sketches = np.zeros(n_sets * SKETCH_WORDS, np.uint64)
        word_indices = self.rows * SKETCH_WORDS + (bit_indices // 64).astype(np.int64)
        np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << bit_indices % 64)
        return to_arrays(sketches.view(np.int64).reshape(n_sets, SKETCH_WORDS))


def profiles(
    texts: DataFrame, n: int, threshold: Fraction, n_buckets: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, set ``size``, set ``digest`` and ``may_link`` flag.

    A document cannot match if more than ``1 - threshold`` of its n-grams occur nowhere else.
    Probing twice that fraction of the hash range is usually enough to prove this, so only those
    n-grams are shuffled. If the probe is inconclusive, the document remains a candidate.
    """
    cutoff = int(min(1, 2 * (1 - threshold)) * (2**64 - 1)) - 2**63

    def sample_fingerprints(batch: pa.RecordBatch) -> repeats.Fingerprints:
        sets = ShingleSets.of(batch["text"], n)
        sampled = np.flatnonzero(sets.grams <= cutoff)
        rows = sets.rows[sampled]
        grams = sets.grams[sampled]
        return repeats.Fingerprints(rows, sampled - sets.bounds[rows], grams, grams)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = ShingleSets.of(batch["text"], n)
            n_probed = np.diff(
                np.searchsorted(np.flatnonzero(sets.grams <= cutoff), sets.bounds)
            )
            stats = {
                "size": np.diff(sets.bounds),
                "digest": sets.digests(),
                "n_probed": n_probed,
            }
            yield pa.record_batch(
                {name: batch[name] for name in (*DOC_KEY, "doc_id")} | stats
            )

    doc_stats = texts.mapInArrow(
        compute_stats,
        "id long, variant int, doc_id long, size long, digest binary, n_probed long",
    )
    candidates = repeats.find_candidate_positions(texts, sample_fingerprints, n_buckets)
    joined = doc_stats.join(
        candidates.select(*DOC_KEY, F.size("places").alias("n_shared")), DOC_KEY, "left"
    )
    size = F.col("size")
    max_overlap = size - F.col("n_probed") + F.coalesce("n_shared", F.lit(0))
    may_link = max_overlap * threshold.denominator >= size * threshold.numerator
    return joined.select(
        *DOC_KEY, "doc_id", "size", "digest", may_link.alias("may_link")
    )


def build_shingle_table(texts: DataFrame, n: int) -> DataFrame:
    """Convert rows of ``node`` and ``text`` to rows of ``node``, ``grams`` and ``sketch``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = ShingleSets.of(batch["text"], n)
            grams = pa.ListArray.from_arrays(sets.bounds, sets.grams)
            columns = [batch["node"], grams, sets.sketches()]
            yield pa.record_batch(columns, ["node", "grams", "sketch"])

    return texts.mapInArrow(
        shingle_batches, "node long, grams array<long>, sketch array<long>"
    )
