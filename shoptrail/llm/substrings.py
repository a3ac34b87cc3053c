"""Substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period whose differences yield every residue.
Wherever two identical passages start, some offset smaller than the period therefore aligns both to
a covered position. Short anchors are hashed only at those positions (4 in 13), and two identical
windows always share one. Only repeated anchors are extended to the windows that contain them.
Identical windows are grouped by fingerprint, so copies of a passage are never compared pairwise.

Words are split on ASCII whitespace and compared verbatim; a null text has no words. Occurrences are
ordered by id (nulls last), then by word position. Rows with the same id and text count as one
document and each receives its result. Other columns are ignored, and an empty table yields no rows.
The false match probability per window is about 1e-13, regardless of corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm import repeats
from shoptrail.llm.batches import slice_batches, sizes_to_offsets, unflatten_bytes
from shoptrail.llm.documents import DOC_KEY, assign_doc_keys, stored
from shoptrail.llm.repeats import Fingerprints
from shoptrail.llm.words import Words, interval_mask
from shoptrail.sources.scratch import working_folder

WINDOW_WORDS = 20
PERIOD = 13
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def difference_cover(period: int) -> list[int]:
    """Greedily build a small difference cover. The result is optimal for periods 7 and 13."""

    def count_differences(cover: list[int]) -> int:
        return len({(a - b) % period for a in cover for b in cover})

    cover = [0]
    while count_differences(cover) < period:
        cover.append(
            max(range(period), key=lambda residue: count_differences([*cover, residue]))
        )
    return sorted(cover)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    period: int = PERIOD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed`` and deduplicated ``text``.

    A word and its trailing whitespace are removed if it is part of ``window`` consecutive words that
    also start earlier in the input. The period does not affect the result: a longer period gives
    fewer but shorter anchors, which match by chance more often.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must be from 1 to the window's length")
    anchor_length = window - period + 1
    is_covered = np.isin(np.arange(period), difference_cover(period))

    def hash_anchors(batch: pa.RecordBatch) -> Fingerprints:
        words = Words.between_spaces(batch["text"])
        starts = words.window_starts(anchor_length)
        starts = starts[is_covered[words.places(starts) % period]]
        hashes = words.window_hashes(starts, anchor_length)
        return Fingerprints(words.rows[starts], words.places(starts), hashes, hashes)

    def hash_windows(batch: pa.RecordBatch) -> Fingerprints:
        words = Words.between_spaces(batch["text"])
        anchors = _to_batch_word_indices(words, batch["places"])
        has_anchor = interval_mask(
            np.maximum(anchors - period + 1, 0), anchors + 1, len(words.starts)
        )
        starts = words.window_starts(window)
        starts = starts[has_anchor[starts]]
        routing_hashes, keys = (
            words.window_hashes(starts, window, seed) for seed in (0, 1)
        )
        return Fingerprints(
            words.rows[starts], words.places(starts), routing_hashes, keys
        )

    def remove_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.between_spaces(batch["text"])
            starts = _to_batch_word_indices(words, batch["places"])
            drop_indices = np.flatnonzero(
                interval_mask(starts, starts + window, len(words.starts))
            )
            n_removed = np.diff(np.searchsorted(drop_indices, words.bounds))
            columns = [
                batch["doc_id"],
                words.counts,
                n_removed,
                _remove_words(words, drop_indices),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])

    texts = assign_doc_keys(docs, id_col, text_col).drop("record")
    n_buckets = repeats.estimate_bucket_count(docs)
    with working_folder(docs.sparkSession, "substrings") as scratch_dir:
        candidates = stored(
            repeats.find_candidate_positions(texts, hash_anchors, n_buckets),
            scratch_dir,
        )
        duplicates = stored(
            repeats.find_duplicate_positions(
                texts.join(candidates, DOC_KEY), hash_windows, n_buckets
            )
        )
    return texts.join(duplicates, DOC_KEY, "left").mapInArrow(
        remove_windows, _RESULT_SCHEMA
    )


def _to_batch_word_indices(words: Words, positions: pa.ListArray) -> np.ndarray:
    """Convert per-text word positions to batch-level word indices."""
    sizes = positions.value_lengths().fill_null(0).to_numpy()
    return np.repeat(words.bounds[:-1], sizes) + positions.flatten().to_numpy()


def _remove_words(words: Words, drop_indices: np.ndarray) -> pa.Array:
    next_starts = np.append(words.starts, len(words.data))[drop_indices + 1]
    starts = words.starts[drop_indices]
    ends = np.minimum(next_starts, words.byte_bounds[words.rows[drop_indices] + 1])
    span_bounds = np.column_stack([starts, ends]).ravel()
    span_lengths = np.diff(span_bounds, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
    offset_shifts = sizes_to_offsets(ends - starts)[
        np.searchsorted(drop_indices, words.bounds)
    ]
    cleaned = unflatten_bytes(words.data[keep_mask], words.byte_bounds - offset_shifts)
    return cleaned.view(pa.large_string()).cast(pa.string())
