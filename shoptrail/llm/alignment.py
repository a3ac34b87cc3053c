"""Smith-Waterman local alignment of word sequences."""

from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


class Alignment(NamedTuple):
    """Score of the best alignment and its end offsets in the item and the passage."""

    score: int
    item_end: int
    passage_end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by earliest end position.

    Only one row of the dynamic programming matrix is kept in memory.
    """
    gap_penalties = GAP_SCORE * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best = Alignment(0, 0, 0)
    for item_end, word in enumerate(item.tolist(), 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH_SCORE, MISMATCH_SCORE)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP_SCORE), 0)
        # A running maximum gives the best score from the left after gap penalties.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best.score:
            best = Alignment(int(row[passage_end]), item_end, passage_end)
    return best


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the score, counting each item word in the passage as a match."""
    sorted_passage = np.sort(passage)
    is_present = sorted_passage.searchsorted(
        item, "right"
    ) > sorted_passage.searchsorted(item)
    prefix_sums = np.append(
        0, np.where(is_present, MATCH_SCORE, max(MISMATCH_SCORE, GAP_SCORE)).cumsum()
    )
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def find_passage_start(
    item: np.ndarray, passage: np.ndarray, alignment: Alignment
) -> int:
    """Find the alignment's start offset in the passage by aligning backwards from its end."""
    reverse_alignment = align(
        item[: alignment.item_end][::-1], passage[: alignment.passage_end][::-1]
    )
    return alignment.passage_end - reverse_alignment.passage_end
