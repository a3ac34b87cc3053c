"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i of a word's tree stores ``rank * width + i`` for the pair starting at symbol i, and each
internal node stores the minimum of its children. The root therefore identifies the leftmost pair
with the lowest rank. A merge updates three leaves and propagates each change to the root, so a
word of n bytes takes O(n log n) steps regardless of merge order.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from shoptrail.llm.batches import sizes_to_offsets, unflatten_bytes, flatten_bytes

TOKEN = np.dtype("<u4")
# Smaller batches of same-width words are merged one by one, as vectorization has a fixed overhead.
MIN_WORDS_IN_STEP = 12
_GONE = -1


class MergeTable:
    """A vocabulary's byte-to-token mapping and its (left, right, result) merges in rank order."""

    def __init__(
        self, byte_tokens: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ):
        left, right, self.results = np.array(merges, np.int64).reshape(-1, 3).T
        self.byte_tokens = np.array(byte_tokens, np.int32)
        self.pairs = (left << 32) | right
        self.no_merge = len(merges)

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _pair_ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word into token ids, packed as ``TOKEN`` values."""
        data, offsets = flatten_bytes(words)
        tokens = self.byte_tokens[data]
        lengths = np.diff(offsets)
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for depth in np.unique(depths[depths > 0]).tolist():
            word_indices = np.flatnonzero(depths == depth)
            width = 1 << depth
            if len(word_indices) < MIN_WORDS_IN_STEP:
                for start, end in zip(offsets[word_indices], offsets[word_indices + 1]):
                    tokens[start:end] = self._merge_one(
                        tokens[start:end].tolist(), width
                    )
                continue
            valid_mask = np.arange(width + 1) < lengths[word_indices, None]
            positions = (offsets[word_indices, None] + np.arange(width + 1))[valid_mask]
            symbols = np.full(valid_mask.shape, _GONE, np.int32)
            symbols[valid_mask] = tokens[positions]
            self._merge_in_step(symbols, depth)
            tokens[positions] = symbols[valid_mask]
        keep_mask = tokens != _GONE
        return unflatten_bytes(
            tokens[keep_mask].astype(TOKEN),
            sizes_to_offsets(keep_mask)[offsets] * TOKEN.itemsize,
        )

    def _merge_one(self, word: list[int], width: int) -> list[int]:
        """Return a word's merged tokens at their start positions, with ``_GONE`` elsewhere."""
        ranks, no_merge = self._pair_ranks, self.no_merge
        symbols = word + [_GONE] * (width + 1 - len(word))
        next_pos = list(range(1, width + 2))
        prev_pos = list(range(-1, width))
        tree = [no_merge * width] * (2 * width)

        def update_leaf(pos: int) -> None:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            node = width + pos
            min_value = ranks.get(pair, no_merge) * width + pos
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        for pos in range(len(word)):
            update_leaf(pos)
        while tree[1] < no_merge * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self.results[rank]), _GONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (max(prev_pos[left], 0), right, left):
                update_leaf(pos)
        return symbols[: len(word)]

    def _merge_in_step(self, words: np.ndarray, depth: int) -> None:
        """Run a vectorized ``_merge_one`` in place. Each row has a tree and merges once a step."""
        n_words, width = len(words), 1 << depth
        columns = np.arange(width + 1, dtype=np.int32)
        trees = np.zeros(
            (n_words, 2 * width), np.min_scalar_type(-(self.no_merge + 1) * width)
        )
        trees[:, width:] = (
            self._ranks(words[:, :-1], words[:, 1:]) * width + columns[:-1]
        )
        for level_size in (width >> height for height in range(1, depth + 1)):
            children = trees[:, 2 * level_size : 4 * level_size]
            trees[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        symbols = words.reshape(-1)
        nodes = trees.reshape(-1)
        next_pos = np.tile(columns + 1, n_words)
        prev_pos = np.tile(columns - 1, n_words)
        active = np.arange(n_words)
        while len(active := active[trees[active, 1] < self.no_merge * width]):
            word_base = active * (width + 1)
            tree_base = active * (2 * width)
            rank, left = np.divmod(nodes[tree_base + 1].astype(np.int64), width)
            right = next_pos[word_base + left]
            symbols[word_base + left], symbols[word_base + right] = (
                self.results[rank],
                _GONE,
            )
            next_pos[word_base + left] = successor = next_pos[word_base + right]
            prev_pos[word_base + successor] = left
            positions = np.stack(
                [np.maximum(prev_pos[word_base + left], 0), right, left]
            )
            ranks = self._ranks(
                symbols[word_base + positions],
                symbols[word_base + next_pos[word_base + positions]],
            )
            node = positions + width
            nodes[tree_base + node] = ranks * width + positions
            for _ in range(depth):
                child = tree_base + node
                node >>= 1
                nodes[tree_base + node] = np.minimum(nodes[child], nodes[child ^ 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pair_index.get_indexer(
            ((left.astype(np.int64) << 32) | right).ravel()
        )
        return np.where(ranks < 0, self.no_merge, ranks).reshape(left.shape)
