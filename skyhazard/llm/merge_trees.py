"""Byte-pair encoding (BPE) merges using one segment tree per word.

Leaf ``i`` stores the rank of the pair starting at symbol ``i``, with ``i`` packed into the low bits. Each internal
node stores the minimum of its children, so the root identifies the leftmost lowest-rank pair. A merge updates three
leaves in O(height) each, and a word is fully merged when its root holds no rank.
"""

from dataclasses import dataclass

import numpy as np

_NO_MERGE = np.iinfo(np.int64).max
_REMOVED = -1
_ID_BITS = 32
# Minimum number of trees per batch for NumPy vectorisation to outweigh its overhead.
_MIN_FOREST_SIZE = 16


@dataclass(frozen=True)
class MergeTable:
    """BPE merge lookup table: sorted bit-packed token ID pairs, their ranks, and the merged token ID for each rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> "MergeTable":
        """Build a table from ``(left, right, result)`` token IDs listed in rank order."""
        ranks = {
            left << _ID_BITS | right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        # Append a sentinel larger than any pair so that binary searches always return a valid index.
        pairs, ranks = np.array([*sorted(ranks.items()), (_NO_MERGE, 0)]).T.copy()
        return cls(
            pairs, ranks, np.array([result for _, _, result in merges], np.int64)
        )

    def merge_words(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to concatenated words. Return the tokens and the token count per word."""
        symbols = symbols.astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        heights = np.ceil(np.log2(lengths)).astype(int)
        for height in np.unique(heights[heights > 0]).tolist():
            word_indices = np.flatnonzero(heights == height)
            positions = np.arange(2**height + 1)
            mask = positions < lengths[word_indices, None]
            symbol_indices = (starts[word_indices, None] + positions)[mask]
            grid = np.full(mask.shape, _REMOVED)
            grid[mask] = symbols[symbol_indices]
            trees = self._plant(grid, height)
            if len(word_indices) >= _MIN_FOREST_SIZE:
                self._merge_forest(grid, trees, height)
            else:
                grid[:] = [
                    self._merge_one(row.tolist(), tree.tolist(), height)
                    for row, tree in zip(grid, trees)
                ]
            symbols[symbol_indices] = grid[mask]
        token_offsets = np.concatenate([[0], np.cumsum(symbols != _REMOVED)])
        return (
            symbols[symbols != _REMOVED],
            token_offsets[starts + lengths] - token_offsets[starts],
        )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray, height: int
    ) -> np.ndarray:
        pairs = left << _ID_BITS | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(
            self.pairs[indices] == pairs,
            self.ranks[indices] << height | positions,
            _NO_MERGE,
        )

    def _plant(self, grid: np.ndarray, height: int) -> np.ndarray:
        """Build a segment tree per row of symbols. The root is node 1; node ``n`` has children ``2n`` and ``2n + 1``."""
        levels = [self._leaves(grid[:, :-1], grid[:, 1:], np.arange(2**height), height)]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        return np.hstack([levels[-1], *reversed(levels)])

    def _merge_forest(self, grid: np.ndarray, trees: np.ndarray, height: int) -> None:
        """Merge all rows in place, one merge per row per iteration. The last column is always padding."""
        width = 2**height
        successors = np.tile(np.arange(1, width + 2), (len(grid), 1))
        predecessors = successors - 2
        nodes = trees.ravel()

        def update_leaves(
            rows: np.ndarray, positions: np.ndarray, values: np.ndarray | int
        ) -> None:
            base, node = rows * 2 * width, positions + width
            nodes[base + node] = values
            for _ in range(height):
                values = np.minimum(values, nodes[base + (node ^ 1)])
                node >>= 1
                nodes[base + node] = values

        rows = np.arange(len(grid))
        while len(rows := rows[trees[rows, 1] != _NO_MERGE]):
            rank, pos = np.divmod(trees[rows, 1], width)
            token, right_pos = self.results[rank], successors[rows, pos]
            prev_pos, next_pos = predecessors[rows, pos], successors[rows, right_pos]
            grid[rows, pos], grid[rows, right_pos] = token, _REMOVED
            successors[rows, pos], predecessors[rows, next_pos] = next_pos, pos
            update_leaves(rows, right_pos, _NO_MERGE)
            update_leaves(
                rows, pos, self._leaves(token, grid[rows, next_pos], pos, height)
            )
            rows_with_prev, prev_pos, token = (
                values[prev_pos >= 0] for values in (rows, prev_pos, token)
            )
            update_leaves(
                rows_with_prev,
                prev_pos,
                self._leaves(grid[rows_with_prev, prev_pos], token, prev_pos, height),
            )

    def _merge_one(self, symbols: list[int], tree: list[int], height: int) -> list[int]:
        """Merge a single row without vectorisation, e.g. for an unusually long word."""
        width = 2**height
        successors = list(range(1, width + 2))
        predecessors = list(range(-1, width))

        def update_leaf(pos: int) -> None:
            pair = symbols[pos] << _ID_BITS | symbols[successors[pos]]
            index = self.pairs.searchsorted(pair)
            node = pos + width
            value = (
                int(self.ranks[index]) << height | pos
                if self.pairs[index] == pair
                else _NO_MERGE
            )
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node = node >> 1

        while tree[1] != _NO_MERGE:
            rank, pos = divmod(tree[1], width)
            right_pos = successors[pos]
            symbols[pos], symbols[right_pos] = int(self.results[rank]), _REMOVED
            successors[pos], predecessors[successors[right_pos]] = (
                successors[right_pos],
                pos,
            )
            for changed_pos in (right_pos, pos, predecessors[pos]):
                if changed_pos >= 0:
                    update_leaf(changed_pos)
        return symbols
