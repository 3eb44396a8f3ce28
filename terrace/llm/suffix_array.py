"""A suffix array over word IDs with vectorized multi-pattern search."""

from collections.abc import Iterator

import numpy as np


class SuffixArray:
    """Sorted suffixes of ``tokens``. Token 0 terminates a suffix, and the last token must be 0.

    Built by prefix doubling; each iteration sorts only the suffixes that are still tied.
    """

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = np.flatnonzero(tokens)
        positions = np.arange(len(tokens))
        next_terminator = np.minimum.accumulate(
            np.where(tokens, len(tokens), positions)[::-1]
        )[::-1]
        rank = np.zeros(len(tokens), np.int64)
        slots = np.arange(len(self.order))
        keys = tokens[self.order]
        depth = 1
        while len(slots):
            sorted_idx = np.argsort(keys)
            starts = self.order[slots][sorted_idx]
            keys = keys[sorted_idx]
            self.order[slots] = starts
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            rank[starts] = 1 + np.maximum.accumulate(slots * is_boundary[:-1])
            is_tied = ~(is_boundary[:-1] & is_boundary[1:]) & (
                starts + depth <= next_terminator[starts]
            )
            slots, starts = slots[is_tied], starts[is_tied]
            keys = rank[starts] << 32 | rank[starts + depth]
            depth = 2 * depth

    def search(
        self, patterns: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search for the suffixes of ``patterns`` at ``starts``, one more word per iteration.

        Yields the depth, the starts that still match, and their ``low`` and ``high`` bounds, where
        ``order[low:high]`` lists the occurrences. A negative value terminates a pattern.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        depth = 0
        while len(starts):
            targets = patterns[starts + depth]
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            found = low < high
            starts = starts[found]
            low = low[found]
            high = high[found]
            depth = depth + 1
            yield depth, starts, low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low
