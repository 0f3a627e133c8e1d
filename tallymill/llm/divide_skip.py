"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

DivideSkip separates out the longest lists, merges the rest with a heap that skips entries which
cannot reach the required count, and probes the long lists for the remaining candidates by binary
search. See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches" (2008).

Each posting is a bitmap over a *page* of 64 consecutive sets, so for near-duplicates, where every
list is long, one heap operation processes 64 sets at once.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from tallymill.llm.batches import find_run_starts

PAGE_SIZE = 64

# Cost of a probe relative to a merge step, as measured in the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to the pages of the sets that contain it, in ascending order."""

    def __init__(self, sets: Sequence[np.ndarray]):
        set_ids = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        tokens, set_ids = tokens[order], set_ids[order]
        token_starts = find_run_starts(tokens)
        list_ids = np.repeat(
            np.arange(len(token_starts)), np.diff(token_starts, append=len(tokens))
        )

        self._tokens = tokens[token_starts]
        self._page_count = -(-len(sets) // PAGE_SIZE)
        keys = list_ids * self._page_count + set_ids // PAGE_SIZE
        key_starts = find_run_starts(keys)
        self._keys = keys[key_starts]
        self._bits = np.bitwise_or.reduceat(
            np.uint64(1) << (set_ids % PAGE_SIZE).astype("u8"), key_starts
        )
        self._starts = np.searchsorted(
            self._keys, np.arange(len(token_starts) + 1) * self._page_count
        )
        self._pages = (self._keys % self._page_count).tolist()

    def search(
        self, query: np.ndarray, min_overlap: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of sets with at least ``min_overlap`` query tokens.

        Only set ids below ``id_limit`` are considered.
        """
        list_ids = _find_sorted_indices(self._tokens, query)
        matches = [np.empty(0, np.int64)]
        overlaps = [np.empty(0, np.int64)]
        if len(list_ids) < min_overlap:
            return matches[0], overlaps[0]

        lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        num_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        short_lists, long_lists = np.split(
            list_ids[np.argsort(lengths)], [len(list_ids) - num_long]
        )
        for page, postings in self._merge_skip(short_lists, min_overlap - num_long):
            if page * PAGE_SIZE >= id_limit:
                break
            counts = self._occurrences(postings)
            if counts.max() + num_long >= min_overlap:
                counts += self._occurrences(
                    _find_sorted_indices(
                        self._keys, long_lists * self._page_count + page
                    )
                )
                match_offsets = np.flatnonzero(
                    counts[: id_limit - page * PAGE_SIZE] >= min_overlap
                )
                matches.append(page * PAGE_SIZE + match_offsets)
                overlaps.append(counts[match_offsets])
        return np.concatenate(matches), np.concatenate(overlaps)

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each page found in at least ``min_count`` lists, with its posting indices."""
        pages = self._pages
        bounds = zip(
            self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist()
        )
        heap = [(pages[start], start, end) for start, end in bounds]
        heapify(heap)
        while len(heap) >= min_count:
            page, popped = heap[0][0], []
            while heap and heap[0][0] == page:
                popped.append(heappop(heap))
            if len(popped) >= min_count:
                yield page, [posting for _, posting, _ in popped]
                target = page + 1
            else:
                # Pages before the new heap top can appear only in these min_count - 1 lists.
                popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
                target = heap[0][0]
            for _, posting, end in popped:
                posting = bisect_left(pages, target, posting, end)
                if posting < end:
                    heappush(heap, (pages[posting], posting, end))

    def _occurrences(self, postings: Sequence[int]) -> np.ndarray:
        """Count how many of the given postings contain each set in a page."""
        bits = np.unpackbits(
            self._bits[postings].astype("<u8").view(np.uint8), bitorder="little"
        )
        return bits.reshape(-1, PAGE_SIZE).sum(axis=0, dtype=np.int64)


def _find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Binary search ``sorted_values`` and return the indices of the ``targets`` it contains."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices[sorted_values[indices] == targets]
