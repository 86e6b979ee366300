"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

DivideSkip (Li, Lu and Lu, ICDE 2008) splits the lists by length. It merges the short ones with a
heap, skipping sets that cannot reach the threshold, and probes the long ones by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from starloom.llm.arrays import segment_ids, runs, mix_hashes

# The paper's coefficient controlling the fraction of T that the long lists may account for.
_MU = 0.0085

# A posting list's (start, end, weight), where weight is the number of query elements that share it.
WeightedList = tuple[int, int, int]


class InvertedIndex:
    """Maps each element to a posting list: the sorted ids of the sets that contain it.

    Identical posting lists, such as those from a passage shared by several texts, are deduplicated
    into one weighted list.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        order = elements.argsort(kind="stable")
        postings = segment_ids(np.diff(offsets))[order]
        starts, lengths = runs(elements[order])
        list_hashes = np.add.reduceat(mix_hashes(postings.view(np.uint64)), starts)
        _, unique_indices, list_ids = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        self._postings = memoryview(postings)
        self._starts = starts[unique_indices]
        self._lengths = lengths[unique_indices]
        self._offsets = offsets
        self._list_of = np.empty_like(postings)
        self._list_of[order] = list_ids.repeat(lengths)

    def search(
        self, query: int, threshold: int, eligible: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for sets sharing at least `threshold` elements with set `query`.

        Only sets whose byte in the `eligible` mask is 1 are considered. The caller may clear bytes
        between results, and the merge then skips those sets.
        """
        short_lists, long_lists = self._divide(query, threshold)
        long_weight = sum(weight for _, _, weight in long_lists)
        for candidate, count in self._merge_skip(
            short_lists, threshold - long_weight, eligible
        ):
            overlap = count + long_weight
            for start, end, weight in long_lists:
                position = bisect_left(self._postings, candidate, start, end)
                if position == end or self._postings[position] != candidate:
                    overlap -= weight
                    if overlap < threshold:
                        break
            else:
                yield candidate, overlap

    def _divide(
        self, query: int, threshold: int
    ) -> tuple[list[WeightedList], list[WeightedList]]:
        """Split the query's lists into (short, long), with total long weight below `threshold`."""
        list_ids = np.sort(
            self._list_of[self._offsets[query] : self._offsets[query + 1]]
        )
        run_starts, weights = runs(list_ids)
        starts = self._starts[list_ids[run_starts]]
        lengths = self._lengths[list_ids[run_starts]]
        longest_first = np.stack([starts, starts + lengths, weights], axis=1)[
            (-lengths).argsort()
        ]
        max_weight = min(
            threshold / (_MU * math.log2(lengths.max(initial=1)) + 1), threshold - 1
        )
        split = longest_first[:, 2].cumsum().searchsorted(max_weight, "right")
        return longest_first[split:].tolist(), longest_first[:split][::-1].tolist()

    def _merge_skip(
        self, posting_lists: list[WeightedList], threshold: int, eligible: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, weighted count) for eligible sets whose count reaches `threshold`."""
        postings = self._postings
        heap = [
            (postings[start], start, end, weight)
            for start, end, weight in posting_lists
        ]
        heapify(heap)
        while heap:
            min_id, popped, count = heap[0][0], [], 0
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap))
                count += popped[-1][3]
            if count >= threshold:
                if eligible[min_id]:
                    yield min_id, count
                target = min_id + 1
            else:
                # Skip ahead: no set can qualify until enough additional lists contribute.
                while heap and count + heap[0][3] < threshold:
                    popped.append(heappop(heap))
                    count += popped[-1][3]
                target = heap[0][0] if heap else len(eligible)
            if (target := eligible.find(1, target)) < 0:
                return
            for _, position, end, weight in popped:
                if (position := bisect_left(postings, target, position, end)) < end:
                    heappush(heap, (postings[position], position, end, weight))
