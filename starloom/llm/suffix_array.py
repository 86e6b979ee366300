"""Greedy suffix array construction without recursion or renaming (GSACA; Baier, CPM 2016).

Phase 1 sorts suffixes into groups that share their longest Lyndon prefix. Groups are processed in
descending order, and each extends the prefixes of the suffixes referenced by its previous-smaller
pointers. Phase 2 follows those pointers to emit every group in its final order.

The steps are sequential, so each task vectorizes across texts: a single NumPy operation applies
the same step to all of them.
"""

import numpy as np

from starloom.llm.arrays import segment_ids, concat_ranges, runs

_MOVED = -1


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text `data[offsets[n]:offsets[n + 1]]`.

    The arrays are concatenated using the same offsets, and positions are indices into `data`.
    """
    # Insert a sentinel, smaller than any byte, before the first text and after every text.
    lengths = np.diff(offsets)
    sentinel_counts = np.arange(1, len(offsets))
    sentinels = offsets + np.arange(len(offsets))
    symbols = np.insert(data.astype(np.uint16) + 1, offsets, 0)
    text_ids = segment_ids(np.append(1, lengths + 1))

    groups = _SuffixGroups(text_ids << 9 | symbols)
    starts = sentinels[:-1] + 1
    ends = sentinels[1:] + 1
    previous_smaller = _group_by_lyndon_prefix(groups, symbols, starts, ends)
    order = _emit_in_order(groups.group, previous_smaller, sentinels)
    return np.delete(order[1:], starts - 1) - sentinel_counts.repeat(lengths)


class _SuffixGroups:
    """Suffix groups stored in consecutive slots of `order`. A group's ID is its first slot."""

    def __init__(self, keys: np.ndarray):
        positions = np.arange(len(keys))
        position_bits = len(keys).bit_length()
        sorted_keys = np.sort(keys << position_bits | positions)
        starts, sizes = runs(sorted_keys >> position_bits)
        self.order = sorted_keys & ((1 << position_bits) - 1)
        self.group, self._slot, self._size = (
            np.empty_like(positions) for _ in range(3)
        )
        self.group[self.order] = starts.repeat(sizes)
        self._slot[self.order] = positions
        self._size[starts] = sizes

    def promote(self, suffixes: np.ndarray, pointer_counts: np.ndarray) -> None:
        """Move suffixes to new groups right after their old ones, by ascending `pointer_counts`."""
        keys = self.group[suffixes] << 32 | pointer_counts
        sort_idx = keys.argsort()
        suffixes = suffixes[sort_idx]
        keys = keys[sort_idx]
        starts, moved_counts = runs(keys >> 32)
        old_groups = keys[starts] >> 32
        self._size[old_groups] -= moved_counts
        old_ends = old_groups + self._size[old_groups]
        new_slots = concat_ranges(old_ends, moved_counts)

        self.group[suffixes] = _MOVED
        displaced = self.order[new_slots]
        free_slots = self._slot[suffixes]
        displaced = displaced.compress(self.group[displaced] != _MOVED)
        free_slots = free_slots.compress(free_slots < old_ends.repeat(moved_counts))
        self.order[free_slots], self._slot[displaced] = displaced, free_slots
        self.order[new_slots], self._slot[suffixes] = suffixes, new_slots

        starts, sizes = runs(keys)
        new_groups = new_slots[starts]
        self.group[suffixes] = new_groups.repeat(sizes)
        self._size[new_groups] = sizes


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Refine `groups` in place and return each suffix's nearest preceding smaller suffix."""
    # Unvisited suffixes form a linked list. They are all in lower groups than the visited ones, so
    # the left neighbour of a run of group members is the previous smaller suffix of each member.
    left = np.arange(-1, len(symbols) - 1)
    right = np.arange(1, len(symbols) + 1)
    while (is_active := ends > starts + 1).any():
        starts, ends = starts[is_active], ends[is_active]
        highest_groups = groups.group[groups.order[ends - 1]]
        members = np.sort(
            groups.order[concat_ranges(highest_groups, ends - highest_groups)]
        )
        ends = highest_groups

        predecessors = left[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != members[:-1]
        boundaries = is_boundary.nonzero()[0]
        previous_smaller = predecessors[boundaries[:-1]]
        pointer_counts = boundaries[1:] - boundaries[:-1]
        successors = right[members[boundaries[1:] - 1]]
        left[members] = previous_smaller.repeat(pointer_counts)
        right[previous_smaller], left[successors] = successors, previous_smaller

        non_sentinel_idx = symbols[previous_smaller].nonzero()[0]
        groups.promote(
            previous_smaller[non_sentinel_idx], pointer_counts[non_sentinel_idx]
        )
    return left


def _emit_in_order(
    group_ids: np.ndarray, previous_smaller: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Scan each array in order, inserting suffixes whose Lyndon prefix ends at the current one."""
    order = np.zeros_like(group_ids)
    next_free = np.arange(len(group_ids))
    is_pending = np.ones(len(group_ids), bool)
    is_pending[sentinels] = False
    cursors = sentinels[:-1] + 1
    end_sentinels = sentinels[1:]
    order[cursors] = end_sentinels
    suffixes = end_sentinels - 1
    while len(cursors):
        pending_idx = is_pending[suffixes].nonzero()[0]
        to_insert = suffixes[pending_idx]
        target_groups = group_ids[to_insert]
        slots = next_free[target_groups]
        order[slots], next_free[target_groups], is_pending[to_insert] = (
            to_insert,
            slots + 1,
            False,
        )
        suffixes[pending_idx] = previous_smaller[to_insert]

        if not (is_active := cursors < end_sentinels).all():
            cursors = cursors[is_active]
            end_sentinels = end_sentinels[is_active]
            suffixes = suffixes[is_active]
        exhausted_idx = (~is_pending[suffixes]).nonzero()[0]
        cursors[exhausted_idx] += 1
        suffixes[exhausted_idx] = order[cursors[exhausted_idx]] - 1
    return order
