"""Non-recursive suffix array construction by grouping on Lyndon prefixes (Baier, 2016).

Suffixes are initially grouped by their first byte, and the groups are processed in descending order. By the time a
group is processed, its members share their longest Lyndon prefix, and each points to its previous smaller suffix.
That suffix's prefix is extended by theirs, so it moves to a new group directly above its old one. The groups are then
emitted in ascending order, each sorted by the suffixes following the prefix, which have already been ranked.

Many short texts are sorted in one batch. Each step processes the next group of every text, so the work is
vectorized. As in Bertram, Ellert and Fischer (2021), each step orders its suffixes with an integer sort.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from funnelmill.llm.arrays import sizes_to_offsets, concat_ranges, find_runs


class _LyndonGroupBatch(NamedTuple):
    """One finalized group per text. A member is its prefix, ``repeats`` more copies, then the suffix at ``rest``."""

    members: np.ndarray
    groups: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is its start index in the suffix array.

    ``roster`` lists each group's initial members in text order. Members that have since changed group are skipped.
    """

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.group_of, self.size, self.ending_at, self.listed_at, self.listed = (
            np.zeros((5, len(keys) + 1), np.int32)
        )
        self.roster = np.empty(2 * len(keys), np.int32)
        self.used = 0
        starts, sizes = find_runs(keys[order])
        self._found(starts, sizes, order)

    def _found(
        self, groups: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ) -> None:
        self.group_of[members] = groups.repeat(sizes)
        self.size[groups] = self.listed[groups] = sizes
        self.ending_at[groups + sizes] = groups
        self.listed_at[groups] = self.used + sizes.cumsum() - sizes
        self.roster[self.used : self.used + len(members)] = members
        self.used += len(members)

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's current members in text order, and the group id of each member."""
        initial_sizes = self.listed[groups]
        initial_members = self.roster[
            concat_ranges(self.listed_at[groups], initial_sizes)
        ]
        group_ids = groups.repeat(initial_sizes)
        is_current = self.group_of[initial_members] == group_ids
        return initial_members[is_current], group_ids[is_current]

    def promote(self, suffixes: np.ndarray, chain_lengths: np.ndarray) -> None:
        """Move suffixes to new groups at the end of their current group, one per chain length, in ascending order."""
        old_groups = self.group_of[suffixes].astype(np.int64)
        keys = (old_groups << 32) + chain_lengths
        order = keys.argsort(kind="stable")
        old_groups = old_groups[order]
        run_starts, moved_counts = find_runs(old_groups)
        source_groups = old_groups[run_starts]
        self.size[source_groups] -= moved_counts
        free_starts = source_groups + self.size[source_groups]
        is_nonempty = free_starts > source_groups
        self.ending_at[free_starts[is_nonempty]] = source_groups[is_nonempty]
        starts, sizes = find_runs(keys[order])
        self._found(
            (free_starts - run_starts).repeat(moved_counts)[starts] + starts,
            sizes,
            suffixes[order],
        )


def _iter_lyndon_groups(
    keys: np.ndarray, text_offsets: np.ndarray
) -> Iterator[_LyndonGroupBatch]:
    """Process the groups of each text in descending order."""
    groups = _SuffixGroups(keys)
    # Unprocessed suffixes form a linked list, so a member's predecessor is smaller unless it is in the same group.
    prev_links = np.arange(-1, len(keys), dtype=np.int32)
    next_links = np.arange(1, len(keys) + 1, dtype=np.int32)
    lower_bounds = text_offsets[:-1] + 1
    upper_bounds = text_offsets[1:]
    while (is_active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        upper_bounds = groups.ending_at[upper_bounds[is_active]]
        members, group_ids = groups.members(upper_bounds)
        predecessors = prev_links[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != members[:-1]
        chain_offsets = is_boundary.nonzero()[0]
        chain_lengths = chain_offsets[1:] - chain_offsets[:-1]
        chain_tails = chain_offsets[1:] - 1
        previous_smaller = predecessors[chain_offsets[:-1]]
        next_smaller = next_links[members[chain_tails]]
        prev_links[next_smaller], next_links[previous_smaller] = (
            previous_smaller,
            next_smaller,
        )
        groups.promote(previous_smaller, chain_lengths)
        yield _LyndonGroupBatch(
            members,
            group_ids,
            chain_tails.repeat(chain_lengths) - np.arange(len(members)),
            next_smaller.repeat(chain_lengths),
        )


def build_suffix_arrays(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a suffix array for each text in ``data``, a byte buffer of concatenated texts with the given ``sizes``.

    The suffix arrays are concatenated in the same order and contain offsets into ``data``.
    """
    # Prefix each text with a sentinel that sorts before any byte and also terminates the previous text.
    text_offsets = sizes_to_offsets(sizes + 1)
    text_ids = np.arange(len(sizes), dtype=np.int32).repeat(sizes + 1)
    is_byte = np.ones(text_offsets[-1], bool)
    is_byte[text_offsets[:-1]] = False
    keys = text_ids.astype(np.int64) * 257 + is_byte
    keys[is_byte] += data

    rank = np.zeros(len(keys) + 1, np.int32)
    for batch in reversed(list(_iter_lyndon_groups(keys, text_offsets))):
        order = (((batch.groups + batch.repeats) << 32) + rank[batch.rest]).argsort()
        starts, counts = find_runs(batch.groups)
        rank[batch.members[order]] = concat_ranges(batch.groups[starts], counts)

    positions = np.empty(len(data), np.int64)
    positions[(rank[:-1] - text_ids - 1)[is_byte]] = np.arange(len(data))
    return positions
