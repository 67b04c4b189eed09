"""Self-join 64-bit fingerprints on Hamming distance by traversing node pairs in a binary trie."""

import numpy as np

from funnelmill.llm.arrays import sizes_to_offsets, concat_ranges

_PAIR_BATCH_SIZE = 2**16


class PatriciaTries:
    """Path-compressed binary tries, one per contiguous, sorted segment of a fingerprint array.

    Nodes are numbered in level order. A node covers fingerprints ``first`` to ``last``, which differ only in the low
    bits masked by ``open``. Leaves have a zero mask; internal nodes have children ``child`` and ``child + 1``.
    """

    def __init__(self, fingerprints: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.fingerprints = fingerprints
        first = starts
        last = starts + sizes - 1
        num_nodes = 0
        levels = []
        while len(first):
            suffix_mask = fingerprints[first] ^ fingerprints[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_internal = suffix_mask > 0
            num_nodes += len(first)
            levels.append(
                (first, last, suffix_mask, num_nodes + 2 * (is_internal.cumsum() - 1))
            )
            first, last = self._halves(
                first[is_internal],
                last[is_internal],
                (suffix_mask[is_internal] >> 1) + 1,
            )
        self.first, self.last, self.open, self.child = map(np.concatenate, zip(*levels))
        self.path = fingerprints[self.first]

    def _halves(
        self, first: np.ndarray, last: np.ndarray, split_bit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = last - first + 1
        is_zero = (
            self.fingerprints[concat_ranges(first, sizes)] & split_bit.repeat(sizes)
            == 0
        )
        split_index = first + np.diff(
            sizes_to_offsets(is_zero)[sizes_to_offsets(sizes)]
        )
        return (
            np.column_stack([first, split_index]).ravel(),
            np.column_stack([split_index - 1, last]).ravel(),
        )

    def components(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the lowest index in its connected component.

        Fingerprints in the same trie share an edge if their Hamming distance is at most ``max_distance``. Any two
        leaves diverge at exactly one node, so traversal starts from every pair of siblings. A pair is pruned once its
        prefixes differ in too many bits, or once all its leaves are known to be connected. The latter avoids
        pairwise comparisons within large clusters of near-duplicates.
        """
        leaves = np.sort(self.first[self.open == 0])
        roots = leaves.repeat(np.diff(leaves, append=len(self.fingerprints)))
        component_ids = self._component_of_nodes(roots)
        left_children = self.child[self.open > 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            nodes_a, nodes_b = stack.pop()
            if len(nodes_a) > _PAIR_BATCH_SIZE:
                stack += zip(np.array_split(nodes_a, 2), np.array_split(nodes_b, 2))
                continue
            suffix_mask = self.open[nodes_a] | self.open[nodes_b]
            prefix_distances = np.bitwise_count(
                (self.path[nodes_a] ^ self.path[nodes_b]) & ~suffix_mask
            )
            is_candidate = (prefix_distances <= max_distance) & (
                component_ids[nodes_a] != component_ids[nodes_b]
            )
            is_match = is_candidate & (suffix_mask == 0)
            should_descend = is_candidate & (suffix_mask != 0)
            if is_match.any():
                roots = _union_roots(
                    roots, self.first[nodes_a[is_match]], self.first[nodes_b[is_match]]
                )
                component_ids = self._component_of_nodes(roots)
            if should_descend.any():
                stack.append(
                    self._descend(nodes_a[should_descend], nodes_b[should_descend])
                )
        return roots

    def _descend(
        self, nodes_a: np.ndarray, nodes_b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each pair into two by replacing the node with the shorter prefix with each of its children."""
        expand_a = self.open[nodes_a] >= self.open[nodes_b]
        left_children = self.child[np.where(expand_a, nodes_a, nodes_b)]
        deeper_nodes = np.where(expand_a, nodes_b, nodes_a)
        return np.concatenate([left_children, left_children + 1]), np.concatenate(
            [deeper_nodes, deeper_nodes]
        )

    def _component_of_nodes(self, roots: np.ndarray) -> np.ndarray:
        """Return the component root shared by each node's leaves, or a unique negative id if their roots differ."""
        run_ids = sizes_to_offsets(roots[1:] != roots[:-1])
        return np.where(
            run_ids[self.first] == run_ids[self.last],
            roots[self.first],
            ~np.arange(len(self.first)),
        )


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorised union-find, attaching each edge's larger root to the smaller until its endpoints share a root."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
