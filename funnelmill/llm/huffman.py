"""Canonical, length-limited Huffman codes for token ids, written in blocks that can be decoded independently."""

from functools import cached_property

import numpy as np

from funnelmill.llm.arrays import sizes_to_offsets, find_runs

# Bounds the decoding table, which has 2**n entries when the longest code is n bits.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each id's optimal code length, up to ``max_bits``, using package-merge (Larmore and Hirschberg, 1990).

    Ids with a zero count get length 0, meaning no code is assigned.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"max_bits must be from 1 to {MAX_CODE_LENGTH}, and enough for {len(used_ids)} distinct ids"
        )
    packages, levels = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        num_leaves = is_leaf[:num_selected].sum()
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are assigned in order of length, then token id."""

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_tokens = block_tokens
        self._bits = int(self.lengths.max(initial=1))

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps the next ``_bits`` bits to ``id * 32 + length`` for the code they start with."""
        ids = np.flatnonzero(self.lengths)
        ids = ids[np.argsort(self.lengths[ids], kind="stable")]
        entries = (ids * 32 + self.lengths[ids]).repeat(
            1 << (self._bits - self.lengths[ids].astype(np.int64))
        )
        return np.pad(entries, (0, 2**self._bits - len(entries))).astype(np.uint32)

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in 64 bits and derived from its first index in the decoding table."""
        starts, _ = find_runs(self._table)
        starts = starts[self._table[starts] > 0]
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._table[starts] >> 5] = starts.astype(np.uint64) << (64 - self._bits)
        return codes

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode token ids, returning the MSB-first bitstream and the starting bit offset of each block."""
        ids = ids.astype(np.intp)
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = sizes_to_offsets(lengths)
        starts = offsets[:-1]
        # A code can cross a 32-bit word boundary, so shift it within a 64-bit window over its word and the next.
        first_in_word, _ = find_runs(starts >> 5)
        word_pairs = np.bitwise_or.reduceat(
            self._codes[ids] >> (starts & 31).view(np.uint64), first_in_word
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[:: self.block_tokens],
        )

    def decode(self, bitstream: bytes, block_offsets: np.ndarray) -> np.ndarray:
        """Decode a full block at each bit offset in ``block_offsets`` and return the concatenated token ids.

        Decoding is vectorised across blocks, with one table lookup per id. Output past the last encoded id is padding.
        """
        padding = bytes(-len(bitstream) % 4 + 4 * (self.block_tokens + 1))
        words = np.frombuffer(bitstream + padding, ">u4").astype(np.uint64)
        word_pairs = (words[:-1] << 32) | words[1:]
        bit_offsets = np.array(block_offsets, np.int64)
        entries = np.empty((self.block_tokens, len(bit_offsets)), np.uint32)
        for entry in entries:
            lookahead = (
                word_pairs[bit_offsets >> 5] << (bit_offsets & 31).view(np.uint64)
            ) >> (64 - self._bits)
            entry[:] = self._table[lookahead.view(np.int64)]
            bit_offsets += entry & 31
        return entries.T.ravel() >> 5
