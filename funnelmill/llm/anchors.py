"""Split texts into overlapping pieces such that identical windows always fall in pieces with the same anchor.

A window is any ``window_size`` consecutive bytes. Its anchor is the minimum hash of its substrings of a fixed, shorter
length (its minimizer; Roberts et al., 2004), so it depends only on the window's contents. Adjacent windows
usually share that substring, and each run of windows that do forms one piece.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from funnelmill.llm.arrays import flatten_bytes, concat_ranges, find_runs

# Each row is a run of ``times`` identical pieces of ``windows`` windows each, at byte offset ``start`` in a document.
OCCURRENCE_SCHEMA = "doc_id bigint, content bigint, start int, windows int, times int, anchor bigint, piece bigint"

# Windows are hashed in blocks that fit in the CPU cache.
_BLOCK_SIZE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    view = memoryview(data)
    hashes = [
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def extract_occurrences(docs: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Split the ``bytes`` column into pieces, as ``OCCURRENCE_SCHEMA`` rows. Each window is in exactly one piece."""
    data, offsets = flatten_bytes(docs["bytes"])
    starts, window_counts, anchors = np.concatenate(
        [np.empty((3, 0), np.int64), *_iter_anchor_runs(data, offsets, window_size)],
        axis=1,
    )
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    piece_hashes = hash_byte_ranges(data, starts, window_counts + window_size - 1)
    run_starts, run_lengths = find_runs(doc_indices, piece_hashes)
    columns = {
        name: docs[name].take(doc_indices[run_starts]) for name in ("doc_id", "content")
    }
    int_columns = {
        "start": (starts - offsets[doc_indices])[run_starts],
        "windows": window_counts[run_starts],
        "times": run_lengths,
    }
    columns |= {name: values.astype(np.int32) for name, values in int_columns.items()}
    return pa.record_batch(
        columns | {"anchor": anchors[run_starts], "piece": piece_hashes[run_starts]}
    )


def _iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[np.ndarray]:
    """Yield the start, window count and anchor of each run of windows within a text, one block at a time."""
    anchor_length = max(1, window_size // 3)
    is_valid_start = np.ones(len(data), bool)
    tail_sizes = np.minimum(np.diff(offsets), window_size - 1)
    is_valid_start[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = False
    for block_start in range(0, len(data) - window_size + 1, _BLOCK_SIZE):
        hashes = _substring_hashes(
            data[block_start : block_start + _BLOCK_SIZE + window_size - 1],
            anchor_length,
        )
        min_indices = _sliding_argmin(hashes, window_size - anchor_length + 1)
        starts, sizes = find_runs(
            min_indices, is_valid_start[block_start : block_start + len(min_indices)]
        )
        yield np.array(
            [block_start + starts, sizes, hashes[min_indices[starts]].view(np.int64)]
        )[:, is_valid_start[block_start + starts]]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes. Each pass combines two hashes, doubling the length covered."""
    covered = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(data) - covered + 1, f"<u{covered}", data, strides=1)
        * _HASH_MULTIPLIER
    )
    while covered < length:
        step = min(covered, length - covered)
        hashes ^= hashes >> 29
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        covered += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits. Ties go to the first index."""
    packed_minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        covered += step
    return packed_minima.astype(np.uint32)
