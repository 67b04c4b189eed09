"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, which bounds a task's temporary arrays.
SLICE_BYTES = 2**21


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start, ..., start + size - 1``, one range after the other."""
    numbers = (starts - sizes.cumsum() + sizes).repeat(sizes)
    numbers += np.arange(len(numbers))
    return numbers


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and size of each stretch in which no key changes."""
    is_border = np.ones(len(keys[0]) + 1, bool)
    is_border[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_border[1:-1] |= key[1:] != key[:-1]
    borders = is_border.nonzero()[0]
    return borders[:-1], borders[1:] - borders[:-1]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Cut numbers into consecutive stretches of the given sizes, and give the bytes of each."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some strings or binaries without nulls, end to end, and the ``offsets_of`` these."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut strings or binaries into slices of about ``size`` bytes. A value is never cut."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy()
    starts, _ = find_runs(sizes_to_offsets(lengths + 1)[:-1] // size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes in ``column``."""
    return (
        batch[part] for batch in batches for part in iter_slices(batch[column], size)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``key`` into batches of about ``rows`` rows that never part equal keys."""
    waiting = None
    for batch in batches:
        waiting = batch if waiting is None else pa.concat_batches([waiting, batch])
        while len(waiting) > rows:
            keys = waiting[key].to_numpy()
            others = np.flatnonzero(keys[rows:] != keys[rows - 1])
            if not len(others):
                break
            yield waiting[: rows + others[0]]
            waiting = waiting[rows + others[0] :]
    if waiting:
        yield waiting


@dataclass(frozen=True)
class Words:
    """The words of some texts, split at ASCII white space, so that work per word is done once per distinct word.

    Attributes:
        distinct: each word once.
        codes: for every word of every text in turn, its place in ``distinct``.
        texts: for each of those, the number of its text.
        counts: the number of words in each text; 0 for a null text.
    """

    distinct: pa.Array
    codes: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        owners = np.arange(len(texts), dtype=np.int32).repeat(
            lists.value_lengths().to_numpy()
        )[is_word]
        coded = words.dictionary_encode()
        return cls(
            coded.dictionary,
            coded.indices.to_numpy()[is_word],
            owners,
            np.bincount(owners, None, len(texts)),
        )

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """The sum for each text of a whole number that is given for each of its words."""
        return np.diff(sizes_to_offsets(per_word)[sizes_to_offsets(self.counts)])
