"""Input signals for the quality classifier: heuristic labeller votes and hashed text features."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelmill.llm.arrays import (
    Words,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    mix_bits,
)
from funnelmill.llm.weak_labels import ABSTAIN, BAD, GOOD

FEATURE_SLOTS = 2**15

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = """
    the of and to a in is that it was for on with as be by this are from at
    der die das und den von zu mit ist des im für auf nicht ein eine als dem
    le la les de et un une du en que qui pour dans est pas par sur au
    el los las y del se por con para una su al lo es no
""".split()
# Words in non-Latin scripts sort at or after this character and are exempt from the stop word check.
_FIRST_NON_LATIN_CHAR = "\u0250"
# ASCII symbols that are rare in prose.
_IS_SYMBOL = np.isin(np.arange(256), list(b"!#$%&*+<=>@[\\]^_`{|}~"))
# Word shapes map ASCII uppercase letters to "A", digits to "0", and lowercase letters and non-ASCII bytes to "a".
_BYTE_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
)


@dataclass(frozen=True)
class QualityCheck:
    """Thresholds that label a text good or bad on one metric. Texts shorter than ``min_words`` are skipped."""

    good_up_to: float
    bad_from: float
    min_words: int

    def verdicts(self, values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        conditions = [
            word_counts < self.min_words,
            values <= self.good_up_to,
            values >= self.bad_from,
        ]
        return np.select(conditions, [np.nan, GOOD, BAD], ABSTAIN)


QUALITY_CHECKS = {
    "symbol_bytes": QualityCheck(0.02, 0.07, 4),
    "words_with_symbols": QualityCheck(0.08, 0.3, 4),
    "words_in_capitals": QualityCheck(0.15, 0.5, 4),
    "words_that_are_no_stop_words": QualityCheck(0.9, 0.97, 40),
    "words_said_twice": QualityCheck(0.08, 0.3, 8),
    "repeated_word_pairs": QualityCheck(0.3, 0.6, 16),
    "commonest_word": QualityCheck(0.16, 0.28, 24),
}
# Each labeller votes the worst verdict of its checks. Labellers share checks, so the low-quality texts they miss
# also overlap.
LABELLERS = {
    "noise": ("symbol_bytes", "words_said_twice"),
    "boilerplate": ("words_with_symbols", "repeated_word_pairs"),
    "vocabulary": ("words_that_are_no_stop_words", "commonest_word"),
    "fluency": ("words_that_are_no_stop_words", "words_said_twice"),
    "spam": ("words_in_capitals", "commonest_word"),
    "typography": ("words_in_capitals", "symbol_bytes"),
    "repetition": ("repeated_word_pairs",),
}


def vote_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix of votes with one row per text and one column per labeller in ``LABELLERS``."""
    words = Words.of(texts)
    verdicts = {
        name: QUALITY_CHECKS[name].verdicts(values, words.counts)
        for name, values in _compute_metrics(words).items()
    }
    votes = [
        np.fmin.reduce([verdicts[name] for name in checks])
        for checks in LABELLERS.values()
    ]
    return np.nan_to_num(np.column_stack(votes), nan=ABSTAIN).astype(np.int8)


def hashed_features(words: Words) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return (text index, slot, value) arrays for each feature group. Values for the same text and slot are additive.

    The groups are word frequencies, word shape bigram frequencies, the repeated bigram ratio (bucketed in steps of
    0.1) and the word count (bucketed by powers of two).
    """
    word_hashes, shape_hashes = (
        values[words.codes] for values in _word_hashes(words.distinct)
    )
    is_first_word = np.diff(words.texts, prepend=-1) != 0
    shape_bigram_hashes = mix_bits(
        3 * shape_hashes
        + np.where(is_first_word, 0, np.roll(shape_hashes, 1))
        + _is_consecutive_duplicate(words)
    )
    word_weights = (1 / (words.counts + 1))[words.texts]
    repetition_buckets = (
        10 * _count_repeated_bigrams(words) // np.maximum(words.counts, 1)
    ).astype(np.uint64)
    length_buckets = np.log2(words.counts + 1).astype(np.uint64)
    all_text_indices = np.arange(len(repetition_buckets))
    ones = np.ones(len(repetition_buckets))
    feature_groups = [
        (words.texts, word_hashes, word_weights),
        (words.texts, shape_bigram_hashes, word_weights),
        (all_text_indices, mix_bits(2 * repetition_buckets + 1), ones),
        (all_text_indices, mix_bits(2 * length_buckets), ones),
    ]
    return [
        (text_indices, (hashes & (FEATURE_SLOTS - 1)).view(np.int64), values)
        for text_indices, hashes, values in feature_groups
    ]


def _compute_metrics(words: Words) -> dict[str, np.ndarray]:
    """Compute the quality metrics as fractions of each text's bytes or words."""
    data, offsets = flatten_bytes(words.distinct)
    symbol_counts = np.diff(sizes_to_offsets(_IS_SYMBOL[data])[offsets])
    sizes = np.diff(offsets)
    is_uppercase = np.asarray(pc.utf8_is_upper(words.distinct)) & (sizes > 2)
    is_stop_word = np.asarray(
        pc.is_in(
            pc.ascii_rtrim(pc.ascii_lower(words.distinct), ".,"), pa.array(_STOP_WORDS)
        )
    )
    is_latin = np.asarray(pc.less(words.distinct, _FIRST_NON_LATIN_CHAR))
    counts = {
        "words_with_symbols": words.total((symbol_counts > 0)[words.codes]),
        "words_in_capitals": words.total(is_uppercase[words.codes]),
        "words_that_are_no_stop_words": words.total(
            (is_latin & ~is_stop_word)[words.codes]
        ),
        "words_said_twice": words.total(_is_consecutive_duplicate(words)),
        "repeated_word_pairs": _count_repeated_bigrams(words),
        "commonest_word": _max_word_frequency(words),
    }
    ratios = {
        name: count / np.maximum(words.counts, 1) for name, count in counts.items()
    }
    return ratios | {
        "symbol_bytes": words.total(symbol_counts[words.codes])
        / np.maximum(words.total(sizes[words.codes]), 1)
    }


def _is_consecutive_duplicate(words: Words) -> np.ndarray:
    return (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.texts, prepend=-1) == 0
    )


def _count_values_per_text(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and count of each distinct (text, value) pair. Values must be below 2**40."""
    keys = np.sort((text_indices.astype(np.int64) << 40) + values)
    starts, frequencies = find_runs(keys)
    return keys[starts] >> 40, frequencies


def _count_repeated_bigrams(words: Words) -> np.ndarray:
    """Count the word bigrams in each text that repeat an earlier bigram in the same text."""
    is_same_text = words.texts[1:] == words.texts[:-1]
    bigrams = (
        words.codes[:-1].astype(np.int64) * len(words.distinct) + words.codes[1:]
    ) & (2**40 - 1)
    text_indices, frequencies = _count_values_per_text(
        words.texts[1:][is_same_text], bigrams[is_same_text]
    )
    return np.bincount(text_indices, frequencies - 1, len(words.counts))


def _max_word_frequency(words: Words) -> np.ndarray:
    max_frequencies = np.zeros_like(words.counts)
    np.maximum.at(max_frequencies, *_count_values_per_text(words.texts, words.codes))
    return max_frequencies


def _word_hashes(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of each word's bytes and of its shape (the character classes of its first and last two bytes)."""
    data, offsets = flatten_bytes(vocabulary)
    starts, sizes = offsets[:-1], np.diff(offsets)
    data = np.append(data, np.uint8(0))
    byte_hashes = mix_bits(
        (concat_ranges(np.ones_like(sizes), sizes) * 256 + data[:-1]).view(np.uint64)
    )
    word_hashes = np.diff(sizes_to_offsets(byte_hashes.view(np.int64))[offsets]).view(
        np.uint64
    )
    first, second_last, last = (
        _BYTE_SHAPE_TABLE[data[positions]]
        for positions in (starts, starts + np.maximum(sizes - 2, 0), offsets[1:] - 1)
    )
    return word_hashes, mix_bits(
        (first.astype(np.uint64) * 256 + second_last) * 256 + last
    )
