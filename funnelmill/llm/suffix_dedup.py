"""Remove substrings that occur more than once in the corpus, using suffix arrays.

A corpus-wide suffix array would not fit in memory, so it is partitioned such that identical windows are co-located:

1. Split the texts into pieces so that identical windows fall in pieces with the same anchor (see ``anchors``).
2. Filter out pieces whose anchor occurs only once, as they cannot contain duplicates. Identical pieces are counted
   and shuffled as one row, so a million copies of a text cost no more at this stage than two.
3. Build a suffix array over each anchor's pieces (see ``suffix_array``), in which identical windows are adjacent.
4. Split anchors with too many pieces across several arrays. Each array emits its distinct windows, which are counted
   to find duplicates across arrays.
5. Join each piece's duplicate windows back to all of its occurrences.

Pieces, and windows from different arrays, are treated as equal if both their 64-bit anchor and 64-bit hash match.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    lit,
    min_by,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from funnelmill.functions.arrays import evaluate_once
from funnelmill.llm.anchors import (
    OCCURRENCE_SCHEMA,
    hash_byte_ranges,
    extract_occurrences,
)
from funnelmill.llm.arrays import (
    flatten_bytes,
    find_runs,
    split_batches,
    rebatch_by_key,
)
from funnelmill.llm.frames import pack_columns, materialize_compressed, unpack_columns
from funnelmill.llm.suffix_array import build_suffix_arrays
from funnelmill.scaling.frames import get_shuffle_partitions
from funnelmill.scaling.lookups import salted_join

_DOCUMENT_KEYS = ["doc_id", "content"]
_PIECE_KEYS = ["anchor", "piece"]
# Each row marks ``count`` duplicate windows in a piece, starting at ``first``. A row with a ``window`` hash is a
# distinct window from a split anchor, and only counts as a match if another array emits the same window.
_MATCH_SCHEMA = "anchor bigint, piece bigint, first int, count int, window bigint"
_PIECE_BATCH_SIZE = 4096
_PAIR_BATCH_SIZE = 4096


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, pieces_per_array: int = 32
) -> DataFrame:
    """Return the documents with their removed byte ranges in ``spans`` and their remaining bytes in ``kept``.

    A byte of the UTF-8 text is removed if it is in a window of ``min_bytes`` bytes that also occurs at another
    position in any row, including overlapping positions. All occurrences are removed, and matches never cross document
    boundaries. ``spans`` holds the zero-based ``start`` and exclusive ``end`` of each maximal removed range. ``kept``
    is binary because a span boundary may split a multi-byte character. Null text is treated as empty. Ids may be null
    or non-unique, and duplicate rows count as separate occurrences.

    ``pieces_per_array`` limits the size of each suffix array and does not affect the result.
    """
    if min_bytes < 1 or pieces_per_array < 1:
        raise ValueError("min_bytes and pieces_per_array must be positive")
    packed_docs = pack_columns(
        docs, doc_id=coalesce("doc_id", lit(0)).cast("bigint"), content=xxhash64("text")
    )
    text_bytes = coalesce("row.text", lit("")).cast("binary")
    texts = packed_docs.select(*_DOCUMENT_KEYS, text_bytes.alias("bytes"))

    occurrences = _filter_shared_anchors(
        materialize_compressed(
            texts.mapInArrow(partial(_split_into_pieces, min_bytes), OCCURRENCE_SCHEMA)
        )
    )
    pieces = _deduplicate_pieces(occurrences, texts, min_bytes, pieces_per_array)
    sorted_pieces = pieces.repartition(
        get_shuffle_partitions(docs), "array"
    ).sortWithinPartitions("siblings", "array")
    matches = materialize_compressed(
        sorted_pieces.mapInArrow(
            partial(_search_suffix_arrays, min_bytes, pieces_per_array), _MATCH_SCHEMA
        )
    )
    spans = materialize_compressed(
        _merge_duplicate_spans(occurrences, _find_repeated_windows(matches), min_bytes)
    )

    packed_docs = _join_documents(packed_docs, spans, "left").withColumn(
        "spans", coalesce("spans", array())
    )
    remaining_bytes = evaluate_once(
        text_bytes, lambda data: _remove_spans(data, col("spans"))
    )
    return unpack_columns(
        packed_docs.withColumn("kept", remaining_bytes), "spans", "kept"
    )


def _join_documents(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    return salted_join(docs, lookup, _DOCUMENT_KEYS, [spark_partition_id()], how)


def _split_into_pieces(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        extract_occurrences(batch, length) for batch in split_batches(batches, "bytes")
    )


def _filter_shared_anchors(occurrences: DataFrame) -> DataFrame:
    shared_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum("times").alias("total"))
        .where("total > 1")
        .select("anchor")
    )
    return materialize_compressed(
        salted_join(
            occurrences, shared_anchors, ["anchor"], ["doc_id", "start"], "left_semi"
        )
    )


def _deduplicate_pieces(
    occurrences: DataFrame, texts: DataFrame, length: int, pieces_per_array: int
) -> DataFrame:
    """Return distinct pieces with their ``bytes``, ``copies``, ``array`` id and anchor's piece count (``siblings``)."""
    occurrence_aggs = [
        min_by(name, "content").alias(name)
        for name in (*_DOCUMENT_KEYS, "start", "windows")
    ]
    pieces = materialize_compressed(
        occurrences.groupBy(*_PIECE_KEYS).agg(
            F.sum("times").alias("copies"), *occurrence_aggs
        )
    )
    pieces = salted_join(
        pieces,
        pieces.groupBy("anchor").agg(count("*").alias("siblings")),
        ["anchor"],
        ["piece"],
    )
    pieces_by_doc = pieces.groupBy(*_DOCUMENT_KEYS).agg(
        collect_list(struct(*pieces.drop(*_DOCUMENT_KEYS).columns)).alias("pieces")
    )
    array_index = pmod("piece", ceil(col("siblings") / pieces_per_array))
    return (
        texts.dropDuplicates(_DOCUMENT_KEYS)
        .join(pieces_by_doc.hint("merge"), _DOCUMENT_KEYS)
        .select(
            explode(
                transform("pieces", lambda piece: _with_bytes(piece, length))
            ).alias("piece")
        )
        .select("piece.*")
        .select(
            *_PIECE_KEYS,
            "copies",
            "siblings",
            "bytes",
            xxhash64("anchor", array_index).alias("array")
        )
    )


def _with_bytes(piece: Column, length: int) -> Column:
    return piece.withField(
        "bytes", substring("bytes", piece["start"] + 1, piece["windows"] + length - 1)
    )


def _search_suffix_arrays(
    length: int, pieces_per_array: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a suffix array for each group of pieces and scan it for duplicate windows."""
    for batch in rebatch_by_key(batches, "array", _PIECE_BATCH_SIZE):
        data, offsets = flatten_bytes(batch["bytes"])
        byte_to_piece = np.arange(len(batch), dtype=np.int32).repeat(np.diff(offsets))
        first_piece, piece_counts = find_runs(batch["array"].to_numpy())
        suffixes = build_suffix_arrays(
            data, offsets[first_piece + piece_counts] - offsets[first_piece]
        )
        windows = suffixes[suffixes + length <= offsets[1:][byte_to_piece[suffixes]]]

        run_starts, run_lengths = find_runs(
            _differs_from_previous(data, windows, length).cumsum()
        )
        is_repeated = np.zeros(len(data), bool)
        copies = batch["copies"].to_numpy()[byte_to_piece[windows]]
        is_repeated[windows] = (np.add.reduceat(copies, run_starts) > 1).repeat(
            run_lengths
        )
        starts, counts = find_runs(byte_to_piece, is_repeated)
        starts, counts = starts[is_repeated[starts]], counts[is_repeated[starts]]
        yield _build_match_batch(
            batch, offsets, starts, counts, pa.nulls(len(starts), pa.int64())
        )

        has_split_anchor = batch["siblings"].to_numpy() > pieces_per_array
        starts = windows[run_starts][
            has_split_anchor[byte_to_piece[windows[run_starts]]]
        ]
        yield _build_match_batch(
            batch,
            offsets,
            starts,
            ~is_repeated[starts],
            pa.array(hash_byte_ranges(data, starts, length)),
        )


def _differs_from_previous(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Flag windows that differ from the previous one. The last byte is checked first, as most windows differ there."""
    differs = np.ones(len(starts), bool)
    last_bytes = data[starts + length - 1]
    windows = sliding_window_view(data, length)
    candidates = np.flatnonzero(last_bytes[1:] == last_bytes[:-1]) + 1
    for chunk in np.array_split(candidates, len(candidates) // _PAIR_BATCH_SIZE + 1):
        differs[chunk] = (windows[starts[chunk]] != windows[starts[chunk - 1]]).any(
            axis=1
        )
    return differs


def _build_match_batch(
    pieces: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    window_hashes: pa.Array,
) -> pa.RecordBatch:
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    key_columns = {name: pieces[name].take(piece_indices) for name in _PIECE_KEYS}
    range_columns = {
        "first": (starts - offsets[piece_indices]).astype(np.int32),
        "count": counts.astype(np.int32),
    }
    return pa.record_batch(key_columns | range_columns | {"window": window_hashes})


def _find_repeated_windows(matches: DataFrame) -> DataFrame:
    """Collect each piece's window ranges (``stretches``) that are duplicated within or across suffix arrays."""
    candidates = matches.where("window IS NOT NULL")
    shared_windows = (
        candidates.groupBy("anchor", "window").count().where("count > 1").drop("count")
    )
    cross_array_matches = salted_join(
        candidates.where("count > 0"),
        shared_windows,
        ["anchor", "window"],
        ["piece"],
        "left_semi",
    )
    repeated_windows = matches.where("window IS NULL").unionByName(cross_array_matches)
    return repeated_windows.groupBy(*_PIECE_KEYS).agg(
        collect_set(struct("first", "count")).alias("stretches")
    )


def _merge_duplicate_spans(
    occurrences: DataFrame, repeated_windows: DataFrame, length: int
) -> DataFrame:
    """Merge each document's duplicate windows into maximal byte spans."""

    def to_byte_span(window_range: Column) -> Column:
        start = col("start") + window_range["first"]
        num_windows = window_range["count"] + (col("times") - 1) * col("windows")
        return struct(
            start.alias("start"), (start + num_windows + length - 1).alias("end")
        )

    matched_occurrences = salted_join(
        occurrences, repeated_windows, _PIECE_KEYS, ["doc_id", "start"]
    )
    spans = matched_occurrences.select(
        *_DOCUMENT_KEYS, explode(transform("stretches", to_byte_span)).alias("part")
    )
    sorted_spans = spans.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set("part")).alias("parts")
    )
    # No window belongs to two spans, so sorting by start also sorts by end.
    first_spans = F.filter(
        "parts",
        lambda span, i: ~(get("parts", i - 1)["end"] >= span["start"]).eqNullSafe(True),
    )
    last_spans = F.filter(
        "parts",
        lambda span, i: ~(get("parts", i + 1)["start"] <= span["end"]).eqNullSafe(True),
    )
    merged = zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )
    return sorted_spans.select(*_DOCUMENT_KEYS, merged.alias("spans"))


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
