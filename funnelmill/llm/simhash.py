"""Group near-duplicate documents using SimHash fingerprints and a self-join of their binary trie.

Spark traverses the top levels of the trie, and individual tasks traverse the rest (see ``hamming_trie``):

1. Deduplicate the fingerprints, so exact duplicates add no work.
2. Split the bits into d + 1 blocks. Fingerprints within Hamming distance d must match on at least one block, so the
   trie is traversed once with each block as the prefix, pairing only identical nodes within that block. Each such
   node pair is a *cell*.
3. Split each oversized cell one level down, into the child pairs that match on the next bit and, if its distance
   budget allows, those that differ.
4. In each task, traverse the node pairs below its cells and return a spanning forest instead of the full edge list.
5. Merge the forests with distributed connected components.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    inline,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from funnelmill.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    iter_slices,
    rebatch_by_key,
)
from funnelmill.llm.frames import pack_columns, materialize_compressed, unpack_columns
from funnelmill.llm.hamming_trie import PatriciaTries
from funnelmill.scaling.components import find_connected_components
from funnelmill.scaling.frames import get_shuffle_partitions, union_all
from funnelmill.scaling.lookups import salted_join

MAX_CELL_SIZE = 200_000

_BITS = 64
_SEED = 42
_SLICE_BYTES = 2**18
_FINGERPRINT_BATCH_SIZE = 2**13


def fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and a shingle is ``shingle_size`` words joined by spaces. Repeated shingles count
    each time. A text with fewer words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    )
    data, text_starts = flatten_bytes(
        pc.binary_join(word_lists, pa.scalar(" ", texts.type))
    )
    word_counts = word_lists.value_lengths().to_numpy()
    word_sizes = pc.binary_length(word_lists.flatten()).to_numpy()
    word_starts = sizes_to_offsets(word_sizes + 1)[:-1] - np.arange(len(texts)).repeat(
        word_counts
    )

    shingle_counts = np.where(
        np.diff(text_starts) > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    first_word = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    last_word = (
        first_word + np.minimum(word_counts, shingle_size).repeat(shingle_counts) - 1
    )
    buffer = data.tobytes()
    ends = word_starts[last_word] + word_sizes[last_word]
    hashes = (
        xxh64_intdigest(buffer[start:end], _SEED)
        for start, end in zip(word_starts[first_word].data, ends.data)
    )
    return _bitwise_majority(
        np.fromiter(hashes, np.uint64, len(first_word)), shingle_counts
    )


def _bitwise_majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    result = np.zeros(len(counts), np.uint64)
    starts = sizes_to_offsets(counts)[:-1]
    is_nonempty = counts > 0
    for bit in range(_BITS):
        set_counts = np.add.reduceat((hashes >> bit) & 1, starts[is_nonempty])
        result[is_nonempty] |= (2 * set_counts > counts[is_nonempty]).astype(
            np.uint64
        ) << bit
    return result.view(np.int64)


def simhash(text: Column, shingle_size: int = 4) -> Column:
    """Compute the ``fingerprints`` of a text column as signed 64-bit integers."""

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    fingerprints(texts[chunk], shingle_size)
                    for chunk in iter_slices(texts, _SLICE_BYTES)
                ]
            )
        )

    return fingerprint(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Texts without words are matched like any others. Duplicate rows
    are preserved, and a component with only null ids has a null ``component_id``.

    ``max_cell_size`` limits the number of fingerprints per trie and does not affect the result.
    """
    doc_fingerprints = _fingerprint_documents(docs, shingle_size)
    components = _find_components(doc_fingerprints, max_distance, max_cell_size)
    component_ids = components.groupBy("root").agg(
        F.min("name.doc_id").alias("component_id")
    )
    component_lookup = salted_join(
        components, component_ids, ["root"], ["fingerprint"]
    ).select("fingerprint", "component_id")
    labeled_docs = salted_join(
        doc_fingerprints,
        component_lookup,
        ["fingerprint"],
        ["name", spark_partition_id()],
    )
    return labeled_docs.select("name.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Keep exactly one unmodified row per group, as defined by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the text.
    """
    components = _find_components(
        _fingerprint_documents(docs, shingle_size), max_distance, max_cell_size
    )
    # Flat, non-null join keys let the join reuse the shuffle from dropDuplicates.
    join_keys = {
        "has_no_id": col("name.has_no_id"),
        "id": zeroifnull("name.doc_id"),
        "content": col("name.content"),
    }
    canonical_keys = (
        components.groupBy("root")
        .agg(F.min("name").alias("name"))
        .withColumns(join_keys)
        .select(*join_keys)
    )
    distinct_docs = (
        pack_columns(docs, name=_document_key())
        .withColumns(join_keys)
        .dropDuplicates(list(join_keys))
    )
    return unpack_columns(
        distinct_docs.join(canonical_keys.hint("merge"), list(join_keys), "left_semi")
    )


def _document_key() -> Column:
    return struct(
        isnull("doc_id").alias("has_no_id"), "doc_id", xxhash64("text").alias("content")
    )


def _fingerprint_documents(docs: DataFrame, shingle_size: int) -> DataFrame:
    if shingle_size < 1:
        raise ValueError("width must be positive")
    return materialize_compressed(
        docs.select(
            _document_key().alias("name"),
            simhash(col("text"), shingle_size).alias("fingerprint"),
        )
    )


def _find_components(
    doc_fingerprints: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest document key (``name``) and its component's ``root``."""
    if not 0 <= max_distance < _BITS or max_cell_size < 2:
        raise ValueError(
            "max_distance must be from 0 to 63, and max_cell_size at least 2"
        )
    distinct_fingerprints = materialize_compressed(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("name").alias("name"))
    )
    cells = _split_oversized_cells(
        _build_root_cells(distinct_fingerprints, max_distance), max_cell_size
    )
    sorted_cells = cells.repartition(
        get_shuffle_partitions(doc_fingerprints), "cell"
    ).sortWithinPartitions("cell", _unsigned_sort_key())
    forests = materialize_compressed(
        sorted_cells.mapInArrow(
            partial(_build_spanning_forests, max_distance), "node bigint, root bigint"
        ).distinct()
    )
    roots = find_connected_components(forests, may_collect=False).withColumnRenamed(
        "node", "fingerprint"
    )
    components = distinct_fingerprints.join(roots.hint("merge"), "fingerprint", "left")
    return materialize_compressed(
        components.withColumn("root", coalesce("root", "fingerprint"))
    )


def _unsigned_sort_key() -> Column:
    return col("fingerprint").bitwiseXOR(lit(-(2**63)))


def _build_root_cells(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to one ``cell`` per block of bits.

    ``rest`` holds the bits still available for splitting the cell, and ``budget`` is the remaining Hamming distance.
    ``side`` identifies which of the cell's two nodes holds the fingerprint; it is null while both are the same node.
    """
    block_bounds = [
        _BITS * block // (max_distance + 1) for block in range(max_distance + 2)
    ]
    masks = [
        np.uint64(2**high - 2**low).view(np.int64).item()
        for low, high in pairwise(block_bounds)
    ]
    cell_ids = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask))) for mask in masks
    ]
    return distinct_fingerprints.select(
        explode(array(*cell_ids)).alias("cell"),
        lit(None).cast("int").alias("side"),
        lit(max_distance).alias("budget"),
        "fingerprint",
        col("fingerprint").alias("rest"),
    )


def _split_oversized_cells(cells: DataFrame, max_size: int) -> DataFrame:
    """Split cells until none exceeds ``max_size`` fingerprints, and return ``cell`` and ``fingerprint``."""
    finished = []
    while not (
        oversized := materialize_compressed(
            cells.groupBy("cell").count().where(col("count") > max_size)
        )
    ).isEmpty():
        with_counts = salted_join(cells, oversized, ["cell"], ["fingerprint"], "left")
        finished.append(with_counts.where("count IS NULL"))
        cells = materialize_compressed(
            _split_cells(materialize_compressed(with_counts.where("count IS NOT NULL")))
        )
    return union_all([df.select("cell", "fingerprint") for df in (*finished, cells)])


def _split_cells(cells: DataFrame) -> DataFrame:
    """Split each cell into child pairs on its most balanced bit. Cells with an empty side are pruned."""
    imbalances = array(
        *(F.abs(F.sum(2 * getbit("rest", lit(bit)) - 1)) for bit in range(_BITS))
    )
    best_split = (array_position(imbalances, array_min(imbalances)) - 1).cast("int")
    is_one_sided = (F.min("side") == F.max("side")).eqNullSafe(True)
    splits = (
        cells.groupBy("cell")
        .agg(when(~is_one_sided, best_split).alias("split"))
        .dropna()
    )

    def build_child(child_index: Column, side: Column, mismatches: int) -> Column:
        budget = col("budget") - mismatches
        return struct(
            xxhash64("cell", child_index).alias("cell"),
            side.alias("side"),
            budget.alias("budget"),
        )

    bit = getbit("rest", "split").cast("int")
    mismatch_side = coalesce("side", bit)
    children = array(
        build_child(bit, col("side"), 0),
        build_child(2 + bit.bitwiseXOR(mismatch_side), mismatch_side, 1),
    )
    remaining_bits = expr("rest & ~shiftleft(1L, split)").alias("rest")
    with_splits = salted_join(cells, splits, ["cell"], ["fingerprint"])
    return with_splits.select(inline(children), "fingerprint", remaining_bits).where(
        "budget >= 0"
    )


def _build_spanning_forests(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell", _FINGERPRINT_BATCH_SIZE):
        nodes = batch["fingerprint"].to_numpy()
        roots = nodes[
            PatriciaTries(
                nodes.view(np.uint64), *find_runs(batch["cell"].to_numpy())
            ).components(max_distance)
        ]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )
