"""Approximate nearest neighbour search by inner product over an inverted multi-index (see ``multi_index``).

Entries are ordered by cell and split into equal-sized blocks, so a dense cell spans several blocks. Each query
traverses cells until it has enough candidates and is routed only to the blocks containing those cells. Each block
reranks the candidates using the original vectors. Hot blocks are replicated and their queries are distributed across
the replicas. This bounds the work per task without broadcasting entries or queries.

The search depth is calibrated by running a brute-force search for a few probe queries and choosing the depth needed
to reach the target recall. Clustered vectors need a shallow search, while uniformly distributed vectors need a
deeper one.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from funnelmill.llm.arrays import list_array, sizes_to_offsets, concat_ranges, find_runs
from funnelmill.llm.frames import materialize_compressed
from funnelmill.llm.multi_index import Codebooks
from funnelmill.scaling.frames import get_shuffle_partitions
from funnelmill.scaling.lookups import salted_join

_ENTRIES_PER_CELL = 16
_MAX_CENTROIDS = 1024
_QUERY_BATCH_SIZE = 64
_ENTRY_SCHEMA = "vec_id bigint, vector array<double>, block bigint, cell int"
_REQUEST_SCHEMA = "vec_id bigint, vector array<double>, block bigint, cells array<int>"
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double, cell int"


@dataclass(frozen=True)
class IndexDirectory:
    """Index metadata sent to every task. Its size is bounded by the size of the codebooks."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    block_size: int

    def walk(self, query: np.ndarray, search_depth: int) -> np.ndarray:
        """Return the nearest non-empty cells, stopping once they contain at least ``search_depth`` entries."""
        cells, sizes = [], self.cell_sizes.data
        for cell in self.codebooks.traverse(query):
            if sizes[cell]:
                cells.append(cell)
                search_depth -= sizes[cell]
                if search_depth <= 0:
                    break
        return np.array(cells, np.int32)

    def entries_before(self, query: np.ndarray, cells: list[int]) -> list[int]:
        """Return the number of entries the query scans before reaching each of the given cells."""
        scanned_count = 0
        depth_by_cell = {}
        remaining_cells = set(cells)
        for cell in self.codebooks.traverse(query):
            if not remaining_cells:
                break
            if cell in remaining_cells:
                remaining_cells.remove(cell)
                depth_by_cell[cell] = scanned_count
            scanned_count += int(self.cell_sizes[cell])
        return [depth_by_cell[cell] for cell in cells]


@dataclass(frozen=True)
class InvertedMultiIndex:
    """An index directory and its entries, which have columns ``vec_id``, ``vector``, ``block`` and ``cell``."""

    directory: IndexDirectory
    entries: DataFrame


def build_index(
    embeddings: DataFrame, sample_size: int = 32_768, max_block_size: int = 8_192
) -> InvertedMultiIndex:
    """Build an index from ``vec_id`` and ``embedding``, fitting the centroids on at most ``sample_size`` rows.

    Rows are skipped if the id is null, or if the vector is null, all zeros, or contains a null or non-finite value.
    Shorter vectors are zero-padded. Each task holds one block of about ``max_block_size`` entries at a time.
    """
    vectors = _filter_valid_embeddings(embeddings)
    vector_count, max_length = vectors.agg(count("*"), F.max(F.size("vector"))).first()
    dimensions = max(max_length or 0, 2)
    sample = (
        _to_padded_matrix(_sample_vectors(vectors, sample_size)["vector"], dimensions)
        if vector_count
        else np.zeros((1, dimensions))
    )
    codebooks = Codebooks.fit(
        sample, min(math.isqrt(vector_count // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS)
    )

    @arrow_udf("int")
    def assign_cells(vector_batch: pa.Array) -> pa.Array:
        return pa.array(
            codebooks.cells_of(_to_padded_matrix(vector_batch, dimensions)), pa.int32()
        )

    entries = materialize_compressed(vectors.withColumn("cell", assign_cells("vector")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.cells, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    directory = IndexDirectory(
        codebooks, cell_sizes, vector_count // (vector_count // max_block_size + 1) + 1
    )
    entries = entries.withColumn("lot", xxhash64("vec_id"))
    return InvertedMultiIndex(
        directory, entries.mapInArrow(partial(_assign_blocks, directory), _ENTRY_SCHEMA)
    )


def search(
    index: InvertedMultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    probes: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, ``rank`` (1-based), ``vec_id`` and exact ``score``.

    ``queries`` must have ``vec_id`` and ``embedding`` and is filtered as in ``build_index``. Entries with the query's
    own id are excluded, and ties are broken by ascending id. Entries with duplicate ids are treated separately, while
    queries with the same id share one ranking. Up to ``probes`` queries are sampled to calibrate the search depth for
    the target ``recall``.
    """
    if k < 1 or probes < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k and probes must be positive, and recall above 0 and at most 1"
        )
    queries = _filter_valid_embeddings(queries).distinct()
    search_depth = _estimate_search_depth(
        index, _sample_vectors(queries, probes), k, recall
    )
    num_partitions = get_shuffle_partitions(queries)
    partitioned_queries = queries.repartition(num_partitions, "vec_id")
    requests = materialize_compressed(
        partitioned_queries.mapInArrow(
            partial(_build_block_requests, index.directory, search_depth),
            _REQUEST_SCHEMA,
        )
    )
    entries_and_requests = _replicate_blocks(
        index.entries, requests, most_requests=index.directory.block_size
    )
    sorted_by_block = entries_and_requests.repartition(
        num_partitions, "block"
    ).sortWithinPartitions("block", asc_nulls_last("cell"))
    hits = sorted_by_block.mapInArrow(
        partial(_rerank, index.directory.codebooks.dimensions, k), _HIT_SCHEMA
    )
    return _select_top_k(hits, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` rows by id hash. Filtering first keeps each task from returning that many rows."""
    hash_bucket = pmod(xxhash64("vec_id"), lit(max(vectors.count(), 1)))
    return (
        vectors.where(hash_bucket < 2 * max_rows + 32)
        .orderBy(hash_bucket, "vec_id")
        .limit(max_rows)
        .toArrow()
    )


def _to_padded_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each row to ``dimensions``.

    Truncation does not affect scores, since the extra components would only be multiplied by zeros.
    """
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(sizes), max(dimensions, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dimensions]


def _assign_blocks(
    directory: IndexDirectory, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cell_offsets = sizes_to_offsets(directory.cell_sizes)
    for batch in batches:
        cells = batch["cell"].to_numpy()
        blocks = (
            cell_offsets[cells] + batch["lot"].to_numpy() % directory.cell_sizes[cells]
        ) // directory.block_size
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "block": blocks,
                "cell": cells,
            }
        )


def _build_block_requests(
    directory: IndexDirectory, search_depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per (query, block) pair, listing the cells to scan in that block."""
    cell_offsets = sizes_to_offsets(directory.cell_sizes)
    for batch in (
        chunk
        for input_batch in batches
        for chunk in pa.table(input_batch).to_batches(_QUERY_BATCH_SIZE)
    ):
        cells_per_query = [
            directory.walk(query, search_depth)
            for query in _to_padded_matrix(
                batch["vector"], directory.codebooks.dimensions
            )
        ]
        cells = np.concatenate(
            [np.sort(query_cells) for query_cells in cells_per_query]
        )
        first_block = cell_offsets[cells] // directory.block_size
        blocks_per_cell = (
            (cell_offsets[cells + 1] - 1) // directory.block_size - first_block + 1
        )
        query_indices = (
            np.arange(len(cells_per_query))
            .repeat([len(query_cells) for query_cells in cells_per_query])
            .repeat(blocks_per_cell)
        )
        blocks = concat_ranges(first_block, blocks_per_cell)
        starts, sizes = find_runs(query_indices, blocks)
        columns = {
            name: batch[name].take(query_indices[starts])
            for name in ("vec_id", "vector")
        }
        yield pa.record_batch(
            columns
            | {
                "block": blocks[starts],
                "cells": list_array(cells.repeat(blocks_per_cell), sizes),
            }
        )


def _replicate_blocks(
    entries: DataFrame, requests: DataFrame, most_requests: int
) -> DataFrame:
    """Union entries and requests, salting ``block`` so that it identifies one replica of a requested block."""
    replica_counts = requests.groupBy("block").agg(
        ceil(count("*") / most_requests).alias("copies")
    )
    joined = salted_join(
        entries.unionByName(requests, allowMissingColumns=True),
        replica_counts,
        ["block"],
        ["vec_id"],
    )
    all_replicas = sequence(lit(0), col("copies") - 1)
    assigned_replica = array(pmod(xxhash64("vec_id"), "copies"))
    replicated = joined.withColumn(
        "copy",
        explode(when(col("cell").isNull(), assigned_replica).otherwise(all_replicas)),
    )
    return replicated.withColumn("block", shiftleft("copy", 32) + col("block")).drop(
        "copy", "copies"
    )


class _EntryBatch:
    """An in-memory batch of index entries."""

    def __init__(self, batch: pa.RecordBatch, dimensions: int):
        self.ids = batch["vec_id"].to_numpy()
        self.cells = batch["cell"].to_numpy()
        self.vectors = _to_padded_matrix(batch["vector"], dimensions)

    def in_cells(self, cells: np.ndarray) -> np.ndarray:
        """Return the row indices for the given cells. The entries must be sorted by cell."""
        starts = self.cells.searchsorted(cells)
        return concat_ranges(starts, self.cells.searchsorted(cells, "right") - starts)

    def hits(
        self,
        queries: pa.RecordBatch | pa.Table,
        candidates: Iterable[np.ndarray],
        k: int,
    ) -> pa.RecordBatch:
        """Score each query's candidate rows and return the top ``k``."""
        query_ids = queries["vec_id"].to_numpy()
        results = []
        for query_id, query, row_indices in zip(
            query_ids,
            _to_padded_matrix(queries["vector"], self.vectors.shape[1]),
            candidates,
        ):
            row_indices = row_indices[self.ids[row_indices] != query_id]
            # Unlike matmul, einsum rounds every row the same way, so identical vectors get identical scores.
            scores = np.einsum("ij,j->i", self.vectors.take(row_indices, axis=0), query)
            if len(row_indices) > k:
                meets_cutoff = scores >= np.partition(scores, -k)[-k]
                row_indices = row_indices[meets_cutoff]
                scores = scores[meets_cutoff]
            top_k = np.lexsort((self.ids[row_indices], -scores))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    self.ids[row_indices[top_k]],
                    scores[top_k],
                    self.cells[row_indices[top_k]],
                )
            )
        return pa.record_batch(
            list(map(np.concatenate, zip(*results))),
            ["query_id", "vec_id", "score", "cell"],
        )


def _rerank(
    dimensions: int, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each block's entries, then score its requests as they stream in. Entries must precede requests."""
    current_block, entry_buffer = None, []
    for batch in batches:
        blocks = batch["block"].to_numpy()
        is_request = np.asarray(batch["cell"].is_null())
        for start, size in zip(*find_runs(blocks, is_request)):
            rows = batch.slice(start, size)
            if blocks[start] != current_block:
                current_block, entry_buffer = blocks[start], []
            if not is_request[start]:
                entry_buffer.append(rows)
            elif entry_buffer:
                entries = _EntryBatch(pa.concat_batches(entry_buffer), dimensions)
                yield entries.hits(
                    rows,
                    (
                        entries.in_cells(cells.values.to_numpy())
                        for cells in rows["cells"]
                    ),
                    k,
                )


def _brute_force_search(
    probes: pa.Table, dimensions: int, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    return (
        _EntryBatch(batch, dimensions).hits(
            probes, [np.arange(len(batch))] * len(probes), k
        )
        for batch in batches
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).where(col("rank") <= k)


def _estimate_search_depth(
    index: InvertedMultiIndex, probes: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many entries a query must scan to reach ``recall``, using the probes' exact neighbours."""
    directory = index.directory
    dimensions = index.directory.codebooks.dimensions
    depths = []
    if len(probes):
        ground_truth = _select_top_k(
            index.entries.mapInArrow(
                partial(_brute_force_search, probes, dimensions, k), _HIT_SCHEMA
            ),
            k,
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        for probe_id, probe in zip(
            probes["vec_id"].to_numpy(), _to_padded_matrix(probes["vector"], dimensions)
        ):
            depths += directory.entries_before(
                probe, cells[query_ids == probe_id].tolist()
            )
    return max(k, int(np.quantile(depths or [0], recall, method="higher"))) + 1
